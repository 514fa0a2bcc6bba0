"""Every corpus report against plain Python, on whole tables with nulls and repeated rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from helpers import TABLE_SETS
from opendata_spark.llm import decontamination, line_dedup, manifest, quality_rules, repeated_passages, resampling, similarity_join, simhash

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["made up", *TABLE_SETS], ids=os.path.basename)
def corpus(request, spark, tmp_path_factory):
    """A folder of tables, its documents and its benchmark texts as dictionaries."""
    folder = request.param
    if folder == "made up":
        folder = str(tmp_path_factory.mktemp("tables"))
        base = " ".join(f"w{i * i % 97} v{i}" for i in range(70))
        texts = [base, base, base + " tail", base.replace("v30", "x"), f"A line that is shared\n{base[:200]}", f"b\n  a LINE that is shared ",
                 None, "", " \n\n ", "one", "One two", "again " * 60, "Ünï çødé 日本 " * 20, base[:300] + "\n\n" + base[:300], "a b c d e " * 9000]
        rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None if i % 4 == 0 else "de", None if t is None else len(t)) for i, t in enumerate(texts)]
        rows += [(100 + i, f"{i} " * 30, "s1", "en", 60) for i in range(40)]
        spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{folder}/documents.parquet")
        items = [("i2", " ".join(base.split()[20:45])), ("i10", "One two"), ("i3", None), ("i4", "")]
        spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, pq.read_table(f"{folder}/documents.parquet").to_pylist(), pq.read_table(f"{folder}/benchmark.parquet").to_pylist()


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def joined_sets(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_manifest(spark, corpus):
    folder, documents, _ = corpus

    def leaf(r, text):
        values = [r["doc_id"], r["source"], r["lang"], r["n_chars"], text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(nodes):
        paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
            for run in runs:
                for i in run:
                    for member in below[i]:
                        paths[member].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
            nodes, below = [sha("".join(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
        return (nodes or [None])[0], paths

    sources = defaultdict(list)
    for r in documents:
        sources[r["source"]].append((r["doc_id"], leaf(r, r["text"]), r))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[1] for x in sorted(sources[s], key=lambda x: x[:2])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    expected = []
    for s, upper in zip(order, above, strict=True):
        for (doc_id, own, r), path in zip(sorted(sources[s], key=lambda x: x[:2]), trees[s][1], strict=True):
            text = r["text"]
            if text is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(r, text)
            for left, right in path + upper:
                node = sha(left + node + right)
            expected.append((doc_id, own, trees[s][0], root, sha("".join(a + b for a, b in path + upper)), node, node == root))
    found = manifest.manifest_check(spark, folder)
    assert rows_of(found, "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified") == sorted(expected, key=repr)


def test_manifest_of_many_blocks_and_no_rows(spark):
    rows = spark.range(400).selectExpr("id", "id % 2 as part", "sha2(cast(id as string), 256) as leaf")
    small = rows_of(manifest.merkle_manifest(rows, "part", "id", "leaf", levels=1), "id", "subroot", "root", "path")
    assert small == rows_of(manifest.merkle_manifest(rows, "part", "id", "leaf"), "id", "subroot", "root", "path")
    assert manifest.merkle_manifest(rows.where("id < 0"), "part", "id", "leaf").count() == 0


def test_resampling(spark, corpus):
    folder, documents, benchmark = corpus

    def buckets(rows):
        return Counter(zlib.crc32(w.encode()) % 10000 for r in rows for w in PLAIN_WORD.findall((r["text"] or "").translate(LOWER)))

    s, t = buckets(documents), buckets(benchmark)
    all_s, all_t = sum(s.values()), sum(t.values())
    scored = []
    for r in documents:
        own = [zlib.crc32(w.encode()) % 10000 for w in PLAIN_WORD.findall((r["text"] or "").translate(LOWER))]
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(sha(f"2024:{r['doc_id']}")[:8], 16)
        scored.append((r["doc_id"], len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = len(able) * 10 // 100
    expected = [(*r, i + 1 if i < drawn else None) for i, r in enumerate(able)] + [(*r, None) for r in scored if r[1] < 20]
    assert rows_of(resampling.benchmark_like_sample(spark, folder), "doc_id", "n_features", "weight", "score", "rank") == sorted(expected, key=repr)


def test_resampling_counts_runs_of_words(spark):
    rows = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_features"] for r in resampling.resample(rows, rows, longest=2).collect()} == {1: 5, 2: 0}


def test_simhash(spark, corpus):
    folder, documents, _ = corpus
    prints = {}
    for r in documents:
        words = SPACE_WORD.findall((r["text"] or "").translate(LOWER))
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints[r["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    different = sorted(set(prints.values()))
    near = [(a, b) for i, a in enumerate(different) for b in different[:i] if (a ^ b).bit_count() <= 2]
    component, smallest = joined_sets(near, different), {}
    for doc_id, p in sorted(prints.items()):
        smallest.setdefault(component[p], doc_id)
    expected = [(r["doc_id"], f"{prints[r['doc_id']]:016x}", smallest[component[prints[r["doc_id"]]]]) for r in documents]
    assert rows_of(simhash.simhash_report(spark, folder), "doc_id", "fingerprint", "component_id") == sorted(expected, key=repr)


def test_simhash_splits_large_subtrees(spark):
    values = [(i << 40 | j) - (1 << 63) for i in range(40) for j in range(40)]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most=200).collect()
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    assert joined_sets([(r["a"], r["b"]) for r in links], values) == joined_sets(near, values)


def test_near_copies(spark, corpus):
    folder, documents, _ = corpus
    sets, holders = {}, defaultdict(set)
    for r in documents:
        words = SPACE_WORD.findall((r["text"] or "").translate(LOWER))
        sets[r["doc_id"]] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        for x in sets[r["doc_id"]]:
            holders[x].add(r["doc_id"])
    links = []
    for a, own in sets.items():
        shared = Counter(b for x in own if len(holders[x]) > 1 for b in holders[x] if b < a)
        links += [(a, b) for b, n in shared.items() if 100 * n >= 90 * (len(own) + len(sets[b]) - n)]
    component = joined_sets(links, sets)
    expected = [(r["doc_id"], len(sets[r["doc_id"]]), component[r["doc_id"]]) for r in documents]
    assert rows_of(similarity_join.similarity_report(spark, folder), "doc_id", "n_shingles", "component_id") == sorted(expected, key=repr)


def test_shared_lines(spark, corpus):
    folder, documents, _ = corpus

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for r in documents:
        for line in (r["text"] or "").split("\n"):
            holders[key(line)].add(r["doc_id"])
    expected = []
    for r in documents:
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r["doc_id"]]
        expected.append((r["doc_id"], len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert rows_of(line_dedup.shared_line_report(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(expected, key=repr)


def test_repeated_passages(spark, corpus):
    folder, documents, _ = corpus
    words = [SPACE_WORD.findall(r["text"] or "") for r in documents]
    starts = Counter(hash(tuple(w[i : i + 35])) for w in words for i in range(len(w) - 34))
    expected = []
    for r, own in zip(documents, words, strict=True):
        gone = bytearray(len(own))
        for i in range(len(own) - 34):
            if starts[hash(tuple(own[i : i + 35]))] > 1:
                gone[i : i + 35] = b"\1" * 35
        expected.append((r["doc_id"], len(own), sum(gone), sha(" ".join(w for w, g in zip(own, gone, strict=True) if not g))))
    assert rows_of(repeated_passages.repeated_passage_report(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected, key=repr)


def test_benchmark_passages(spark, corpus):
    folder, documents, benchmark = corpus
    windows = defaultdict(set)
    for r in benchmark:
        words = PLAIN_WORD.findall((r["text"] or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(r["item_id"])
    expected = []
    for r in documents:
        words = PLAIN_WORD.findall((r["text"] or "").translate(LOWER))
        hit, items = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected.append((r["doc_id"], len(words), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit) and 20 * len(hit) >= len(words)))
    found = decontamination.contamination_report(spark, folder)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected, key=repr)


def test_quality_measures(spark, corpus):
    folder, documents, _ = corpus
    expected = []
    for r in documents:
        text = r["text"] or ""
        words = SPACE_WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = Counter(x for x in text.split("\n") if SPACE_WORD.search(x))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((r["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated), failed))
    found = quality_rules.quality_report(spark, folder)
    assert rows_of(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected, key=repr)
    assert found.where("base_failed and kept").count() == 0

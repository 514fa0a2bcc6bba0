"""The corpus operators against plain Python on small rows, odd ones included.

All texts are made up for these tests.
"""

import os
import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from opendata_spark.llm import (
    decontamination,
    licences,
    line_dedup,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    similarity_join,
    toxicity,
)
from opendata_spark.llm.columns import texts_of
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, key string, n_words string"


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    passage = " ".join(texts[1].split()[5:50])
    texts += [texts[0], " ".join(near), f"start {passage} end", f"{texts[2]}\nA shared line here\nlast", f"x\n  a SHARED line here \n{texts[3]}"]
    return [*texts, None, "", " \n ", "one two", "one TWO", "again " * 80, "É è ü. " * 30]


@pytest.fixture(scope="module")
def documents(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[4], None, None)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shared_lines_stay_in_the_smallest_id(documents):
    found = by_id(line_dedup.drop_shared_lines(documents))
    assert found[15]["n_dropped"] == 1 and "A shared line here" in found[15]["text"]
    assert found[16]["text"] == "x" and found[16]["n_lines"] == 3
    assert found[17]["n_lines"] == 1 and found[17]["text"] == ""
    assert found[12]["text"] == "" and found[0]["n_dropped"] == 0


def test_decontamination_matches_brute_force(spark, documents):
    texts = made_up_texts()
    items = [("a", " ".join(texts[6].split()[10:40])), ("b", "one, two!"), ("c", None), ("d", "")]
    found = by_id(decontamination.find_contamination(documents, spark.createDataFrame(items, "item_id string, text string")))
    assert found[6]["n_hit"] == 30 and found[6]["item_ids"] == ["a"] and found[6]["contaminated"]
    assert found[20]["n_hit"] == found[21]["n_hit"] == 2
    assert found[17]["n_words"] == 0 and not found[17]["contaminated"]
    assert sum(r["n_hit"] for r in found.values()) == 34


def test_similarity_matches_all_pairs(documents):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low = min(label[a], label[b])
                label = {i: low if x in (label[a], label[b]) else x for i, x in label.items()}
    found = by_id(similarity_join.similar_documents(documents))
    assert {i: (found[i]["n_shingles"], found[i]["component_id"]) for i in sets} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_spans_of_repeated_rows_keep_their_places(spark):
    # Made-up addresses.
    rows = spark.createDataFrame([(1, "mail a.person@example.org now and b@example.org")] * 2, "doc_id long, text string")
    found = personal_data.find_personal_data(rows).where("strict")
    assert sorted((r["start"], r["end"]) for r in found.collect()) == [(5, 25), (34, 47)]


def test_pipeline_keeps_one_of_exact_copies(spark):
    text = "\n".join(" ".join(f"{chr(97 + (i * j) % 26)}word{i * j}" for j in range(3, 12)) for i in range(10, 22))
    rows = [(i, text, i, None) for i in range(3)] + [(9, None, 0, None), (10, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, key string")
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.without_shared_lines, corpus_pipeline.one_of_each):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "a.b", "key"]
    assert [(r["doc_id"], r["text"], r["a.b"]) for r in docs.collect()] == [(0, text, 0)]


def test_pipeline_drops_copies_with_a_seventh_of_text_added(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:100]), " ".join(words[:115]), " ".join(words[:160]), " ".join(words[200:300])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.one_of_each(spark, documents, "").collect()) == [0, 2, 3]


def test_repeated_passages_match_brute_force(spark):
    texts = {i: (t or "").encode().split() for i, t in enumerate(made_up_texts())}
    counts = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    rows = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    found = by_id(repeated_passages.drop_repeated_passages(rows))
    for doc_id, words in texts.items():
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"], found[doc_id]["text"]) == (len(words), len(gone), left)


def test_quality_rules_reject_bad_texts(documents):
    found = by_id(quality_rules.judge_quality(documents))
    assert found[3]["rejected_by"] is None and found[22]["rejected_by"] is not None
    assert found[17]["n_words"] == 0 and found[22]["n_repeat_words"] == 80


def test_bins_hold_every_piece_once():
    rng = random.Random(2)
    for capacity in (10, 64):
        counts = Counter(rng.choices(range(1, capacity + 1), k=90))
        plan = packing.plan_bins(dict(counts), capacity)
        assert all(sum(lengths) <= capacity for lengths, _ in plan)
        assert Counter(n for lengths, many in plan for n in lengths for _ in range(many)) == counts
    assert packing.plan_bins({}) == []
    assert packing.cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_token_ids_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    encoder, whole = packing.Encoder(ranks, len(ranks), keep=50), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    spaced = [" a b", "a  b", "a\n b", "a \nb", "a ", "\n", "\na b\n", "\u00a0 a", "a <|endoftext|> b", "it's 12%%% é"]
    spaced += [f"a{gap * 1_000_000}{end}" for gap in (" ", "\n") for end in ("b", "", "<|endoftext|>b")]
    for text in [*(t or "" for t in made_up_texts()), *spaced]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = [(i, i % 3, 1 + i * 37 % 1024) for i in range(300)]
    pieces = spark.createDataFrame([*rows, rows[0]], "doc_id long, piece int, length long")
    bins = {}
    for r in packing.pack(pieces).collect():
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(map(len, bins.values())) == 301
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_personal_data_spans(spark):
    text = "é mail a.b@c.example.org, +41 (44) 123-4567 or 10.0.0.1 and 4111 1111 1111 1111; 300.1.1.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 5000)], "doc_id long, text string")
    found = {(r["kind"], text[r["start"] : r["end"]]) for r in personal_data.find_personal_data(rows).collect() if r["strict"]}
    assert found == {
        ("email", "a.b@c.example.org"), ("phone", "+41 (44) 123-4567"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")
    }


def test_licence_notices(spark):
    rows = [(1, "some words here\nReleased under the MIT License."), (2, "plain words only"), (3, None), (4, "")]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [n["family"] for n in found[1]["notices"]] == ["mit"]
    assert not found[2]["notices"] and found[3]["n_paragraphs"] == 0


def test_licence_notices_over_several_lines(spark):
    header = """some words
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    two = "Released under\nthe MIT License.\nLicensed under the Apache\nLicense, Version 2.0."
    rows = [(1, header), (2, f"{'plain words. ' * 300}\n{two}\nmore"), (3, "Released under\n \nthe MIT License.")]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    notices = {i: [(n["line"], n["family"]) for n in found[i]["notices"]] for i in found}
    assert notices == {1: [(1, "gpl")], 2: [(1, "mit"), (3, "apache")], 3: []}
    assert [found[i]["n_paragraphs"] for i in (1, 2, 3)] == [1, 1, 2]


def test_classifiers_learn_from_document_labels(spark):
    rng = random.Random(3)
    words = [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = ". ".join(" ".join(rng.choices(words, k=8)) for _ in range(6))
        rows.append((i, f"{text}. this is vileword text" if bad else text))
        labels.append((i, int(not bad), int(bad)))
    rows += [(1000, None), (1001, ""), (1002, ". ".join(" ".join(rng.choices(words, k=8)) for _ in range(10_000)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    toxic = by_id(toxicity.score_toxicity(documents, marks))
    held_out = [i for i in range(400) if toxic[i]["held_out"]]
    assert sum((toxic[i]["score"] >= 0.3) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert [s["place"] for s in toxic[0]["sentences"]] == [6]
    assert toxic[1002]["score"] < 0.3  # however long a clean text is
    scores = by_id(quality_classifier.score_quality(documents, marks))
    assert all(0 <= r["score"] <= 1 for r in scores.values()) and len(scores) == 403


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    for found in (
        line_dedup.drop_shared_lines(empty),
        decontamination.find_contamination(empty, items),
        similarity_join.similar_documents(empty),
        repeated_passages.drop_repeated_passages(empty),
        quality_rules.judge_quality(empty),
        personal_data.find_personal_data(empty),
    ):
        assert found.collect() == []


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(5)
    for percent in (90, 80):
        for size in (9, 10, 11, 19, 40, 100, 333, 1000) * 20:
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            # As many other n-grams as two sets of this similarity can have: more in one of them, or in both.
            more = size * (100 - percent) // percent
            swapped = size * (100 - percent) // (100 + percent)
            larger = np.append(own, rng.integers(0, 2**64, more, np.uint64))
            changed = np.append(own[rng.permutation(size)[swapped:]], rng.integers(0, 2**64, swapped, np.uint64))
            parts = [similarity_join.set_parts(np.unique(s).view(np.int64), percent) for s in (own, larger, changed)]
            assert len(np.intersect1d(parts[0], parts[1])) and len(np.intersect1d(parts[0], parts[2]))


def test_texts_of_common_word_runs_hardly_meet(spark):
    rng = random.Random(7)
    # Twelve words make 1,728 runs of three, so each occurs in about 25 of these made-up texts, but no two texts are alike.
    rows = [(i, " ".join(rng.choices("abcdefghijkl", k=150))) for i in range(300)]
    texts = texts_of(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = similarity_join.shingle_sets(texts, 3, 90).withColumn("name", F.xxhash64("set_id"))
    parts = sets.selectExpr("sum(size(parts))").first()[0]
    assert similarity_join.meetings(sets).count() < parts / 10


def test_most_frequent_shingles_fill_the_room_and_no_more(spark):
    counts = spark.range(-5000, 5000).selectExpr("id AS shingle", "CASE WHEN id < -4900 THEN 9 WHEN id % 5 = 0 THEN 3 ELSE 2 END AS n")
    names, times = similarity_join.most_frequent(counts, 1100)
    assert (np.diff(names) > 0).all() and sorted(np.unique(times)) == [3, 9]
    assert (times == 9).sum() == 100 and 900 <= (times == 3).sum() <= 1000
    assert len(similarity_join.most_frequent(counts, 20_000)[0]) == 10_000
    assert len(similarity_join.most_frequent(counts.limit(0), 5)[0]) == 0


def test_linked_sets_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = [rng.integers(-(2**62), 2**62, 60) for _ in range(4)]
    sets = []
    for i in range(80):
        own = base[i % 4].copy()
        own[rng.integers(0, 60, i % 5)] = rng.integers(-(2**62), 2**62, i % 5)
        sets.append(np.unique(own))
    sets.append(sets[0])

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        return label

    similar = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))
    ]
    found = [(a, b) for one, other in similarity_join.linked_sets([s.tobytes() for s in sets], 90) for a, b in zip(one, other, strict=True)]
    assert {tuple(sorted(p)) for p in found} <= {tuple(sorted(p)) for p in similar}
    assert groups(found) == groups(similar)

"""Near copies: documents whose sets of word n-grams have a high Jaccard similarity.

The n-grams of a set are cut into more parts than two similar sets can differ in,
so similar sets have a whole part in common. A part holds several n-grams, so other
texts hardly ever share one, however many there are and however often single
n-grams occur. Equal sets count once. Sets that meet in a part are paired twice:
first each with the most typical set it meets, which connects most families of
copies; then all that are still apart. Pairs are filtered by size and by sketches
whose bound never drops a similar pair; the remaining ones are compared in full.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import texts_of, written
from opendata_spark.llm.components import connected_components, in_blocks, whole_tasks
from opendata_spark.llm.words import gram_hashes, map_rows, mixed, utf8, word_hashes
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

OUTLINE = 64  # parts of the short sketch that travels with every meeting
LEVEL = 1.4  # sets whose sizes differ by less than about this factor are cut into equally many parts
HELD = 1 << 20  # n-grams of sets that are compared at once


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted hashes of a text's word n-grams; a text of fewer words has one, of all its words."""
    words = word_hashes(utf8(text).lower())
    return np.unique(gram_hashes(words, min(n, max(len(words), 1)))).astype(np.int64)


def set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(shingles: np.ndarray, parts: int | None = None) -> bytes:
    """How many of the hashes fall in each part of their range, by default with about four in a part."""
    parts = parts or 1 << max(4, (len(shingles) // 4).bit_length())
    return np.minimum(np.bincount(shingles & (parts - 1), minlength=parts), 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> float:
    """A bound on the number of hashes that two sets share, from their sketches."""
    short, long = sorted((np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b)), key=len)
    if short.max() == 255 or long.max() == 255:
        return np.inf  # a full part may hold any number
    return np.minimum(short, long.reshape(-1, len(short)).sum(axis=0)).sum()


def set_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Names of parts of a set, as ``shingle_set`` gives it: two sets that are similar have at least one in common.

    The range of hashes is cut into parts, each named by the sum of its n-grams. How
    many there are depends on the size of the smaller set of a pair, so a set is cut
    once for each level of sizes that its smaller partners, or itself, may have."""
    hashes, found = shingles.view(np.uint64), []
    sums = np.append(np.uint64(0), np.cumsum(hashes, dtype=np.uint64))
    smallest = -(-percent * len(hashes) // 100)
    for level in range(int(math.log(smallest, LEVEL)), int(math.log(len(hashes), LEVEL)) + 1):
        largest = int(LEVEL ** (level + 1)) + 1
        differing = largest * (100 - percent) // percent  # n-grams that only one of two similar sets has, at most
        spare = 1 + differing // 10
        parts = differing + 1 + spare
        number = np.arange(parts, dtype=np.uint64)
        at = np.append(np.searchsorted(hashes, number * np.uint64(2**64 // parts)), len(hashes))
        names = mixed(sums[at[1:]] - sums[at[:-1]] + mixed(number + np.uint64(level << 32)))
        # Similar sets agree in more than ``spare`` parts, so empty ones count only where a set has more of them.
        filled = np.diff(at) > 0
        found.append(names[filled] if parts - filled.sum() <= spare else names)
    return np.concatenate(found).view(np.int64)


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``shingle`` and ``n`` of the rows with the highest ``n``, in order of ``shingle``.

    Tasks filter by the lowest count that still fits, so the driver never merges
    their rows. Of the next lower count, a share of the hashes fills the room left."""
    room, least, share = most, 1, 0
    for n, rows in counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).collect():
        if rows > room:
            least, share = n + 1, 1000 * room // rows
            break
        room -= rows
    chosen = (F.col("n") >= least) | ((F.col("n") == least - 1) & (F.pmod("shingle", F.lit(1000)) < share))
    # Arrow keeps the rows as plain numbers on their way to the driver.
    found = counts.where(chosen).toArrow()
    names, times = (found[c].to_numpy() for c in ("shingle", "n"))
    order = np.argsort(names)
    return names[order], times[order]


def shingle_sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """For each row: ``n_shingles``, the ``set_id``, and for sets that can resemble others
    their ``parts``, ``sketch`` and ``outline``, a sketch of the same length for all."""

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            own = shingle_set(text, n)
            size = len(own)
            # Smaller sets that differ at all are less similar than asked for.
            if size < percent / (100 - percent):
                yield doc_id, text_hash, size, set_id(own) if size else None, None, None, None
            else:
                yield doc_id, text_hash, size, set_id(own), set_parts(own, percent), sketch(own), sketch(own, OUTLINE)

    flat = texts.select(F.col("doc_id").cast("string"), "key.text_hash", "text")
    schema = "doc_id string, text_hash long, n_shingles long, set_id binary, parts array<long>, sketch binary, outline binary"
    found = map_rows(flat, sets, schema).withColumn("doc_id", F.col("doc_id").cast(texts.schema["doc_id"].dataType))
    return found.withColumn("key", F.struct("doc_id", "text_hash"))


def meetings(sets: DataFrame) -> DataFrame:
    """Where different sets meet: ``part``, the ``name`` of the set and its ``n_shingles``.

    Most parts belong to one set and are dropped after one shuffle. Rows are dealt out
    in the order of part and name, so a very common part is spread over tasks; the
    first and last row of a batch may stay without need."""
    own = sets.select(F.explode("parts").alias("part"), "name", F.col("n_shingles").cast("int"))

    def shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            part, name = frame["part"].to_numpy(), frame["name"].to_numpy()
            frame = frame[np.append(True, (part[1:] != part[:-1]) | (name[1:] != name[:-1]))[: len(frame)]]
            same = np.diff(frame["part"].to_numpy()) == 0
            yield frame[np.append(True, same) | np.append(same, True)] if len(frame) else frame

    dealt = own.repartitionByRange("part", "name").sortWithinPartitions("part", "name")
    return written(dealt.mapInPandas(shared, dealt.schema), "meetings")


def typical_pairs(met: DataFrame, percent: int) -> DataFrame:
    """One pair of sets ``a``, ``b``, by name, for each ``b`` that may have a more typical partner.

    The more of its parts a set shares, the more typical it is: an original shares
    more with its copies than they do with each other. Of the most typical sets for
    its parts, each set takes the one that it meets most often."""
    shared = met.groupBy("name").agg(F.count(F.lit(1)).alias("shared"), F.first("n_shingles").alias("n"))
    shared = shared.select("name", (F.col("shared") / F.col("n")).alias("share"))
    met = written(met.join(shared, "name").select("part", F.struct("share", "name", "n_shingles").alias("own")), "typical")
    pairs = met.join(met.groupBy("part").agg(F.max("own").alias("top")), "part")
    sizes = F.col("own.n_shingles"), F.col("top.n_shingles")
    pairs = pairs.where((F.col("own.name") != F.col("top.name")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
    counted = pairs.groupBy(F.col("own.name").alias("b"), F.col("top.name").alias("a")).agg(F.count(F.lit(1)).alias("times"), F.max("top.share").alias("share"))
    return counted.groupBy("b").agg(F.max_by("a", F.struct("times", "share", "a")).alias("a")).select("a", "b")


def pairs_apart(met: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets ``a``, ``b`` that meet and are in different components.

    ``members`` has the ``set_id``, ``name``, ``outline`` and ``component`` of each set. Where
    all sets that meet are in one component, there is nothing left to compare."""
    spread = met.join(members.select("name", "component"), "name").groupBy("part")
    spread = spread.agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
    open_ones = written(spread.where("low != high").select("part", "size"), "open-parts")
    rows = met.join(open_ones, "part").join(members, "name")

    def apart(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        size, names = rows["n_shingles"].to_numpy(np.int64), rows["set_id"].to_numpy()
        component = pd.factorize(rows["component"])[0]
        outline = np.frombuffer(b"".join(rows["outline"]), np.uint8).reshape(-1, OUTLINE)
        ends = np.repeat(np.append(starts[1:], len(rows)), np.diff(starts, append=len(rows)))
        # Each row with the next of its task, then with the one after it, and so on.
        row, ahead, found = np.arange(len(rows)), 1, []
        while len(row := row[row + ahead < ends[row]]):
            near = row[component[row] != component[row + ahead]]
            near = near[100 * np.minimum(size[near], size[near + ahead]) >= percent * np.maximum(size[near], size[near + ahead])]
            a, b = near, near + ahead
            shared = np.minimum(outline[a], outline[b]).sum(axis=1, dtype=np.int64)
            full = np.maximum(outline[a], outline[b]).max(axis=1, initial=0) == 255  # such a part may hold any number
            fits = full | ((100 + percent) * shared >= percent * (size[a] + size[b]))
            found.append(np.stack([a[fits], b[fits]]))
            ahead += 1
            if sum(map(np.size, found)) > 1_000_000:
                yield pairs(names, found)
                found = []
        yield pairs(names, found)

    def pairs(names: np.ndarray, found: list[np.ndarray]) -> pd.DataFrame:
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        swap = names[a] > names[b]
        return pd.DataFrame({"a": names[np.where(swap, b, a)], "b": names[np.where(swap, a, b)]}).drop_duplicates()

    return whole_tasks(in_blocks(rows, "part", "set_id"), apart, "a binary, b binary").distinct()


def linked_sets(sets: Iterable[bytes | np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of similar sets, by number, that connect all sets which similar pairs connect.

    Goes from set to set: each is compared only with those that no earlier one has
    reached, so a large family of near copies takes few comparisons for each member."""
    hashes = [np.frombuffer(s, np.int64) for s in sets]
    size = np.array([len(s) for s in hashes])
    unreached, reached = np.arange(len(size)), []
    while len(unreached):
        if not reached:
            reached, unreached = [unreached[0]], unreached[1:]
        i = reached.pop()
        overlap = np.array([len(np.intersect1d(hashes[i], hashes[j], assume_unique=True)) for j in unreached], np.int64)
        similar = (100 + percent) * overlap >= percent * (size[i] + size[unreached])
        if similar.any():
            yield np.full(similar.sum(), i), unreached[similar]
            reached.extend(unreached[similar])
            unreached = unreached[~similar]


def similar_pairs(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar: first by their sketches, then by their texts.

    ``classes`` has the ``set_id``, ``n_shingles`` and ``sketch`` of each set and the ``key`` of one text."""

    def with_both(pairs: DataFrame, facts: DataFrame, of: str) -> DataFrame:
        a = facts.select(F.col("set_id").alias("a"), F.col(of).alias("of_a"))
        b = facts.select(F.col("set_id").alias("b"), F.col(of).alias("of_b"))
        return pairs.join(b, "b").join(a, "a").select("a", "b", "of_a", "of_b")

    def possible(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, of_a, of_b in rows:
            if (100 + percent) * most_shared(of_a["sketch"], of_b["sketch"]) >= percent * (of_a["n_shingles"] + of_b["n_shingles"]):
                yield a, b

    sized = classes.select("set_id", F.struct("n_shingles", "sketch").alias("sized"))
    near = written(map_rows(with_both(pairs, sized, "sized"), possible, "a binary, b binary"), "possible-pairs")

    # The list of texts is a written table, whose size Spark knows: it is broadcast if small, and texts are shuffled only if it is not.
    wanted = near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct().join(classes.select("set_id", "key"), "set_id")
    packed = map_rows(
        texts.join(written(wanted, "wanted-texts"), "key").select("set_id", "text"),
        lambda rows: ((name, zlib.compress(utf8(text), 1)) for name, text in rows),
        "set_id binary, packed binary",
    )
    # Rows may repeat an id with its text.
    packed = written(packed.groupBy("set_id").agg(F.first("packed").alias("packed")), "packed-texts")

    def similar(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Neighbouring pairs often have the same first set.
        for a, partners in groupby(rows, itemgetter(0)):
            names, sets = [a], []
            for _, b, of_a, of_b in partners:
                sets = sets or [unpacked(of_a)]
                names.append(b)
                sets.append(unpacked(of_b))
                if sum(map(len, sets)) > HELD:
                    yield from links(names, sets)
                    names, sets = names[:1], sets[:1]
            yield from links(names, sets)

    def unpacked(text: bytes) -> np.ndarray:
        return shingle_set(zlib.decompress(text).decode("utf-8", "surrogatepass"), n)

    def links(names: list[bytes], sets: list[np.ndarray]) -> Iterator[tuple]:
        for one, other in linked_sets(sets, percent):
            yield from ((names[i], names[j]) for i, j in zip(one, other, strict=True))

    return map_rows(with_both(near, packed, "packed"), similar, "a binary, b binary")


def similar_documents(documents: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Compares the sets of ``n`` words in a row of ``documents`` (``doc_id``, ``text``),
    with A-Z in lower case. Returns for each row ``key``, ``doc_id``, ``n_shingles``
    (size of its set) and ``component_id``, the smallest ``doc_id`` that its links
    lead to. Null texts and texts without words are linked with nothing. Rows that
    repeat a text are linked like any others."""
    ship_package(documents.sparkSession)
    texts = texts_of(documents)
    sets = written(shingle_sets(texts, n, percent).withColumn("name", F.xxhash64("set_id")), "shingle-sets")
    comparable = sets.where(F.col("parts").isNotNull())
    facts = F.min_by(F.struct("key", "name", "n_shingles", "sketch", "outline"), F.struct("key"))
    classes = written(comparable.groupBy("set_id").agg(facts.alias("facts")).select("set_id", "facts.*"), "set-classes")
    met = meetings(comparable)

    pairs = typical_pairs(met, percent)
    for side in ("a", "b"):
        pairs = pairs.withColumnRenamed(side, "name").join(classes.select("name", F.col("set_id").alias(side)), "name").drop("name")
    links = written(similar_pairs(written(pairs, "typical-pairs"), classes, texts, n, percent), "links")

    linked = connected_components(links).withColumnRenamed("vertex", "set_id")
    members = classes.select("set_id", "name", "outline").join(linked, "set_id", "left")
    members = written(members.withColumn("component", F.coalesce("component", "set_id")), "members")
    apart = written(pairs_apart(met, members, percent), "pairs-apart")
    links = links.union(similar_pairs(apart, classes, texts, n, percent))

    found = connected_components(links).withColumnRenamed("vertex", "set_id")
    located = sets.select("key", "doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    located = written(located.withColumn("component", F.coalesce("component", "set_id")), "similar-sets")
    smallest = located.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return located.join(smallest, "component", "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of three-word runs and the smallest id of its near copies."""
    return similar_documents(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")

"""Near copies by SimHash: fingerprints that differ in few bits.

Each text gets 64 bits, each the majority of that bit in the hashes of its word
n-grams. Fingerprints are the leaves of a binary trie, which is joined with itself:
from the top, pairs of nodes are followed together, the bits in which their ways
differ are added up, and a pair beyond the allowed number is dropped with all below.

The trie is spread over tasks. If two fingerprints differ in at most two bits, then
one third of the bits is equal in both; a task gets the fingerprints that agree in a
third and follows their subtree. A subtree with too many of them is split the same
way again, by thirds of the bits that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import with_facts, written
from opendata_spark.llm.components import connected_components, joined, whole_tasks
from opendata_spark.llm.words import map_rows, utf8, word_runs
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

BITS = 64


def fingerprint(text: str | None, n: int) -> int:
    """The SimHash of a text's runs of ``n`` words, as a signed number; 0 without words.

    A text of fewer words has one run, of all its words."""
    data = utf8(text).lower()
    ones, total = np.zeros(BITS, np.int64), 0
    for _, runs in word_runs(data, n, n):
        hashes = np.fromiter((xxhash.xxh64_intdigest(r, 42) for r in runs), ">u8", len(runs))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(runs)
    if not total and (words := data.split()):
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), 42), "big", signed=True)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def trie_pairs(fingerprints: np.ndarray, starts: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose fingerprints differ in at most ``differing`` bits.

    ``fingerprints`` are different, unsigned and sorted within each trie; ``starts``
    says where each trie begins. A node is the range of fingerprints below it."""
    ends = np.append(starts[1:], len(fingerprints))
    # Pairs of nodes: the range of one, the range of the other, and the bits in which their ways differ.
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    for bit in reversed(range(BITS)):
        ones = np.append(0, np.cumsum((fingerprints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
        a, a_end, b, b_end, errors = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        apart = a != b  # a node paired with itself has one pair of different children, not two
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, errors]),
                np.stack([a_mid, a_end, b_mid, b_end, errors]),
                np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, apart],
            ],
            axis=1,
        )
        a, a_end, b, b_end, errors = below
        alone = (a == b) & (a_end - a == 1)
        pairs = below[:, (a < a_end) & (b < b_end) & (errors <= differing) & ~alone]
    return pairs[0], pairs[2]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def split_masks(mask: int, differing: int) -> list[int]:
    """``mask`` with each of ``differing`` + 1 parts of the bits that it leaves open."""
    open_bits = [b for b in reversed(range(BITS)) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(open_bits, differing + 1)]


def subtrees(fingerprints: DataFrame, differing: int, most: int) -> DataFrame:
    """``fingerprint`` and ``task``: any two that are near meet in a task, of at most ``most`` fingerprints."""
    masks, done = [0], None
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        parts = {m: split_masks(m, differing) for m in masks}
        next_masks = F.create_map(*[x for m, own in parts.items() for x in (F.lit(signed(m)).cast("long"), F.array(*[F.lit(signed(o)).cast("long") for o in own]))])
        rows = rows.select("fingerprint", F.explode(next_masks[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("task", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = rows.groupBy("task").count().where("count > 1")
        rows = written(rows.join(sizes, "task"), "subtrees")
        small = rows.where(F.col("count") <= most).select("fingerprint", "task")
        done = small if done is None else done.union(small)
        rows = rows.where(F.col("count") > most)
        if rows.isEmpty():
            return done
        masks = sorted({m for own in parts.values() for m in own})


def near_fingerprints(fingerprints: DataFrame, differing: int = 2, most: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the different ``fingerprints`` which pairs at most ``differing`` bits apart connect."""

    def links(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        task = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        values = values[np.lexsort((values, task))]
        label = joined(np.arange(len(values)), *trie_pairs(values, starts, differing))
        hung = np.flatnonzero(label != np.arange(len(values)))
        values = values.view(np.int64)
        yield pd.DataFrame({"a": values[hung], "b": values[label[hung]]})

    dealt = subtrees(fingerprints, differing, most).repartition("task").sortWithinPartitions("task")
    return whole_tasks(dealt, links, "a long, b long")


def simhash_documents(documents: DataFrame, n: int = 3, differing: int = 2, most: int = 20_000) -> DataFrame:
    """The ``fingerprint`` of each row of ``documents`` (``doc_id``, ``text``) and its ``component_id``.

    That is the smallest ``doc_id`` which links lead to, from fingerprint to
    fingerprint at most ``differing`` bits apart. Words are in lower case (A-Z only).
    Texts without words, null ones too, have the fingerprint 0 and are linked like
    any others; so are repeated rows."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("string").alias("id"), "text")
    rows = map_rows(rows, lambda rows: ((i, fingerprint(text, n)) for i, text in rows), "id string, fingerprint long")
    rows = written(rows.select(F.col("id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "fingerprint"), "fingerprints")
    different = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("held")), "different-fingerprints")
    found = connected_components(near_fingerprints(different, differing, most)).withColumnRenamed("vertex", "fingerprint")
    different = different.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = different.groupBy("component").agg(F.min("first").alias("component_id"))
    facts = written(different.join(smallest, "component").select("fingerprint", "held", "component_id"), "fingerprint-components")
    return with_facts(rows, facts, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the smallest id of its near copies."""
    found = simhash_documents(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

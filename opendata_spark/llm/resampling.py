"""Documents drawn so that they resemble a target text collection.

Importance resampling on hashed n-grams: an n-gram that is more common in the target
than in the corpus raises a document's weight. Random noise of the right shape on the
weights turns "take the highest scores" into a draw without replacement.

The n-grams of many texts are interned at once in an open-addressed table of NumPy
arrays: each different one is hashed to its bucket and looked up only once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import in_order, written
from opendata_spark.llm.words import utf8, word_runs
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

GRAMS = 500_000  # n-grams interned at once
#: Digits, letters a-z and bytes beyond ASCII stay; all others part words.
WORD_BYTES = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def interned(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every n-gram in an open-addressed table, and for each slot the place of one n-gram that it stands for, or -1."""
    keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
    last = (1 << (2 * len(grams)).bit_length()) - 1
    holder = np.full(last + 1, -1)
    slot, left = (keys & np.uint64(last)).astype(np.int64), np.arange(len(grams))
    while len(left):
        free = left[holder[slot[left]] < 0]
        holder[slot[free]] = free  # of those that want a slot, one gets it
        held = holder[slot[left]]
        same = keys[held] == keys[left]
        same[same] = grams[held[same]] == grams[left[same]]
        left = left[~same]
        slot[left] = (slot[left] + 1) & last
    return slot, holder


def gram_blocks(texts: Iterable[str | None], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The word n-grams of many texts in blocks: the rows of their texts, those rows' new words, and the n-grams with the row of each."""
    rows, words, counts, grams = [], [], [], []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        every = np.empty(len(grams), object)
        every[:] = grams
        return np.array(rows, np.int64), np.array(words, np.int64), np.repeat(np.array(rows, np.int64), counts), every

    for row, text in enumerate(texts):
        for new, runs in word_runs(utf8(text).lower().translate(WORD_BYTES), 1, longest):
            rows.append(row)
            words.append(new)
            counts.append(len(runs))
            grams += runs
            if len(grams) >= GRAMS:
                yield block()
                rows, words, counts, grams = [], [], [], []
    yield block()


def buckets_of(grams: np.ndarray, holder: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of every slot in use; 0 for the others."""
    out = np.zeros(len(holder), np.int64)
    used = np.flatnonzero(holder >= 0)
    out[used] = np.fromiter((zlib.crc32(g) % buckets for g in grams[holder[used]]), np.int64, len(used))
    return out


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket; a task sends one row for each bucket at most."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for _, _, _, grams in gram_blocks(frame["text"], longest):
                slot, holder = interned(grams)
                times = np.bincount(slot, minlength=len(holder))
                total += np.bincount(buckets_of(grams, holder, buckets), times, buckets).astype(np.int64)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    found = texts.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, with one n-gram added to every bucket."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((int(t) + 1) * all_corpus / ((int(s) + 1) * all_target) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words, those like ``target`` more likely.

    Returns for each row of ``documents`` (``doc_id``, ``text``) its ``doc_id``,
    ``n_features`` (runs of one to ``longest`` words), ``weight``, ``score`` and ``rank``:
    1, 2, 3... for those drawn, else null. Equal scores go by the smaller id. Null and
    empty texts have no features and weigh 0. Repeated rows are drawn one by one, with
    the same score; an empty target prefers the corpus's rarer words."""
    spark = documents.sparkSession
    ship_package(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets)))

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n_words, n, total = (np.zeros(len(frame), np.int64) for _ in range(3))
            for rows, words, row, grams in gram_blocks(frame["text"], longest):
                slot, holder = interned(grams)
                gain = gains.value[buckets_of(grams, holder, buckets)]
                np.add.at(n_words, rows, words)
                n += np.bincount(row, minlength=len(frame))
                total += np.bincount(row, gain[slot], len(frame)).astype(np.int64)
            yield pd.DataFrame({"id": frame["id"], "n_words": n_words, "n_features": n, "weight": total // np.maximum(n, 1)})

    found = documents.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(weighed, "id string, n_words long, n_features long, weight long")
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("id", F.lit(""))).cast("binary"), 256), F.lit(8)), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    found = written(found.withColumn("score", F.col("weight") + noise).withColumn("doc_id", F.col("id").cast(documents.schema["doc_id"].dataType)), "weights")

    columns = ["doc_id", "n_features", "weight", "score"]
    able = in_order(found.where(F.col("n_words") >= min_words).select(F.lit(0).alias("all"), *columns), "all", [F.desc("score"), F.asc("doc_id")])
    drawn = F.col("place") < F.floor(percent * F.col("n") / 100)
    able = able.select(*columns, F.when(drawn, F.col("place") + 1).alias("rank"))
    return able.union(found.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long")))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts; the others have no rank."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

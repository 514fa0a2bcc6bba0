"""Removal of passages that occur more than once in a corpus.

Every word starts a suffix of its text; suffixes with a long common beginning are
repeats. The corpus is far too large for one suffix tree, so suffixes are split by
a prefix of varying length: it ends with the smallest word n-gram near the
suffix's start. Neighbouring suffixes mostly end in the same n-gram and travel as
one segment, and n-grams found only once need no tree at all. Each remaining
group fits a task, which sorts its suffixes: the inner nodes of their tree are the
runs of suffixes that agree, and the deep ones are the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import texts_of, written
from opendata_spark.llm.words import gram_hashes, map_rows, utf8, word_hashes
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

GRAM = 8
GROUP = 5_000  # different segments that one task sorts together
CHUNK = 1 << 20


def segments_of(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of suffixes and closing n-gram of each segment of a text."""
    grams = gram_hashes(hashes, gram)
    width = window - gram + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = []
    for i in range(0, len(grams) - width + 1, CHUNK):
        near = np.lib.stride_tricks.sliding_window_view(grams[i : i + CHUNK + width - 1], width)
        at.append(near.argmin(axis=1) + np.arange(i, i + len(near)))
    closing = np.concatenate(at)
    starts = np.flatnonzero(np.diff(closing, prepend=-1))
    return starts, np.diff(starts, append=len(closing)), grams[closing[starts]].astype(np.int64)


def all_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``n`` and ``gram`` of every segment."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [segments_of(word_hashes(utf8(t)), window, gram) for t in frame["text"]]
            rows = np.repeat(np.arange(len(frame)), [len(p[0]) for p in parts])
            start, n, last = (np.concatenate([p[i] for p in parts]) if parts else [] for i in range(3))
            own = frame[["doc_id", "text_hash"]].iloc[rows].reset_index(drop=True)
            yield own.assign(start=start, n=n, gram=last)

    return texts.select(F.col("doc_id").cast("string"), "key.text_hash", "text").mapInPandas(
        found, "doc_id string, text_hash long, start long, n long, gram long"
    )


def deep_nodes(segments: list[bytes], counts: np.ndarray, window: int) -> list[np.ndarray]:
    """For each segment, which of its suffixes agree with another one in ``window`` words."""
    words = [word_hashes(s) for s in segments]
    suffixes = np.concatenate([np.lib.stride_tricks.sliding_window_view(w, window) for w in words])
    order = np.lexsort((suffixes[:, window // 2], suffixes[:, 0], gram_sums(suffixes)))
    ordered = suffixes[order]
    agree = (ordered[1:] == ordered[:-1]).all(axis=1)
    deep = np.zeros(len(suffixes), bool)
    deep[order[1:]] |= agree
    deep[order[:-1]] |= agree
    return np.split(deep, np.cumsum(counts)[:-1])


def gram_sums(suffixes: np.ndarray) -> np.ndarray:
    """One hash of each whole row, so that equal rows are neighbours once sorted."""
    total = np.zeros(len(suffixes), np.uint64)
    for column in suffixes.T:
        total = total * np.uint64(0xD6E8FEB86659FD93) + column
    return total


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def repeats_in_groups(segments: DataFrame, window: int) -> DataFrame:
    """``segment``, ``first`` and ``end`` of the repeated suffixes of segments that share their n-gram."""

    def trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = frame["gram"].to_numpy() == frame["gram"].iloc[-1] if len(frame) else np.zeros(0, bool)
            yield from tree(frame[~last])
            rest = frame[last]
        if rest is not None:
            yield from tree(rest)

    def tree(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        _, which, sizes = np.unique(rows["gram"].to_numpy(), return_inverse=True, return_counts=True)
        rows = rows[sizes[which] > 1]
        # Whole groups at a time, as many as make about one group of full size.
        cuts = np.flatnonzero(np.diff(rows["gram"].to_numpy())) + 1
        at = 0
        while at < len(rows):
            later = cuts[cuts > at]
            wide = later[later <= at + GROUP]
            end = int(wide[-1] if len(wide) and at + GROUP < len(rows) else later[0] if len(later) and at + GROUP < len(rows) else len(rows))
            part = rows.iloc[at:end]
            flags = deep_nodes(part["words"].to_list(), part["n"].to_numpy(), window)
            out = [(s, first, end) for s, f in zip(part["segment"], flags, strict=True) for first, end in runs(f)]
            if out:
                yield pd.DataFrame(out, columns=["segment", "first", "end"])
            at = end

    dealt = segments.select("gram", "segment", "n", "words").repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInPandas(trees, "segment binary, first long, end long")


def repeats_one_by_one(segments: DataFrame, window: int) -> DataFrame:
    """As ``repeats_in_groups``, for groups of any size: the prefix becomes the whole
    window, and suffixes are counted before they are shuffled."""

    def suffixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for segment, words in rows:
            parts = words.split()
            for i in range(len(parts) - window + 1):
                yield segment, i, hashlib.blake2b(b" ".join(parts[i : i + window]), digest_size=16).digest()

    single = map_rows(segments.select("segment", "words"), suffixes, "segment binary, first long, suffix binary")
    repeated = single.groupBy("suffix").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return single.join(repeated.select("suffix"), "suffix", "left_semi").select("segment", "first", (F.col("first") + 1).alias("end"))


def drop_repeated_passages(documents: DataFrame, window: int = 35, gram: int = GRAM) -> DataFrame:
    """Texts without the words of passages that occur more than once.

    A passage is ``window`` words in a row of ``documents`` (``doc_id``, ``text``). All
    its occurrences go, within one document too. Returns for each row ``key``,
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    one space. Null texts have no words; a row given twice repeats itself."""
    ship_package(documents.sparkSession)
    texts = texts_of(documents)
    id_type = documents.schema["doc_id"].dataType
    key = F.struct(F.col("doc_id").cast(id_type).alias("doc_id"), "text_hash").alias("key")

    segments = written(all_segments(texts, window, gram), "segments")
    shared = segments.groupBy("gram").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select("gram")
    # As a table of its own it is joined by its size, and a very common n-gram is split over several tasks.
    shared = written(shared, "shared-grams")
    wanted = segments.join(shared, "gram", "left_semi").select(key, F.struct("start", "n", "gram").alias("segment"))
    wanted = wanted.groupBy("key").agg(F.collect_set("segment").alias("segments"))

    def with_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text, own in rows:
            words = utf8(text).split()
            for s in own:
                part = b" ".join(words[s["start"] : s["start"] + s["n"] + window - 1])
                yield doc_id, text_hash, s["start"], s["n"], s["gram"], hashlib.blake2b(part, digest_size=16).digest(), part

    flat = texts.join(wanted, "key").select(F.col("doc_id").cast("string"), "key.text_hash", "text", "segments")
    schema = "doc_id string, text_hash long, start long, n long, gram long, segment binary, words binary"
    found = written(map_rows(flat, with_words, schema), "shared-segments")

    # Equal segments count once: a passage in every document is one row from here on.
    different = found.groupBy("segment").agg(
        F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("gram").alias("gram"), F.first("words").alias("words")
    )
    different = written(different, "different-segments")
    copied = different.where("copies > 1").select("segment", F.lit(0).cast("long").alias("first"), F.col("n").alias("end"))
    large = different.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > GROUP).select("gram")
    large = written(large, "large-groups")
    repeated = (
        copied.union(repeats_in_groups(different.join(large, "gram", "left_anti"), window))
        .union(repeats_one_by_one(different.join(large, "gram", "left_semi"), window))
        .groupBy("segment")
        .agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    )
    spans = (
        found.select(key, "segment", "start")
        .join(repeated, "segment")
        .select("key", F.explode(F.transform("runs", lambda r: F.struct(F.col("start") + r["first"], F.col("start") + r["end"] + window - 1))).alias("span"))
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )

    def without(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text, own in rows:
            words = utf8(text).split()
            keep = np.ones(len(words), bool)
            for start, end in (s.values() for s in own) if own is not None else ():
                keep[start:end] = False
            left = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
            yield doc_id, text_hash, len(words), len(words) - int(keep.sum()), left.decode("utf-8", "replace")

    flat = texts.join(spans, "key", "left").select(F.col("doc_id").cast("string"), "key.text_hash", "text", "spans")
    out = map_rows(flat, without, "doc_id string, text_hash long, n_words long, n_removed long, text string")
    return out.select(key, F.col("doc_id").cast(id_type).alias("doc_id"), "n_words", "n_removed", "text")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeated passages of 35 words cover, and the SHA-256 of the rest."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

"""Packing tokenised documents into sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces there are of each
length, and there are at most as many lengths as a sequence has tokens. So the
plan is made from that table of counts, however large the corpus is, and every
piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opendata_spark.llm.columns import written
from opendata_spark.llm.words import map_rows
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

CAPACITY = 1024
END = (2).to_bytes(4, "little")  # the id that closes every document
#: How this kind of vocabulary cuts text before it merges bytes.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space beyond what the regular expression engine can take in one match.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{100000,}")
Bin = tuple[int, ...]


class Uneven(Exception):
    """A word touches further white space, with which it could share a token."""


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers, from a byte-level vocabulary stored as ranks.

    A word's ids do not depend on its neighbours, so this dictionary keeps them by
    word (each with the space before it) for the next texts."""

    def __init__(self, ranks: dict[bytes, int], end_of_text: int, keep: int = 200_000):
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": end_of_text}
        )
        self.keep = keep

    def plain(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if "<|" in text else self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encoded(self, text: str) -> bytes:
        out, at = [], 0
        for gap in LONG_GAP.finditer(text):
            # Such a run is one piece, but for the last space before a word.
            ends = gap.end() == len(text) or text.startswith("<|endoftext|>", gap.end())
            end = gap.end() - (not ends)
            ids = self.encoding._encode_single_piece(text[gap.start() : end])
            out += [self.plain(text[at : gap.start()]), struct.pack(f"<{len(ids)}I", *ids)]
            at = end
        return b"".join([*out, self.plain(text[at:])])

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise Uneven
        ids = self[word] = self.encoded(f" {word}")
        return ids

    def ids(self, text: str) -> bytes:
        text = text.encode("utf-8", "replace").decode()
        if len(self) > self.keep:
            self.clear()
        first, *others = text.split(" ")
        if first[-1:].isspace() or (others and not first):
            return self.encoded(text)
        try:
            return self.encoded(first) + b"".join(map(self.__getitem__, others))
        except Uneven:
            return self.encoded(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """A file with a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, after a shorter first one if need be."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *[(s, capacity) for s in range(first, length, capacity)]]


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Bin, int]]:
    """Bins as (lengths of the pieces, number of such bins) for ``counts`` pieces of each length.

    Pieces above a third of the capacity go at most two to a bin: from the largest
    down, each takes the largest partner that still fits. The smaller ones follow
    from the largest down, each into the smallest gap that holds it. Equal pieces
    and equal bins are handled together, with the result of handling them singly."""
    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    gaps: dict[int, dict[Bin, int]] = defaultdict(lambda: defaultdict(int))
    while large:
        n = large[-1]
        at = bisect.bisect_right(large, capacity - n) - 1
        partner = large[at] if at >= 0 else None
        if partner is None or partner == n and left[n] == 1:
            # A single piece of its length looks for the next smaller partner.
            partner = large[at - 1] if partner == n and at > 0 else None
        if partner is None:
            many = left[n]
            gaps[capacity - n][(n,)] += many
        elif partner == n:
            many = left[n] // 2
            gaps[capacity - 2 * n][(n, n)] += many
            left[n] -= many
        else:
            many = min(left[n], left[partner])
            gaps[capacity - n - partner][(n, partner)] += many
            left[partner] -= many
        left[n] -= many
        large = [x for x in large if left[x]]
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g, bins in gaps.items() if g >= n and bins), default=capacity)
            if not gaps[gap]:
                gaps[gap][()] = -(-left[n] // (capacity // n))
            lengths, bins = gaps[gap].popitem()
            each = gap // n
            full, rest = divmod(left[n], each)
            full = min(full, bins)
            if full:
                gaps[gap - each * n][lengths + (n,) * each] += full
            if full < bins and rest:
                gaps[gap - rest * n][lengths + (n,) * rest] += 1
                full, left[n] = full + 1, left[n] - rest + each
            if full < bins:
                gaps[gap][lengths] += bins - full
            left[n] -= full * each
    return [(lengths, many) for bins in gaps.values() for lengths, many in sorted(bins.items()) if many]


def places(plan: list[tuple[Bin, int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, runs of ranks: (length, first rank, first bin, offset in the bin, number of bins)."""
    out, ranks, first_bin = [], defaultdict(int), 0
    for lengths, many in plan:
        offset = 0
        for n in lengths:
            out.append((n, ranks[n], first_bin, offset, many))
            ranks[n] += many
            offset += n
        first_bin += many
    return out


def tokenize(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    ``vocabulary`` is the file of ranks. Every document ends with the id 2, so an
    empty or null text is one piece of one token."""
    ship_package(documents.sparkSession)
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        if not hasattr(ranks, "encoder"):
            ranks.encoder = Encoder(ranks.value, len(ranks.value))
        for doc_id, text in rows:
            ids = ranks.encoder.ids(text or "") + END
            for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                own = ids[4 * start : 4 * (start + length)]
                row = doc_id, piece, start, length, zlib.crc32(own)
                yield (*row, np.frombuffer(own, "<i4")) if with_ids else row

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long"
    flat = documents.select(F.col("doc_id").cast("string"), "text")
    found = map_rows(flat, pieces, schema + ", ids array<int>" * with_ids)
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length``) with the ``sequence_id`` and ``offset`` of each.

    Pieces of a length are told apart by their part of the table and their order in
    it, so no task sees all pieces of a length. Repeated rows are packed as often as
    they occur; without pieces there are no sequences."""
    spark = pieces.sparkSession
    parts = written(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    order = Window.partitionBy("part", "length").orderBy(*[c for c in ("doc_id", "piece") if c in pieces.columns], "length")
    counts = parts.groupBy("length", "part").count()
    before = counts.withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    )
    # One row for each length: at most ``capacity``.
    totals = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    runs = places(plan_bins(totals, capacity))
    table = spark.createDataFrame(
        [(n, [(first, at, offset, many) for m, first, at, offset, many in runs if m == n]) for n in totals],
        "length long, runs array<struct<first:long,bin:long,offset:long,many:long>>",
    )
    ranked = (
        parts.withColumn("rank", F.row_number().over(order) - 1)
        .join(before.select("length", "part", "before"), ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(table), "length")
    )
    run = F.filter("runs", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") < r["first"] + r["many"]))[0]
    return (
        ranked.withColumn("run", run)
        .withColumn("sequence_id", F.col("run.bin") + F.col("rank") - F.col("run.first"))
        .select(*pieces.columns, "sequence_id", F.col("run.offset").alias("offset"))
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(tokenize(read_table(spark, tables_dir, "documents"), vocabulary))

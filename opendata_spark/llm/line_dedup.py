"""Removal of lines that many documents share.

Every line is normalised and hashed; a hash held by several documents marks
boilerplate, which stays only in the document with the smallest id. Texts are
put together again from the lines that remain, in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import WHITESPACE, ascii_lower, packed_documents, texts_of, written
from opendata_spark.sources.tables import read_table


def line_hash(line: Column) -> Column:
    """128 bits for a line without white space at its ends and with A-Z in lower case."""
    return F.unhex(F.md5(ascii_lower(F.btrim(line, F.lit(WHITESPACE))).cast("binary")))


def shared_lines(texts: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """The lines (``key``, ``position``) to drop.

    Lines travel as hashes. Each document counts once for a hash, and
    the counts are added up before the shuffle, so a line found in every
    document costs one row for each task."""
    lines = texts.select("key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.where(F.length(F.btrim("line", F.lit(WHITESPACE))) >= min_length)
    lines = lines.select("key", "position", line_hash(F.col("line")).alias("hash"))
    lines = written(lines, "line-hashes")
    counted = (
        lines.select("hash", F.col("key.doc_id").alias("doc_id"))
        .distinct()
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .select("hash", "keeper")
    )
    return (
        lines.join(counted, "hash")
        .where(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .select("key", "position")
    )


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted positions ``dropped``."""
    # One flag for each line up to the last dropped one: a lookup by position stays cheap in long texts.
    flags = F.flatten(
        F.transform(
            dropped,
            lambda p, i: F.concat(
                F.array_repeat(F.lit(False), p - F.when(i == 0, F.lit(-1)).otherwise(F.get(dropped, i - 1)) - 1),
                F.array(F.lit(True)),
            ),
        )
    )
    entries = F.arrays_zip(F.split(text, "\n").alias("line"), flags.alias("drop"))
    kept = F.filter(entries, lambda e: ~F.coalesce(e["drop"], F.lit(False)))
    return F.array_join(F.transform(kept, lambda e: e["line"]), "\n")


def dropped_positions(texts: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """For each ``key`` that loses lines, their sorted positions as ``dropped``."""
    lines = shared_lines(texts, min_documents, min_length)
    return lines.groupBy("key").agg(F.array_sort(F.collect_set("position")).alias("dropped"))


def clean_documents(documents: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """``documents`` with all their columns, and without the lines that ``drop_shared_lines`` drops.

    Documents that lose all their words go: of exact copies, one stays."""
    joined = packed_documents(documents).join(dropped_positions(texts_of(documents), min_documents, min_length), "key", "left")
    left = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(without_lines(F.col("document.text"), F.col("dropped")))
    joined = joined.select("document", "dropped", left.alias("left"))
    joined = joined.where(F.col("dropped").isNull() | (F.btrim("left", F.lit(WHITESPACE)) != ""))
    return joined.select(*[F.col("left").alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c) for c in documents.columns])


def drop_shared_lines(documents: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """Texts without the lines that at least ``min_documents`` documents share.

    Takes ``doc_id`` and ``text`` of ``documents`` and returns, for each row,
    ``key``, ``doc_id``, ``text`` (what is left), ``n_lines`` (before) and
    ``n_dropped``. Lines are compared without outer white space and with A-Z in
    lower case; those of fewer than ``min_length`` characters always stay. The
    smallest id that holds a shared line keeps all its occurrences. A null text
    is one empty line. Rows that repeat an id count as one document; if null ids
    alone hold a line, they keep it."""
    texts = texts_of(documents)
    dropped = dropped_positions(texts, min_documents, min_length)
    joined = texts.join(dropped, "key", "left")
    return joined.select(
        "key",
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(without_lines(F.col("text"), F.col("dropped")))
        .alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents already hold, and
    the SHA-256 of the text that is left."""
    found = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

"""Column expressions and small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opendata_spark.session import run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITESPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    # lower() is several times faster than translate(), and the same where every character is one byte long.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def document_key(text: Column | None = None) -> Column:
    """Identifies a row by its ``doc_id`` and text, so that rows which repeat an
    id with another text stay apart and a null id is a key like any other."""
    return F.struct(F.col("doc_id"), F.xxhash64(F.col("text") if text is None else text).alias("text_hash"))


def texts_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone (a null text is an empty one), with the ``key`` of each row."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", document_key())


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's shared folder and read again.

    Later steps read the table instead of computing it anew, also after an
    executor is lost."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_order(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with the ``place`` of each in its ``group``, from 0 by ``order``, and the number ``n`` of rows in it.

    Rows are dealt to tasks in ranges, so a group of any size is spread over them; a
    place is then a row's number in its task plus the sizes of the parts before."""
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = written(dealt.withColumn("row", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("row", 33).alias("part")
    parts = dealt.groupBy(group, part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("own"))
    whole = Window.partitionBy(group)
    shift = F.sum("own").over(whole.orderBy("part")) - F.col("own") - F.col("first")
    # One row for each group and task, as a written table: joined without a shuffle of the rows if small.
    before = written(parts.select(group, "part", shift.alias("shift"), F.sum("own").over(whole).alias("n")), "order-parts")
    placed = dealt.select("*", part).join(before, [group, "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def with_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row for each ``key`` and the number ``held`` of its rows.

    At most a thousand keys can hold more than a thousandth of all rows each. Their
    facts are broadcast, so that no task gets all rows of such a key."""
    common = F.col("held") * 1000 > (facts.agg(F.sum("held")).first()[0] or 0)
    hot, others = facts.where(common).drop("held"), facts.where(~common).drop("held")
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(others, key)
    return rows.join(F.broadcast(hot), key).unionByName(rest)


def packed_documents(documents: DataFrame) -> DataFrame:
    """The ``key`` of each row and the whole row as ``document``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    return documents.select(document_key(F.coalesce("text", F.lit(""))).alias("key"), whole)


def drop_documents(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose key is not in ``dropped`` (``key``).

    The keys are written first, so that Spark knows their size: if they are few, no document is shuffled."""
    gone = written(dropped.select("key").distinct(), "dropped-documents")
    return packed_documents(documents).join(gone, "key", "left_anti").select("document.*")

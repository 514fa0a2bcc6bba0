"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold, from its id alone; a null id has none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, most_chars: int) -> list:
    """At most ``most`` rows (``text``, ``label``) of the documents with a label of 0 or 1 where ``usable`` holds.

    The rows are chosen by a hash of their id, and the same on every run. Texts that
    are longer than ``most_chars`` are left out here, to bound the size of the sample."""
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    marked = marked.where(usable).groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = documents.select("doc_id", "text").where((F.length("text") > 0) & (F.length("text") <= most_chars))
    order = F.xxhash64("doc_id")
    # Only ids are shuffled to find the sample; its texts are then picked out of a scan.
    chosen = texts.select("doc_id").distinct().join(marked, "doc_id").orderBy(order, "doc_id").limit(most)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "text").limit(most).select("text", "label").collect()

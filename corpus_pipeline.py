"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: texts that the quality rules
reject go, shared lines go, one document of each group of near copies stays,
documents that hold benchmark passages go, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm import decontamination, line_dedup, packing, quality_rules, similarity_join
from opendata_spark.llm.columns import drop_documents, written
from opendata_spark.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others hold already; those that have no others go."""
    docs = line_dedup.clean_documents(docs)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, which share four fifths of their five-word runs."""
    found = similarity_join.similar_documents(docs, n=5, percent=80)
    return drop_documents(docs, found.where(~F.col("component_id").eqNullSafe(F.col("doc_id"))))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_documents(docs, found.where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack(packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_shared_lines),
    ("near copies", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

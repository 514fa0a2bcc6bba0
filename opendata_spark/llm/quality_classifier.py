"""Text quality by the votes of the nearest labelled texts.

A text is described by how often each pair of character classes occurs and how
much of it repeats. Latent semantic analysis of the labelled texts turns that
into short vectors. The labelled vectors go to every task; each document is
compared with all of them, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.labelled import fold, labelled_sample
from opendata_spark.llm.quality_rules import repeated_word_count
from opendata_spark.llm.words import utf8
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

CLASSES = 24


def _character_classes() -> np.ndarray:
    """Letters by case, digits, line ends, other white space, bytes beyond ASCII, and groups of punctuation."""
    out = np.zeros(256, np.int64)
    for number, members in enumerate(
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t\r\x0b\x0c", b".", b",", b"!", b"?", b"'\"", b"-_",
         b"()[]{}", b":;", b"/\\", b"@", b"#", b"*", b"$", b"%", b"&", b"|", b"<>=+~^`"), 1
    ):
        out[list(members)] = number
    out[128:] = 22
    out[:9] = 23
    return out


CLASS_OF = _character_classes()


def features(text: str | None) -> np.ndarray:
    """Shares of the pairs of character classes, as square roots, then the repeated share of the words."""
    data = utf8(text)
    codes = CLASS_OF[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(codes[:-1] * CLASSES + codes[1:], minlength=CLASSES * CLASSES) if len(codes) > 1 else np.zeros(CLASSES**2)
    repeated = repeated_word_count(data) / max(1, len(data.split()))
    return np.append(np.sqrt(pairs / max(1, pairs.sum())), repeated)


@dataclass(frozen=True)
class Neighbours:
    """Labelled texts as unit vectors, and how to bring other texts into their space."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    def place(self, rows: np.ndarray) -> np.ndarray:
        flat = (rows - self.centre) @ self.axes
        return flat / np.maximum(np.linalg.norm(flat, axis=1, keepdims=True), 1e-12)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        cosines = self.place(rows) @ self.vectors.T
        k = min(self.nearest, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 8
        return np.clip((weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def fit_neighbours(sample: list, dimensions: int = 24, nearest: int = 15) -> Neighbours:
    """``sample`` has rows (text, label); without any, every score is 0.5."""
    rows = np.stack([features(text) for text, _ in sample]) if sample else np.zeros((0, CLASSES**2 + 1))
    centre = rows.mean(axis=0) if sample else np.zeros(rows.shape[1])
    axes = np.linalg.svd(rows - centre, full_matrices=False)[2][:dimensions].T if sample else np.zeros((rows.shape[1], 1))
    model = Neighbours(centre, axes, np.zeros((0, 0)), np.array([label for _, label in sample], float), nearest)
    return Neighbours(centre, axes, model.place(rows), model.labels, nearest)


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most: int = 4000, most_chars: int = 20_000, block: int = 256) -> DataFrame:
    """Quality of each row of ``documents``: ``doc_id``, ``held_out`` and ``score`` (0 to 1, higher is better).

    Learns from at most ``most`` rows of ``labels`` (``doc_id``, ``quality``) outside the
    fold ``held_out``. Null and empty texts are scored like any others."""
    spark = documents.sparkSession
    ship_package(spark)
    sample = labelled_sample(documents, labels, "quality", fold(folds) != held_out, most, most_chars)
    model = spark.sparkContext.broadcast(fit_neighbours(sample))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), block):
                part = frame.iloc[i : i + block]
                yield part[["doc_id"]].assign(score=model.value.scores(np.stack([features(t) for t in part["text"]])))

    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(scored, "doc_id string, score double")
    found = found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
    return found.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and 1 where it reaches 0.3."""
    found = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

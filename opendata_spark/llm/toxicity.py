"""Toxic documents, learned from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is. Each
sentence gets a probability from its words, and the document the noisy-or of
them. Fitting that to document labels teaches the model which sentences offend,
so it can point at them. What a sentence without telling words would score counts
once for a document, not for each sentence, so length alone makes no text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.labelled import fold, labelled_sample
from opendata_spark.llm.words import map_rows, utf8, word_hashes
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
OUTSIDE_WORDS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(128)) + bytes(range(128, 256))


def sentences(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split(text or "") if s.strip()]


def words_by_sentence(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words, in lower case and without punctuation, and the sentence of each."""
    parts = [utf8(s.lower()).translate(OUTSIDE_WORDS) for s in sentences(text)]
    return word_hashes(b" ".join(parts)), np.repeat(np.arange(len(parts)), [len(p.split()) for p in parts])


@dataclass(frozen=True)
class SentenceModel:
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def document(self, text: str | None) -> tuple[float, list[tuple[int, float]]]:
        """The noisy-or of the sentences, with one bias for all, and the place and score of those more toxic than not."""
        found, sentence = words_by_sentence(text)
        if not len(found):
            return 0.0, []
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        known = self.words[at] == found
        total = self.bias + np.bincount(sentence[known], self.weights[at[known]], sentence[-1] + 1)
        scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        clean = np.log1p(np.exp(self.bias)) * (len(total) - 1) - np.logaddexp(0, total).sum()
        return float(-np.expm1(clean)), [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= 0.5)]


def telling_words(seen: list[np.ndarray], toxic: np.ndarray, least: float) -> np.ndarray:
    """Words whose documents are toxic more often than chance allows, by ``least`` standard
    deviations, and that a hundredth of the toxic documents hold."""
    words, at = np.unique(np.concatenate(seen), return_inverse=True) if seen else (np.zeros(0, np.uint64), np.zeros(0, int))
    label = np.repeat(toxic, [len(s) for s in seen])
    total, hits = np.bincount(at, minlength=len(words)), np.bincount(at, label, len(words))
    share = toxic.mean() if len(toxic) else 0.0
    return words[(hits - total * share > least * np.sqrt(total * share * (1 - share) + 1e-9)) & (hits >= max(4, toxic.sum() / 100))]


def fit_sentences(sample: list, rounds: int = 1000, rate: float = 1.0, decay: float = 1e-5, least: float = 5.0) -> SentenceModel:
    """Fits word weights to document labels; ``sample`` has rows (text, label).

    Only ``telling_words`` get a weight, of 0 at least: the others would fit chance."""
    texts = [words_by_sentence(text) for text, _ in sample]
    kept = [i for i, (found, _) in enumerate(texts) if len(found)]
    texts, toxic = [texts[i] for i in kept], np.array([sample[i][1] for i in kept], float)
    words = telling_words([np.unique(found) for found, _ in texts], toxic, least)
    if not len(words):
        return SentenceModel(np.zeros(1, np.uint64), np.zeros(1), -7.0)
    sizes = np.array([sentence[-1] + 1 for _, sentence in texts])
    sentence = np.concatenate([s + before for (_, s), before in zip(texts, np.cumsum(sizes) - sizes, strict=True)])
    found = np.concatenate([found for found, _ in texts])
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    sentence, at = sentence[words[at] == found], at[words[at] == found]
    document = np.repeat(np.arange(len(sizes)), sizes)
    weights, bias = np.zeros(len(words)), -7.0
    speed, bias_speed = np.full(len(words), 1e-8), 1e-8
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, weights[at], len(document)), -30, 30)))
        plain = 1 / (1 + np.exp(-bias))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(sizes)) - (sizes - 1) * np.log1p(-plain))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) / len(sizes)
        slope = pull[document] * p
        step = np.bincount(at, slope[sentence], len(words)) + decay * weights
        speed += step**2
        weights = np.maximum(weights - rate * step / np.sqrt(speed), 0)
        bias_step = slope.sum() - (pull * (sizes - 1)).sum() * plain
        bias_speed += bias_step**2
        bias -= 0.1 * bias_step / np.sqrt(bias_speed)
    return SentenceModel(words, weights, float(bias))


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, most: int = 4000, most_chars: int = 20_000) -> DataFrame:
    """Toxicity of each row of ``documents``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``sentences``.

    ``sentences`` lists the offending ones by their place among the text's sentences,
    with their scores. Learns from at most ``most`` rows of ``labels`` (``doc_id``,
    ``toxic``) outside the fold ``held_out``. Texts without sentences score 0."""
    spark = documents.sparkSession
    ship_package(spark)
    sample = labelled_sample(documents, labels, "toxic", fold(folds) != held_out, most, most_chars)
    model = spark.sparkContext.broadcast(fit_sentences(sample))

    def scored(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            score, offending = model.value.document(text)
            yield doc_id, score, [{"place": i, "score": s} for i, s in offending]

    flat = documents.select(F.col("doc_id").cast("string"), "text")
    found = map_rows(flat, scored, "doc_id string, score double, sentences array<struct<place:int,score:double>>")
    found = found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
    return found.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score", "sentences")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, 1 where it reaches 0.3, and its number of offending sentences."""
    found = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("sentences").cast("long").alias("n_sentences")
    )

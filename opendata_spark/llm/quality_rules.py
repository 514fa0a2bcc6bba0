"""Quality rules for texts, applied as a cascade.

Each rule rejects a text or passes it on to the next. What a rule costs and how
much it rejects is measured on a sample first; the rules then run in the order
of texts rejected for each second, so that most bad texts meet few rules. The
order changes the time only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import texts_of
from opendata_spark.llm.words import IS_SPACE, gram_hashes, map_rows, utf8, word_hashes
from opendata_spark.session import ship_package
from opendata_spark.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MARKS = re.compile(rb"[!?]{2,}")


def word_count(data: bytes) -> int:
    return len(data.split())


def symbol_count(data: bytes) -> int:
    return int(IS_SYMBOL[np.frombuffer(data, np.uint8)].sum())


def repeated_line_count(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def repeated_word_count(data: bytes, n: int = 3) -> int:
    """Words inside runs of ``n`` words that occur more than once in the text."""
    grams = gram_hashes(word_hashes(data), n)
    if not len(grams):
        return 0
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(grams) + n - 1, bool)
    for i in range(n):
        covered[i : i + len(grams)] |= repeated
    return int(covered.sum())


def measures(data: bytes) -> tuple[int, int, int, int, int]:
    """The values named in ``MEASURES``."""
    codes = np.frombuffer(data, np.uint8)
    characters = int((~IS_SPACE[codes] & ((codes & 0xC0) != 0x80)).sum())
    return word_count(data), characters, symbol_count(data), repeated_line_count(data), repeated_word_count(data)


def too_short(data: bytes) -> bool:
    return word_count(data) < 50


def repetitive(data: bytes) -> bool:
    return 100 * repeated_word_count(data) > 50 * word_count(data)


def full_of_symbols(data: bytes) -> bool:
    """Markup, tables and broken text: over one symbol for each five words."""
    return 5 * symbol_count(data) > word_count(data)


def shouting(data: bytes) -> bool:
    """Over a tenth of the words end in several exclamation or question marks."""
    return 10 * len(MARKS.findall(data)) > word_count(data)


def repeated_lines(data: bytes) -> bool:
    return 10 * repeated_line_count(data) > 3 * (data.count(b"\n") + 1)


RULES: dict[str, Callable[[bytes], bool]] = {
    "too_short": too_short,
    "repetitive": repetitive,
    "full_of_symbols": full_of_symbols,
    "shouting": shouting,
    "repeated_lines": repeated_lines,
}


def cascade_order(texts: DataFrame, rules: dict[str, Callable[[bytes], bool]], sample_rows: int = 1000) -> list[str]:
    """The rules' names, most rejections for a second first, as measured on ``sample_rows`` rows."""

    def measured(rows: Iterator[tuple]) -> Iterator[tuple]:
        data = [utf8(text) for (text,) in rows]
        for name, rejects in rules.items():
            began = time.perf_counter()
            yield name, float(sum(map(rejects, data))), time.perf_counter() - began

    sample = texts.select("text").limit(sample_rows)
    found = map_rows(sample, measured, "name string, rejected double, seconds double")
    per_second = F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))
    rates = {r["name"]: r["rate"] for r in found.groupBy("name").agg(per_second.alias("rate")).collect()}
    return sorted(rules, key=lambda name: -rates.get(name, 0.0))


def judge_quality(
    documents: DataFrame, rules: dict[str, Callable[[bytes], bool]] | None = None, sample_rows: int = 1000
) -> DataFrame:
    """Verdict of the cascade for each row of ``documents`` (``doc_id``, ``text``).

    Returns ``key``, ``doc_id``, the ``MEASURES`` of the text and ``rejected_by``,
    the first rule of the cascade that rejects it, or null. A null text is an empty
    one. Every row gets its own verdict, repeated or not."""
    rules = RULES if rules is None else rules
    ship_package(documents.sparkSession)
    texts = texts_of(documents)
    order = [(name, rules[name]) for name in cascade_order(texts, rules, sample_rows)]

    def verdicts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            data = utf8(text)
            yield doc_id, text_hash, *measures(data), next((name for name, rejects in order if rejects(data)), None)

    flat = texts.select(F.col("doc_id").cast("string"), "key.text_hash", "text")
    found = map_rows(flat, verdicts, f"doc_id string, text_hash long, {MEASURES}, rejected_by string")
    found = found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
    return found.withColumn("key", F.struct("doc_id", "text_hash")).drop("text_hash")


def keep_good(documents: DataFrame, rules: dict[str, Callable[[bytes], bool]] | None = None, sample_rows: int = 1000) -> DataFrame:
    """The rows of ``documents``, with all their columns, that no rule rejects.

    Each text leaves the cascade at the first rule that rejects it; nothing is shuffled."""
    rules = RULES if rules is None else rules
    ship_package(documents.sparkSession)
    order = [rules[name] for name in cascade_order(texts_of(documents), rules, sample_rows)]
    names = documents.columns
    place = names.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (utf8(text) for text in batch.column(place).to_pylist())
            good = batch.filter(pa.array([not any(rejects(data) for rejects in order) for data in texts], pa.bool_()))
            yield pa.RecordBatch.from_arrays(good.columns, names)

    # Numbers as names on the way in: mapInArrow cannot take a name with a dot.
    return documents.toDF(*map(str, range(len(names)))).mapInArrow(kept, documents.schema)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: word and character counts, symbols, repeated lines and words,
    whether it fails the basic limits, and whether the whole cascade keeps it."""
    found = judge_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id",
        *[part.split()[0] for part in MEASURES.split(", ")],
        failed.alias("base_failed"),
        (~failed & F.col("rejected_by").isNull()).alias("kept"),
    )

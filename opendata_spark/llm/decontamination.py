"""Benchmark decontamination: training documents that contain benchmark passages.

Winnowing picks few fingerprints from a text: the smallest of the word k-gram
hashes in each sliding window. Two texts that share a span of ``window`` words
always share a fingerprint, so joining fingerprints finds every document worth a
closer look. For those, each shared window of words is then located, and the
windows together give the words that the benchmark covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.llm.columns import ascii_lower, texts_of, written
from opendata_spark.sources.tables import read_table

WINDOW = 13
GRAM = 8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in lower case: runs of digits, letters a-z and characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def shifted(array: str, ahead: int, join) -> Column:
    """``join`` of each element and the one ``ahead`` places after it (null beyond the end)."""
    return F.zip_with(array, F.slice(array, ahead + 1, F.size(array)), join)


def reaches(n: int) -> list[int]:
    """Offsets that join ``n`` neighbours, each pass over what the last one joined: 6 gives 1, 2, 2."""
    done, out = 1, []
    while done < n:
        out.append(min(done, n - done))
        done += out[-1]
    return out


def with_fingerprints(words: DataFrame, window: int, gram: int, short: list[int]) -> DataFrame:
    """``words`` with ``n_words`` and, in place of the words, ``fingerprints``: the winnowed grams of each text, and for the
    benchmark items of fewer words than ``window`` (their lengths are ``short``)
    every gram of that length."""
    out = words.withColumn("grams", F.col("words")).withColumn("n_words", F.size("words").cast("long"))
    if not short:
        out = out.drop("words")
    for ahead in reaches(gram):
        out = out.withColumn("grams", shifted("grams", ahead, lambda a, b: F.xxhash64(a, b)))
    for ahead in reaches(window - gram + 1):
        out = out.withColumn("grams", shifted("grams", ahead, lambda a, b: F.least(a, b)))

    def every_gram(n: int) -> Column:
        return F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + j) for j in range(1, n)]))

    whole = F.slice("grams", 1, F.greatest(F.col("n_words").cast("int") - (window - 1), F.lit(0)))
    fingerprints = F.array_distinct(F.concat(whole, *[every_gram(n) for n in short]))
    return out.withColumn("fingerprints", fingerprints).drop("grams", "words")


def windows_of(words: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for each run of words of the given lengths: its ``start``, ``length`` and
    ``window``, 96 bits of hash that stand for its words."""

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        found = F.transform(
            starts,
            lambda i: F.struct(
                i.alias("start"), F.lit(n).alias("length"), F.array_join(F.slice("words", i + 1, n), " ").alias("text")
            ),
        )
        return F.when(F.size("words") >= n, found).otherwise(F.array())

    others = [c for c in words.columns if c != "words"]
    return (
        words.select(*others, F.explode(F.concat(*[runs(n) for n in lengths])).alias("run"))
        .select(*others, "run.start", "run.length", F.struct(F.xxhash64("run.text"), F.hash("run.text")).alias("window"))
    )


def covered_words(spans: Column) -> Column:
    """Number of positions inside at least one of the sorted spans (start, end)."""
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return F.aggregate(
        spans,
        empty,
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["covered"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0))).alias("covered"),
        ),
        lambda done: done["covered"],
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM, min_share: float = 0.05
) -> DataFrame:
    """Benchmark passages in ``documents`` (``doc_id``, ``text``).

    ``benchmark`` has ``item_id`` and ``text``. A passage is ``window`` words in a
    row of an item, or the whole item if it has fewer. Returns for each document
    row ``key``, ``doc_id``, ``n_words``, ``spans`` (word positions start and end of
    each passage found, sorted), ``n_hit`` (words inside any of them), ``item_ids``
    (items whose passages occur; sorted as text) and ``contaminated``: a hit, and
    hits cover at least ``min_share`` of the words. Null and empty texts have no
    words and no hits; so has everything when the benchmark is empty. Items
    without an id count as found but are not listed."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words_of(F.coalesce("text", F.lit(""))).alias("words")
    ).where(F.size("words") > 0)
    # At most window - 1 numbers.
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < window).distinct().collect())
    passages = windows_of(items.where(F.size("words") >= window), [window])
    for n in short:
        passages = passages.union(windows_of(items.where(F.size("words") == n), [n]))
    # Written tables have a known size: the joins below broadcast them if they are small, and only then.
    passages = written(passages.select("window", "item_id").distinct(), "benchmark-passages")
    known = written(
        with_fingerprints(items, window, gram, short)
        .select(F.explode("fingerprints").alias("fingerprint"))
        .distinct()
        .withColumn("known", F.lit(True)),
        "benchmark-fingerprints",
    )

    texts = texts_of(documents)
    words = texts.select("key", words_of(F.col("text")).alias("words"))
    screened = (
        with_fingerprints(words, window, gram, short)
        .select("key", "n_words", F.explode_outer("fingerprints").alias("fingerprint"))
        .join(known, "fingerprint", "left")
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("known"), F.lit(False)).alias("suspect"))
    )
    screened = written(screened, "decontamination-screen")

    suspects = written(screened.where("suspect").select("key"), "decontamination-suspects")
    suspects = texts.join(suspects, "key", "left_semi")
    found = windows_of(suspects.select("key", words_of(F.col("text")).alias("words")), [*short, window])
    found = written(found.join(passages.select("window").distinct(), "window", "left_semi"), "decontamination-hits")
    spans = found.groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans")
    )
    item_ids = (
        found.select("key", "window")
        .distinct()
        .join(passages, "window")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long")
    return (
        texts.select("key", "doc_id")
        .join(screened.select("key", "n_words"), "key", "left")
        .join(spans.join(item_ids, "key"), "key", "left")
        .select(
            "key",
            "doc_id",
            "n_words",
            F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit >= F.col("n_words") * min_share)).alias("contaminated"),
        )
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found (their
    number and a digest of their ids), and whether the document is contaminated."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )

"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Weak supervision, in DataFrame operations throughout. Strict patterns find what is
certain; looser ones propose further spans. Three labelers vote on every span: its
form, a gazetteer, and the words before it. Expectation-maximisation estimates how
reliable each labeler is from their agreement alone, and a logistic model of the
votes, fitted to those estimates, decides about the proposed spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opendata_spark.llm.columns import texts_of, written
from opendata_spark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# A match may start where a run starts, or where the last match ended: long runs are then read only once.
LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
DIGITS = r"(?:(?<![0-9])|\G)[0-9]++"
STRICT = {
    "email": LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": DIGITS + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": LOCAL + r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z.-])",
}
#: Common top-level domains, first digits of card issuers, and area codes that are never given out.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|ch|de|fr|es|it|at|uk|eu)$",
    "ip": r"^(?!0|127|255)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+|\(?(?!000|555|[01])[0-9]{3})",
}
#: Words that announce each kind.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
}
VOTES = ("form", "listed", "announced")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a short run of digits passes the check of card numbers."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(F.filter(backwards, lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    count = F.length(digits_of(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        "card": F.when(count.between(14, 19), luhn(digits_of(value))).otherwise(False),
        "phone": count.between(10, 15),
    }[kind]


def matches(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """``start`` and ``end`` (code points) of each match, its ``value`` and the text ``before`` it."""
    hint = {"email": "@" if pattern == STRICT["email"] else "at", "ip": ".", "card": "", "phone": ""}[kind]
    found = texts.where(F.contains("text", F.lit(hint))) if hint else texts
    found = found.select("key", "text", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"))
    found = found.where(F.size("values") > 0)
    between = F.transform(F.split("text", pattern), lambda part: F.struct(F.length(part).alias("length"), F.right(part, F.lit(30)).alias("before")))
    rows = found.select("key", F.posexplode(F.arrays_zip(between.alias("part"), F.col("values").alias("value"))).alias("place", "match"))
    rows = rows.where("match.value is not null").select("key", "place", "match.part.length", "match.part.before", "match.value")
    # A row given twice has its matches once.
    rows = rows.repartition("key").dropDuplicates(["key", "place"])
    # A card pattern takes any number; the short ones only move the places of the others.
    end = F.sum(F.col("length") + F.length("value")).over(Window.partitionBy("key").orderBy("place"))
    rows = rows.withColumn("end", end.cast("long"))
    return rows.select("key", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value", "before")


def estimate_votes(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data for each pattern of votes, by expectation-maximisation."""
    n = len(next(iter(counts), ()))
    share, right, wrong = 0.5, [0.8] * n, [0.2] * n
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes = share * math.prod(r if v else 1 - r for v, r in zip(votes, right, strict=True))
            no = (1 - share) * math.prod(w if v else 1 - w for v, w in zip(votes, wrong, strict=True))
            chance[votes] = yes / (yes + no)
        total, yes = sum(counts.values()), sum(c * chance[v] for v, c in counts.items())
        share = (yes + 1) / (total + 2)
        right = [(sum(c * chance[v] for v, c in counts.items() if v[i]) + 4) / (yes + 5) for i in range(n)]
        wrong = [(sum(c * (1 - chance[v]) for v, c in counts.items() if v[i]) + 1) / (total - yes + 5) for i in range(n)]
    return chance


def fit_votes(counts: dict[tuple[int, ...], float], chance: dict[tuple[int, ...], float], rounds: int = 500) -> list[float]:
    """Bias and weights of a logistic model of the votes, fitted to their estimated chances."""
    weights, total = [0.0] * (1 + len(next(iter(counts), ()))), sum(counts.values()) or 1.0
    for _ in range(rounds):
        slope = [0.01 * w for w in weights]
        for votes, count in counts.items():
            row = (1, *votes)
            p = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, row, strict=True))))
            slope = [s + x * count / total * (p - chance[votes]) for s, x in zip(slope, row, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Spans of personal data in ``documents`` (``doc_id``, ``text``), one row each.

    Returns ``key``, ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``strict`` (found by a strict pattern) and ``probability``. Spans of strict patterns
    always stay; a proposed one stays if it touches none of them and reaches
    ``least``. Null and empty texts have none; a row given twice has its spans once."""
    texts = texts_of(documents).select("key", "text")
    found = [(k, p, True) for k, p in STRICT.items()] + [(k, p, False) for k, p in LOOSE.items()]
    spans = []
    for kind, pattern, strict in found:
        rows = matches(texts, kind, pattern)
        form = well_formed(kind, F.col("value"))
        rows = rows.where(form) if strict else rows
        spans.append(
            rows.withColumn("strict", F.lit(strict))
            .withColumn("form", (form if strict else F.lit(False)).cast("int"))
            .withColumn("listed", F.col("value").rlike(GAZETTEER[kind]).cast("int"))
            .withColumn("announced", F.col("before").rlike(CONTEXT[kind]).cast("int"))
            .drop("value", "before")
        )
    voted = written(reduce(DataFrame.union, spans).distinct(), "personal-data-votes")

    # At most one row for each kind and pattern of votes.
    counts: dict[str, dict[tuple[int, ...], float]] = defaultdict(dict)
    for r in voted.groupBy("kind", *VOTES).count().collect():
        counts[r["kind"]][tuple(r[v] for v in VOTES)] = float(r["count"])
    score = F.lit(0.0)
    for kind, own in counts.items():
        bias, *weights = fit_votes(own, estimate_votes(own))
        total = reduce(lambda a, b: a + b, [F.col(v) * w for v, w in zip(VOTES, weights, strict=True)], F.lit(bias))
        score = F.when(F.col("kind") == kind, 1 / (1 + F.exp(-total))).otherwise(score)

    order = Window.partitionBy("key").orderBy("start", F.desc("strict"), "end")
    before = F.max(F.when(F.col("strict"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("strict"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return (
        voted.withColumn("probability", score)
        .withColumn("free", free)
        .where(F.col("strict") | (F.col("free") & (F.col("probability") >= least)))
        .select("key", "kind", "start", "end", "strict", "probability")
    )


def listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many spans of each kind the strict patterns find, a digest of them, and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "end")
    spans = find_personal_data(documents).groupBy("key").agg(
        *[F.sum((F.col("strict") & (F.col("kind") == k)).cast("long")).alias(f"n_{k}") for k in KINDS],
        F.collect_list(F.when(F.col("strict"), span)).alias("strict"),
        F.collect_list(span).alias("every"),
    )
    return (
        texts_of(documents)
        .select("key", "doc_id")
        .join(spans, "key", "left")
        .select(
            "doc_id",
            *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
            F.sha2(F.coalesce(listed(F.col("strict")), F.lit("")).cast("binary"), 256).alias("base_sha256"),
            F.coalesce(listed(F.col("every")), F.lit("")).alias("spans"),
        )
    )

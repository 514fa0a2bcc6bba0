"""Code normalisation of whole tables: canton codes from raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opendata_spark.functions import cantons as C
from opendata_spark.operators.profile import rounded_percent


def normalise_cantons(df: DataFrame, column: str, mode: str = "strict") -> DataFrame:
    """``df`` with normalized_code, normalized_abbreviation and normalized_name
    added; ``mode`` is 'strict' (codes, abbreviations, names, country words) or
    'extended' (also leading zeros, folded accents and alternative names)."""
    abbr = C.strict_abbreviation(column) if mode == "strict" else C.extended_abbreviation(column)
    return df.select("*", *C.describe_abbreviation(abbr))


def canton_value_summary(df: DataFrame, column: str, mode: str = "strict") -> DataFrame:
    """One row per distinct raw value (NULL included): rows and the match.
    Values are counted first, so matching runs once per distinct value."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return normalise_cantons(counts, column, mode)


def match_report(summary: DataFrame) -> DataFrame:
    """Matched rows and their percentage of all rows, from a value summary."""
    matched = F.sum(F.when(F.col("normalized_abbreviation").isNotNull(), F.col("rows")).otherwise(0))
    total = F.sum("rows")
    return summary.agg(matched.cast("long").alias("matched_rows"), total.cast("long").alias("rows")).withColumn(
        "match_percent", rounded_percent(F.col("matched_rows"), F.col("rows"))
    )

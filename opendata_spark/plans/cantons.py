"""Jobs that match raw canton text to the canton code list and rank cantons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opendata_spark.functions import cantons as C
from opendata_spark.functions.columns import number_or_null
from opendata_spark.operators import aggregate as A
from opendata_spark.operators.codes import match_report, normalise_cantons
from opendata_spark.session import run_folder
from opendata_spark.sources.tables import read_table


# The strict alias table (alias, abbreviation) and the code list as SQL rows.
STRICT_ALIASES_SQL = ", ".join(f"('{alias}', '{abbr}')" for alias, abbr in C.strict_aliases().items())
CANTON_LIST_SQL = ", ".join(f"('{abbr}', '{code}', '{name}')" for code, abbr, name in C.CANTONS) + ", ('CH', 'CH', 'Switzerland')"

NORMALIZE_CANTON_CODES_SQL = f"""
WITH a(alias, abbr) AS (VALUES {STRICT_ALIASES_SQL}),
l(abbr, code, name) AS (VALUES {CANTON_LIST_SQL}),
v AS (SELECT canton, COUNT(*) AS rows FROM observations GROUP BY canton)
SELECT v.canton, v.rows, l.code AS normalized_code, a.abbr AS normalized_abbreviation, l.name AS normalized_name
FROM v LEFT JOIN a ON upper(trim(v.canton, ' ')) = a.alias LEFT JOIN l ON l.abbr = a.abbr
"""


def normalize_canton_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with normalised canton code, abbreviation and name (strict rules),
    written with a match report; returns the per-value summary."""
    obs = read_table(spark, tables_dir, "observations")
    path = run_folder(spark, "normalize_canton_codes")
    normalise_cantons(obs, "canton").write.mode("errorifexists").parquet(f"{path}/table")
    written = spark.read.parquet(f"{path}/table")
    summary = written.groupBy("canton", *C.OUTPUT_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    match_report(summary).coalesce(1).write.mode("errorifexists").parquet(f"{path}/report")
    return summary.select("canton", "rows", *C.OUTPUT_COLUMNS)


def normalize_canton_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant matching of the canton values of observations and coded births together."""
    obs = read_table(spark, tables_dir, "observations").select("canton")
    births = read_table(spark, tables_dir, "coded_births").select("canton")
    counts = obs.unionByName(births).groupBy("canton").agg(F.count(F.lit(1)).alias("rows"))
    return normalise_cantons(counts, "canton", "extended").select("canton", "rows", *C.OUTPUT_COLUMNS)


# The tolerant rules as SQL: abbreviations, codes and folded names as rows.
ABBREVIATIONS_SQL = ", ".join(f"('{abbr}')" for _, abbr, _ in C.CANTONS)
CODES_SQL = ", ".join(f"('{code}', '{abbr}')" for code, abbr, _ in C.CANTONS)
FOLDED_NAMES_SQL = ", ".join(f"('{name}', '{abbr}')" for name, abbr in C.extended_names().items())


def extended_match_sql(source: str) -> str:
    """SQL rows (canton, abbr) for the ``canton`` column of ``source`` under the tolerant rules."""
    folded = "lower(t)"
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("é", "e"), ("è", "e"), ("ê", "e")):
        folded = f"replace({folded}, '{a}', '{b}')"
    return f"""
SELECT canton, CASE WHEN t IS NULL OR t = '' THEN NULL
                    WHEN upper(t) = 'CH' THEN 'CH'
                    WHEN upper(t) IN (SELECT a FROM (VALUES {ABBREVIATIONS_SQL}) ab(a)) THEN upper(t)
                    ELSE COALESCE((SELECT a FROM (VALUES {CODES_SQL}) co(code, a) WHERE code = ltrim(upper(t), '0')),
                                  (SELECT a FROM (VALUES {FOLDED_NAMES_SQL}) nm(n, a)
                                   WHERE n = trim(regexp_replace({folded}, '[^a-z0-9]+', '_', 'g'), '_')))
               END AS abbr
FROM (SELECT canton, regexp_replace(canton, '^\\s+|\\s+$', '', 'g') AS t FROM ({source}))
"""


NORMALIZE_CANTON_EXTENDED_SQL = f"""
WITH v AS (SELECT canton, COUNT(*) AS rows FROM (SELECT canton FROM observations UNION ALL SELECT canton FROM coded_births)
           GROUP BY canton),
m AS ({extended_match_sql("SELECT DISTINCT canton FROM v")}),
l(abbr, code, name) AS (VALUES {CANTON_LIST_SQL})
SELECT v.canton, v.rows, l.code AS normalized_code, m.abbr AS normalized_abbreviation, l.name AS normalized_name
FROM v LEFT JOIN m ON m.canton IS NOT DISTINCT FROM v.canton LEFT JOIN l ON l.abbr = m.abbr
"""

YEARLY_CHANGE_BY_CANTON_SQL = f"""
WITH m AS ({extended_match_sql("SELECT DISTINCT canton FROM observations")}),
s AS (SELECT m.abbr AS abbreviation,
             SUM(value) FILTER (WHERE o.year = 2015 AND NOT isnan(value)) AS start_value,
             SUM(value) FILTER (WHERE o.year = 2024 AND NOT isnan(value)) AS end_value
      FROM observations o JOIN m ON m.canton = o.canton WHERE m.abbr IS NOT NULL AND o.year IN (2015, 2024) GROUP BY 1)
SELECT abbreviation, start_value, end_value, end_value - start_value AS absolute_change,
       CASE WHEN start_value = 0 THEN NULL ELSE (end_value - start_value) * 100 / start_value END AS percent_change
FROM s WHERE start_value IS NOT NULL AND end_value IS NOT NULL
"""

CANTON_YEARLY_SERIES_SQL = f"""
WITH m AS ({extended_match_sql("SELECT DISTINCT canton FROM observations")}),
y AS (SELECT m.abbr AS abbreviation, o.year, COUNT(*) AS rows, SUM(value) FILTER (WHERE NOT isnan(value)) AS value_sum
      FROM observations o JOIN m ON m.canton = o.canton WHERE m.abbr IS NOT NULL AND o.year IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, LAG(value_sum) OVER (PARTITION BY abbreviation ORDER BY year) AS prev FROM y)
SELECT abbreviation, year, rows, value_sum, value_sum - prev AS absolute_change,
       CASE WHEN prev = 0 THEN NULL ELSE (value_sum - prev) * 100.0 / prev END AS percent_change
FROM w
"""

CANTON_RATE_YEAR = 2024

CANTON_RATE_RANKING_SQL = f"""
WITH a(alias, abbr) AS (VALUES {STRICT_ALIASES_SQL}),
n AS (SELECT a.abbr AS abbreviation, SUM(value) FILTER (WHERE NOT isnan(value)) AS numerator
      FROM observations o JOIN a ON upper(trim(o.canton, ' ')) = a.alias
      WHERE o.year = 2024 AND a.abbr <> 'CH' GROUP BY 1),
t AS (SELECT kanton, population AS p FROM population WHERE jahr = 2024 AND population IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY bfs_nr ORDER BY population DESC, kanton) = 1),
d AS (SELECT kanton AS abbreviation, SUM(p) AS denominator FROM t GROUP BY 1),
r AS (SELECT n.abbreviation, numerator, denominator,
             CASE WHEN denominator = 0 THEN NULL ELSE numerator * 100000.0 / denominator END AS rate
      FROM n JOIN d ON n.abbreviation = d.abbreviation)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate DESC NULLS LAST, abbreviation) AS INTEGER) AS rank,
       abbreviation, numerator, denominator, rate
FROM r ORDER BY rank
"""


def canton_rate_ranking(spark: SparkSession, tables_dir: str, year: int = CANTON_RATE_YEAR) -> DataFrame:
    """Cantons ranked by measured value per 100,000 inhabitants in one year.

    Numerator: summed present values of the year's observations per strictly
    normalised canton (country totals and unmatched rows dropped). Denominator:
    the year's population, the largest revision per municipality, summed per
    canton. Both sides are aggregated before the join (26 rows each).
    """
    obs = read_table(spark, tables_dir, "observations").filter(F.col("year") == year)
    num = (
        obs.select(C.strict_abbreviation("canton").alias("abbreviation"), number_or_null("value").alias("v"))
        .filter(F.col("abbreviation").isNotNull() & (F.col("abbreviation") != F.lit("CH")))
        .groupBy("abbreviation")
        .agg(F.sum("v").alias("numerator"))
    )
    pop = read_table(spark, tables_dir, "population").filter(F.col("jahr") == year)
    largest = F.min(F.struct((-F.col("population")).alias("less"), "kanton")).alias("largest")
    per_town = pop.where(F.col("population").isNotNull()).groupBy("bfs_nr").agg(largest)
    per_town = per_town.select("largest.kanton", (-F.col("largest.less")).alias("p"))
    den = per_town.groupBy(F.col("kanton").alias("abbreviation")).agg(F.sum("p").alias("denominator"))
    rate = F.try_divide(F.col("numerator") * F.lit(100000.0), F.col("denominator"))
    joined = num.join(den, "abbreviation").withColumn("rate", rate)
    order = [F.col("rate").desc_nulls_last(), F.col("abbreviation").asc()]
    # At most one row per canton reaches the window.
    return joined.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "abbreviation",
        "numerator",
        "denominator",
        "rate",
    ).orderBy("rank")


def yearly_change_by_canton(spark: SparkSession, tables_dir: str, start: int = 2015, end: int = 2024) -> DataFrame:
    """Change of the summed value per tolerantly normalised canton between two years."""
    obs = read_table(spark, tables_dir, "observations").filter(F.col("year").isin(start, end))
    # Sum per raw canton text first: the tolerant rules then run once per distinct value.
    per_raw = obs.groupBy("canton", "year").agg(F.sum(number_or_null("value")).alias("value"))
    rows = per_raw.select(C.extended_abbreviation("canton").alias("abbreviation"), "year", "value").filter(
        F.col("abbreviation").isNotNull()
    )
    out = A.change_between(rows, "abbreviation", "year", "value", start, end, agg="sum", limit=None)
    return out.select("abbreviation", "start_value", "end_value", "absolute_change", "percent_change")


def canton_yearly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed value per tolerantly normalised canton and year, with the change
    from the canton's previous year. The window is partitioned by canton over one
    row per (canton, year), so no task holds more than a canton's years."""
    obs = read_table(spark, tables_dir, "observations").filter(F.col("year").isNotNull())
    # Count and sum per raw canton text first: the tolerant rules then run once per distinct value.
    per_raw = obs.groupBy("canton", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(number_or_null("value")).alias("v")
    )
    rows = per_raw.select(C.extended_abbreviation("canton").alias("abbreviation"), "year", "n", "v").filter(
        F.col("abbreviation").isNotNull()
    )
    yearly = rows.groupBy("abbreviation", "year").agg(
        F.sum("n").cast("long").alias("rows"), F.sum("v").alias("value_sum")
    )
    prev = F.lag("value_sum").over(Window.partitionBy("abbreviation").orderBy("year"))
    return (
        yearly.withColumn("_prev", prev)
        .withColumn("absolute_change", F.col("value_sum") - F.col("_prev"))
        .withColumn("percent_change", F.try_divide(F.col("absolute_change") * F.lit(100.0), F.col("_prev")))
        .drop("_prev")
        .orderBy("abbreviation", "year")
    )

"""Jobs over the coded births statistic (one published observation per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.functions import cantons as C
from opendata_spark.functions import labels as L
from opendata_spark.functions.columns import descending_text_key
from opendata_spark.operators import aggregate as A
from opendata_spark.operators import charts as CH
from opendata_spark.operators import stats as S
from opendata_spark.plans.cantons import extended_match_sql
from opendata_spark.plans.statistics import correlation_sql
from opendata_spark.session import run_folder
from opendata_spark.sources.tables import read_table

BIRTH_KEY = ["dataset_id", "canton", "time_period", "age_mother", "sex_child"]
BIRTH_COLUMNS = BIRTH_KEY + ["obs_value", "obs_status", "published_at"]
# Age codes of the heatmap columns, in display order.
AGE_CODES = ["Y_LT15", "Y15T19", "Y20T24", "Y25T29", "Y30T34", "Y35T39", "Y40T44", "Y45T49", "Y_GE50", "_T", "_Z"]


def births(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coded_births")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Current row per observation key with ``revisions`` counted.

    The winner has the greatest published_at, then the smallest status, then the
    largest value (NULL last). One ``max_by`` over an ordering struct keeps this
    a single aggregation, partial before the shuffle, however many revisions a
    key has.
    """
    ordering = F.struct(F.col("published_at"), descending_text_key("obs_status"), F.col("obs_value"))
    best = revisions.groupBy(*BIRTH_KEY).agg(
        F.max_by(F.struct("obs_value", "obs_status", "published_at"), ordering).alias("_b"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return best.select(*BIRTH_KEY, "_b.obs_value", "_b.obs_status", "_b.published_at", "revisions")


BIRTHS_LATEST_REVISION_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY dataset_id, canton, time_period, age_mother, sex_child) AS revisions,
                  ROW_NUMBER() OVER (PARTITION BY dataset_id, canton, time_period, age_mother, sex_child
                                     ORDER BY published_at DESC, obs_status ASC, obs_value DESC NULLS LAST) AS rn
           FROM coded_births)
SELECT dataset_id, canton, time_period, age_mother, sex_child, obs_value, obs_status, published_at, revisions
FROM r WHERE rn = 1
"""


def births_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published revision per observation key, merged into a current table."""
    current = latest_revisions(births(spark, tables_dir))
    path = run_folder(spark, "births_latest_revision")
    current.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BIRTHS_TOTALS_BY_CANTON_SQL = f"""
WITH cur AS ({BIRTHS_LATEST_REVISION_SQL}),
t AS (SELECT * FROM cur WHERE age_mother = '_T' AND sex_child = '_T'),
m AS ({extended_match_sql("SELECT DISTINCT canton FROM t")})
SELECT m.abbr AS abbreviation, t.time_period, SUM(t.obs_value) AS births, COUNT(DISTINCT t.dataset_id) AS datasets
FROM t JOIN m ON m.canton = t.canton WHERE m.abbr IS NOT NULL GROUP BY 1, 2
"""


def births_totals_by_canton(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-birth totals per canton and year from the latest revisions (all ages, both sexes)."""
    current = latest_revisions(births(spark, tables_dir))
    totals = current.filter((F.col("age_mother") == "_T") & (F.col("sex_child") == "_T"))
    # Sum per raw canton text and dataset first: the tolerant rules then run once per distinct value.
    per_raw = totals.groupBy("canton", "time_period", "dataset_id").agg(F.sum("obs_value").alias("b"))
    rows = per_raw.select(
        C.extended_abbreviation("canton").alias("abbreviation"), "time_period", "dataset_id", "b"
    ).filter(F.col("abbreviation").isNotNull())
    return rows.groupBy("abbreviation", "time_period").agg(
        F.sum("b").alias("births"), F.count_distinct("dataset_id").alias("datasets")
    )


CORRELATION_ANALYSIS_SQL = correlation_sql(
    "SELECT time_period AS x, obs_value AS y FROM coded_births WHERE sex_child = '_T'"
)

LINEAR_RESIDUALS_SQL = """
WITH r AS (SELECT canton, time_period AS x, obs_value AS y FROM coded_births
           WHERE time_period IS NOT NULL AND obs_value IS NOT NULL),
f AS (SELECT CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END AS intercept FROM r)
SELECT canton, x, y, intercept + slope * x AS predicted_y, y - (intercept + slope * x) AS residual_y FROM r, f
"""


def correlation_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of year and value over the totals of both sexes."""
    return S.correlation(births(spark, tables_dir), "time_period", "obs_value", spec={"sex_child": "_T"})


def linear_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of value on year with each row's fitted value and residual."""
    return S.linear_residuals(births(spark, tables_dir), "time_period", "obs_value", keep=["canton"])


SEX_LABELS = {"F": "Female", "M": "Male", "_T": "Total"}

DECODE_VALUE_LABELS_SQL = f"""
WITH age(code, label) AS (VALUES {", ".join(f"('{k}', '{v}')" for k, v in L.age_band_labels().items())}),
sex(code, label) AS (VALUES {", ".join(f"('{k}', '{v}')" for k, v in SEX_LABELS.items())})
SELECT b.dataset_id, b.time_period, b.age_mother, COALESCE(age.label, b.age_mother) AS age_label,
       b.sex_child, COALESCE(sex.label, b.sex_child) AS sex_label, b.obs_value
FROM coded_births b LEFT JOIN age ON age.code = b.age_mother LEFT JOIN sex ON sex.code = b.sex_child
"""


def decode_value_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and sex codes replaced by readable labels, caller labels for sex."""
    df = births(spark, tables_dir)
    return df.select(
        "dataset_id",
        "time_period",
        "age_mother",
        L.decode("age_mother", L.age_band_labels()).alias("age_label"),
        "sex_child",
        L.decode("sex_child", SEX_LABELS).alias("sex_label"),
        "obs_value",
    )


HEATMAP_GRID_SQL = """
SELECT time_period,
  MAX(obs_value) FILTER (WHERE age_mother = 'Y_LT15') AS Y_LT15, MAX(obs_value) FILTER (WHERE age_mother = 'Y15T19') AS Y15T19,
  MAX(obs_value) FILTER (WHERE age_mother = 'Y20T24') AS Y20T24, MAX(obs_value) FILTER (WHERE age_mother = 'Y25T29') AS Y25T29,
  MAX(obs_value) FILTER (WHERE age_mother = 'Y30T34') AS Y30T34, MAX(obs_value) FILTER (WHERE age_mother = 'Y35T39') AS Y35T39,
  MAX(obs_value) FILTER (WHERE age_mother = 'Y40T44') AS Y40T44, MAX(obs_value) FILTER (WHERE age_mother = 'Y45T49') AS Y45T49,
  MAX(obs_value) FILTER (WHERE age_mother = 'Y_GE50') AS Y_GE50, MAX(obs_value) FILTER (WHERE age_mother = '_T') AS _T,
  MAX(obs_value) FILTER (WHERE age_mother = '_Z') AS _Z
FROM coded_births WHERE sex_child = '_T' GROUP BY time_period
"""


def heatmap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year x mother's age grid of the largest value, totals of both sexes only."""
    df = births(spark, tables_dir).filter(F.col("sex_child") == "_T")
    return CH.heatmap(df, "age_mother", "time_period", "obs_value", AGE_CODES)


DUPLICATE_KEY_GROUPS_SQL = """
WITH g AS (SELECT COUNT(*) AS n FROM coded_births GROUP BY dataset_id, canton, time_period, age_mother, sex_child)
SELECT SUM(n) AS total_rows, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_groups,
       COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rows_in_duplicates, COUNT(*) FILTER (WHERE n > 1) = 0 AS key_unique
FROM g
"""


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the observation key identifies the rows of the births table."""
    return A.duplicate_keys(births(spark, tables_dir), BIRTH_KEY)


VALUE_RANGE_SQL = """
SELECT MIN(time_period) AS min_value, MAX(time_period) AS max_value, COUNT(DISTINCT time_period) AS distinct_values
FROM coded_births
"""


def value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reference year and the number of distinct years."""
    return A.value_range(births(spark, tables_dir), "time_period")

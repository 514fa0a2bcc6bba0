"""Jobs that combine two tables: observations or municipalities with population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.operators import aggregate as A
from opendata_spark.operators import joins as J
from opendata_spark.operators import profile as P
from opendata_spark.operators import stats as S
from opendata_spark.plans.statistics import correlation_sql
from opendata_spark.session import run_folder
from opendata_spark.sources.tables import read_table

CHANGE_BETWEEN_TIMES_SQL = """
WITH g AS (SELECT bfs_nr, MAX(population) FILTER (WHERE jahr = 2000) AS start_value,
                  MAX(population) FILTER (WHERE jahr = 2024) AS end_value
           FROM population WHERE jahr IN (2000, 2024) GROUP BY bfs_nr)
SELECT bfs_nr, start_value, end_value, end_value - start_value AS absolute_change,
       CASE WHEN start_value = 0 THEN NULL ELSE (end_value - start_value) * 100.0 / start_value END AS percent_change
FROM g WHERE start_value IS NOT NULL AND end_value IS NOT NULL
ORDER BY percent_change DESC NULLS LAST, bfs_nr LIMIT 100
"""


def change_between_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population change per municipality between 2000 and 2024 (larger revision wins)."""
    pop = read_table(spark, tables_dir, "population")
    return A.change_between(pop, "bfs_nr", "jahr", "population", 2000, 2024, agg="max", limit=100)


PER_CAPITA_RATE_SQL = """
WITH n AS (SELECT bfs_nr, SUM(value) FILTER (WHERE NOT isnan(value)) AS numerator FROM observations
           WHERE bfs_nr IS NOT NULL GROUP BY bfs_nr),
d AS (SELECT bfs_nr, SUM(population) AS denominator FROM population WHERE bfs_nr IS NOT NULL GROUP BY bfs_nr)
SELECT n.bfs_nr, numerator, denominator,
       CASE WHEN denominator = 0 THEN NULL ELSE numerator * 100000 / denominator END AS rate
FROM n JOIN d ON n.bfs_nr = d.bfs_nr ORDER BY rate DESC NULLS LAST, n.bfs_nr
"""


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_table(spark, tables_dir, "observations")
    pop = read_table(spark, tables_dir, "population")
    return J.rate_join(obs, pop, "bfs_nr", "bfs_nr", "value", "population", 100_000.0)


def per_capita_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed value per 100,000 inhabitants per municipality number."""
    return _rates(spark, tables_dir)


RATE_OUTLIERS_SQL = """
WITH n AS (SELECT bfs_nr, SUM(value) FILTER (WHERE NOT isnan(value)) AS numerator FROM observations
           WHERE bfs_nr IS NOT NULL GROUP BY bfs_nr),
d AS (SELECT bfs_nr, SUM(population) AS denominator FROM population WHERE bfs_nr IS NOT NULL GROUP BY bfs_nr),
r AS (SELECT n.bfs_nr, CASE WHEN denominator = 0 THEN NULL ELSE numerator * 100000 / denominator END AS rate
      FROM n JOIN d ON n.bfs_nr = d.bfs_nr),
v AS (SELECT * FROM r WHERE rate IS NOT NULL),
s AS (SELECT AVG(rate) AS m, STDDEV_POP(rate) AS sd FROM v),
z AS (SELECT bfs_nr, rate, CASE WHEN sd = 0 THEN 0.0 ELSE (rate - m) / sd END AS z_score FROM v, s)
SELECT bfs_nr, rate, z_score FROM z WHERE abs(z_score) >= 2.0 ORDER BY abs(z_score) DESC, bfs_nr
"""


def rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities whose rate per 100,000 inhabitants is unusually high or low."""
    rates = _rates(spark, tables_dir).select("bfs_nr", "rate").filter(F.col("rate").isNotNull())
    return (
        S.zscores(rates, "rate", 2.0)
        .orderBy(F.col("abs_z_score").desc(), F.col("bfs_nr").asc())
        .select("bfs_nr", "rate", "z_score")
    )


COMPARE_TABLES_SQL = correlation_sql(
    "SELECT m.area_km2 AS x, p.population AS y FROM municipalities m JOIN population p ON m.bfs_nr = p.bfs_nr "
    "WHERE m.area_km2 IS NOT NULL AND p.population IS NOT NULL"
).replace("SELECT rows,", "SELECT rows AS joined_rows,")


def compare_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality area against population on the municipality number: every
    joined pair is written, then Pearson, Spearman and the line are reported."""
    towns = read_table(spark, tables_dir, "municipalities")
    pop = read_table(spark, tables_dir, "population")
    joined = J.compare_join(towns, pop, "bfs_nr", "bfs_nr", "area_km2", "population")
    path = run_folder(spark, "compare_tables")
    joined.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    return S.correlation(written, "left_value", "right_value").withColumnRenamed("rows", "joined_rows")


JOIN_ROW_COUNT_SQL = """
WITH l AS (SELECT bfs_nr AS k, COUNT(*) AS cl FROM observations WHERE bfs_nr IS NOT NULL AND value IS NOT NULL GROUP BY 1),
r AS (SELECT bfs_nr AS k, COUNT(*) AS cr FROM population WHERE bfs_nr IS NOT NULL AND population IS NOT NULL GROUP BY 1)
SELECT COALESCE(SUM(cl * cr), 0) AS joined_rows, COUNT(cl) AS left_keys, COUNT(cr) AS right_keys,
       COUNT(*) FILTER (WHERE cl IS NOT NULL AND cr IS NOT NULL) AS matching_keys
FROM l FULL OUTER JOIN r ON l.k = r.k
"""


def join_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the observations x population join on municipality number would give."""
    obs = read_table(spark, tables_dir, "observations")
    pop = read_table(spark, tables_dir, "population")
    return J.join_row_count(obs, pop, "bfs_nr", "bfs_nr", "value", "population")


KEY_OVERLAP_PAIRS = [
    ("observations.gemeinde", "municipalities.gemeinde"),
    ("observations.gemeinde", "population.gemeinde"),
    ("observations.canton", "municipalities.canton_abbr"),
    ("observations.bfs_nr", "population.bfs_nr"),
]


def _overlap_sql(cap: int | None) -> str:
    columns = sorted({c for pair in KEY_OVERLAP_PAIRS for c in pair})
    sets = []
    for qualified in columns:
        table, column = qualified.split(".")
        trimmed = f"SELECT DISTINCT trim(CAST({column} AS VARCHAR), ' ') AS t FROM {table} WHERE {column} IS NOT NULL"
        if cap:
            trimmed += f" ORDER BY t LIMIT {cap}"
        sets.append(f"SELECT DISTINCT '{qualified}' AS c, upper(t) AS v FROM ({trimmed}) WHERE upper(t) <> ''")
    pairs = ", ".join(f"('{a}', '{b}')" for a, b in KEY_OVERLAP_PAIRS)
    return f"""
WITH s AS ({" UNION ALL ".join(sets)}),
p(l, r) AS (VALUES {pairs}),
n AS (SELECT c, COUNT(*) AS k FROM s GROUP BY c),
o AS (SELECT p.l, p.r, COUNT(*) AS k FROM p JOIN s x ON x.c = p.l JOIN s y ON y.c = p.r AND y.v = x.v GROUP BY 1, 2)
SELECT p.l AS left_column, p.r AS right_column, COALESCE(nl.k, 0) AS left_values, COALESCE(nr.k, 0) AS right_values,
       COALESCE(o.k, 0) AS overlap,
       CASE WHEN COALESCE(nl.k, 0) + COALESCE(nr.k, 0) - COALESCE(o.k, 0) = 0 THEN 0.0
            ELSE COALESCE(o.k, 0) / (COALESCE(nl.k, 0) + COALESCE(nr.k, 0) - COALESCE(o.k, 0)) END AS jaccard
FROM p LEFT JOIN n nl ON nl.c = p.l LEFT JOIN n nr ON nr.c = p.r LEFT JOIN o ON o.l = p.l AND o.r = p.r
"""


KEY_OVERLAP_SQL = _overlap_sql(None)
KEY_OVERLAP_CAPPED_SQL = _overlap_sql(300)


def _three_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in ("observations", "municipalities", "population")}


def key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact overlap and Jaccard index of candidate key columns."""
    return J.key_overlap(_three_tables(spark, tables_dir), KEY_OVERLAP_PAIRS)


def key_overlap_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key overlap on the 300 smallest values per column."""
    return J.key_overlap(_three_tables(spark, tables_dir), KEY_OVERLAP_PAIRS, cap=300)


def suggest_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best join-key column pairs between observations and population."""
    obs = read_table(spark, tables_dir, "observations")
    pop = read_table(spark, tables_dir, "population")
    return J.suggest_keys(obs, pop, n=10, cap=300).select("left_column", "right_column", "score")


CORRELATION_READINESS_SQL = """
WITH l AS (SELECT bfs_nr AS k, COUNT(*) AS cl FROM observations WHERE bfs_nr IS NOT NULL AND value IS NOT NULL GROUP BY 1),
r AS (SELECT bfs_nr AS k, COUNT(*) AS cr FROM population WHERE bfs_nr IS NOT NULL AND population IS NOT NULL GROUP BY 1),
j AS (SELECT COALESCE(SUM(cl * cr), 0) AS joined_rows FROM l JOIN r ON l.k = r.k),
lt AS (SELECT MIN(year) AS left_min, MAX(year) AS left_max FROM observations),
rt AS (SELECT MIN(jahr) AS right_min, MAX(jahr) AS right_max FROM population)
SELECT joined_rows, joined_rows >= 2 AS can_correlate, left_min, left_max, right_min, right_max,
       left_max <> right_max AS latest_differs, NOT (left_max < right_min OR right_max < left_min) AS ranges_overlap
FROM j, lt, rt
"""


def correlation_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether observations and population can be correlated on the municipality number."""
    obs = read_table(spark, tables_dir, "observations")
    pop = read_table(spark, tables_dir, "population")
    return J.readiness(obs, pop, "bfs_nr", "bfs_nr", "value", "population", "year", "jahr").drop("warnings")


COMPARE_GRANULARITY_SQL = """
WITH lg AS (SELECT COUNT(*) AS n FROM observations GROUP BY bfs_nr, year),
rg AS (SELECT COUNT(*) AS n FROM population GROUP BY bfs_nr, jahr),
l AS (SELECT 'left' AS side, SUM(n) AS rows, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_groups FROM lg),
r AS (SELECT 'right' AS side, SUM(n) AS rows, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_groups FROM rg),
u AS (SELECT * FROM l UNION ALL SELECT * FROM r)
SELECT side, rows, distinct_keys, duplicate_groups, duplicate_groups = 0 AS key_unique,
       round((SELECT rows FROM l) / (SELECT rows FROM r), 6) AS row_ratio, ['time'] AS shared_roles
FROM u
"""


def compare_granularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grain of observations on (bfs_nr, year) against population on (bfs_nr, jahr)."""
    obs = read_table(spark, tables_dir, "observations")
    pop = read_table(spark, tables_dir, "population")
    return P.compare_granularity(obs, ["bfs_nr", "year"], pop, ["bfs_nr", "jahr"])


POPULATION_DENSITY_SQL = """
WITH p AS (SELECT bfs_nr, jahr, population,
                  ROW_NUMBER() OVER (PARTITION BY bfs_nr ORDER BY jahr DESC, population DESC) AS rn
           FROM population WHERE population IS NOT NULL)
SELECT m.bfs_nr, m.gemeinde, p.jahr, p.population, m.area_km2,
       CASE WHEN m.area_km2 = 0 THEN NULL ELSE p.population / m.area_km2 END AS density
FROM municipalities m JOIN p ON p.bfs_nr = m.bfs_nr AND p.rn = 1
"""


def population_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabitants per km2 of every municipality in its latest year with a
    population figure (the larger revision when a year was revised)."""
    from opendata_spark.operators.catalogue import latest_rows

    pop = read_table(spark, tables_dir, "population").filter(F.col("population").isNotNull())
    latest = latest_rows(pop.select("bfs_nr", "jahr", "population"), "bfs_nr", ["jahr", "population"])
    towns = read_table(spark, tables_dir, "municipalities").select("bfs_nr", "gemeinde", "area_km2")
    return towns.join(latest, "bfs_nr").select(
        "bfs_nr",
        "gemeinde",
        "jahr",
        "population",
        "area_km2",
        F.try_divide(F.col("population").cast("double"), F.col("area_km2")).alias("density"),
    )


MUNICIPALITY_COVERAGE_SQL = """
WITH o AS (SELECT bfs_nr, COUNT(*) AS n FROM observations WHERE bfs_nr IS NOT NULL GROUP BY bfs_nr),
m AS (SELECT m.canton_abbr, m.bfs_nr, COALESCE(o.n, 0) AS n FROM municipalities m LEFT JOIN o ON o.bfs_nr = m.bfs_nr)
SELECT canton_abbr, COUNT(*) AS municipalities, COUNT(*) FILTER (WHERE n > 0) AS observed, SUM(n) AS rows,
       (COUNT(*) FILTER (WHERE n > 0) * 20000 + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS coverage_percent
FROM m GROUP BY canton_abbr
"""


def municipality_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canton of the municipality dimension: municipalities, how many have
    observations, the observation rows they hold, and the covered share (rounded
    to 2). Observations are counted per municipality number before the join."""
    per_town = (
        read_table(spark, tables_dir, "observations")
        .filter(F.col("bfs_nr").isNotNull())
        .groupBy("bfs_nr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    towns = read_table(spark, tables_dir, "municipalities").select("canton_abbr", "bfs_nr")
    joined = towns.join(per_town, "bfs_nr", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    out = joined.groupBy("canton_abbr").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count_if(F.col("n") > 0).alias("observed"),
        F.sum("n").cast("long").alias("rows"),
    )
    return out.withColumn("coverage_percent", P.rounded_percent(F.col("observed"), F.col("municipalities")))

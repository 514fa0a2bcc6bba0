"""Jobs over the delivered observation rows (one measurement per row).

Each job takes a Spark session and the folder holding the portal's Parquet
tables and returns a DataFrame; jobs that persist a result write it below the
session's shared output folder and return what they wrote. Where a job's
result can be stated in SQL, the statement is kept beside it
(``*_SQL``, DuckDB dialect over views named like the tables) as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.functions import cantons as C
from opendata_spark.functions.columns import as_number, json_record, number_or_null, present_number
from opendata_spark.operators import aggregate as A
from opendata_spark.operators import charts as CH
from opendata_spark.operators import filters as FL
from opendata_spark.operators import ordered as O
from opendata_spark.operators import profile as P
from opendata_spark.operators import roles as R
from opendata_spark.operators import stats as S
from opendata_spark.operators.clean import clean
from opendata_spark.session import run_folder
from opendata_spark.sources.tables import read_table


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


NUMERIC_SUMMARY_SQL = """
WITH cols AS (
  SELECT * FROM (VALUES (1,'obs_id'),(2,'year'),(3,'bfs_nr'),(4,'lon'),(5,'lat'),(6,'coord_e_ch'),
                        (7,'coord_n_ch'),(8,'value')) t(position, column_name)
), long AS (
  SELECT 'obs_id' AS c, CAST(obs_id AS DOUBLE) AS v FROM observations UNION ALL
  SELECT 'year', CAST(year AS DOUBLE) FROM observations UNION ALL
  SELECT 'bfs_nr', CAST(bfs_nr AS DOUBLE) FROM observations UNION ALL
  SELECT 'lon', lon FROM observations UNION ALL
  SELECT 'lat', lat FROM observations UNION ALL
  SELECT 'coord_e_ch', coord_e_ch FROM observations UNION ALL
  SELECT 'coord_n_ch', coord_n_ch FROM observations UNION ALL
  SELECT 'value', value FROM observations
)
SELECT position, column_name,
       COUNT(v) FILTER (WHERE NOT isnan(v)) AS non_null,
       MIN(v) FILTER (WHERE NOT isnan(v)) AS min_value,
       MAX(v) FILTER (WHERE NOT isnan(v)) AS max_value,
       AVG(v) FILTER (WHERE NOT isnan(v)) AS avg_value
FROM cols LEFT JOIN long ON long.c = cols.column_name
GROUP BY position, column_name ORDER BY position
"""


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean and present count of the first ten numeric columns."""
    return A.numeric_summary(observations(spark, tables_dir), max_columns=10)


GROUPED_SUMMARY_SQL = """
SELECT epoche, COUNT(*) AS row_count,
       AVG(value) FILTER (WHERE NOT isnan(value)) AS avg_value,
       MIN(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       MAX(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM observations GROUP BY epoche
ORDER BY row_count DESC, epoche ASC NULLS LAST LIMIT 50
"""


def grouped_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean/min/max of the value per raw period (epoche) group."""
    return A.grouped_summary(observations(spark, tables_dir), "epoche", "value", limit=50)


CATEGORY_COUNTS_SQL = """
SELECT epoche, COUNT(*) AS record_count FROM observations
WHERE epoche IS NOT NULL AND trim(epoche, ' ') <> ''
GROUP BY epoche ORDER BY record_count DESC, epoche LIMIT 1000
"""


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per raw period value, blanks ignored, most frequent first."""
    return A.category_counts(observations(spark, tables_dir), "epoche", limit=1000)


SPLIT_CATEGORY_COUNTS_SQL = """
WITH pieces AS (SELECT trim(unnest(string_split(tags, ',')), ' ') AS label FROM observations WHERE tags IS NOT NULL)
SELECT label, COUNT(*) AS record_count FROM pieces WHERE label <> ''
GROUP BY label ORDER BY record_count DESC, label LIMIT 1000
"""


def split_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each label of the comma-separated tags column."""
    return A.split_category_counts(observations(spark, tables_dir), "tags", ",", limit=1000)


TIME_AGGREGATE_SQL = """
SELECT year, COUNT(*) AS record_count, SUM(value) FILTER (WHERE NOT isnan(value)) AS sum_value
FROM observations GROUP BY year ORDER BY year ASC NULLS LAST
"""


def time_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and summed value per raw reference year, NULL year as its own group."""
    return A.time_aggregate(observations(spark, tables_dir), "year", "value", "sum")


TIME_SERIES_CHANGE_SQL = """
WITH c AS (SELECT year, COUNT(*) AS record_count FROM observations GROUP BY year),
o AS (SELECT *, LAG(record_count) OVER (ORDER BY year ASC NULLS LAST) AS prev FROM c)
SELECT year, record_count, record_count - prev AS absolute_change,
       CASE WHEN prev = 0 THEN NULL ELSE (record_count - prev) * 100.0 / prev END AS percent_change
FROM o ORDER BY year ASC NULLS LAST
"""


def time_series_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per year and the change from the previous year (NULL year last)."""
    return A.series_change(observations(spark, tables_dir), "year")


SPATIAL_SUMMARY_SQL = """
WITH v AS (SELECT *, lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AS has FROM observations)
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE has) AS rows_with_coordinates,
       MIN(lat) FILTER (WHERE has) AS min_lat, MAX(lat) FILTER (WHERE has) AS max_lat,
       MIN(lon) FILTER (WHERE has) AS min_lon, MAX(lon) FILTER (WHERE has) AS max_lon,
       AVG(lat) FILTER (WHERE has) AS mean_lat, AVG(lon) FILTER (WHERE has) AS mean_lon
FROM v
"""


def spatial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate coverage: rows with coordinates, bounding box, mean centre."""
    return A.spatial_summary(observations(spark, tables_dir), "lat", "lon")


SPATIAL_BY_GROUP_SQL = """
SELECT bfs_nr, COUNT(*) AS rows_with_coordinates, MIN(lat) AS min_lat, MAX(lat) AS max_lat,
       MIN(lon) AS min_lon, MAX(lon) AS max_lon, AVG(lat) AS mean_lat, AVG(lon) AS mean_lon
FROM observations
WHERE bfs_nr IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY bfs_nr ORDER BY rows_with_coordinates DESC, bfs_nr LIMIT 50
"""


def spatial_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate coverage per municipality number, largest groups first."""
    return A.spatial_by_group(observations(spark, tables_dir), "bfs_nr", "lat", "lon", limit=50)


MAP_CENTRE_SQL = """
WITH v AS (SELECT dataset_id, lat, lon, lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon) AS has
           FROM observations)
SELECT dataset_id, COALESCE(AVG(lat) FILTER (WHERE has), 47.55) AS centre_lat,
       COALESCE(AVG(lon) FILTER (WHERE has), 8.9) AS centre_lon, COUNT(*) FILTER (WHERE has) AS points
FROM v GROUP BY dataset_id
"""


def map_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map centre per dataset: mean of finite coordinates, else the default centre."""
    return A.map_centre(observations(spark, tables_dir), "dataset_id", "lat", "lon")


MAP_LAYER_SQL = """
SELECT lon, lat, epoche AS color, gemeinde, epoche FROM observations WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point layer of all rows with coordinates, coloured by period; written as a table."""
    layer = CH.map_layer(observations(spark, tables_dir), "lat", "lon", "epoche")
    path = run_folder(spark, "map_layer")
    layer.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


CHART_FRAME_SQL = """
SELECT recorded_at AS x, value AS y FROM observations
WHERE bfs_nr = (SELECT bfs_nr FROM municipalities WHERE gemeinde = 'Staldenburg')
ORDER BY recorded_at, obs_id LIMIT 1000
"""


def chart_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values over time for one municipality, looked up by name, capped at the chart limit."""
    obs = observations(spark, tables_dir)
    towns = read_table(spark, tables_dir, "municipalities")
    # The municipality dimension is keyed by bfs_nr: at most one number per name here,
    # and the semi join keeps the plan free of a driver-side lookup.
    wanted = towns.filter(F.col("gemeinde") == F.lit("Staldenburg")).select("bfs_nr").distinct()
    rows = obs.join(F.broadcast(wanted), "bfs_nr", "left_semi")
    return CH.chart_frame(rows, "recorded_at", ["value"], tiebreak=["obs_id"], limit=1000).withColumnRenamed(
        "value", "y"
    )


SERIES_SPLIT_SQL = """
SELECT COALESCE(epoche, 'Unknown') AS series, year, COUNT(*) AS record_count FROM observations
WHERE year IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def series_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (period series, year), missing periods named 'Unknown'."""
    return CH.series_split(observations(spark, tables_dir), "epoche", "year")


FILTER_ROWS_SPEC = {
    "year": {"gte": 2000, "lte": 2015},
    "epoche": {"not_in": ["Roman", "Iron Age"]},
    "tags": {"contains": "münz"},
    "value": {"ne": None},
}

FILTER_ROWS_SQL = """
SELECT obs_id, year, epoche, tags, value FROM observations
WHERE year >= 2000 AND year <= 2015 AND epoche NOT IN ('Roman', 'Iron Age')
  AND lower(CAST(tags AS VARCHAR)) LIKE '%münz%' AND value IS NOT NULL
"""


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing a filter specification with ranges, not-in, contains and a null test."""
    obs = observations(spark, tables_dir)
    return FL.where(obs, FILTER_ROWS_SPEC).select("obs_id", "year", "epoche", "tags", "value")


FILTERED_PAGE_SQL = """
WITH f AS (SELECT ROW_NUMBER() OVER (ORDER BY ingested_at, obs_id) AS page_position, obs_id, ingested_at, gemeinde, value
           FROM observations WHERE bfs_nr IS NULL),
n AS (SELECT COUNT(*) AS total FROM f)
SELECT page_position, obs_id, ingested_at, gemeinde, value, total > 3000 AS has_more,
       CASE WHEN total > 3000 THEN 3000 END AS next_offset
FROM f, n WHERE page_position > 2000 AND page_position <= 3000
"""


def filtered_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third page of 1000 rows without a municipality number, in arrival order."""
    obs = observations(spark, tables_dir)
    page = FL.page(obs, ["ingested_at", "obs_id"], limit=1000, offset=2000, spec={"bfs_nr": None})
    return page.select("page_position", "obs_id", "ingested_at", "gemeinde", "value", "has_more", "next_offset")


ROW_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE canton = 'ZH' AND year >= 2010) AS matching_rows, COUNT(*) AS total_rows FROM observations
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with canton exactly 'ZH' from 2010 on, against all rows."""
    return FL.count_rows(observations(spark, tables_dir), {"canton": "ZH", "year": {"gte": 2010}})


TOP_K_BY_METRIC_SQL = """
WITH g AS (SELECT dataset_id, SUM(value) FILTER (WHERE NOT isnan(value)) AS metric FROM observations GROUP BY dataset_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY metric DESC NULLS LAST, dataset_id) AS INTEGER) AS rank, dataset_id, metric
FROM g ORDER BY rank LIMIT 20
"""


def top_k_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 datasets with the largest summed value."""
    obs = observations(spark, tables_dir)
    return A.top_k(obs, "dataset_id", F.sum(number_or_null("value")), k=20, name="metric")


def json_safe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of 2024 as JSON objects with NaN and infinities as null and ISO timestamps."""
    obs = observations(spark, tables_dir).filter(F.col("year") == 2024)
    return obs.select("obs_id", json_record(obs.schema, ["obs_id", "gemeinde", "lon", "lat", "value", "recorded_at"]).alias("record"))


NUMERIC_TEXT_VALUES_SQL = r"""
SELECT value_text,
       CASE WHEN regexp_full_match(trim(value_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(value_text, ' ') AS DOUBLE) END AS parsed,
       COUNT(*) AS rows
FROM observations GROUP BY value_text
"""


def numeric_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed values coerced to numbers, per distinct text, with row counts."""
    obs = observations(spark, tables_dir)
    counts = obs.groupBy("value_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("value_text", as_number("value_text").alias("parsed"), "rows")


CLEAN_TABLE_SQL = """
SELECT obs_id, NULLIF(trim(canton, ' '), '') AS canton, NULLIF(trim(gemeinde, ' '), '') AS gemeinde,
       NULLIF(trim(epoche, ' '), '') AS epoche, value,
       CASE WHEN microsecond(recorded_at) % 1000000 = 0 THEN strftime(recorded_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f') END AS recorded_at
FROM observations
"""


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations cleaned for analysis (snake_case names, text trimmed, blanks
    NULL), written with its column map; returns part of the written table."""
    cleaned, mapping = clean(observations(spark, tables_dir))
    path = run_folder(spark, "clean_table")
    cleaned.write.mode("errorifexists").parquet(f"{path}/table")
    spark.createDataFrame(list(mapping.items()), "source_name string, clean_name string").coalesce(1).write.parquet(
        f"{path}/column_map"
    )
    written = spark.read.parquet(f"{path}/table")
    return written.select(
        mapping["obs_id"], mapping["canton"], mapping["gemeinde"], mapping["epoche"], mapping["value"], mapping["recorded_at"]
    )


# Columns of the observations table, in table order (used by the SQL statements below).
OBSERVATION_COLUMNS = (
    "obs_id", "dataset_id", "year", "canton", "gemeinde", "bfs_nr", "epoche", "tags", "lon", "lat",
    "coord_e_ch", "coord_n_ch", "value", "value_text", "unit", "note", "source_url", "recorded_at", "ingested_at",
)
TEXT_COLUMNS = ("dataset_id", "canton", "gemeinde", "epoche", "tags", "value_text", "unit", "note", "source_url")

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count, "
    f"COUNT(*) AS rows FROM observations"
    for i, c in enumerate(OBSERVATION_COLUMNS, 1)
)

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, m AS missing_count, "
    f"CASE WHEN n = 0 THEN 0.0 ELSE (m * 20000 + n) // (2 * n) / 100.0 END AS missing_percent FROM "
    f"(SELECT COUNT(*) FILTER (WHERE {c} IS NULL{f" OR trim({c}, ' ') = ''" if c in TEXT_COLUMNS else ""}) AS m, "
    f"COUNT(*) AS n FROM observations)"
    for i, c in enumerate(OBSERVATION_COLUMNS, 1)
)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of every column."""
    return P.distinct_counts(observations(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every column with fixed-size sketches."""
    return P.approx_distinct_counts(observations(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (NULL or blank) values per column with their share of rows."""
    return P.missing_counts(observations(spark, tables_dir))


def _text_form_sql(c: str) -> str:
    if c in ("recorded_at", "ingested_at"):
        return (
            f"CASE WHEN microsecond({c}) % 1000000 = 0 THEN strftime({c}, '%Y-%m-%d %H:%M:%S') "
            f"ELSE rtrim(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0') END"
        )
    return c


TOP_VALUES_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, v AS value, COUNT(*) AS cnt, "
        f"(SELECT COUNT(DISTINCT {c}) FROM observations) AS d, (SELECT COUNT(*) FROM observations) AS n "
        f"FROM (SELECT {_text_form_sql(c)} AS v FROM observations) WHERE v IS NOT NULL AND trim(v, ' ') <> '' GROUP BY v"
        for c in TEXT_COLUMNS + ("recorded_at", "ingested_at")
    )
    + "), f AS (SELECT * FROM c WHERE d > 0 AND (d <= 100 OR d <= greatest(10, 0.5 * n))) "
    "SELECT column_name, CAST(rn AS INTEGER) AS rank, value, cnt AS count FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rn FROM f) WHERE rn <= 10"
)


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent values of each low-cardinality text column."""
    return P.top_values(observations(spark, tables_dir), k=10)


def schema_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic roles of every observation column, from names and types."""
    return R.roles_frame(spark, observations(spark, tables_dir))


def primary_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary column per role and whether coordinate pairs exist."""
    return R.primary_frame(spark, observations(spark, tables_dir))


TABLE_GRANULARITY_DIMENSIONS = ["year", "canton", "gemeinde", "epoche"]

TABLE_GRANULARITY_SQL = (
    " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, COUNT(*) AS distinct_count, CAST(NULL AS BIGINT) AS duplicate_groups, "
        f"CAST(NULL AS BOOLEAN) AS key_unique, (SELECT COUNT(*) FROM observations) AS rows "
        f"FROM (SELECT DISTINCT {d} FROM observations)"
        for d in TABLE_GRANULARITY_DIMENSIONS
    )
    + " UNION ALL SELECT '*', COUNT(*), COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE n > 1) = 0, SUM(n) "
    + f"FROM (SELECT COUNT(*) AS n FROM observations GROUP BY {', '.join(TABLE_GRANULARITY_DIMENSIONS)})"
)


def table_granularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per dimension and duplicate combinations of year, canton,
    municipality and period."""
    return P.granularity(observations(spark, tables_dir), TABLE_GRANULARITY_DIMENSIONS)


CORRELATION_MATRIX_COLUMNS = ["lon", "lat", "coord_e_ch", "coord_n_ch", "value"]


def _matrix_sql(columns: list[str]) -> str:
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in columns)
    usable = " UNION ALL ".join(
        f"SELECT '{c}' AS m FROM (SELECT COUNT({c}) AS n, MIN({c}) AS lo, MAX({c}) AS hi FROM v) WHERE n >= 2 AND lo < hi"
        for c in columns
    )
    cells = " UNION ALL ".join(
        f"SELECT '{a}' AS metric_x, '{b}' AS metric_y, 1.0 AS correlation"
        if a == b
        else f"SELECT '{a}' AS metric_x, '{b}' AS metric_y, "
        f"CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
        f"OR stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 "
        f"THEN NULL ELSE round(corr({b}, {a}), 6) END AS correlation FROM v"
        for a in columns
        for b in columns
    )
    return f"""
WITH v AS (SELECT {clean} FROM observations), u AS ({usable}), c AS ({cells})
SELECT c.* FROM c JOIN u ux ON ux.m = c.metric_x JOIN u uy ON uy.m = c.metric_y
"""


CORRELATION_MATRIX_SQL = _matrix_sql(CORRELATION_MATRIX_COLUMNS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of coordinates and value."""
    return S.correlation_matrix(observations(spark, tables_dir), CORRELATION_MATRIX_COLUMNS)


OUTLIER_ROWS_SQL = """
WITH v AS (SELECT obs_id, value FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT AVG(value) AS m, STDDEV_POP(value) AS sd FROM v),
z AS (SELECT obs_id, value, CASE WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS z_score FROM v, s)
SELECT obs_id, value, z_score, abs(z_score) AS abs_z_score FROM z WHERE abs(z_score) >= 2.0
ORDER BY abs_z_score DESC, obs_id
"""


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose value lies two or more population standard deviations from the mean."""
    return S.outlier_rows(observations(spark, tables_dir), "value", "obs_id", 2.0)


OUTLIER_GROUPS_SQL = """
WITH g AS (SELECT bfs_nr, AVG(value) FILTER (WHERE NOT isnan(value)) AS avg_value FROM observations GROUP BY bfs_nr),
v AS (SELECT * FROM g WHERE avg_value IS NOT NULL),
s AS (SELECT AVG(avg_value) AS m, STDDEV_POP(avg_value) AS sd FROM v),
z AS (SELECT bfs_nr, avg_value, CASE WHEN sd = 0 THEN 0.0 ELSE (avg_value - m) / sd END AS z_score FROM v, s)
SELECT bfs_nr, avg_value, z_score, abs(z_score) AS abs_z_score FROM z WHERE abs(z_score) >= 2.0
ORDER BY abs_z_score DESC, bfs_nr NULLS LAST
"""


def outlier_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality numbers whose mean value lies far from the mean of all of them."""
    return S.outlier_groups(observations(spark, tables_dir), "bfs_nr", "value", "avg", 2.0)


AVERAGE_RANK_SQL = """
WITH c AS (SELECT value, COUNT(*) AS rows FROM observations WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY value)
SELECT value, rows, SUM(rows) OVER (ORDER BY value ROWS UNBOUNDED PRECEDING) - (rows - 1) / 2.0 AS avg_rank FROM c
"""


def average_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rank of every distinct value over the whole table (ties share it)."""
    return O.average_rank(observations(spark, tables_dir), "value")


DEDUPE_OBSERVATIONS_SQL = """
SELECT DISTINCT obs_id, dataset_id, year, canton, bfs_nr, value, recorded_at, ingested_at FROM observations
"""


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery id, redelivered copies removed; written as a table."""
    # Copies are identical, so any row of an id will do; Spark plans this as an
    # aggregation with partial ``first`` before the shuffle, so a hot id costs one
    # row per partition.
    deduped = observations(spark, tables_dir).dropDuplicates(["obs_id"])
    path = run_folder(spark, "dedupe_observations")
    deduped.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(
        "obs_id", "dataset_id", "year", "canton", "bfs_nr", "value", "recorded_at", "ingested_at"
    )


DATASET_QUALITY_REPORT_SQL = f"""
WITH a(alias, abbr) AS (VALUES {", ".join(f"('{k}', '{v}')" for k, v in C.strict_aliases().items())}),
o AS (SELECT o.*, a.abbr IS NOT NULL AS matched FROM observations o LEFT JOIN a ON upper(trim(o.canton, ' ')) = a.alias)
SELECT dataset_id, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT obs_id) AS repeated_rows,
       COUNT(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing_value,
       COUNT(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)) AS with_coordinates,
       COUNT(*) FILTER (WHERE matched) AS canton_matched,
       ((COUNT(*) FILTER (WHERE matched)) * 20000 + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS canton_match_percent
FROM o GROUP BY dataset_id
"""


def dataset_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows, redelivered rows, missing values, coordinate coverage and
    canton match rate under the strict canton rules."""
    obs = observations(spark, tables_dir)
    # Distinct ids per dataset come from (dataset, id) pairs reduced before counting.
    ids = obs.groupBy("dataset_id", "obs_id").agg(F.count(F.lit(1)).alias("_copies"))
    distinct_ids = ids.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_ids"))
    has_coord = present_number("lat") & present_number("lon")
    per = obs.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~present_number("value")).alias("missing_value"),
        F.count_if(has_coord).alias("with_coordinates"),
        F.count_if(C.strict_abbreviation("canton").isNotNull()).alias("canton_matched"),
    )
    return per.join(distinct_ids, "dataset_id").select(
        "dataset_id",
        "rows",
        (F.col("rows") - F.col("_ids")).alias("repeated_rows"),
        "missing_value",
        "with_coordinates",
        "canton_matched",
        P.rounded_percent(F.col("canton_matched"), F.col("rows")).alias("canton_match_percent"),
    )


INSPECT_TABLE_SCHEMA_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable, (SELECT COUNT(*) FROM observations) AS row_count
FROM information_schema.columns WHERE table_name = 'observations' ORDER BY ordinal_position
"""


def inspect_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the observations table with type and nullability, and the row count."""
    return P.schema_table(observations(spark, tables_dir))


LATE_DELAY_MICROS = 86_400_000_000  # one day

LATE_ARRIVALS_BY_DATASET_SQL = """
WITH d AS (SELECT dataset_id, epoch_us(ingested_at) - epoch_us(recorded_at) AS delay FROM observations)
SELECT dataset_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       round(COUNT(*) FILTER (WHERE delay > 86400000000) * 100.0 / COUNT(*), 2) AS late_percent,
       round(MAX(delay) / 3600000000.0, 3) AS max_delay_hours
FROM d GROUP BY dataset_id
"""


def late_arrivals_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows arriving more than a day after their event time, their
    share, and the longest delay in hours; sizes the watermark a stream needs."""
    obs = observations(spark, tables_dir)
    delay = F.timestamp_diff("MICROSECOND", F.col("recorded_at"), F.col("ingested_at"))
    late = F.count_if(delay > F.lit(LATE_DELAY_MICROS))
    return obs.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        late.alias("late_rows"),
        P.rounded_percent(late, F.count(F.lit(1))).alias("late_percent"),
        F.round(F.max(delay) / F.lit(3_600_000_000.0), 3).alias("max_delay_hours"),
    )


NUMERIC_COLUMNS = ("obs_id", "year", "bfs_nr", "lon", "lat", "coord_e_ch", "coord_n_ch", "value")

PROFILE_DATASET_SQL = f"""
WITH s AS ({INSPECT_TABLE_SCHEMA_SQL}),
m AS ({MISSING_COUNTS_SQL}),
d AS ({DISTINCT_COUNTS_SQL}),
n AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) FILTER (WHERE NOT isnan({c})) AS DOUBLE) AS min_value, "
    f"CAST(MAX({c}) FILTER (WHERE NOT isnan({c})) AS DOUBLE) AS max_value, "
    f"AVG({c}) FILTER (WHERE NOT isnan({c})) AS avg_value FROM observations"
    for c in NUMERIC_COLUMNS
)}),
t AS (SELECT column_name, list({{'value': value, 'count': count}} ORDER BY rank) AS top_values FROM ({TOP_VALUES_SQL})
      GROUP BY column_name)
SELECT s.position, s.column_name, s.data_type, d.rows, m.missing_count, m.missing_percent, d.distinct_count,
       n.min_value, n.max_value, n.avg_value, t.top_values
FROM s JOIN m ON m.column_name = s.column_name JOIN d ON d.column_name = s.column_name
LEFT JOIN n ON n.column_name = s.column_name LEFT JOIN t ON t.column_name = s.column_name
ORDER BY s.position
"""


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the observations in one result."""
    return P.profile(observations(spark, tables_dir), max_columns=80, k=10)


def profile_dataset_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile for very large tables: sketched distinct counts in the one
    statistics pass, values counted only for the columns that get top values."""
    return P.profile(observations(spark, tables_dir), max_columns=80, k=10, approx=True)

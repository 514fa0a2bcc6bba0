"""Question answering, chart recommendations and a first look at the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.operators import explore as X
from opendata_spark.operators import profile as P
from opendata_spark.plans.observations import OBSERVATION_COLUMNS, TEXT_COLUMNS, TIME_SERIES_CHANGE_SQL, TOP_VALUES_SQL, _text_form_sql
from opendata_spark.sources.tables import read_table

QUESTION = "How many finds per canton?"

ANSWER_QUESTION_SQL = """
WITH g AS (SELECT canton, COUNT(*) AS row_count FROM observations GROUP BY canton)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC NULLS LAST, canton ASC NULLS LAST) AS INTEGER) AS rank, canton, row_count
FROM g ORDER BY rank LIMIT 20
"""


def answer_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'How many finds per canton?': row counts per raw canton value, top 20."""
    out = X.answer(read_table(spark, tables_dir, "observations"), QUESTION, limit=20)
    return out.select(out["rank"].cast("int").alias("rank"), "canton", "row_count")


def chart_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charts worth making from the observations, with the rows each could show."""
    return X.recommend(read_table(spark, tables_dir, "observations"))


_CATEGORIES_SQL = f"SELECT column_name FROM ({TOP_VALUES_SQL}) GROUP BY column_name HAVING COUNT(*) >= 2"
CHART_COLUMNS_SQL = f"""
WITH r(place, kind, columns, operator) AS (
  VALUES (1, 'map', ['lon', 'lat'], 'map_layer'), (2, 'time_series', ['year', 'obs_id'], 'time_aggregate'),
         (3, 'canton_bar', ['canton', 'obs_id'], 'normalize_canton_codes'),
         (200, 'scatter', ['obs_id', 'bfs_nr'], 'correlation_analysis'),
         (201, 'correlation_matrix', ['obs_id', 'bfs_nr', 'lon', 'lat', 'coord_e_ch', 'coord_n_ch', 'value'], 'correlation_matrix')
  UNION ALL
  SELECT 100 + list_position({list(OBSERVATION_COLUMNS)}, column_name), 'category_bar', [column_name], 'category_counts'
  FROM ({_CATEGORIES_SQL}))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY place) AS INTEGER) AS position, kind, columns, operator FROM r
"""


def chart_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charts that the observations allow, each with its columns and the operator that prepares it."""
    return chart_recommendations(spark, tables_dir).drop("usable_rows")


FIRST_LOOK_SQL = f"""
WITH t AS ({TIME_SERIES_CHANGE_SQL}), chosen AS ({_CATEGORIES_SQL}),
pieces AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, trim(unnest(string_split({_text_form_sql(c)}, ',')), ' ') AS label FROM observations"
    for c in (*TEXT_COLUMNS, "recorded_at", "ingested_at"))})
SELECT 'profile' AS frame, 'rows' AS label, NULL::DOUBLE AS x, COUNT(*)::DOUBLE AS y FROM observations
UNION ALL SELECT 'profile', 'columns', NULL, {len(OBSERVATION_COLUMNS)}
UNION ALL SELECT 'profile', 'coordinate_rows', NULL, COUNT(*) FROM observations WHERE NOT isnan(lat) AND NOT isnan(lon)
UNION ALL SELECT 'time', year::VARCHAR, year, record_count FROM t
UNION ALL SELECT 'time_change', year::VARCHAR, year, absolute_change FROM t
UNION ALL SELECT 'category:' || column_name, label, NULL, COUNT(*) FROM pieces SEMI JOIN chosen USING (column_name)
          WHERE label <> '' GROUP BY column_name, label
UNION ALL SELECT 'map', epoche, lon, lat FROM observations WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def first_look(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, yearly counts, categories and points of the observations in one long table."""
    return X.first_look(read_table(spark, tables_dir, "observations"), colour="epoche")


def dashboard_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first look with one more frame: the missing share of every column."""
    missing = P.missing_counts(read_table(spark, tables_dir, "observations")).select(
        F.lit("missing").alias("frame"),
        F.col("column_name").alias("label"),
        F.lit(None).cast("double").alias("x"),
        F.col("missing_percent").alias("y"),
    )
    return first_look(spark, tables_dir).unionByName(missing)

"""Jobs over the registry log of table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opendata_spark.operators.filters import project
from opendata_spark.sources import registry as REG
from opendata_spark.sources.tables import read_table


def registry_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_log")


REGISTRY_LATEST_TABLES_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY table_name) AS loads,
                  ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY loaded_at DESC, row_count DESC, local_path DESC) AS rn
           FROM registry_log),
l AS (SELECT * FROM r WHERE rn = 1),
j AS (SELECT *, CASE WHEN COALESCE(json_valid(metadata), false) THEN json_type(metadata) = 'OBJECT' ELSE false END
                 AS is_object FROM l)
SELECT table_name, dataset_id, resource_id, source_url, local_path, row_count, columns,
       CASE WHEN is_object THEN map_from_entries(list_transform(json_keys(metadata), lambda k: {
                'key': k,
                'value': CASE json_type(metadata, '$."' || k || '"')
                             WHEN 'VARCHAR' THEN json_extract_string(metadata, '$."' || k || '"')
                             WHEN 'NULL' THEN NULL
                             ELSE CAST(json_extract(metadata, '$."' || k || '"') AS VARCHAR) END}))
            ELSE MAP {} END AS metadata,
       loaded_at, COALESCE(accessed_at, loaded_at) AS accessed_at, loads
FROM j
"""


def registry_latest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registry: latest load per table name, newest first."""
    return REG.latest_tables(registry_log(spark, tables_dir))


VALIDATE_TABLE_NAMES_SQL = r"""
WITH n AS (SELECT DISTINCT table_name FROM registry_log),
s AS (SELECT table_name, trim(regexp_replace(lower(table_name), '[^a-z0-9]+', '_', 'g'), '_') AS slug FROM n)
SELECT table_name,
       regexp_full_match(table_name, '[A-Za-z_][A-Za-z0-9_]{0,127}') AND NOT starts_with(lower(table_name), 'sys_') AS valid,
       substr(CASE WHEN slug = '' THEN 'table' WHEN regexp_matches(slug, '^[0-9]') THEN 't_' || slug ELSE slug END, 1, 60)
         AS safe_name
FROM s
"""


NORMALIZE_COLUMN_NAMES_SQL = r"""
WITH l AS (SELECT ROW_NUMBER() OVER () AS load_id, table_name, loaded_at, columns FROM registry_log),
c AS (SELECT load_id, table_name, loaded_at, CAST(i AS INTEGER) AS position, columns[i] AS column_name
      FROM (SELECT *, generate_subscripts(columns, 1) AS i FROM l)),
s AS (SELECT *, trim(regexp_replace(lower(strip_accents(column_name)), '[^a-z0-9]+', '_', 'g'), '_') AS slug FROM c),
b AS (SELECT *, left(CASE WHEN slug = '' THEN 'column' WHEN regexp_matches(slug, '^[0-9]') THEN 'c_' || slug ELSE slug END, 80)
                 AS base FROM s),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY load_id, base ORDER BY position) AS k FROM b)
SELECT table_name, loaded_at, position, column_name, CASE WHEN k = 1 THEN base ELSE base || '_' || k END AS identifier FROM n
"""


PROJECT_COLUMNS = ["loaded_at", "table_name", "row_count"]
PROJECT_COLUMNS_SQL = "SELECT loaded_at, table_name, row_count FROM registry_log"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load time, table name and row count of every log row, in that order."""
    return project(registry_log(spark, tables_dir), PROJECT_COLUMNS)


def citation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation rows for the datasets behind the registered tables."""
    latest = REG.latest_tables(registry_log(spark, tables_dir))
    return REG.citations(latest, read_table(spark, tables_dir, "packages"), "en")

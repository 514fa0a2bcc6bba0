"""Jobs over fetched files, download receipts and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.session import run_folder
from opendata_spark.sources import export as E
from opendata_spark.sources import files as FS
from opendata_spark.sources import manifest as M
from opendata_spark.sources import registry as REG
from opendata_spark.sources import typed as TY
from opendata_spark.sources.tables import read_table


def load_resource_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every fetched file strictly: format from suffix and hint, all-or-nothing
    parse, a new table version per loaded file, a registry row per loaded file
    and the content hash of every file."""
    files = read_table(spark, tables_dir, "landing_files")
    root = run_folder(spark, "load_resource_file")
    manifest = FS.load_fetched_files(files, root)
    REG.append(spark, f"{root}/registry", FS.registry_rows(manifest))
    return manifest.select("file_id", "path", "format", "status", "row_count", "columns", "sha256")


def load_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched file as a table with typed columns; type, missing values and range of each column."""
    return TY.load_typed(read_table(spark, tables_dir, "landing_files"), run_folder(spark, "load_typed_tables"))


VERIFY_FILE_MANIFEST_SQL = """
WITH r AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY received_at DESC, size_bytes DESC, sha256 DESC) AS rn
                          FROM file_receipts) WHERE rn = 1),
f AS (SELECT path, lower(sha256(content)) AS actual_sha256, CAST(octet_length(content) AS BIGINT) AS actual_bytes FROM landing_files)
SELECT COALESCE(r.path, f.path) AS path, lower(r.sha256) AS expected_sha256, f.actual_sha256, f.actual_bytes,
       CASE WHEN f.path IS NULL THEN 'missing' WHEN r.path IS NULL THEN 'no_receipt' WHEN f.actual_bytes = 0 THEN 'empty'
            WHEN f.actual_bytes > 78643200 THEN 'oversize'
            WHEN f.actual_bytes <> r.size_bytes OR f.actual_sha256 <> lower(r.sha256) THEN 'changed' ELSE 'ok' END AS status
FROM r FULL OUTER JOIN f ON r.path = f.path
"""


def verify_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the fetched files against their latest download receipts."""
    files = read_table(spark, tables_dir, "landing_files")
    receipts = read_table(spark, tables_dir, "file_receipts")
    return M.verify(M.content_manifest(files), receipts, M.MAX_BYTES)


EXPORT_FILTER = {"year": {"gte": 2020}, "canton": {"in": ["ZH", "BE"]}}
EXPORT_MAX_ROWS = 100_000


def export_filtered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of ZH and BE from 2020 on exported as CSV, JSON lines and Parquet."""
    obs = read_table(spark, tables_dir, "observations")
    path = run_folder(spark, "export_filtered_rows")
    manifest = E.export_rows(obs, path, EXPORT_FILTER, EXPORT_MAX_ROWS, source="observations")
    return manifest.select("format", "total_matching_rows", "row_count", "truncated", "sha256", "path")


BUNDLE_TABLES = ["municipalities", "population", "coded_births"]
BUNDLE_MAX_ROWS = 100_000


def export_table_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities, population and coded births as capped CSV files with headers."""
    tables = {name: read_table(spark, tables_dir, name) for name in BUNDLE_TABLES}
    return E.export_tables(tables, run_folder(spark, "export_table_bundle"), BUNDLE_MAX_ROWS)


def loaded_rows(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Rows of the current version of a table loaded by ``load_resource_file``,
    with the columns named as in the file."""
    log = REG.read_log(spark, f"{root}/registry").filter(F.col("table_name") == table_name)
    current = REG.latest_tables(log).first()
    if current is None:
        raise KeyError(f"No loaded table {table_name!r}")
    data = spark.read.parquet(current["local_path"])
    return data.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(current["columns"])])

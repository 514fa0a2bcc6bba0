"""Reading the portal's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files or directories.

    Parquet keeps column pruning and row-group filter pushdown, so the operators
    downstream only pay for the columns they select.
    """
    return spark.read.parquet(table_path(tables_dir, name))


PORTAL_TABLES = (
    "observations",
    "municipalities",
    "population",
    "packages",
    "coded_births",
    "landing_files",
    "file_receipts",
    "registry_log",
)


def register_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = PORTAL_TABLES) -> list[str]:
    """Register each table of the folder as a temporary view of the same name, so
    ``spark.sql`` can query them; returns the names registered."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)

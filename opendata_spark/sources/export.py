"""Exports with provenance: filtered rows to CSV, JSON lines and Parquet, and
bundles of tables as CSV, each with a manifest row per output.

The rows of one export are written once as Parquet and the other formats are
written from that copy, so every format holds the same rows even when a row
cap picks an arbitrary subset. The content hash of an output folder is the
SHA-256 of the concatenated per-file hashes in file-name order, computed on
the executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of, finite_or_null, is_float_type
from opendata_spark.operators.filters import where

FORMATS = ("csv", "json", "parquet")
MAX_EXPORT_ROWS = 1_000_000


def folder_hash(spark: SparkSession, path: str) -> str:
    """SHA-256 over the hashes of the data files of an output folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    data = files.filter(~F.regexp_extract("path", "([^/]*)$", 1).rlike(r"^[._]"))
    row = data.agg(
        F.sha2(
            F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("path", F.sha2("content", 256).alias("h")))), lambda s: s["h"])),
            256,
        ).alias("h")
    ).first()
    return row["h"]


def json_safe(df: DataFrame) -> DataFrame:
    """NaN and infinities of float columns as NULL."""
    return df.select(
        *[(finite_or_null(f.name) if is_float_type(f.dataType) else col_of(f.name)).alias(f.name) for f in df.schema.fields]
    )


def _write(df: DataFrame, fmt: str, path: str) -> None:
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.parquet(path)


def export_rows(
    df: DataFrame,
    path: str,
    spec: dict[str, Any] | None = None,
    max_rows: int | None = None,
    formats: Sequence[str] = FORMATS,
    source: str | None = None,
) -> DataFrame:
    """Export the rows matching ``spec`` (at most ``max_rows``) in each format below
    ``path``; returns one manifest row per format: format, total_matching_rows,
    row_count, truncated, sha256, path, source and filter. The manifest is also
    written next to the outputs (``path/manifest``, JSON lines)."""
    spark = df.sparkSession
    if max_rows is not None and not 1 <= max_rows <= MAX_EXPORT_ROWS:
        raise ValueError(f"max_rows must be between 1 and {MAX_EXPORT_ROWS}")
    for fmt in formats:
        if fmt not in FORMATS:
            raise ValueError(f"Unknown export format {fmt!r}")
    matching = json_safe(where(df, spec))
    total = matching.count()
    rows = matching.limit(max_rows) if max_rows is not None and total > max_rows else matching
    base = f"{path}/rows.parquet"
    rows.write.mode("errorifexists").parquet(base)
    written = spark.read.parquet(base)
    row_count = written.count()
    manifest = []
    for fmt in formats:
        target = base if fmt == "parquet" else f"{path}/rows.{fmt}"
        if fmt != "parquet":
            _write(written, fmt, target)
        manifest.append(
            (fmt, total, row_count, total > row_count, folder_hash(spark, target), target, source, json.dumps(spec or {}, default=str))
        )
    out = spark.createDataFrame(
        manifest,
        "format string, total_matching_rows bigint, row_count bigint, truncated boolean, sha256 string, "
        "path string, source string, filter string",
    )
    out.coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return spark.read.schema(out.schema).json(f"{path}/manifest")


def export_tables(tables: dict[str, DataFrame], path: str, max_rows: int | None = None) -> DataFrame:
    """Each table as CSV with a header, at most ``max_rows`` rows each and then in
    one file; spaces and quotes are written as they are. Returns one manifest
    row per table: table_name, total_rows, row_count, truncated, path."""
    spark = next(iter(tables.values())).sparkSession
    manifest = []
    for name, df in tables.items():
        total = df.count()
        rows = df.limit(max_rows) if max_rows is not None and total > max_rows else df
        target = f"{path}/{name}.csv"
        _write(rows if max_rows is None else rows.coalesce(1), "csv", target)
        manifest.append((name, total, min(total, max_rows) if max_rows is not None else total, max_rows is not None and total > max_rows, target))
    return spark.createDataFrame(manifest, "table_name string, total_rows bigint, row_count bigint, truncated boolean, path string")

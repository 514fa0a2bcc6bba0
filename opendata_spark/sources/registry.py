"""The table registry: an append-only log of table loads and its current view.

Each load appends one row (table name, source, local path, row count, columns,
metadata as JSON text, load and access time). The current registry is the
latest row per table name; it is derived, never rewritten in place, so an
append never races a reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType
from opendata_spark.functions import text as T
from opendata_spark.operators.catalogue import latest_rows

REGISTRY_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("table_name", "dataset_id", "resource_id", "source_url", "local_path")]
    + [
        StructField("row_count", LongType()),
        StructField("columns", ArrayType(StringType())),
        StructField("metadata", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("accessed_at", TimestampNTZType()),
    ]
)


def parse_metadata(c: str = "metadata"):
    """JSON object text to map<string,string>; non-string values become their JSON
    text (1.50 is printed as 1.5), JSON null is NULL; NULL, invalid or non-object
    text gives an empty map."""
    # Inside an array, text after the object makes the whole invalid or a second element.
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), F.col(c), F.lit("]")), "array<map<string,string>>", options)
    parsed = F.when(F.size(whole) == 1, whole[0])
    is_object = F.btrim(F.col(c), F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(F.when(is_object, parsed), F.create_map().cast("map<string,string>"))


def latest_tables(log: DataFrame) -> DataFrame:
    """Latest load per table name (greatest loaded_at, then row_count, then
    local_path), newest first, with ``loads`` and tolerant metadata."""
    latest = latest_rows(log, "table_name", ["loaded_at", "row_count", "local_path"], count_name="loads")
    return latest.select(
        "table_name",
        "dataset_id",
        "resource_id",
        "source_url",
        "local_path",
        "row_count",
        "columns",
        parse_metadata("metadata").alias("metadata"),
        "loaded_at",
        F.coalesce("accessed_at", "loaded_at").alias("accessed_at"),
        "loads",
    ).orderBy(F.col("loaded_at").desc(), "table_name")


def append(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Append load rows to the registry log under ``root``."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]).write.mode("append").parquet(root)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(root)


def citations(
    latest: DataFrame,
    packages: DataFrame,
    language: str = "en",
    tables: list[str] | None = None,
    chart_tables: list[str] | None = None,
    dataset_ids: list[str] | None = None,
) -> DataFrame:
    """Citation rows from the latest package of each dataset: title, organisation,
    licence, source and access time.

    ``kind`` says why a row is there: 'local_table' for registered tables (all of
    them, or the ``tables`` asked for; unknown names are skipped), 'chart_table'
    for registered tables a chart draws from, 'dataset' for datasets cited
    directly by name. Tables whose dataset has no package keep null package fields.
    """
    needed = packages.select("name", "metadata_modified", "id", "title", "organization", "license_id", "url")
    info = latest_rows(needed, "name", ["metadata_modified", "id"]).select(
        F.col("name").alias("_dataset"),
        T.localized("title", language).alias("dataset_title"),
        F.coalesce(
            T.localized(F.col("organization").getField("title"), language), F.col("organization").getField("name")
        ).alias("organization"),
        F.nullif(T.strip_whitespace("license_id"), F.lit("")).alias("license"),
        F.col("url").alias("_package_url"),
    )
    spark = latest.sparkSession
    columns = ["table_name", "dataset_id", "dataset_title", "organization", "license", "source_url", "accessed_at", "kind"]

    def table_rows(names: list[str] | None, kind: str) -> DataFrame:
        rows = latest
        if names is not None:
            # The requested names are a short caller-given list.
            wanted = spark.createDataFrame([(n,) for n in names], "table_name string")
            rows = rows.join(F.broadcast(wanted), "table_name", "left_semi")
        joined = rows.join(info, rows["dataset_id"] == info["_dataset"], "left")
        return joined.withColumn("kind", F.lit(kind)).select(*columns)

    out = table_rows(tables, "local_table")
    if chart_tables:
        out = out.unionByName(table_rows(chart_tables, "chart_table"))
    if dataset_ids:
        wanted = spark.createDataFrame([(d,) for d in dataset_ids], "_dataset string")
        direct = info.join(F.broadcast(wanted), "_dataset", "inner").select(
            F.lit(None).cast("string").alias("table_name"),
            F.col("_dataset").alias("dataset_id"),
            "dataset_title",
            "organization",
            "license",
            F.col("_package_url").alias("source_url"),
            F.lit(None).cast("timestamp_ntz").alias("accessed_at"),
            F.lit("dataset").alias("kind"),
        )
        out = out.unionByName(direct)
    return out

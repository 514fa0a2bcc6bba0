"""Loaded files as tables with named, typed columns.

A column gets the narrowest type that all of its values fit, whatever file
format they came in. The types are found by one aggregation over all fields of
all files; files of the same columns and types are then written together, and
the registry says which rows of such a table are a file's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opendata_spark.session import materialize
from opendata_spark.sources import files as FS
from opendata_spark.sources import registry as REG

INTEGER = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Spark type of each column type; nested values are kept as JSON text.
STORED_AS = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "nested": "string",
    "text": "string",
}
VERSION = "loaded_file"


def _fits(value: Column, was_string: Column) -> dict[str, Column]:
    """Whether a present value fits each type, narrowest type first. ``was_string``
    is NULL for formats that hold text only."""
    bare = ~F.coalesce(was_string, F.lit(False))
    return {
        "integer": bare & value.rlike(INTEGER) & value.try_cast("bigint").isNotNull(),
        "number": bare & value.rlike(NUMBER),
        "boolean": bare & F.lower(value).isin("true", "false"),
        "date": value.rlike(DATE) & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull(),
        "nested": F.coalesce(~was_string, F.lit(False)) & value.rlike(r"^[\[{]"),
    }


def _present(value: Column, was_string: Column) -> Column:
    """The value, or NULL for an empty field of a text-only format."""
    return F.when(was_string.isNotNull() | (value != F.lit("")), value)


def column_report(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Type, missing values and range of every column of every loaded file:
    file_id, position, column_name, column_type, row_count, missing_count,
    min_value, max_value. Columns without any value are text."""
    was_string = F.get("strings", F.col("at"))
    cells = rows.select("file_id", "strings", F.posexplode("fields").alias("at", "field")).select(
        "file_id",
        (F.col("at") + 1).alias("position"),
        was_string.alias("was_string"),
        _present(F.col("field"), was_string).alias("value"),
    )
    fits = _fits(F.col("value"), F.col("was_string"))
    number = F.when(fits["number"], F.col("value").try_cast("double"))
    found = cells.groupBy("file_id", "position").agg(
        F.count("value").alias("present"),
        *[F.count_if(test).alias(name) for name, test in fits.items()],
        F.min(number).alias("low"),
        F.max(number).alias("high"),
    )
    columns = manifest.filter(F.col("status") == "loaded").select(
        "file_id", "row_count", F.posexplode("columns").alias("at", "column_name")
    )
    narrowest = F.coalesce(
        *[F.when((F.col("present") > 0) & (F.col(name) == F.col("present")), F.lit(name)) for name in fits], F.lit("text")
    )
    numeric = F.col("column_type").isin("integer", "number")
    return (
        columns.withColumn("position", F.col("at") + 1)
        .join(found, ["file_id", "position"], "left")
        .withColumn("column_type", narrowest)
        .select(
            "file_id",
            "position",
            "column_name",
            "column_type",
            "row_count",
            (F.col("row_count") - F.coalesce("present", F.lit(0))).alias("missing_count"),
            F.when(numeric, F.col("low")).alias("min_value"),
            F.when(numeric, F.col("high")).alias("max_value"),
        )
    )


def _distinct_names(names: list[str]) -> list[str]:
    """Names as written; one that differs from an earlier one in case at most gets a
    number, as Spark could not tell the two apart."""
    taken = {VERSION}
    result = []
    for name in names:
        free, number = name, 1
        while free.lower() in taken:
            number += 1
            free = f"{name}_{number}"
        taken.add(free.lower())
        result.append(free)
    return result


def load_typed(files: DataFrame, root: str) -> DataFrame:
    """Load fetched files into typed tables below ``root``; returns ``column_report``.

    Every loaded file becomes a new version of its dataset's table and is entered
    in the registry under ``root`` after it is written. A file that fails adds
    nothing, so the version before it stays the current one. There is one write
    job and one folder for each different list of column names and types, not for
    each file: its rows are in the order of their file, so that one file is read
    without the others.
    """
    spark = files.sparkSession
    manifest = FS.load_fetched_files(files, root, versions=False)
    parsed = f"{root}/tables/kind=row"
    if FS.path_exists(spark, parsed):
        rows = spark.read.parquet(parsed).select("file_id", "row_index", "fields", "strings")
    else:
        rows = spark.createDataFrame([], "file_id long, row_index long, fields array<string>, strings array<boolean>")
    report = materialize(column_report(manifest, rows))
    shape = F.sort_array(F.collect_list(F.struct("position", "column_name", "column_type")))
    shapes = materialize(
        report.groupBy("file_id", "row_count").agg(shape.alias("shape")).withColumn("layout", F.sha2(F.to_json("shape"), 256))
    )
    layouts = shapes.filter("row_count > 0").select("layout", "shape").distinct().collect()
    if layouts:
        order = ("layout", "file_id", "row_index")
        sorted_rows = rows.join(shapes.select("file_id", "layout"), "file_id").repartitionByRange(*order).sortWithinPartitions(*order)
        sorted_rows.write.mode("errorifexists").partitionBy("layout").parquet(f"{root}/sorted")
    for layout in layouts:
        names = _distinct_names([c["column_name"] for c in layout["shape"]])
        fields = [
            _present(F.col("fields")[i], F.col("strings")[i]).try_cast(STORED_AS[c["column_type"]]).alias(name)
            for i, (name, c) in enumerate(zip(names, layout["shape"]))
        ]
        own = spark.read.schema(rows.schema).parquet(f"{root}/sorted/layout={layout['layout']}")
        own.select(*fields, F.col("file_id").alias(VERSION)).write.mode("errorifexists").parquet(f"{root}/typed/{layout['layout']}")
    place = F.when(F.col("row_count") > 0, F.concat(F.lit(f"{root}/typed/"), "layout"))
    placed = manifest.drop("local_path").join(shapes.select("file_id", "layout"), "file_id").withColumn("local_path", place)
    REG.append(spark, f"{root}/registry", FS.registry_rows(placed))
    return report


def open_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """The current version of a table that ``load_typed`` wrote. A file with a
    header only has columns of text and no rows."""
    log = REG.read_log(spark, f"{root}/registry").filter(F.col("table_name") == table_name)
    current = REG.latest_tables(log).first()
    if current is None:
        raise KeyError(f"No loaded table {table_name!r}")
    if current["local_path"] is None:
        return spark.createDataFrame([], ", ".join(f"`{n.replace('`', '``')}` string" for n in _distinct_names(current["columns"])))
    return spark.read.parquet(current["local_path"]).where(F.col(VERSION) == int(current["resource_id"])).drop(VERSION)

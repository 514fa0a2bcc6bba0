"""Incremental jobs on Structured Streaming.

Each ``start_*`` function takes a streaming DataFrame and a root folder (the
query checkpoint and all outputs live below it) and returns the running
query; calling it again with the same root resumes from the checkpoint.
``read_*`` functions return the current result from what was written. The
``(spark, tables_dir)`` functions run a job over a table read as a stream to
completion (``availableNow``) and return its final result.

Rows that only need appending go through Spark's file sink, which writes each
micro-batch exactly once. Other jobs append rows that hold the whole state of
their key, numbered by batch, and readers take the newest row per key; a batch
that is repeated after a failure then adds copies, which change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from opendata_spark.functions import cantons as C
from opendata_spark.functions.columns import descending_text_key, number_or_null
from opendata_spark.operators.catalogue import latest_rows
from opendata_spark.operators.ordered import running_total
from opendata_spark.session import run_folder
from opendata_spark.sources import files as FS
from opendata_spark.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """A Parquet table (file or folder of files) read as a stream, at most
    ``max_files_per_trigger`` files per micro-batch (in modification order)."""
    schema = read_table(spark, tables_dir, name).schema
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder for that file name only.
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(writer: DataStreamWriter, root: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", f"{root}/_checkpoint").trigger(**trigger).start()


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written below ``path``; nothing before its first batch."""
    return spark.read.schema(schema).parquet(path) if FS.path_exists(spark, path) else spark.createDataFrame([], schema)


def _start_changes(changes: DataFrame, root: str, available_now: bool) -> StreamingQuery:
    """Append the keys that each micro-batch changed, with their whole state."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/changes")

    return _start(changes.writeStream.outputMode("update").foreachBatch(append), root, available_now)


def _current(spark: SparkSession, root: str, key: list[str], schema: str) -> DataFrame:
    """The newest state of every key."""
    changes = _written(spark, f"{root}/changes", f"{schema}, _batch bigint")
    return latest_rows(changes, key, ["_batch"]).drop("_batch")


# Observations per event day -------------------------------------------------

DAILY_DDL = "day date, obs_id bigint, value double"


def start_daily_counts(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append day, id and value of every observation. A late row lands in its event
    day whenever it arrives."""
    rows = stream.select(F.to_date("recorded_at").alias("day"), "obs_id", number_or_null("value").alias("value"))
    return _start(rows.writeStream.format("parquet").option("path", f"{root}/days"), root, available_now)


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """day, rows, distinct_obs, value_sum over everything written so far."""
    per_id = _written(spark, f"{root}/days", DAILY_DDL).groupBy("day", "obs_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").alias("value_sum")
    )
    return per_id.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_obs"),
        F.sum("value_sum").alias("value_sum"),
    )


STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(recorded_at AS DATE) AS day, COUNT(*) AS rows, COUNT(DISTINCT obs_id) AS distinct_obs,
       SUM(value) FILTER (WHERE NOT isnan(value)) AS value_sum
FROM observations GROUP BY 1
"""


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per day of event time, late rows included, from the observation stream."""
    root = run_folder(spark, "stream_daily_counts")
    _run_to_end(start_daily_counts(table_stream(spark, tables_dir, "observations"), root))
    return read_daily_counts(spark, root)


def start_daily_counts_windowed(
    stream: DataFrame, root: str, lateness: str = "30 days", available_now: bool = True
) -> StreamingQuery:
    """Bounded-state variant of the daily counts: one-day event-time windows with
    a watermark of ``lateness``. A day is final (appended once) when the
    watermark passes its end; rows arriving later than that are dropped, and
    distinct ids are estimated (HyperLogLog++) so the state per day stays small.
    Use ``start_daily_counts`` when every late row must count."""
    # Watermarks need instants: the stored wall-clock time is read as UTC, so days
    # stay the calendar days as stored whatever the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("recorded_at"))
    day_micros = F.lit(86_400_000_000)
    days = (
        stream.withColumn("_event", F.timestamp_micros(micros))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("obs_id").alias("distinct_obs"),
            F.sum(number_or_null("value")).alias("value_sum"),
        )
        .select(
            F.date_from_unix_date(F.floor(F.unix_micros(F.col("w").getField("start")) / day_micros).cast("int")).alias("day"),
            "rows",
            "distinct_obs",
            "value_sum",
        )
    )
    return _start(days.writeStream.format("parquet").option("path", f"{root}/days"), root, available_now)


# Deduplicated observations ---------------------------------------------------

DEDUPED_COLUMNS = ["obs_id", "dataset_id", "bfs_nr", "value", "recorded_at", "ingested_at"]


def start_dedupe(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append each delivery id once to a Parquet table (file sink, exactly once).

    The seen ids live in the streaming state store, so a repeat arriving any time later is
    still dropped. Use the RocksDB state store provider when the id set is large."""
    rows = stream.dropDuplicates(["obs_id"])
    return _start(rows.writeStream.format("parquet").option("path", f"{root}/table"), root, available_now)


STREAM_DEDUPE_OBSERVATIONS_SQL = """
SELECT DISTINCT obs_id, dataset_id, bfs_nr, value, recorded_at, ingested_at FROM observations
"""


def stream_dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation stream without redelivered copies, written to a table."""
    root = run_folder(spark, "stream_dedupe_observations")
    _run_to_end(start_dedupe(table_stream(spark, tables_dir, "observations"), root))
    return spark.read.parquet(f"{root}/table").select(*DEDUPED_COLUMNS)


# Upserts by key -------------------------------------------------------------------
#
# The stream keeps one aggregation state per key in the state store (the latest
# row by an ordering struct, and the number of rows seen). In update mode each
# micro-batch emits only the keys it changed, with their full current state;
# those rows are appended. The current table is the row of each key from the
# latest batch that emitted it: no batch ever rewrites the whole table, and an
# older row arriving late never wins over a newer one.

BIRTH_KEY = ["dataset_id", "canton", "time_period", "age_mother", "sex_child"]
BIRTH_VALUES = ["obs_value", "obs_status", "published_at"]


def _upsert_stream(stream: DataFrame, key: list[str], values: list[str], ordering, count_name: str) -> DataFrame:
    return stream.groupBy(*key).agg(
        F.max_by(F.struct(*values), ordering).alias("_row"), F.count(F.lit(1)).alias(count_name)
    ).select(*key, *[F.col("_row").getField(v).alias(v) for v in values], count_name)


def start_births_upsert(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Merge coded births revisions by observation key: the latest publication
    wins (then the smallest status, then the largest value); revisions count."""
    ordering = F.struct(F.col("published_at"), descending_text_key("obs_status"), F.col("obs_value"))
    changes = _upsert_stream(stream, BIRTH_KEY, BIRTH_VALUES, ordering, "revisions")
    return _start_changes(changes, root, available_now)


BIRTHS_CURRENT_DDL = (
    "dataset_id string, canton string, time_period int, age_mother string, sex_child string, obs_value bigint, "
    "obs_status string, published_at timestamp_ntz, revisions bigint"
)


def read_births_current(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, BIRTH_KEY, BIRTHS_CURRENT_DDL)


STREAM_BIRTHS_UPSERT_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY dataset_id, canton, time_period, age_mother, sex_child) AS revisions,
                  ROW_NUMBER() OVER (PARTITION BY dataset_id, canton, time_period, age_mother, sex_child
                                     ORDER BY published_at DESC, obs_status ASC, obs_value DESC NULLS LAST) AS rn
           FROM coded_births)
SELECT dataset_id, canton, time_period, age_mother, sex_child, obs_value, obs_status, published_at, revisions
FROM r WHERE rn = 1
"""


def stream_births_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded births revisions merged from a stream into the current table."""
    root = run_folder(spark, "stream_births_upsert")
    _run_to_end(start_births_upsert(table_stream(spark, tables_dir, "coded_births"), root))
    return read_births_current(spark, root)


REGISTRY_COLUMNS = ["table_name", "dataset_id", "local_path", "row_count", "loaded_at"]


def start_registry_upsert(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Upsert load-log entries by table name: the greatest loaded_at (then row
    count, then local path) wins; loads count every entry seen."""
    ordering = F.struct("loaded_at", "row_count", "local_path")
    changes = _upsert_stream(stream, ["table_name"], REGISTRY_COLUMNS[1:], ordering, "loads")
    return _start_changes(changes, root, available_now)


REGISTRY_CURRENT_DDL = (
    "table_name string, dataset_id string, local_path string, row_count bigint, loaded_at timestamp_ntz, loads bigint"
)


def read_registry_current(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, ["table_name"], REGISTRY_CURRENT_DDL)


STREAM_REGISTRY_UPSERT_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY table_name) AS loads,
                  ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY loaded_at DESC, row_count DESC, local_path DESC) AS rn
           FROM registry_log)
SELECT table_name, dataset_id, local_path, row_count, loaded_at, loads FROM r WHERE rn = 1
"""


def stream_registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registry maintained from the load log read as a stream."""
    root = run_folder(spark, "stream_registry_upsert")
    _run_to_end(start_registry_upsert(table_stream(spark, tables_dir, "registry_log"), root))
    return read_registry_current(spark, root)


# Canton totals --------------------------------------------------------------------

CANTON_TOTALS_DDL = "abbreviation string, rows bigint, value_sum double"


def start_canton_totals(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Running rows and value sums per strictly normalised canton, as a stateful
    streaming aggregation."""
    totals = (
        stream.select(C.strict_abbreviation("canton").alias("abbreviation"), number_or_null("value").alias("v"))
        .groupBy("abbreviation")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("v").alias("value_sum"))
    )
    return _start_changes(totals, root, available_now)


STREAM_CANTON_TOTALS_SQL = f"""
WITH a(alias, abbr) AS (VALUES {", ".join(f"('{k}', '{v}')" for k, v in C.strict_aliases().items())})
SELECT a.abbr AS abbreviation, COUNT(*) AS rows, SUM(value) FILTER (WHERE NOT isnan(value)) AS value_sum
FROM observations o LEFT JOIN a ON upper(trim(o.canton, ' ')) = a.alias GROUP BY 1
"""


def stream_canton_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of observations per normalised canton from the observation stream."""
    root = run_folder(spark, "stream_canton_totals")
    _run_to_end(start_canton_totals(table_stream(spark, tables_dir, "observations"), root))
    return read_canton_totals(spark, root)


def read_canton_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals per canton."""
    return _current(spark, root, ["abbreviation"], CANTON_TOTALS_DDL)


# Incremental file ingest -----------------------------------------------------------


INGEST_MANIFEST_DDL = (
    "file_id bigint, path string, dataset_id string, fetched_at timestamp_ntz, format string, sha256 string, "
    "table_name string, status string, row_count bigint, columns array<string>, local_path string"
)


def start_file_ingest(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Load each micro-batch of fetched files into table versions and list them in
    a manifest, failed and unsupported files too. A batch repeated after a failure
    loads its files into a new folder, and the manifest entry made last counts."""

    def load(batch: DataFrame, batch_id: int) -> None:
        manifest = FS.load_fetched_files(batch, f"{root}/loads/{batch_id}-{uuid.uuid4().hex}")
        manifest.withColumn("_written", F.current_timestamp()).write.mode("append").parquet(f"{root}/manifest")

    return _start(stream.writeStream.foreachBatch(load), root, available_now)


def read_ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    entries = _written(spark, f"{root}/manifest", f"{INGEST_MANIFEST_DDL}, _written timestamp")
    return latest_rows(entries, "file_id", ["_written", "local_path"]).drop("_written")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Files that failed to parse or have an unsupported format."""
    return read_ingest_manifest(spark, root).filter(F.col("status") != "loaded")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files with the running total of loaded rows in fetch order."""
    loaded = read_ingest_manifest(spark, root).filter(F.col("status") == "loaded")
    totals = running_total(loaded, ["fetched_at", "file_id"], "row_count", name="loaded_rows_total")
    return totals.select("file_id", "path", "row_count", "sha256", F.col("loaded_rows_total").cast("long"))


def incremental_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched files ingested from a stream, each loaded file once, with running totals."""
    root = run_folder(spark, "incremental_file_ingest")
    _run_to_end(start_file_ingest(table_stream(spark, tables_dir, "landing_files"), root))
    return read_ingested(spark, root)

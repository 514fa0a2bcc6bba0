"""Spark session and shared output folders.

Every job that writes (cleaned tables, exports, stream state) writes below the
folder the cluster names in ``spark.checkpoint.dir``; a cluster sets that to a
shared file system. ``spark.opendata.output.dir`` overrides it, and the session
warehouse folder is the last fallback. Each run writes into a fresh sub-folder,
so nothing has to be deleted and a rerun never reads half-written output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.opendata.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (seen ids, latest rows per key) grows with the keys: keep it
    # in RocksDB on local disk, checkpointed to the shared folder.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "opendata-spark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    AQE stays on so that joins re-plan at run time (broadcast when a side turns
    out small, split skewed partitions) and shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream state."""
    explicit = _conf(spark, OUTPUT_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/opendata"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/opendata"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder of the session.

    The cluster's ``spark.checkpoint.dir`` is used as it is; only when it is unset
    (a local run) the output root is used instead.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    checkpoint = _conf(spark, CHECKPOINT_CONF)
    if not checkpoint:
        checkpoint = output_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from there.

    Used where one intermediate feeds several jobs (split points, then the
    bucketed pass): it is computed once, and a lost executor recomputes from the
    checkpoint instead of from the raw tables."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_shuffles(spark: SparkSession, rows: int, rows_per_task: int = 1_000_000) -> Iterator[None]:
    """Shuffles that run inside get at least one partition per ``rows_per_task`` of the ``rows`` expected.

    Aggregations of nearly distinct keys hold a task's keys in memory, so their tasks
    must not grow with the table. Small partitions are merged up to 16 MB only."""
    tasks = "spark.sql.shuffle.partitions"
    settings = {
        tasks: str(max(int(spark.conf.get(tasks)), -(-rows // rows_per_task))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers on every executor.

    Arrow UDFs and ``mapInPandas`` run this package's code on the executors. When
    it is not installed there, the package is zipped once per application and
    handed to ``SparkContext.addPyFile``, which copies it to each executor the
    way ``--py-files`` does."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    import opendata_spark

    package_dir = os.path.dirname(os.path.abspath(opendata_spark.__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="opendata-spark-code-"), "opendata_spark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

"""Filter specifications, paging, projection and the streaming jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from helpers import same_rows, spark_rows, sql_rows

from opendata_spark.operators import filters as FL
from opendata_spark.plans import births, observations, registry
from opendata_spark.streaming import jobs as S


@pytest.fixture
def people(spark):
    # Made-up rows with NULLs, a NaN and wildcard characters.
    rows = [(1, "Zürich", 10.0, "a%b"), (2, "ZÜRICH", None, "ab"), (3, None, float("nan"), "a_b"), (4, "Bern", 3.0, None)]
    return spark.createDataFrame(rows, "id int, town string, v double, code string")


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_filter_semantics(people):
    assert ids(FL.where(people, {"town": None})) == [3]
    assert ids(FL.where(people, {"town": {"ne": "Bern"}})) == [1, 2]
    assert ids(FL.where(people, {"town": {"ne": None}})) == [1, 2, 4]
    assert ids(FL.where(people, {"v": {"gt": 2, "lt": 11}})) == [1, 4]
    assert ids(FL.where(people, {"v": {"gt": None}})) == []
    assert ids(FL.where(people, {"town": {"contains": "züri"}})) == [1, 2]
    assert ids(FL.where(people, {"code": {"contains": "a_b"}})) == [1, 3]
    assert ids(FL.where(people, {"town": {"in": ["Bern", None]}})) == [4]
    assert ids(FL.where(people, {"town": {"not_in": ["Bern"]}})) == [1, 2]
    assert ids(FL.where(people, {"town": {"not_in": ["Bern", None]}})) == []
    assert ids(FL.where(people, {"town": ["Bern", "Zürich"]})) == [1, 4]
    assert ids(FL.where(people, {"v": {"ne": None}})) == [1, 3, 4]
    assert ids(FL.where(people, {})) == [1, 2, 3, 4]
    for bad in ({"nope": 1}, {"town": {"like": "x"}}, {"town": {"in": []}}, {"town": []}):
        with pytest.raises(FL.FilterError):
            FL.where(people, bad)


def test_count_rows_and_page(people):
    # NaN sorts above every number, so it passes ``gte 3``, as in SQL engines that order NaN last.
    assert tuple(FL.count_rows(people, {"v": {"gte": 3}}).first()) == (3, 4)
    first = FL.page(people, ["id"], limit=3, offset=0).collect()
    assert [r["page_position"] for r in first] == [1, 2, 3] and all(r["has_more"] and r["next_offset"] == 3 for r in first)
    last = FL.page(people, ["id"], limit=3, offset=3).collect()
    assert [(r["id"], r["has_more"], r["next_offset"]) for r in last] == [(4, False, None)]
    assert FL.page(people, ["id"], limit=3, offset=9).count() == 0
    assert [r["id"] for r in FL.page_after(people, "id", 2, 5).collect()] == [3, 4]
    with pytest.raises(FL.FilterError):
        FL.page(people, ["id"], limit=1001)


def test_project_columns(spark, tables_dir):
    df = registry.project_columns(spark, tables_dir)
    assert df.columns == ["loaded_at", "table_name", "row_count"]
    with pytest.raises(FL.FilterError, match="rowcount"):
        FL.project(spark.read.parquet(f"{tables_dir}/registry_log.parquet"), ["loaded_at", "rowcount"])
    quoted = spark.createDataFrame([(1, 2)], '`a"b` int, `c d` int')
    assert FL.project(quoted, ['c d', 'a"b']).columns == ["c d", 'a"b']


def test_stream_jobs_equal_batch(spark, tables_dir):
    deduped = observations.dedupe_observations(spark, tables_dir)
    assert same_rows(spark_rows(S.stream_dedupe_observations(spark, tables_dir)), spark_rows(deduped, S.DEDUPED_COLUMNS))
    assert same_rows(spark_rows(S.stream_births_upsert(spark, tables_dir)), spark_rows(births.births_latest_revision(spark, tables_dir)))
    latest = registry.registry_latest_tables(spark, tables_dir)
    assert same_rows(spark_rows(S.stream_registry_upsert(spark, tables_dir)), spark_rows(latest, S.REGISTRY_COLUMNS + ["loads"]))
    _, daily = sql_rows(
        tables_dir,
        "SELECT CAST(recorded_at AS DATE) AS day, COUNT(*) AS rows, COUNT(DISTINCT obs_id) AS distinct_obs, "
        "SUM(value) FILTER (WHERE NOT isnan(value)) AS value_sum FROM observations GROUP BY 1",
    )
    assert same_rows(spark_rows(S.stream_daily_counts(spark, tables_dir)), daily)
    _, totals = sql_rows(
        tables_dir,
        "SELECT a.abbreviation, COUNT(*) AS rows, SUM(value) FILTER (WHERE NOT isnan(value)) AS value_sum FROM observations o "
        "LEFT JOIN (SELECT * FROM (VALUES " + ",".join(
            f"('{k}','{v}')" for k, v in __import__("opendata_spark.functions.cantons", fromlist=["x"]).strict_aliases().items()
        ) + ") t(alias, abbreviation)) a ON upper(trim(o.canton, ' ')) = a.alias GROUP BY 1",
    )
    assert same_rows(spark_rows(S.stream_canton_totals(spark, tables_dir)), totals)


def test_incremental_ingest_equals_batch_load(spark, tables_dir):
    from opendata_spark.plans import files

    loaded = [r for r in files.load_resource_file(spark, tables_dir).collect() if r["status"] == "loaded"]
    got = S.incremental_file_ingest(spark, tables_dir).collect()
    meta = {r["file_id"]: r["fetched_at"] for r in pq.read_table(f"{tables_dir}/landing_files.parquet").to_pylist()}
    order = sorted(loaded, key=lambda r: (meta[r["file_id"]], r["file_id"]))
    total, expected = 0, []
    for r in order:
        total += r["row_count"]
        expected.append((r["file_id"], r["path"], r["row_count"], r["sha256"], total))
    assert same_rows([tuple(r) for r in got], expected)


def test_stream_restart_does_not_double_count(spark, tmp_path):
    src = tmp_path / "src"
    root = str(tmp_path / "job")
    rows = [(i, "d", None, "ZH", 1, float(i), None, None) for i in range(10)]
    schema = "obs_id long, dataset_id string, year int, canton string, bfs_nr int, value double, recorded_at timestamp_ntz, ingested_at timestamp_ntz"
    spark.createDataFrame(rows[:6], schema).coalesce(1).write.parquet(str(src / "part1"))
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
    S.start_dedupe(stream(), root).awaitTermination()
    # A restart with the same checkpoint after more (and repeated) rows arrive.
    spark.createDataFrame(rows[4:], schema).coalesce(1).write.parquet(str(src / "part2"))
    S.start_dedupe(stream(), root).awaitTermination()
    S.start_dedupe(stream(), root).awaitTermination()
    assert sorted(r["obs_id"] for r in spark.read.parquet(f"{root}/table").collect()) == list(range(10))


def test_deep_page_equals_top_k_page(spark, tables_dir, monkeypatch):
    obs = spark.read.parquet(f"{tables_dir}/observations.parquet")
    shallow = FL.page(obs, ["ingested_at", "obs_id"], limit=50, offset=120)
    monkeypatch.setattr(FL, "TOP_K_PAGE_ROWS", 0)
    from opendata_spark.operators import ordered as O

    monkeypatch.setattr(O, "MIN_ROWS_PER_BUCKET", 500)
    deep = FL.page(obs, ["ingested_at", "obs_id"], limit=50, offset=120)
    cols = ["page_position", "obs_id", "has_more", "next_offset"]
    assert spark_rows(deep, cols) == spark_rows(shallow, cols)
    tail = FL.page(obs, ["obs_id"], limit=10, offset=obs.count() - 3).collect()
    assert len(tail) == 3 and not tail[0]["has_more"]


def test_unlimited_ranking(spark, people):
    from opendata_spark.operators import aggregate as A

    full = A.group_aggregate(people, "town", "v", "max", limit=None).collect()
    top = A.group_aggregate(people, "town", "v", "max", limit=10).collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in top]


def test_births_upsert_late_older_revision_and_restart(spark, tmp_path):
    src, root = tmp_path / "src", str(tmp_path / "job")
    schema = spark.read.parquet(f"{tables_dir_of(spark)}/coded_births.parquet").schema
    import datetime

    new = datetime.datetime(2024, 5, 1)
    old = datetime.datetime(2023, 5, 1)
    key = ("d1", "ZH", 2020, "_T", "_T")
    spark.createDataFrame([(*key, 120, "A", new)], schema).coalesce(1).write.parquet(str(src / "b1"))
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
    S.start_births_upsert(stream(), root).awaitTermination()
    # The older revision arrives after the newer one, then the job restarts.
    spark.createDataFrame([(*key, 100, "P", old), ("d1", "BE", 2020, "_T", "_T", 7, "A", old)], schema).coalesce(1).write.parquet(
        str(src / "b2")
    )
    S.start_births_upsert(stream(), root).awaitTermination()
    S.start_births_upsert(stream(), root).awaitTermination()
    got = {r["canton"]: (r["obs_value"], r["obs_status"], r["revisions"]) for r in S.read_births_current(spark, root).collect()}
    assert got == {"ZH": (120, "A", 2), "BE": (7, "A", 1)}


def tables_dir_of(spark):
    from helpers import SF

    return SF


def test_incremental_ingest_over_several_batches_with_restart(spark, tmp_path):
    from helpers import SF

    from opendata_spark.plans import files

    landing = spark.read.parquet(f"{SF}/landing_files.parquet")
    src, root = tmp_path / "landing", str(tmp_path / "ingest")
    ids = sorted(r["file_id"] for r in landing.select("file_id").collect())
    cuts = [ids[: len(ids) // 3], ids[len(ids) // 3 : 2 * len(ids) // 3], ids[2 * len(ids) // 3 :]]
    for k, part in enumerate(cuts[:2]):
        landing.filter(landing.file_id.isin(part)).coalesce(1).write.parquet(str(src / f"delivery={k}"))
    stream = lambda: spark.readStream.schema(landing.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(str(src))
    S.start_file_ingest(stream(), root).awaitTermination()
    # A stop, then the last delivery arrives and the job resumes from its checkpoint.
    landing.filter(landing.file_id.isin(cuts[2])).coalesce(1).write.parquet(str(src / "delivery=2"))
    S.start_file_ingest(stream(), root).awaitTermination()
    S.start_file_ingest(stream(), root).awaitTermination()
    got = sorted(tuple(r) for r in S.read_ingested(spark, root).collect())
    batch = [r for r in files.load_resource_file(spark, SF).collect()]
    meta = {r["file_id"]: r["fetched_at"] for r in landing.select("file_id", "fetched_at").collect()}
    total, expected = 0, []
    for r in sorted((r for r in batch if r["status"] == "loaded"), key=lambda r: (meta[r["file_id"]], r["file_id"])):
        total += r["row_count"]
        expected.append((r["file_id"], r["path"], r["row_count"], r["sha256"], total))
    assert got == sorted(expected)
    quarantined = sorted(r["file_id"] for r in S.quarantine(spark, root).collect())
    assert quarantined == sorted(r["file_id"] for r in batch if r["status"] != "loaded")


def test_windowed_daily_counts_close_days_behind_the_watermark(spark, tmp_path):
    import datetime

    src, root = tmp_path / "src", str(tmp_path / "job")
    schema = "obs_id long, value double, recorded_at timestamp_ntz"
    day = lambda d, h=12: datetime.datetime(2024, 1, d, h)
    spark.createDataFrame([(1, 1.0, day(1)), (2, 2.0, day(1)), (2, 2.0, day(1, 13)), (3, 5.0, day(2))], schema).coalesce(
        1
    ).write.parquet(str(src / "a"))
    spark.createDataFrame([(4, 1.0, day(9))], schema).coalesce(1).write.parquet(str(src / "b"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(src))
    S.start_daily_counts_windowed(stream, root, lateness="1 day").awaitTermination()
    got = {r["day"]: (r["rows"], r["distinct_obs"], r["value_sum"]) for r in spark.read.parquet(f"{root}/days").collect()}
    assert got == {datetime.date(2024, 1, 1): (3, 2, 5.0), datetime.date(2024, 1, 2): (1, 1, 5.0)}


def test_dedupe_stream_with_a_hot_group_of_copies(spark, tmp_path):
    src, root = tmp_path / "src", str(tmp_path / "job")
    schema = "obs_id long, dataset_id string, value double"
    # A third of the rows are copies of one id, spread over several files.
    rows = [(0 if i % 3 == 0 else i, "d", float(i % 3 == 0 and 1 or i)) for i in range(3000)]
    spark.createDataFrame(rows, schema).repartition(6).write.parquet(str(src / "a"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
    S.start_dedupe(stream, root).awaitTermination()
    out = spark.read.parquet(f"{root}/table").collect()
    assert sorted(r["obs_id"] for r in out) == sorted({r[0] for r in rows})


def test_stream_readers_before_any_batch(spark, tmp_path):
    root = str(tmp_path / "nothing")
    assert S.read_births_current(spark, root).count() == 0
    assert S.read_registry_current(spark, root).count() == 0
    assert S.read_ingested(spark, root).count() == 0
    assert S.quarantine(spark, root).count() == 0
    assert S.read_daily_counts(spark, root).count() == 0


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """A stop after a batch was written but before Spark noted it makes Spark run it again."""
    src, root = tmp_path / "src", tmp_path / "job"
    schema = "canton string, value double"
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
    spark.createDataFrame([("ZH", 1.0), ("ZH", 2.0), ("?", None)], schema).coalesce(1).write.parquet(str(src / "a"))
    S.start_canton_totals(stream(), str(root)).awaitTermination()
    for noted in (root / "_checkpoint" / "commits").glob("*0*"):
        noted.unlink()
    spark.createDataFrame([("BE", 5.0), ("ZH", 4.0)], schema).coalesce(1).write.parquet(str(src / "b"))
    S.start_canton_totals(stream(), str(root)).awaitTermination()
    assert spark.read.parquet(str(root / "changes")).where("_batch = 0").count() == 4  # written twice
    got = {r["abbreviation"]: (r["rows"], r["value_sum"]) for r in S.read_canton_totals(spark, str(root)).collect()}
    assert got == {"ZH": (3, 7.0), "BE": (1, 5.0), None: (1, None)}

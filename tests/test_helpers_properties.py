"""Properties of small helpers, over many generated inputs at once."""

from __future__ import annotations

import random

from opendata_spark import session
from opendata_spark.functions.columns import descending_text_key
from opendata_spark.operators import joins


def test_descending_text_key_reverses_code_point_order(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "z", "A", "0", " ", "é", "ü", "中", "\U0001f600", ""]
    texts = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4))) for _ in range(300)})
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    keys = {r["t"]: r["k"] for r in df.select("t", descending_text_key("t").alias("k")).collect()}
    by_bytes = sorted(texts, key=lambda t: t.encode("utf-8"))
    assert sorted(texts, key=lambda t: keys[t], reverse=True) == by_bytes
    assert all(keys[None] < keys[t] for t in texts)


def test_json_records_round_trip(spark):
    import datetime
    import json
    import math

    from opendata_spark.functions.columns import json_record

    rng = random.Random(11)
    specials = [float("nan"), float("inf"), float("-inf"), None, 0.0, -0.0, 1e-9, 1e300, 12.5]
    texts = ["Zürich", 'quote " and \\ backslash', "tab\there", "中文", None, ""]
    rows = [
        (i, rng.choice(texts), rng.choice(specials), datetime.datetime(2024, 1, 1, 0, 0, 0, rng.randint(0, 999999)))
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "id long, name string, v double, ts timestamp_ntz")
    out = df.select("id", json_record(df.schema, ["id", "name", "v", "ts"]).alias("r")).collect()
    by_id = {r[0]: r for r in rows}
    for r in out:
        rec = json.loads(r["r"])
        src = by_id[r["id"]]
        assert rec["name"] == src[1]
        assert rec["v"] == (None if src[2] is None or not math.isfinite(src[2]) else src[2])
        assert rec["ts"] == src[3].strftime("%Y-%m-%dT%H:%M:%S.%f")


def test_shuffles_of_many_rows_get_more_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with session.small_shuffles(spark, 1_000_000 * int(before) + 1):
        assert int(spark.conf.get(key)) == int(before) + 1
    with session.small_shuffles(spark, 10):
        assert spark.conf.get(key) == before
    assert spark.conf.get(key) == before


def test_key_overlap_reads_each_table_once_and_takes_many_columns(spark):
    left = spark.range(10).selectExpr(*[f"id + {i} AS l{i}" for i in range(40)])
    right = spark.range(10).selectExpr(*[f"id + {i} AS r{i}" for i in range(40)])
    found = joins.key_overlap({"a": left, "b": right}, [(f"a.l{i}", f"b.r{39 - i}") for i in range(40)])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 2
    rows = {r["left_column"]: (r["left_values"], r["right_values"], r["overlap"]) for r in found.collect()}
    assert rows == {f"a.l{i}": (10, 10, max(0, 10 - abs(39 - 2 * i))) for i in range(40)}

"""Whole and correct results when one key holds a third of all rows."""

from __future__ import annotations

import pandas as pd
import pytest

from opendata_spark.operators import aggregate as A
from opendata_spark.operators import catalogue as K
from opendata_spark.operators import joins as J
from opendata_spark.operators import ordered as O


@pytest.fixture
def skewed(spark):
    # Made-up rows: key 0 holds a third of them; values repeat within keys.
    rows = [(0 if i % 3 == 0 else i % 97, i, float(i % 11), i % 5) for i in range(6000)]
    return spark.createDataFrame(rows, "k long, t long, v double, c long"), pd.DataFrame(rows, columns=["k", "t", "v", "c"])


def test_latest_row_per_hot_key(skewed):
    df, pdf = skewed
    got = {r["k"]: (r["t"], r["n"]) for r in K.latest_rows(df, "k", ["t"], count_name="n").collect()}
    expected = {k: (g.t.max(), len(g)) for k, g in pdf.groupby("k")}
    assert got == expected


def test_top_per_group_and_rates(skewed, spark):
    df, pdf = skewed
    best = {r["k"]: r["t"] for r in A.top_per_group(df, "k", ["v", "t"]).collect()}
    assert best == {k: g.sort_values(["v", "t"]).iloc[-1].t for k, g in pdf.groupby("k")}
    dims = spark.createDataFrame([(k, 10) for k in range(97)], "k long, pop long")
    rates = {r["k"]: r["rate"] for r in J.rate_join(df, dims, "k", "k", "v", "pop").collect()}
    sums = pdf.groupby("k").v.sum()
    assert all(abs(rates[k] - sums[k] * 100000 / 10) < 1e-6 for k in sums.index)


def test_ranks_with_a_hot_value(skewed, monkeypatch):
    df, pdf = skewed
    monkeypatch.setattr(O, "MIN_ROWS_PER_BUCKET", 10)
    got = O.average_rank(df, "k").toPandas().set_index("value").sort_index()
    ranks = pdf.k.astype(float).rank()
    expected = pd.DataFrame({"v": pdf.k.astype(float), "r": ranks}).groupby("v").r.first()
    assert got.avg_rank.tolist() == expected.tolist()
    positions = O.positions(df, ["k", "t"]).select("position").toPandas().position.sort_values().tolist()
    assert positions == list(range(1, len(pdf) + 1))


def test_grain_with_hot_copies(spark):
    rows = [(1, "x")] * 2000 + [(i, "y") for i in range(2, 1002)]
    df = spark.createDataFrame(rows, "id long, s string")
    grain = A.duplicate_keys(df, ["id"]).first()
    assert (grain["total_rows"], grain["distinct_keys"], grain["duplicate_groups"], grain["rows_in_duplicates"]) == (
        3000,
        1001,
        1,
        2000,
    )

"""Statistics against pandas and numpy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from helpers import close

from opendata_spark.operators import ordered as O
from opendata_spark.operators import stats as S
from opendata_spark.plans import births, observations, pairs


def pearson(x, y):
    if len(x) < 2 or np.std(x) == 0 or np.std(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def rounded(v, d):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, d)


def check_correlation(row, x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    r = pearson(x, y)
    rs = pearson(pd.Series(x).rank().to_numpy(), pd.Series(y).rank().to_numpy())
    assert row[0] == len(x)
    assert close(row["pearson"], rounded(r, 6), 1e-5)
    assert close(row["spearman"], rounded(rs, 6), 1e-5)
    assert close(row["r_squared"], rounded(None if r is None else r * r, 6), 1e-5)
    if len(x) >= 2 and np.var(x) > 0:
        slope, intercept = np.polyfit(x, y, 1)
        assert close(row["slope"], round(slope, 8), 1e-6)
        assert close(row["intercept"], round(intercept, 4), 1e-6)
    else:
        assert row["slope"] is None


def test_correlation_analysis(spark, tables_dir):
    df = pq.read_table(f"{tables_dir}/coded_births.parquet").to_pandas()
    df = df[(df.sex_child == "_T") & df.time_period.notna() & df.obs_value.notna()]
    row = births.correlation_analysis(spark, tables_dir).first()
    check_correlation(row, df.time_period, df.obs_value)


def test_compare_tables(spark, tables_dir):
    m = pq.read_table(f"{tables_dir}/municipalities.parquet").to_pandas()
    p = pq.read_table(f"{tables_dir}/population.parquet").to_pandas()
    j = m[["bfs_nr", "area_km2"]].dropna().merge(p[["bfs_nr", "population"]].dropna(), on="bfs_nr")
    row = pairs.compare_tables(spark, tables_dir).first()
    check_correlation(row, j.area_km2, j.population)


def test_correlation_constant_and_tiny(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, float("nan")), (None, 1.0)], "x double, y double")
    row = S.correlation(df, "x", "y").first()
    assert row["rows"] == 2 and row["pearson"] is None and row["slope"] is None and row["spearman"] is None
    one = S.correlation(df.limit(1), "x", "y").first()
    assert one["pearson"] is None


def test_correlation_matrix(spark, tables_dir):
    cols = observations.CORRELATION_MATRIX_COLUMNS
    df = pq.read_table(f"{tables_dir}/observations.parquet", columns=cols).to_pandas()
    kept = [c for c in cols if df[c].notna().sum() >= 2 and df[c].min() < df[c].max()]
    got = {(r["metric_x"], r["metric_y"]): r["correlation"] for r in observations.correlation_matrix(spark, tables_dir).collect()}
    assert set(got) == {(a, b) for a in kept for b in kept}
    for a in kept:
        for b in kept:
            if a == b:
                assert got[(a, b)] == 1.0
                continue
            both = df[[a, b]].dropna()
            assert close(got[(a, b)], rounded(pearson(both[a].to_numpy(), both[b].to_numpy()), 6), 1e-5)


def test_linear_residuals(spark, tables_dir):
    df = pq.read_table(f"{tables_dir}/coded_births.parquet").to_pandas()
    df = df[df.time_period.notna() & df.obs_value.notna()]
    slope, intercept = np.polyfit(df.time_period.astype(float), df.obs_value.astype(float), 1)
    out = births.linear_residuals(spark, tables_dir).toPandas()
    assert len(out) == len(df)
    assert np.allclose(out.predicted_y, intercept + slope * out.x, rtol=1e-6)
    assert np.allclose(out.residual_y, out.y - out.predicted_y, rtol=1e-6, atol=1e-6)


def test_average_rank_law_and_values(spark, tables_dir):
    df = pq.read_table(f"{tables_dir}/observations.parquet", columns=["value"]).to_pandas()
    v = df.value.dropna()
    ranks = v.rank(method="average")
    expected = pd.DataFrame({"value": v, "r": ranks}).groupby("value").agg(rows=("r", "size"), avg_rank=("r", "first"))
    got = observations.average_rank(spark, tables_dir).toPandas().set_index("value").sort_index()
    assert got.rows.tolist() == expected.rows.tolist()
    assert np.allclose(got.avg_rank, expected.avg_rank)
    n = len(v)
    assert math.isclose((got.avg_rank * got.rows).sum(), n * (n + 1) / 2)


@pytest.mark.parametrize("buckets", [1, 3, 50])
def test_ordered_operators_across_buckets(spark, buckets, monkeypatch):
    monkeypatch.setattr(O, "MIN_ROWS_PER_BUCKET", 1)
    rows = [(i % 17 if i % 5 else None, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, w double")
    got = O.average_rank(df, "k", buckets=buckets).toPandas().set_index("value").sort_index()
    s = pd.Series([r[0] for r in rows if r[0] is not None], dtype=float)
    exp = pd.DataFrame({"v": s, "r": s.rank()}).groupby("v").r.first()
    assert np.allclose(got.avg_rank.to_numpy(), exp.to_numpy())
    series = spark.createDataFrame([(t, t * 2) for t in range(40)] + [(None, 7)], "t int, m int")
    prev = O.previous_values(series, "t", ["m"], buckets=buckets).toPandas()
    prev = prev.sort_values("t", na_position="last").reset_index(drop=True)
    assert prev.previous_m.isna().iloc[0]
    assert prev.previous_m.iloc[1:].tolist() == prev.m.iloc[:-1].tolist()
    totals = O.running_total(series, ["t"], "m", buckets=buckets).toPandas().sort_values("t", na_position="last")
    assert totals.running_total.tolist() == totals.m.cumsum().tolist()


def test_outliers_zero_std(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "id int, v double")
    out = S.outlier_rows(df, "v", "id", threshold=0.0).collect()
    assert [(r["id"], r["z_score"]) for r in out] == [(1, 0.0), (2, 0.0)]


def test_correlation_matrix_in_chunks(spark, tables_dir):
    cols = observations.CORRELATION_MATRIX_COLUMNS
    df = spark.read.parquet(f"{tables_dir}/observations.parquet")
    whole = {(r[0], r[1]): r[2] for r in S.correlation_matrix(df, cols).collect()}
    chunked = {(r[0], r[1]): r[2] for r in S.correlation_matrix(df, cols, pairs_per_scan=2).collect()}
    assert whole == chunked and len(whole) == len(cols) ** 2


def test_primary_metric_excluding_roles(spark):
    from opendata_spark.operators import roles as R

    schema = spark.createDataFrame([(1.0, 2.0, 3.0)], "lon double, obs_id double, value double").schema
    assert R.primary(schema)["metric"] == "lon"
    assert R.primary(schema, exclude_roles=("latitude", "longitude", "identifier"))["metric"] == "value"


def test_positions_split_a_hot_first_column(spark, monkeypatch):
    monkeypatch.setattr(O, "MIN_ROWS_PER_BUCKET", 10)
    # Made-up rows: a third share one timestamp-like value in the first order column.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, id long")
    out = O.positions(df, ["t", "id"], buckets=16)
    got = sorted((r["position"], r["t"], r["id"]) for r in out.collect())
    expected = [(k + 1, t, i) for k, (t, i) in enumerate(sorted(rows))]
    assert got == expected


def test_ordered_operators_on_text_with_a_shared_prefix(spark, monkeypatch):
    monkeypatch.setattr(O, "MIN_ROWS_PER_BUCKET", 1)
    # Made-up keys: most share the prefix "https://data.example/" and differ only later.
    keys = [f"https://data.example/{i:04d}" for i in range(400)] + ["a", "zz", "https://data.example/"]
    df = spark.createDataFrame([(k, len(k)) for k in keys], "k string, n int")
    prev = O.previous_values(df, "k", ["n"], buckets=32).toPandas()
    prev = prev.set_index("k").loc[sorted(keys, key=lambda s: s.encode())]
    assert prev.previous_n.iloc[1:].tolist() == prev.n.iloc[:-1].tolist() and pd.isna(prev.previous_n.iloc[0])
    totals = O.running_total(df, ["k"], "n", buckets=32).toPandas().set_index("k").loc[sorted(keys, key=lambda s: s.encode())]
    assert totals.running_total.tolist() == totals.n.cumsum().tolist()

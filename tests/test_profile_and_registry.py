"""Profiles, grain checks, roles and the registry against SQL and plain Python."""

from __future__ import annotations

import json
import re
import unicodedata

import pyarrow.parquet as pq
from helpers import same_rows, sql_rows

from opendata_spark.plans import observations, pairs, registry


def obs_columns(tables_dir):
    return pq.read_schema(f"{tables_dir}/observations.parquet").names


def union_sql(tables_dir, expr):
    cols = obs_columns(tables_dir)
    return " UNION ALL ".join(expr.format(i=i + 1, c=c) for i, c in enumerate(cols))


def test_distinct_counts(spark, tables_dir):
    sql = union_sql(
        tables_dir,
        "SELECT {i} AS position, '{c}' AS column_name, COUNT(DISTINCT \"{c}\") AS distinct_count, COUNT(*) AS rows FROM observations",
    )
    _, expected = sql_rows(tables_dir, sql)
    got = [tuple(r) for r in observations.distinct_counts(spark, tables_dir).collect()]
    assert same_rows(got, expected)


def test_approx_distinct_within_error(spark, tables_dir):
    exact = {r["column_name"]: r["distinct_count"] for r in observations.distinct_counts(spark, tables_dir).collect()}
    for r in observations.approx_distinct_counts(spark, tables_dir).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e + 2


def test_missing_counts(spark, tables_dir):
    sql = union_sql(
        tables_dir,
        "SELECT {i} AS position, '{c}' AS column_name, "
        "COUNT(*) FILTER (WHERE \"{c}\" IS NULL OR trim(CAST(\"{c}\" AS VARCHAR), ' ') = '') AS missing_count, COUNT(*) AS n "
        "FROM observations",
    )
    _, rows = sql_rows(tables_dir, sql)
    from decimal import ROUND_HALF_UP, Decimal

    expected = [
        (p, c, m, float((Decimal(m * 100) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if n else 0.0)
        for p, c, m, n in rows
    ]
    got = [tuple(r) for r in observations.missing_counts(spark, tables_dir).collect()]
    assert same_rows(got, expected)


def test_top_values(spark, tables_dir):
    got = [tuple(r) for r in observations.top_values(spark, tables_dir).collect()]
    schema = pq.read_schema(f"{tables_dir}/observations.parquet")
    text_cols = [f.name for f in schema if not (f.type.__class__.__name__ in ("Int64Type", "Int32Type", "DoubleType") or str(f.type) in ("int64", "int32", "double"))]
    n = pq.read_metadata(f"{tables_dir}/observations.parquet").num_rows
    parts = []
    for c in text_cols:
        form = f"strftime(\"{c}\", '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(\"{c}\") % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(\"{c}\") % 1000000 AS VARCHAR), 6, '0'), '0') END" if str(schema.field(c).type).startswith("timestamp") else f"CAST(\"{c}\" AS VARCHAR)"
        parts.append(
            f"SELECT '{c}' AS column_name, v AS value, COUNT(*) AS cnt, (SELECT COUNT(DISTINCT \"{c}\") FROM observations) AS d "
            f"FROM (SELECT {form} AS v FROM observations) WHERE v IS NOT NULL AND trim(v, ' ') <> '' GROUP BY v"
        )
    sql = (
        "WITH c AS (" + " UNION ALL ".join(parts) + f"), f AS (SELECT * FROM c WHERE d > 0 AND (d <= 100 OR d <= greatest(10, 0.5 * {n}))) "
        "SELECT column_name, CAST(rn AS INTEGER) AS rank, value, cnt AS count FROM ("
        "SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rn FROM f) WHERE rn <= 10"
    )
    _, expected = sql_rows(tables_dir, sql)
    assert same_rows(got, expected)


def test_profile_agrees_with_parts(spark, tables_dir):
    prof = {r["column_name"]: r for r in observations.profile_dataset(spark, tables_dir).collect()}
    distinct = {r["column_name"]: r["distinct_count"] for r in observations.distinct_counts(spark, tables_dir).collect()}
    missing = {r["column_name"]: (r["missing_count"], r["missing_percent"]) for r in observations.missing_counts(spark, tables_dir).collect()}
    top = {}
    for r in observations.top_values(spark, tables_dir).collect():
        top.setdefault(r["column_name"], []).append((r["rank"], r["value"], r["count"]))
    summary = {r["column_name"]: r for r in observations.numeric_summary(spark, tables_dir).collect()}
    assert list(prof) == obs_columns(tables_dir)
    for c, r in prof.items():
        assert r["distinct_count"] == distinct[c]
        assert (r["missing_count"], r["missing_percent"]) == missing[c]
        expected_top = [(v, n) for _, v, n in sorted(top[c])] if c in top else None
        assert (None if r["top_values"] is None else [(t["value"], t["count"]) for t in r["top_values"]]) == expected_top
        if c in summary:
            assert (r["min_value"], r["max_value"]) == (summary[c]["min_value"], summary[c]["max_value"])


def test_table_granularity(spark, tables_dir):
    dims = observations.TABLE_GRANULARITY_DIMENSIONS
    parts = [f"SELECT '{d}' AS dimension, COUNT(*) AS distinct_count, NULL::BIGINT AS duplicate_groups, NULL::BOOLEAN AS key_unique, "
             f"(SELECT COUNT(*) FROM observations) AS rows FROM (SELECT DISTINCT {d} FROM observations)" for d in dims]
    parts.append(
        "SELECT '*', COUNT(*), COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE n > 1) = 0, SUM(n) "
        f"FROM (SELECT COUNT(*) AS n FROM observations GROUP BY {', '.join(dims)})"
    )
    _, expected = sql_rows(tables_dir, " UNION ALL ".join(parts))
    got = [tuple(r[c] for c in ("dimension", "distinct_count", "duplicate_groups", "key_unique", "rows"))
           for r in observations.table_granularity(spark, tables_dir).collect()]
    assert same_rows(got, expected)


def test_roles_and_primary(spark, tables_dir):
    roles = {r["column_name"]: list(r["roles"]) for r in observations.schema_roles(spark, tables_dir).collect()}
    assert roles["obs_id"] == ["identifier", "metric"]
    assert roles["year"] == ["time", "metric"]
    assert roles["canton"] == ["canton", "category"]
    assert roles["source_url"] == ["url", "source"]
    assert roles["recorded_at"] == ["category"]
    primary = {r["role"]: r for r in observations.primary_roles(spark, tables_dir).collect()}
    assert [r for r in primary] == ["time", "canton", "municipality", "latitude", "longitude", "easting", "northing", "metric", "category"]
    assert {k: v["column_name"] for k, v in primary.items()} == {
        "time": "year", "canton": "canton", "municipality": "gemeinde", "latitude": "lat", "longitude": "lon",
        "easting": "coord_e_ch", "northing": "coord_n_ch", "metric": "obs_id", "category": "canton",
    }
    assert all(v["coordinate_pair"] and v["projected_pair"] for v in primary.values())


def test_key_overlap_sets(spark, tables_dir):
    def values(table, column, cap=None):
        vals = pq.read_table(f"{tables_dir}/{table}.parquet", columns=[column]).column(column).to_pylist()
        texts = {str(v).strip(" ") for v in vals if v is not None}
        if cap:
            texts = set(sorted(texts)[:cap])
        return {t.upper() for t in texts if t.upper() != ""}

    for job, cap in ((pairs.key_overlap, None), (pairs.key_overlap_capped, 300)):
        got = {(r["left_column"], r["right_column"]): r for r in job(spark, tables_dir).collect()}
        for left, right in pairs.KEY_OVERLAP_PAIRS:
            lv, rv = values(*left.split("."), cap=cap), values(*right.split("."), cap=cap)
            r = got[(left, right)]
            union = len(lv | rv)
            assert (r["left_values"], r["right_values"], r["overlap"]) == (len(lv), len(rv), len(lv & rv))
            assert abs(r["jaccard"] - (len(lv & rv) / union if union else 0.0)) < 1e-12


def slug(name):
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch)).lower()
    base = re.sub("[^a-z0-9]+", "_", plain).strip("_") or "column"
    return ("c_" + base if base[0].isdigit() else base)[:80]


def test_approximate_profile(spark, tables_dir):
    from opendata_spark.operators import profile as P

    df = spark.read.parquet(f"{tables_dir}/observations.parquet")
    exact = {r["column_name"]: r for r in P.profile(df).collect()}
    approx = {r["column_name"]: r for r in P.profile(df, approx=True).collect()}
    assert list(approx) == list(exact)
    for c, r in approx.items():
        e = exact[c]
        assert abs(r["distinct_count"] - e["distinct_count"]) <= 0.05 * e["distinct_count"] + 2
        assert (r["missing_count"], r["min_value"], r["max_value"]) == (e["missing_count"], e["min_value"], e["max_value"])
        assert r["top_values"] == e["top_values"]
        assert r["distinct_exact"] is False

"""Jobs that combine several rules, against pandas."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from helpers import close

from opendata_spark.plans import  observations, pairs


def obs(tables_dir):
    return pq.read_table(f"{tables_dir}/observations.parquet").to_pandas()


def present(s):
    return s.notna() & ~np.isnan(s.astype(float))


def test_clean_table(spark, tables_dir):
    df = obs(tables_dir)
    got = observations.clean_table(spark, tables_dir).toPandas()
    assert list(got.columns) == ["obs_id", "canton", "gemeinde", "epoche", "value", "recorded_at"]
    assert len(got) == len(df)

    def text(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        t = v.strip(" ")
        return t or None

    def stamp(ts):
        s = ts.strftime("%Y-%m-%d %H:%M:%S")
        return s + (f".{ts.microsecond:06d}" if ts.microsecond else "")

    exp = sorted(zip(df.obs_id, df.canton.map(text), df.recorded_at.map(lambda t: stamp(t.to_pydatetime()))), key=str)
    res = sorted(zip(got.obs_id, got.canton, got.recorded_at), key=str)
    assert res == exp


def test_json_safe_records(spark, tables_dir):
    df = obs(tables_dir)
    df = df[df.year == 2024]
    got = observations.json_safe_records(spark, tables_dir).collect()
    assert len(got) == len(df)
    by_id = {}
    for r in df.itertuples():
        by_id.setdefault(r.obs_id, r)
    for r in got:
        rec = json.loads(r["record"])
        assert list(rec) == ["obs_id", "gemeinde", "lon", "lat", "value", "recorded_at"]
        src = by_id[r["obs_id"]]
        for c in ("lon", "lat", "value"):
            v = getattr(src, c)
            assert rec[c] == (None if v is None or not math.isfinite(v) else v)
        assert rec["gemeinde"] == src.gemeinde
        assert rec["recorded_at"] == src.recorded_at.strftime("%Y-%m-%dT%H:%M:%S.%f")


def test_inspect_table_schema(spark, tables_dir):
    schema = pq.read_schema(f"{tables_dir}/observations.parquet")
    got = observations.inspect_table_schema(spark, tables_dir).collect()
    names = {"int64": "bigint", "int32": "int", "double": "double", "string": "string", "timestamp[us]": "timestamp_ntz"}
    assert [(r["position"], r["column_name"], r["data_type"]) for r in got] == [
        (i + 1, f.name, names[str(f.type)]) for i, f in enumerate(schema)
    ]
    assert {r["row_count"] for r in got} == {pq.read_metadata(f"{tables_dir}/observations.parquet").num_rows}


def test_suggest_join_keys(spark, tables_dir):
    got = [(r["left_column"], r["right_column"]) for r in pairs.suggest_join_keys(spark, tables_dir).collect()]
    assert got[:2] == [("gemeinde", "gemeinde"), ("canton", "kanton")]
    scores = {(r["left_column"], r["right_column"]): r["score"] for r in pairs.suggest_join_keys(spark, tables_dir).collect()}
    overlap = {(r["left_column"], r["right_column"]): r["jaccard"] for r in pairs.key_overlap_capped(spark, tables_dir).collect()}
    assert close(scores[("gemeinde", "gemeinde")], 40 + 15 + 15 + 40 * overlap[("observations.gemeinde", "population.gemeinde")])
    assert close(scores[("bfs_nr", "bfs_nr")], 40 - 20 + 40 * overlap[("observations.bfs_nr", "population.bfs_nr")])


def test_dedupe_laws(spark, tables_dir):
    df = obs(tables_dir)
    out = observations.dedupe_observations(spark, tables_dir).toPandas()
    assert len(out) == df.obs_id.nunique() == out.obs_id.nunique()
    cols = list(out.columns)
    as_set = lambda frame: {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in frame[cols].itertuples(index=False)}
    assert as_set(out) == as_set(df)


def test_suggest_join_keys_scores(spark, tables_dir):
    import re

    from opendata_spark.operators import roles as R

    left = pq.read_table(f"{tables_dir}/observations.parquet")
    right = pq.read_table(f"{tables_dir}/population.parquet")
    lroles = {n: set(r) for _, n, r in R.roles(spark.read.parquet(f"{tables_dir}/observations.parquet").schema)}
    rroles = {n: set(r) for _, n, r in R.roles(spark.read.parquet(f"{tables_dir}/population.parquet").schema)}

    def capped(values):
        # Text and integer keys print the same in Python and Spark; those are the ones that score here.
        texts = sorted({str(v).strip(" ") for v in values if v is not None})
        return {t.upper() for t in texts[:300] if t.upper() != ""}

    norm = lambda n: re.sub("[^a-z0-9]+", "_", n.lower()).strip("_")
    canton = {"canton", "kanton", "kt", "canton_code", "normalized_canton_code"}
    time = {"year", "jahr", "annee", "date", "datum"}
    expected = []
    for lc in left.column_names:
        for rc in right.column_names:
            a, b = norm(lc), norm(rc)
            score = 40.0 * (a == b) + 35.0 * ({a, b} <= canton) + 25.0 * ({a, b} <= time)
            score += 15 * len((lroles[lc] & rroles[rc]) - {"metric"})
            score -= 20 * ("metric" in lroles[lc] or "metric" in rroles[rc])
            if score > 0:
                lv, rv = capped(left.column(lc).to_pylist()), capped(right.column(rc).to_pylist())
                inter = len(lv & rv)
                if inter:
                    score += 40 * inter / len(lv | rv)
                elif score < 40:
                    score = 0
            if score > 0:
                expected.append((lc, rc, score))
    expected.sort(key=lambda t: (-t[2], t[0], t[1]))
    got = [(r["left_column"], r["right_column"], r["score"]) for r in pairs.suggest_join_keys(spark, tables_dir).collect()]
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in expected[:10]]
    assert all(close(g[2], e[2]) for g, e in zip(got, expected))

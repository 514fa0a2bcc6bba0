"""Strict file loading, manifests and exports."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from opendata_spark.plans import files
from opendata_spark.sources import export as E


# Made-up file contents covering the strict CSV and JSON rules.
CASES = [
    ("a.csv", None, b"x,y\n1,2\n", "loaded", 1),
    ("a.csv", None, b"\xef\xbb\xbfx;y\n1;2\n3;4\n", "loaded", 2),
    ("a.csv", None, b"x,y\n", "loaded", 0),
    ("a.csv", None, b"", "failed", None),
    ("a.csv", None, b"x,y\n1,2,3\n", "failed", None),
    ("a.csv", None, b"x,y\nM\xfcnchen,2\n", "failed", None),
    ("a.csv", None, b'x,y\n"multi\nline",2\n', "loaded", 1),
    ("a.tsv", None, b"x\ty\n1\t2\n", "loaded", 1),
    ("a.dat", "CSV", b"x|y\n1|2\n", "loaded", 1),
    ("a.json", None, b'[{"a": 1}, {"b": {"c": 2}}]', "loaded", 2),
    ("a.jsonl", None, b'{"a": 1}\n\n{"a": 2}\n', "loaded", 2),
    ("a.json", None, b"{broken", "failed", None),
    ("a.json", "csv", b"x,y\n1,2\n", "loaded", 1),
    ("a.xlsx", None, b"PK..", "unsupported", None),
]


def test_exports(spark, tables_dir):
    manifest = {r["format"]: r for r in files.export_filtered_rows(spark, tables_dir).collect()}
    obs = pq.read_table(f"{tables_dir}/observations.parquet").to_pandas()
    n = int(((obs.year >= 2020) & obs.canton.isin(["ZH", "BE"])).sum())
    assert set(manifest) == {"csv", "json", "parquet"}
    for fmt, r in manifest.items():
        assert (r["total_matching_rows"], r["row_count"], r["truncated"]) == (n, min(n, 100_000), n > 100_000)
        back = spark.read.option("header", True).csv(r["path"]) if fmt == "csv" else (
            spark.read.json(r["path"]) if fmt == "json" else spark.read.parquet(r["path"]))
        assert back.count() == r["row_count"]
        assert back.filter("canton NOT IN ('ZH', 'BE') OR year < 2020").count() == 0
        assert r["sha256"] and len(r["sha256"]) == 64
    json_lines = [line for f in os.listdir(manifest["json"]["path"]) if f.endswith(".json")
                  for line in open(os.path.join(manifest["json"]["path"], f))]
    assert all("NaN" not in line and "Infinity" not in line for line in json_lines)
    assert list(spark.read.parquet(manifest["parquet"]["path"]).columns) == list(obs.columns)


def test_export_cap_and_bundle(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/municipalities.parquet")
    out = E.export_rows(df, tempfile.mkdtemp(prefix="run-", dir="/tmp"), None, 10, formats=("csv",)).first()
    assert (out["row_count"], out["truncated"]) == (10, True)
    bundle = {r["table_name"]: r for r in files.export_table_bundle(spark, tables_dir).collect()}
    for name in files.BUNDLE_TABLES:
        total = pq.read_metadata(f"{tables_dir}/{name}.parquet").num_rows
        r = bundle[name]
        assert (r["total_rows"], r["row_count"], r["truncated"]) == (total, min(total, 100_000), total > 100_000)
        back = spark.read.option("header", True).csv(r["path"])
        assert back.columns == pq.read_schema(f"{tables_dir}/{name}.parquet").names
        assert back.count() == r["row_count"]

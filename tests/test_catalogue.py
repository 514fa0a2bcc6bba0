"""Catalogue jobs against a plain-Python reading of the same dump."""

from __future__ import annotations

from pathlib import PurePosixPath

import pyarrow.parquet as pq
import pytest
from helpers import norm
from opendata_spark.plans import registry


def load_packages(tables_dir):
    rows = pq.read_table(f"{tables_dir}/packages.parquet").to_pylist()
    for r in rows:
        for f in ("title", "description"):
            r[f] = dict(r[f]) if r[f] is not None else None
        if r["organization"] and r["organization"]["title"] is not None:
            r["organization"]["title"] = dict(r["organization"]["title"])
        for res in r["resources"] or []:
            res["name"] = dict(res["name"]) if res["name"] is not None else None
    return rows


def current(tables_dir):
    best, harvests = {}, {}
    for r in load_packages(tables_dir):
        harvests[r["id"]] = harvests.get(r["id"], 0) + 1
        if r["id"] not in best or r["metadata_modified"] > best[r["id"]]["metadata_modified"]:
            best[r["id"]] = r
    return best, harvests


def cut(text, n):
    if text is None or len(text) <= n:
        return text
    return text[: n - 1].rstrip() + "..."


def best_url(res):
    for k in ("download_url", "access_url", "url"):
        if res.get(k):
            return res[k]
    return None


def resources(tables_dir):
    pkgs, _ = current(tables_dir)
    out = []
    for pid, p in pkgs.items():
        for i, res in enumerate(p["resources"] or []):
            out.append((pid, i, res))
    return out


def score(res):
    f, u = (res["format"] or "").upper(), (best_url(res) or "").lower()
    rules = [
        (f == "PARQUET" or "parquet" in u, 100, "parquet"),
        (f in ("CSV", "TSV") or "csv" in u or "tsv" in u, 90, "tabular"),
        (f in ("JSON", "JSONL", "GEOJSON", "JSON-LD") or "json" in u, 75, "json"),
        (any(t in u for t in ("gpkg", "shp", "fgb", "kml", "gpx")), 65, "geo_file"),
        (f in ("XLS", "XLSX"), 45, "spreadsheet"),
        ("wfs" in u or "featureserver" in u, 40, "geo_service"),
        ("wms" in u or "wmts" in u, 15, "map_service"),
        (u == "", -100, "no_url"),
        ("download" in u or "exports" in u, 10, "download"),
    ]
    return sum(p for c, p, _ in rules if c), [r for c, _, r in rules if c]


def hint(res):
    url = best_url(res) or ""
    ext = PurePosixPath(url.split("?", 1)[0]).suffix.lower() if url else ""
    c = " ".join([ext, (res["format"] or "").lower(), (res["mimetype"] or "").lower()])
    if any(t in c for t in ("csv", "tsv", "json", "ndjson", "jsonl", "parquet")):
        return "likely_loadable"
    if "xls" in c:
        return "not_yet_loadable_excel"
    if "zip" in c:
        return "not_yet_loadable_zip"
    return "unknown_format_try_load_resource_url" if url else "no_url"


def test_latest_packages_upsert_in_two_steps(spark, tables_dir):
    from opendata_spark.operators import catalogue as K

    raw = spark.read.parquet(f"{tables_dir}/packages.parquet")
    first, second = raw.filter("metadata_modified < '2024-06-01'"), raw.filter("metadata_modified >= '2024-06-01'")
    merged = K.latest_packages(second, current=K.latest_packages(first))
    whole = K.latest_packages(raw)
    cols = ["id", "metadata_modified", "harvests"]
    assert sorted(tuple(r) for r in merged.select(cols).collect()) == sorted(tuple(r) for r in whole.select(cols).collect())


def test_citation_kinds(spark, tables_dir):
    from opendata_spark.sources import registry as REG

    latest = registry.registry_latest_tables(spark, tables_dir)
    packages = spark.read.parquet(f"{tables_dir}/packages.parquet")
    some = [r["table_name"] for r in latest.limit(2).collect()]
    ds = latest.first()["dataset_id"]
    rows = REG.citations(latest, packages, tables=some + ["no_such_table"], chart_tables=some[:1], dataset_ids=[ds]).collect()
    has_package = packages.filter(packages["name"] == ds).limit(1).count() == 1
    expected = ["chart_table"] + (["dataset"] if has_package else []) + ["local_table", "local_table"]
    assert sorted(r["kind"] for r in rows) == expected
    assert {r["table_name"] for r in rows if r["kind"] == "local_table"} == set(some)

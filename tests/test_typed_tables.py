"""Files loaded as tables with typed columns."""

from __future__ import annotations

import datetime
import re

import pyarrow.parquet as pq

from opendata_spark.operators import aggregate as A
from opendata_spark.plans import files
from opendata_spark.sources import typed as TY

FILES = "file_id long, path string, dataset_id string, format_hint string, content binary, fetched_at timestamp_ntz"


def fetched(spark, *contents):
    """Made-up files, fetched a day apart."""
    day = datetime.datetime(2021, 3, 1)
    rows = [(i, path, dataset, None, bytearray(text.encode()), day + datetime.timedelta(days=i))
            for i, (path, dataset, text) in enumerate(contents)]
    return spark.createDataFrame(rows, FILES)


def test_types_missing_values_and_ranges(spark, tmp_path):
    table = ("n,x,flag,day,seen,note,none,big,padded\n"
             "-4,1.5,TRUE,2020-02-29,2020-02-29T10:00:00,a,,9223372036854775808, 1\n"
             ",2e3,false,2021-01-01,2021-01-01 23:59:59,2020-02-30,,1,2\n")
    lines = '{"a": 1, "b": "1", "c": {"k": 1}, "d": "2020-01-01"}\n{"a": null, "b": "2", "c": [], "e": ""}\n'
    report = TY.load_typed(fetched(spark, ("a.csv", "one", table), ("b.jsonl", "two", lines), ("c.csv", "three", "p,P\n")), str(tmp_path / "t"))
    got = {(r["file_id"], r["column_name"]): (r["column_type"], r["missing_count"], r["min_value"], r["max_value"]) for r in report.collect()}
    assert got == {
        (0, "n"): ("integer", 1, -4.0, -4.0), (0, "x"): ("number", 0, 1.5, 2000.0), (0, "flag"): ("boolean", 0, None, None),
        (0, "day"): ("date", 0, None, None), (0, "seen"): ("timestamp", 0, None, None), (0, "note"): ("text", 0, None, None),
        (0, "none"): ("text", 2, None, None), (0, "big"): ("number", 0, 1.0, 9223372036854775808.0), (0, "padded"): ("text", 0, None, None),
        (1, "a"): ("integer", 1, 1.0, 1.0), (1, "b"): ("text", 0, None, None), (1, "c"): ("nested", 0, None, None),
        (1, "d"): ("date", 1, None, None), (1, "e"): ("text", 1, None, None),
        (2, "p"): ("text", 0, None, None), (2, "P"): ("text", 0, None, None),
    }
    assert TY.open_table(spark, str(tmp_path / "t"), "three").columns == ["p", "P_2"]


def test_other_operators_run_on_a_loaded_table(spark, tmp_path):
    root = str(tmp_path / "t")
    TY.load_typed(fetched(spark, ("old.csv", "lakes", "lake,depth\nInn,1\n"), ("new.csv", "lakes", "lake,depth\nA,4\nB,6\nB,8\n"),
                          ("broken.csv", "lakes", "lake,depth\nA\n")), root)
    lakes = TY.open_table(spark, root, "lakes")
    assert dict(lakes.dtypes) == {"lake": "string", "depth": "bigint"}  # the broken file left the version before it
    assert {r["lake"]: r["avg_depth"] for r in A.group_aggregate(lakes, "lake", "depth", "avg").collect()} == {"A": 4.0, "B": 7.0}


def kind_of(values):
    """The first type that all values fit, for the plain values of the given files."""
    texts = [v if isinstance(v, str) else str(v) for v in values]
    tests = {"integer": r"-?\d+", "number": r"-?\d+(\.\d+)?(e[+-]?\d+)?"}
    return next((k for k, p in tests.items() if texts and all(re.fullmatch(p, t, re.I | re.A) for t in texts)), "text")


def test_files_of_the_same_columns_share_a_folder(spark, tmp_path):
    root = tmp_path / "t"
    TY.load_typed(fetched(spark, *[(f"{i}.csv", f"lake{i}", f"lake,depth\nL{i},{i}\n") for i in range(30)]), str(root))
    assert sum(p.is_dir() for p in root.rglob("*")) < 15
    assert [tuple(r) for r in TY.open_table(spark, str(root), "lake7").collect()] == [("L7", 7)]

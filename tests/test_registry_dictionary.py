"""Column labels, tolerant metadata, licences, screened URLs and exported text."""

from __future__ import annotations
from opendata_spark.functions import text as T
from opendata_spark.plans import registry
from opendata_spark.sources import export as E
from opendata_spark.sources import registry as REG


def test_metadata_must_be_one_object(spark):
    texts = ['{"a": 1, "b": "x", "c": null, "d": {"e": [1]}}', '{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": 1', "[1]", "", None, " {} "]
    df = spark.createDataFrame([(t,) for t in texts], "metadata string")
    got = [r[0] for r in df.select(REG.parse_metadata()).collect()]
    assert got == [{"a": "1", "b": "x", "c": None, "d": '{"e":[1]}'}] + [{}] * 7


def test_licence_keeps_markup(spark):
    df = spark.createDataFrame([("  CC&nbsp;BY \t <4.0> ",), (" \n",), (None,)], "c string")
    assert [r[0] for r in df.select(T.collapse_whitespace("c")).collect()] == ["CC&nbsp;BY <4.0>", None, None]


def test_exported_text_is_unchanged(spark, tmp_path):
    rows = [(' pad ', 'say "hi"'), ("back\\slash", "a,b")]
    out = E.export_tables({"t": spark.createDataFrame(rows, "a string, b string")}, str(tmp_path / "x"), 10).first()
    lines = [r[0] for r in spark.read.text(out["path"]).collect()]
    assert lines[0] == "a,b" and sorted(lines[1:]) == sorted([' pad ,"say ""hi"""', 'back\\slash,"a,b"'])

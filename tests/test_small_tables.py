"""Small hand-made tables with the values that follow from their rows by hand."""

from __future__ import annotations

import json

import pytest
from opendata_spark.functions import text as T
from opendata_spark.operators import aggregate as A
from opendata_spark.operators import charts as CH
from opendata_spark.operators import codes as K
from opendata_spark.operators import filters as FL
from opendata_spark.operators import joins as J
from opendata_spark.operators import profile as P
from opendata_spark.operators import roles as R
from opendata_spark.operators import stats as S
from opendata_spark.sources import export as E


@pytest.fixture
def sample(spark):
    rows = [(2011, "GR", "Trins", "iron", 9.36, 46.84, 7), (2015, "GR", "Flims", "stone", 9.28, 46.83, 2),
            (2015, "GR", "Trins", "stone", 9.37, 46.85, 12), (2015, "VS", "Visp", "iron", 7.88, 46.29, 3)]
    return spark.createDataFrame(rows, "year int, canton string, gemeinde string, epoche string, lon double, lat double, value int")


@pytest.fixture
def population(spark):
    return spark.createDataFrame([(2019, "GR", "Trins", 1400), (2019, "GR", "Flims", 2800), (2019, "VS", "Visp", 8000)],
                                 "year int, canton string, gemeinde string, population int")


def test_sample_roles_and_coordinates(sample):
    primary = R.primary(sample.schema)
    assert (primary["time"], primary["municipality"], primary["metric"]) == ("year", "gemeinde", "lon")
    cov = A.spatial_summary(sample).first()
    assert cov["rows_with_coordinates"] == 4
    assert (cov["min_lat"], cov["max_lat"], cov["min_lon"], cov["max_lon"]) == (46.29, 46.85, 7.88, 9.37)


def test_sample_statistics(sample):
    assert S.correlation(sample, "lon", "value").first()["rows"] == 4
    out = S.outlier_rows(sample, "value", "gemeinde", threshold=1.0).collect()
    assert sorted(round(r["z_score"], 4) for r in out) == [-1.016, 1.524]
    assert S.correlation_matrix(sample, ["lon", "lat", "value"]).count() == 9


def test_sample_time_counts_and_grain(sample):
    rows = A.series_change(sample, "year").collect()
    assert [(r["year"], r["record_count"], r["absolute_change"], r["percent_change"]) for r in rows] == [
        (2011, 1, None, None), (2015, 3, 2, 200.0)]
    grain = P.grain(sample, ["gemeinde"]).first()
    assert (grain["key_unique"], grain["duplicate_groups"]) == (False, 1)


def test_sample_canton_codes(sample):
    out = K.normalise_cantons(sample, "canton").select(*[c for c in sample.columns] + [
        "normalized_code", "normalized_abbreviation", "normalized_name"]).collect()
    assert {(r["normalized_code"], r["normalized_abbreviation"], r["normalized_name"]) for r in out} == {
        ("18", "GR", "Graubunden"), ("23", "VS", "Valais")}
    report = K.match_report(K.canton_value_summary(sample, "canton")).first()
    assert (report["matched_rows"], report["match_percent"]) == (4, 100.0)


def test_sample_with_population(sample, population):
    keys = [(r["left_column"], r["right_column"]) for r in J.suggest_keys(sample, population).collect()]
    assert ("gemeinde", "gemeinde") in keys
    ready = J.readiness(sample, population, "gemeinde", "gemeinde", "value", "population", "year", "year").first()
    assert (ready["joined_rows"], ready["can_correlate"], ready["latest_differs"], ready["ranges_overlap"]) == (4, True, True, False)
    assert ready["warnings"][0].startswith("cross-year comparison") and len(ready["warnings"]) == 2
    rates = {r["gemeinde"]: r["rate"] for r in J.rate_join(sample, population, "gemeinde", "gemeinde", "value", "population").collect()}
    assert {k: round(v, 4) for k, v in rates.items()} == {"Trins": 1357.1429, "Flims": 71.4286, "Visp": 37.5}


def test_change_between_two_years(spark):
    df = spark.createDataFrame([(1990, "Uri", 40), (2010, "Uri", 50), (1990, "Jura", 8), (2010, "Jura", 2)],
                               "year int, canton string, value int")
    rows = A.change_between(df, "canton", "year", "value", 1990, 2010).collect()
    assert [(r["canton"], r["absolute_change"], r["percent_change"]) for r in rows] == [("Uri", 10, 25.0), ("Jura", -6, -75.0)]


def test_null_filters_and_paging_on_odd_column_name(spark):
    df = spark.createDataFrame([(1.0, 2020), (None, 2021), (3.0, 2022)], '`metric"name` double, year int')
    assert FL.where(df, {'metric"name': None}).count() == 1
    assert FL.where(df, {'metric"name': {"ne": None}}).count() == 2
    first = FL.page(df, ["year"], limit=2).collect()
    assert first[0]["next_offset"] == 2
    second = FL.page(df, ["year"], limit=2, offset=2).collect()
    assert [(r["year"], r["has_more"]) for r in second] == [(2022, False)]


def test_export_with_cap(spark, tmp_path):
    df = spark.createDataFrame([(2020, 1), (2021, 2), (2022, 3)], "year int, value int")
    out = {r["format"]: r for r in E.export_rows(df, str(tmp_path / "x"), {"value": {"gte": 2}}, max_rows=1).collect()}
    for fmt, r in out.items():
        assert (r["truncated"], r["total_matching_rows"], r["row_count"]) == (True, 2, 1)
    assert spark.read.parquet(out["parquet"]["path"]).count() == 1


def test_non_finite_become_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,)], "metric double")
    from opendata_spark.functions.columns import json_record

    records = [json.loads(r[0]) for r in df.select(json_record(df.schema, ["metric"])).collect()]
    assert [r["metric"] for r in records] == [None, None, 1.5]


def test_heatmap_from_long_rows(spark):
    df = spark.createDataFrame([("rain", "rain", 3.0), ("rain", "snow", 0.5), ("snow", "rain", 0.25), ("rain", "snow", 0.75)],
                               "cause string, effect string, weight double")
    grid = CH.heatmap(df, "cause", "effect", "weight", ["rain", "snow"]).collect()
    assert [tuple(r) for r in grid] == [("rain", 3.0, 0.25), ("snow", 0.75, None)]


def test_analyze_table(sample):
    out = A.analyze(sample, preview=2)
    assert out["numeric_columns"] == ["year", "lon", "lat", "value"]
    assert out["text_columns"] == ["canton", "gemeinde", "epoche"]
    assert out["preview"].count() == 2
    groups = out["grouped_summary"].collect()
    assert [(r["canton"], r["row_count"]) for r in groups] == [("GR", 3), ("VS", 1)]


def test_register_tables_for_sql(spark):
    from helpers import SF

    from opendata_spark.sources.tables import register_tables

    register_tables(spark, SF, ("municipalities",))
    assert spark.sql("SELECT COUNT(*) AS n FROM municipalities").first()["n"] == 1500


def test_join_key_reasons(sample, population):
    rows = {(r["left_column"], r["right_column"]): list(r["reasons"]) for r in J.suggest_keys(sample, population).collect()}
    assert rows[("gemeinde", "gemeinde")] == ["same_name", "shared_roles:category,municipality", "value_overlap"]


def test_chart_frame_with_series(spark, sample):
    rows = CH.chart_frame(sample, "year", ["value"], tiebreak=["gemeinde"], limit=2, series="epoche").collect()
    assert [(r["x"], r["value"], r["series"]) for r in rows] == [(2011, 7, "iron"), (2015, 2, "stone")]


def test_series_split_with_labels(spark):
    df = spark.createDataFrame([("F", 2020), ("M", 2020), (None, 2021), ("x", None)], "sex string, year int")
    rows = CH.series_split(df, "sex", "year", labels={"F": "Female", "M": "Male"}).collect()
    assert [(r["series"], r["year"], r["record_count"]) for r in rows] == [("Female", 2020, 1), ("Male", 2020, 1), ("Unknown", 2021, 1)]

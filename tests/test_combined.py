"""Completed series, lookups in steps and table pairs, on small tables with values worked out by hand."""

import pyarrow.parquet as pq

from opendata_spark.operators import combine as C


def test_gaps_are_filled_from_both_sides(spark):
    towns = spark.createDataFrame([(1,), (2,), (3,)], "nr int")
    figures = [(1, 2001, 10), (1, 2001, 12), (1, 2004, 18), (1, 2005, None), (9, 2000, 5), (9, 2006, 5), (2, 2003, 7)]
    figures = spark.createDataFrame(figures, "nr int, jahr int, n long")
    got = {(r["nr"], r["jahr"]): (r["v"], r["origin"]) for r in C.complete_series(towns, figures, "nr", "jahr", "n", "v").collect()}
    assert len(got) == 21
    assert got[1, 2000] == (12.0, "nearest") and got[1, 2001] == (12.0, "published")
    assert got[1, 2002] == (14.0, "interpolated") and got[1, 2003] == (16.0, "interpolated")
    assert got[1, 2006] == (18.0, "nearest") and got[2, 2000] == (7.0, "nearest") and got[3, 2003] == (None, "none")


def test_names_match_only_if_unique(spark):
    towns = spark.createDataFrame([(1, "Au"), (2, "Buchs"), (3, "buchs")], "nr int, name string")
    rows = spark.createDataFrame([(1, "x"), (None, " AU "), (8, "au"), (None, "Buchs"), (None, None)], "nr int, name string")
    got = [(r["name"], r["match"] and r["match"]["nr"]) for r in C.match_in_steps(rows, towns, "nr", "name").collect()]
    assert sorted(got, key=str) == sorted([("x", 1), (" AU ", 1), ("au", 1), ("Buchs", None), (None, None)], key=str)

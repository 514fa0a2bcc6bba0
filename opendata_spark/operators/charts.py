"""Chart-ready frames: the rows a chart shows, reshaped on Spark.

Rendering stays with the caller; these operators only select, split, pivot
and cap rows. Caps are the chart's row limit and are applied last, after a
full ordering, so the same chart always shows the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of
from opendata_spark.functions.labels import decode
from opendata_spark.operators.filters import where

CHART_LIMIT = 1000
# Columns that name a point on a map, in the order they are shown.
MAP_NAME_COLUMNS = ("gemeinde", "municipality", "ort", "name", "id", "ark_url", "epoche")


def chart_frame(
    df: DataFrame,
    x: str,
    ys: Sequence[str],
    spec: dict[str, Any] | None = None,
    tiebreak: Sequence[str] = (),
    limit: int = CHART_LIMIT,
    series: str | None = None,
    unknown: str = "Unknown",
) -> DataFrame:
    """x and y columns of the filtered rows, ordered by x (then ``tiebreak``),
    the first ``limit`` rows; with ``series`` also a ``series`` column (text,
    ``unknown`` for NULL). Spark plans this as a top-k per partition."""
    rows = where(df, spec)
    order = [col_of(x).asc_nulls_last()] + [col_of(t).asc_nulls_last() for t in tiebreak]
    extra = [F.coalesce(col_of(series).cast("string"), F.lit(unknown)).alias("series")] if series else []
    return rows.orderBy(*order).limit(limit).select(col_of(x).alias("x"), *[col_of(y).alias(y) for y in ys], *extra)


def series_split(
    df: DataFrame, series: str, x: str, unknown: str = "Unknown", labels: dict[str, str] | None = None
) -> DataFrame:
    """Rows per (series, x): the series text as stored (or its label from
    ``labels``), ``unknown`` for NULL; rows without x are dropped."""
    name = decode(series, labels) if labels else col_of(series).cast("string")
    named = df.filter(col_of(x).isNotNull()).select(F.coalesce(name, F.lit(unknown)).alias("series"), col_of(x).alias(x))
    return named.groupBy("series", x).agg(F.count(F.lit(1)).alias("record_count")).orderBy("series", x)


def heatmap(df: DataFrame, x: str, y: str, value: str, x_values: Sequence[Any]) -> DataFrame:
    """Grid with one row per y and one column per x value; a cell is the largest
    non-null value, NULL when none. Listing the x values spares the extra job
    Spark would run to find them."""
    return df.groupBy(col_of(y)).pivot(x, list(x_values)).agg(F.max(col_of(value))).orderBy(col_of(y).asc_nulls_last())


def map_layer(df: DataFrame, lat: str, lon: str, color: str | None = None) -> DataFrame:
    """Every row with both coordinates non-null: lon, lat, color and the name
    columns the table has (gemeinde, municipality, ort, name, id, ark_url, epoche)."""
    names = [c for c in MAP_NAME_COLUMNS if c in df.columns]
    rows = df.filter(col_of(lat).isNotNull() & col_of(lon).isNotNull())
    colour = col_of(color) if color else F.lit(None).cast("string")
    return rows.select(col_of(lon).alias("lon"), col_of(lat).alias("lat"), colour.alias("color"), *[col_of(n) for n in names])

"""Aggregations: summaries, category counts, change between times, time series,
coordinate coverage and top-k.

Every operator is one ``groupBy``/``agg`` (partial aggregation before the
shuffle, so a hot group costs no more than any other) followed, where the
result is ordered, by a top-k that keeps a full tiebreak.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of, is_blank, is_numeric_type, number_or_null, present_number
from opendata_spark.operators.filters import where
from opendata_spark.operators.ordered import positions, previous_values
from opendata_spark.session import materialize

AGGREGATIONS = ("count", "sum", "avg", "min", "max")


def numeric_columns(df: DataFrame, limit: int | None = None) -> list[str]:
    names = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    return names if limit is None else names[:limit]


def _agg(fn: str, c: Column) -> Column:
    if fn not in AGGREGATIONS:
        raise ValueError(f"Unknown aggregation {fn!r}; use one of {', '.join(AGGREGATIONS)}")
    return {"count": F.count, "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}[fn](c)


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, max_columns: int = 10) -> DataFrame:
    """Long table (position, column_name, non_null, min_value, max_value, avg_value)
    for numeric columns; NaN counts as missing. One scan for all columns."""
    cols = list(columns) if columns else numeric_columns(df, max_columns)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "position int, column_name string, non_null bigint, min_value double, max_value double, avg_value double"
        )
    exprs = []
    for i, c in enumerate(cols):
        v = number_or_null(c).cast("double")
        exprs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"av{i}"),
        ]
    wide = df.agg(*exprs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                F.col(f"av{i}").alias("avg_value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def grouped_summary(df: DataFrame, by: str, value: str, limit: int | None = 50) -> DataFrame:
    """Per raw group value (NULL is a group): row_count and mean/min/max of the
    present values of ``value``; largest groups first, group value as tiebreak."""
    v = number_or_null(value).cast("double")
    out = df.groupBy(col_of(by)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    out = out.orderBy(F.col("row_count").desc(), col_of(by).asc_nulls_last())
    return out.limit(limit) if limit else out


def group_aggregate(
    df: DataFrame,
    by: str,
    value: str | None = None,
    agg: str = "count",
    spec: dict[str, Any] | None = None,
    limit: int | None = 20,
) -> DataFrame:
    """``agg`` of ``value`` per group (``count`` or no value: ``row_count``),
    largest first with NULL metrics last, then the group ascending; ``rank`` 1..n."""
    rows = where(df, spec)
    if agg == "count" or value is None:
        metric, name = F.count(F.lit(1)), "row_count"
    else:
        metric, name = _agg(agg, number_or_null(value)), f"{agg}_{value}"
    out = rows.groupBy(col_of(by)).agg(metric.alias(name))
    order = [F.col(name).desc_nulls_last(), col_of(by).asc_nulls_last()]
    return _ranked(out, order, limit, name, by).select("rank", by, name)


def _ranked(df: DataFrame, order: list[Column], limit: int | None, metric: str, key: str) -> DataFrame:
    """``rank`` by metric descending (NULLs last), then key. With a limit the window
    sees only the top rows; without one, ranks come from range buckets."""
    if limit:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    keyed = df.withColumn("_neg", -F.col(metric).cast("double"))
    ranked = positions(keyed, ["_neg", key], name="rank").drop("_neg")
    return ranked.orderBy(*order)


def top_k(df: DataFrame, by: str, metric: Column, k: int = 20, name: str = "metric") -> DataFrame:
    """The k groups with the largest metric, NULLs last, ties by the group key."""
    out = df.groupBy(col_of(by)).agg(metric.alias(name))
    order = [F.col(name).desc_nulls_last(), col_of(by).asc_nulls_last()]
    return _ranked(out, order, k, name, by).select(F.col("rank").cast("int"), by, name)


def top_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each group by ``order`` (greatest first, compared left to
    right), in one partial aggregation: a group holding a third of the table
    costs one row per partition before the shuffle."""
    keys = [by] if isinstance(by, str) else list(by)
    order_cols = [col_of(o) if isinstance(o, str) else o for o in order]
    best = df.groupBy(*[col_of(k) for k in keys]).agg(
        F.max_by(F.struct(*[col_of(c) for c in df.columns]), F.struct(*order_cols)).alias("_row")
    )
    return best.select("_row.*")


def category_counts(df: DataFrame, column: str, limit: int | None = 1000) -> DataFrame:
    """Records per raw value, blank values ignored; most frequent first."""
    out = (
        df.filter(~is_blank(column))
        .groupBy(col_of(column))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc(), col_of(column).asc())
    )
    return out.limit(limit) if limit else out


def split_category_counts(df: DataFrame, column: str, sep: str = ",", limit: int | None = 1000) -> DataFrame:
    """Occurrences of each label of a separated multi-valued text column. Pieces are
    trimmed of spaces and empty pieces dropped; a label listed twice counts twice."""
    pieces = df.select(F.explode(F.split(col_of(column).cast("string"), sep, -1)).alias("piece"))
    out = (
        pieces.select(F.trim(F.col("piece")).alias("label"))
        .filter(F.col("label") != F.lit(""))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc(), F.col("label").asc())
    )
    return out.limit(limit) if limit else out


def change_between(
    df: DataFrame,
    group: str,
    time: str,
    value: str,
    start: Any,
    end: Any,
    agg: str = "max",
    spec: dict[str, Any] | None = None,
    sort_by: str = "percent_change",
    descending: bool = True,
    limit: int | None = 100,
) -> DataFrame:
    """Change of a metric between two time values per group having both.

    A two-point pivot in one aggregation: the filter on the two times reaches the
    scan, then start and end values are aggregated side by side (``max`` by
    default, ``sum`` to add repeated rows).
    """
    t, v = col_of(time), number_or_null(value) if value else None
    rows = where(df, spec).filter(t.isin(start, end))
    s = _agg(agg, F.when(t == F.lit(start), v)).alias("start_value")
    e = _agg(agg, F.when(t == F.lit(end), v)).alias("end_value")
    out = (
        rows.groupBy(col_of(group))
        .agg(s, e)
        .filter(F.col("start_value").isNotNull() & F.col("end_value").isNotNull())
        .withColumn("absolute_change", F.col("end_value") - F.col("start_value"))
        .withColumn(
            "percent_change",
            F.try_divide(F.col("absolute_change").cast("double") * F.lit(100.0), F.col("start_value")),
        )
    )
    key = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last()
    out = out.orderBy(key, col_of(group).asc_nulls_last())
    return out.limit(limit) if limit else out


def time_aggregate(
    df: DataFrame, time: str, value: str | None = None, agg: str = "count", ordered: bool = True
) -> DataFrame:
    """Metric per raw time value, NULL time its own group, ordered by time with NULL last.

    Always reports ``record_count``; with a value and another aggregation also
    ``<agg>_<value>`` over present values."""
    metrics = [F.count(F.lit(1)).alias("record_count")]
    if value is not None and agg != "count":
        metrics.append(_agg(agg, number_or_null(value)).alias(f"{agg}_{value}"))
    out = df.groupBy(col_of(time)).agg(*metrics)
    return out.orderBy(col_of(time).asc_nulls_last()) if ordered else out


def series_change(df: DataFrame, time: str, value: str | None = None, agg: str = "count") -> DataFrame:
    """``time_aggregate`` plus the change from the previous time value:
    ``absolute_change`` and ``percent_change`` (NULL on the first row, when the
    previous metric is 0 or either metric is NULL). The NULL time comes last and
    is compared with the row before it."""
    series = materialize(time_aggregate(df, time, value, agg, ordered=False))
    metric = "record_count" if value is None or agg == "count" else f"{agg}_{value}"
    with_prev = previous_values(series, time, [metric])
    prev = F.col(f"previous_{metric}")
    out = with_prev.withColumn("absolute_change", F.col(metric) - prev).withColumn(
        "percent_change", F.try_divide(F.col("absolute_change").cast("double") * F.lit(100.0), prev)
    )
    return out.drop(f"previous_{metric}").orderBy(col_of(time).asc_nulls_last())


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Minimum, maximum and distinct count of the non-null values of a column."""
    c = col_of(column)
    return df.agg(
        F.min(c).alias("min_value"), F.max(c).alias("max_value"), F.count_distinct(c).alias("distinct_values")
    )


def duplicate_keys(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Grain check on a set of columns (NULLs equal each other): total rows,
    distinct combinations, combinations occurring more than once, rows in them."""
    groups = df.groupBy(*[col_of(d) for d in dims]).agg(F.count(F.lit(1)).alias("n"))
    dup = F.col("n") > 1
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(dup).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("long").alias("rows_in_duplicates"),
    ).withColumn("key_unique", F.col("duplicate_groups") == 0)


def _coordinates(lat: str, lon: str) -> Column:
    return present_number(lat) & present_number(lon)


def _coverage(lat: str, lon: str) -> list[Column]:
    la, lo = col_of(lat), col_of(lon)
    return [
        F.min(la).alias("min_lat"),
        F.max(la).alias("max_lat"),
        F.min(lo).alias("min_lon"),
        F.max(lo).alias("max_lon"),
        F.avg(la).alias("mean_lat"),
        F.avg(lo).alias("mean_lon"),
    ]


def spatial_summary(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows, rows with both coordinates present, bounding box and mean centre."""
    has = _coordinates(lat, lon)
    la, lo = F.when(has, col_of(lat)), F.when(has, col_of(lon))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(has).alias("rows_with_coordinates"),
        F.min(la).alias("min_lat"),
        F.max(la).alias("max_lat"),
        F.min(lo).alias("min_lon"),
        F.max(lo).alias("max_lon"),
        F.avg(la).alias("mean_lat"),
        F.avg(lo).alias("mean_lon"),
    )


def spatial_by_group(
    df: DataFrame, by: str, lat: str = "lat", lon: str = "lon", limit: int | None = 50
) -> DataFrame:
    """Coordinate coverage per non-null group; groups without coordinates are absent."""
    rows = df.filter(col_of(by).isNotNull() & _coordinates(lat, lon))
    out = rows.groupBy(col_of(by)).agg(F.count(F.lit(1)).alias("rows_with_coordinates"), *_coverage(lat, lon))
    out = out.orderBy(F.col("rows_with_coordinates").desc(), col_of(by).asc())
    return out.limit(limit) if limit else out


DEFAULT_CENTRE = (47.55, 8.9)


def map_centre(
    df: DataFrame, by: str, lat: str = "lat", lon: str = "lon", default: tuple[float, float] = DEFAULT_CENTRE
) -> DataFrame:
    """Mean of finite coordinates per group, or the default centre when a group has none."""
    from opendata_spark.functions.columns import is_finite

    has = is_finite(lat) & is_finite(lon)
    return df.groupBy(col_of(by)).agg(
        F.coalesce(F.avg(F.when(has, col_of(lat))), F.lit(default[0])).alias("centre_lat"),
        F.coalesce(F.avg(F.when(has, col_of(lon))), F.lit(default[1])).alias("centre_lon"),
        F.count_if(has).alias("points"),
    )


def analyze(df: DataFrame, by: str | None = None, value: str | None = None, preview: int = 20) -> dict:
    """A quick look at a table: numeric and text column lists, the numeric summary
    of the first ten numeric columns, a grouped summary (by ``by``, or the first
    text column, of ``value`` or the first numeric column) and a preview of
    ``preview`` rows (1..50). DataFrames stay lazy; the lists come from the schema."""
    if not 1 <= preview <= 50:
        raise ValueError("preview must be between 1 and 50")
    numeric = numeric_columns(df)
    text = [c for c in df.columns if c not in numeric]
    out = {
        "numeric_columns": numeric,
        "text_columns": text,
        "numeric_summary": numeric_summary(df, max_columns=10),
        "preview": df.limit(preview),
    }
    group = by or (text[0] if text else None)
    metric = value or (numeric[0] if numeric else None)
    if group is not None and metric is not None:
        out["grouped_summary"] = grouped_summary(df, group, metric, limit=50)
    return out

"""Operators over a global order that never move a whole table into one task.

A window without ``partitionBy`` sends every row to one task. Instead, rows are
cut into range buckets by split tuples of the whole order key (taken once from
a bounded, seeded sample and kept as literals: at most ``buckets - 1`` tuples on
the driver), each bucket is ordered on its own, and the few per-bucket facts
(totals, last row) are combined over the bucket table, which has at most
``buckets`` rows per group and is broadcast back. Buckets are a pure function of
the row, so every pass and every recomputation agrees; full values are
compared, so a common prefix or a hot leading column does not crowd one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of, present_number
from opendata_spark.session import materialize

DEFAULT_BUCKETS = 256
# A bucket is worth its own task only above this many rows; smaller inputs use
# fewer buckets (one bucket below it, so that one task holds at most this many).
MIN_ROWS_PER_BUCKET = 100_000
BUCKET = "_bucket"


def _order(cols: Sequence[str]) -> list[Column]:
    return [col_of(c).asc_nulls_last() for c in cols]


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    name: str = "running_total",
    buckets: int = DEFAULT_BUCKETS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Adds the sum of ``value`` over all rows up to and including each row in the
    order ``order_by`` (ascending, NULLs last), separately per ``partition_by``
    group (a few groups, such as the columns being ranked). Rows with equal order
    values should be made unique by the order columns for a defined result."""
    b = with_bucket(df, order_by, buckets)
    parts = [col_of(p) for p in partition_by]
    inner = Window.partitionBy(*parts, BUCKET).orderBy(*_order(order_by)).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.sum(col_of(value)).over(inner))
    totals = b.groupBy(*parts, BUCKET).agg(F.sum(col_of(value)).alias("_total"))
    # At most (buckets + 1) rows per group: one task per group is fine here.
    earlier = Window.partitionBy(*parts).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, BUCKET, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), [*partition_by, BUCKET], "left")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop(BUCKET, "_local", "_offset")


def previous_values(
    df: DataFrame, order_by: str, columns: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Adds ``previous_<c>`` for each column: its value on the preceding row in the
    order of ``order_by`` (ascending, NULL last); NULL on the first row. Order values
    are expected to be distinct (one row per time value)."""
    b = with_bucket(df, [order_by], buckets)
    asc = Window.partitionBy(BUCKET).orderBy(col_of(order_by).asc_nulls_last())
    desc = Window.partitionBy(BUCKET).orderBy(col_of(order_by).desc_nulls_first())
    b = b.withColumn("_rn", F.row_number().over(asc))
    for c in columns:
        b = b.withColumn(f"_lag_{c}", F.lag(col_of(c)).over(asc))
    lasts = (
        b.withColumn("_rn_desc", F.row_number().over(desc))
        .filter(F.col("_rn_desc") == 1)
        .select(BUCKET, *[col_of(c).alias(f"_last_{c}") for c in columns])
    )
    # At most buckets + 1 rows: one task is fine here.
    across = Window.orderBy(BUCKET)
    carried = lasts.select(BUCKET, *[F.lag(f"_last_{c}").over(across).alias(f"_carry_{c}") for c in columns])
    joined = b.join(F.broadcast(carried), BUCKET, "left")
    for c in columns:
        joined = joined.withColumn(
            f"previous_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    drop = [BUCKET, "_rn"] + [f"_lag_{c}" for c in columns] + [f"_carry_{c}" for c in columns]
    return joined.drop(*drop)


def average_ranks(df: DataFrame, columns: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``average_rank`` of several columns in one pass: one row per column and
    distinct present value with ``column``, ``value``, ``rows``, ``avg_rank``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    entries = [
        F.when(present_number(c, fields[c]), F.struct(F.lit(c).alias("column"), col_of(c).cast("double").alias("value")))
        for c in columns
    ]
    values = df.select(F.explode(F.array(*entries)).alias("e")).filter(F.col("e").isNotNull()).select("e.*")
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_total(materialize(counts), ["value"], "rows", name="_through", buckets=buckets, partition_by=["column"])
    return ranked.select(
        "column", "value", "rows", (F.col("_through") - (F.col("rows") - F.lit(1)) / F.lit(2.0)).alias("avg_rank")
    )


def average_rank(df: DataFrame, column: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct present value: ``value``, ``rows`` and ``avg_rank``, the
    mean of the 1-based positions its rows take in ascending order (ties share it).

    Rows are first reduced to (value, rows), so a value held by a third of the
    table is one row here; positions then come from ``running_total``.
    """
    dt = df.schema[column].dataType
    counts = (
        df.filter(present_number(column, dt))
        .groupBy(col_of(column).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranked = running_total(materialize(counts), ["value"], "rows", name="_through", buckets=buckets)
    return ranked.select(
        "value", "rows", (F.col("_through") - (F.col("rows") - F.lit(1)) / F.lit(2.0)).alias("avg_rank")
    )


def _sort_key(value):
    """Python ordering that matches Spark's ascending NULLS LAST order (NaN above numbers)."""
    if value is None:
        return (2, 0)
    if isinstance(value, float) and value != value:
        return (1, 0)
    return (0, value)


def composite_split_points(df: DataFrame, order_by: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> list[tuple]:
    """Up to ``buckets - 1`` increasing split tuples of the whole order key, from a
    seeded sample of at most about 20 rows per bucket (bounded, whatever the
    table size). Inputs of fewer than ``MIN_ROWS_PER_BUCKET`` rows per bucket get
    fewer buckets."""
    total = df.count()
    buckets = min(buckets, -(-total // MIN_ROWS_PER_BUCKET))
    if buckets <= 1:
        return []
    fraction = min(1.0, 20.0 * buckets / total)
    sample = [tuple(r) for r in df.select(*[col_of(c) for c in order_by]).sample(False, fraction, seed=17).collect()]
    sample.sort(key=lambda t: tuple(_sort_key(v) for v in t))
    points: list[tuple] = []
    for i in range(1, buckets):
        if sample:
            t = sample[min(len(sample) - 1, i * len(sample) // buckets)]
            if not points or t != points[-1]:
                points.append(t)
    return points


def _tuple_at_most(cols: list[Column], point: tuple) -> Column:
    """Row key <= ``point`` in ascending NULLS LAST order, compared left to right."""
    result = F.lit(True)
    for c, v in reversed(list(zip(cols, point))):
        if v is None:
            less, equal = c.isNotNull(), c.isNull()
        else:
            less = c.isNotNull() & (c < F.lit(v))
            equal = F.coalesce(c == F.lit(v), F.lit(False))
        result = less | (equal & result)
    return result


def _composite_bucket(cols: list[Column], points: list[tuple], lo: int, hi: int) -> Column:
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_tuple_at_most(cols, points[mid]), _composite_bucket(cols, points, lo, mid)).otherwise(
        _composite_bucket(cols, points, mid + 1, hi)
    )


def with_bucket(df: DataFrame, order_by: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``_bucket``: the range bucket of each row's whole order key, from split
    tuples of a bounded sample kept as literals (a pure function of the row)."""
    points = composite_split_points(df, order_by, buckets)
    cols = [col_of(c) for c in order_by]
    return df.withColumn(BUCKET, _composite_bucket(cols, points, 0, len(points)))


def positions(df: DataFrame, order_by: Sequence[str], name: str = "position", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds the 1-based position of every row in the order ``order_by`` (ascending,
    NULLs last) without gathering the table in one task.

    Buckets come from split tuples of the whole order key (a bounded sample, kept
    as literals), so a first-column value shared by a third of the rows is still
    split by the later columns; a bucket is a pure function of the row, so every
    pass and every recomputation agrees. Positions are per-bucket row numbers plus
    the sizes of the earlier buckets (at most ``buckets`` numbers, broadcast). Rows
    equal in all order columns get consecutive positions in an unspecified order.
    """
    b = with_bucket(df, order_by, buckets)
    sizes = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    # At most ``buckets`` rows: one task is fine here.
    offsets = sizes.select(
        BUCKET,
        F.coalesce(F.sum("_n").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
    )
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(BUCKET).orderBy(*_order(order_by))))
    joined = local.join(F.broadcast(offsets), BUCKET, "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(BUCKET, "_local", "_offset")

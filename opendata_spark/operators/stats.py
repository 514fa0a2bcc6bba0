"""Correlation, least-squares fit, correlation matrix and z-score outliers.

Statistics come from moment aggregates (one scan, one row back), never from a
collected table. Undefined results (fewer than two rows, a constant side) are
NULL: ratios use ``try_divide`` instead of raising under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of, number_or_null, present_number
from opendata_spark.operators.filters import where
from opendata_spark.operators.ordered import average_ranks
from opendata_spark.operators.scalars import attach


def pearson(x: Column, y: Column) -> Column:
    """Pearson r from population moments; NULL with < 2 rows or a constant side."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) >= 2, r)


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every named column is present (non-null, and not NaN for floats)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present_number(c, df.schema[c].dataType)
    return df.filter(cond)


def _weighted_pearson(df: DataFrame, x: str, y: str, w: str) -> Column:
    n = F.sum(w)
    sx, sy = F.sum(F.col(w) * F.col(x)), F.sum(F.col(w) * F.col(y))
    sxx, syy = F.sum(F.col(w) * F.col(x) * F.col(x)), F.sum(F.col(w) * F.col(y) * F.col(y))
    sxy = F.sum(F.col(w) * F.col(x) * F.col(y))
    cov = sxy / n - (sx / n) * (sy / n)
    vx, vy = sxx / n - (sx / n) * (sx / n), syy / n - (sy / n) * (sy / n)
    r = F.try_divide(cov, F.sqrt(F.greatest(vx, F.lit(0.0)) * F.greatest(vy, F.lit(0.0))))
    return F.when(n >= 2, r)


def spearman(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """One row with ``spearman``: Pearson of the average ranks of x and of y.

    Rows are reduced to distinct (x, y) pairs with a weight before the rank
    tables are joined in, so a hot value is one row, not a third of the table.
    The rank moments are of the order of n, so the one-pass formula keeps
    double precision.
    """
    weighted = pairs.groupBy(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).agg(
        F.count(F.lit(1)).alias("_w")
    )
    ranks = average_ranks(pairs, [x, y])
    rx = ranks.filter(F.col("column") == F.lit(x)).select(F.col("value").alias("_x"), F.col("avg_rank").alias("_rx"))
    ry = ranks.filter(F.col("column") == F.lit(y)).select(F.col("value").alias("_y"), F.col("avg_rank").alias("_ry"))
    ranked = weighted.join(rx, "_x").join(ry, "_y")
    return ranked.agg(_weighted_pearson(ranked, "_rx", "_ry", "_w").alias("spearman"))


def correlation(df: DataFrame, x: str, y: str, spec: dict[str, Any] | None = None) -> DataFrame:
    """One row: rows (complete cases), pearson, spearman, slope, intercept, r_squared.

    Rounding: pearson and spearman to 6, slope to 8, intercept to 4, r_squared
    (square of the unrounded pearson) to 6.
    """
    pairs = complete_cases(where(df, spec).select(col_of(x).alias(x), col_of(y).alias(y)), [x, y])
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    moments = pairs.agg(
        F.count(F.lit(1)).alias("rows"),
        pearson(xd, yd).alias("_r"),
        F.regr_slope(yd, xd).alias("_slope"),
        F.regr_intercept(yd, xd).alias("_intercept"),
    )
    return attach(moments, spearman(pairs, x, y)).select(
        "rows",
        F.round("_r", 6).alias("pearson"),
        F.round("spearman", 6).alias("spearman"),
        F.round("_slope", 8).alias("slope"),
        F.round("_intercept", 4).alias("intercept"),
        F.round(F.col("_r") * F.col("_r"), 6).alias("r_squared"),
    )


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: least-squares ``slope`` and ``intercept`` of y on x (NULL when x is constant)."""
    xd, yd = col_of(x).cast("double"), col_of(y).cast("double")
    return df.agg(F.regr_slope(yd, xd).alias("slope"), F.regr_intercept(yd, xd).alias("intercept"))


def linear_residuals(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row with x and y present, with ``predicted_y`` and ``residual_y`` of the
    least-squares line over all of them. The one-row fit is broadcast to the rows."""
    rows = df.filter(col_of(x).isNotNull() & col_of(y).isNotNull())
    fit = fit_line(rows, x, y)
    predicted = F.col("intercept") + F.col("slope") * col_of(x).cast("double")
    return (
        attach(rows, fit)
        .select(*[col_of(k) for k in keep], col_of(x).alias("x"), col_of(y).alias("y"), predicted.alias("predicted_y"))
        .withColumn("residual_y", F.col("y").cast("double") - F.col("predicted_y"))
    )


MATRIX_PAIRS_PER_SCAN = 300


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], spec: dict[str, Any] | None = None, pairs_per_scan: int = MATRIX_PAIRS_PER_SCAN
) -> DataFrame:
    """Long table (metric_x, metric_y, correlation) over every ordered pair of usable
    columns, Pearson on pairwise complete rows, rounded to 6; diagonal 1.0.

    A column is usable with at least two present values and some variation. The
    pairs are taken in chunks of at most ``pairs_per_scan``; each chunk is one
    aggregation (one scan, one row back) of the pair moments and of the ranges of
    the columns it needs, unfolded into both orders of each pair. Nothing is
    collected.
    """
    rows = where(df, spec)
    cols = list(columns)
    vals = {i: number_or_null(c).cast("double") for i, c in enumerate(cols)}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    chunks = [pairs[k : k + pairs_per_scan] for k in range(0, len(pairs), pairs_per_scan)] or [[]]
    out = None
    for number, chunk in enumerate(chunks):
        with_diagonal = number == 0
        involved = sorted({i for pair in chunk for i in pair} | (set(range(len(cols))) if with_diagonal else set()))
        exprs = []
        for i in involved:
            exprs += [F.count(vals[i]).alias(f"n{i}"), F.min(vals[i]).alias(f"lo{i}"), F.max(vals[i]).alias(f"hi{i}")]
        for i, j in chunk:
            both = vals[i].isNotNull() & vals[j].isNotNull()
            exprs.append(pearson(F.when(both, vals[i]), F.when(both, vals[j])).alias(f"r{i}_{j}"))
        usable = {i: (F.col(f"n{i}") >= 2) & (F.col(f"lo{i}") < F.col(f"hi{i}")) for i in involved}

        def entry(a: int, b: int, r: Column) -> Column:
            return F.when(
                usable[a] & usable[b],
                F.struct(F.lit(cols[a]).alias("metric_x"), F.lit(cols[b]).alias("metric_y"), r.alias("correlation")),
            )

        entries = [entry(i, i, F.lit(1.0)) for i in range(len(cols))] if with_diagonal else []
        for i, j in chunk:
            r = F.round(F.col(f"r{i}_{j}"), 6)
            entries += [entry(i, j, r), entry(j, i, r)]
        part = rows.agg(*exprs).select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
        out = part if out is None else out.unionByName(part)
    return out


def zscores(df: DataFrame, value: str, threshold: float = 2.0) -> DataFrame:
    """Rows with a present ``value`` whose |z| >= threshold (population std; z = 0
    when the std is 0), with ``z_score`` and ``abs_z_score``. Two scans: the
    mean/std row is computed once and broadcast."""
    rows = df.filter(present_number(value, df.schema[value].dataType))
    v = col_of(value).cast("double")
    stats = rows.agg(F.avg(v).alias("_mean"), F.stddev_pop(v).alias("_std"))
    z = F.when(F.col("_std") == 0, F.lit(0.0)).otherwise((v - F.col("_mean")) / F.col("_std"))
    return (
        attach(rows, stats)
        .withColumn("z_score", z)
        .withColumn("abs_z_score", F.abs(F.col("z_score")))
        .filter(F.col("abs_z_score") >= F.lit(threshold))
        .drop("_mean", "_std")
    )


def outlier_rows(df: DataFrame, value: str, key: str, threshold: float = 2.0) -> DataFrame:
    """All outlying rows: key, value, z_score, abs_z_score; |z| descending, then key."""
    return (
        zscores(df, value, threshold)
        .select(col_of(key), col_of(value), "z_score", "abs_z_score")
        .orderBy(F.col("abs_z_score").desc(), col_of(key).asc_nulls_last())
    )


def outlier_groups(df: DataFrame, by: str, value: str, agg: str = "avg", threshold: float = 2.0) -> DataFrame:
    """Aggregate ``value`` per group (NULL is a group), then z-score the groups."""
    fn = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}[agg]
    name = f"{agg}_{value}" if agg != "avg" or value != "value" else "avg_value"
    groups = df.groupBy(col_of(by)).agg(fn(number_or_null(value).cast("double")).alias(name))
    return (
        zscores(groups, name, threshold)
        .select(col_of(by), name, "z_score", "abs_z_score")
        .orderBy(F.col("abs_z_score").desc(), col_of(by).asc_nulls_last())
    )

"""Joins between two tables: paired values, rates, join sizes and key overlap.

Keys join on their native type when both sides share it (keeps pushdown and
lets AQE pick broadcast or sort-merge and split skewed partitions); otherwise
both sides are compared as text. NULL keys never match. Rates and join sizes
aggregate each side per key before joining, so fan-out never materialises.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of, number_or_null
from opendata_spark.operators import roles as R
from opendata_spark.operators.scalars import attach


def _keys(left: DataFrame, lkey: str, right: DataFrame, rkey: str) -> tuple[Column, Column]:
    lt, rt = left.schema[lkey].dataType, right.schema[rkey].dataType
    if lt == rt:
        return col_of(lkey), col_of(rkey)
    return col_of(lkey).cast("string"), col_of(rkey).cast("string")


def compare_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lval: str, rval: str) -> DataFrame:
    """Every pair of a left and a right row with equal non-null keys and both values
    present (many-to-many kept): ``join_value, left_value, right_value``."""
    lk, rk = _keys(left, lkey, right, rkey)
    lhs = left.select(lk.alias("join_value"), col_of(lval).alias("left_value")).filter(
        F.col("join_value").isNotNull() & F.col("left_value").isNotNull()
    )
    rhs = right.select(rk.alias("_rkey"), col_of(rval).alias("right_value")).filter(
        F.col("_rkey").isNotNull() & F.col("right_value").isNotNull()
    )
    return lhs.join(rhs, lhs["join_value"] == rhs["_rkey"], "inner").drop("_rkey")


def _sum_per_key(df: DataFrame, key: Column, value: str, name: str) -> DataFrame:
    return (
        df.select(key.alias("_key"), number_or_null(value).alias("_v"))
        .filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.sum("_v").alias(name))
    )


def rate_join(
    numerator: DataFrame,
    denominator: DataFrame,
    nkey: str,
    dkey: str,
    nval: str,
    dval: str,
    multiplier: float = 100_000.0,
    key_name: str | None = None,
) -> DataFrame:
    """Sum per key on each side, inner join, ``rate = numerator * multiplier /
    denominator`` (NULL when the denominator is 0 or NULL); rate descending, NULLs
    last, then key. Each side is one row per key before the join."""
    nk, dk = _keys(numerator, nkey, denominator, dkey)
    n = _sum_per_key(numerator, nk, nval, "numerator")
    d = _sum_per_key(denominator, dk, dval, "denominator")
    out = n.join(d, "_key").withColumn(
        "rate", F.try_divide(F.col("numerator").cast("double") * F.lit(float(multiplier)), F.col("denominator"))
    )
    out = out.withColumnRenamed("_key", key_name or nkey)
    return out.orderBy(F.col("rate").desc_nulls_last(), F.col(key_name or nkey).asc())


def join_row_count(
    left: DataFrame, right: DataFrame, lkey: str, rkey: str, lval: str | None = None, rval: str | None = None
) -> DataFrame:
    """Rows the join would produce, without building it: per key count on each side
    (key and metric non-null), then sum of left count x right count. Also the
    distinct keys per side and the keys found on both."""
    lk, rk = _keys(left, lkey, right, rkey)

    def side(df: DataFrame, k: Column, v: str | None, name: str) -> DataFrame:
        cond = k.isNotNull() if v is None else k.isNotNull() & col_of(v).isNotNull()
        return df.filter(cond).groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias(name))

    both = side(left, lk, lval, "_cl").join(side(right, rk, rval, "_cr"), "_key", "full_outer")
    matched = F.col("_cl").isNotNull() & F.col("_cr").isNotNull()
    return both.agg(
        F.coalesce(F.sum(F.col("_cl") * F.col("_cr")), F.lit(0)).cast("long").alias("joined_rows"),
        F.count("_cl").alias("left_keys"),
        F.count("_cr").alias("right_keys"),
        F.count_if(matched).alias("matching_keys"),
    )


def _values(df: DataFrame, columns: dict[str, int], cap: int | None) -> DataFrame:
    """(column, value): the normalised text values of several columns, in one scan. ``columns`` gives each its number.

    With ``cap``, only the ``cap`` smallest trimmed values of each column."""
    trimmed = [F.struct(F.lit(i).alias("column"), F.trim(col_of(c).cast("string")).alias("value")) for c, i in columns.items()]
    values = df.select(F.inline(F.array(*trimmed))).filter(F.col("value").isNotNull())
    if cap is not None:
        from pyspark.sql import Window

        w = Window.partitionBy("column").orderBy(F.col("value").asc())
        # row_number + filter plans a partial top-k per partition before the shuffle.
        values = values.distinct().withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap).drop("_rn")
    return values.select("column", F.upper("value").alias("value")).filter(F.col("value") != F.lit(""))


def key_overlap(
    tables: dict[str, DataFrame],
    pairs: Sequence[tuple[str, str]],
    cap: int | None = None,
) -> DataFrame:
    """Overlap of the value sets of column pairs: ``left_values, right_values,
    overlap, jaccard`` per (left_column, right_column).

    Columns are named ``table.column``; ``tables`` maps table names to DataFrames.
    Value sets are distinct trimmed, upper-cased text, blanks dropped. With
    ``cap`` each set is built from the ``cap`` smallest trimmed values. One job for
    all pairs: each table is unpivoted once, every value is shuffled once with marks
    for the columns that hold it, and values with the same marks are counted together.
    """
    spark = next(iter(tables.values())).sparkSession
    numbers = {c: i for i, c in enumerate(sorted({c for p in pairs for c in p}))}
    wanted: dict[str, dict[str, int]] = {}
    for qualified, i in numbers.items():
        table, column = qualified.split(".", 1)
        wanted.setdefault(table, {})[column] = i
    values = reduce(DataFrame.unionByName, [_values(tables[table], columns, cap) for table, columns in wanted.items()])
    # One bit for each column, 63 columns to a number.
    marks = [f"marks{i}" for i in range(len(numbers) // 63 + 1)]
    bit = F.expr("shiftleft(1L, column % 63)")
    held = [F.bit_or(F.when(F.floor(F.col("column") / 63) == i, bit).otherwise(F.lit(0).cast("long"))).alias(m) for i, m in enumerate(marks)]
    alike = values.groupBy("value").agg(*held).groupBy(*marks).agg(F.count(F.lit(1)).alias("n"))
    pair_df = spark.createDataFrame(
        [(a, b, numbers[a], numbers[b]) for a, b in pairs], "left_column string, right_column string, left_number int, right_number int"
    )

    def holds(number: str) -> Column:
        word = F.get(F.array(*marks), F.floor(F.col(number) / 63).cast("int"))
        return F.expr(f"shiftleft(1L, {number} % 63)").bitwiseAND(word) != 0

    # The pair list is tiny and fixed by the caller.
    left, right = holds("left_number"), holds("right_number")
    counted = alike.crossJoin(F.broadcast(pair_df)).groupBy("left_column", "right_column").agg(
        *[F.sum(F.when(test, F.col("n"))).alias(name) for name, test in (("left_values", left), ("right_values", right), ("overlap", left & right))]
    )
    out = pair_df.select("left_column", "right_column").join(counted, ["left_column", "right_column"], "left")
    out = out.na.fill(0, ["left_values", "right_values", "overlap"])
    union = F.col("left_values") + F.col("right_values") - F.col("overlap")
    return out.withColumn("jaccard", F.when(union == 0, F.lit(0.0)).otherwise(F.col("overlap") / union))


CANTON_KEY_NAMES = {"canton", "kanton", "kt", "canton_code", "normalized_canton_code"}
TIME_KEY_NAMES = {"year", "jahr", "annee", "date", "datum"}


def name_role_scores(left: DataFrame, right: DataFrame) -> list[tuple[str, str, float, list[str]]]:
    """Name and role part of the join-key score for every column pair, with the
    reasons that added or removed points (schema only)."""
    lroles = {name: set(rs) for _, name, rs in R.roles(left.schema)}
    rroles = {name: set(rs) for _, name, rs in R.roles(right.schema)}
    out = []
    for lname in left.columns:
        for rname in right.columns:
            lk, rk = R.normalise_name(lname), R.normalise_name(rname)
            score, reasons = 0.0, []
            if lk == rk:
                score += 40
                reasons.append("same_name")
            if {lk, rk} <= CANTON_KEY_NAMES:
                score += 35
                reasons.append("canton_names")
            if {lk, rk} <= TIME_KEY_NAMES:
                score += 25
                reasons.append("time_names")
            shared = sorted((lroles[lname] & rroles[rname]) - {"metric"})
            if shared:
                score += 15 * len(shared)
                reasons.append("shared_roles:" + ",".join(shared))
            if "metric" in lroles[lname] or "metric" in rroles[rname]:
                score -= 20
                reasons.append("metric_column")
            out.append((lname, rname, score, reasons))
    return out


def suggest_keys(left: DataFrame, right: DataFrame, n: int = 10, cap: int = 300) -> DataFrame:
    """Best join-key pairs (left_column, right_column, score, reasons): name and
    role score, plus 40 x Jaccard of the capped value sets for pairs that already
    score; pairs without overlap and a score below 40 drop out. The value overlap
    of all pairs is one job."""
    spark = left.sparkSession
    positive = [row for row in name_role_scores(left, right) if row[2] > 0]
    scores = spark.createDataFrame(
        positive, "left_column string, right_column string, base double, base_reasons array<string>"
    )
    if positive:
        pairs = [(f"left.{lc}", f"right.{rc}") for lc, rc, _, _ in positive]
        overlap = key_overlap({"left": left, "right": right}, pairs, cap=cap).select(
            F.expr("substring(left_column, 6)").alias("left_column"),
            F.expr("substring(right_column, 7)").alias("right_column"),
            "overlap",
            "jaccard",
        )
        scores = scores.join(overlap, ["left_column", "right_column"], "left")
    else:
        scores = scores.withColumn("overlap", F.lit(0)).withColumn("jaccard", F.lit(0.0))
    overlapping = F.coalesce(F.col("overlap"), F.lit(0)) > 0
    final = (
        F.when(overlapping, F.col("base") + F.lit(40.0) * F.col("jaccard"))
        .when(F.col("base") < 40, F.lit(0.0))
        .otherwise(F.col("base"))
    )
    reasons = F.when(overlapping, F.concat("base_reasons", F.array(F.lit("value_overlap")))).otherwise(
        F.col("base_reasons")
    )
    return (
        scores.select("left_column", "right_column", final.alias("score"), reasons.alias("reasons"))
        .filter(F.col("score") > 0)
        .orderBy(F.col("score").desc(), "left_column", "right_column")
        .limit(n)
    )


def readiness(
    left: DataFrame, right: DataFrame, lkey: str, rkey: str, lval: str, rval: str, ltime: str, rtime: str
) -> DataFrame:
    """One row: joined rows, whether at least two exist, the time range per side,
    whether the latest times differ, whether the ranges overlap, and the
    ``warnings`` a reader should see before correlating."""
    joined = join_row_count(left, right, lkey, rkey, lval, rval).select("joined_rows")
    lt = left.agg(F.min(ltime).alias("left_min"), F.max(ltime).alias("left_max"))
    rt = right.agg(F.min(rtime).alias("right_min"), F.max(rtime).alias("right_max"))
    latest_differs = F.col("left_max") != F.col("right_max")
    overlap = ~((F.col("left_max") < F.col("right_min")) | (F.col("right_max") < F.col("left_min")))
    warnings = F.filter(
        F.array(
            F.when(F.col("joined_rows") < 2, F.lit("fewer than two joined rows")),
            F.when(latest_differs, F.lit("cross-year comparison: the latest times differ")),
            F.when(~overlap, F.lit("the time ranges do not overlap")),
        ),
        lambda w: w.isNotNull(),
    )
    return attach(attach(joined, lt), rt).select(
        "joined_rows",
        (F.col("joined_rows") >= 2).alias("can_correlate"),
        "left_min",
        "left_max",
        "right_min",
        "right_max",
        latest_differs.alias("latest_differs"),
        overlap.alias("ranges_overlap"),
        warnings.alias("warnings"),
    )

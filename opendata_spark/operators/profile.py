"""Table profiles: missing values, distinct counts, top values, numeric ranges,
and the grain of a table on a set of dimensions.

A profile is two jobs whatever the number of columns: one wide aggregation
(row count, missing counts, numeric ranges) and one unpivot of every column to
(position, text value) grouped once, which gives exact distinct counts and the
top values together. Hot values are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from opendata_spark.functions.columns import col_of, is_blank, is_float_type, is_numeric_type, number_or_null
from opendata_spark.operators import roles as R
from opendata_spark.operators.scalars import attach
from opendata_spark.session import materialize, small_shuffles


def rounded_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """part * 100 / whole rounded half away from zero on the exact ratio, in
    integer arithmetic (no binary floating-point ties); 0 when whole is 0."""
    scale = 10**digits
    num = part.cast("decimal(38,0)") * F.lit(200 * scale) + whole
    den = F.lit(2) * whole
    units = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    return F.when(whole == 0, F.lit(0.0)).otherwise(units.cast("double") / F.lit(float(scale)))


def _text(c: Column, dt: DataType) -> Column:
    """Text form of a value: floats print -0.0 as 0.0 (NaN prints as NaN), nested
    values as JSON, everything else as Spark casts it."""
    if is_float_type(dt):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    if isinstance(dt, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")


def _nested(dt: DataType) -> bool:
    return isinstance(dt, (ArrayType, MapType, StructType))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(position, value, count) for the non-null values of every column.

    Columns are unpivoted per data type and grouped on their native values (NaN
    and -0.0 normalised by Spark), so the shuffle carries compact values and only
    the distinct values are turned into text afterwards. Parquet reads each
    type's columns once.
    """
    cols = list(columns) if columns else df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    by_type: dict[str, list[str]] = {}
    for c in cols:
        key = "nested" if _nested(fields[c]) else fields[c].simpleString()
        by_type.setdefault(key, []).append(c)
    parts = []
    for key, names in by_type.items():
        entries = [
            F.struct(
                F.lit(df.columns.index(c) + 1).alias("position"),
                (F.to_json(col_of(c)) if key == "nested" else col_of(c)).alias("value"),
            )
            for c in names
        ]
        dt = fields[names[0]]
        counted = (
            df.select(F.inline(F.array(*entries)))
            .filter(F.col("value").isNotNull())
            .groupBy("position", "value")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        text = F.col("value") if key == "nested" else _text(F.col("value"), dt)
        parts.append(counted.select("position", text.alias("value"), "count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _counted(df: DataFrame, columns: Sequence[str] | None = None, per_column: bool = False) -> DataFrame:
    """``value_counts`` computed once, in tasks that do not grow with the table; with
    ``per_column`` only the number of values of each column, as ``distinct_count``."""
    with small_shuffles(df.sparkSession, df.count() * len(columns or df.columns)):
        counts = value_counts(df, columns)
        if per_column:
            counts = counts.groupBy("position").agg(F.count(F.lit(1)).alias("distinct_count"))
        return materialize(counts)


def _schema_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = [
        (df.columns.index(f.name) + 1, f.name, f.dataType.simpleString(), f.nullable, is_numeric_type(f.dataType))
        for f in df.schema.fields
        if f.name in columns
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean, numeric boolean"
    )


def schema_table(df: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per column: position, column_name, data_type, nullable, row_count."""
    out = _schema_frame(df, df.columns).drop("numeric")
    if with_count:
        out = attach(out, df.agg(F.count(F.lit(1)).alias("row_count")))
    return out.orderBy("position")


def inspect(df: DataFrame, sample_rows: int = 10) -> tuple[DataFrame, DataFrame]:
    """Schema rows with the row count, and the first ``sample_rows`` rows (1..50)."""
    if not 1 <= sample_rows <= 50:
        raise ValueError("sample_rows must be between 1 and 50")
    return schema_table(df), df.limit(sample_rows)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column: position, column_name, distinct_count, rows."""
    counts = _counted(df, per_column=True)
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    return (
        attach(_schema_frame(df, df.columns).join(counts, "position", "left"), total)
        .select("position", "column_name", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "rows")
        .orderBy("position")
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++, mergeable
    sketches of fixed size), in one aggregation with no shuffle of values. Values
    are hashed in their own type (nested ones as JSON), never formatted."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        value = F.to_json(col_of(c)) if _nested(fields[c]) else col_of(c)
        exprs.append(F.approx_count_distinct(value, rsd).alias(f"d{i}"))
    wide = df.agg(*exprs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"d{i}").cast("long").alias("approx_distinct"),
            F.col("rows").alias("rows"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*entries)))


def _wide_stats(df: DataFrame, columns: Sequence[str], rsd: float | None = None) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        i = df.columns.index(c)
        exprs.append(F.count_if(is_blank(c, fields[c])).alias(f"m{i}"))
        if rsd is not None:
            value = F.to_json(col_of(c)) if _nested(fields[c]) else col_of(c)
            exprs.append(F.approx_count_distinct(value, rsd).cast("long").alias(f"d{i}"))
        if is_numeric_type(fields[c]):
            v = number_or_null(c).cast("double")
            exprs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.avg(v).alias(f"av{i}")]
    wide = df.agg(*exprs)
    entries = []
    for c in columns:
        i = df.columns.index(c)
        numeric = is_numeric_type(fields[c])
        entries.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.col(f"m{i}").alias("missing_count"),
                (F.col(f"d{i}") if rsd is not None else F.lit(None).cast("long")).alias("approx_distinct"),
                (F.col(f"lo{i}") if numeric else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"hi{i}") if numeric else F.lit(None).cast("double")).alias("max_value"),
                (F.col(f"av{i}") if numeric else F.lit(None).cast("double")).alias("avg_value"),
            )
        )
    return wide.select("rows", F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL or blank text): position, column_name,
    missing_count, missing_percent (rounded to 2)."""
    stats = _wide_stats(df, df.columns)
    return (
        _schema_frame(df, df.columns)
        .join(stats, "position")
        .select(
            "position",
            "column_name",
            "missing_count",
            rounded_percent(F.col("missing_count"), F.col("rows")).alias("missing_percent"),
        )
        .orderBy("position")
    )


def _is_candidate(d: Column, rows: Column) -> Column:
    """Low-cardinality test for top values: some values, and at most 100 of them
    or at most max(10, half the rows)."""
    return (d > 0) & ((d <= 100) | (d <= F.greatest(F.lit(10.0), rows * F.lit(0.5))))


def _top_k(counts: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("position").orderBy(F.col("count").desc(), F.col("value").asc())
    # row_number + filter plans a partial top-k per partition before the shuffle.
    return (
        counts.filter(F.trim(F.col("value")) != F.lit(""))
        .join(F.broadcast(candidates), "position")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def _top_values(df: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """(position, rank, value, count) for top-value candidate columns."""
    schema = _schema_frame(df, df.columns)
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct = counts.groupBy("position").agg(F.count(F.lit(1)).alias("d"))
    # One row per column: the candidate list is schema-sized.
    candidates = (
        attach(schema.filter(~F.col("numeric")).join(distinct, "position"), total)
        .filter(_is_candidate(F.col("d"), F.col("rows")))
        .select("position")
    )
    return _top_k(counts, candidates, k)


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent text values of low-cardinality non-numeric columns:
    column_name, rank, value, count."""
    # Only text-like columns can get top values. Sketches (one row per column) rule
    # out those far beyond the limit, ten standard errors or more, so links and keys
    # are never shuffled; the counts of the others feed the exact test and the top-k.
    text_columns = [f.name for f in df.schema.fields if not is_numeric_type(f.dataType)]
    if text_columns:
        sketched = approx_distinct_counts(df.select(*[col_of(c) for c in text_columns]), rsd=0.02)
        near = sketched.filter(F.col("approx_distinct") <= 1.2 * F.greatest(F.lit(100.0), F.col("rows") * 0.5))
        text_columns = [r["column_name"] for r in near.collect()]
    if not text_columns:
        return df.sparkSession.createDataFrame([], "column_name string, rank int, value string, count bigint")
    counts = _counted(df, text_columns)
    top = _top_values(df, counts, k)
    names = _schema_frame(df, df.columns).select("position", "column_name")
    return (
        top.join(F.broadcast(names), "position")
        .select("column_name", F.col("rank").cast("int"), "value", "count")
        .orderBy("column_name", "rank")
    )


def profile(df: DataFrame, max_columns: int = 80, k: int = 10, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """One row per column (first ``max_columns``): type, rows, missing count and
    percent, distinct count, numeric min/max/mean and top values.

    Exact mode counts every column's distinct values (one shuffle of the distinct
    values of all columns). With ``approx=True`` distinct counts are
    HyperLogLog++ estimates taken in the same single aggregation as the other
    statistics, and values are counted only for the low-cardinality text columns
    that get top values - on the largest tables this skips shuffling id and
    timestamp columns altogether. ``distinct_exact`` says which was used.
    """
    columns = df.columns[:max_columns]
    scoped = df.select(*[col_of(c) for c in columns])
    stats = _wide_stats(scoped, columns, rsd if approx else None)
    schema = _schema_frame(scoped, columns)
    if approx:
        # The statistics have one row per column: collecting them is schema-sized.
        rows = stats.join(schema, "position").collect()
        chosen = [
            r["column_name"]
            for r in rows
            if not r["numeric"] and r["approx_distinct"] > 0
            and (r["approx_distinct"] <= 100 or r["approx_distinct"] <= max(10.0, r["rows"] * 0.5))
        ]
        counts = _counted(scoped, chosen) if chosen else None
        distinct = stats.select("position", F.col("approx_distinct").alias("distinct_count"))
        candidates = schema.filter(F.col("column_name").isin(chosen)).select("position")
        top_rows = _top_k(counts, candidates, k) if counts is not None else None
    else:
        # The counts feed the distinct counts, the candidate test and the top-k:
        # computed once into the checkpoint folder.
        counts = _counted(scoped)
        distinct = counts.groupBy("position").agg(F.count(F.lit(1)).alias("distinct_count"))
        top_rows = _top_values(scoped, counts, k)
    out = schema.join(stats.drop("approx_distinct"), "position").join(distinct, "position", "left")
    if top_rows is not None:
        top = (
            top_rows.groupBy("position")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("_top"))
            .select(
                "position",
                F.transform("_top", lambda t: F.struct(t["value"].alias("value"), t["count"].alias("count"))).alias(
                    "top_values"
                ),
            )
        )
        out = out.join(top, "position", "left")
    else:
        out = out.withColumn("top_values", F.lit(None).cast("array<struct<value:string,count:bigint>>"))
    selected = out.select(
        "position",
        "column_name",
        "data_type",
        "rows",
        "missing_count",
        rounded_percent(F.col("missing_count"), F.col("rows")).alias("missing_percent"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value",
        "max_value",
        "avg_value",
        "top_values",
    )
    if approx:
        selected = selected.withColumn("distinct_exact", F.lit(False))
    return selected.orderBy("position")


def granularity(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Per dimension: distinct values (NULL counts as one); plus a '*' row for the
    combination with duplicate groups and key_unique. One shuffle: the
    per-combination counts, from which everything else is derived."""
    groups = df.groupBy(*[col_of(d) for d in dims]).agg(F.count(F.lit(1)).alias("_n"))
    exprs = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("combos"),
        F.count_if(F.col("_n") > 1).alias("dups"),
    ]
    for i, d in enumerate(dims):
        exprs.append(F.count_distinct(F.struct(col_of(d))).alias(f"d{i}"))
    wide = groups.agg(*exprs)
    entries = [
        F.struct(
            F.lit(d).alias("dimension"),
            F.col(f"d{i}").alias("distinct_count"),
            F.lit(None).cast("long").alias("duplicate_groups"),
            F.lit(None).cast("boolean").alias("key_unique"),
        )
        for i, d in enumerate(dims)
    ]
    entries.append(
        F.struct(
            F.lit("*").alias("dimension"),
            F.col("combos").alias("distinct_count"),
            F.col("dups").alias("duplicate_groups"),
            (F.col("dups") == 0).alias("key_unique"),
        )
    )
    return wide.select(F.inline(F.array(*entries)), "rows")


def grain(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_keys, duplicate_groups, key_unique for a dimension set."""
    groups = df.groupBy(*[col_of(d) for d in dims]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
    ).withColumn("key_unique", F.col("duplicate_groups") == 0)


def shared_roles(left: DataFrame, ldims: Sequence[str], right: DataFrame, rdims: Sequence[str]) -> list[str]:
    """Sorted roles other than metric held by some dimension on each side."""

    def held(df: DataFrame, dims: Sequence[str]) -> set[str]:
        return {r for _, name, rs in R.roles(df.schema) if name in dims for r in rs if r != "metric"}

    return sorted(held(left, ldims) & held(right, rdims))


def compare_granularity(left: DataFrame, ldims: Sequence[str], right: DataFrame, rdims: Sequence[str]) -> DataFrame:
    """Grain of two tables side by side, with the row ratio and the shared roles."""
    roles_shared = shared_roles(left, ldims, right, rdims)
    lg = grain(left, ldims).withColumn("side", F.lit("left"))
    rg = grain(right, rdims).withColumn("side", F.lit("right"))
    both = lg.unionByName(rg)
    ratio = F.round(
        F.try_divide(
            F.max(F.when(F.col("side") == "left", F.col("rows"))).over(Window.partitionBy()).cast("double"),
            F.max(F.when(F.col("side") == "right", F.col("rows"))).over(Window.partitionBy()),
        ),
        6,
    )
    # The window sees the two rows of this result only.
    return both.select(
        "side",
        "rows",
        "distinct_keys",
        "duplicate_groups",
        "key_unique",
        ratio.alias("row_ratio"),
        F.array(*[F.lit(r) for r in roles_shared]).cast("array<string>").alias("shared_roles"),
    )

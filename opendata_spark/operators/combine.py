"""Completing, enriching and comparing tables of different sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of, number_or_null
from opendata_spark.operators import joins as J
from opendata_spark.operators import profile as P
from opendata_spark.operators import roles as R
from opendata_spark.operators.scalars import attach


def complete_series(entities: DataFrame, figures: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
    """One row per entity and time, with every gap between its published figures filled.

    ``figures`` may hold several revisions of a figure (the largest counts) and
    unknown entities (they only widen the range of times). Gaps lie on the straight
    line between the nearest figures; before the first and after the last figure, the
    nearest one holds. ``origin`` says which: published, interpolated, nearest or none."""
    span = figures.agg(F.min(time).alias("first"), F.max(time).alias("last")).where(F.col("first").isNotNull())
    grid = attach(entities.select(key).distinct(), span).select(key, F.explode(F.sequence("first", "last")).alias(time))
    known = figures.where(F.col(value).isNotNull()).groupBy(key, time).agg(F.max(value).cast("double").alias("known"))
    order = Window.partitionBy(key).orderBy(time)
    point = F.when(F.col("known").isNotNull(), F.struct(F.col(time).alias("at"), F.col("known").alias("value")))
    near = grid.join(known, [key, time], "left").select(
        key,
        time,
        "known",
        F.last(point, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(point, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    )
    between = F.col("before").isNotNull() & F.col("after").isNotNull()
    slope = (F.col("after.value") - F.col("before.value")) / F.nullif(F.col("after.at") - F.col("before.at"), F.lit(0))
    line = F.col("before.value") + slope * (F.col(time) - F.col("before.at"))
    origin = F.when(F.col("known").isNotNull(), "published").when(between, "interpolated")
    origin = origin.when(F.coalesce("before", "after").isNotNull(), "nearest").otherwise("none")
    filled = F.coalesce("known", F.when(between, line), "before.value", "after.value")
    return near.select(key, time, filled.alias(name), origin.alias("origin"))


def match_in_steps(rows: DataFrame, dimension: DataFrame, number: str, label: str) -> DataFrame:
    """``rows`` with the matching row of ``dimension`` as the struct ``match``, or null.

    The ``number`` decides. Where it is null or unknown, the ``label`` does (without case
    and outer spaces), provided that it names one row only. Both names are those of
    columns in ``rows`` and ``dimension``."""
    entry = F.struct(*[col_of(c) for c in dimension.columns])
    by_number = dimension.select(col_of(number).alias("_number"), entry.alias("_by_number"))
    folded = F.lower(F.trim(col_of(label)))
    by_label = dimension.groupBy(folded.alias("_label")).agg(F.count(F.lit(1)).alias("_named"), F.first(entry).alias("_by_label"))
    by_label = by_label.where("_named = 1").drop("_named")
    found = rows.join(by_number, col_of(number) == F.col("_number"), "left").withColumn("_text", folded)
    found = found.join(by_label, F.col("_text") == F.col("_label"), "left")
    return found.select(*[col_of(c) for c in rows.columns], F.coalesce("_by_number", "_by_label").alias("match"))


def join_choices(tables: dict[str, DataFrame]) -> list[tuple[str, str, str | None, str | None]]:
    """The best join columns of every pair of ``tables``, or null: (left, right, left column, right column).

    Pairs of columns are scored by names, roles and the overlap of all their values;
    the values of all tables are compared in one job."""
    names = list(tables)
    scored = [
        (a, b, left, right, score)
        for i, a in enumerate(names)
        for b in names[i + 1 :]
        for left, right, score, _ in J.name_role_scores(tables[a], tables[b])
        if score > 0
    ]
    overlap = {}
    if scored:
        found = J.key_overlap(tables, [(f"{a}.{left}", f"{b}.{right}") for a, b, left, right, _ in scored])
        # One row for each pair of columns that may be keys.
        overlap = {(r["left_column"], r["right_column"]): r for r in found.collect()}
    best: dict[tuple[str, str], tuple] = {}
    for a, b, left, right, score in scored:
        values = overlap[f"{a}.{left}", f"{b}.{right}"]
        score = score + 40 * values["jaccard"] if values["overlap"] else score if score >= 40 else 0
        if score > 0:
            best[a, b] = min(best.get((a, b), (0.0,)), (-score, left, right))
    return [(a, b, *best.get((a, b), (0, None, None))[1:]) for i, a in enumerate(names) for b in names[i + 1 :]]


def pair_readiness(tables: dict[str, DataFrame]) -> DataFrame:
    """Whether each pair of ``tables`` can be correlated, on columns chosen from names, roles and values.

    One row per pair: the join, measure and time columns of both sides, the number of
    row pairs that a join would give, and whether the times overlap. Rows are counted
    per key before they meet, so a frequent key costs one row."""
    spark = next(iter(tables.values())).sparkSession
    primary = {name: R.primary(df.schema) for name, df in tables.items()}
    choices = [
        (a, b, left, right, *(primary[t][role] for role in ("metric", "time") for t in (a, b)))
        for a, b, left, right in join_choices(tables)
    ]
    sides = ("join", "value", "time")
    pairs = spark.createDataFrame(choices, ", ".join(f"{side}_{what} string" for side, what in [("left", "table"), ("right", "table")] + [(s, w) for w in sides for s in ("left", "right")]))

    def key_counts(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        keys = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), col_of(c).cast("string").alias("key")) for c in columns]))
        present = df.where(col_of(primary[name]["metric"]).isNotNull()).select(keys.alias("k")).where("k.key is not null")
        return present.groupBy("k.column", "k.key").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "column", "key", "rows")

    counts = spark.createDataFrame([], "table string, column string, key string, rows long")
    times = spark.createDataFrame([], "table string, low int, high int")
    for name, df in tables.items():
        used = sorted({c[2] for c in choices if c[0] == name and c[2]} | {c[3] for c in choices if c[1] == name and c[3]})
        if used and primary[name]["metric"]:
            counts = counts.union(key_counts(name, df, used))
        if time := primary[name]["time"]:
            at = col_of(time).cast("int")
            times = times.union(df.agg(F.min(at).alias("low"), F.max(at).alias("high")).select(F.lit(name), "low", "high"))

    def side(df: DataFrame, of: str, *columns: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{of}_{c}") for c in columns])

    ends = pairs.select("left_table", "right_table", "left_join", "right_join")
    left = ends.join(side(counts, "l", "table", "column", "key", "rows"), (F.col("left_table") == F.col("l_table")) & (F.col("left_join") == F.col("l_column")))
    right = side(counts, "r", "table", "column", "key", "rows")
    met = left.join(right, (F.col("right_table") == F.col("r_table")) & (F.col("right_join") == F.col("r_column")) & (F.col("l_key") == F.col("r_key")))
    met = met.groupBy("left_table", "right_table").agg(F.sum(F.col("l_rows") * F.col("r_rows")).alias("met"))
    out = pairs.join(met, ["left_table", "right_table"], "left")
    for of in ("left", "right"):
        out = out.join(side(times, of, "table", "low", "high"), f"{of}_table", "left")
    complete = F.col("left_join").isNotNull() & F.col("left_value").isNotNull() & F.col("right_value").isNotNull()
    joined = F.when(complete, F.coalesce("met", F.lit(0)))
    return out.select(
        "left_table",
        "right_table",
        *[f"{of}_{what}" for what in sides for of in ("left", "right")],
        joined.alias("joined_rows"),
        F.coalesce(joined >= 2, F.lit(False)).alias("can_correlate"),
        ((F.col("left_low") <= F.col("right_high")) & (F.col("right_low") <= F.col("left_high"))).alias("ranges_overlap"),
    )


def harvest_changes(packages: DataFrame) -> DataFrame:
    """What each later harvest of a package changed against the one before it.

    Only the compared columns are read; copies of a harvest count once. A package's
    harvests are ordered in one task, so they should be few against all rows."""
    ids = F.array_distinct(F.filter(F.transform("resources", lambda r: r["id"]), lambda i: i.isNotNull()))
    title = F.array_sort(F.coalesce(F.map_entries("title"), F.array().cast("array<struct<key:string,value:string>>")))
    state = F.struct(ids.alias("resources"), title.alias("title"), "license_id", "score", "metadata_modified")
    # Dealt by id once, for the copies and for the order.
    harvests = packages.select("id", "metadata_modified", state.alias("now")).repartition("id").dropDuplicates(["id", "metadata_modified"])
    changes = harvests.withColumn("before", F.lag("now").over(Window.partitionBy("id").orderBy("metadata_modified")))
    return changes.where(F.col("before").isNotNull()).select(
        "id",
        "metadata_modified",
        F.col("before.metadata_modified").alias("previous_modified"),
        F.size(F.array_except("now.resources", "before.resources")).alias("resources_added"),
        F.size(F.array_except("before.resources", "now.resources")).alias("resources_removed"),
        (~F.col("now.title").eqNullSafe(F.col("before.title"))).alias("title_changed"),
        (~F.col("now.license_id").eqNullSafe(F.col("before.license_id"))).alias("license_changed"),
        (F.col("now.score") - F.col("before.score")).alias("score_change"),
    )


GRAIN_ROLES = ("time", "canton", "municipality", "category")


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, its columns chosen by their roles: size, whether time, place
    and category identify a row, and the measures, with those that vary at all."""
    parts = []
    for name, df in tables.items():
        primary = R.primary(df.schema)
        grain = list(dict.fromkeys(primary[role] for role in GRAIN_ROLES if primary[role]))
        measures = [c for _, c, held in R.roles(df.schema) if "metric" in held and "time" not in held]
        varying = [F.when(F.min(number_or_null(c)) < F.max(number_or_null(c)), F.lit(c)) for c in measures]
        usable = df.agg(F.array_compact(F.array(*varying).cast("array<string>")).alias("usable_measures"))
        parts.append(
            attach(P.grain(df, grain), usable).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.array(*map(F.lit, grain)).cast("array<string>").alias("grain_columns"),
                "distinct_keys",
                "duplicate_groups",
                "key_unique",
                F.array(*map(F.lit, measures)).cast("array<string>").alias("measure_columns"),
                "usable_measures",
            )
        )
    return reduce(DataFrame.unionByName, parts)

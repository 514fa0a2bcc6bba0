"""Filter specifications, projection, counting and paging.

A filter specification is a dict from column name to a condition:

* ``{"c": v}`` or ``{"c": {"eq": v}}`` - equality; ``None`` means IS NULL
* ``{"c": {"ne": v}}`` - inequality (drops NULL rows); ``None`` means IS NOT NULL
* ``{"c": {"gt"|"gte"|"lt"|"lte": v}}`` - ranges, several ANDed on one column
* ``{"c": {"contains": s}}`` - case-insensitive substring of the text form;
  ``%`` and ``_`` in ``s`` act as wildcards
* ``{"c": {"in": [...]}}``, ``{"c": {"not_in": [...]}}`` and ``{"c": [...]}``

All clauses are ANDed and keep SQL three-valued logic. The result is one Column
expression, so Catalyst pushes the comparisons into the Parquet scan.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opendata_spark.functions.columns import col_of
from opendata_spark.operators.scalars import attach

OPERATORS = ("eq", "ne", "gt", "gte", "lt", "lte", "contains", "in", "not_in")
MAX_PAGE = 1000
# Pages ending within this many rows are cut from a per-partition top-k.
TOP_K_PAGE_ROWS = 100_000


class FilterError(ValueError):
    """A filter names an unknown column or operator, or has a bad operand."""


def _check_column(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise FilterError(f"Unknown column {name!r}; available: {', '.join(df.columns)}")
    return col_of(name)


def _non_empty_list(name: str, values: Any) -> list:
    if not isinstance(values, (list, tuple, set)) or len(values) == 0:
        raise FilterError(f"Filter on {name!r} needs a non-empty list")
    return list(values)


def _in(c: Column, values: list) -> Column:
    # A None element never matches, as in SQL's IN.
    return c.isin([v for v in values if v is not None]) | F.when(
        F.lit(any(v is None for v in values)), F.lit(None).cast("boolean")
    ).otherwise(F.lit(False))


def _clause(name: str, c: Column, op: str, value: Any) -> Column:
    if op == "eq":
        return c.isNull() if value is None else c == F.lit(value)
    if op == "ne":
        return c.isNotNull() if value is None else c != F.lit(value)
    if op in ("gt", "gte", "lt", "lte"):
        operand = F.lit(value)
        return {"gt": c > operand, "gte": c >= operand, "lt": c < operand, "lte": c <= operand}[op]
    if op == "contains":
        pattern = "%" + str(value).replace("\\", "\\\\") + "%"
        return c.cast("string").ilike(pattern)
    if op == "in":
        return _in(c, _non_empty_list(name, value))
    if op == "not_in":
        return ~_in(c, _non_empty_list(name, value))
    raise FilterError(f"Unknown operator {op!r} for {name!r}; use one of {', '.join(OPERATORS)}")


def compile_filter(df: DataFrame, spec: dict[str, Any] | None) -> Column:
    """One boolean Column for a filter specification (``TRUE`` when empty)."""
    clauses: list[Column] = []
    for name, condition in (spec or {}).items():
        c = _check_column(df, name)
        if isinstance(condition, dict):
            for op, value in condition.items():
                clauses.append(_clause(name, c, op, value))
        elif isinstance(condition, (list, tuple, set)):
            clauses.append(_clause(name, c, "in", list(condition)))
        else:
            clauses.append(_clause(name, c, "eq", condition))
    if not clauses:
        return F.lit(True)
    return functools.reduce(lambda a, b: a & b, clauses)


def where(df: DataFrame, spec: dict[str, Any] | None) -> DataFrame:
    """Rows that satisfy the filter specification (rows where it is NULL drop)."""
    if not spec:
        return df
    return df.filter(compile_filter(df, spec))


def project(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Named columns in the requested order; an unknown name raises before any job runs."""
    if not columns:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise FilterError(f"Unknown column(s): {', '.join(repr(m) for m in missing)}")
    return df.select(*[col_of(c) for c in columns])


def count_rows(df: DataFrame, spec: dict[str, Any] | None = None) -> DataFrame:
    """One row: rows matching the filter and all rows, counted in one scan."""
    cond = compile_filter(df, spec)
    return df.agg(
        F.count_if(F.coalesce(cond, F.lit(False))).alias("matching_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def page(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int = 100,
    offset: int = 0,
    spec: dict[str, Any] | None = None,
) -> DataFrame:
    """One page of filtered rows in a stable order.

    Adds ``page_position`` (1-based position in the whole ordered result),
    ``has_more`` and ``next_offset``. One more row than the page is taken to learn
    whether more follow; Spark turns ``orderBy + limit`` into a top-k per
    partition, so only ``offset + limit + 1`` rows per partition are shuffled.
    Deeper pages number all rows with range buckets instead, so no task ever
    holds the rows before the page. Order keys ascend with NULLs last.
    """
    if not 1 <= limit <= MAX_PAGE:
        raise FilterError(f"limit must be between 1 and {MAX_PAGE}")
    if offset < 0:
        raise FilterError("offset must be >= 0")
    rows = where(df, spec)
    if offset + limit + 1 > TOP_K_PAGE_ROWS:
        return _deep_page(rows, order_by, limit, offset)
    keys = [col_of(k).asc_nulls_last() for k in order_by]
    ordered = rows.orderBy(*keys).limit(offset + limit + 1)
    w = Window.orderBy(*keys)
    # The window runs over at most offset + limit + 1 rows.
    numbered = ordered.withColumn("page_position", F.row_number().over(w).cast("long"))
    more = F.max(F.col("page_position")).over(Window.partitionBy()) > F.lit(offset + limit)
    return (
        numbered.withColumn("has_more", more)
        .filter((F.col("page_position") > offset) & (F.col("page_position") <= offset + limit))
        .withColumn("next_offset", F.when(F.col("has_more"), F.lit(offset + limit).cast("long")))
    )


def _deep_page(rows: DataFrame, order_by: Sequence[str], limit: int, offset: int) -> DataFrame:
    """A page far into the result: positions from range buckets (no single task
    holds the rows before the page) and ``has_more`` from the total count."""
    from opendata_spark.operators.ordered import positions

    numbered = positions(rows, list(order_by), name="page_position")
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    page_rows = numbered.filter((F.col("page_position") > offset) & (F.col("page_position") <= offset + limit))
    more = F.col("_total") > F.lit(offset + limit)
    return (
        attach(page_rows, total)
        .withColumn("has_more", more)
        .withColumn("next_offset", F.when(more, F.lit(offset + limit).cast("long")))
        .drop("_total")
        .orderBy("page_position")
    )


def page_after(df: DataFrame, key: str, last: Any, limit: int = 100) -> DataFrame:
    """Keyset paging: the next ``limit`` rows with ``key`` greater than ``last``.

    Unlike offsets, this never rescans the rows already returned.
    """
    c = col_of(key)
    rows = df if last is None else df.filter(c > F.lit(last))
    return rows.orderBy(c.asc_nulls_last()).limit(limit)

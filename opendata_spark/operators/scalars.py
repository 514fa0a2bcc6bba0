"""Attaching one-row results (statistics, totals, fitted lines) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` - an aggregate without grouping, so exactly
    one row - to every row of ``df``. The single row is broadcast, the way
    Spark evaluates a scalar subquery; nothing is paired."""
    return df.crossJoin(F.broadcast(one_row))

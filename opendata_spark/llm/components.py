"""Comparing the members of groups in tasks of bounded size, and connecting what is linked."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opendata_spark.llm.columns import written

BLOCK = 1000  # members of one group that a task compares with each other


def in_blocks(members: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Deals ``members`` (with the ``size`` of their group) out so that any two of a group meet in a task.

    A group is cut into blocks, and each pair of blocks is a task of its own; a
    group of at most ``block`` members is one block."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    cut = members.withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
    return dealt.drop("size", "own", "other", group).repartition("task").sortWithinPartitions("task")


def whole_tasks(dealt: DataFrame, each: Callable[[pd.DataFrame, np.ndarray], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Runs ``each`` over rows sorted by ``task``; it takes rows of whole tasks and where each task starts."""

    def tasks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = frame["task"].to_numpy() == frame["task"].iloc[-1] if len(frame) else np.zeros(0, bool)
            yield from found(frame[~last])
            rest = frame[last]
        if rest is not None:
            yield from found(rest)

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            yield from each(rows, np.flatnonzero(np.diff(rows["task"].to_numpy(), prepend=rows["task"].iloc[0] - 1)))

    return dealt.mapInPandas(tasks, schema)


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (for each item the number of one it is joined with) after joining ``a`` and ``b`` pair by pair."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
    return label


def _contracted(edges: DataFrame) -> DataFrame:
    """Replaces the edges of each partition by stars around the smallest vertices, which connect the same vertices."""

    def stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if parts:
            rows = pd.concat(parts)
            codes, names = pd.factorize(pd.concat([rows["a"], rows["b"]]).to_numpy(), sort=True)
            label = joined(np.arange(len(names)), codes[: len(rows)], codes[len(rows) :])
            hung = np.flatnonzero(label != np.arange(len(names)))
            yield pd.DataFrame({"a": names[hung], "b": names[label[hung]]})

    return edges.mapInPandas(stars, edges.schema)


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs the neighbours of every vertex on the smallest of them: the larger ones, or the smaller ones and itself."""
    both = edges.select("a", "b")
    if larger:
        both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    near = both.join(smallest, "a")
    if larger:
        out = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("smallest").alias("b")).union(
            smallest.select("a", F.col("smallest").alias("b"))
        )
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, its smallest vertex, for all vertices of ``edges`` (``a``, ``b``).

    Larger and smaller neighbours are hung on the smallest one in turn until every
    component is a star, which takes at most about as many turns as the logarithm of
    the longest path. Every partition shortens its own paths first. Edges from a vertex to itself add nothing; without others the
    result is empty."""
    edges = written(_contracted(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct()), "edges")
    before = None
    while True:
        edges = written(_contracted(_stars(_stars(edges, larger=True), larger=False)), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )

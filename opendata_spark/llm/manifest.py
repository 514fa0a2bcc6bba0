"""A Merkle tree over a data set: one hash for all rows, and a proof for each.

Rows are the leaves. Every three neighbours are hashed to their parent, within each
group of rows up to its subroot and over the subroots up to the root. A row can then
be checked against the root with nothing but the hashes beside its way up.

Six levels are built in one window over 729 neighbours: at fixed distances before and
after a node stand its siblings, and the first child of each run becomes the parent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opendata_spark.llm.columns import in_order, written
from opendata_spark.sources.tables import read_table

CHILDREN = 3
LEVELS = 6
PATH = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as the number of its bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their ``block`` of neighbours, the ``sides`` of their way up in it, and on
    the first row of a block its ``top``."""
    place, size = F.col("place"), CHILDREN**levels
    window = Window.partitionBy("tree", "block").orderBy("place")
    out = nodes.withColumn("block", F.floor(place / size)).withColumn("top", F.col("node"))
    for level in range(levels):
        step = CHILDREN**level
        slot = F.floor(place / step) % CHILDREN
        several = F.col("n") > step  # a single node is not hashed again
        near = {f"{side}{i}": move("top", i * step).over(window) for i in (1, 2) for side, move in (("before", F.lag), ("after", F.lead))}
        out = out.select("*", *[F.coalesce(c, F.lit("")).alias(name) for name, c in near.items()])
        left = F.when(slot == 2, F.concat("before2", "before1")).when(slot == 1, F.col("before1")).otherwise("")
        right = F.when(slot == 0, F.concat("after1", "after2")).when(slot == 1, F.col("after1")).otherwise("")
        out = out.withColumn(f"side{level}", F.when(several & (place % step == 0), F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(several, digest(F.concat("top", f"side{level}.right"))).otherwise(F.col("top"))
        out = out.withColumn("top", F.when(place % (CHILDREN * step) == 0, parent)).drop(*near)
    # The first row below a node knows its siblings; the rows after it, up to the next node, share them.
    sides = F.array(*[F.last(f"side{level}", ignorenulls=True).over(window) for level in range(levels)])
    return out.select(*nodes.columns, "block", "top", F.filter(sides, lambda s: s.isNotNull()).alias("sides"))


def proved(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], levels: int = LEVELS) -> DataFrame:
    """``nodes`` with their ``path``: for each level from the bottom, the hashes to the ``left`` and ``right`` of the way up.

    ``nodes`` has the ``tree`` of each ``node``, its ``place`` in it and the number ``n``
    of nodes there. ``above`` takes the last node of each tree and adds the ``path``
    that follows, with any further columns for all nodes of the tree."""
    size = CHILDREN**levels
    blocks = climbed(nodes, levels)
    tops = blocks.where(F.col("place") % size == 0)
    tops = written(tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("node")), "tree-tops")
    higher = proved(tops, above, levels) if (tops.agg(F.max("n")).first()[0] or 0) > 1 else above(tops)
    higher = higher.drop("n", "node").withColumnRenamed("place", "block")
    others = [c for c in higher.columns if c not in ("tree", "block", "path")]
    # Both sides are dealt by tree and block already.
    return blocks.join(higher, ["tree", "block"]).select(*nodes.columns, *others, F.concat("sides", "path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, side: digest(F.concat(side["left"], node, side["right"])))


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and the ``path`` between leaf and root.

    ``leaf`` names the column with the hash of each row. Leaves stand by ``order`` in
    their ``group``, groups by name; nulls come first, and rows equal in both by their
    hash. Rows that repeat are leaves of their own. Without rows there is no root."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("rank"), F.col(f"`{leaf}`").alias("node"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own"))

    def root(tops: DataFrame) -> DataFrame:
        return tops.withColumn("root", F.col("node")).withColumn("path", F.array().cast(PATH))

    def over_groups(tops: DataFrame) -> DataFrame:
        subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
        found = proved(in_order(subroots, "tree", [F.col("name")]), root, levels)
        return found.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "path")

    found = proved(in_order(leaves, "tree", [F.col("rank"), F.col("node")]), over_groups, levels)
    return found.select("own.*", "subroot", "root", "path")


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, subroot, root and proof, and a trial: half of the texts lose their line
    ends, and the proofs must tell which documents changed."""
    documents = read_table(spark, tables_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", row_hash(*others, F.col("text")).alias("leaf"), row_hash(*others, joined).alias("received"))
    found = merkle_manifest(leaves, "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    found = found.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

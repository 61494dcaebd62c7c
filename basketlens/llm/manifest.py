"""A hash tree over a data set, with a proof for every row.

Rows are leaves, ordered within their group.  On each level, runs of ``WIDTH``
consecutive nodes become one: the first child of a run hashes the run's nodes,
which lead columns bring to it.  Lag and lead columns at fixed offsets, masked
by a node's slot in its run and by the run's length, also supply its siblings.
What remains of a group is its subroot, and the subroots of all groups are the
leaves of one more tree, whose root stands for the whole data set.

A row's siblings, from its leaf up to the root, prove that it belongs there:
hashing them with the leaf again gives the root only if nothing has changed.

A window over a whole group would take all of its rows to one task.  So groups
are cut into blocks of ``WIDTH ** LEVELS`` leaves, whose trees are built side by
side, and the blocks' roots are the leaves of the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import checkpoint_folder

WIDTH = 2
#: Levels of a block, which then has 1,024 leaves.
LEVELS = 10


def digest(*values: Column) -> Column:
    """SHA-256 of texts written after each other, in hexadecimal."""
    return F.sha2(F.concat(*values), 256)


def record(*values: Column) -> Column:
    """A hash of values that keeps them apart: each is written as its number of
    bytes, a colon and itself, and null as a hyphen."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted in ranges, one for each task, and written to the shared
    folder.  A row's place is its place in its range, plus what earlier ranges
    hold of its tree."""
    checkpoint_folder(rows.sparkSession)
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("range")).checkpoint()
    parts = ranged.groupBy("tree", "range").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("start")
    parts = parts.select("tree", "range", before.alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _climb(nodes: DataFrame, most: int) -> DataFrame:
    """Adds ``top``, the root of a node's tree, and ``proof``, its siblings on
    each level, to nodes with ``tree``, ``place``, ``size`` and ``node``.
    ``most`` is the size of the largest tree."""
    block = WIDTH**LEVELS
    rows = nodes.withColumn("block", F.floor(F.col("place") / block))
    own = Window.partitionBy("tree", "block").orderBy("place")
    rows, levels, stride = rows.withColumn("up", F.col("node")), [], 1
    while stride < min(most, block):
        # Only the first leaf below a node holds it; leads find no node past the end.
        slot = F.floor(F.col("place") / stride) % WIDTH
        begins, grows = F.col("place") % stride == 0, F.col("size") > stride
        lag = [F.when(slot >= j, F.lag("up", j * stride).over(own)) for j in range(WIDTH - 1, 0, -1)]
        lead = [F.when(slot + j < WIDTH, F.lead("up", j * stride).over(own)) for j in range(1, WIDTH)]
        siblings = F.struct(F.concat_ws("", *lag).alias("left"), F.concat_ws("", *lead).alias("right"))
        level = f"level{len(levels)}"
        rows = rows.withColumn(level, F.when(begins & grows, siblings))
        parent = F.when(begins & (slot == 0), digest(F.col("up"), F.col(f"{level}.right")))
        rows = rows.withColumn("up", F.when(grows, parent).otherwise(F.col("up")))
        levels.append(level)
        stride *= WIDTH
    # The latest node that began at or before a leaf is the one above it.
    above = lambda name: F.last(name, ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, 0))
    proof = F.array_compact(F.array(*map(above, levels))) if levels else F.expr("array()").cast("array<struct<left: string, right: string>>")
    rows = rows.select(*nodes.columns, "block", above("up").alias("top"), proof.alias("proof"))
    if most <= block:
        return rows.drop("block")
    tops = rows.where(F.col("place") % block == 0).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"), F.col("top").alias("node"))
    higher = _climb(tops, -(-most // block)).select("tree", F.col("place").alias("block"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    joined = rows.join(higher, ["tree", "block"])
    return joined.select(*nodes.columns, F.col("root").alias("top"), F.concat("proof", "rest").alias("proof"))


def _trees(rows: DataFrame, order: list[str]) -> DataFrame:
    numbered = _numbered(rows, order)
    return _climb(numbered, numbered.agg(F.max("size")).first()[0] or 0)


def build(rows: DataFrame, leaf: Column, group: Column, order: Column) -> DataFrame:
    """The hash tree over all rows.

    ``leaf`` is a row's hash.  Within a ``group`` (text; null is a group of its
    own and comes first) leaves ascend by ``order``, null first; rows of the
    same order ascend by leaf, so the root doesn't depend on how they came in.

    Returns ``row`` (a struct of all columns of ``rows``), ``leaf``,
    ``subroot``, ``root`` and ``proof``: for each level up to the root the
    hashes ``left`` and ``right`` of the node in its run, both empty if it is
    alone.  No rows have no root and return none."""
    # Groups as text that keeps their order and is never null.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = rows.select(F.struct(*rows.columns).alias("row"), leaf.alias("node"), tree.alias("tree"), order.alias("order"))
    groups = _trees(leaves, ["order", "node"])
    subroots = groups.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node"))
    whole = _trees(subroots, ["group"]).select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return groups.join(whole, "tree").select(
        "row", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof")
    )


def siblings_digest(proof: Column) -> Column:
    """One hash of all hashes in a proof."""
    return digest(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, x: digest(x["left"], node, x["right"]))

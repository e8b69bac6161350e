"""A manifest of a table as Merkle trees, with a proof for every row.

Every row has a digest, its leaf.  The leaves of a group, in order of their key, form a tree: as
long as there are several nodes, every run of ``fanout`` consecutive ones becomes the digest of
their digests.  The groups' subroots, in order of the groups, form a tree in the same way, and its
root stands for the whole table.  A row's path lists what its leaf is joined with on the way up,
so a changed row is found without reading any other.

A group's leaves are dealt out in aligned blocks, and a task hashes the lowest levels of a block.
The levels above are reached by a butterfly exchange of subtree roots: round by round, a block
swaps roots with the blocks at the same place in the neighbouring subtrees and hashes their common
ancestor for itself.  So every block ends up with the upper part of its paths, and nothing has to
be sent back down.  Only digests are shuffled, and no group of rows is larger than a block.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointshape.llm.shared import stored

BLOCK_LEVELS = 12  # levels that a block covers in a binary tree: 4096 leaves

_STEP = "struct<left:string,right:string>"


def record_digest(*columns: Column | str) -> Column:
    """A row's digest: SHA-256 over each value's length in bytes, a colon and the value; null is a dash."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def climb(nodes: list[str], fanout: int, levels: int) -> tuple[list[str], list[list[str]], list[list[str]]]:
    """Join nodes so many levels up: the last nodes, and every level's siblings to the left and right of each node."""
    left, right = [], []
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        left.append(["".join(run[:i]) for run in runs for i in range(len(run))])
        right.append(["".join(run[i + 1 :]) for run in runs for i in range(len(run))])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes, left, right


@dataclass(frozen=True)
class Shape:
    """A tree's ``fanout``, and the levels that a block of it covers."""

    fanout: int = 2
    levels: int = BLOCK_LEVELS

    @property
    def block(self) -> int:
        return self.fanout**self.levels

    def climbed(self, n: int) -> int:
        """The levels that a block of a tree with n leaves covers: all of them if it is the only block."""
        levels = 0
        while levels < self.levels and self.fanout**levels < n:
            levels += 1
        return levels


def placed(nodes: DataFrame, group: Column, order: list[Column], shape: Shape) -> DataFrame:
    """Number the nodes of every group in order, and store them.

    Columns: ``row`` (all columns of the nodes), ``node``, ``tree`` (a number that ascends with the
    groups), ``place`` (from 0), ``n`` (nodes of the tree) and ``block``.  Ranges of groups and keys
    are sorted each by itself, so a large group takes as many tasks as it needs.
    """
    rows = nodes.select(F.struct("*").alias("row"), "node", group.alias("group"), *(c.alias(f"key_{i}") for i, c in enumerate(order)))
    keys = ["group", *(f"key_{i}" for i in range(len(order))), "node"]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
    rows = stored(rows.select("row", "node", "group", "id", F.shiftright("id", 33).alias("part")), "leaves")
    spans = rows.groupBy("part", "group").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("part").alias("of_part"),
        F.col("group").alias("of_group"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(whole).alias("tree"),
        F.sum("size").over(whole).alias("n"),
    )
    own = (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group"))
    place = F.col("id") + F.col("shift")
    block = F.floor(place / shape.block).alias("block")
    return rows.join(spans, own).select("row", "node", "tree", place.alias("place"), "n", block)


def exchanged(leaves: DataFrame, shape: Shape) -> DataFrame:
    """One row per block: ``tree``, ``block``, ``node`` (the root of its tree) and ``above``, the path from the block's root to it."""

    def root_of(block: pa.Table) -> pa.Table:
        nodes = block.sort_by("place")["node"].to_pylist()
        n = block["n"][0].as_py()
        root = climb(nodes, shape.fanout, shape.climbed(n))[0]
        last = (n - 1) // shape.block
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "last": [last], "node": root})

    slim = leaves.select("tree", "block", "place", "n", "node")
    state = slim.groupBy("tree", "block").applyInArrow(root_of, "tree long, block long, last long, node string")
    state = stored(state.withColumn("above", F.array().cast(f"array<{_STEP}>")), "roots")
    fanout = shape.fanout
    furthest, reach = state.agg(F.max("last")).first()[0] or 0, 1
    while reach <= furthest:
        # A block's partner has its place in the neighbouring subtree, or is that subtree's last block.
        own = F.floor(F.col("block") / reach)
        first = own - own % fanout
        near = F.filter(F.sequence(first, first + fanout - 1), lambda x: (x != own) & (x * reach <= F.col("last")))
        asked = state.where(F.col("last") >= reach).select(
            F.col("tree").alias("of_tree"), F.col("block").alias("by"), own.alias("own"), F.explode(near).alias("subtree"),
            F.least(F.col("subtree") * reach + F.col("by") % reach, "last").alias("partner"),
        )
        given = state.select("tree", "block", "node")
        met = asked.join(given, (F.col("of_tree") == F.col("tree")) & (F.col("partner") == F.col("block")))
        side = lambda there: F.sort_array(F.collect_list(F.when(there, F.struct("subtree", "node"))))["node"]
        sides = met.groupBy("of_tree", "by").agg(
            F.array_join(side(F.col("subtree") < F.col("own")), "").alias("left"),
            F.array_join(side(F.col("subtree") > F.col("own")), "").alias("right"),
        )
        step = F.struct(*(F.coalesce(x, F.lit("")).alias(x) for x in ("left", "right")))
        joined = state.join(sides, (F.col("of_tree") == F.col("tree")) & (F.col("by") == F.col("block")), "left").withColumn("step", step)
        higher = F.sha2(F.concat("step.left", "node", "step.right"), 256)
        rises = F.col("last") >= reach
        state = stored(
            joined.select(
                "tree", "block", "last", F.when(rises, higher).otherwise(F.col("node")).alias("node"),
                F.when(rises, F.concat("above", F.array("step"))).otherwise(F.col("above")).alias("above"),
            ),
            "roots",
        )
        reach *= fanout
    return state.drop("last")


def with_paths(leaves: DataFrame, upper: DataFrame, shape: Shape) -> DataFrame:
    """Give every leaf its whole path: ``row``, ``path``, and the other columns of ``upper``, which has one row per block."""
    passed = [name for name in upper.columns if name not in ("tree", "block", "above")]

    def complete(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = shape.climbed(block["n"][0].as_py())
        _, left, right = climb(block["node"].to_pylist(), shape.fanout, levels)
        top = above["above"][0].as_py()
        sizes = [*map(len, left), *(1 for _ in top)]
        first = np.cumsum([0, *sizes])[:-1]
        place = np.arange(len(block))[:, None]
        at = first + np.hstack([place // shape.fanout ** np.arange(levels), np.zeros((len(block), len(top)), np.int64)])
        join = lambda parts, name: pa.array([x for part in parts for x in part] + [step[name] for step in top], pa.string())
        steps = pa.StructArray.from_arrays([join(left, "left"), join(right, "right")], ["left", "right"])
        offsets = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(sizes))
        path = pa.ListArray.from_arrays(offsets, steps.take(pa.array(at.ravel().astype(np.int64))))
        same = [pa.array([above[name][0].as_py()] * len(block), pa.string()) for name in passed]
        return pa.table([block["row"], path, *same], names=["row", "path", *passed])

    columns = leaves.select("row", F.lit(None).cast(f"array<{_STEP}>").alias("path"), *(F.lit("").alias(x) for x in passed)).schema
    blocks = leaves.select("tree", "block", "place", "n", "node", "row").groupBy("tree", "block")
    return blocks.cogroup(upper.groupBy("tree", "block")).applyInArrow(complete, columns)


def prove(leaves: DataFrame, group: str, key: str, leaf: str = "leaf", shape: Shape = Shape()) -> DataFrame:
    """Add to every row its group's ``subroot``, the table's ``root`` and ``path``, the proof that leads there.

    ``leaves`` has a digest per row; its other columns pass through, but for these three names.
    Rows with a null group form a group, the first one, and rows with a null key come first in
    theirs.  Rows with equal keys are in order of their digests.  An empty table gives no rows.
    """
    leaves = leaves.drop("subroot", "root", "path")
    rows = placed(leaves.withColumn("node", F.col(leaf)), F.col(group), [F.col(key)], shape)
    upper = exchanged(rows, shape)
    subroots = placed(upper.where("block = 0").select("tree", "node"), F.lit(0), [F.col("tree")], shape)
    tops = with_paths(subroots, exchanged(subroots, shape).withColumnRenamed("node", "root"), shape)
    tops = tops.select(F.col("row.tree").alias("tree"), F.col("path").alias("top"), "root")
    upper = upper.join(tops, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("above", "top").alias("above"))
    found = with_paths(rows, upper, shape)
    return found.select(*(F.col(f"row.`{name}`") for name in leaves.columns), "subroot", "root", "path")

"""Objects and stray points from where points lie densely, without a model or a number of clusters.

A point with enough points near it is a core point.  Core points near each other belong to one
object, other points near a core point to the nearest one's object, and the rest are stray.

Pairs of near points grow with the square of an object's size, so almost none are looked at.  A
grid cuts each set into cells so small that all points of a cell are near each other:

1. A cell with enough points consists of core points.  It is described by its bounding box and by
   the points that lie farthest out on each axis.  All points of the other, thin cells are kept.
2. Blocks of cells, with a margin, are compared in tasks.  These descriptions settle most points of
   thin cells and most links between cells.  Their size depends on the space that the points fill,
   not on their number.
3. What a description can't settle is compared with the points of the cells in question.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointshape.functions.graph import components
from pointshape.functions.joins import broadcast_checked
from pointshape.functions.vectors import AXES
from pointshape.session import run_dir, stage

D = len(AXES)
BLOCK = 4  # side of a block in radii
BLOCK_AXES = 3  # axes along which blocks are cut
_CHUNK = 256  # points that are compared with all others at once

LOW, HIGH = [f"low_{c}" for c in AXES], [f"high_{c}" for c in AXES]
_BLOCK = ["set_id", *(f"block_{i}" for i in range(BLOCK_AXES))]
_NEAR = "array<struct<distance:double,point_id:long>>"


def distance(left: list[Column], right: list[Column]) -> Column:
    """Euclidean distance between two points."""
    total = F.lit(0.0)
    for a, b in zip(left, right):
        total = total + (a - b) * (a - b)
    return F.sqrt(total)


def box_distance(point: list[Column], low: list[Column], high: list[Column]) -> Column:
    """Distance from a point to the nearest place in a box."""
    return distance([F.greatest(a - x, x - b, F.lit(0.0)) for x, a, b in zip(point, low, high)], [F.lit(0.0)] * len(point))


def in_cells(points: DataFrame, point_sets: DataFrame, share: float) -> DataFrame:
    """Add each point's ``radius`` (a share of its set's side) and the number of its grid ``cell``."""
    steps = math.ceil(math.sqrt(D) / share) + 2
    if steps**D >= 2**63:
        raise ValueError("the radius is too small for numbered grid cells")
    sides = broadcast_checked(point_sets.select("set_id", (F.col("side") * share).alias("radius")))
    width = F.col("radius") / (math.sqrt(D) * (1 + 1e-9))
    cell = F.lit(0).cast("long")
    for c in AXES:
        cell = cell * steps + F.floor(F.col(c) / width)
    return points.join(sides, "set_id").select("set_id", "point_id", *AXES, "radius", cell.alias("cell"))


def described(placed: DataFrame, min_points: int) -> DataFrame:
    """Cells with ``name`` (their smallest point), ``n``, bounding box and ``edge``, the points farthest out on each axis."""
    outer = [f(F.col("point_id"), F.col(c)) for c in AXES for f in (F.min_by, F.max_by)]
    names = [f"edge_{i}" for i in range(len(outer))]
    cells = placed.groupBy("set_id", "cell").agg(
        F.min("point_id").alias("name"), F.count("*").alias("n"),
        *(F.min(c).alias(x) for c, x in zip(AXES, LOW)), *(F.max(c).alias(x) for c, x in zip(AXES, HIGH)),
        *(x.alias(name) for x, name in zip(outer, names)),
    )
    return cells.withColumn("edge", F.array_distinct(F.array(*names))).withColumn("full", F.col("n") >= min_points).drop(*names)


def in_blocks(kept: DataFrame) -> DataFrame:
    """Send every kept point to all blocks that its cell may matter to; ``home`` marks the one that decides on it."""
    size, reach = F.col("radius") * BLOCK, F.col("radius") * 1.5
    place = lambda x: F.floor(x / size)
    home = F.lit(True)
    for i in range(BLOCK_AXES):
        kept = kept.withColumn(f"block_{i}", F.explode(F.sequence(place(F.col(LOW[i]) - reach), place(F.col(HIGH[i]) + reach))))
        home = home & (F.col(f"block_{i}") == place(F.col(LOW[i])))
    kept = kept.withColumn("home", home)
    # Comparing points takes far longer than moving them, so blocks are dealt over many tasks whatever their size in bytes.
    tasks = max(4 * kept.sparkSession.sparkContext.defaultParallelism, int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return kept.repartition(tasks, *_BLOCK)


class Block:
    """The kept points of a block and its margin, sorted along the last axis."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([(AXES[-1], "ascending"), ("point_id", "ascending")])
        matrix = lambda names: np.column_stack([rows[x].to_numpy() for x in names])
        self.rows, self.x, self.low, self.high = rows, matrix(AXES), matrix(LOW), matrix(HIGH)
        self.radius, self.id, self.full = rows["radius"][0].as_py(), rows["point_id"].to_numpy(), rows["full"].to_numpy()
        self.home, self.number = rows["home"].to_numpy(), rows["cell"].to_numpy()
        _, self.first, self.cell = np.unique(rows["name"].to_numpy(), return_index=True, return_inverse=True)
        self.lead = np.zeros(len(rows), bool)  # one point for each cell
        self.lead[self.first] = True
        # Points around the block's middle, whose products tell roughly how far they are apart.
        self.around = self.x - self.x.mean(axis=0)
        self.square = (self.around * self.around).sum(axis=1)
        self.limit = self.radius * self.radius + 1e-9 * (self.radius * self.radius + self.square.max())

    def chunks(self, wanted: np.ndarray, radii: float = 2):
        """Wanted points in small runs, each with the slice of points that may be near them."""
        for i in range(0, len(wanted), _CHUNK):
            asked = wanted[i : i + _CHUNK]
            last, reach = self.x[:, -1], radii * self.radius
            low, high = np.searchsorted(last, [last[asked[0]] - reach, last[asked[-1]] + reach])
            yield asked, slice(low, high)

    @staticmethod
    def norm(parts) -> np.ndarray:
        total = 0.0
        for part in parts:
            total = total + part * part
        return np.sqrt(total)

    def near(self, asked: np.ndarray, others: slice, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of points that are near each other, as places in ``asked`` and ``others``, and their distances.

        Products find the pairs that may be near, and only those are measured.  ``wanted`` marks the pairs to look at.
        """
        rough = self.around[asked] @ (-2 * self.around[others].T)
        rough += self.square[others]
        close = rough <= (self.limit - self.square[asked])[:, None]
        if wanted is not None:
            close &= wanted
        i, j = np.nonzero(close)
        one, other = asked[i], j + others.start
        apart = self.norm(self.x[one, k] - self.x[other, k] for k in range(D))
        near = apart <= self.radius
        return i[near], j[near], apart[near]

    def gaps(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Distance between the boxes of each pair of points' cells."""
        apart = lambda j: np.maximum(self.low[other, j] - self.high[one, j], self.low[one, j] - self.high[other, j])
        return self.norm(np.maximum(apart(j), 0.0) for j in range(D))


def survey(rows: pa.Table, min_points: int) -> pa.Table:
    """What the kept points tell of each point in a thin cell.

    ``core`` is true if it surely is one.  Otherwise ``near`` lists the points of thin cells near it,
    and ``open`` the full cells that may hold more.
    """
    block = Block(rows)
    asked_rows, core, near_lists, open_lists = [], [], [], []
    for asked, others in block.chunks(np.flatnonzero(block.home & ~block.full)):
        i, j, apart = block.near(asked, others)
        sure, full = np.bincount(i, minlength=len(asked)) >= min_points, block.full[others]
        boxes = np.arange(others.start, others.stop)[full & block.lead[others]]
        # Only points without enough kept ones near them need the boxes.
        left = np.flatnonzero(~sure)
        x = block.x[asked[left]]
        farthest = block.norm(np.maximum(np.abs(x[:, None, k] - block.low[boxes, k]), np.abs(x[:, None, k] - block.high[boxes, k])) for k in range(D))
        sure[left] = (farthest <= block.radius).any(axis=1)
        still = ~sure[left]
        left, x = left[still], x[still]
        nearest = block.norm(np.maximum(np.maximum(block.low[boxes, k] - x[:, None, k], x[:, None, k] - block.high[boxes, k]), 0.0) for k in range(D))
        near, open_cells = [[] for _ in asked], [[] for _ in asked]
        own = ~sure[i] & ~full[j]
        for at, distance, point in zip(i[own].tolist(), apart[own].tolist(), block.id[others.start + j[own]].tolist()):
            near[at].append({"distance": distance, "point_id": point})
        for at, row in zip(left.tolist(), nearest <= block.radius):
            open_cells[at] = block.number[boxes[row]].tolist()
        near_lists += near
        open_lists += open_cells
        asked_rows.append(asked)
        core.append(sure)
    asked = np.concatenate(asked_rows) if asked_rows else np.zeros(0, np.int64)
    found = block.rows.select(["set_id", "point_id", *AXES, "radius"]).take(pa.array(asked))
    core = np.concatenate(core) if core else np.zeros(0, bool)
    near = pa.array(near_lists, pa.list_(pa.struct([("distance", pa.float64()), ("point_id", pa.int64())])))
    return found.append_column("core", pa.array(core)).append_column("near", near).append_column("open", pa.array(open_lists, pa.list_(pa.int64())))


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of each a and b; ``root`` holds every member's smallest known one."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return root
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]


def cell_links(rows: pa.Table) -> pa.Table:
    """Links between cells of core points.

    ``sure`` links join a cell to the first of its component in the block.  The others join cells
    whose boxes are near enough, but whose kept points are not.
    """
    block = Block(rows)
    home = np.flatnonzero(block.home)
    root = np.arange(len(block.first))
    for asked, others in block.chunks(home, 1 + 1e-9):
        # Cells that are linked already need no further points.
        apart = root[block.cell[asked]][:, None] != root[block.cell[others]]
        i, j, _ = block.near(asked, others, apart)
        root = merged(root, block.cell[asked[i]], block.cell[others.start + j])
    member = np.arange(len(root))
    found = [np.stack([block.first, block.first[root], np.ones(len(root), np.int64)])[:, root != member]]
    for asked, others in block.chunks(home[block.lead[home]]):
        boxes = np.arange(others.start, others.stop)[block.lead[others]]
        apart = root[block.cell[asked]][:, None] != root[block.cell[boxes]]
        i, j = np.nonzero(apart & (block.full[asked][:, None] | block.full[boxes]))
        one, other = asked[i], boxes[j]
        facing = block.gaps(one, other) <= block.radius
        found.append(np.stack([one[facing], other[facing], np.zeros(int(facing.sum()), np.int64)]))
    one, other, sure = np.hstack(found)
    take = lambda name, at: block.rows[name].take(pa.array(at))
    return pa.table({
        "set_id": take("set_id", one), "node": take("name", one), "other": take("name", other),
        "cell": take("cell", one), "other_cell": take("cell", other), "sure": sure.astype(bool),
    })


def touching(pairs: DataFrame, core: DataFrame, cells: DataFrame) -> DataFrame:
    """Those pairs of cells that have core points near each other, from the points that lie near the other cell."""
    boxes = cells.select("set_id", "cell", *LOW, *HIGH)
    point = [F.col(c) for c in AXES]

    def side(own: str, other: str) -> DataFrame:
        facing = pairs.select("set_id", "node", "other", F.col(own).alias("cell"), F.col(other).alias("facing"))
        facing = facing.join(boxes.withColumnRenamed("cell", "facing"), ["set_id", "facing"])
        met = facing.join(core, ["set_id", "cell"])
        return met.where(box_distance(point, [F.col(x) for x in LOW], [F.col(x) for x in HIGH]) <= F.col("radius"))

    one = side("cell", "other_cell").select("node", "other", "radius", *AXES)
    two = side("other_cell", "cell").select("node", "other", *(F.col(c).alias(f"other_{c}") for c in AXES))
    near = distance(point, [F.col(f"other_{c}") for c in AXES]) <= F.col("radius")
    return one.join(two, ["node", "other"]).where(near).select("node", "other").distinct()


def find_objects(points: DataFrame, point_sets: DataFrame, share: float = 0.08, min_points: int = 5) -> DataFrame:
    """One row per point: ``cluster``, the number of its object in its set, and whether it is a ``core`` point.

    ``points`` has one row for each point_id, with finite coordinates inside its set's cube.  Near
    means at most ``share`` of the set's side apart, and a core point has at least ``min_points``
    points near it, itself included.  Objects are numbered by their smallest core point from 0; the
    cluster of a stray point is NULL.  Points at equal places count each by itself, and one between
    two objects belongs to that of its nearest core point (ties: the smaller point_id).
    """
    out = run_dir(points.sparkSession, "objects")
    placed = stage(in_cells(points, point_sets, share), f"{out}/placed")
    cells = stage(described(placed, min_points), f"{out}/cells")
    kept = placed.join(cells, ["set_id", "cell"]).where(~F.col("full") | F.array_contains("edge", F.col("point_id"))).drop("edge", "n")
    kept = stage(kept, f"{out}/kept")

    shape = f"set_id long, point_id long, {', '.join(f'{c} double' for c in AXES)}, radius double, core boolean, near {_NEAR}, open array<long>"
    thin = stage(in_blocks(kept).groupBy(*_BLOCK).applyInArrow(lambda rows: survey(rows, min_points), shape), f"{out}/thin")

    # Points that are not settled yet meet the points of the full cells around them.
    asked = thin.where(F.size("open") > 0).select(
        "set_id", F.col("point_id").alias("asked"), *(F.col(c).alias(f"asked_{c}") for c in AXES), F.explode("open").alias("cell")
    )
    apart = distance([F.col(f"asked_{c}") for c in AXES], [F.col(c) for c in AXES])
    met = asked.join(placed, ["set_id", "cell"]).withColumn("distance", apart).where("distance <= radius")
    met = met.groupBy("asked").agg(F.count("*").alias("more"), F.min(F.struct("distance", "point_id")).alias("nearest"))
    settled = thin.join(met, thin["point_id"] == met["asked"], "left")
    is_core = F.col("core") | (F.size("near") + F.coalesce("more", F.lit(0)) >= min_points)
    settled = stage(settled.select("point_id", is_core.alias("core"), "near", "nearest"), f"{out}/settled")

    flags = settled.select("point_id", F.col("core").alias("settled_core"))
    with_core = lambda rows: rows.join(flags, "point_id", "left").withColumn("core", F.coalesce("settled_core", F.lit(True))).drop("settled_core")
    links = in_blocks(with_core(kept).where("core")).groupBy(*_BLOCK).applyInArrow(
        cell_links, "set_id long, node long, other long, cell long, other_cell long, sure boolean"
    )
    links = stage(links, f"{out}/links")
    sure = links.where("sure").select("node", "other")
    roots = components(sure)
    root_of = lambda column, name: roots.select(F.col("node").alias(column), F.col("root").alias(name))
    doubtful = links.where(~F.col("sure")).join(root_of("node", "root"), "node", "left").join(root_of("other", "other_root"), "other", "left")
    doubtful = doubtful.where(F.coalesce("root", "node") != F.coalesce("other_root", "other")).drop("root", "other_root", "sure").distinct()
    doubtful = stage(doubtful, f"{out}/doubtful")
    marked = stage(with_core(placed.join(cells.select("set_id", "cell", "name"), ["set_id", "cell"])), f"{out}/marked")
    if not doubtful.isEmpty():
        more = touching(doubtful, marked.where("core"), cells)
        roots = components(roots.select("node", F.col("root").alias("other")).union(more))

    # Other points follow their nearest core point.
    near = settled.where(~F.col("core")).select("point_id", F.explode_outer("near").alias("by"), "nearest")
    near = near.join(flags.select(F.col("point_id").alias("by_id"), "settled_core"), F.col("by.point_id") == F.col("by_id"), "left")
    by = F.least(F.min(F.when(F.col("settled_core"), F.col("by"))), F.min("nearest"))
    follows = near.groupBy("point_id").agg(by["point_id"].alias("leader"))
    core = marked.where("core").join(roots, marked["name"] == roots["node"], "left")
    core = core.select("set_id", "point_id", F.coalesce("root", "name").alias("object"))
    objects = core.groupBy("set_id", "object").agg(F.min("point_id").alias("first"))
    number = (F.row_number().over(Window.partitionBy("set_id").orderBy("first")) - 1).alias("cluster")
    core = core.join(objects.select("object", number), "object").select("set_id", "point_id", "cluster", F.lit(True).alias("core"))
    leaders = follows.join(core.select(F.col("point_id").alias("leader"), "cluster"), "leader", "left").select("point_id", "cluster")
    others = marked.where(~F.col("core")).select("set_id", "point_id").join(leaders, "point_id", "left")
    return core.unionByName(others.withColumn("core", F.lit(False))).select("point_id", "set_id", "cluster", "core")

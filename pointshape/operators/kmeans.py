"""Euclidean k-means for many point sets and many k at once.

A *model key* is ``(set_id, k)``.  The centres of every active model key form one small
table, grouped per set, that is broadcast to the tasks holding the points; each point is
labelled for every k of its set in one projection, and a grouped aggregate (combined on
the map side) returns each cluster's count and mean.  Only those per-cluster rows, whose
number is bounded by sets x sum(k), come back to the driver, which checks convergence and
builds the next centre table.  The plan never grows with the iterations.

Two starts are offered:

* ``first``: the first k points of the set by key, so every engine gets the same result;
* ``parallel``: a k-means|| start (Bahmani et al., 2012): a random point, then rounds that
  sample each point with probability proportional to its squared distance to the current
  candidates, then a weighted k-means++ over the weighted candidates on the driver.  Each
  round also adds the farthest point, so a set with at least k distinct points always ends
  with k distinct candidates.

Random draws come from a hash of (seed, k, round, point_id), so a fit does not depend on
how the points are partitioned.  Every pass over the points runs as NumPy over Arrow
batches inside the tasks and returns per-model or per-cluster rows only.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointshape.functions.joins import BROADCAST_ROW_LIMIT
from pointshape.functions.vectors import nearest

# The Lloyd step runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Key = tuple[int, int]
Centres = dict[Key, list[list[float]]]

_GATHERED = 1 << 19  # coordinates that a task works on at once

CENTRE_TYPE = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]
)
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField(
            "models",
            T.ArrayType(
                T.StructType(
                    [T.StructField("k", T.IntegerType()), T.StructField("centres", T.ArrayType(CENTRE_TYPE))]
                )
            ),
        ),
    ]
)


def centre_table(spark: SparkSession, centres: Centres) -> DataFrame:
    """Broadcast table of the given centres: one row per set with an array of models."""
    by_set: dict[int, list] = {}
    for (set_id, k), cs in sorted(centres.items()):
        by_set.setdefault(set_id, []).append((k, [(i, [float(v) for v in c]) for i, c in enumerate(cs)]))
    rows = [(s, m) for s, m in by_set.items()]
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    n_centres = sum(len(c) for c in centres.values())
    return F.broadcast(df) if n_centres <= BROADCAST_ROW_LIMIT else df


def label_all(points: DataFrame, table: DataFrame) -> DataFrame:
    """Label each point for every model of its set: adds ``k``, ``cluster`` and ``d2``.

    The distance uses the array form, which runs faster than unrolled element access
    inside a lambda.
    """
    dims = None
    joined = points.join(table, "set_id")
    hits = F.transform(
        F.col("models"), lambda m: F.struct(m["k"].alias("k"), nearest(F.col("point"), m["centres"], dims).alias("hit"))
    )
    cols = [c for c in points.columns]
    return joined.select(*cols, F.inline(hits)).select(
        *cols, "k", F.col("hit.cluster").alias("cluster"), F.col("hit.d2").alias("d2")
    )


def _points_by_set(batches: Iterator[pa.RecordBatch], dims: int, columns: Sequence[str] = ()) -> Iterator[list[tuple]]:
    """The points of several Arrow batches at once, as (set_id, coordinates by axis, further columns) for each set.

    A task's work for each set and model then pays for many points, not for the few that a batch has of a set.
    """

    def gathered() -> list[tuple]:
        rows = pa.Table.from_batches(held)
        sets = rows["set_id"].to_numpy()
        order = np.argsort(sets, kind="stable")
        x = rows["point"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)[order].T.copy()
        more = [rows[c].to_numpy()[order] for c in columns]
        found, starts = np.unique(sets[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        return [(int(s), x[:, a:b], *(c[a:b] for c in more)) for s, a, b in zip(found, starts, ends)]

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n * dims >= _GATHERED:
            yield gathered()
            held, n = [], 0
    if n:
        yield gathered()


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each centre (rows) to each point; ``x`` has one row for each axis."""
    found, step = np.empty((len(centres), x.shape[1])), np.empty(x.shape[1])
    for row, centre in zip(found, centres):
        np.subtract(x[0], centre[0], out=row)
        np.multiply(row, row, out=row)
        for values, at in zip(x[1:], centre[1:]):
            np.subtract(values, at, out=step)
            np.multiply(step, step, out=step)
            np.add(row, step, out=row)
    return found


def _labels(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point; ties go to the lower one."""
    label = np.zeros(x.shape[1], np.int64)
    apart = _distances(x, centres)
    best = apart[0]
    for i, row in enumerate(apart[1:], 1):
        label[row < best] = i
        np.minimum(best, row, out=best)
    return label


def _partial_sums(models: dict[int, list[tuple[int, np.ndarray]]], dims: int):
    """Label each point for every model of its set and sum per cluster.

    Emits one row per (set, k, cluster) for many points with their count and
    coordinate sums, so the shuffle carries tasks x clusters rows, not points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _points_by_set(batches, dims):
            out_s, out_k, out_c, out_n, out_sum = [], [], [], [], []
            for s, x in parts:
                for k, centres in models.get(s, []):
                    lab = _labels(x, centres)
                    counts = np.bincount(lab, minlength=len(centres))
                    sums = np.stack([np.bincount(lab, values, len(centres)) for values in x], axis=1)
                    for c in np.nonzero(counts)[0]:
                        out_s.append(s); out_k.append(int(k)); out_c.append(int(c))
                        out_n.append(int(counts[c])); out_sum.append(sums[c].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_s, pa.int64()), pa.array(out_k, pa.int32()), pa.array(out_c, pa.int32()),
                 pa.array(out_n, pa.int64()), pa.array(out_sum, pa.list_(pa.float64()))],
                names=["set_id", "k", "cluster", "n", "s"],
            )

    return run


def _cluster_means(points: DataFrame, centres: Centres, dims: int) -> dict[tuple[int, int, int], tuple[int, list[float]]]:
    """Count and mean of every cluster of every model, from per-task partial sums."""
    models: dict[int, list[tuple[int, np.ndarray]]] = {}
    for (s, k), cs in centres.items():
        models.setdefault(s, []).append((k, np.asarray(cs, dtype=float)))
    schema = "set_id long, k int, cluster int, n long, s array<double>"
    parts = points.select("set_id", "point").mapInArrow(_partial_sums(models, dims), schema)
    agg = parts.groupBy("set_id", "k", "cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get(F.col("s"), j)) for j in range(dims)]).alias("s")
    )
    return {(r.set_id, r.k, r.cluster): (r.n, [v / r.n for v in r.s]) for r in agg.collect()}


def lloyd(
    points: DataFrame, start: Centres, dims: int, max_iter: int = 20, tol: float = 1e-4
) -> tuple[Centres, dict[Key, int]]:
    """Run Lloyd steps from ``start`` for every model key until it converges.

    A step labels every point with its nearest centre (ties to the lower index) and moves
    each centre to the mean of its points; a centre without points stays.  A model stops
    after ``max_iter`` steps or after the first step in which no centre moved more than
    ``tol``.  Returns the final centres (in start order) and the steps each model took.
    """
    spark = points.sparkSession
    centres = {key: [list(c) for c in cs] for key, cs in start.items()}
    active = {key for key, cs in centres.items() if cs}
    steps = {key: 0 for key in centres}
    for _ in range(max_iter):
        if not active:
            break
        means = _cluster_means(points, {key: centres[key] for key in active}, dims)
        for key in list(active):
            set_id, k = key
            moved = 0.0
            for i, old in enumerate(centres[key]):
                hit = means.get((set_id, k, i))
                if hit is None:
                    continue
                new = hit[1]
                moved = max(moved, math.sqrt(sum((a - b) ** 2 for a, b in zip(old, new))))
                centres[key][i] = new
            steps[key] += 1
            if moved <= tol:
                active.discard(key)
    return centres, steps


def renumber(centres: Centres) -> Centres:
    """Order each model's centres lexicographically by coordinates, ties by start index."""
    return {key: [c for _, c in sorted(((tuple(c), i), c) for i, c in enumerate(cs))] for key, cs in centres.items()}


def first_points(points: DataFrame, kmax: int, order_by: str = "point_id") -> dict[int, list[list[float]]]:
    """The first ``kmax`` points of each set by ``order_by``.

    ``row_number() <= kmax`` lets Spark keep only the top rows of each set in every
    partition before the shuffle, so a huge set sends at most ``kmax`` rows per task.
    """
    w = Window.partitionBy("set_id").orderBy(order_by)
    top = points.select("set_id", order_by, "point", F.row_number().over(w).alias("rn")).where(F.col("rn") <= kmax)
    out: dict[int, list] = {}
    for r in top.orderBy("set_id", "rn").collect():
        out.setdefault(r.set_id, []).append(list(r.point))
    return out


def first_start(points: DataFrame, plan: dict[int, list[int]] | Sequence[int], order_by: str = "point_id") -> Centres:
    """Start every model from its set's first k points (fewer when the set is smaller)."""
    kmax = max(max(v) for v in plan.values()) if isinstance(plan, dict) else max(plan)
    firsts = first_points(points, kmax, order_by)
    return {
        (s, k): pts[:k]
        for s, pts in firsts.items()
        for k in (plan.get(s, []) if isinstance(plan, dict) else plan)
    }


def _weighted_kmeanspp(cands: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator, iters: int = 30) -> np.ndarray:
    """k-means++ over weighted candidates, then weighted Lloyd steps among them."""
    n = len(cands)
    first = rng.choice(n, p=weights / weights.sum())
    chosen = [cands[first]]
    d2 = ((cands - chosen[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        p = weights * d2
        if p.sum() <= 0:
            break
        nxt = rng.choice(n, p=p / p.sum())
        chosen.append(cands[nxt])
        d2 = np.minimum(d2, ((cands - cands[nxt]) ** 2).sum(axis=1))
    centres = np.array(chosen)
    for _ in range(iters):
        dist = ((cands[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        lab = dist.argmin(axis=1)
        moved = False
        for j in range(len(centres)):
            m = lab == j
            if weights[m].sum() > 0:
                new = (cands[m] * weights[m, None]).sum(axis=0) / weights[m].sum()
                if not np.allclose(new, centres[j], rtol=0, atol=0):
                    moved = True
                centres[j] = new
        if not moved:
            break
    return centres


_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of each value."""
    with np.errstate(over="ignore"):
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def draws(point_ids: np.ndarray, seed: int, k: int, rnd: int) -> np.ndarray:
    """Uniform draws in [0, 1) fixed by (seed, k, round, point_id), whatever the partitioning."""
    salt = _mix(np.array([seed * 1_000_003 + k * 101 + rnd], dtype=np.uint64))[0]
    h = _mix(point_ids.astype(np.uint64) ^ salt)
    return (h >> np.uint64(11)).astype(np.float64) / float(2**53)


def _candidate_pass(models, dims: int, seed: int, rnd: int, phis: dict | None):
    """Per model and many points: the lowest draw (round 0), or the cost, farthest point and
    (given each model's total cost) the points sampled in proportion to squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _points_by_set(batches, dims, ["point_id"]):
            out = {"set_id": [], "k": [], "kind": [], "score": [], "point": []}

            def emit(s, k, kind, score, point):
                out["set_id"].append(s); out["k"].append(int(k)); out["kind"].append(kind)
                out["score"].append(float(score)); out["point"].append(point.tolist())

            for s, x, pid in parts:
                for k, centres in models.get(s, []):
                    if centres is None:
                        u = draws(pid, seed, k, 0)
                        i = int(u.argmin())
                        emit(s, k, "first", u[i], x[:, i])
                        continue
                    d2 = _distances(x, centres).min(axis=0)
                    i = int(d2.argmax())
                    emit(s, k, "cost", d2.sum(), x[:, i])
                    emit(s, k, "far", d2[i], x[:, i])
                    phi = (phis or {}).get((s, int(k)))
                    if phi:
                        u = draws(pid, seed, k, rnd)
                        for j in np.nonzero(u * phi < 2.0 * k * d2)[0]:
                            emit(s, k, "sample", 0.0, x[:, j])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("set_id", pa.int64()), ("k", pa.int32()), ("kind", pa.string()), ("score", pa.float64()),
                 ("point", pa.list_(pa.float64()))]))

    return run


def _run_candidates(points: DataFrame, models, dims: int, seed: int, rnd: int, phis=None):
    schema = "set_id long, k int, kind string, score double, point array<double>"
    parts = points.select("set_id", "point_id", "point").mapInArrow(_candidate_pass(models, dims, seed, rnd, phis), schema)
    summary = parts.where(F.col("kind") != "sample").groupBy("set_id", "k", "kind").agg(
        F.sum("score").alias("total"), F.max("score").alias("top"),
        F.min_by("point", "score").alias("low_point"), F.max_by("point", "score").alias("top_point"),
    )
    sampled = parts.where(F.col("kind") == "sample").select("set_id", "k", "point")
    return summary, sampled


def parallel_start(
    points: DataFrame, plan: dict[int, list[int]] | Sequence[int], dims: int, seed: int = 42, rounds: int = 2
) -> tuple[Centres, set[Key]]:
    """k-means|| starts for every (set, k).

    Returns the starts and the model keys whose set has fewer than k distinct points (their
    start holds every distinct point, fewer than k).
    """
    if isinstance(plan, dict):
        keys_by_set = {s: sorted(ks) for s, ks in plan.items()}
    else:
        keys_by_set = {r.set_id: sorted(plan) for r in points.select("set_id").distinct().collect()}
    firsts = {s: [(k, None) for k in ks] for s, ks in keys_by_set.items()}
    summary, _ = _run_candidates(points, firsts, dims, seed, 0)
    cands: dict[Key, list[tuple[float, ...]]] = {
        (r.set_id, r.k): [tuple(r.low_point)] for r in summary.collect()
    }
    exhausted: set[Key] = set()
    r = 0
    while True:
        r += 1
        active = {key: cs for key, cs in cands.items() if key not in exhausted}
        models = {}
        for (s, k), cs in active.items():
            models.setdefault(s, []).append((k, np.asarray(cs, dtype=float)))
        summary, _ = _run_candidates(points, models, dims, seed, r)
        stats = {}
        for row in summary.collect():
            stats.setdefault((row.set_id, row.k), {})[row.kind] = row
        if r <= rounds:
            phis = {key: st["cost"].total for key, st in stats.items() if st["cost"].total > 0}
            if phis:
                _, sampled = _run_candidates(points, models, dims, seed, r, phis)
                for row in sampled.collect():
                    cands[(row.set_id, row.k)].append(tuple(row.point))
        for key, st in stats.items():
            if st["far"].top <= 0:
                exhausted.add(key)
            else:
                cands[key].append(tuple(st["far"].top_point))
        for key in cands:
            cands[key] = list(dict.fromkeys(cands[key]))
        short = [key for key in cands if key not in exhausted and len(cands[key]) < key[1]]
        if r >= rounds and not short:
            break
    weights = _cluster_means(points, {key: [list(c) for c in cs] for key, cs in cands.items()}, dims)
    starts: Centres = {}
    fewer: set[Key] = set()
    for key, cs in sorted(cands.items()):
        k = key[1]
        if len(cs) <= k:
            starts[key] = [list(c) for c in cs]
            if len(cs) < k:
                fewer.add(key)
            continue
        w = np.array([weights.get((key[0], k, i), (0, None))[0] for i in range(len(cs))], dtype=float)
        rng = np.random.default_rng([seed, key[0], k])
        starts[key] = _weighted_kmeanspp(np.array(cs, dtype=float), w, k, rng).tolist()
    return starts, fewer


def fit(
    points: DataFrame,
    plan: dict[int, list[int]] | Sequence[int],
    dims: int,
    init: str = "parallel",
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    order_by: str = "point_id",
) -> tuple[Centres, set[Key]]:
    """Fit k-means for the sets of ``points`` (columns set_id, point_id, point).

    ``plan`` gives the ks to fit, for all sets or per set_id.  Returns renumbered centres
    per (set_id, k) and the keys whose set is too small for k centres: fewer than k
    points for ``first``, fewer than k distinct points for ``parallel``.
    """
    if init == "first":
        start = first_start(points, plan, order_by)
        fewer = {key for key, cs in start.items() if len(cs) < key[1]}
    elif init == "parallel":
        start, fewer = parallel_start(points, plan, dims, seed)
    else:
        raise ValueError("init must be 'first' or 'parallel'")
    centres, _ = lloyd(points, start, dims, max_iter, tol)
    return renumber(centres), fewer


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """The fitted centres as rows (set_id, k, cluster, center)."""
    rows = [(s, k, i, [float(v) for v in c]) for (s, k), cs in sorted(centres.items()) for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "set_id long, k int, cluster int, center array<double>")


def _moment_sums(models: dict[int, list[tuple[int, np.ndarray]]], dims: int):
    """Per cluster and many points: count, and sums of (x - c) and (x - c)^2 around the centre c."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _points_by_set(batches, dims):
            rows = {"set_id": [], "k": [], "cluster": [], "n": [], "s1": [], "s2": []}
            for s, x in parts:
                for k, centres in models.get(s, []):
                    lab = _labels(x, centres)
                    counts = np.bincount(lab, minlength=len(centres))
                    away = [values - centres[lab, j] for j, values in enumerate(x)]
                    s1 = np.stack([np.bincount(lab, dev, len(centres)) for dev in away], axis=1)
                    s2 = np.stack([np.bincount(lab, dev * dev, len(centres)) for dev in away], axis=1)
                    for c in np.nonzero(counts)[0]:
                        rows["set_id"].append(s); rows["k"].append(int(k)); rows["cluster"].append(int(c))
                        rows["n"].append(int(counts[c])); rows["s1"].append(s1[c].tolist()); rows["s2"].append(s2[c].tolist())
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("set_id", pa.int64()), ("k", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()),
                 ("s1", pa.list_(pa.float64())), ("s2", pa.list_(pa.float64()))]))

    return run


def _silhouette_sums(models, stats, dims: int):
    """Per model and many points: the sum and count of point silhouettes (squared Euclidean)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _points_by_set(batches, dims):
            out = {"set_id": [], "k": [], "total": [], "scored": []}
            for s, x in parts:
                for k, centres in models.get(s, []):
                    n, mean, vsum = stats[(s, int(k))]
                    live = n > 0
                    if live.sum() < 2:
                        continue
                    lab, at = _labels(x, centres), np.arange(x.shape[1])
                    d = _distances(x, mean)
                    d += vsum[:, None]
                    n_own, own = n[lab], d[lab, at]
                    with np.errstate(divide="ignore", invalid="ignore"):
                        a = np.where(n_own > 1, own * n_own / np.maximum(n_own - 1, 1), np.nan)
                    d[~live] = np.inf
                    d[lab, at] = np.inf
                    b = d.min(axis=0)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        sil = np.where(n_own == 1, 0.0, np.where((a == 0) & (b == 0), 0.0, (b - a) / np.maximum(a, b)))
                    out["set_id"].append(s); out["k"].append(int(k))
                    out["total"].append(float(sil.sum())); out["scored"].append(len(sil))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("set_id", pa.int64()), ("k", pa.int32()), ("total", pa.float64()), ("scored", pa.int64())]))

    return run


def score_models(points: DataFrame, centres: Centres, dims: int) -> DataFrame:
    """Silhouette (squared Euclidean) and non-empty cluster count of every fitted model.

    Two passes over the points, both as per-task NumPy over Arrow batches: the first sums
    each cluster's moments around its centre (giving means and variances), the second
    uses the closed form of the mean squared distance to a cluster to score every point
    and sums the scores per model.  Only per-cluster and per-model rows are shuffled.
    """
    spark = points.sparkSession
    models: dict[int, list[tuple[int, np.ndarray]]] = {}
    for (s, k), cs in centres.items():
        models.setdefault(s, []).append((k, np.asarray(cs, dtype=float)))
    schema = "set_id long, k int, cluster int, n long, s1 array<double>, s2 array<double>"
    parts = points.select("set_id", "point").mapInArrow(_moment_sums(models, dims), schema)
    agg = parts.groupBy("set_id", "k", "cluster").agg(
        F.sum("n").alias("n"),
        F.array(*[F.sum(F.get(F.col("s1"), j)) for j in range(dims)]).alias("s1"),
        F.array(*[F.sum(F.get(F.col("s2"), j)) for j in range(dims)]).alias("s2"),
    ).collect()
    stats: dict[Key, tuple] = {}
    for key, cs in centres.items():
        stats[key] = (np.zeros(len(cs)), np.asarray(cs, dtype=float).copy(), np.zeros(len(cs)))
    for r in agg:
        n_arr, mean, vsum = stats[(r.set_id, r.k)]
        n = float(r.n)
        s1, s2 = np.asarray(r.s1), np.asarray(r.s2)
        n_arr[r.cluster] = n
        mean[r.cluster] = mean[r.cluster] + s1 / n
        vsum[r.cluster] = float(np.sum(s2 / n - (s1 / n) ** 2))
    sums = points.select("set_id", "point").mapInArrow(
        _silhouette_sums(models, stats, dims), "set_id long, k int, total double, scored long"
    ).groupBy("set_id", "k").agg(F.sum("total").alias("total"), F.sum("scored").alias("scored")).collect()
    scored = {(r.set_id, r.k): r.total / r.scored for r in sums if r.scored}
    rows = [
        (s, k, scored.get((s, k)), int((stats[(s, k)][0] > 0).sum())) for (s, k) in sorted(centres)
    ]
    return spark.createDataFrame(rows, "set_id long, k int, silhouette double, clusters int")

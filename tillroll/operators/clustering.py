"""k-means over customer features, for many k and many starts at once.

The sweep fits every (k, start) model together.  A pass over the points is one
Lloyd iteration of every model still moving: every task assigns its points to
the nearest centre and sums the points per (model, cluster) in NumPy, then a
Spark aggregate adds up those partial sums.  Only the partial sums (at most one
row per model and cluster per task) are shuffled, and only the centres (k rows
per model) reach the driver.

Between two passes each model goes on by itself, in a task of its own.  While no
centre moves farther than a given distance, only points near a border between
clusters can change sides; the task has these one by one and all others as one
sum per cluster, so its iterations are those of all points.  Models of many
points first settle on sums over small cubes, which brings them close to where
they end.

Seeding is k-means++ (D^2 sampling), also one pass per centre for all starts
at once: each point draws an exponential key with rate D^2 from a hash of its
id, the start and the step, and the point with the smallest key is the next
centre, which picks points with probability proportional to D^2.  Fits are
deterministic for a given seed and points.

Iteration stops when no centre moves (so every point is nearest to its own
cluster's mean: a local optimum) or after ``max_iter`` passes.  A cluster left
empty is moved to the point farthest from its centre.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import FEATURE_COLUMNS

_HASH_SCALE = float(1 << 53)
# Points of one task in each pass.  Few points need one task only, and then no shuffle.
POINTS_PER_TASK = 100_000
# About as many points, or sums over cubes, has one model's own task.
POINTS_PER_MODEL = 100_000


@dataclass
class Fit:
    """One fitted model: k, its start, centres (k x d) and its cost."""

    k: int
    start: int
    centres: np.ndarray
    wcss: float
    sizes: list[int]
    iterations: int
    converged: bool


@dataclass
class Sweep:
    """The best fit for each k, and every fit tried."""

    best: dict[int, Fit]
    fits: list[Fit] = field(default_factory=list)
    n_points: int = 0

    def curve(self) -> list[tuple[int, float]]:
        return [(k, self.best[k].wcss) for k in sorted(self.best)]


def _uniform(id_col: str, *salt: int) -> Column:
    """A uniform number in [0, 1) from a hash of the point id and the salt."""
    h = F.xxhash64(F.col(id_col).cast("string"), *[F.lit(int(s)) for s in salt])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_HASH_SCALE)


def plus_plus_seeds(points: DataFrame, features: Sequence[str], id_col: str, n_centres: int,
                    n_starts: int, seed: int) -> list[list[list[float]]]:
    """k-means++ centre sequences, one per start, each up to ``n_centres`` long.

    The first k centres of a sequence seed that start's k-cluster model.
    """
    names, seqs = list(features), [[] for _ in range(n_starts)]
    schema = "start int, key double, point array<double>"
    for step in range(n_centres):
        def part(batches):
            best: dict[int, tuple[float, list[float]]] = {}
            for pdf in batches:
                x = pdf[names].to_numpy(dtype=float)
                for s, seq in enumerate(seqs):
                    key = pdf[f"u{s}"].to_numpy()
                    if seq:
                        d2 = _sq_distances(x, np.array(seq)).min(axis=1)
                        key = np.divide(-np.log1p(-key), d2, out=np.full(len(x), np.inf), where=d2 > 0)
                    first = int(key.argmin()) if len(x) else 0
                    if len(x) and key[first] < best.get(s, (math.inf,))[0]:
                        best[s] = (float(key[first]), x[first].tolist())
            yield pd.DataFrame([(s, *found) for s, found in best.items()], columns=["start", "key", "point"])

        drawn = points.select(*names, *[_uniform(id_col, seed, s, step).alias(f"u{s}") for s in range(n_starts)])
        for r in drawn.mapInPandas(part, schema).groupBy("start").agg(F.min_by("point", "key").alias("point")).collect():
            seqs[r["start"]].append(list(r["point"]))
    return seqs


def _sq_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return sum((x[:, i, None] - centres[None, :, i]) ** 2 for i in range(x.shape[1]))


def _sums(labels: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Sum of the rows of ``x`` with each label below ``k``."""
    return np.column_stack([np.bincount(labels, weights=x[:, i], minlength=k) for i in range(x.shape[1])])


def _pass_schema(dim: int) -> T.StructType:
    return T.StructType([
        T.StructField("model", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("far_d2", T.DoubleType()),
        *[T.StructField(f"s{i}", T.DoubleType()) for i in range(dim)],
        *[T.StructField(f"p{i}", T.DoubleType()) for i in range(dim)],
    ])


def lloyd_pass(points: DataFrame, features: Sequence[str], models: dict[int, np.ndarray]) -> dict:
    """One Lloyd step for many models: per (model, cluster) count, sums and SSE.

    Also returns, per model, the point farthest from its assigned centre.
    Each task sends at most one row per model and cluster, and Spark adds these
    up, so the driver gets one row per model and cluster however many tasks run.
    """
    dim = len(features)
    schema = _pass_schema(dim)
    names = list(features)
    local = {m: np.asarray(c, dtype=float) for m, c in models.items()}

    def step(batches):
        # Added up over all batches of the task, and sent once.
        counts = {m: np.zeros(len(c), dtype=np.int64) for m, c in local.items()}
        costs = {m: np.zeros(len(c)) for m, c in local.items()}
        totals = {m: np.zeros((len(c), dim)) for m, c in local.items()}
        farthest: dict[int, tuple[float, list[float]]] = {}
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            for m, centres in local.items():
                k = len(centres)
                d2 = _sq_distances(x, centres)
                a = d2.argmin(axis=1)
                best = d2[np.arange(len(x)), a]
                counts[m] += np.bincount(a, minlength=k)
                costs[m] += np.bincount(a, weights=best, minlength=k)
                totals[m] += _sums(a, x, k)
                far = int(best.argmax())
                if m not in farthest or best[far] > farthest[m][0]:
                    farthest[m] = (float(best[far]), x[far].tolist())
        out = []
        for m, (distance, point) in farthest.items():
            for c in np.nonzero(counts[m])[0]:
                out.append([m, int(c), int(counts[m][c]), float(costs[m][c]), None, *totals[m][c].tolist(),
                            *[None] * dim])
            out.append([m, -1, 0, 0.0, distance, *[None] * dim, *point])
        if out:
            yield pd.DataFrame(out, columns=schema.fieldNames())

    rows = (points.select(*names).mapInPandas(step, schema).groupBy("model", "cluster")
            .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)],
                 F.max_by(F.array(*[F.col(f"p{i}") for i in range(dim)]), F.col("far_d2")).alias("far"))
            .collect())
    result: dict[int, dict] = {m: {"clusters": {}, "far": None} for m in models}
    for r in rows:
        slot = result[r["model"]]
        if r["cluster"] < 0:
            slot["far"] = r["far"]
        else:
            slot["clusters"][r["cluster"]] = (r["n"], r["sse"], [r[f"s{i}"] for i in range(dim)])
    return result


def _moved(old: np.ndarray, new: np.ndarray) -> bool:
    scale = max(1.0, float(np.abs(old).max(initial=0.0)))
    return bool(np.abs(new - old).max(initial=0.0) > 1e-9 * scale)


def cube_sums(points: DataFrame, features: Sequence[str], models: Sequence[int]) -> DataFrame:
    """All points as sums over cubes of equal side, at most ``POINTS_PER_MODEL``, for each model.

    Columns: model, cluster (-1: free to change), n and one sum per feature.
    """
    ends = points.agg(*[F.min(f) for f in features], *[F.max(f) for f in features]).first()
    spans = [high - low for low, high in zip(ends[:len(features)], ends[len(features):])]
    side = max(spans) / POINTS_PER_MODEL or 1.0
    while math.prod(span // side + 2 for span in spans) > POINTS_PER_MODEL:
        side *= 1.1
    cubes = points.groupBy(*[F.floor(F.col(f) / side) for f in features]).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(features)])
    return cubes.select(F.explode(F.array(*[F.lit(m) for m in models])).alias("model"), F.lit(-1).alias("cluster"),
                        "n", *[f"s{i}" for i in range(len(features))])


def border_points(points: DataFrame, features: Sequence[str], models: dict[int, np.ndarray],
                  reach: dict[int, float]) -> DataFrame:
    """For each model the points that can change clusters while no centre moves farther than its ``reach``.

    A point stays while its nearest centre is nearer than any other by more than
    twice that distance.  These points are added up per cluster and task.  Columns
    as in ``cube_sums``; added up points have their cluster.
    """
    dim, names = len(features), list(features)
    columns = ["model", "cluster", "n", *[f"s{i}" for i in range(dim)]]

    def part(batches):
        counts = {m: np.zeros(len(c)) for m, c in models.items()}
        totals = {m: np.zeros((len(c), dim)) for m, c in models.items()}
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            free = []
            for m, centres in models.items():
                d2, each = _sq_distances(x, centres), np.arange(len(x))
                a = d2.argmin(axis=1)
                nearest = np.sqrt(d2[each, a])
                d2[each, a] = np.inf
                stays = np.sqrt(d2.min(axis=1)) - nearest > 2 * reach[m]
                counts[m] += np.bincount(a[stays], minlength=len(centres))
                totals[m] += _sums(a[stays], x[stays], len(centres))
                free.append(np.column_stack([np.full((~stays).sum(), m), x[~stays]]))
            rows = np.concatenate(free)
            yield pd.DataFrame({"model": rows[:, 0].astype(int), "cluster": -1, "n": 1,
                                **{f"s{i}": rows[:, i + 1] for i in range(dim)}})
        yield pd.DataFrame([[m, c, int(n), *totals[m][c]] for m in models for c, n in enumerate(counts[m]) if n],
                           columns=columns)

    schema = "model int, cluster int, n bigint, " + ", ".join(f"s{i} double" for i in range(dim))
    return points.select(*names).mapInPandas(part, schema)


def settle(parts: DataFrame, models: dict[int, np.ndarray], reach: dict[int, float],
           max_steps: dict[int, int]) -> dict[int, tuple[np.ndarray, int, float]]:
    """Lloyd iterations of each model over its own ``parts``, one task a model.

    They end when no centre moves, before one is farther than ``reach`` from its
    start, and at an empty cluster.  Returns per model: centres, iterations, and the
    reach that leaves about ``POINTS_PER_MODEL`` of the points in ``parts`` free.
    """
    dim = len(parts.columns) - 3

    def run(key, pdf):
        m = int(key[0])
        start = centres = models[m]
        k = len(start)
        label, n, sums = pdf["cluster"].to_numpy(), pdf["n"].to_numpy(float), pdf.iloc[:, 3:].to_numpy(float)
        free = label < 0
        set_n, set_sums = np.bincount(label[~free], weights=n[~free], minlength=k), _sums(label[~free], sums[~free], k)
        n, sums = n[free], sums[free]
        x, steps = sums / n[:, None], 0
        while steps < max_steps[m]:
            a = _sq_distances(x, centres).argmin(axis=1)
            size = set_n + np.bincount(a, weights=n, minlength=k)
            if not size.all():
                break
            new = (set_sums + _sums(a, sums, k)) / size[:, None]
            if not _moved(centres, new) or np.sqrt(((new - start) ** 2).sum(axis=1)).max() > reach[m]:
                break
            centres, steps = new, steps + 1
        nearest = np.sqrt(np.sort(_sq_distances(x, centres), axis=1)[:, :2])
        lead = nearest[:, 1] - nearest[:, 0]
        order = lead.argsort()
        within = lead[order][np.cumsum(n[order]) <= POINTS_PER_MODEL]
        return pd.DataFrame([[m, c, steps, within.max(initial=0.0) / 2, *centres[c]] for c in range(k)])

    schema = "model int, cluster int, steps int, reach double, " + ", ".join(f"c{i} double" for i in range(dim))
    found: dict[int, list] = {m: [None] * len(c) for m, c in models.items()}
    for r in parts.repartition(len(models), "model").groupBy("model").applyInPandas(run, schema).collect():
        found[r["model"]][r["cluster"]] = r
    return {m: (np.array([r[4:] for r in rows]), rows[0]["steps"], rows[0]["reach"]) for m, rows in found.items()}


def fit_many(points: DataFrame, features: Sequence[str], seeds: dict[int, np.ndarray],
             max_iter: int = 10_000) -> dict[int, tuple[np.ndarray, float, list[int], int, bool]]:
    """Run Lloyd's algorithm for every seeded model until none moves.

    Returns per model: centres, cost, cluster sizes, passes, converged.  A
    model that still moves after ``max_iter`` passes fails the fit, since its
    cost would not belong to its centres.
    """
    centres = {m: np.asarray(c, dtype=float).copy() for m, c in seeds.items()}
    active = set(centres)
    done: dict[int, tuple[np.ndarray, float, list[int], int, bool]] = {}
    passes = {m: 0 for m in centres}
    reach = {m: math.inf for m in centres}
    several = {m: c for m, c in centres.items() if len(c) > 1}
    if several and points.count() > POINTS_PER_MODEL:
        near = settle(cube_sums(points, features, list(several)), several, reach, dict.fromkeys(several, max_iter))
        for m, (found, _, free) in near.items():
            centres[m], reach[m] = found, free
    while active:
        stats = lloyd_pass(points, features, {m: centres[m] for m in active})
        for m in list(active):
            passes[m] += 1
            old = centres[m]
            k = len(old)
            clusters = stats[m]["clusters"]
            new = old.copy()
            for c, (n, _, sums) in clusters.items():
                new[c] = np.asarray(sums) / n
            empty = [c for c in range(k) if c not in clusters]
            if empty and stats[m]["far"] is not None:
                new[empty[0]] = np.asarray(stats[m]["far"])
            stable = not empty and not _moved(old, new)
            if not stable and passes[m] >= max_iter:
                raise RuntimeError(f"k-means with {k} clusters still moves after {max_iter} passes")
            if stable:
                cost = sum(v[1] for v in clusters.values())
                sizes = [clusters.get(c, (0, 0.0, None))[0] for c in range(k)]
                done[m] = (old, cost, sizes, passes[m], stable)
                active.discard(m)
            else:
                centres[m] = new
        moving = {m: centres[m] for m in active if len(centres[m]) > 1}
        if moving:
            left = {m: max_iter - passes[m] - 1 for m in moving}
            for m, (found, steps, _) in settle(border_points(points, features, moving, reach), moving, reach, left).items():
                centres[m] = found
                passes[m] += steps
    return done


def kmeans_sweep(points: DataFrame, ks: Sequence[int] = range(1, 11), n_init: int = 10, seed: int = 0,
                 max_iter: int = 10_000, features: Sequence[str] = FEATURE_COLUMNS,
                 id_col: str = "customer_id") -> Sweep:
    """Fit k-means for every k in ``ks`` from ``n_init`` k-means++ starts; keep the
    lowest-cost start per k.

    k is capped at the number of distinct points; with no points at all the
    sweep fails.
    """
    pts = (points.select(id_col, *[F.col(f).cast("double").alias(f) for f in features])
           .repartition(-(-points.count() // POINTS_PER_TASK) or 1).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        n_points, n_distinct = pts.agg(
            F.count(F.lit(1)), F.count_distinct(*[F.col(f) for f in features])).first()
        if not n_points:
            raise ValueError("k-means needs at least one point")
        ks = sorted({min(int(k), n_distinct) for k in ks if k >= 1})
        k_max = max(ks)
        seqs = plus_plus_seeds(pts, features, id_col, k_max, n_init, seed)
        seeds, meta = {}, {}
        for k in ks:
            for s in range(n_init):
                if len(seqs[s]) >= k:
                    mid = len(seeds)
                    seeds[mid] = np.asarray(seqs[s][:k])
                    meta[mid] = (k, s)
        done = fit_many(pts, features, seeds, max_iter)
    finally:
        pts.unpersist()
    fits = []
    for mid, (centres, cost, sizes, iters, ok) in done.items():
        k, s = meta[mid]
        fits.append(Fit(k, s, centres, cost, sizes, iters, ok))
    best: dict[int, Fit] = {}
    for f in sorted(fits, key=lambda f: (f.k, f.wcss, f.start)):
        best.setdefault(f.k, f)
    return Sweep(best=best, fits=fits, n_points=int(n_points))


def elbow(curve: Sequence[tuple[int, float]]) -> list[tuple[int, float, float, bool]]:
    """Distance of each point of the cost curve from the chord through its ends.

    Returns (k, wcss, distance, is_elbow); the elbow is the largest distance,
    the smallest k on a tie.  A one-point curve is its own elbow.
    """
    if not curve:
        raise ValueError("the cost curve is empty")
    curve = sorted(curve)
    k_last = curve[-1][0]
    w1, wk = curve[0][1], curve[-1][1]
    if len(curve) == 1:
        return [(curve[0][0], w1, 0.0, True)]
    norm = math.sqrt((k_last - 1) ** 2 + (wk - w1) ** 2)
    dist = [(k, w, abs((k_last - 1) * (w1 - w) + (k - 1) * (wk - w1)) / norm) for k, w in curve]
    top = max(d for _, _, d in dist)
    chosen = min(k for k, _, d in dist if d == top)
    return [(k, w, d, k == chosen) for k, w, d in dist]


def centres_as_list(fit: Fit) -> list[tuple[int, list[float]]]:
    return [(i, [float(v) for v in c]) for i, c in enumerate(fit.centres)]

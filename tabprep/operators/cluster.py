"""K-means clustering on Spark.

Lloyd iterations run over the whole data on the executors.  Each iteration
is one pass: a vectorised ``mapInPandas`` step assigns every row of a
partition to its nearest centre and emits per-cluster partial sums, which a
tiny shuffle combines into new centres.  Many fits (several ``k`` and several
random restarts) share the same pass, so an elbow sweep costs about as many
passes as one fit.  The same pass also counts rows whose assignment changed
since the previous centres, so convergence is exact: a converged fit has
every row in its nearest centre's cluster and every centre at its rows' mean.

Starting centres are seeded from all rows.  A few passes draw candidates, each
row with a chance in proportion to its squared distance from the candidates so
far, so remote groups are found however small they are.  Every row then counts
for its nearest candidate.  Many k-means++ restarts run on these weighted
candidates, whose number does not depend on the data, and the best few for each
``k`` are iterated on all rows until no assignment changes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates that each seeding pass adds, and the number of these passes.
CANDIDATES, SEEDING_PASSES = 250, 4
#: Rows compared with all centres at once.
BLOCK = 2_048


@dataclass
class KMeansModel:
    """Centres numbered 0..k-1 in ascending order, first feature first."""

    features: list[str]
    centres: list[list[float]]
    inertia: float
    iterations: int

    @property
    def k(self) -> int:
        return len(self.centres)

    def assign(self) -> Column:
        """Nearest centre by Euclidean distance, ties to the lower number."""
        dists = []
        for j, c in enumerate(self.centres):
            d2 = None
            for f, x in zip(self.features, c):
                term = (F.col(f).cast("double") - F.lit(float(x))) ** 2
                d2 = term if d2 is None else d2 + term
            dists.append(F.struct(d2.alias("d"), F.lit(j).alias("j")))
        return F.array_min(F.array(*dists)).getField("j")

    def transform(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        return df.withColumn(out, self.assign())

    def centres_frame(self, spark, prefix: str = "cluster_") -> DataFrame:
        rows = [(f"{prefix}{j}", *map(float, c)) for j, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, ["cluster", *self.features])


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties to the lower number, and its squared distance."""
    which, dist = np.empty(len(x), dtype="int64"), np.empty(len(x))
    for at in range(0, len(x), BLOCK):
        part = x[at : at + BLOCK]
        d2 = sum((part[:, i, None] - centres[:, i]) ** 2 for i in range(centres.shape[1]))
        which[at : at + BLOCK] = d2.argmin(1)
        dist[at : at + BLOCK] = d2.min(1)
    return which, dist


def _kmeans_pp(points: np.ndarray, k: int, rng: np.random.Generator, weight: np.ndarray | None = None) -> np.ndarray:
    weight = np.ones(len(points)) if weight is None else weight
    chosen = [rng.choice(len(points), p=weight / weight.sum())]
    d2 = ((points - points[chosen[0]]) ** 2).sum(1)
    while len(chosen) < k:
        chance = d2 * weight if (d2 * weight).sum() > 0 else weight
        chosen.append(rng.choice(len(points), p=chance / chance.sum()))
        d2 = np.minimum(d2, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen].astype("float64")


def _local_lloyd(
    points: np.ndarray, centres: np.ndarray, weight: np.ndarray | None = None, passes: int = 300
) -> tuple[np.ndarray, float]:
    """Lloyd iterations on the weighted candidates; the result only starts a fit on all rows."""
    weight = np.ones(len(points)) if weight is None else weight
    c, previous = centres.copy(), None
    for _ in range(passes):
        nearest, _ = _nearest(points, c)
        if previous is not None and np.array_equal(nearest, previous):
            break
        previous = nearest
        total = np.bincount(nearest, weights=weight, minlength=len(c))
        sums = np.stack([np.bincount(nearest, weights=weight * x, minlength=len(c)) for x in points.T], 1)
        c[total > 0] = sums[total > 0] / total[total > 0, None]
    return c, float((weight * _nearest(points, c)[1]).sum())


def _draw_candidates(rows: DataFrame, features: list[str], key: str, seed: int) -> np.ndarray:
    """Distinct points drawn from all rows, remote ones with a greater chance.

    A row's exponential waiting time, from a hash of its key, is divided by its
    squared distance; the rows that come first are a weighted draw without
    replacement.  Spark keeps only ``CANDIDATES`` rows for each task.
    """
    found = np.empty((0, len(features)))
    for number in range(SEEDING_PASSES):
        known = found
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(number), F.col(key)), 11) + 1) / F.lit(2.0**53)
        timed = rows.select(*features, (-F.ln(uniform)).alias("_wait"))

        def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                if len(known):
                    dist = _nearest(pdf[features].to_numpy(dtype="float64"), known)[1]
                    pdf = pdf[dist > 0].assign(_wait=pdf["_wait"][dist > 0] / dist[dist > 0])
                yield pdf

        drawn = timed.mapInPandas(divide, timed.schema).orderBy("_wait", *features).limit(CANDIDATES).collect()
        if not drawn:
            break
        found = np.unique(np.vstack([found, [[r[f] for f in features] for r in drawn]]), axis=0)
    return found


def _step_schema(d: int) -> str:
    sums = ", ".join(f"s{i} double" for i in range(d))
    return f"set_id int, cluster int, cnt long, {sums}, sse double, changed long"


def _lloyd_pass(
    feats: DataFrame,
    features: list[str],
    current: dict[int, np.ndarray],
    previous: dict[int, np.ndarray | None],
) -> dict[int, dict[str, np.ndarray]]:
    """One pass over the data for every active fit: counts, sums, squared
    distances and changed assignments per (fit, cluster)."""
    d = len(features)
    sets = [(sid, current[sid], previous.get(sid)) for sid in current]

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {
            sid: [np.zeros(len(c)), np.zeros((len(c), d)), np.zeros(len(c)), np.zeros(len(c))]
            for sid, c, _ in sets
        }
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            if len(x) == 0:
                continue
            for sid, c, p in sets:
                a, d2 = _nearest(x, c)
                k = len(c)
                slot = acc[sid]
                slot[0] += np.bincount(a, minlength=k)
                for i in range(d):
                    slot[1][:, i] += np.bincount(a, weights=x[:, i], minlength=k)
                slot[2] += np.bincount(a, weights=d2, minlength=k)
                if p is not None:
                    b, _ = _nearest(x, p)
                    slot[3] += np.bincount(a, weights=(a != b).astype("float64"), minlength=k)
                else:
                    slot[3] += np.bincount(a, minlength=k)
        rows = []
        for sid, (cnt, sums, sse, changed) in acc.items():
            for j in range(len(cnt)):
                rows.append((sid, j, int(cnt[j]), *sums[j].tolist(), float(sse[j]), int(changed[j])))
        cols = ["set_id", "cluster", "cnt", *[f"s{i}" for i in range(d)], "sse", "changed"]
        yield pd.DataFrame(rows, columns=cols)

    partial = feats.mapInPandas(step, _step_schema(d))
    total = partial.groupBy("set_id", "cluster").agg(
        F.sum("cnt").alias("cnt"),
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)],
        F.sum("sse").alias("sse"),
        F.sum("changed").alias("changed"),
    )
    out: dict[int, dict[str, np.ndarray]] = {}
    for r in total.collect():
        sid = r["set_id"]
        k = len(current[sid])
        slot = out.setdefault(
            sid, {"cnt": np.zeros(k), "sums": np.zeros((k, d)), "sse": np.zeros(k), "changed": np.zeros(k)}
        )
        j = r["cluster"]
        slot["cnt"][j] = r["cnt"]
        slot["sums"][j] = [r[f"s{i}"] for i in range(d)]
        slot["sse"][j] = r["sse"]
        slot["changed"][j] = r["changed"]
    return out


@dataclass
class _Fit:
    k: int
    centres: np.ndarray
    previous: np.ndarray | None = None
    done: bool = False
    inertia: float = float("inf")
    iterations: int = 0
    empty: bool = False


def lloyd(
    feats: DataFrame, features: list[str], starts: dict[int, np.ndarray], max_iter: int | None = None
) -> dict[int, _Fit]:
    """Run Lloyd iterations from each start until no assignment changes.

    An empty cluster keeps its centre.  ``iterations`` of a fit counts assignment
    passes including the final, unchanged one.  Without ``max_iter`` every fit
    converges: each change lowers the sum of squares, so one that no longer
    falls means that only rounding still moves rows between equal distances.
    """
    fits = {sid: _Fit(len(c), np.array(c, dtype="float64")) for sid, c in starts.items()}
    while active := {sid: f for sid, f in fits.items() if not f.done}:
        res = _lloyd_pass(
            feats,
            features,
            {sid: f.centres for sid, f in active.items()},
            {sid: f.previous for sid, f in active.items()},
        )
        for sid, f in active.items():
            r = res.get(sid)
            f.iterations += 1
            if r is None:  # no rows at all
                f.done, f.inertia, f.empty = True, 0.0, True
                continue
            before, f.inertia = f.inertia, float(r["sse"].sum())
            f.empty = bool((r["cnt"] == 0).any())
            stalled = max_iter is None and f.inertia >= before
            if f.previous is not None and (r["changed"].sum() == 0 or stalled):
                f.done = True
                continue
            new = f.centres.copy()
            nonempty = r["cnt"] > 0
            new[nonempty] = r["sums"][nonempty] / r["cnt"][nonempty, None]
            f.previous, f.centres = f.centres, new
            f.done = f.iterations == max_iter
    return fits


def _ordered(centres: np.ndarray) -> list[list[float]]:
    return [list(map(float, c)) for c in sorted(centres.tolist())]


def fit_kmeans_many(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    key: str,
    seed: int = 123,
    restarts: int = 50,
    refine: int = 5,
) -> dict[int, KMeansModel]:
    """Best of ``restarts`` k-means++ seeded fits for every ``k`` in ``ks``.

    Restarts are ranked on weighted candidates that stand for all rows; the
    ``refine`` best per ``k`` are iterated on the full data, all fits sharing
    each pass.  The result per ``k`` is the lowest full-data within-cluster sum
    of squares among fits without an empty cluster.  Rows with a NULL feature
    must be removed by the caller.
    """
    features = list(features)
    feats = df.select(F.col(key).alias("_key"), *[F.col(f).cast("double").alias(f) for f in features])
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    points = _draw_candidates(feats, features, "_key", seed)
    weight = np.ones(0)
    if len(points):
        near = _lloyd_pass(feats, features, {0: points}, {})[0]
        used = near["cnt"] > 0
        points, weight = near["sums"][used] / near["cnt"][used, None], near["cnt"][used]
    starts: dict[int, np.ndarray] = {}
    owner: dict[int, int] = {}
    for k in ks:
        local = []
        for r in range(restarts if len(points) else 0):
            rng = np.random.default_rng([seed, k, r])
            local.append(_local_lloyd(points, _kmeans_pp(points, min(k, len(points)), rng, weight), weight))
        local.sort(key=lambda cand: cand[1])
        kept: list[np.ndarray] = [] if local else [np.zeros((k, len(features)))]
        for centres, _ in local:
            if len(kept) < refine and not any(np.allclose(np.sort(centres, 0), np.sort(other, 0)) for other in kept):
                kept.append(centres)
        for centres in kept:
            owner[len(starts)] = k
            starts[len(starts)] = centres
    fits = lloyd(feats, features, starts)
    feats.unpersist()
    models: dict[int, KMeansModel] = {}
    for k in ks:
        cands = [fits[s] for s in fits if owner[s] == k]
        valid = [f for f in cands if not f.empty] or cands
        best = min(valid, key=lambda f: f.inertia)
        models[k] = KMeansModel(features, _ordered(best.centres), best.inertia, best.iterations)
    return models


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, key: str, **kwargs) -> KMeansModel:
    return fit_kmeans_many(df, features, [k], key, **kwargs)[k]


def fit_kmeans_from(
    df: DataFrame, features: Sequence[str], start: Sequence[Sequence[float]], max_iter: int | None = None
) -> KMeansModel:
    """Deterministic Lloyd iterations from given start centres.

    Clusters keep the numbering of ``start``; ties go to the lower number; an
    empty cluster keeps its centre.  Stops when no assignment changes or, if
    ``max_iter`` is given, after so many rounds.
    """
    features = list(features)
    feats = df.select(*[F.col(f).cast("double").alias(f) for f in features]).persist(StorageLevel.MEMORY_AND_DISK)
    fit = lloyd(feats, features, {0: np.array(start, dtype="float64")}, max_iter)[0]
    feats.unpersist()
    return KMeansModel(features, [list(map(float, c)) for c in fit.centres], fit.inertia, fit.iterations)


def inertia(df: DataFrame, model: KMeansModel) -> float:
    """Sum over rows of the squared distance to the assigned centre."""
    d2 = None
    assigned = model.assign()
    cen = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.centres])
    chosen = F.element_at(cen, assigned + 1)
    for i, f in enumerate(model.features):
        term = (F.col(f).cast("double") - F.element_at(chosen, i + 1)) ** 2
        d2 = term if d2 is None else d2 + term
    return df.agg(F.sum(d2)).first()[0] or 0.0

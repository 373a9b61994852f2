"""Vector links against brute force over all pairs."""

import numpy as np
import pytest
from brute_force import components

from tabprep.llm import near_vectors

KIND = "vec_id long, embedding array<double>, label int, node int"


def brute_force(rows, threshold=0.93):
    usable = lambda v: v and None not in v and np.isfinite(v).all() and any(v)
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and a[2] == b[2] is not None and usable(a[1]) and usable(b[1]) and len(a[1]) == len(b[1]) and cos(a[1], b[1]) >= threshold]
    group = components(range(len(rows)), links)
    smallest = {g: min((rows[i][0] for i in group if group[i] == g and rows[i][0] is not None), default=None) for g in group.values()}
    n = np.bincount(np.array(links, int).ravel(), minlength=len(rows))
    return sorted(((rows[i][0], int(n[i]), smallest[group[i]]) for i in range(len(rows))), key=str)


def result(df):
    return sorted(((r.vec_id, r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()), key=str)


def vectors(seed=1, groups=60, size=24):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(size)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), (centre + 0.15 * rng.standard_normal(size)).tolist(), int(g % 3), 0))
    return rows


def test_links_and_groups(spark):
    rows = vectors()
    got, want = result(spark.createDataFrame(rows, KIND)), brute_force(rows)
    assert sum(n for _, n, _ in got) >= 0.99 * sum(n for _, n, _ in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want))


@pytest.mark.parametrize("threshold", [0.8, 0.93, 0.98])
def test_chance_meetings_stay_level_and_near_vectors_meet(threshold):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    for rows in (2000, 20000):
        tables, projections = near_vectors.table_shape(rows, threshold)
        vectors = unit(rng.standard_normal((rows, 64)))
        keys = near_vectors.table_keys(vectors, tables, projections)
        pairs = sum(int((n * (n - 1)).sum()) for n in (np.unique(k, return_counts=True)[1] for k in keys.T))
        assert pairs / rows / tables < 2 * near_vectors.CHANCE
        across = rng.standard_normal(vectors.shape)
        across = unit(across - (across * vectors).sum(1, keepdims=True) * vectors)
        other = near_vectors.table_keys(threshold * vectors + np.sqrt(1 - threshold**2) * across, tables, projections)
        assert (keys == other).any(1).mean() > 0.98


def test_threshold_must_be_a_cosine_above_zero(spark):
    with pytest.raises(ValueError):
        near_vectors.near_vectors(spark.createDataFrame([], KIND), threshold=0.0)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (np.ones(8) + 0.02 * rng.standard_normal(8)).tolist(), 1, 0) for i in range(100)]
    df = spark.createDataFrame(rows, KIND)
    monkeypatch.setattr(near_vectors, "BLOCK", 9)
    monkeypatch.setattr(near_vectors, "GROUP", 50)
    assert result(df) == brute_force(rows)


def test_odd_rows(spark):
    v, nan, inf = [1.0, 2.0, 3.0], float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, nan, 3.0], [1.0, inf, 3.0]]
    rows = [(9, v, 1, 0), (4, v, 1, 0), (4, v, 1, 0), (None, v, 1, 0), (3, v, 2, 0), (2, v, None, 0), (1, v, None, 0), (5, [1e200, 2e200, 3e200], 1, 0), (6, [1.0, 2.0], 1, 0)]
    rows += [(20 + i, x, 1, 0) for i, x in enumerate(odd + odd)]
    df = spark.createDataFrame(rows, KIND)
    got = result(df)
    assert (5, 4, 4) in got and (None, 4, 4) in got and got.count((4, 4, 4)) == 2
    assert all((20 + i, 0, 20 + i) in got for i in range(12)) and {(1, 0, 1), (2, 0, 2), (3, 0, 3), (6, 0, 6)} <= {*got}
    assert result(df.limit(0)) == []

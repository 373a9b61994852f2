"""Nearest neighbours on the globe against all distances."""

import math

import numpy as np
import pytest

from tabprep.operators import nearest as nn

KIND = "id long, latitude double, longitude double"


def brute_force(subjects, candidates, k):
    known = lambda r: None not in r and all(map(math.isfinite, r))
    found = {}
    for i, lat, lon in filter(known, subjects):
        a, b = math.radians(lat), math.radians(lon)
        ranked = []
        for j, other_lat, other_lon in filter(known, candidates):
            c, d = math.radians(other_lat), math.radians(other_lon)
            h = math.sin((c - a) / 2) ** 2 + math.cos(c) * math.cos(a) * math.sin((d - b) / 2) ** 2
            if i != j:
                ranked.append((2 * nn.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h))), j))
        found[i] = sorted(ranked)[:k]
    return found


def check(spark, subjects, candidates, k=3):
    rows = nn.nearest(spark.createDataFrame(subjects, KIND), spark.createDataFrame(candidates, KIND), "id", k).collect()
    want = brute_force(subjects, candidates, k)
    got = {i: [] for i in want}
    for r in sorted(rows, key=lambda r: (r.id, r.rank)):
        assert r.rank == len(got[r.id]) + 1
        got[r.id].append((r.distance_km, r.candidate.id))
    for i in want:
        assert [j for _, j in got[i]] == [j for _, j in want[i]]
        assert np.allclose([d for d, _ in got[i]], [d for d, _ in want[i]], atol=1e-7)


@pytest.mark.parametrize("few", [5, 250])
def test_dense_places_remote_homes_poles_and_the_date_line(spark, monkeypatch, few):
    monkeypatch.setattr(nn, "FEW", few)
    rng = np.random.default_rng(4)
    city = np.array([34.0, -118.0]) + 0.001 * rng.standard_normal((150, 2))
    line = np.c_[rng.uniform(-1, 1, 30), np.where(rng.random(30) < 0.5, 179.9, -179.9)]
    poles = np.c_[np.where(rng.random(20) < 0.5, 89.99, -89.99), rng.uniform(-180, 180, 20)]
    places = np.r_[city, line, poles, np.c_[rng.uniform(-80, 80, 20), rng.uniform(-180, 180, 20)]]
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(places)]
    check(spark, rows, rows[::2])


def test_odd_rows(spark):
    nan = float("nan")
    same = [(i, 10.0, 20.0) for i in range(12)]
    odd = [(50, None, 1.0), (51, 1.0, nan), (52, 1.0, float("inf")), (None, 10.0, 20.0)]
    check(spark, same + odd + [(60, 10.0, 20.1)], same[4:] + odd)
    check(spark, same, [(1, 0.0, 0.0)])
    check(spark, same, [])
    check(spark, [], same)


def test_cells_are_few_beside_places(spark, monkeypatch):
    sizes, keep = [], nn.materialize

    def counted(df):
        kept = keep(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(nn, "materialize", counted)
    monkeypatch.setattr(nn, "MANY", 500)  # so that subjects of a cell are in several groups
    rng = np.random.default_rng(6)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(np.array([34.0, -118.0]) + rng.uniform(0, 1, (3000, 2)))]
    check(spark, rows, rows[::2])
    assert sizes[:2] == [3000, 1500] and sum(sizes[2:]) < 300

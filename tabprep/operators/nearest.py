"""Exact nearest neighbours on a globe, for tables of any size and density.

Points lie on a sphere of radius 1 inside a cube that is cut into ever smaller
cells.  Cells that hold subjects are paired with cells that hold candidates, from
the whole cube downwards.  At each level a subject cell keeps only the candidate
cells that can hold one of its nearest: those not farther away than the distance
within which others surely hold enough.  Once few candidates are left for a cell,
its subjects and these candidates meet in one group, which ranks them.  Subjects
are sent once and never meet all candidates, and neither a dense city nor a
remote home needs a search radius.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tabprep.session import materialize

EARTH_RADIUS_KM = 6371.0
#: Each level cuts a cell's sides in half; cells of the last one are 20 cm wide.
LAST_LEVEL, STEP = 26, 1
#: Candidates that are few enough to meet the subjects of a cell in one group.
FEW = 20_000
#: Subjects of a cell that a group takes; more are dealt out to several.
MANY = 100_000
#: Subjects close together that are compared with the same candidates.
TOGETHER = 128
AXES = ("x", "y", "z")
S, C = [f"s{a}" for a in AXES], [f"c{a}" for a in AXES]


def _placed(points: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Adds the angles in radians and the place's cell at the last level."""
    lat, lon = F.radians(F.col(latitude)), F.radians(F.col(longitude))
    xyz = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    last = (1 << LAST_LEVEL) - 1
    cells = {a: F.least(F.floor((v + 1) * (1 << (LAST_LEVEL - 1))), F.lit(last)).cast("long") for a, v in xyz.items()}
    return points.withColumns({"lat": lat, "lon": lon, **cells})


def _cell(level: int, prefix: str) -> list[Column]:
    """The cell of a level that a place lies in."""
    return [F.shiftright(a, LAST_LEVEL - level).alias(f"{prefix}{a}") for a in AXES]


def _parent(prefix: str) -> list[Column]:
    return [F.shiftright(f"{prefix}{a}", STEP).alias(f"above_{prefix}{a}") for a in AXES]


def _first_pairs(places: DataFrame) -> tuple[int, DataFrame]:
    """The last level at which all places lie in two cells along each axis, and all pairs of its cells: 64 at most."""
    ends = places.agg(*[f(a) for a in AXES for f in (F.min, F.max)]).first()
    ends = [(ends[i] or 0, ends[i + 1] or 0) for i in range(0, len(ends), 2)]
    at = lambda level: [sorted({end >> (LAST_LEVEL - level) for end in pair}) for pair in ends]
    level = max(n for n in range(0, LAST_LEVEL, STEP) if all(cells[-1] - cells[0] <= 1 for cells in at(n)))
    names = [f"{p}{a}" for p in "sc" for a in AXES]
    return level, places.sparkSession.createDataFrame([*product(*at(level), *at(level))], ", ".join(f"{n} long" for n in names))


def _inside(places: DataFrame, cells: DataFrame, names: list[str]) -> DataFrame:
    """The places in some of the cells, which are far fewer than places."""
    return places.join(F.broadcast(cells.select(*names).distinct()), names)


def _apart(a: str, b: str) -> tuple[Column, Column]:
    """Squared distances between two boxes, in cells of the last level: at least and at most."""
    ways = [(F.col(f"{a}to_{x}") - F.col(f"{b}from_{x}"), F.col(f"{b}to_{x}") - F.col(f"{a}from_{x}")) for x in AXES]
    square = lambda d: d * d
    near = sum((square(F.greatest(-one - 1, -other - 1, F.lit(0))) for one, other in ways), F.lit(0))
    return near, sum((square(F.greatest(one, other) + 1) for one, other in ways), F.lit(0))


def _finer(pairs: DataFrame, subjects: DataFrame, candidates: DataFrame, level: int, k: int) -> DataFrame:
    """The pairs' cells cut into those of ``level``, without pairs that can't matter; ``few`` marks finished cells.

    ``reach`` is the squared distance within which each place of the subjects'
    cell surely has ``k`` candidates, null if there are fewer.
    """
    above = lambda names: [f"above_{n}" for n in names]
    rename = pairs.select(*[F.col(n).alias(f"above_{n}") for n in S + C])

    def held(places: DataFrame, prefix: str, names: list[str]) -> DataFrame:
        """Cells with the number of their places and the box that these fill."""
        places = _inside(places.select(*AXES, *_cell(level, prefix)).select("*", *_parent(prefix)), rename, above(names))
        box = [f(a).alias(f"{prefix}{end}_{a}") for a in AXES for end, f in (("from", F.min), ("to", F.max))]
        return places.groupBy(*names, *above(names)).agg(F.count("*").alias(f"{prefix}n"), *box)

    near, far = _apart("s", "c")
    cut = rename.join(held(subjects, "s", S), above(S)).join(held(candidates, "c", C), above(C)).withColumns({"near": near, "far": far})
    cell = Window.partitionBy(*S)
    within = F.sum("cn").over(cell.orderBy("far"))
    reach = F.min(F.when(F.col("within") >= k, F.col("far"))).over(cell)
    kept = cut.withColumn("within", within).withColumn("reach", reach).where("reach is null or near <= reach")
    box = [f"s{end}_{a}" for a in AXES for end in ("from", "to")]
    return kept.select(*S, *C, *box, "reach", F.ceil(F.col("sn") / MANY).alias("parts"), (F.sum("cn").over(cell) <= FEW).alias("few"))


def _met(pairs: DataFrame, subjects: DataFrame, candidates: DataFrame, level: int, key: str) -> tuple[DataFrame, DataFrame]:
    """The subjects of the pairs' cells, and the candidates near enough to each cell, with their group."""
    group = [F.lit(level).alias("level"), *S]
    here = subjects.select(key, "lat", "lon", *_cell(level, "s")).join(F.broadcast(pairs.select(*S, "parts").distinct()), S)
    here = here.select(*group, F.pmod(F.xxhash64(key), "parts").alias("part"), key, "lat", "lon")
    point = [F.col(a).alias(f"c{end}_{a}") for a in AXES for end in ("from", "to")]
    there = _inside(candidates.select("candidate", "lat", "lon", *point, *_cell(level, "c")), pairs, C).join(pairs, C)
    there = there.where(F.col("reach").isNull() | (_apart("s", "c")[0] <= F.col("reach")))
    return here, there.select(*group, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "candidate", "lat", "lon")


def _on_globe(places: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lat, lon = (places[c].to_numpy() for c in ("lat", "lon"))
    return lat, lon, np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _rank(subjects: pa.Table, candidates: pa.Table, key: str, k: int) -> pa.Table:
    """Each subject of a group with its nearest candidates, in order."""
    candidates = candidates.take(pc.sort_indices(pc.struct_field(candidates["candidate"], key)))  # equal distances keep this order
    own = pc.index_in(subjects[key], pc.struct_field(candidates["candidate"], key)).fill_null(-1).to_numpy()
    (lat, lon, at), (other_lat, other_lon, others) = _on_globe(subjects), _on_globe(candidates)
    # Subjects in strips along the parallels, so that those that follow each other are close together.
    strip = np.argsort(np.argsort(lat)) // max(1, int((len(lat) * TOGETHER) ** 0.5))
    order, found = np.lexsort((lon, strip)), []
    for some in np.split(order, range(TOGETHER, len(order), TOGETHER)) if len(others[0]) else []:
        low, high = at[:, some].min(1)[:, None], at[:, some].max(1)[:, None]
        near = (np.maximum(np.maximum(low - others, others - high), 0) ** 2).sum(0)
        far = (np.maximum(others - low, high - others) ** 2).sum(0)
        reach = np.partition(far, k)[k] if len(far) > k else np.inf  # one more, since a subject may be among them
        close = np.flatnonzero(near <= (reach**0.5 + 1e-12) ** 2)
        half = lambda a, b: np.sin((a[close] - b[some, None]) / 2) ** 2
        chord = half(other_lat, lat) + np.cos(other_lat[close]) * np.cos(lat[some, None]) * half(other_lon, lon)
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(chord), 1))
        km[close == own[some, None]] = np.inf
        first = np.argsort(km, 1, kind="stable")[:, :k]
        km = np.take_along_axis(km, first, 1)
        row, place = np.nonzero(km < np.inf)
        found.append((some[row], place + 1, km[row, place], close[first[row, place]]))
    row, rank, km, which = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    return pa.table({key: subjects[key].take(row), "rank": rank.astype(np.int32), "distance_km": km.astype(float), "candidate": candidates["candidate"].take(which)})


def nearest(subjects: DataFrame, candidates: DataFrame, key: str, k: int, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """The ``k`` candidates nearest to each subject, or all if there are fewer.

    Both tables have ``key``, ``latitude`` and ``longitude`` (in degrees); a
    candidate's key stands in one row.  Rows without a key or a finite place are
    left out.  A subject is not its own neighbour, even if it is a candidate.

    Returns ``key``, ``rank`` (from 1), ``distance_km`` along the globe, and
    ``candidate``, a struct of the candidate's key and its other columns.  Equal
    distances go to the smaller key.
    """
    finite = lambda c: F.abs(F.col(c)) < float("inf")  # false for NaN, which counts as larger
    known = F.col(key).isNotNull() & finite(latitude) & finite(longitude)
    others = [c for c in candidates.columns if c not in (key, latitude, longitude)]
    subjects = materialize(_placed(subjects.where(known).select(key, latitude, longitude), latitude, longitude).drop(latitude, longitude))
    places = _placed(candidates.where(known).select(latitude, longitude, F.struct(key, *others).alias("candidate")), latitude, longitude)
    # Of candidates at one point only the first can be among the nearest; one more in case a subject is among them.
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy(f"candidate.{key}"))
    candidates = materialize(places.drop(latitude, longitude).withColumn("nth", first).where(F.col("nth") <= k + 1).drop("nth"))

    start, open_pairs = _first_pairs(subjects.select(*AXES).union(candidates.select(*AXES)))
    met = []
    for level in range(start + STEP, LAST_LEVEL + 1, STEP):
        pairs = materialize(_finer(open_pairs, subjects, candidates, level, k + 1))
        done = F.col("few") | F.lit(level == LAST_LEVEL)
        finished, left = pairs.agg(F.count_if(done), F.count_if(~done)).first()
        if finished or not left:
            met.append(_met(pairs.where(done), subjects, candidates, level, key))
        if not left:
            break
        open_pairs = pairs.where(~done)
    here, there = (reduce(DataFrame.unionByName, side).groupBy("level", *S, "part") for side in zip(*met))
    kinds = [subjects.schema[key], StructField("rank", IntegerType()), StructField("distance_km", DoubleType()), candidates.schema["candidate"]]
    return here.cogroup(there).applyInArrow(lambda a, b: _rank(a, b, key, k), StructType(kinds))

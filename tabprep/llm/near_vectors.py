"""Link vectors that point the same way, by hashing them into buckets of near ones.

Vectors are scaled to length 1, so cosine and Euclidean distance say the same.
A table's key for a vector is the whole part of several random projections,
divided by a width; near vectors often share it.  Vectors that share a key in
any of the tables are compared exactly.  A pair counts where it first meets, so
links are counted without making a row for each pair.

The more vectors have a label, the more projections make up a key, so that few
vectors meet by chance, and the more tables there are, so that near ones still
meet.  Only keys are shuffled for every table; vectors follow where keys meet.

Equal vectors are compared as one.  A bucket with more than ``BLOCK`` vectors is
cut into blocks and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.components import smallest_ids
from tabprep.llm.storage import save

SEED = 7
WIDTH = 3.0
#: Probability that a pair right at the threshold shares a key; nearer pairs do so more often.
RECALL = 0.99
#: Unrelated vectors of its label that a vector meets in a table, on average.
CHANCE = 1 / 16
#: Projected numbers held at once.
CELLS = 1 << 22
#: Vectors of a bucket that are compared at once; rows of a task's group.
BLOCK, GROUP = 2048, 8192


def _agreement(distance: float) -> float:
    """Probability that two vectors at a distance fall into the same cell of a projection."""
    x = WIDTH / distance
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def table_shape(rows: int, threshold: float) -> tuple[int, int]:
    """Tables, and projections in each, for labels of up to ``rows`` vectors."""
    near = _agreement(math.sqrt(max(2 - 2 * threshold, 1e-6)))
    projections = max(1, math.ceil(math.log(max(rows / CHANCE, 1)) / -math.log(_agreement(math.sqrt(2)))))
    return math.ceil(math.log(1 - RECALL) / math.log1p(-(near**projections))), projections


@lru_cache(maxsize=8)
def _projections(size: int, tables: int, projections: int):
    rng = np.random.default_rng([SEED, size])
    directions = rng.standard_normal((size, tables * projections))
    return directions, rng.uniform(0, WIDTH, tables * projections), rng.integers(1, 1 << 62, projections) * 2 + 1


def table_keys(vectors: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """A 32-bit key for each vector (of length 1) and table."""
    directions, shift, mix = _projections(vectors.shape[1], tables, projections)
    keys, step = np.empty((len(vectors), tables), np.int32), max(1, CELLS // len(shift))
    for i in range(0, len(vectors), step):
        cells = np.floor((vectors[i : i + step] @ directions + shift) / WIDTH).astype(np.int64)
        keys[i : i + step] = (cells.reshape(-1, tables, projections) * mix).sum(2) >> 32
    return keys


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size, scaled to length 1; large and small numbers don't overflow."""
    x = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(batches, tables: int, projections: int):
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            keys = table_keys(_units(part.column("vector")), tables, projections)
            yield part.append_column("keys", pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), tables).cast(pa.list_(pa.int32())))


class _Unions(dict):
    """Disjoint sets of numbers; each set's smallest one stands for it."""

    def find(self, x: int) -> int:
        while (above := self.get(x, x)) != x:
            self[x] = x = self.get(above, above)
        return x


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Links counted for each vector (a, null, n), and links (a, b, 0) that connect the linked ones."""
    rows = rows.sort_by([(c, "ascending") for c in ("table", "key", "kind", "low", "high")])
    number = lambda c: rows.column(c).to_numpy()
    table, low, high, block, node, copies = map(number, ("table", "low", "high", "block", "node", "copies"))
    run = np.stack([table, number("key"), number("kind"), low, high], 1)
    new = np.r_[True, (run[1:] != run[:-1]).any(1)]
    end = np.r_[np.flatnonzero(new)[1:], len(new)][np.cumsum(new) - 1]
    at = np.flatnonzero(end - np.arange(len(new)) > 1)  # vectors with another one after them
    keys = np.stack(rows.column("keys").to_numpy())
    sizes = pc.list_value_length(rows.column("vector")).to_numpy()
    units = np.zeros((len(new), sizes.max()))
    for size in np.unique(sizes):  # equal in a run
        units[sizes == size, :size] = _units(rows.column("vector").filter(pa.array(sizes == size)).combine_chunks())
    links, unions, group, edges = np.zeros(len(new), np.int64), _Unions(), np.arange(len(new)), []
    step = 1
    while len(at):  # each vector with the next one of its run, then with the one after that, and so on
        a, b = at, at + step
        near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
        near &= (low[a] == high[a]) | (block[a] != block[b])
        a, b = a[near], b[near]
        before = ((keys[a] == keys[b]) & (np.arange(keys.shape[1]) < table[a, None])).any(1)
        a, b = a[~before], b[~before]
        links += np.bincount(a, copies[b], len(new)).astype(np.int64) + np.bincount(b, copies[a], len(new)).astype(np.int64)
        apart = group[a] != group[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = sorted((unions.find(x), unions.find(y)))
            if x != y:
                unions[y] = x
                edges.append((x, y))
        if apart.any():
            group = np.fromiter(map(unions.find, group.tolist()), np.int64, len(group))
        step += 1
        at = at[at + step < end[at]]
    some, pairs = np.flatnonzero(links), np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "a": np.r_[node[some], node[pairs[:, 0]]],
            "b": pa.array(np.r_[np.zeros(len(some), np.int64), node[pairs[:, 1]]], mask=np.arange(len(some) + len(pairs)) < len(some)),
            "n": np.r_[links[some], np.zeros(len(pairs), np.int64)],
        }
    )


def _meetings(hashed: DataFrame) -> DataFrame:
    """A row for each vector, table and pair of blocks in which it is compared, with its task's group."""
    bucket = ["table", "key", "kind"]
    placed = hashed.select("node", "kind", F.posexplode("keys").alias("table", "key"))
    shared = placed.groupBy(*bucket).count().where("count > 1")
    shared = save(shared.select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"), "count"), "shared-buckets")
    groups = max(1, (shared.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) // GROUP)
    return (
        placed.join(shared.drop("count"), bucket)
        .drop("kind")
        .join(hashed, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "kind", "copies", "vector", "keys", "table", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .withColumn("part", F.pmod(F.xxhash64("table", "key", "kind", "low", "high"), F.lit(groups)))
    )


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """``id_col``, ``n_links`` and ``component_id`` for each row of ``vectors``.

    Rows link if their labels are equal and not null and their cosine, in double
    precision, is at least ``threshold``, above 0 and at most 1; the lower it is,
    the more tables are needed.  A pair is found with probability ``RECALL`` or
    more.  Vectors of different sizes, and vectors that are null,
    empty or zero or hold null or non-finite numbers, link with nothing.
    ``component_id`` is the smallest id that links reach.  Repeated rows are
    vectors of their own.  Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col("vector")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall(vector, sound) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).withColumn("usable", usable)
    # Two hashes stand for a label and a vector.
    rows = rows.select("id", "usable", "vector", F.xxhash64("label", F.size("vector")).alias("kind"), F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "vector", "label").alias("y"))
    distinct = rows.where("usable").groupBy("x", "y").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector"))
    nodes = save(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")  # numbers stay as written

    source = nodes.select("node", "kind", "copies", "vector")
    most = nodes.groupBy("kind").count().agg(F.max("count")).first()[0] or 1
    tables, projections = table_shape(most, threshold)
    hashed = save(source.mapInArrow(lambda batches: _hash(batches, tables, projections), source.withColumn("keys", F.array().cast("array<int>")).schema), "vector-keys")
    found = save(_meetings(hashed).groupBy("part").applyInArrow(lambda rows: _compare(rows, threshold), "a long, b long, n long"), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    ids = smallest_ids(nodes.select("node", "first"), found.where("b is not null").select("a", "b"))
    known = save(nodes.select("x", "y", "node", "copies").join(counts, "node", "left").join(ids, "node"), "vector-groups")
    linked = rows.where("usable").select("id", "x", "y").join(known, ["x", "y"]).select("id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", id_col)


def near_vector_report(spark, folder: str) -> DataFrame:
    """Links and groups of ``embeddings``; the vector that stands for its group is marked as kept."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Finds the best documents for each query without scoring them all.

Documents are indexed in blocks.  A term's posting list holds its documents in a
block and what the term adds to their scores.  A sparse table over the list gives
the greatest addition within any interval of documents at once, so the sum over a
query's terms bounds every score in that interval.  The search takes the interval
with the highest bound, scores the document that one of the terms favours most,
and splits the interval there.  It ends when no bound reaches the scores found.

A task searches its blocks one after the other and carries on with the scores
found so far, so later blocks are mostly passed over.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.storage import save

WORD, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: Bytes of a text that are cut into terms at once.
SLICE = 1 << 20
#: Queries answered in one pass over the documents, documents of a block, intervals split at once.
QUERIES, BLOCK, WAVE = 1000, 4096, 256
#: Stands for a null id, which comes last.
LAST = (1 << 63) - 1


def terms(text: str | None):
    """The text's terms in order, in lists: runs of ASCII letters and digits, A-Z lower-cased, and other characters."""
    data, at = (text or "").encode().translate(LOWER), 0
    while at < len(data):
        gap = GAP.search(data, at + SLICE)
        end = gap.start() if gap else len(data)
        yield WORD.findall(data, at, end)
        at = end


def _count_terms(batches, numbers: dict[bytes, int]):
    """Each document's number of terms, and how often it has each numbered one."""
    for batch in batches:
        sizes, lengths, found, counts = [], [], [], []
        for text in batch.column(1):
            size, seen = 0, Counter()
            for part in terms(text.as_py()):
                size += len(part)
                seen.update(map(numbers.get, part))
            seen.pop(None, None)
            sizes.append(size)
            lengths.append(len(seen))
            found += seen.keys()
            counts += seen.values()
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        columns = [pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in ((found, pa.int32()), (counts, pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *columns], ["doc", "size", "terms", "counts"])


class Block:
    """Posting lists of some documents, in order of their ids, with a sparse table over each."""

    def __init__(self, docs: pa.RecordBatch, documents: int, total: int):
        ids = docs.column("doc").fill_null(LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        sizes = docs.column("size").to_numpy()
        norm = 100 - 25 + 25 * sizes * documents // total
        lengths = np.diff(docs.column("terms").offsets.to_numpy())
        doc = np.repeat(np.arange(len(ids)), lengths)
        counts = docs.column("counts").flatten().to_numpy()
        added = 1_000_000_000 * counts // (1000 * counts + 12 * norm[doc])
        self.step = len(ids) + 1
        keys = docs.column("terms").flatten().to_numpy().astype(np.int64) * self.step + place[doc]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.added = np.append(added[order], 0)
        # The greatest addition of 1, 2, 4, ... postings from each place on, with where it is.
        table = [(self.added << 32) + np.arange(len(self.added))]
        longest = np.diff(np.flatnonzero(np.diff(self.keys // self.step, prepend=-1, append=-1))).max(initial=1)
        while 2 << (len(table) - 1) <= longest:
            half = 1 << (len(table) - 1)
            table.append(np.maximum(table[-1], np.append(table[-1][half:], np.zeros(half, np.int64))))
        self.width, self.table = len(self.added), np.concatenate(table)
        self.level = np.zeros(longest + 1, np.int64)
        for k in range(1, len(table)):
            self.level[1 << k :] = k

    def greatest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Greatest addition (times 2 ** 32, plus its place) among the postings from a to b, 0 if there are none."""
        k = self.level[b - a]
        found = np.maximum(self.table[k * self.width + a], self.table[k * self.width + np.maximum(b - (1 << k), 0)])
        return np.where(b > a, found, 0)

    def search(self, query: np.ndarray, weights: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
        """``best``, rows of negative score and id in order, after this block's documents have had their chance."""
        base = query * self.step

        def intervals(first, a, b):
            greatest = self.greatest(a, b)
            adds = (greatest >> 32) * weights
            split = greatest[np.arange(len(a)), adds.argmax(1)] & 0xFFFFFFFF
            return [adds.sum(1), first, split, a, b]

        a, b = np.searchsorted(self.keys, base)[None], np.searchsorted(self.keys, base + self.step - 1)[None]
        bound, first, split, a, b = intervals(np.zeros(1, np.int64), a, b)
        while True:
            least, last = (-best[top - 1, 0], best[top - 1, 1]) if len(best) == top else (0, -1)
            # Equal scores go to smaller ids, and an interval's first id is its smallest.
            open_ = (bound > least) | (bound == least) & (bound > 0) & (self.ids[np.minimum(first, len(self.ids) - 1)] < last)
            if not open_.any():
                return best
            bound, first, split, a, b = (x[open_] for x in (bound, first, split, a, b))
            now = np.argpartition(-bound, WAVE)[:WAVE] if len(bound) > WAVE else np.arange(len(bound))
            doc = self.keys[split[now]] % self.step
            at = np.searchsorted(self.keys, base + doc[:, None])
            has = self.keys[at] == base + doc[:, None]
            scores = (self.added[at] * has * weights).sum(1)
            best = np.concatenate([best, np.stack([-scores, self.ids[doc]], 1)])
            best = best[np.lexsort((best[:, 1], best[:, 0]))][:top]
            halves = zip(intervals(first[now], a[now], at), intervals(doc + 1, at + has, b[now]))
            rest = np.ones(len(bound), bool)
            rest[now] = False
            bound, first, split, a, b = (np.concatenate([x[rest], *half]) for x, half in zip((bound, first, split, a, b), halves))


def _search(batches, queries: list[tuple[np.ndarray, np.ndarray]], documents: int, total: int, top: int):
    best = [np.zeros((0, 2), np.int64) for _ in queries]
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            block = Block(pa.RecordBatch.from_arrays(batch[at : at + BLOCK].columns, batch.schema.names), documents, total)
            best = [block.search(*query, found, top) for query, found in zip(queries, best)]
    rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(np.arange(len(best)), [len(x) for x in best]).astype(np.int32)),
            pa.array(rows[:, 1], mask=rows[:, 1] == LAST),
            pa.array(-rows[:, 0]),
        ],
        ["query", "doc", "score"],
    )


def _answer(docs: DataFrame, asked: list[tuple[object, str]], kind: str, top: int) -> DataFrame:
    """Answers to some queries, given as id and text, from one pass over the documents."""
    spark = docs.sparkSession
    wanted = [reduce(lambda so_far, part: so_far + Counter(part), terms(text), Counter()) for _, text in asked]
    numbers = {t: i for i, t in enumerate(sorted({t for q in wanted for t in q}))}
    known = spark.sparkContext.broadcast(numbers)
    counted = save(docs.mapInArrow(lambda x: _count_terms(x, known.value), "doc long, size long, terms array<int>, counts array<long>"), "term-counts")
    documents, total = counted.select(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    # A row for each term of the queries at most.
    holders = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[i] + 1))) for t, i in numbers.items() if i in holders}
    queries = []
    for q in wanted:
        used = [(numbers[t], n * weight[t]) for t, n in q.items() if weight.get(t)]
        queries.append(tuple(np.array(used or [(len(numbers), 0)], np.int64).T))
    spread = spark.sparkContext.broadcast(queries)
    found = counted.where("size > 0").mapInArrow(lambda x: _search(x, spread.value, documents, total, top), "query int, doc long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], f"query int, item {kind}")
    return ranked.join(names, "query").select("item", "rank", "doc", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    A score sums, over the query's terms with repeats, the term's rarity times a
    share that grows with its number of occurrences and shrinks with the document's
    length.  All of it is integer arithmetic, so reruns agree to the last digit.
    Documents that share no term with the query are left out; equal scores are
    ranked by id, null last.  Document ids are whole numbers; repeated rows are
    documents of their own.  Equal query rows count once.  A null text has no
    terms.  Other columns are not read.

    Queries are answered ``QUERIES`` at a time, each time in one pass over all
    documents.
    """
    asked = queries.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).distinct()
    kind = asked.schema["item"].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    passes = max(1, -(-asked.count() // QUERIES))
    of_pass = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    answers = [_answer(texts, [tuple(r) for r in asked.where(of_pass == i).collect()], kind, top) for i in range(passes)]
    return reduce(DataFrame.union, answers).select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def search_report(spark, folder: str) -> DataFrame:
    """The 20 best of ``documents`` for each ``benchmark`` item."""
    return ranked_search(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))

"""Katz scores against a plain model of the same definition."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabprep.llm import katz


class Plain:
    """Word pairs with a backoff to single words, from dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for t in texts:
            self.words.update(t)
            self.pairs.update(zip([None, *t], t))
        self.total, self.factors = self.words.total(), [self.factors_of(c) for c in (self.words, self.pairs)]

    @staticmethod
    def factors_of(counts):
        how_many = Counter(counts.values())
        return katz.discounts([how_many[r] for r in range(1, katz.DISCOUNTED + 2)])

    def counted(self, n, k):
        return n * self.factors[k][n] if n <= katz.DISCOUNTED else n

    def single(self, w):
        if w in self.words:
            return self.counted(self.words[w], 0) / (self.total + katz.SPARE)
        return 1 - sum(map(self.single, self.words))

    def chance(self, w, before):
        followers = {b: n for (a, b), n in self.pairs.items() if a == before}
        if not followers:
            return self.single(w)
        total = sum(followers.values()) + katz.SPARE
        if w in followers:
            return self.counted(followers[w], 1) / total
        free = 1 - sum(self.counted(n, 1) for n in followers.values()) / total
        return free * self.single(w) / (1 - sum(map(self.single, followers)))


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    names = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    made = [(i, " ".join(rng.choices(names, weights, k=rng.randint(0, 60))), i % 4 > 0) for i in range(240)]
    return made + [(7, "W0 w0 new w1", False), (7, "W0 w0 new w1", False), (None, None, True), (8, "", False)]


@pytest.mark.parametrize("common, size", [(1000, 1 << 21), (20, 500)])
def test_scores(spark, texts, monkeypatch, common, size):
    monkeypatch.setattr(katz, "COMMON", common)
    monkeypatch.setattr(katz, "GROUP", size)
    plain = Plain(tokens(t) for _, t, learn in texts if learn)
    for before in (None, b"w0", b"w250", b"new"):
        assert math.isclose(sum(plain.chance(w, before) for w in [*plain.words, b"unknown"]), 1)
    docs = spark.createDataFrame(texts, "doc_id long, text string, n boolean")
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in katz.score_texts(docs, F.col("n")).collect())
    want = []
    for i, t, _ in texts:
        t, n, v = tokens(t), plain.total, len(plain.words)
        base = sum(math.log10((plain.words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        score = sum(math.log10(plain.chance(w, b)) for b, w in zip([None, *t], t))
        want.append((str(i), len(t), sum(w in plain.words for w in t), n, base, score))
    assert [g[:4] for g in got] == [w[:4] for w in sorted(want)]
    assert all(math.isclose(a, b, rel_tol=1e-9) for g, w in zip(got, sorted(want)) for a, b in zip(g[4:], w[4:]))


def test_a_pair_in_all_texts_is_spread(spark, monkeypatch):
    monkeypatch.setattr(katz, "GROUP", 2000)
    monkeypatch.setattr(katz, "TEXTS", 10)
    sizes, score = spark.sparkContext.accumulator(0), katz._score

    def watched(packed, *rest):
        held = sum(len(t) // 2 for t in packed.column("texts").to_pylist())
        sizes.add(held > 300)
        yield from score(packed, *rest)

    monkeypatch.setattr(katz, "_score", watched)
    docs = spark.createDataFrame([(i, "a " * 50 + f"w{i}") for i in range(600)], "doc_id long, text string").repartition(4)
    got = katz.score_texts(docs, F.lit(True)).collect()
    assert len(got) == 600 and {r.n_tokens for r in got} == {52} and sizes.value == 0


def test_a_group_takes_little_memory_a_token():
    rng = np.random.default_rng(3)
    none, packed = np.zeros(0, np.int64), []
    for first in range(0, 2000, 200):
        texts = [((rng.random(600) ** 4 * 50_000).astype(np.int64), i % 10 > 0, pa.scalar(i)) for i in range(first, first + 200)]
        packed.append(katz._pack(texts, first, 1, none, none))
    packed = pa.Table.from_batches(packed)
    tracemalloc.start()
    tokens = sum(sum(b.column("sums").drop_null().flatten().to_numpy()[:: len(katz.SUMS)]) for b in katz._score(packed, lambda n: np.zeros(len(n)), {}, {}))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == 1_200_000 and peak < 60 * tokens


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = katz.score_texts(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (3, 0, 0)]
    assert katz.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_discounts_follow_good_turing():
    n = [1000, 400, 220, 140, 100, 75]
    factors = katz.discounts(n)
    assert factors[0] == 1 and all(0 < f < 1 for f in factors[1:])
    # What the discounts free is what things seen once make up.
    assert math.isclose(sum((1 - factors[r]) * r * n[r - 1] for r in range(1, 6)), n[0])

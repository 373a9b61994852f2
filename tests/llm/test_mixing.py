"""Mixing: targets against a step-by-step calculation, takes against targets and nested budgets."""

import random
from collections import defaultdict

from tabprep.llm import mixing


def targets_step_by_step(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in stopped)
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in stopped) for s in names if s not in stopped}
        over = {s for s, t in share.items() if t > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in stopped}
        stopped |= over


def made(spark, counts, seed=1):
    rng = random.Random(seed)
    rows = [(i, "w " * rng.randint(0, 40), s) for i, s in enumerate(x for s, n in counts.items() for x in [s] * n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def taken(docs, **how):
    """How often each row is taken, with its source's plan."""
    plan = mixing.plan_mix(docs, **how)
    told = plan.select(plan["source"].alias("name"), "source_size", "target")
    copied = mixing.with_copies(docs, plan)
    return copied.join(told, copied["source"].eqNullSafe(told["name"])).collect()


def test_targets_and_takes(spark):
    for counts in ({"a": 300, "b": 5, "c": 900, None: 40, "Z": 2}, {"a": 10, "b": 1000}, {"x": 50}):
        got = taken(made(spark, counts))
        docs = made(spark, counts).collect()
        sizes, source = defaultdict(int), {d.doc_id: d.source for d in docs}
        for d in docs:
            sizes[d.source] += len(d.text.split())
        want = targets_step_by_step(sizes, mixing.WEIGHTS, mixing.MOST)
        words = defaultdict(int)
        assert len(got) == len(docs)
        for r in got:
            s = source[r.doc_id]
            assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * (1 + want[s])
            assert 0 <= r.copies <= mixing.MOST
            words[s] += len(r.text.split()) * r.copies
        for s in sizes:
            assert abs(words[s] - want[s]) <= 21  # half the longest document


def test_reruns_agree_and_budgets_nest(spark):
    docs = made(spark, {"a": 200, "b": 700, "c": 100})
    small, again = (dict((r.doc_id, r.copies) for r in taken(docs, weights=(1, 2, 3))) for _ in range(2))
    assert small == again
    large = dict((r.doc_id, r.copies) for r in taken(docs, weights=(2, 2, 3)))
    assert all(large[d] >= small[d] for d in range(200))


def test_odd_rows(spark):
    rows = [(None, None, None, 1), (None, None, None, 1), (1, "", "a", 2), (2, "a\x0bb\x1cc d", "a", 2), (2, "a b", "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs)
    assert got.columns == docs.columns and {r.text for r in got.collect()} <= {r[1] for r in rows}
    sizes = mixing.plan_mix(docs).collect()
    assert sorted((r.source_size, str(r.source)) for r in sizes) == [(0, "None"), (4, "a")]
    assert mixing.mix(docs.limit(0)).count() == 0
    empty = taken(docs.where("size = 1"))
    assert [(r.target, r.copies) for r in empty] == [(0.0, 1)] * 2


def test_mix_repeats_rows(spark):
    docs = made(spark, {"a": 50, "b": 400})
    copies = {r.doc_id: r.copies for r in taken(docs)}
    got = [r.doc_id for r in mixing.mix(docs).collect()]
    assert sorted(got) == sorted(d for d, n in copies.items() for _ in range(n))

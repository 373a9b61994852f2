"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tabprep.llm import search

DOCS, ITEMS = "doc_id long, text string, rank int, score string", "item_id long, text string, doc_id int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(text):
    return Counter(x.translate(LOWER) for x in TERM.findall(text or ""))


def plain(docs, items, top=20):
    """``docs`` and ``items`` of (id, text)."""
    docs = [(i, c, c.total()) for i, text in docs if (c := counted(text))]
    n, size = len(docs), sum(d[2] for d in docs)
    holders = Counter(t for d in docs for t in d[1])
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    result = []
    for item, text in {*items}:
        scored = []
        for i, count, length in docs:
            m = 100 - 25 + 25 * length * n // size
            score = sum(q * weight[t] * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m)) for t, q in counted(text).items() if t in count)
            if score:
                scored.append((-score, i is None, i, length))
        result += [(item, rank, i, -score) for rank, (score, _, i, _) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:top], 1)]
    return sorted(result, key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def texts(draw, n, longest):
    """Made-up texts: few common words, many rare ones, odd separators."""
    words = [*"abcdefg"] * 20 + ["É", "é", "ÀB", "x1", "1", "日本"] * 3 + [f"w{i}" for i in range(300)]
    return ["".join(draw.choice(words).upper() + draw.choice([" ", "_", "-", "\n", "\x7f", " , "]) for _ in range(draw.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("top, per_pass", [(20, 1000), (3, 7)])
def test_best_documents_match_full_scoring(spark, monkeypatch, top, per_pass):
    monkeypatch.setattr(search, "QUERIES", per_pass)
    draw = random.Random(top)
    docs = [*enumerate(texts(draw, 600, 60))]
    docs += [(1000 - i, docs[5][1]) for i in range(50)] + [(7, docs[7][1])] * 3 + [(None, docs[9][1]), (2000, None), (2001, "-- _")]
    items = [*enumerate(texts(draw, 25, 12))] + [(99, None), (98, docs[5][1]), (98, docs[5][1]), (None, "a b w1 w1"), (97, "unheard of")]
    got = search.ranked_search(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(3), spark.createDataFrame([(*i, 1) for i in items], ITEMS), top)
    assert result(got) == plain(docs, items, top)


def test_small_blocks_and_waves(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 16)
    monkeypatch.setattr(search, "WAVE", 2)
    import numpy as np
    import pyarrow as pa

    draw = random.Random(5)
    docs = [*enumerate(texts(draw, 200, 20))]
    item = (0, texts(draw, 1, 10)[0])
    wanted = counted(item[1])
    numbers = {t.encode(): i for i, t in enumerate(wanted)}
    batch = pa.RecordBatch.from_pydict({"doc": pa.array([d[0] for d in docs], pa.int64()), "text": [d[1] for d in docs]})
    (counts,) = search._count_terms([batch], numbers)
    all_terms = [counted(t) for _, t in docs]
    n, size = sum(map(bool, all_terms)), sum(c.total() for c in all_terms)
    weights = [q * math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in all_terms) + 1))) for t, q in wanted.items()]
    query = (np.arange(len(wanted)), np.array(weights))
    (found,) = search._search([counts], [query], n, size, 5)
    assert [(0, i, r["doc"], r["score"]) for i, r in enumerate(found.to_pylist(), 1)] == sorted(plain(docs, [item], 5), key=lambda r: r[1])


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(search, "SLICE", 3)
    text = "Ab c-ÉÉÉÉÉ dd eeeeeeeeeee f"
    assert [t.decode() for part in search.terms(text) for t in part] == ["ab", "c", "ÉÉÉÉÉ", "dd", "eeeeeeeeeee", "f"]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 1, "x")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert search.ranked_search(docs.limit(0), items).collect() == []
    assert search.ranked_search(docs, items.limit(0)).collect() == []
    assert result(search.ranked_search(docs, items)) == plain([(1, "a"), (2, "b")], [(1, "a")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_on_stored_documents(spark, data_root, folder):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect()]
    assert result(search.search_report(spark, f"{data_root}/{folder}")) == plain(read("documents", "doc_id"), read("benchmark", "item_id"))

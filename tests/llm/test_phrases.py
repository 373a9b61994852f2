"""Phrases against plain counting over all runs of words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabprep.llm import phrases

KIND = "doc_id long, text string, lang string, key int, n int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, longest=3, least=10, covered=50, top=2000):
    """``rows`` of (text, lang)."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for (lang, *words), a in f.items():
        if len(words) < 2 or a < least:
            continue
        longer = [c for (other, *x), c in f.items() if other == lang and len(x) > len(words) and any(x[i : i + len(words)] == words for i in range(len(x)))] if len(words) < longest else []
        if any(100 * c >= covered * a for c in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = f[(lang, *words[:k])], f[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        result.append((lang, " ".join(words), a, left, right, total[lang], score))
    ranked = []
    for lang in {r[0] for r in result}:
        own = sorted((r for r in result if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(own[:top], 1)]
    return sorted(ranked)


def made_up(seed=1, n=300):
    """Made-up texts from few words, with odd blanks, pieces and scripts."""
    draw = random.Random(seed)
    words = ["New", "york", "CITY", "é", "É", "日本", "a", "b\x00", "b", "\x1c", "x" * 40]
    gaps = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "!"]
    text = lambda: "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 30)))
    rows = [(i, draw.choice([text(), text(), text(), None, "", " . "]), draw.choice(["en", "en", None, "und", "日"]), 1, 1) for i in range(n)]
    return rows + [rows[3]] * 20 + [(None, "new york city " * 40, None, None, None)] * 3


def result(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("size, bits, longest", [(1 << 21, 26, 3), (300, 6, 3), (1, 12, 4)])
def test_phrases_match_plain_counting(spark, monkeypatch, size, bits, longest):
    monkeypatch.setattr(phrases, "SLICE", size)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    rows = made_up()
    df = spark.createDataFrame(rows, KIND).repartition(3)
    want = plain([(r[1], r[2]) for r in rows], longest, 5, 60, 40)
    assert result(phrases.collocations(df, longest, 5, 60, 40)) == want and len(want) > 50


def test_runs_with_one_fingerprint_stay_apart(monkeypatch):
    # As if fingerprints had four bits, so that very many runs share one.
    exact = phrases.Runs.fingerprints

    def short(self, n):
        first, run = exact(self, n)
        return first, run >> np.uint64(60) << np.uint64(60)

    monkeypatch.setattr(phrases.Runs, "fingerprints", short)
    rows = made_up(2, 100)
    texts, langs = ([r[i] or other for r in rows] for i, other in ((1, ""), (2, "und")))
    batch = pa.RecordBatch.from_pydict({"key": [*range(len(rows))], "lang": langs, "text": texts})
    total, holder = Counter(), {}
    for found in phrases._count_frequent([batch], 500, 2, np.full(64, 255, np.uint8)):
        for r in found.to_pylist():
            total[r["run"], r["check"]] += r["n"]
            holder[r["run"], r["check"]] = r["key"]
    asked = [[{"run": run, "check": check, "f": f} for (run, check), f in total.items() if holder[run, check] == i] for i in range(len(rows))]
    kind = pa.list_(pa.struct([("run", pa.int64()), ("check", pa.int32()), ("f", pa.int64())]))
    batch = batch.append_column("asked", pa.array(asked, kind))
    got = {(r["lang"], r["phrase"], r["f"]) for found in phrases._read_asked([batch], 500, 2) for r in found.to_pylist() if " " in r["phrase"]}
    assert got == {(lang, phrase, a) for lang, _, phrase, a, *_ in plain([*zip(texts, langs)], 2, 1, 10**9, 10**6)} and len({run for run, _ in total}) <= 16


def test_large_counts_are_exact(spark):
    rows = [("a b " * 5, "en")] * 2
    assert plain(rows, least=2)
    assert result(phrases.collocations(spark.createDataFrame([(1, *r, 1, 1) for r in rows], KIND), least=2)) == plain(rows, least=2)


def test_no_documents(spark):
    df = spark.createDataFrame([(1, None, None, 1, 1), (2, "", "en", 1, 1)], KIND)
    assert result(phrases.collocations(df)) == [] == result(phrases.collocations(df.limit(0)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_on_stored_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
    fast = Counter()
    got = result(phrases.collocation_report(spark, f"{data_root}/{folder}"))
    for r in docs:
        for piece in re.split("[.,;:!?\n-\r]", (r.text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            fast.update((r.lang or "und", " ".join(words[i : i + n])) for n in range(1, 4) for i in range(len(words) - n + 1))
            fast[r.lang or "und", ""] += len(words)
    assert len(got) > 100
    for lang, _, phrase, a, left, right, n, score in got:
        words = phrase.split(" ")
        parts = [(fast[lang, " ".join(words[:k])], fast[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        assert (a, n) == (fast[lang, phrase], fast[lang, ""]) and (left, right) in parts
        assert score == min(1_000_000 * a * a // (x * y) for x, y in parts)

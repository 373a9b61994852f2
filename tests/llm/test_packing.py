"""Packing against best-fit piece by piece, and token pieces against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabprep.llm import packing

KIND = "doc_id long, text string, piece int, sequence_id int, length string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, size):
    """Free tokens of each sequence after placing one piece at a time, longest first."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free[free.index(min(fits))] -= n
        else:
            free.append(size - n)
    return sorted(free)


def free_tokens(placed, size):
    """Checks that places have no gap or overlap; free tokens of each sequence."""
    sequences = {}
    for sequence, offset, length in placed:
        sequences.setdefault(sequence, []).append((offset, length))
    free = []
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        free.append(size - at)
    return sorted(free)


def test_plan_is_that_of_best_fit():
    draw = random.Random(1)
    for _ in range(2000):
        size = draw.choice([5, 10, 30])
        counts = {draw.randint(1, size): draw.randint(1, 12) for _ in range(draw.randint(0, 8))}
        placed, ranks = [], []
        for length, first, pieces, sequence, each, begin in packing.plan(counts, size):
            placed += [(sequence + i // each, begin + i % each * length, length) for i in range(pieces)]
            ranks += [(length, first + i) for i in range(pieces)]
        assert sorted(ranks) == sorted((n, i) for n, c in counts.items() for i in range(c))
        assert free_tokens(placed, size) == best_fit([n for n, c in counts.items() for _ in range(c)], size)


def test_plan_depends_on_lengths_and_not_on_documents():
    counts = {n: random.Random(n).randint(1, 10**9) for n in range(1, 2049)}
    assert len(packing.plan(counts)) < 50_000


# Made-up texts with odd characters: other scripts, control characters and special tokens.
ODD = [None, "", " \n\t ", "It's 'S <|endoftext|>x", "é ́e 가", "ΣΑΣ İstanbul \x1c \x85   ​", "a" * 5000, "word " * 3000]


def test_pieces_hold_the_tokenizers_own_ids(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    df = spark.createDataFrame([(i, t, 9, 9, "x") for i, t in enumerate(ODD)], KIND)
    found = {}
    for r in packing.token_pieces(df, tokenizer_file, size=100).orderBy("doc_id", "piece").collect():
        before = found.setdefault(r.doc_id, [])
        assert (r.piece, r.start, r.length, r.ids_crc32) == (len(before), 100 * len(before), len(r.ids) // 4, zlib.crc32(r.ids))
        before.append(bytes(r.ids))
    for i, text in enumerate(ODD):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(found[i]), "<u4").tolist() == want
        assert {len(x) for x in found[i][:-1]} <= {400}


def test_random_texts_encode_like_the_library(tokenizer_file):
    tokens = packing.word_tokens(open(tokenizer_file).read())
    draw, letters = random.Random(2), "ab'sΣσİ̧é \n\t\x1c\x85​1٣ßﬁẛ̣🙂‍"
    for _ in range(2000):
        text = "".join(draw.choice([*letters, "<|endoftext|>"]) for _ in range(draw.randint(0, 12)))
        assert tokens.encode(text) == np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("ranked", [50_000, 7])
def test_all_documents_are_packed(spark, tokenizer_file, monkeypatch, ranked):
    monkeypatch.setattr(packing, "RANKED", ranked)
    draw = random.Random(3)
    rows = [(i, "one two three " * draw.randint(0, 9), 9, 9, "x") for i in range(60)]
    rows += [(99, "same text", 9, 9, "x")] * 40 + [(None, t, 9, 9, "x") for t in ODD]
    df = spark.createDataFrame(rows, KIND)
    got = packing.pack_documents(df, tokenizer_file, size=64).collect()
    lengths = [r.length for r in packing.token_pieces(df, tokenizer_file, size=64).collect()]
    assert sorted(r.length for r in got) == sorted(lengths)
    assert free_tokens([(r.sequence_id, r.offset, r.length) for r in got], 64) == best_fit(lengths, 64)
    assert packing.pack_documents(df.limit(0), tokenizer_file).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_covers_the_stored_documents(spark, data_root, tokenizer_file, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = packing.packing_report(spark, f"{data_root}/{folder}").collect()
    tokenizer, total = Tokenizer.from_file(tokenizer_file), {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.length
    assert total == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in docs.items()}
    free = free_tokens([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
    assert len(free) <= 1.02 * -(-sum(total.values()) // 2048) + 1

"""BPE: ids and decoded texts equal the tokenizers library's, also across slices and windows."""

import os
import random

import duckdb
import pytest
from tokenizers import Tokenizer

from tabprep.llm import bpe as b

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE) as f:
        return b.StreamingBPE(f.read()), Tokenizer.from_file(FILE)


def check(both, text):
    mine, theirs = both
    parts = [*mine.encode(text)]
    packed = b"".join(parts)
    ids = [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]
    want = theirs.encode(text, add_special_tokens=False).ids
    assert ids == want, text[:200]
    assert "".join(mine.decode(parts)) == theirs.decode(want, skip_special_tokens=False)


def test_random_texts_and_small_slices(both, monkeypatch):
    rng = random.Random(1)
    units = ["the", " ", "  ", "\n", "'", "s", "'re", "l", "é", "日", "՘", "Ᲊ", "\U00010940", "1", "٣", "!", "...", "<|endoftext|>", "<|", "\x85", " ", "\x00", "👍🏽", "a", "A", "\t", "—", "\x1c"]
    for size in (7, 11, 1 << 16):
        monkeypatch.setattr(b, "SLICE", size)
        for _ in range(3000):
            check(both, "".join(rng.choices(units, k=rng.randint(0, 30))))


def test_long_pieces_go_through_the_window(both, monkeypatch):
    mine, _ = both
    rng = random.Random(2)
    tokens = [t.decode() for t in mine.bytes_of.values() if t.isalpha() and t.isascii()]
    assert mine.lookahead < 5000
    for text in ("a" * 20000, "ab" * 9000, "!?" * 9000, " " * 9000 + "x", "".join(rng.choices(tokens, k=6000)), "".join(rng.choices("etaoinhs", k=30000))):
        check(both, text)


def test_tokens_before_the_lookahead_are_final():
    """On small made-up merge lists, more text never changes a token further back than the bound."""
    rng = random.Random(4)
    for _ in range(300):
        made, merges = [b"a", b"b", b"c"], []
        for _ in range(12):
            u, v = rng.choice(made), rng.choice(made)
            if u + v not in made:
                made.append(u + v)
                merges.append((u, v))
        bound = b.sufficient_lookahead(merges)

        def encode(text):
            parts = [bytes([c]) for c in text]
            for u, v in merges:
                i, out = 0, []
                while i < len(parts):
                    joined = parts[i : i + 2] == [u, v]
                    out.append(u + v if joined else parts[i])
                    i += 1 + joined
                parts = out
            return parts

        def ends(parts):
            at, out = 0, []
            for p in parts:
                at += len(p)
                out.append(at)
            return out

        for _ in range(40):
            text = bytes(rng.choices(b"abc", k=60))
            whole = ends(encode(text))
            for cut in range(bound, 60, 7):
                short = ends(encode(text[:cut]))
                assert [e for e in short if e <= cut - bound] == [e for e in whole if e <= cut - bound]


def test_stored_texts(both, sf_small):
    for (text,) in duckdb.sql(f"select text from '{sf_small}/documents.parquet'").fetchall():
        check(both, text)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (3, "x y", 3), (3, "x y", 3)], "doc_id long, text string, ids int")
    got = b.encode_texts(docs, FILE)
    assert sorted(r.n_tokens for r in got.collect()) == [0, 0, 2, 2]
    assert b.encode_texts(docs.limit(0), FILE).count() == 0

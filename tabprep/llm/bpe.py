"""Byte-level BPE encoding and decoding in bounded memory.

The tokenizer file fixes the result; this module is a streaming encoder for
it.  A text is read in slices.  The split pattern cuts a slice into pieces,
and a piece is encoded once the text after it can no longer change it.  Inside
a piece, merges near its right end could still change as more text arrives,
but only so far back: ``lookahead`` is that distance, computed from the merge
list.  Tokens further left are final, so a piece of any length is encoded
through a window of fixed size.

Decoding feeds the tokens' bytes through an incremental UTF-8 decoder, so a
character may be spread over several tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a text that are split at once.
SLICE = 1 << 16
#: Characters after a piece that can still change where it ends.
PIECE_LOOKAHEAD = 3
#: Pieces whose tokens are remembered, in each Python process.
REMEMBERED = 300_000
#: Rank and result of two tokens that no merge joins.
NO_MERGE = (1 << 40, -1)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a text more text can still change the tokens.

    More text can change the last token.  A merge (u, v) carries a change on to
    the left only where v begins at the leftmost changed boundary, so v begins
    with the left part of an earlier merge that carried it there.  The longest
    such chain, in order of the merges, plus the longest token bounds the reach.
    """
    left = {u + v: u for u, v in merges}
    reach: dict[bytes, int] = {}
    longest = 0
    for u, v in merges:
        begins, chain = v, 0
        while begins is not None:
            chain = max(chain, reach.get(begins, 0))
            begins = left.get(begins)
        reach[u] = max(reach.get(u, 0), chain + len(u))
        longest = max(longest, reach[u])
    return longest + max((len(t) for t in left), default=1)


class Pieces(dict):
    """Packed token ids of each piece seen; forgets all when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class StreamingBPE:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, spec: str):
        import regex
        from tokenizers import pre_tokenizers

        loaded = json.loads(spec)
        model, split = loaded["model"], loaded["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or loaded["normalizer"]:
            raise ValueError("the file doesn't hold a byte-level BPE tokenizer without normalisation")
        to_byte = byte_characters()
        raw = lambda token: bytes(to_byte[c] for c in token)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        vocab = model["vocab"]
        self.bytes_of = {i: raw(t) for t, i in vocab.items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in loaded["added_tokens"]}
        self.byte_ids = [vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        #: Rank and result of each merge, by the ids of its two tokens.
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.lookahead = sufficient_lookahead([(raw(a), raw(b)) for a, b in pairs])
        self.window = 4 * self.lookahead

        # Letters that only newer Unicode tables know count as the tokenizer's own tables have them.
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
        recent = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
        cut = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        unknown = "".join(c for c in recent if len(cut.pre_tokenize_str(f"!{c}")) == 1)
        self.newer = {*unknown}

        def pieces(newer: str):
            letter, number = rf"[\p{{L}}{newer}]", rf"[\p{{N}}{newer}]"
            other = rf"[^\s{letter}{number}]"
            return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}++| ?{number}++| ?{other}++|\s+(?!\S)|\s+").findall

        # Taking these letters out is slow, so it is done only where some stand.
        self.split_plain, self.split_newer = pieces(""), pieces(f"--[{unknown}]" if unknown else "")
        special = [regex.escape(t["content"]) for t in loaded["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.special_ids = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.pieces = Pieces(self._encode_piece)

    def _merge(self, ids: list[int]) -> list[int]:
        """Applies merges to a short list of tokens, best rank first and leftmost within a rank."""
        rank_of, none = self.merges.get, NO_MERGE
        ranks = [rank_of(p, none) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        data, out, at = piece.encode(), array("I"), 0
        while len(data) - at > self.window:
            ids = self._merge([self.byte_ids[b] for b in data[at : at + self.window]])
            stable = at + self.window - self.lookahead
            for i in ids:
                if at + len(self.bytes_of[i]) > stable:
                    break
                out.append(i)
                at += len(self.bytes_of[i])
        out.extend(self._merge([self.byte_ids[b] for b in data[at:]]))
        if sys.byteorder == "big":
            out.byteswap()
        return out.tobytes()

    def _split(self, text: str) -> list[str]:
        return self.split_plain(text) if self.newer.isdisjoint(text) else self.split_newer(text)

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        size, at = SLICE, 0
        while at < len(text):
            part = text[at : at + size]
            if at + size >= len(text):
                yield b"".join(map(self.pieces.__getitem__, self._split(part)))
                return
            # The last pieces may go on in the next slice; whatever ends well before the end is final.
            found = self._split(part)
            end = len(part)
            while found and end > len(part) - PIECE_LOOKAHEAD:
                end -= len(found.pop())
            if found:
                yield b"".join(map(self.pieces.__getitem__, found))
                at, size = at + end, SLICE
            else:
                size *= 2

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian unsigned 32-bit integers, a slice of the text at a time."""
        at = 0
        for m in self.special.finditer(text) if self.special else ():
            yield from self._encode_plain(text[at : m.start()])
            yield self.special_ids[m[0]].to_bytes(4, "little")
            at = m.end()
        yield from self._encode_plain(text[at:] if at else text)

    def decode(self, packed: Iterable[bytes]) -> Iterator[str]:
        """The text of packed ids, a part at a time; invalid bytes become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in packed:
            numbers = array("I", ids)
            if sys.byteorder == "big":
                numbers.byteswap()
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, numbers)))
        yield decoder.decode(b"", True)


@lru_cache(maxsize=2)
def streaming_bpe(spec: str) -> StreamingBPE:
    """One encoder for each tokenizer and Python process."""
    return StreamingBPE(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``ids`` and digests of ids and decoded text.

    ``ids`` is binary, little-endian unsigned 32-bit integers.  Null texts count
    as empty and give no tokens.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        bpe = streaming_bpe(spec.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                parts = [*bpe.encode(text.as_py() or "")]
                decoded = hashlib.sha256()
                for part in bpe.decode(parts):
                    decoded.update(part.encode())
                ids = b"".join(parts)
                rows.append((len(ids) // 4, ids, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            for at in range(0, len(rows), 1000):
                n, ids, sha, back = zip(*rows[at : at + 1000])
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + 1000], pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(sha), pa.array(back)], ["id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_report(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of ``documents``, with digests that show whether the texts survive the round trip."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(tokenizer_folder)).drop("ids")

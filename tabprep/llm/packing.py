"""Packs token sequences into as few training sequences as best-fit can, planned on lengths alone.

A plan needs to know how many pieces have each length, not which ones.  So the
pieces are counted by length, and best-fit places whole counts: all pieces of
one length that go into equally full sequences are one step.  The plan's size
depends on the sequence length, never on the number of documents.  Then every
piece takes the planned place of its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.storage import save

#: Tokens of a sequence.
SEQUENCE = 2048
#: Words whose tokens each Python process remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 1_000_000, 64
#: Pieces of one length that are ranked in one group.
RANKED = 50_000


class WordTokens(dict):
    """Packed token ids of texts without blanks; forgets all when full."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.update({w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, encoded)})

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit integers.

        The tokenizer drops white space and no token spans it, so a text's tokens
        are those of its parts between blanks and line breaks.
        """
        words = text.replace("\n", " ").split(" ")
        if len(self) > REMEMBERED:
            self.clear()
        if unknown := [w for w in {*words} if w not in self]:
            self.learn(unknown)
        ids = b"".join(map(self.__getitem__, words))
        for long in unknown:
            if len(long) > REMEMBERED_LENGTH:
                del self[long]
        return ids


@lru_cache(maxsize=2)
def word_tokens(spec: str) -> WordTokens:
    """One encoder for each tokenizer and Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark shares out the cores
    return WordTokens(spec)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, size: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and an end token, cut into pieces of at most ``size`` tokens.

    Columns: the id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and
    ``ids`` (little-endian unsigned 32-bit integers).  Null texts count as empty
    and give one piece with the end token alone.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        tokens = word_tokens(spec.value)
        names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part), part))
                if len(rows) >= 2000 or at == len(batch) - 1:
                    at_, *columns = zip(*rows)
                    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at_)), *map(pa.array, columns, kinds)], names)
                    rows = []

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary").withColumnRenamed("id", id_col)


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each where it fits best.

    A step ``(length, first, pieces, sequence, each, offset)`` says that the pieces
    of this length with ranks from ``first`` on go ``each`` to a sequence, from
    ``sequence`` and ``offset`` on.  The result is that of best-fit piece by piece:
    once a piece has gone into the fullest sequence that takes it, that sequence is
    fuller still and takes the next one of the same length, if it can.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence and number of sequences
    steps, sequences = [], 0

    def fill(length: int, first: int, pieces: int, free: int, sequence: int, each: int) -> None:
        steps.append((length, first, pieces, sequence, each, size - free))
        room[free - each * length].append((sequence, pieces // each))

    for length in sorted(counts, reverse=True):
        left, first = counts[length], 0
        for free in range(length, size + 1):
            while left and room.get(free):
                each = free // length
                sequence, number = room[free].pop()
                full = min(number, left // each)
                rest = left - full * each if full < number else 0  # fewer than fill one more sequence
                if full:
                    fill(length, first, full * each, free, sequence, each)
                if rest:
                    fill(length, first + full * each, rest, free, sequence + full, rest)
                if number > full + bool(rest):
                    room[free].append((sequence + full + bool(rest), number - full - bool(rest)))
                first, left = first + full * each + rest, left - full * each - rest
            if not left:
                break
        each = size // length
        for pieces, per in ((left - left % each, each), (left % each, left % each)):
            if pieces:
                fill(length, first, pieces, size, sequences, per)
                first, sequences = first + pieces, sequences + pieces // per
    return steps


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in sequences of ``size`` tokens.

    ``pieces`` must read the same each time, as a written table does, and have a
    ``length`` from 1 to ``size``.  ``order`` names the columns that rank pieces of
    one length; rows equal in all of them may swap places.  A length that very many
    pieces share is ranked in groups of about ``RANKED``, chosen by hash.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row for each length at most
    steps = spark.createDataFrame(plan(counts, size), "length long, first long, pieces long, sequence long, each long, begin long")
    groups = F.create_map(*[F.lit(x) for n, c in counts.items() if c > RANKED for x in (n, -(-c // RANKED))]) if max(counts.values(), default=0) > RANKED else None
    group = F.pmod(F.xxhash64(*order), F.coalesce(groups[F.col("length")], F.lit(1))) if groups is not None else F.lit(0)
    grouped = pieces.withColumn("_group", group.cast("long"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    ranked = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    ranked = ranked.join(starts, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few steps for each length, however many pieces there are.
    steps = F.broadcast(steps.withColumnRenamed("length", "_length"))
    placed = ranked.join(steps, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("first") + F.col("pieces")))
    nth = F.col("_rank") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("begin") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, size: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of all pieces of ``docs`` in as few sequences as best-fit needs.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; a piece is known by its id and number, so its
    ids can be joined from ``token_pieces``.  Repeated rows are documents of their
    own, null ids stay null, and an empty table gives no rows.
    """
    pieces = save(token_pieces(docs, tokenizer_file, end_id, size, id_col, text_col).drop("ids"), "token-pieces")
    return pack(pieces, [id_col, "piece", "ids_crc32"], size).select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packing_report(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` goes when they are packed for training."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)

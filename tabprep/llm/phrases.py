"""Finds phrases whose words stand together more often than chance has it.

Every run of words is known by a fingerprint, a polynomial in its bytes as
Rabin and Karp use it: one pass of prefix sums gives the fingerprints of all runs
of a text at once.  Counting takes three scans of the texts:

1. The fingerprints of single words and pairs are counted.  Those that are
   frequent mark bits of a filter of fixed size.
2. Runs that pass the filter are counted with a pointer to a document that holds
   them.  A longer run passes if all its pairs do, since it is no more frequent
   than they are.
3. The documents pointed at are read again.  Only frequent runs become text.

Two different runs can share a fingerprint.  A second one, by another modulus, is
counted along, so such runs stay apart; the text found must give both.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.storage import save

#: Bytes of text whose runs are hashed at once; a longer text is hashed whole.
SLICE = 1 << 19
#: Bits of the filter; with more frequent runs than bits it lets more pass, and results stay the same.
FILTER_BITS = 26
#: Modulus of the second fingerprint.
PRIME = np.uint64((1 << 31) - 1)
#: Odd, so it has an inverse among 64-bit integers.
BASE, PRIME_BASE = 0x9E3779B97F4A7C15, 1_103_515_245
MASK = (1 << 64) - 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte, A-Z as a-z: its kind (0 word, 1 blank, 2 end of a piece), and a random number."""
    kinds = np.zeros(256, np.uint8)
    kinds[[0x20, 0x09]] = 1
    kinds[[*b".,;:!?\n\x0b\x0c\r"]] = 2
    return kinds, np.random.default_rng(11).integers(1, int(PRIME), 256, dtype=np.uint64)


class _Powers:
    """Powers of a base and of its inverse, as many as the longest text so far needs."""

    def __init__(self, base: int, modulus: int):
        self.steps = [(base, modulus), (pow(base, -1, modulus), modulus)]
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        for i, (base, modulus) in enumerate(self.steps):
            table = self.tables[i]
            while len(table) < n:
                more = table * np.uint64(pow(base, len(table), modulus))
                table = np.concatenate([table, more if modulus == 1 << 64 else more % np.uint64(modulus)])
            self.tables[i] = table
        return self.tables


_WRAPPING, _PRIME = _Powers(BASE, 1 << 64), _Powers(PRIME_BASE, int(PRIME))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """The runs of 0 to ``longest`` words in some texts, by fingerprint.

    ``texts`` and ``langs`` are Arrow strings without nulls.  The run of no words
    stands once for each word, so its count is a language's number of words.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        kinds, numbers = _tables()
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
        kind = kinds[data]
        word = kind == 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], word])[: len(data)] & ~edge[:-1]
        starts = np.flatnonzero(word & ~before)
        ends = np.flatnonzero(word & ~(np.concatenate([word[1:], [False]])[: len(data)] & ~edge[1:])) + 1
        self.doc = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(kind == 2)[starts] + self.doc if len(starts) else starts
        # One blank stays between words, so that a run is a stretch of bytes.
        kept = word | before
        place = np.cumsum(kept) - 1
        self.text = np.where(word, data, 0x20).astype(np.uint8)[kept]
        self.starts, self.ends = place[starts], place[ends - 1] + 1
        self.together = lambda n: np.flatnonzero(piece[: len(piece) - n + 1] == piece[n - 1 :]) if len(piece) >= n else piece[:0]

        values = numbers[self.text]
        up, self.down = _WRAPPING.upto(len(values) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
        self.values = values
        names = langs.dictionary_encode()
        own = np.array([hash_text(x) for x in names.dictionary.to_pylist()], np.uint64)
        self.lang = own[names.indices.to_numpy()[self.doc]] if len(starts) else np.zeros(0, np.uint64)

    def fingerprints(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each run of ``n`` words."""
        if n == 0:
            return np.arange(len(self.starts)), _mixed(self.lang)
        first = self.together(n)
        a, b = self.starts[first], self.ends[first + n - 1]
        return first, _mixed((self.sums[b] - self.sums[a]) * self.down[a] + self.lang[first])

    def checks(self, n: int, first: np.ndarray) -> np.ndarray:
        """The second fingerprint of runs of ``n`` words."""
        lang = self.lang[first] % PRIME
        if n == 0:
            return lang.astype(np.int32)
        if not hasattr(self, "prime_sums"):
            up, self.prime_down = _PRIME.upto(len(self.values) + 1)
            self.prime_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values * up[: len(self.values)] % PRIME, dtype=np.uint64) % PRIME])
        a, b = self.starts[first], self.ends[first + n - 1]
        return (((self.prime_sums[b] + PRIME - self.prime_sums[a]) % PRIME * self.prime_down[a] + lang) % PRIME).astype(np.int32)


def hash_text(text: str) -> int:
    return reduce(lambda h, b: (h ^ b) * 0x100000001B3 & MASK, text.encode(), 0xCBF29CE484222325)


def _slices(batches, most: int):
    """Parts of the batches with about ``most`` bytes of text, and their runs."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // most
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, Runs(part.column("text"), part.column("lang"))


def _count_short(batches, most: int):
    for _, runs in _slices(batches, most):
        found, counts = np.unique(np.concatenate([runs.fingerprints(n)[1] for n in (1, 2)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["run", "n"])


def _passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    at = runs >> np.uint64(65 - (8 * len(bits)).bit_length())
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_bits(counts: DataFrame, least: int) -> np.ndarray:
    """A filter with a bit set for each ``run`` (a 64-bit hash) that ``counts`` has at least ``least`` times.

    What reaches the driver is the filter, 2 ** ``FILTER_BITS`` bits at most.
    """
    frequent = counts.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = frequent.select(F.shiftrightunsigned("run", 64 - FILTER_BITS).alias("bit"))
    words = bit.groupBy(F.expr("shiftright(bit, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
    bits, rows = np.zeros(1 << (FILTER_BITS - 6), np.int64), words.toArrow()
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.astype("<i8").view(np.uint8)


def _count_frequent(batches, most: int, longest: int, bits: np.ndarray):
    """Counts of the runs that pass the filter, each with the key of a document that holds it."""
    for part, runs in _slices(batches, most):
        keys = part.column("key").to_numpy()
        first, pairs = runs.fingerprints(2)
        frequent_pair = np.zeros(len(runs.starts), bool)
        frequent_pair[first] = _passes(bits, pairs)
        found = []
        for n in range(longest + 1):
            first, run = runs.fingerprints(n)
            used = _passes(bits, run) if n == 1 else np.ones(len(first), bool)
            for i in range(n - 1):
                used &= frequent_pair[first + i]
            found.append((run[used], runs.checks(n, first[used]), first[used]))
        run, check, first = map(np.concatenate, zip(*found))
        order = np.argsort(run, kind="stable")
        run, check, first = run[order], check[order], first[order]
        new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (check[1:] != check[:-1])])[: len(run)])
        columns = [run[new].view(np.int64), check[new], np.diff(np.append(new, len(run))), keys[runs.doc[first[new]]]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["run", "check", "n", "key"])


def _read_asked(batches, most: int, longest: int):
    """The text of the runs that each document is asked for."""
    for part, runs in _slices(batches, most):
        asked = part.column("asked").flatten()
        run, check, f = (asked.field(c).to_numpy() for c in ("run", "check", "f"))
        wanted = dict(zip(zip(run.tolist(), check.tolist()), f.tolist()))
        langs, text, rows = part.column("lang").to_pylist(), runs.text.tobytes(), []
        for n in range(longest + 1):
            first, own = runs.fingerprints(n)
            own = own.view(np.int64)
            hit = np.flatnonzero(np.isin(own, run))
            first, own = first[hit], own[hit]
            check = runs.checks(n, first)
            order = np.lexsort((check, own))
            first, own, check = first[order], own[order], check[order]
            new = np.concatenate([[True], (own[1:] != own[:-1]) | (check[1:] != check[:-1])])[: len(own)]
            for i, *known in zip(first[new].tolist(), own[new].tolist(), check[new].tolist()):
                if count := wanted.get(tuple(known)):
                    phrase = text[runs.starts[i] : runs.ends[i + n - 1]].decode() if n else ""
                    rows.append((langs[runs.doc[i]], phrase, count))
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["lang", "phrase", "f"])


def frequent_runs(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of each run of up to ``longest`` words that occurs ``least`` times or more in a language.

    Words are joined by one blank.  The empty phrase has the number of all words.
    ``docs`` has ``key``, ``lang`` and ``text``, none null, and must read the same
    each time.
    """
    most = SLICE
    counts = docs.select("lang", "text").mapInArrow(lambda x: _count_short(x, most), "run long, n long")
    bits = docs.sparkSession.sparkContext.broadcast(frequent_bits(counts, least))
    counted = docs.select("key", "lang", "text").mapInArrow(lambda x: _count_frequent(x, most, longest, bits.value), "run long, check int, n long, key long")
    frequent = counted.groupBy("run", "check").agg(F.sum("n").alias("f"), F.min("key").alias("key")).where(F.col("f") >= least)
    # A document is asked for no more runs than it has.
    asked = frequent.groupBy("key").agg(F.collect_list(F.struct("run", "check", "f")).alias("asked"))
    found = docs.join(asked, "key").select("lang", "text", "asked").mapInArrow(lambda x: _read_asked(x, most, longest), "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.first("f").alias("f"))  # a row that is stored twice is read twice


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language, by how firmly they hold together.

    Only A-Z are lower-cased.  ``.,;:!?`` and line breaks end a piece of text, and
    phrases lie within pieces.  A phrase counts if it occurs at least ``least``
    times.  Cut after any of its words it has a score of a million times
    ``a * a / (l * r)``, rounded down, of its own count and those of the parts; the
    lowest such score counts, the first cut among equals.  A phrase goes if a longer
    one around it has at least ``covered`` per cent of its count.  Equal scores are
    ranked by count, then by text.

    Columns: ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.  Null texts count as empty,
    repeated rows as texts of their own.  An empty table gives no rows.  Other
    columns are not read, except to tell documents apart.
    """
    text, lang = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    plain = docs.select(F.xxhash64(*[F.col(f"`{f.name}`") for f in docs.schema if f.dataType.typeName() != "map"]).alias("key"), lang.alias("lang"), text.alias("text"))
    runs = save(frequent_runs(plain, longest, least).withColumn("words", F.split("phrase", " ")), "frequent-phrases")
    counts = runs.select("lang", "phrase", "f")
    joined = lambda words, a, n: F.array_join(F.slice(words, a, n), " ")

    phrases = runs.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": joined("words", 1, F.col("k")), "right": joined("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    # Products may pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    # Each phrase's parts of two words or more, with the phrase's own count.
    starts = lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: joined("words", i, n))
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), starts))
    around = phrases.where(F.size("words") > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))  # a row for each language
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def collocation_report(spark, folder: str) -> DataFrame:
    """The phrases of each language of ``documents`` that hold together best."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))

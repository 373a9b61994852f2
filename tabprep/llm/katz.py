"""Score texts with a Katz backoff model of word pairs.

A word that followed another in training has the pair's count, discounted by
Good-Turing, over the count of the word before.  What the discounts free goes
to the words never seen there, in proportion to their own discounted counts;
exactly normalised weights make each word's followers sum to 1.  Words that
training lacks count as one unknown word.  Every text ends with a boundary,
which also stands before its first word.

Words travel as 64-bit hashes.  A text's tokens meet the training counts of
their pairs in one shuffle by the word: all pairs of a word, from all texts,
are in one group, so its count is known there.  Words that make up more than
one in ``COMMON`` tokens, or more than a quarter of a group, are counted before,
so their pairs can be spread over all groups and no group grows with the corpus.
Pairs that are as common are counted before as well, and each one's occurrences
are spread.  A text
sends a pair once, with the number of further occurrences if there are any.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.storage import save
from tabprep.llm.toxicity import held_out

BOUNDARY = 0
#: Largest count that is discounted.
DISCOUNTED = 5
#: Tokens that each history, and the words as a whole, keep for what was never seen, besides the discounts.
SPARE = 0.1
COMMON = 1000
#: Tokens and texts that a task sorts at once, and tokens in a group.
TOKENS, TEXTS, GROUP = 1 << 21, 1 << 15, 3 << 20
#: Tokens of a group that are unpacked at once, besides their distinct pairs.
PLACES = 1 << 18
#: Rows that a group returns at once.
ROWS = 100_000
PACKED = ("words", "pairs", "befores", "places", "texts", "repeated", "further")


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each lower-cased word of a UTF-8 text, and the boundary after them."""
    words = text.lower().split()  # bytes change and split at ASCII characters only
    found = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(1)), np.uint64, len(words))
    return np.append(found, np.uint64(BOUNDARY)).view(np.int64)


def discounts(n: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``DISCOUNTED``, from how many things have counts 1, 2, ...

    Where these numbers give no factor between 0 and 1, as in small corpora, a
    fixed part of a count is taken off instead.
    """
    r, n = np.arange(1, DISCOUNTED + 1), np.maximum(np.array(n, float), 1e-9)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
    with np.errstate(all="ignore"):
        factors = ((r + 1) * n[1:] / n[:-1] / r - rest) / (1 - rest)
    fixed = 1 - n[0] / (n[0] + 2 * n[1]) / r
    good = np.isfinite(factors) & (factors > 0) & (factors < 1)
    return np.append(1.0, factors if good.all() else np.clip(fixed, 0.05, 1))


def _counted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def _how_many(count: str) -> list:
    """Aggregates: the number of rows with counts 1, 2, ..."""
    return [F.count_if(F.col(count) == r).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    if not len(sorted_columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.r_[True, reduce(np.logical_or, (c[1:] != c[:-1] for c in sorted_columns))])


def _among(values: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Whether each value is one of a few; takes less memory than sorting both together."""
    if not len(few):
        return np.zeros(len(values), bool)
    few = np.sort(few)
    return few[np.minimum(np.searchsorted(few, values), len(few) - 1)] == values


def _pair_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return words ^ (before * 31)


def _learnt_words(batches) -> Iterator[np.ndarray]:
    """Words of the training texts, for some texts at a time."""
    held, size = [], 0
    for batch in batches:
        for text, learn in zip(batch.column("text"), batch.column("learn").to_pylist()):
            if learn:
                held.append(word_hashes(text.as_py() or b""))
                size += len(held[-1])
            if size > TOKENS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _count_words(batches):
    """Counts of training words."""
    for words in _learnt_words(batches):
        words, n = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])


def _count_pairs(batches, common: np.ndarray):
    """Counts of training pairs whose words are both common."""
    for words in _learnt_words(batches):
        before, known = np.roll(words, 1), _among(words, common)
        both = known & np.roll(known, 1)
        words, before = words[both], before[both]
        _, first, n = np.unique(_pair_keys(words, before), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words[first]), pa.array(before[first]), pa.array(n)], ["word", "before", "n"])


def _pack(texts: list[tuple[np.ndarray, bool, pa.Scalar]], first: int, groups: int, common: np.ndarray, common_pairs: np.ndarray) -> pa.RecordBatch:
    """Tokens of some texts, sorted and packed: one row for each group of words, the first also with the texts' ids.

    Empties ``texts``, so that its tokens don't take memory twice.
    """
    ids = pa.array([i.as_py() for *_, i in texts], texts[0][2].type)
    words = np.concatenate([t for t, *_ in texts])
    number = np.repeat((np.arange(len(texts)) * 2 + [learn for _, learn, _ in texts]).astype("<u2"), [len(t) for t, *_ in texts])
    texts.clear()
    before = np.roll(words, 1)  # every text ends with the boundary, so the first word has it before it
    mixed = np.where(_among(words, common), _pair_keys(words, before), words)
    elsewhere = xxhash.xxh64_intdigest(first.to_bytes(8, "little")) >> 1  # common pairs go to another group from each row of texts
    mixed = np.where(_among(mixed, common_pairs), mixed + elsewhere, mixed).view(np.uint64)
    group = (((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(groups)).astype(np.int32)
    del mixed
    order = np.argsort(group, kind="stable").astype(np.int32)
    group, words, before, number = group[order], words[order], before[order], number[order]
    del order
    rows = []
    ends = np.append(_starts(group), len(group))
    for a, b in zip(ends[:-1], ends[1:]):
        order = np.lexsort((before[a:b], words[a:b]))  # keeps a pair's texts in order
        w, f, t = words[a:b][order], before[a:b][order], number[a:b][order]
        once = _starts(w, f, t)
        further = np.diff(once, append=b - a).astype("<u4") - np.uint32(1)
        w, f, t = w[once], f[once], t[once]
        pairs = _starts(w, f)
        of_word = _starts(w[pairs])
        repeated = np.flatnonzero(further)
        rows.append((
            int(group[a]), first,
            w[pairs][of_word].tobytes(), np.diff(of_word, append=len(pairs)).astype("<u4").tobytes(),
            f[pairs].tobytes(), np.diff(pairs, append=len(w)).astype("<u4").tobytes(), t.tobytes(),
            repeated.astype("<u4").tobytes(), further[repeated].tobytes(),
        ))
    kinds = (pa.int32(), pa.int64(), *repeat(pa.binary(), len(PACKED)))
    told = pa.array([ids.to_pylist()] + [None] * (len(rows) - 1), pa.list_(ids.type))
    return pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(zip(*rows), kinds)), told], ["part", "first", *PACKED, "ids"])


SUMS = ["n_tokens", "n_known", "base", "score", *(f"seen{r}" for r in range(1, DISCOUNTED + 1))]
FOUND = "text long, word long, before long, n long, word_n long, sums array<double>"


def _joined(packed: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.column(column).to_pylist()), kind)


def _places(packed: pa.Table) -> tuple[np.ndarray, ...]:
    """Where the packed pairs stand.

    Returns the texts; for each place its text among these and 1 if it is learnt
    from; how many places each pair has; and which places stand for how many
    further occurrences.
    """
    number = _joined(packed, "texts", "<u2")
    ends = np.cumsum([b.as_buffer().size // 2 for b in packed.column("texts")])
    # Texts are numbered from each packed row's first one on.
    held = np.maximum.reduceat(number, np.append(0, ends[:-1])) // 2 + np.int64(1)
    begins = np.cumsum(held) - held
    texts = np.repeat(packed.column("first").to_numpy() - begins, held) + np.arange(held.sum())
    text = (number >> 1) + np.repeat(begins.astype(np.int32), np.diff(ends, prepend=0))
    repeated = _joined(packed, "repeated", "<u4") + np.repeat(np.append(0, ends[:-1]), [b.as_buffer().size // 4 for b in packed.column("repeated")])
    return texts, text, number & 1, _joined(packed, "places", "<u4").astype(np.int32), repeated, _joined(packed, "further", "<u4").astype(np.int64)


def _learnt(packed: pa.Table) -> np.ndarray:
    """Training tokens of each packed pair."""
    _, _, learn, places, repeated, further = _places(packed)
    ends = np.cumsum(places, dtype=np.int64)
    learnt = np.add.reduceat(learn, ends - places, dtype=np.int32)
    np.add.at(learnt, np.searchsorted(ends, repeated, "right"), further * learn[repeated])
    return learnt


def _score(packed: pa.Table, unigram, common: dict[int, int], common_pairs: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Counts pairs and sums what the texts' tokens give.

    Returns pairs but the common ones (``word``, ``before``, their training count
    ``n`` and that of the word), sums for each text, each text's pairs that training lacks (``text``,
    ``before``, ``n`` tokens), and texts' ids.
    """
    sizes = np.cumsum([b.as_buffer().size // 2 for b in packed.column("texts")])
    begins = _starts(sizes // PLACES)
    parts = [packed.slice(a, b - a) for a, b in zip(begins, np.append(begins[1:], len(sizes)))]
    learnt = np.concatenate([_learnt(p) for p in parts])
    before = _joined(packed, "befores", "<i8")
    word = np.repeat(_joined(packed, "words", "<i8"), _joined(packed, "pairs", "<u4"))
    order = np.lexsort((before, word)).astype(np.int32)
    word = word[order]
    before = before[order]
    starts = _starts(word, before)
    word = word[starts]
    before = before[starts]
    n = np.add.reduceat(learnt[order], starts, dtype=np.int64)
    del learnt
    pair = np.empty(len(order), np.int32)
    pair[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order)))
    del order, starts
    spread = np.flatnonzero(_among(_pair_keys(word, before), np.array([*common_pairs], np.int64)))
    n[spread] = [common_pairs[k] for k in _pair_keys(word[spread], before[spread]).tolist()]
    starts = _starts(word)
    word_n = np.repeat([common.get(w, c) for w, c in zip(word[starts].tolist(), np.add.reduceat(n, starts).tolist())], np.diff(starts, append=len(word)))

    own_pairs = n > 0
    own_pairs[spread] = False

    fields = [*(pa.field(c, pa.int64()) for c in ("text", "word", "before", "n", "word_n")), pa.field("sums", pa.list_(pa.float64())), pa.field("id", packed.schema.field("ids").type.value_type)]

    def rows(count: int, **columns) -> Iterator[pa.RecordBatch]:
        for at in range(0, count, ROWS):
            part = {c: v[at : at + ROWS] for c, v in columns.items()}
            yield pa.RecordBatch.from_arrays([pa.array(part[f.name], f.type) if f.name in part else pa.nulls(min(ROWS, count - at), f.type) for f in fields], [f.name for f in fields])

    for at in range(0, len(n), PLACES):
        kept = at + np.flatnonzero(own_pairs[at : at + PLACES])
        yield from rows(len(kept), word=word[kept], before=before[kept], n=n[kept], word_n=word_n[kept])
    del word, own_pairs

    for part in parts:
        texts, text, _, places, repeated, further = _places(part)
        mine, pair = pair[: len(places)], pair[len(places) :]
        count, word_count = n[mine], word_n[mine]
        # Every token gives its own part, and as the word before the next token that one's denominator.
        own = np.where(count > 0, np.log10(np.maximum(count, 1)), unigram(word_count)) - np.where(word_count > 0, np.log10(word_count + SPARE), 0)
        gives = {"n_tokens": np.ones(len(mine)), "n_known": word_count > 0, "base": np.log10(word_count + 0.1), "score": own}
        gives |= {f"seen{r}": count == r for r in range(1, DISCOUNTED + 1)}

        def by_text(given: np.ndarray) -> np.ndarray:
            given = np.repeat(given, places)
            return np.bincount(text, given, len(texts)) + np.bincount(text[repeated], given[repeated] * further, len(texts))

        sums = np.stack([by_text(gives[c]) for c in SUMS], 1)
        some = np.flatnonzero(sums[:, 0])
        yield from rows(len(some), text=texts[some], sums=[*sums[some]])

        unseen = np.repeat(count == 0, places)
        new, again = np.flatnonzero(unseen), unseen[repeated]
        new_n = np.ones(len(new), np.int64)
        new_n[np.searchsorted(new, repeated[again])] += further[again]
        yield from rows(len(new), text=texts[text[new]], before=np.repeat(before[mine], places)[new], n=new_n)
    for first, ids in zip(packed.column("first").to_pylist(), packed.column("ids")):
        if ids.is_valid:
            yield from rows(len(ids), text=np.arange(first, first + len(ids)), id=ids.as_py())


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text of ``docs``, by a model of those for which ``learn`` holds.

    Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens whose word training
    has), ``train_tokens``, ``base_score`` (single words, 0.1 added to each count)
    and ``score``.  Null texts count as empty and have one token.  Repeated rows
    and null ids give a row each.  With no training text all words are unknown.
    Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).cast("string").cast("binary").alias("text"))
    words = save(source.select("text", "learn").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = words.select(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words"), *_how_many("n")).first()
    tokens = total["tokens"]
    most = min(tokens / COMMON, GROUP / 4)
    common = {r.word: r.n for r in words.where(F.col("n") > most).collect()}  # fewer than COMMON, or than four for each group
    common_words = np.array([*common], np.int64)
    counted = source.select("text", "learn").mapInArrow(lambda batches: _count_pairs(batches, common_words), "word long, before long, n long")
    often = counted.groupBy("word", "before").agg(F.sum("n").alias("n")).where(F.col("n") > most).collect()  # as few
    keys = _pair_keys(np.array([r.word for r in often], np.int64), np.array([r.before for r in often], np.int64))
    common_pairs = {k: r.n for k, r in zip(keys.tolist(), often)}
    factors = discounts(total[2:])
    freed = sum((1 - factors[r]) * r * total[f"n{r}"] for r in range(1, DISCOUNTED + 1))

    def unigram(counts: np.ndarray) -> np.ndarray:
        return np.log10(np.where(counts > 0, _counted(counts, factors), freed + SPARE) / (tokens + SPARE))

    groups = max(1, -(-tokens // GROUP))

    def pack(batches):
        first = TaskContext.get().partitionId() << 36
        held, size = [], 0
        for batch in batches:
            for text, learn, name in zip(batch.column("text"), batch.column("learn").to_pylist(), batch.column("id")):
                held.append((word_hashes(text.as_py() or b""), learn, name))
                size += len(held[-1][0])
                if size > TOKENS or len(held) == TEXTS:
                    at, first, size = first, first + len(held), 0
                    yield _pack(held, at, groups, common_words, keys)
        if held:
            yield _pack(held, first, groups, common_words, keys)

    kind = source.schema["id"].dataType.simpleString()
    packed = source.mapInArrow(pack, f"part int, first long, {', '.join(f'{c} binary' for c in PACKED)}, ids array<{kind}>")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score(pa.Table.from_batches(batches), unigram, common, common_pairs)

    found = save(packed.groupBy("part").applyInArrow(score, f"{FOUND}, id {kind}"), "word-pairs")
    told = docs.sparkSession.createDataFrame([(r.word, r.before, r.n, common[r.word]) for r in often], "word long, before long, n long, word_n long")
    pairs = found.where("word is not null").select(*told.columns).unionByName(told)
    pair_factors = discounts(pairs.select(*_how_many("n")).first())

    # What each history keeps for words that never followed it, over the share of those words.
    discounted = lambda n, f: reduce(lambda rest, r: F.when(n == r, r * float(f[r])).otherwise(rest), range(1, DISCOUNTED + 1), n.cast("double"))
    free = F.sum(F.col("n") - discounted(F.col("n"), pair_factors)) + SPARE
    others = 1 - F.sum(discounted(F.col("word_n"), factors)) / (tokens + SPARE)
    weights = save(pairs.groupBy("before").agg(F.log10(free / others).alias("weight")), "backoff-weights")

    new = found.where("word is null and before is not null").groupBy("text", "before").agg(F.sum("n").alias("n"))
    backed = new.join(weights, "before").select("text", (F.col("n") * F.col("weight")).alias("score"))
    sums = found.where("sums is not null").select("text", *(F.col("sums")[i].alias(c) for i, c in enumerate(SUMS))).unionByName(backed, allowMissingColumns=True).groupBy("text").agg(*(F.sum(c).alias(c) for c in SUMS))
    seen = reduce(add, (F.col(f"seen{r}") * float(np.log10(pair_factors[r])) for r in range(1, DISCOUNTED + 1)))
    named = found.where("text is not null and n is null and sums is null").select("text", "id")
    return named.join(sums, "text").select(
        F.col("id").alias(id_col),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (total["words"] + 1)))).alias("base_score"),
        (F.col("score") + seen).alias("score"),
    )


def language_model_report(spark, folder: str) -> DataFrame:
    """Scores of all ``documents`` by a model of nine tenths of them."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), held_out(parts=10)
    scored = score_texts(docs, ~kept)
    return scored.withColumn("held_out", kept)

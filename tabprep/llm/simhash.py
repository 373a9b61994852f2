"""Near-duplicates by SimHash, linked where two balls of variants meet.

A text's fingerprint has a bit set if most hashes of its word shingles have
it.  Two texts link if their fingerprints differ in at most ``max_bits`` bits.
To find these pairs without comparing all, every fingerprint emits each
variant of itself within half that radius; fingerprints that share a variant
meet in the same group and their distance is checked.

For an odd radius r = 2a + 1, variants with up to a changed bits find all
pairs at distance 2a.  At distance r one of the two has an even number of set
bits, so only such fingerprints also emit variants with a + 1 changed bits.
Of r differing bits, a + 1 lie in the same half of the word, so those variants
change bits of one half only.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.components import smallest_ids
from tabprep.llm.storage import save

SEED = 42
#: Shingles hashed at once, fingerprints whose variants are made at once, variants in a group.
SHINGLES, FINGERPRINTS, GROUP = 1 << 16, 4096, 1 << 18
#: Fingerprints whose variants one task emits, about 5 kB each.
EMITTED = 1 << 14


def text_fingerprint(text: bytes, words: int) -> int:
    """SimHash of a UTF-8 text's shingles of ``words`` lower-cased words; 0 if there are none."""
    tokens = text.lower().split()  # bytes change and split at ASCII characters only
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    set_bits, total = np.zeros(64, np.int64), 0
    while (part := np.fromiter(islice(hashes, SHINGLES), "<u8")).size:
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += part.size
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def variant_masks(max_bits: int) -> tuple[np.ndarray, int]:
    """Bits that variants change, fewest first, and how many of the masks all fingerprints use."""
    near = max_bits // 2
    mask = lambda bits: sum(1 << b for b in bits)
    common = [mask(c) for n in range(near + 1) for c in combinations(range(64), n)]
    halves = [range(32), range(32, 64)] if max_bits % 2 else []
    return np.array(common + [mask(c) for half in halves for c in combinations(half, near + 1)], np.uint64), len(common)


def _emit(fingerprints: np.ndarray, max_bits: int, groups: int):
    """Variants and mask numbers of some fingerprints, as one pair of packed arrays for each group."""
    masks, common = variant_masks(max_bits)
    even = np.bitwise_count(fingerprints) % 2 == 0
    sets = [(fingerprints, 0, common), (fingerprints[even], common, len(masks))]
    variants = np.concatenate([(f[:, None] ^ masks[None, a:b]).ravel() for f, a, b in sets])
    used = np.concatenate([np.tile(np.arange(a, b, dtype=np.uint16), len(f)) for f, a, b in sets])
    group = ((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(groups + 1))
    variants, used = variants[order], used[order]
    for g in np.flatnonzero(np.diff(ends)):
        yield int(g), variants[ends[g] : ends[g + 1]].tobytes(), used[ends[g] : ends[g + 1]].tobytes()


def _meet(variants: np.ndarray, used: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints that share a variant: all to the one with fewest changes.

    If that one changed at most half the radius, all others are in reach of it;
    if not, other groups link whatever is near here.
    """
    masks, _ = variant_masks(max_bits)
    order = np.argsort(variants)
    same = variants[order][1:] == variants[order][:-1]
    shared = order[np.r_[same, False] | np.r_[False, same]]
    shared = shared[np.lexsort((used[shared], variants[shared]))]
    variants, origin = variants[shared], variants[shared] ^ masks[used[shared]]
    first = np.r_[True, variants[1:] != variants[:-1]] if len(variants) else np.zeros(0, bool)
    centre = origin[first][np.cumsum(first) - 1]
    links = np.stack([origin, centre], 1)[(origin != centre) & (np.bitwise_count(origin ^ centre) <= max_bits)]
    return np.unique(np.sort(links, 1), axis=0)


def near_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Within a group of mutual neighbours not every pair is a row, but every pair
    is connected.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5")
    distinct = save(fingerprints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    masks, common = variant_masks(max_bits)
    number = distinct.count()
    groups = max(1, number * (common + len(masks)) // 2 // GROUP)
    # A fingerprint is small, but its variants are not: deal them out by their number, not by the size of files.
    dealt = distinct.repartition(max(1, -(-number // EMITTED)), "fingerprint")

    def spread(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), FINGERPRINTS):
                rows = [*_emit(values[at : at + FINGERPRINTS], max_bits, groups)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "variants", "used"])

    def meet(table: pa.Table) -> pa.Table:
        joined = lambda c, kind: np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
        links = _meet(joined("variants", np.uint64), joined("used", np.uint16), max_bits).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return dealt.mapInArrow(spread, "part int, variants binary, used binary").groupBy("part").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id among all texts that links reach.  Null
    texts count as empty; texts without words have fingerprint 0 and link like
    any other.  Rows with a null id take part, but a null is never the smallest
    id unless there is no other.  Other columns are not read.
    """

    def run(batches):
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py() or b"", words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    hashed = save(source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long"), "simhashes")
    nodes = hashed.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("first"))
    ids = smallest_ids(nodes, near_fingerprints(hashed, max_bits)).withColumnRenamed("node", "fingerprint")
    return hashed.join(ids, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """The near-duplicate group of each of ``documents``, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).select("doc_id", "fingerprint", "component_id")

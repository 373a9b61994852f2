"""SimHash near-duplicates against brute force over all pairs."""

import random

import xxhash
from brute_force import components

from tabprep.llm import simhash
from tabprep.llm.components import connected_components


def test_fingerprint_by_definition():
    for text in (b"One two THREE four\x0bfive", b"a b", b"", "É é x y z".encode()):
        w = text.lower().split()
        s = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        assert simhash.text_fingerprint(text, 3) == sum(1 << i for i in range(64) if 2 * sum(x >> i & 1 for x in h) > len(h))


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(6)
    for max_bits in (0, 1, 2, 3, 4):
        values = {rng.getrandbits(64) for _ in range(60)}
        for v in [*values]:
            for _ in range(rng.randint(0, 4)):
                for b in rng.sample(range(64), rng.randint(1, 5)):
                    v ^= 1 << b
                values.add(v)
        signed = lambda v: v - (1 << 64) if v >> 63 else v
        want = components(map(signed, values), [(signed(a), signed(b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits])
        df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
        links = [tuple(r) for r in simhash.near_fingerprints(df, max_bits).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits for a, b in links)
        assert components(want, links) == want


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = chain + star + [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(200)] + [(5, 5)]
    want = components({n for ab in links for n in ab if ab[0] != ab[1]}, links)
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted(want.items())


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (None, text, 3), (8, None, 4), (9, "", 5), (10, "other words stand here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (None, 3), (8, 8), (9, 8), (10, 10)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0

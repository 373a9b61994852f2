"""Document fingerprints: equality, likeness that follows the edit, and places of edits."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tabprep.llm import fingerprints as fp

LINES = [f"Line {i} says {i * i}, then {i * 7919 % 1000}; it ends here." for i in range(40)]


def test_roots_likeness_and_places(spark):
    text = "\n".join(LINES[:20]) + "\n\n" + "\n".join(LINES[20:])
    edited = text.replace(LINES[3], "Something else.").replace(LINES[30], "Other.")
    rows = [(text, text), (text, edited), (text, text + " "), (text, "No word of it."), ("", ""), ("", "a"), (None, ""), ("a\n\nb", "a\n\n\nb"), ("a\nb", "a\n\nb")]
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = F.col("a"), F.col("b")
    got = df.select(
        (fp.fingerprint(a) == fp.fingerprint(b)).alias("same"),
        fp.likeness(fp.fingerprint(a), fp.fingerprint(b)).alias("near"),
        fp.edits(fp.fingerprint(a), fp.fingerprint(b)).alias("edits"),
    ).collect()
    assert [r.same for r in got] == [(x or "") == (y or "") for x, y in rows]
    assert got[0].near == 1.0 and 0.9 < got[1].near < 1 and got[3].near == 0 and got[4].near == 1.0 and got[5].near == 0
    assert [tuple(e) for e in got[1].edits] == [(0, 3), (1, 10)] and not got[0].edits
    assert [tuple(e) for e in got[2].edits] == [(1, 19)]


def test_repeated_lines_count_as_often_as_both_texts_hold_them(spark):
    text = "The same line.\n" * 90 + "Another line.\n" * 30
    rng = random.Random(1)
    some = lambda: "".join(rng.choices(["one.", "two.", "three."], k=rng.randint(1, 40)))
    rows = [(text, text[: len(text) * 3 // 4] + "".join(f"New line {i}.\n" for i in range(30)))] + [(some(), some()) for _ in range(30)]
    near = fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))
    got = [r.near for r in spark.createDataFrame(rows, "a string, b string").select(near.alias("near")).collect()]
    assert 0.7 < got[0] < 0.8
    for (a, b), found in zip(rows[1:], got[1:]):
        a, b = (Counter(t.split(".")[:-1]) for t in (a, b))
        assert abs(found - 2 * (a & b).total() / (a.total() + b.total())) < 1e-12


def test_compared_versions_name_the_places_of_edits(spark):
    rng = random.Random(2)
    some = lambda: "\n\n".join("\n".join(rng.choices("abcdef", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 4)))
    rows = [(i, some(), some()) for i in range(40)] + [(40, "a\nb", "a\nb"), (41, "x\n" * 50000, "x\n" * 50000 + "y"), (42, "", "a")]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    pairs = pairs.withColumn("fingerprint", fp.fingerprint(F.col("text"))).withColumn("next_fingerprint", F.col("fingerprint"))
    got = {r.doc_id: [tuple(e) for e in r.edits] for r in fp.compare_versions(pairs).collect()}
    for i, old, new in rows:
        known = {line for part in old.split("\n\n") for line in part.split("\n")}
        assert got[i] == [(s, p) for s, part in enumerate(new.split("\n\n")) for p, line in enumerate(part.split("\n")) if line not in known]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "word. " * 100000, 3), (3, "x" * 500000, 3)], "doc_id long, text string, fingerprint int")
    got = fp.fingerprint_documents(docs).collect()
    assert len(got) == 5 and len({r.fingerprint for r in got if r.doc_id in (None, 1)}) == 1
    assert fp.fingerprint_documents(docs.limit(0)).count() == 0

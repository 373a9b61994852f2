"""The corpus pipeline on documents that the test makes up."""

import corpus_pipeline

WORDS = "river stone garden window market bridge winter letter harbour music kitchen forest".split()


def test_stages_take_effect(spark, tmp_path):
    prose = lambda i: " ".join(WORDS[(i * k + k * k) % len(WORDS)] + str(i) for k in range(40))
    rows = [(i, prose(i), "en", "ab"[i % 2], 0) for i in range(200)]
    rows += [(1000 + i, prose(i).upper(), "en", "a", 0) for i in range(5)]  # copies
    rows += [(2000 + i, f"{prose(300 + i)} pathetic idiot worthless loser stupid moron", "en", "b", 0) for i in range(40)]
    rows += [(3000, prose(900) + " write to someone@example.org", "en", "a", 0), (3001, None, None, None, None), (3002, "", "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(2000 <= r[0] < 3000)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, str(tmp_path))
        done.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
    ids = lambda name: [r.doc_id for r in kept[name]]
    assert sorted(ids("toxicity")) == [r[0] for r in sorted(rows, key=lambda r: r[0]) if not 2000 <= r[0] < 3000]
    assert sorted(ids("near duplicates")) == [*range(200), 3000, 3001]  # both empty texts are one group
    masked = {r.doc_id: r for r in kept["personal data"]}
    assert masked[3000].text.endswith("write to <EMAIL>") and masked[3000].n_chars == len(masked[3000].text)
    assert {*ids("source mix")} == {*ids("tokens")} <= {*ids("near duplicates")} and len(ids("tokens")) == len(ids("source mix"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(ids("tokens"))


def test_columns_of_any_name_pass_through(spark, tmp_path):
    extra = ["row key", "row_key", "Rule", "copies", "_copies", "toxicity score"]
    text = lambda i: " ".join(w + str(i) for w in WORDS)
    rows = [(i, text(i), "a", *[f"{c} {i}" for c in extra]) for i in range(30)] + [(None, None, None, *[None] * len(extra))]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *[f"`{c}` string" for c in extra]]))
    spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            done = stage(spark, given, str(tmp_path))
            assert done.columns == docs.columns
            assert {tuple(r) for r in done.collect()} <= {*rows} and (given is docs or done.count() == 0), name
    assert corpus_pipeline.tokens(spark, docs.limit(0), str(tmp_path)).count() == 0

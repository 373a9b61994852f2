"""Toxicity scores on texts that the tests make up: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from tabprep.llm import toxicity

CALM = "the garden path leads past old trees toward a quiet lake where people read and rest".split()
RUDE = "you are a pathetic idiot and a worthless loser".split()  # made up for the test


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(400):
        toxic = int(i % 5 == 0)
        words = rng.choices(CALM, k=40) + toxic * (rng.sample(RUDE, 6) + ["grumblefax"])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, toxic))
    labels += [(None, 1), (7000, 1), (3, None)]
    return toxicity.fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_scores_new_texts(spark, model):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(CALM, k=60) + (i % 2) * rng.sample(RUDE, 7))) for i in range(200)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got) >= 190


def test_learns_terms_that_no_list_has(model):
    assert any("grumblefax".startswith(t.strip()) for t in model.terms)


def test_odd_rows(spark, model):
    rows = [(1, None, 5.0), (1, None, 5.0), (None, "", 1.0), (2, "idiot " * 200_000, 1.0)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score double"), model)
    assert got.columns == ["doc_id", "text", "score"]
    scores = [r.score for r in got.collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]
    assert toxicity.score_toxicity(got.limit(0), model).count() == 0


def test_without_labels_the_lists_vote(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).terms == []


def test_label_model_finds_the_class_behind_noisy_votes():
    rng = np.random.default_rng(1)
    toxic = rng.random(4000) < 0.2
    fires = lambda hit, miss: rng.random(4000) < np.where(toxic, hit, miss)
    votes = np.stack([fires(0.8, 0.01), fires(0.7, 0.01), fires(0.6, 0.02), fires(0.1, 0.1)], 1)
    chance = toxicity.label_model(votes, np.repeat([toxicity.WORD_TRUST, toxicity.PATTERN_TRUST], [3, 1]))
    assert ((chance >= 0.5) == toxic).mean() > 0.93

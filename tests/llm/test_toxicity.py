"""Toxicity scores on held-out texts and odd rows; all texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from grapheval.llm import toxicity
from grapheval.session import ScratchSpace


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    syllables = ["ta", "ri", "mo", "ne", "lu", "ka", "so", "vi"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4)))
    out = []
    for i in range(900):
        words, bad = [word() for _ in range(rnd.randint(10, 200))], i % 6 == 0
        if bad:
            for _ in range(1 + len(words) // 30):
                words[rnd.randrange(len(words))] = rnd.choice(["grumpf" + word(), "moron,", "you zotzel" + rnd.choice(["", "n"])])
        out.append((i, " ".join(words), int(bad)))
    return out


@pytest.fixture(scope="module")
def model(spark, rows):
    labelled = spark.createDataFrame([r for r in rows if r[0] % 5], "doc_id long, text string, toxic int")
    return toxicity.fit(labelled.drop("toxic"), labelled.drop("text"), ScratchSpace(spark, "toxicity-test"))


def test_held_out_texts(spark, rows, model):
    docs = spark.createDataFrame([(*r, "x") for r in rows if r[0] % 5 == 0], "doc_id long, text string, features int, score string")
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    truth = {i: y for i, _, y in rows if i % 5 == 0}
    assert got.keys() == truth.keys()
    found = [got[i].predicted for i, y in truth.items() if y]
    wrong = [got[i].predicted for i, y in truth.items() if not y]
    assert np.mean(found) > 0.9 and np.mean(wrong) < 0.02


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ta ri"), (3, "ta ri"), (4, "ta " * 100_000)], "doc_id long, text string")
    got = sorted((r.doc_id, r.predicted, 0 <= r.score <= 1) for r in toxicity.score(docs, model).collect())
    assert got == [(1, 0, True), (2, 0, True), (3, 0, True), (3, 0, True), (4, 0, True)]
    assert toxicity.score(docs.limit(0), model).collect() == []
    assert toxicity.keep_civil(docs, model).columns == docs.columns and toxicity.keep_civil(docs, model).count() == 5


def test_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "b", None)], "doc_id long, text string, toxic int")
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, docs)).collect()} == {0.0}
    assert toxicity.score(docs, toxicity.fit(docs, docs.limit(0))).count() == 2

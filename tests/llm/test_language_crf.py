"""Languages on held-out texts, code-switched texts and odd rows; the texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from grapheval.llm import language_crf as crf

WORDS = {
    "en": "the of and with from that house garden water evening morning people through nothing little great".split(),
    "de": "der die und mit von dass haus garten wasser abend morgen leute durch nichts kleine große".split(),
    "fr": "le les et avec dans que maison jardin eau soirée matin gens travers rien petite grande".split(),
}


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(1)
    text = lambda lang, n: " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", ",", "."]) for _ in range(n))
    return [(i, text(lang, rnd.randint(3, 200)), lang) for i, lang in enumerate(sorted(WORDS) * 60)]


@pytest.fixture(scope="module")
def model(spark, rows):
    return crf.fit(spark.createDataFrame([r for r in rows if r[0] % 4], "doc_id long, text string, lang string"))


def test_held_out_texts(spark, rows, model):
    docs = spark.createDataFrame([(*r, 0.0) for r in rows if r[0] % 4 == 0], "doc_id long, text string, shares string, score double")
    got = {r.doc_id: r for r in crf.predict(docs, model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0]
    assert len(got) == len(right) and np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 and abs(sum(r.shares.values()) - 1) < 1e-6 for r in got.values())


def test_code_switched_text_gets_both_shares(model):
    text = " ".join(WORDS["en"] * 6 + WORDS["de"] * 6)
    shares = dict(zip(model.languages, model.shares(pa.array([text]))[0]))
    assert shares["en"] == pytest.approx(0.5, abs=0.08) and shares["de"] == pytest.approx(0.5, abs=0.08)


def test_blocks_give_the_same_as_one_chain(model):
    rnd = random.Random(2)
    text = " ".join(rnd.choice(WORDS[rnd.choice(["en", "de", "fr"])]) for _ in range(3 * crf.BLOCK + 5))
    emit = model.emissions(text.split())[:, None]
    even = np.full((1, 3), 1 / 3)
    whole = crf.forward_backward(emit, np.ones(emit.shape[:2], bool), np.exp(model.transitions), even, even)
    np.testing.assert_allclose(model.shares(pa.array(["", text]))[1], whole[:, 0].mean(axis=0), rtol=1e-5)


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ### 7"), (4, "the the"), (4, "the the"), (5, "x" * 200_000)], "doc_id long, text string")
    got = sorted((r.doc_id, r.lang_pred) for r in crf.predict(docs, model).collect())
    assert got[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert crf.predict(docs.limit(0), model).collect() == []
    assert sorted(r.doc_id for r in crf.keep_known_languages(docs, model).collect())[:2] == [4, 4]
    blank = crf.fit(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in crf.predict(docs, blank).collect()} == {"und"}

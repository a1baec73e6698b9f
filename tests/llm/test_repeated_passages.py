"""Repeated passages against a plain list of all windows."""

from __future__ import annotations

import random
import re

import pytest

from grapheval.llm import repeated_passages as rp
from grapheval.session import ScratchSpace, folder_names


def expected(rows, width=50):
    texts = [(d, re.findall("[^ \t-\r]+", t or "")) for d, t in rows]
    first = {}
    for d, words in texts:
        for i in range(len(words) - width + 1 if d is not None else 0):
            w = tuple(words[i : i + width])
            first[w] = min(d, first.get(w, d))
    out = []
    for d, words in texts:
        gone = set()
        for i in range(len(words) - width + 1 if d is not None else 0):
            if first[tuple(words[i : i + width])] < d:
                gone.update(range(i, i + width))
        out.append((-1 if d is None else d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, seed string, copy int").repartition(5)
    return sorted((-1 if r[0] is None else r[0], *r[1:]) for r in rp.without_spans(docs, rp.repeated_spans(docs)).collect())


@pytest.mark.parametrize("shard, piece, chunk", [(60_000, 5_000, 3_000_000), (300, 7, 500)])
def test_equals_all_windows(spark, monkeypatch, shard, piece, chunk):
    """Made-up texts that quote each other, with changed words, passages of 49 to 51 words and whole copies."""
    for name, value in [("SHARD_WORDS", shard), ("PIECE_WINDOWS", piece), ("CHUNK_WORDS", chunk)]:
        monkeypatch.setattr(rp, name, value)
    rnd = random.Random(shard)
    texts = []
    for _ in range(160):
        parts = []
        for _ in range(rnd.randint(1, 4)):
            if texts and rnd.random() < 0.6:
                words = rnd.choice(texts)
                size = rnd.choice([48, 49, 50, 51, 80, 400])
                at = rnd.randint(0, max(0, len(words) - size))
                part = words[at : at + size]
                if rnd.random() < 0.4:
                    part[rnd.randrange(len(part))] = "changed"
            else:
                part = [rnd.choice("abcdefghé") * rnd.randint(1, 3) for _ in range(rnd.randint(1, 120))]
            parts += part
        texts.append(parts)
    ids = rnd.sample(range(1000), len(texts))
    rows = [(d, rnd.choice([" ", "\n", " \t "]).join(t)) for d, t in zip(ids, texts)]
    want = expected(rows)
    assert sum(r[2] for r in want) > 2_000
    assert found(spark, rows) == want


def test_odd_rows(spark):
    """Nulls, empty texts, repeated rows, a doc_id with two texts, one word over and over, a long text."""
    rnd = random.Random(5)
    passage = " ".join(str(rnd.random()) for _ in range(60))
    long = " ".join(str(rnd.randint(0, 9999)) for _ in range(30_000))
    rows = [
        (1, None), (2, ""), (3, " \n "), (4, passage), (4, passage), (5, f"x {passage} y"), (5, f"other words {passage}"),
        (None, passage), (6, "same " * 49), (7, "same " * 70), (8, "same " * 200), (9, long), (10, "new " + long), (11, "a b " + passage),
    ]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []
    assert found(spark, [(1, "no repeats here")]) == expected([(1, "no repeats here")])


def test_only_the_spans_stay(spark):
    """The tables with seeds and texts go once they are read."""
    scratch = ScratchSpace(spark, "repeated-passages-test")
    text = " ".join(f"w{k}" for k in range(80))  # made-up words
    found = rp.repeated_spans(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"), scratch)
    assert [(r.doc_id, r.begin, r.end) for r in found.collect()] == [(2, 0, 80)]
    assert folder_names(spark, scratch.base) == ["spans"]


def test_seeds_are_gone_before_texts_are_stored(spark):
    """Both together would take the disk of the largest step."""
    there = {}

    class Watched(ScratchSpace):
        def write(self, df, name):
            there[name] = set(folder_names(self.spark, self.base))
            return super().write(df, name)

    text = " ".join(f"made-up{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert [(r.doc_id, r.begin, r.end) for r in rp.repeated_spans(docs, Watched(spark, "watched")).collect()] == [(2, 0, 60)]
    assert not there["stretches"] & {"seeds", "shared"}
    assert "owned" in there["pieces"]

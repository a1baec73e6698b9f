"""Near words against a plain comparison of every two words."""

from __future__ import annotations

import random
import zlib
from collections import Counter
import re

import pytest

from grapheval.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any((a[:i] + a[i + 1 :] if len(a) == len(b) else a) == b[:i] + b[i + 1 :] and (len(a) < len(b) or a[:i] == b[:i]) for i in range(len(b)))


def expected(counts, ratio=10):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


def found(spark, counts):
    return sorted(map(tuple, sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()))


@pytest.mark.parametrize("block, cells, least", [(2_000, 4_000_000, 7), (5, 300, 1), (40, 5_000, 4)])
def test_equals_every_two_words(spark, monkeypatch, block, cells, least):
    """Words made up of few letters, so that many are near, in blocks and batches of several sizes."""
    monkeypatch.setattr(sv, "BLOCK", block)
    monkeypatch.setattr(sv, "CELLS", cells)
    rnd = random.Random(block)
    counts = {"".join(rnd.choice("abé") for _ in range(rnd.randint(least, least + 3))): rnd.choice([2, 3, 25, 40, 600, 9000, 10**6]) for _ in range(500)}
    assert found(spark, counts) == expected(counts)


def test_long_and_few_words(spark):
    long = "ab" * 30_000
    assert found(spark, {long: 50, long[:-1]: 5, "z" + long[1:]: 4, "alone": 3}) == expected({long: 50, long[:-1]: 5, "z" + long[1:]: 4, "alone": 3})
    assert found(spark, {}) == []


def test_words_of_texts(spark):
    """Made-up texts with nulls, digits within words, other letters and one very long text."""
    texts = [None, "", "WonderfulÉ wonderfulÉ x1y", "a-letterbox 3letterboxes", "ЖЖ ×÷aaaaaaa", "wonderful " * 9000, "Wonderful letterbox " * 40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "letterbox", "x")], "doc_id long, text string, word string")
    want = Counter()
    for i, t in [*enumerate(texts), (3, texts[3]), ("", "letterbox")]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 3 == 0 else run] += 1
    got = sv.word_counts(sv.with_dropped_letters(sv.lower_case_runs(docs, 7), 3), 7, 2)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}

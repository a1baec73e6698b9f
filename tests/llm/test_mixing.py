"""Source targets against a plain loop, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from grapheval.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int"  # with names the operator uses itself


def plain_targets(sizes):
    """Share out by weight, stop sources at three times their size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, free, left = {}, list(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 3 * sizes[s]]
        for s in full or free:
            target[s] = 3.0 * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        free = [s for s in free if s not in full] if full else []
    return target


def test_the_mix_meets_its_targets(spark):
    """Made-up texts of many lengths from sources of very different sizes, one without a name and one without words."""
    rnd = random.Random(3)
    sources = [*["hot"] * 300, *["b"] * 60, *["c"] * 50, *["d"] * 40, *[None] * 45, *["Z"] * 30, "none", "none"]
    rows = [(i, None if s == "none" else "a \t" * rnd.choice([3, 20, 90, 400]), s, "x", 1) for i, s in enumerate(sources)]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(4)
    plan = mixing.plan_mix(docs).collect()
    source, words, taken = dict(enumerate(sources)), Counter(), Counter()
    for r in plan:
        words[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    want = plain_targets(words)
    for r in plan:
        assert r.source_size == words[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
    assert all(taken[s] == pytest.approx(t, rel=0.02) for s, t in want.items())
    copies = Counter({r.doc_id: r.copies for r in plan})
    copies[0] *= 2  # its row is there twice
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == +copies


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.plan_mix(none).collect() == [] and mixing.mix(none).collect() == []

"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from grapheval.llm.near_duplicates import drop_near_duplicates, near_duplicates
from grapheval.session import ScratchSpace, folder_names


def brute(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    part = {i: i for i in texts}
    for i in texts:
        for j in texts:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = {k: new if p == old else p for k, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in texts}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out: list[str | None] = [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "a b c", "É é"]
    for _ in range(25):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([6, 20, 60, 150, 400]))]
        for _ in range(rnd.choice([1, 1, 4, 12])):
            words = base[:]
            for _ in range(rnd.randint(0, max(1, len(words) // 20))):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            out.append(" ".join(words))
    out += [out[-1]] * 30 + ["common words of a notice " * 3 + w for w in vocabulary[:40]]
    order = list(range(len(out)))
    rnd.shuffle(order)
    return dict(zip(order, out))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, texts, width):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, same string, id int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert got == brute(texts, width)
    kept = drop_near_duplicates(docs, width)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, part) in got.items() if i == part)


def test_an_empty_table_and_one_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_rows_without_an_id_stay_and_repeated_rows_stay_once(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, "quite another text of some words"), (None, text), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, text), (1, text), (3, rows[3][1])]


def test_only_small_tables_stay(spark):
    """Sketches, sets and lists take several times the room of the texts, so they go once they are read."""
    scratch = ScratchSpace(spark, "near-duplicates-test")
    texts = [(i, " ".join(f"w{k}" for k in range(40) if k != i)) for i in range(12)]  # made-up near copies
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 2, scratch)
    assert {r.component_id for r in found.collect()} == {0}
    left = set(folder_names(spark, scratch.base))
    assert not left & {"sketches", "representatives", "lists", "placed", "apart", "leader-sets", "differences"}

"""The conversation trie against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from grapheval.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"  # with names the operator uses itself


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rebuilt(rows, group=100, most=6):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    h = {c: zlib.crc32(str(c).encode()) % most for c in own}
    return {c: own.get(c - c % group, [])[: h[c]] + turns[h[c]:] for c, turns in own.items()}


def expected(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(who) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (min(who), len(n), min(members[n[:-1]]) if n else -1, len(who), children[n], leaves[n], saved[n], sha(",".join(map(str, sorted(ends[n])))))
        for n, who in members.items()
    )


def found(spark, rows, group=100, most=6):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    nodes = ct.prefix_trie(ct.with_shared_openings(ct.turn_lists(table), group, most))
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in nodes.collect())


@pytest.mark.parametrize("batch", [1, 3, 50, 10_000])
def test_equals_all_beginnings(spark, monkeypatch, batch):
    """Conversations made up of few different turns, so that they share many beginnings."""
    monkeypatch.setattr(ct, "BATCH", batch)
    rnd = random.Random(batch)
    rows = [
        (c, t, rnd.choice(["user", "assistant"]) if rnd.random() < 0.3 else "user", rnd.choice(["a", "bb", "ccc é"]))
        for c in range(0, 320, 2 if batch == 3 else 1) for t in range(rnd.choice([1, 2, 3, 5, 9]))
    ]
    assert found(spark, rows) == expected(rebuilt(rows))


def test_odd_rows(spark):
    """Made-up turns: nulls, empty texts, repeated rows, one long conversation, a group without its first one."""
    rows = [
        (0, 0, "user", "hello"), (0, None, None, None), (0, 1, "a", ""), (0, 1, "a", ""), (5, 0, "user", None),
        (7, 3, "user", "x" * 5000), (207, 0, "u", "one"), *[(300, t, "u", f"turn {t % 7}") for t in range(300)],
        *[(c, t, "u", "same") for c in range(400, 460) for t in range(2)],
    ]
    assert found(spark, rows) == expected(rebuilt(rows))
    assert found(spark, []) == []


def test_search_reaches_the_deepest_shared_node():
    rnd = random.Random(1)
    trie, inserted = ct.ZFastTrie(), set()
    for _ in range(3000):
        turns = [rnd.choice("ab") for _ in range(rnd.randint(0, 40))]
        path = ct._path(turns)
        shared = [n.depth for n in trie.nodes if n.depth < len(path) and n.path[n.depth] == path[n.depth]]
        assert trie.locate(path).depth == max(shared)
        trie.insert(path, [0] * len(path))
        inserted.add(path[-1])
        if len(inserted) > 200:
            break
    assert inserted <= {n.path[n.depth] for n in trie.nodes}

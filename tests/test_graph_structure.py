"""Strong components and triangles against plain programs on made-up graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from grapheval.operators.components import connected_components
from grapheval.operators.pagerank import pagerank
from grapheval.operators.triangles import triangle_count
from grapheval.plans import graph_queries
from grapheval.session import HASH_JOIN_PARTITION, ScratchSpace
from grapheval.sources import edge_lines

SCHEMA = "graph string, src long, dst long"


def strong_labels(edges):
    """Kosaraju's two searches."""
    out, back = {}, {}
    for a, b in edges:
        for x in (a, b):
            out.setdefault(x, []), back.setdefault(x, [])
        out[a].append(b), back[b].append(a)
    order, seen = [], set()
    for start in out:
        stack = [(start, iter(out[start]))] if start not in seen else []
        seen.add(start)
        while stack:
            x, rest = stack[-1]
            y = next((y for y in rest if y not in seen), None)
            if y is None:
                order.append(stack.pop()[0])
            else:
                seen.add(y)
                stack.append((y, iter(out[y])))
    labels = {}
    for start in reversed(order):
        if start in labels:
            continue
        group, stack = {start}, [start]
        while stack:
            for y in back[stack.pop()]:
                if y not in group and y not in labels:
                    group.add(y)
                    stack.append(y)
        labels.update(dict.fromkeys(group, min(group)))
    return labels


@pytest.fixture(scope="module")
def graphs():
    rnd = random.Random(4)
    made = {f"random {i}": [(rnd.randint(-n, n), rnd.randint(-n, n)) for _ in range(rnd.choice([n, 2 * n, 3 * n]))] for i in range(40) for n in [rnd.choice([3, 8, 25])]}
    made["cycle"] = [(i, (i + 1) % 3000) for i in range(3000)]
    made["path"] = [(i + 1, i) for i in range(3000)]
    made["both ways"] = [e for i in range(60) for e in ((i, i + 1), (i + 1, i))]
    made["loop only"] = [(5, 5), (5, 5)]
    made["rings on a road"] = [e for i in range(0, 200, 5) for e in [(i, i + 1), (i + 1, i + 2), (i + 2, i), (i + 2, i + 3), (i + 3, i + 4), (i + 4, i + 5)]]
    made["star"] = [(0, i) for i in range(1, 3000)] + [(1, 2)]
    return made


def test_triangles(spark, graphs):
    rows = [(g, a, b) for g, edges in graphs.items() for a, b in edges]
    want = set()
    for g, edges in graphs.items():
        near = {x: set() for e in edges for x in e}
        for a, b in edges:
            if a != b:
                near[a].add(b), near[b].add(a)
        linked = {frozenset(e) for e in edges}
        for x, others in near.items():
            n = len(others)
            t = sum(frozenset(p) in linked for p in combinations(others, 2)) if n < 1000 else 1  # the star's hub
            want.add((g, x, n, t, 2 * t / (n * (n - 1)) if n > 1 else None))
    assert {tuple(r) for r in triangle_count(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_the_tables_of_a_components_run_shrink(spark, monkeypatch):
    """Merged vertices leave the later rounds, so that all rounds together store little more than the first."""
    ids = random.Random(5).sample(range(1 << 40), 3000)
    written, write = [], ScratchSpace.write

    def counted(self, df, name):
        table = write(self, df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(ScratchSpace, "write", counted)
    path = spark.createDataFrame([("path", a, b) for a, b in zip(ids, ids[1:])], SCHEMA)
    labels = connected_components(path).collect()
    assert len(labels) == len(ids) and {r.componentId for r in labels} == {min(ids)}
    assert sum(written) < 10 * len(ids)


def test_bad_lines_are_searched_once(spark, tmp_path, monkeypatch):
    lines = [(1, "g", "f", 1, "1 2"), (2, "g", "f", 2, "3 4"), (3, "bad", "f", 1, "1 x"), (4, "bare", "f", 1, "# none")]
    spark.createDataFrame(lines, "line_id long, graph string, file string, line_no long, value string").write.parquet(f"{tmp_path}/edge_lines.parquet")
    searches, search = [], edge_lines.bad_graphs
    monkeypatch.setattr(edge_lines, "bad_graphs", lambda lines: searches.append(1) or search(lines))
    found = graph_queries.component_count_check(spark, str(tmp_path), expected=2).collect()
    assert sorted(map(tuple, found)) == [("bare", 2, 0, False), ("g", 2, 2, True)]
    assert len(searches) == 1


def test_components_and_ranks_hash_small_partitions(spark, monkeypatch):
    used, write = {}, ScratchSpace.write

    def noted(self, df, name):
        used[name] = spark.conf.get(HASH_JOIN_PARTITION)
        return write(self, df, name)

    monkeypatch.setattr(ScratchSpace, "write", noted)
    before = spark.conf.get(HASH_JOIN_PARTITION)
    edges = spark.createDataFrame([("g", 1, 2), ("g", 2, 3)], SCHEMA)
    assert {r.componentId for r in connected_components(edges).collect()} == {1}
    assert pagerank(edges, num_iter=1).count() == 3
    assert used["merged-0"] == used["pairs-1"] == used["ranks-1"] == "64m"
    assert spark.conf.get(HASH_JOIN_PARTITION) == before

"""Hand-made graphs and edge lines with known answers, plus property checks."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grapheval.operators import components as cc
from grapheval.operators import degrees as dg
from grapheval.operators import pagerank as pr
from grapheval.operators.ranking import positions
from grapheval.session import ScratchSpace
from grapheval.sources import edge_lines as el

TWO_CHAINS = [(1, 2), (2, 3), (10, 11)]
AWKWARD = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 5), (6, 1), (10, 11)]

# Ranks of AWKWARD from the GraphX PageRank implementation:
# vertex -> ranks for (1 round, p 0.15), (2, 0.15), (20, 0.15), (5, 0.5).
AWKWARD_RANKS = {
    1: (1.809524, 1.262082, 1.224121, 1.262848),
    2: (0.910053, 1.468488, 1.007058, 1.041399),
    3: (1.629630, 1.783529, 1.516327, 1.349393),
    4: (0.730159, 1.066539, 0.957833, 0.954497),
    5: (1.269841, 1.533669, 2.088533, 1.233405),
    6: (0.190476, 0.230050, 0.313280, 0.616702),
    10: (0.190476, 0.230050, 0.313280, 0.616702),
    11: (1.269841, 0.425593, 0.579568, 0.925054),
}
PARAMS = [(1, 0.15), (2, 0.15), (20, 0.15), (5, 0.5)]


def edge_df(spark, pairs, graph="g"):
    rows = [(graph, i, int(s), int(d)) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, "graph string, line_id bigint, src bigint, dst bigint")


def line_df(spark, values, graph="g"):
    rows = [(i, graph, f"{graph}/part-0.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, graph string, file string, line_no bigint, value string")


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_two_chains_components(spark):
    labels = {r.vertexId: r.componentId for r in cc.connected_components(edge_df(spark, TWO_CHAINS)).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10}


def test_awkward_components(spark):
    labels = {r.vertexId: r.componentId for r in cc.connected_components(edge_df(spark, AWKWARD)).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 1, 10: 10, 11: 10}


@pytest.mark.parametrize("case", range(len(PARAMS)))
def test_awkward_pagerank_matches_graphx(spark, case):
    num_iter, p = PARAMS[case]
    ranks = {r.vertexId: r.rank for r in pr.pagerank(edge_df(spark, AWKWARD), num_iter, p).collect()}
    assert set(ranks) == set(AWKWARD_RANKS)
    for v, expected in AWKWARD_RANKS.items():
        assert ranks[v] == pytest.approx(expected[case], abs=5e-7)
    assert sum(ranks.values()) == pytest.approx(8.0, rel=1e-12)


def test_pagerank_rejects_bad_parameters(spark):
    edges = edge_df(spark, TWO_CHAINS)
    with pytest.raises(ValueError):
        pr.pagerank(edges, 0, 0.15)
    with pytest.raises(ValueError):
        pr.pagerank(edges, 5, 1.5)


def test_edge_weights_sum_to_one_per_source(spark):
    w = pr.edge_weights(edge_df(spark, AWKWARD)).groupBy("graph", "src").sum("weight").collect()
    assert all(abs(r["sum(weight)"] - 1.0) < 1e-12 for r in w)


def test_degrees_keep_repeats_and_loops(spark):
    deg = {r.vertexId: (r.inDegree, r.outDegree, r.selfLoops) for r in dg.vertex_degrees(edge_df(spark, AWKWARD)).collect()}
    assert deg[1] == (2, 3, 0)
    assert deg[5] == (1, 1, 1)
    assert deg[6] == (0, 1, 0)


GOOD_LINES = {
    "1 2": (1, 2),
    "1\t2": (1, 2),
    "\t 1   2 ": (1, 2),
    "1 2 0.5": (1, 2),
    "1 2 # note": (1, 2),
    "-3 +7": (-3, 7),
    "007 9223372036854775807": (7, 9223372036854775807),
    "5 6\r": (5, 6),
    "\x017 8\x02": (7, 8),
}
SKIPPED = ["", " \t", "# header", "  # indented"]
# Deliberately malformed lines, made up for the test.
BAD_LINES = {
    "1": "too_few_tokens",
    "1,2": "too_few_tokens",
    "a 2": "not_a_long",
    "1.5 2": "not_a_long",
    "1 2#x": "not_a_long",
    "9223372036854775808 1": "not_a_long",
    "1\u00a02": "too_few_tokens",
    "1 2\x01 3": "not_a_long",
}


def test_good_lines_parse(spark):
    values = list(GOOD_LINES) + SKIPPED
    got = sorted((r.src, r.dst) for r in el.edges(line_df(spark, values)).collect())
    assert got == sorted(GOOD_LINES.values())
    assert el.bad_edge_lines(line_df(spark, values)).count() == 0


def test_bad_lines_are_named_and_reject_the_graph(spark):
    values = list(GOOD_LINES) + SKIPPED + list(BAD_LINES)
    lines = line_df(spark, values)
    bad = {r.value: r.reason for r in el.bad_edge_lines(lines).collect()}
    assert bad == BAD_LINES
    assert el.edges(lines).count() == 0
    with pytest.raises(el.BadEdgeLines):
        el.require_no_bad_lines(lines)


def test_bad_graph_does_not_affect_other_graphs(spark):
    lines = line_df(spark, ["1 2", "x y"], "broken").unionByName(line_df(spark, ["3 4"], "fine"))
    assert [(r.graph, r.src, r.dst) for r in el.edges(lines).collect()] == [("fine", 3, 4)]


def test_positions_are_gap_free_per_group(spark):
    rows = [("a" if i % 3 else "b", i % 7, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, size bigint, id bigint").repartition(5)
    from pyspark.sql import functions as F

    got = positions(df, ["g"], [F.col("size").desc(), F.col("id").asc()]).collect()
    for g in ("a", "b"):
        mine = sorted((r.position, -r.size, r.id) for r in got if r.g == g)
        expected = sorted((-s, i) for gg, s, i in rows if gg == g)
        assert [m[0] for m in mine] == list(range(1, len(expected) + 1))
        assert [(m[1], m[2]) for m in mine] == expected


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40))
def test_components_equal_union_find(spark, pairs):
    labels = {r.vertexId: r.componentId for r in cc.connected_components(edge_df(spark, pairs)).collect()}
    assert labels == union_find(pairs)


def test_long_path_converges(spark):
    path = [(i, i + 1) for i in range(300)]
    labels = cc.connected_components(edge_df(spark, path))
    assert labels.where("componentId <> 0").count() == 0
    assert labels.count() == 301


def test_salted_hubs_give_the_same_ranks(spark):
    star = [(0, i) for i in range(1, 60)] + [(i, 0) for i in range(1, 60, 3)] + AWKWARD
    edges = edge_df(spark, star)
    plain = {r.vertexId: r.rank for r in pr.pagerank(edges, 10, 0.15).collect()}
    salted = {r.vertexId: r.rank for r in pr.pagerank(edges, 10, 0.15, hub_edges=2).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[v] - salted[v]) < 1e-12 for v in plain)


def test_pagerank_reads_its_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = edge_df(spark, AWKWARD)
    ranks = pr.pagerank(edges.mapInArrow(count, edges.schema), 3).collect()
    assert read.value == len(AWKWARD)
    assert sorted(r.vertexId for r in ranks) == [1, 2, 3, 4, 5, 6, 10, 11]


def test_graph_pairs_edges_with_their_vertices(spark):
    g = cc.Graph.from_edges(edge_df(spark, AWKWARD))
    assert g.edges.count() == len(AWKWARD)
    assert sorted(r.vertexId for r in g.vertices.collect()) == [1, 2, 3, 4, 5, 6, 10, 11]


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_out):
    import os

    path = os.path.join(tmp_out, "edges.txt")
    with open(path, "w") as fh:
        fh.write("# header\n")
        for i in range(20000):
            fh.write(f"{i} {i + 1}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = el.read_edge_text(spark, path, "g")
        assert lines.rdd.getNumPartitions() > 4
        rows = lines.select("line_no", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.line_no, r.value) for r in rows)
    assert got[0] == (1, "# header")
    assert got[1:] == [(i + 2, f"{i} {i + 1}") for i in range(20000)]


def test_components_store_the_edges_without_a_shuffle(spark):
    plans = {}

    class Watched(ScratchSpace):
        def write(self, df, name):
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return super().write(df, name)

    labels = cc.connected_components(edge_df(spark, AWKWARD), Watched(spark, "watched"))
    assert sorted((r.vertexId, r.componentId) for r in labels.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 1), (10, 10), (11, 10)]
    assert "Aggregate" not in plans["pairs-0"]


def test_bare_edge_lines_are_cut_without_groups(spark):
    good = {"1 2": (1, 2), "007\t8": (7, 8), "1  2": (1, 2), "-1 +2": (-1, 2), "999999999999999999 0": (10**18 - 1, 0), f"{2**63 - 1} 1": (2**63 - 1, 1), "1 2 x": (1, 2)}
    assert {r.line_id: (r.src, r.dst) for r in el.edges(line_df(spark, list(good))).collect()} == dict(enumerate(good.values()))
    assert el.edges(line_df(spark, ["1 2", "3 4\x01 5"])).isEmpty()
    assert el.edges(line_df(spark, ["1 2", f"{2**63} 5"])).isEmpty()

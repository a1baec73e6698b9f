"""Approximate queries against exact brute-force answers, within their error bounds."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from grapheval.plans import graph_queries as gq
from grapheval.plans import log_queries as lq

FOLDERS = ["sf0.01", "sf0.1"]


def within_rank_window(values, got, q, slack):
    """Whether ``got`` is a value whose ascending rank lies within ``slack`` of q * n."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got) + 1
    hi = bisect.bisect_right(values, got)
    if lo > hi:
        return False
    target = q * n
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_vertex_estimate_within_five_percent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    exact = {r.graph: r["count"] for r in gq.graph_vertices(spark, path).groupBy("graph").count().collect()}
    est = {r.graph: r.vertexEstimate for r in gq.approx_vertex_count(spark, path).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_degree_quantiles_within_rank_window(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    degrees = defaultdict(list)
    for r in gq.vertex_degrees(spark, path).collect():
        degrees[(r.graph, "in")].append(r.inDegree)
        degrees[(r.graph, "out")].append(r.outDegree)
        degrees[(r.graph, "total")].append(r.inDegree + r.outDegree)
    rows = gq.degree_quantiles(spark, path).collect()
    assert len(rows) == 3 * len(degrees)
    for r in rows:
        values = degrees[(r.graph, r.direction)]
        assert within_rank_window(values, r.degree, r.q, 0.01 * len(values)), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_task_runtime_quantiles_within_rank_window(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    runs = defaultdict(list)
    for r in lq.task_metrics(spark, path).where("stage_id IS NOT NULL").select("log_id", "stage_id", "run_ms").collect():
        runs[(r.log_id, r.stage_id)].append(r.run_ms)
    rows = lq.task_runtime_quantiles(spark, path).collect()
    assert {(r.log_id, r.stage_id) for r in rows} == set(runs)
    for r in rows:
        values = runs[(r.log_id, r.stage_id)]
        assert r.tasks == len(values)
        slack = max(1.0, 0.01 * len(values))
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank_window(values, got, q, slack), (r, q)


def test_component_leaders_laws(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    labels = {(r.graph, r.vertexId): r.componentId for r in gq.connected_components(spark, path).collect()}
    ranks = {(r.graph, r.vertexId): r.rank for r in gq.pagerank(spark, path).collect()}
    members = defaultdict(list)
    for (g, v), c in labels.items():
        members[(g, c)].append(v)
    vertices = defaultdict(int)
    for g, _ in labels:
        vertices[g] += 1
    share = defaultdict(float)
    rows = gq.component_leaders(spark, path).collect()
    assert len(rows) == len(members)
    for r in rows:
        vs = members[(r.graph, r.componentId)]
        best = max(ranks[(r.graph, v)] for v in vs)
        assert r.size == len(vs)
        assert math.isclose(r.leaderRank, best, rel_tol=1e-9)
        near = [v for v in vs if math.isclose(ranks[(r.graph, v)], best, rel_tol=1e-9)]
        assert r.leader == min(near)
        share[r.graph] += r.rankShare
    for g, total in share.items():
        assert total == pytest.approx(1.0, rel=1e-9)


def test_pagerank_top_k_is_the_sorted_head(spark, data_dir):
    """Highest ranks first; ranks within 1e-9 relative are ties, ordered by vertex id."""
    path = f"{data_dir}/sf0.01"
    ranks = defaultdict(list)
    for r in gq.pagerank(spark, path).collect():
        ranks[r.graph].append((r.rank, r.vertexId))
    rows = gq.pagerank_top_k(spark, path).collect()

    def tie(a, b):
        return math.isclose(a, b, rel_tol=1e-9)

    for g, rs in ranks.items():
        got = sorted((r.position, r.vertexId, r.rank) for r in rows if r.graph == g)
        assert [p for p, _, _ in got] == list(range(1, min(100, len(rs)) + 1))
        for (_, va, ra), (_, vb, rb) in zip(got, got[1:]):
            assert ra > rb or tie(ra, rb)
            if tie(ra, rb):
                assert va < vb
        exact = sorted(rs, key=lambda x: (-x[0], x[1]))
        cut = exact[len(got) - 1][0]
        outside = [v for r, v in exact[len(got):] if not tie(r, cut)]
        assert not set(outside) & {v for _, v, _ in got}
        assert {v for r, v in exact[: len(got)] if not tie(r, cut)} <= {v for _, v, _ in got}

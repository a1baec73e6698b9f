"""Graph queries against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from grapheval.plans import graph_queries as gq
from grapheval.plans import graph_sql
from grapheval.plans import jobs

from .compare import duck, same_rows

FOLDERS = ["sf0.001", "sf0.01"]

CASES = [
    (gq.edge_list_scan, graph_sql.EDGES),
    (gq.bad_edge_lines, graph_sql.BAD_EDGE_LINES),
    (gq.graph_vertices, graph_sql.GRAPH_VERTICES),
    (gq.connected_components, graph_sql.CONNECTED_COMPONENTS),
    (gq.edge_weights, graph_sql.EDGE_WEIGHTS),
    (gq.pagerank, graph_sql.PAGERANK),
    (gq.edge_line_filter, graph_sql.EDGE_LINE_FILTER),
    (gq.component_sizes, graph_sql.COMPONENT_SIZES),
    (gq.component_count, graph_sql.COMPONENT_COUNT),
    (gq.component_count_check, graph_sql.COMPONENT_COUNT_CHECK),
    (gq.components_by_size, graph_sql.COMPONENTS_BY_SIZE),
    (gq.component_size_histogram, graph_sql.COMPONENT_SIZE_HISTOGRAM),
    (gq.degree_distribution, graph_sql.DEGREE_DISTRIBUTION),
    (gq.hub_vertices, graph_sql.HUB_VERTICES),
    (gq.rank_summary, graph_sql.RANK_SUMMARY),
    (gq.graph_profile, graph_sql.GRAPH_PROFILE),
    (jobs.graph_import_job, graph_sql.GRAPH_IMPORT),
    (jobs.components_job, graph_sql.CONNECTED_COMPONENTS),
    (jobs.pagerank_job, graph_sql.PAGERANK),
    (gq.triangle_count, graph_sql.TRIANGLE_COUNT),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    path = f"{data_dir}/{folder}"
    df = query(spark, path)
    cols, expected = duck(path, sql, ("edge_lines",))
    assert df.columns == cols
    same_rows(df.collect(), expected)


def test_vertex_degrees_match_reference_sql(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    df = gq.vertex_degrees(spark, path)
    cols, expected = duck(path, graph_sql.VERTEX_DEGREES, ("edge_lines",))
    assert df.columns == cols
    same_rows(df.collect(), expected)

"""Graph queries over a folder of tables holding ``edge_lines``.

Each function takes a session and the folder, reads the line table, and
returns a lazy DataFrame.  Graphs with a bad data line give no rows, except
in the queries that describe the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.operators import components as cc
from grapheval.operators import degrees as dg
from grapheval.operators import pagerank as pr
from grapheval.operators import strong_components, triangles
from grapheval.operators.ranking import NEAR, top_ranked
from grapheval.session import ScratchSpace
from grapheval.sources import edge_lines as el


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return el.read_edge_lines(spark, table(folder, "edge_lines"))


def good_graphs(lines: DataFrame, bad: DataFrame) -> DataFrame:
    """Names of graphs that are not among the ``bad`` ones, including graphs with no data line."""
    return lines.select("graph").distinct().join(bad, "graph", "left_anti")


def edge_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    return el.edges(lines_of(spark, folder))


def edge_line_filter(spark: SparkSession, folder: str) -> DataFrame:
    return el.data_lines(lines_of(spark, folder)).select("line_id", "graph", "text")


def bad_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return el.bad_edge_lines(lines_of(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return cc.graph_vertices(edge_list_scan(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return cc.connected_components(edge_list_scan(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return strong_components.strongly_connected_components(edge_list_scan(spark, folder))


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.triangle_count(edge_list_scan(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cc.component_sizes(connected_components(spark, folder))


def component_count(spark: SparkSession, folder: str) -> DataFrame:
    lines = lines_of(spark, folder)
    bad = el.stored_bad_graphs(lines)
    counts = cc.component_count(cc.connected_components(el.edges(lines, bad)))
    return good_graphs(lines, bad).join(counts, "graph", "left").select(
        "graph", F.coalesce("componentCount", F.lit(0).cast("long")).alias("componentCount")
    )


def component_count_check(spark: SparkSession, folder: str, expected: int = 1) -> DataFrame:
    return cc.check_component_count(component_count(spark, folder), expected)


def components_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return cc.components_by_size(component_sizes(spark, folder))


def component_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return cc.component_size_histogram(component_sizes(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return dg.vertex_degrees(edge_list_scan(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dg.degree_distribution(vertex_degrees(spark, folder))


def degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return dg.degree_quantiles(vertex_degrees(spark, folder))


def hub_vertices(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    edges = edge_list_scan(spark, folder)
    return dg.hub_vertices(dg.vertex_degrees(edges), dg.edge_counts(edges), k)


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    lines = lines_of(spark, folder)
    bad = el.stored_bad_graphs(lines)
    est = dg.approx_vertex_count(el.edges(lines, bad))
    return good_graphs(lines, bad).join(est, "graph", "left").select(
        "graph", F.coalesce("vertexEstimate", F.lit(0.0)).alias("vertexEstimate")
    )


def edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    return pr.edge_weights(edge_list_scan(spark, folder))


def pagerank(spark: SparkSession, folder: str, num_iter: int = 20, reset_prob: float = 0.15) -> DataFrame:
    return pr.pagerank(edge_list_scan(spark, folder), num_iter, reset_prob)


def pagerank_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    ranks = pagerank(spark, folder)
    return top_ranked(ranks, k).select("graph", "position", "vertexId", "rank")


def rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    lines = lines_of(spark, folder)
    bad = el.stored_bad_graphs(lines)
    summary = pr.rank_summary(pr.pagerank(el.edges(lines, bad)))
    return good_graphs(lines, bad).join(summary, "graph", "left").select(
        "graph",
        F.coalesce("vertices", F.lit(0).cast("long")).alias("vertices"),
        F.coalesce("sumRank", F.lit(0.0)).alias("sumRank"),
    )


def component_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per component: size, most central vertex by PageRank, and its share of rank."""
    scratch = ScratchSpace(spark, "leaders")
    # Stored, so that the lines are parsed once for both jobs.
    edges = scratch.write(edge_list_scan(spark, folder).select("graph", "src", "dst"), "edges")
    labels = cc.connected_components(edges)
    joined = scratch.write(labels.join(pr.pagerank(edges), ["vertexId", "graph"]), "ranked")
    scratch.drop("edges")
    totals = joined.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    component = ["graph", "componentId"]
    per = joined.groupBy(*component).agg(
        F.count(F.lit(1)).alias("size"), F.max("rank").alias("top"), F.sum("rank").alias("rankSum")
    )
    level = joined.join(per.select(*component, "top"), component).where(F.col("rank") > F.col("top") * (1 - NEAR))
    best = level.groupBy(*component).agg(F.min(F.struct(F.col("vertexId").alias("leader"), F.col("rank").alias("leaderRank"))).alias("best"))
    return per.join(best, component).join(totals, "graph").select(
        "graph", "componentId", "size", "best.leader", "best.leaderRank",
        (F.col("rankSum") / F.col("n")).alias("rankShare"),
    )


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row per graph of the line table."""
    lines = lines_of(spark, folder)
    parsed = el.parse_lines(lines)
    line_stats = lines.groupBy("graph").agg(F.count(F.lit(1)).alias("lines"))
    data_stats = parsed.groupBy("graph").agg(
        F.count(F.lit(1)).alias("dataLines"),
        F.count_if(F.col("reason").isNotNull()).alias("badLines"),
    )
    # Repeated edges are counted once and stored; all figures below come from the pairs that are left.
    edges = el.edges(lines).groupBy("graph", "src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    edges = ScratchSpace(spark, "graph-profile").write(edges, "pairs")
    edge_stats = edges.groupBy("graph").agg(
        F.sum("rows").alias("edges"), F.sum(F.when(F.col("src") == F.col("dst"), F.col("rows"))).alias("selfLoops"),
        F.count(F.lit(1)).alias("pairs"),
    )
    deg = dg.vertex_degrees(edges).groupBy("graph").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("inDegree") == 0).alias("sources"),
        F.count_if(F.col("outDegree") == 0).alias("sinks"),
    )
    sizes = cc.component_sizes(cc.connected_components(edges)).groupBy("graph").agg(
        F.count(F.lit(1)).alias("components"), F.max("size").alias("largestComponent")
    )
    out = (
        line_stats.join(data_stats, "graph", "left")
        .join(edge_stats, "graph", "left")
        .join(deg, "graph", "left")
        .join(sizes, "graph", "left")
    )
    zero = F.lit(0).cast("long")
    bad = F.coalesce("badLines", zero) > 0

    def good_only(c):
        return F.when(~bad, F.coalesce(F.col(c), zero)).cast("long")

    return out.select(
        "graph",
        "lines",
        F.coalesce("dataLines", zero).alias("dataLines"),
        F.coalesce("badLines", zero).alias("badLines"),
        good_only("edges").alias("edges"),
        good_only("selfLoops").alias("selfLoops"),
        F.when(~bad, F.coalesce(F.col("edges"), zero) - F.coalesce(F.col("pairs"), zero)).cast("long").alias("repeatedEdges"),
        good_only("vertices").alias("vertices"),
        good_only("sources").alias("sources"),
        good_only("sinks").alias("sinks"),
        good_only("components").alias("components"),
        good_only("largestComponent").alias("largestComponent"),
    )

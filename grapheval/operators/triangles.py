"""Triangles through every vertex, and how closely its neighbours are linked.

Each edge is turned to point from the vertex with fewer neighbours to the one
with more.  No vertex then has many edges pointing away from it, at most about the
square root of twice the number of edges, so pairing them up stays cheap for hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.operators.components import graph_vertices
from grapheval.session import ScratchSpace


def triangle_count(edges: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """``graph, vertexId, neighbours, triangles, clustering`` of every vertex.

    ``edges`` has ``graph, src, dst``; direction, repeated edges and self-loops
    are ignored.  ``clustering`` is the share of pairs of neighbours that are
    linked, null for vertices with fewer than two neighbours.
    """
    scratch = scratch or ScratchSpace(edges.sparkSession, "triangles")
    pairs = scratch.write(edges.select("graph", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
    linked = pairs.where("a != b")
    # Stored before it meets the edges again, so that the join can split a hub's edges.
    degrees = scratch.write(
        linked.select("graph", F.explode(F.array("a", "b")).alias("x")).groupBy("graph", "x").agg(F.count(F.lit(1)).alias("n")), "degrees"
    )
    of = lambda end: degrees.select("graph", F.col("x").alias(end), F.struct("n", "x").alias(f"{end}_rank"))
    ranked = linked.join(of("a"), ["graph", "a"]).join(of("b"), ["graph", "b"])
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    turned = scratch.write(ranked.select("graph", low.alias("low"), high.alias("high")), "turned")
    first = turned.select("graph", F.col("low.x").alias("x"), F.col("high").alias("y"))
    second = turned.select("graph", F.col("low.x").alias("x"), F.col("high").alias("z"))
    corners = first.join(second, ["graph", "x"]).where("y < z").select("graph", "x", F.col("y.x").alias("y"), F.col("z.x").alias("z"))
    closing = turned.select("graph", F.col("low.x").alias("y"), F.col("high.x").alias("z"))
    found = corners.join(closing, ["graph", "y", "z"]).select("graph", F.explode(F.array("x", "y", "z")).alias("vertexId"))
    triangles = found.groupBy("graph", "vertexId").agg(F.count(F.lit(1)).alias("triangles"))
    vertices = graph_vertices(pairs.select("graph", F.col("a").alias("src"), F.col("b").alias("dst")))
    n = F.coalesce("n", F.lit(0))
    return (
        vertices.join(degrees.withColumnRenamed("x", "vertexId"), ["graph", "vertexId"], "left")
        .join(triangles, ["graph", "vertexId"], "left")
        .select("graph", "vertexId", n.alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles"))
        .withColumn("clustering", F.when(F.col("neighbours") > 1, 2 * F.col("triangles") / (F.col("neighbours") * (F.col("neighbours") - 1))))
    )

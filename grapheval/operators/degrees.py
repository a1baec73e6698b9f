"""Vertex degrees and the distributions built on them.

Degrees come from one aggregation: every edge row contributes an out-edge to
its source and an in-edge to its destination, and the partial sums combine
before the shuffle, so a hub vertex costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.operators.ranking import top_k

DIRECTIONS = ("in", "out", "total")


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``graph, vertexId, inDegree, outDegree, selfLoops`` for every vertex."""
    loop = (F.col("src") == F.col("dst")).cast("long")
    ends = F.array(
        F.struct(F.col("src").alias("v"), F.lit(0).cast("long").alias("i"), F.lit(1).cast("long").alias("o"),
                 loop.alias("l")),
        F.struct(F.col("dst").alias("v"), F.lit(1).cast("long").alias("i"), F.lit(0).cast("long").alias("o"),
                 F.lit(0).cast("long").alias("l")),
    )
    return (
        edges.select("graph", F.explode(ends).alias("e"))
        .groupBy("graph", F.col("e.v").alias("vertexId"))
        .agg(F.sum("e.i").alias("inDegree"), F.sum("e.o").alias("outDegree"), F.sum("e.l").alias("selfLoops"))
    )


def _by_direction(degrees: DataFrame) -> DataFrame:
    d = F.array(
        F.struct(F.lit("in").alias("direction"), F.col("inDegree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("outDegree").alias("degree")),
        F.struct(F.lit("total").alias("direction"), (F.col("inDegree") + F.col("outDegree")).alias("degree")),
    )
    return degrees.select("graph", "vertexId", F.explode(d).alias("d")).select("graph", "vertexId", "d.direction", "d.degree")


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``graph, direction, degree, vertices``: vertices per in-, out- and total degree."""
    return _by_direction(degrees).groupBy("graph", "direction", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def degree_quantiles(degrees: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate degree quantiles per graph and direction (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    approx = (
        _by_direction(degrees)
        .groupBy("graph", "direction")
        .agg(F.percentile_approx("degree", qs, accuracy).alias("vals"))
    )
    return approx.select(
        "graph", "direction", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "vals"
    ).select("graph", "direction", "q", F.col("vals")[F.col("i")].cast("long").alias("degree"))


def hub_vertices(degrees: DataFrame, edge_counts: DataFrame, k: int = 20) -> DataFrame:
    """The k vertices with most edge ends per graph, with their share of all ends."""
    deg = degrees.select("graph", "vertexId", (F.col("inDegree") + F.col("outDegree")).alias("degree"))
    best = top_k(deg, ["graph"], [F.col("degree").desc(), F.col("vertexId").asc()], k)
    return best.join(edge_counts, "graph").select(
        "graph", "position", "vertexId", "degree", (F.col("degree") / (2.0 * F.col("edges"))).alias("edgeShare")
    )


def edge_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph").agg(F.count(F.lit(1)).alias("edges"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vertices per graph, in one pass.

    The sketch of a set does not depend on how its rows are split, so the
    estimate is the same for any file or partition layout.
    """
    return (
        edges.select("graph", F.explode(F.array("src", "dst")).alias("v"))
        .groupBy("graph")
        .agg(F.approx_count_distinct("v", rsd).cast("double").alias("vertexEstimate"))
    )

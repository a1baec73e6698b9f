"""Weakly connected components and the summaries built on them.

Labels follow the usual convention: every vertex gets the smallest vertex id
of its component, direction ignored.  The graph is contracted round by round
(after Boegeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020): every vertex merges with the lowest of its neighbours, and only
the edges between different merged vertices go on to the next round.  Each
round compares the ids with other bits flipped, so whatever the ids are, half
of the vertices or more are expected to go.  The tables shrink as fast, and all
rounds together cost little more than the first.

Joins name the vertex before its graph: sorts then compare ids, which differ,
before names, which rarely do.  No neighbourhood is collected: a hub's neighbours meet aggregates that combine
before the shuffle, and joins with stored tables that can be split.
"""

from __future__ import annotations

import itertools
import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grapheval.operators.ranking import positions
from grapheval.session import ScratchSpace, hash_joins


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ``graph, vertexId`` over edge sources and destinations."""
    return edges.select("graph", F.explode(F.array("src", "dst")).alias("vertexId")).distinct()


def _flip(rnd: int) -> Column:
    """The bits of vertex ids that are flipped before they are compared in this round."""
    return F.lit(random.Random(rnd).getrandbits(64) - (1 << 63))


def _lowest_neighbours(pairs: DataFrame, flip: Column) -> DataFrame:
    """``graph, x, up``: each vertex with the lowest of itself and its neighbours, once ``flip`` is applied."""
    ends = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    both = pairs.select("graph", F.explode(ends).alias("e")).select("graph", "e.x", "e.y")
    lowest = F.least(F.min(F.col("y").bitwiseXOR(flip)), F.col("x").bitwiseXOR(flip))
    return both.groupBy("graph", "x").agg(lowest.bitwiseXOR(flip).alias("up"))


def _follow(steps: DataFrame, further: DataFrame) -> DataFrame:
    """Go on from where ``steps`` lead to where ``further`` leads from there, if it does."""
    onward = further.select("graph", F.col("x").alias("up"), F.col("up").alias("next"))
    return steps.join(onward, ["up", "graph"], "left").select("graph", "x", F.coalesce("next", "up").alias("up"))


def connected_components(edges: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Label each vertex with the smallest vertex id of its weak component.

    ``edges`` has ``graph, src, dst``; graphs are labelled independently.
    Returns ``graph, vertexId, componentId`` for every vertex.  The loop runs
    until no edge is left.
    """
    scratch = scratch or ScratchSpace(edges.sparkSession, "components")
    # The first table keeps self-loops, so that it also lists every vertex.  Repeated edges
    # stay until the first round has merged vertices, which saves a shuffle of all edges.
    pairs = scratch.write(edges.select("graph", F.col("src").alias("a"), F.col("dst").alias("b")), "pairs-0")
    merged = []
    with hash_joins(edges.sparkSession):
        for rnd in itertools.count():
            # Stored before they meet the edges, so that adaptive execution can split the partition of a hub.
            lowest = scratch.write(_lowest_neighbours(pairs, _flip(rnd)), f"lowest-{rnd}")
            merged.append(scratch.write(_follow(lowest, lowest), f"merged-{rnd}"))
            scratch.drop(f"lowest-{rnd}")
            left = pairs.where("a != b")
            for end in ("a", "b"):
                stands = merged[-1].select("graph", F.col("x").alias(end), "up")
                left = left.join(stands, [end, "graph"]).withColumn(end, F.col("up")).drop("up")
            left = left.where("a != b").select("graph", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            pairs = scratch.write(left.distinct(), f"pairs-{rnd + 1}")
            scratch.drop(f"pairs-{rnd}")
            if pairs.isEmpty():
                break
        scratch.drop(f"pairs-{rnd + 1}")
        # From the last and smallest table back to the first, which has all vertices.
        roots = scratch.write(reduce(lambda later, earlier: _follow(earlier, later), reversed(merged)), "roots")
        for k in range(len(merged)):
            scratch.drop(f"merged-{k}")
        labels = scratch.write(roots.groupBy("graph", "up").agg(F.min("x").alias("componentId")), "labels")
    return roots.join(labels, ["up", "graph"]).select("graph", F.col("x").alias("vertexId"), "componentId")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``graph, componentId, size``: vertices per component."""
    return labels.groupBy("graph", "componentId").agg(F.count(F.lit(1)).alias("size"))


def component_count(labels: DataFrame) -> DataFrame:
    """``graph, componentCount``: the roots are the vertices labelled by themselves."""
    return (
        labels.where(F.col("componentId") == F.col("vertexId"))
        .groupBy("graph")
        .agg(F.count(F.lit(1)).alias("componentCount"))
    )


def components_by_size(sizes: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """All components, largest first (ties by id), with a gap-free position."""
    return positions(
        sizes, ["graph"], [F.col("size").desc(), F.col("componentId").asc()], "position", scratch
    ).select("graph", "componentId", "size", "position")


def component_size_histogram(sizes: DataFrame) -> DataFrame:
    """``graph, size, components``: how many components have each size."""
    return sizes.groupBy("graph", "size").agg(F.count(F.lit(1)).alias("components"))


def check_component_count(counts: DataFrame, expected: int) -> DataFrame:
    """``graph, expected, found, ok`` for a component count and an expectation."""
    return counts.select(
        "graph",
        F.lit(expected).cast("long").alias("expected"),
        F.col("componentCount").alias("found"),
        (F.col("componentCount") == F.lit(expected)).alias("ok"),
    )


class Graph:
    """A directed multigraph as two DataFrames: ``edges`` and their ``vertices``.

    No edge is dropped or merged; the vertices are the distinct endpoints.
    """

    def __init__(self, edges: DataFrame, vertices: DataFrame):
        self.edges = edges
        self.vertices = vertices

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        return cls(edges, graph_vertices(edges))

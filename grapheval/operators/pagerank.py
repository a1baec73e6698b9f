"""Fixed-round PageRank, rescaled so that a graph's ranks sum to its vertex count.

With N vertices and reset probability p::

    r0(v)   = 1
    r+1(v)  = p + (1 - p) * sum over edge rows u->v of r(u) / outdeg(u)
    rank(v) = r_n(v) * N / sum of r_n

Repeated edges and self-loops count in both the sum and the out-degree; rank
that reaches a vertex without out-edges is not passed on.  The rescale
happens once, after the last round.

Plan shape: parallel edges are folded into one weighted edge, and the weighted
edges are hash-partitioned by source once and kept; a hub source's edges are
spread over several salted partitions, and its rank is repeated per salt.  Each round then shuffles
only the rank table (one row per vertex with in-edges) to meet the edges, and
aggregates contributions by destination with a map-side partial sum.  A vertex
without in-edges is absent from the rank table and holds p, so no round joins
the full vertex list.  Every few rounds the ranks are written to the scratch
space, which cuts the plan's lineage and gives the optimizer real sizes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.session import ScratchSpace, hash_joins


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph", "src").agg(F.count(F.lit(1)).alias("outDegree"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Each edge row with ``weight`` = 1 / out-degree of its source.

    The out-degrees are written first, so that the join meets a stored table
    and adaptive execution can split the partition of a hub's edges.
    """
    degrees = ScratchSpace(edges.sparkSession, "edge-weights").write(out_degrees(edges), "out-degrees")
    return edges.join(degrees, ["graph", "src"]).select(
        "graph", "line_id", "src", "dst", (F.lit(1.0) / F.col("outDegree")).alias("weight")
    )


def validate_parameters(num_iter: int, reset_prob: float) -> None:
    if not isinstance(num_iter, int) or num_iter < 1:
        raise ValueError(f"num_iter must be a whole number of at least 1, got {num_iter!r}")
    if not (0.0 <= float(reset_prob) <= 1.0):
        raise ValueError(f"reset_prob must lie within [0, 1], got {reset_prob!r}")


# A source's weighted edges are split into salted parts of about this many.
HUB_EDGES = 50_000


def hub_sources(weighted: DataFrame, scratch: ScratchSpace, threshold: int = HUB_EDGES) -> tuple[DataFrame, int]:
    """``graph, src, salts`` for sources with more than ``threshold`` weighted edges, and their number.

    A hub gets as many salts as it needs to have at most about ``threshold``
    edges each, however large it is.
    """
    degree = weighted.groupBy("graph", "src").agg(F.count(F.lit(1)).alias("n"))
    hubs = degree.where(F.col("n") > threshold).select("graph", "src", F.ceil(F.col("n") / threshold).cast("int").alias("salts"))
    table = scratch.write(hubs, "hubs")
    return table, table.count()


def pagerank(edges: DataFrame, num_iter: int = 20, reset_prob: float = 0.15,
             scratch: ScratchSpace | None = None, rounds_per_write: int = 5,
             hub_edges: int = HUB_EDGES) -> DataFrame:
    """``graph, vertexId, rank`` for every vertex of every graph in ``edges``.

    The rank table is written to the scratch space every ``rounds_per_write``
    rounds (and after the last); rounds in between stay one lazy plan, so a
    lost executor costs at most that many rounds of recomputation.
    """
    validate_parameters(num_iter, reset_prob)
    spark = edges.sparkSession
    scratch = scratch or ScratchSpace(spark, "pagerank")
    p = F.lit(float(reset_prob))
    damping = F.lit(1.0 - float(reset_prob))

    # Stored, so that the edges are read once and their sources are counted from fewer rows.
    folded = scratch.write(edges.where("graph is not null").groupBy("graph", "src", "dst").agg(F.count(F.lit(1)).alias("mult")), "folded")
    sources = scratch.write(folded.groupBy("graph", "src").agg(F.sum("mult").alias("outDegree")), "sources")
    weighted = folded.join(sources, ["src", "graph"]).select("graph", "src", "dst", (F.col("mult") / F.col("outDegree")).alias("w"))
    # Salt hub sources so that no partition holds a hub's whole fan-out; a
    # hub's rank row is repeated once per salt to meet all its edges.  Without
    # hubs the plain partitioning by source is kept.  The edges are sorted by
    # graph first: rows of one graph side by side make smaller shuffles.
    hubs, hub_count = hub_sources(folded, scratch, hub_edges)
    if hub_count:
        key = ["graph", "src", "salt"]
        salt = F.when(F.col("salts").isNotNull(), F.pmod(F.xxhash64("dst"), F.col("salts"))).otherwise(F.lit(0))
        salted = weighted.join(hubs, ["src", "graph"], "left").select("graph", "src", salt.cast("int").alias("salt"), "dst", "w")

        def spread(ranks: DataFrame) -> DataFrame:
            copies = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
            return ranks.withColumnRenamed("vertexId", "src").join(hubs, ["graph", "src"], "left").select(
                "graph", "src", F.explode(copies).alias("salt"), "r"
            )
    else:
        salted, key = weighted, ["graph", "src"]

        def spread(ranks: DataFrame) -> DataFrame:
            return ranks.withColumnRenamed("vertexId", "src")

    # With a fixed number of sorted parts, no round has to shuffle or sort the edges again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = salted.repartition(parts, *key).sortWithinPartitions(*key).persist(StorageLevel.MEMORY_AND_DISK)

    ranks = None  # vertices with in-edges only; the others hold p
    written = None
    with hash_joins(edges.sparkSession):
        for rnd in range(1, num_iter + 1):
            if ranks is None:
                contrib = weighted.select("graph", "dst", F.col("w").alias("c"))
            else:
                contrib = weighted.join(spread(ranks), key, "left").select(
                    "graph", "dst", (F.col("w") * F.coalesce(F.col("r"), p)).alias("c")
                )
            nxt = contrib.groupBy("graph", "dst").agg((p + damping * F.sum("c")).alias("r"))
            nxt = nxt.withColumnRenamed("dst", "vertexId")
            if rnd % rounds_per_write == 0 or rnd == num_iter:
                nxt = scratch.write(nxt, f"ranks-{rnd}")
                if written is not None:
                    scratch.drop(written)
                written = f"ranks-{rnd}"
            ranks = nxt
    weighted.unpersist()

    # Every vertex has edges in, and so a rank, or edges out.
    vertices = sources.select("graph", F.col("src").alias("vertexId"))
    final = vertices.join(ranks, ["vertexId", "graph"], "full").select(
        "graph", "vertexId", F.coalesce(F.col("r"), p).alias("r")
    )
    final = scratch.write(final, "final")
    totals = final.groupBy("graph").agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("total"))
    if totals.where(F.col("total") <= 0).limit(1).count():
        raise ArithmeticError("the ranks of a graph sum to 0; they cannot be rescaled")
    return final.join(totals, "graph").select(
        "graph", "vertexId", (F.col("r") * F.col("n") / F.col("total")).alias("rank")
    )


def rank_summary(ranks: DataFrame) -> DataFrame:
    """``graph, vertices, sumRank``: a sanity figure; the sum should equal the count."""
    return ranks.groupBy("graph").agg(
        F.count(F.lit(1)).alias("vertices"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("sumRank")
    )

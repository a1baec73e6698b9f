"""Approximate nearest neighbours by inner product, over a graph of near vectors.

NN-descent builds the graph: starting from random blocks, every round joins
each vector's neighbours with one another, because neighbours of neighbours
are likely neighbours, and keeps the nearest of each.  A query walks the graph
greedily from its own place until no neighbour of its best finds is better.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grapheval.session import ScratchSpace

DEGREE = 24  # neighbours kept for each vector, or more where more are asked for
BLOCK = 200  # vectors that meet at random at first, and at most at one vector later
CUTS = 3  # times that the vectors are dealt into random blocks
SETTLED = 0.005  # share of new neighbours under which the graph is done
BEAM = 100  # best finds that a query keeps and follows, or more where more are asked for


def _dot(a: str, b: str) -> Column:
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> cast(x as double) * cast(y as double)), 0D, (s, x) -> s + x)")


def _meet(groups: DataFrame, degree: int) -> DataFrame:
    """``id, other, near``: for each member of a group, the ``degree`` nearest other members that are above its floor."""

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            ids = lists.values.field("id").to_numpy(zero_copy_only=False)
            vectors = lists.values.field("v").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            floors = lists.values.field("floor").to_numpy(zero_copy_only=False)
            at, out = lists.offsets.to_numpy(), []
            for a, b in zip(at[:-1], at[1:]):
                if b - a > 1:
                    near = vectors[a:b] @ vectors[a:b].T
                    np.fill_diagonal(near, -np.inf)
                    k = min(b - a - 1, degree)
                    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    scores = np.take_along_axis(near, best, 1)
                    who, which = np.nonzero(scores > floors[a:b, None])
                    out.append((ids[a:b][who], ids[a:b][best[who, which]], scores[who, which]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "other", "near"])

    return groups.select("members").mapInArrow(meet, "id long, other long, near double")


def _nearest(edges: DataFrame, of: str, by: str, k: int) -> DataFrame:
    """The ``k`` best rows for each value of ``of``, ties to the smaller ``other``."""
    order = Window.partitionBy(of).orderBy(F.col(by).desc(), "other")
    return edges.withColumn("_r", F.row_number().over(order)).where(f"_r <= {k}").drop("_r")


def neighbour_graph(vectors: DataFrame, scratch: ScratchSpace, degree: int = DEGREE) -> DataFrame:
    """``id, other, near`` for the ``degree`` neighbours of every row of ``id, v`` (``v``: doubles of one length).

    ``near`` is the inner product.  A vector that is a neighbour of very many
    has its meeting split by hash, so no group outgrows ``BLOCK`` by much.
    Since nobody keeps fewer than ``degree`` neighbours while there are as many
    others, the links of a small group always lead out of it.
    """
    total = vectors.count()
    blocks = max(1, total // BLOCK)
    members = F.collect_list(F.struct("id", "v", "floor")).alias("members")
    # Several ways of cutting into blocks, so that no block is cut off from the others.
    cuts = F.explode(F.array(*[F.struct(F.lit(c).alias("cut"), F.pmod(F.xxhash64("id", F.lit(-c)), F.lit(blocks)).alias("block")) for c in range(CUTS)]))
    start = _meet(vectors.select("id", "v", F.lit(float("-inf")).alias("floor"), cuts.alias("c")).groupBy("c").agg(members), degree)
    start = start.groupBy("id", "other").agg(F.max("near").alias("near"), F.lit(0).alias("old"))
    graph = scratch.write(_nearest(start, "id", "near", degree), "graph-0")
    turn, fresh = 0, total * degree if blocks > 1 else 0  # in a single block all have met
    while fresh > SETTLED * degree * total:
        turn += 1
        both = graph.select("id", "other", "old").union(graph.select("other", "id", "old")).toDF("hub", "id", "old").groupBy("hub", "id").agg(F.min("old").alias("old"))
        parts = both.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"), F.min("old").alias("met"))
        # A whole group without a new member has met before.
        placed = both.join(parts.where("parts > 1 or met = 0"), "hub").withColumn("part", F.pmod(F.xxhash64("id", F.lit(turn)), "parts"))
        # Only what beats a vector's last neighbour can change its list.
        floor = F.when(F.count(F.lit(1)) >= degree, F.min("near")).otherwise(float("-inf"))
        ready = vectors.join(graph.groupBy("id").agg(floor.alias("floor")), "id")
        met = _meet(placed.select("hub", "part", "id").join(ready, "id").groupBy("hub", "part").agg(members), degree)
        known = graph.withColumn("old", F.lit(1)).unionByName(met.withColumn("old", F.lit(0)))
        merged = known.groupBy("id", "other").agg(F.max("near").alias("near"), F.max("old").alias("old"))
        graph = scratch.write(_nearest(merged, "id", "near", degree), f"graph-{turn}")
        fresh = graph.where("old = 0").count()
        scratch.drop(f"graph-{turn - 1}")
    return graph.drop("old")


def nearest_vectors(rows: DataFrame, queries: Column, k: int = 20, scratch: ScratchSpace | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the largest inner product.

    ``rows`` has ``vec_id, embedding``, all of one length; ``queries`` picks the
    queries among them.  Vectors that are null, zero, or hold a null or
    non-finite number take no part.  Equal vectors share one place in the
    graph, and ties go to the smaller ``vec_id``.  Rows that repeat a vec_id
    with one vector count once.
    """
    scratch = scratch or ScratchSpace(rows.sparkSession, "neighbours")
    fine = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    usable = rows.where(fine).select("vec_id", F.col("embedding").alias("e"), queries.alias("asks"))
    first = usable.groupBy("e").agg(F.min("vec_id").alias("id"))
    places = scratch.write(first.withColumn("length", _dot("e", "e")), "places")
    most = places.agg(F.max("length")).first()[0] or 0.0
    # One more coordinate gives all vectors one length, so that near ones have a large inner product.
    even = F.concat(F.transform("e", lambda x: x.cast("double")), F.array(F.sqrt(F.greatest(F.lit(most) - F.col("length"), F.lit(0.0)))))
    graph = neighbour_graph(scratch.write(places.select("id", even.alias("v")), "vectors"), scratch, max(DEGREE, k + 4))
    links = scratch.write(graph.select("id", "other").union(graph.select("other", "id")).distinct(), "links")

    member = usable.join(places.select("e", "id"), "e").select("vec_id", "id", "asks").distinct()
    member = scratch.write(member, "members")
    asked = scratch.write(places.join(member.where("asks").select("id").distinct(), "id").select(F.col("id").alias("q"), F.col("e").alias("qe")), "asked")
    target = places.select(F.col("id").alias("other"), "e")
    beam = scratch.write(asked.select("q", F.col("q").alias("other"), _dot("qe", "qe").alias("score"), F.lit(False).alias("followed")), "beam-0")
    turn = 0
    while not beam.where("not followed").isEmpty():
        turn += 1
        ahead = beam.where("not followed").select("q", F.col("other").alias("id")).join(links, "id").select("q", "other").distinct()
        new = ahead.join(beam.select("q", "other"), ["q", "other"], "left_anti").join(target, "other").join(asked, "q")
        found = new.select("q", "other", _dot("qe", "e").alias("score"), F.lit(False).alias("followed"))
        kept = _nearest(beam.withColumn("followed", F.lit(True)).unionByName(found), "q", "score", max(BEAM, 2 * k))
        beam = scratch.write(kept, f"beam-{turn}")
        scratch.drop(f"beam-{turn - 1}")

    # Of equal vectors, the k + 1 smallest ids are enough for any query.
    few = member.select("vec_id", "id", F.row_number().over(Window.partitionBy("id").orderBy("vec_id")).alias("r")).where(F.col("r") <= k + 1)
    asking = member.where("asks").select(F.col("vec_id").alias("query_id"), F.col("id").alias("q"))
    best = beam.join(few.select("vec_id", F.col("id").alias("other")), "other").select("q", F.col("vec_id").alias("other"), "score")
    best = _nearest(best, "q", "score", k + 1)
    pairs = asking.join(best, "q").where("query_id != other")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "other"))
    return pairs.select("query_id", rank.alias("rank"), F.col("other").alias("vec_id"), "score").where(F.col("rank") <= k)

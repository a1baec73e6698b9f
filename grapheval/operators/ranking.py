"""Ordering helpers that never put a whole group into one task.

``positions`` numbers every row of a group (1, 2, 3, ... in a given order)
with a global range-partitioned sort instead of a window partitioned by the
group: a group that holds a third of all rows is still spread over many
tasks.  ``top_k`` keeps the first k rows per group; Spark inserts a partial
per-partition limit before the shuffle, so only k rows per group and map
task travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grapheval.session import ScratchSpace

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition id << 33 | row index


def positions(df: DataFrame, by: list[str], order: list[Column], name: str = "position",
              scratch: ScratchSpace | None = None) -> DataFrame:
    """Add a gap-free 1-based ``name`` column per group ``by`` in ``order``.

    The rows are sorted globally by (by, order); each sorted partition holds a
    contiguous key range, so a row's position is the number of rows of its
    group in earlier partitions plus its index within its own partition.  The
    per-partition counts form a table of (groups x partitions) rows.  The
    sorted rows are written to the scratch space once, so that their ids stay
    fixed however often the plan is evaluated.
    """
    spark = df.sparkSession
    scratch = scratch or ScratchSpace(spark, "positions")
    sorted_rows = df.orderBy(*[F.col(c).asc_nulls_first() for c in by], *order)
    with_id = scratch.write(sorted_rows.withColumn("_mid", F.monotonically_increasing_id()), "sorted")
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    with_id = with_id.withColumn("_pid", pid).withColumn("_local", local)
    stats = with_id.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = with_id.join(offsets.drop("_n"), [*by, "_pid"] if by else ["_pid"], "inner")
    pos = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long")
    return joined.withColumn(name, pos).drop("_mid", "_pid", "_local", "_first", "_offset")


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)


NEAR = 1e-9  # ranks that differ by less, relative to their size, count as equal


def top_ranked(ranks: DataFrame, k: int) -> DataFrame:
    """Per graph, the ``k`` vertices of highest rank, near-equal ranks by vertex id.

    At most k vertices by rank, and k by id among those level with the last of
    them, are compared in one place, however many vertices share a rank.
    """
    highest = top_k(ranks, ["graph"], [F.col("rank").desc(), F.col("vertexId")], k).drop("position")
    last = highest.groupBy("graph").agg(F.min("rank").alias("last"))
    level = ranks.join(F.broadcast(last), "graph").where(F.abs(F.col("rank") - F.col("last")) < NEAR * F.col("last")).drop("last")
    near = top_k(level, ["graph"], [F.col("vertexId")], k).drop("position")
    few = highest.unionByName(near).dropDuplicates(["graph", "vertexId"])
    falling = Window.partitionBy("graph").orderBy(F.col("rank").desc(), "vertexId")
    drop = F.col("rank") <= F.lag("rank").over(falling) * (1 - NEAR)
    steps = few.withColumn("drop", F.when(drop, 1).otherwise(0)).withColumn("step", F.sum("drop").over(falling))
    return top_k(steps, ["graph"], [F.col("step"), F.col("vertexId")], k).drop("drop", "step")


def read_order_positions(raw: DataFrame, file_col: str, block_col: str, name: str = "line_no") -> DataFrame:
    """Number the lines of each file 1, 2, 3, ... in the order they were read.

    ``raw`` must come straight from a text scan with ``block_col`` set to
    ``_metadata.file_block_start`` and a ``_mid`` column from
    ``monotonically_increasing_id()``: a scan reads each split of a file, in
    order, inside one partition, so a line's number is the number of lines in
    the file's earlier splits plus its index within its own split.  Only the
    per-split counts (one row per split) are aggregated; they are stored before
    they are joined back, so that Spark knows how few they are and need not
    shuffle the lines.
    """
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = raw.withColumn("_pid", pid).withColumn("_local", local)
    splits = tagged.groupBy(file_col, block_col, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = ScratchSpace(raw.sparkSession, "line-offsets").write(offsets, "splits")
    numbered = tagged.join(offsets, [file_col, block_col, "_pid"])
    line = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long")
    return numbered.withColumn(name, line).drop("_pid", "_local", "_first", "_offset", "_mid")

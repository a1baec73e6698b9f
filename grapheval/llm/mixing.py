"""Mix the sources of a corpus to target weights by repeating documents.

Words are counted per source, every source gets a target share, and the ratio
of target to size is the source's repetition rate.  Each document is then
taken floor(rate) times, plus once more with a probability equal to the
fraction, drawn from a hash of its id, so that reruns agree.  Of a fixed number of
hash seeds a source uses the one whose draw comes nearest to its target, so that
small sources and those with a few long documents meet theirs as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grapheval.session import ScratchSpace

# Words stand between ASCII white space.
_SIZE = r"size(array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), ''))"
MAX_REPEATS = 3.0
DRAWS = 64  # hash seeds tried for each source


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from ``source, size`` rows.

    Sources in code-point order, null last, take the ``weights`` in turn.  All
    targets together equal all sizes together.  A target stops at
    ``max_repeats`` times its source's size and the excess goes to the others
    by weight: the targets are then ``min(cap, level * weight)`` for one common
    level, found from running totals in order of cap by weight.  Works on one
    row per source.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighted = totals.select("*", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("cap"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if every source before this one stops at its cap and no other does.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    # The first source whose cap is above that level is the first without a stop.
    right = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.least("cap", right["level"] * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """How often a document is taken: floor(rate), and once more by a hash-seeded draw."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("long")


def _plan(docs: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, DataFrame]:
    """``doc_id, source, size`` of every row, and each source's target with the seed that comes nearest to it."""
    size = F.expr(_SIZE).cast("long")
    sized = scratch.write(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = scratch.write(source_targets(sized).withColumnRenamed("source", "of_source"), "targets")
    drawn = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source", "source_size", "target", "rate").agg(
        *[F.sum(copies(F.col("rate"), F.col("doc_id"), F.lit(k)) * F.col("size")).alias(f"drawn_{k}") for k in range(DRAWS)]
    )
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"drawn_{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(DRAWS)]))
    return sized, scratch.write(drawn.select("of_source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "seeds")


def plan_mix(docs: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every document.

    ``size`` counts words; a null or empty text has none, and a source without
    words gets none.  A null source is a source of its own.  Repeated rows with
    one doc_id share their draw.  The texts are read once; what follows works
    on three narrow columns.
    """
    sized, targets = _plan(docs, scratch or ScratchSpace(docs.sparkSession, "mix"))
    mixed = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    mixed = mixed.withColumn("copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`plan_mix` takes it, columns unchanged."""
    _, targets = _plan(docs, scratch or ScratchSpace(docs.sparkSession, "mix"))
    d, t = docs.alias("d"), targets.select("of_source", "rate", "seed").alias("t")
    joined = d.join(t, F.col("d.source").eqNullSafe(F.col("t.of_source")))
    taken = joined.select("d.*", copies(F.col("t.rate"), F.col("d.doc_id"), F.col("t.seed")).alias("_copies")).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.expr("sequence(1L, _copies)"))).select(*docs.columns)

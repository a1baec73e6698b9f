"""Per-stage and per-stage-attempt totals, names and run-time distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grapheval.functions.columns import zero_if_null
from grapheval.operators.ranking import top_k
from grapheval.operators.tasks import shuffle_read_bytes, spill_bytes
from grapheval.sources.event_log import STAGE_COMPLETED, events_of


def _sums():
    return [
        F.sum("run_ms").alias("run_ms"),
        F.sum("gc_ms").alias("gc_ms"),
        F.sum(shuffle_read_bytes()).alias("shuffle_read_bytes"),
        F.sum("written_bytes").alias("shuffle_write_bytes"),
        F.sum(spill_bytes()).alias("spill_bytes"),
    ]


def stage_totals(tasks: DataFrame) -> DataFrame:
    """Per log and stage: sums over every task of every attempt, failed included."""
    return tasks.where(F.col("stage_id").isNotNull()).groupBy("log_id", "stage_id").agg(*_sums())


def stage_attempt_totals(tasks: DataFrame) -> DataFrame:
    """Per log, stage and attempt: the same sums plus the number of failed tasks."""
    return (
        tasks.where(F.col("stage_id").isNotNull())
        .groupBy("log_id", "stage_id", "stage_attempt_id")
        .agg(*_sums(), F.sum("failed").alias("task_failed"))
    )


def stage_completions(events: DataFrame) -> DataFrame:
    """``log_id, seq, stage_id, stage_attempt_id, stage_name`` as written (no defaults)."""
    return events_of(events, STAGE_COMPLETED).select(
        "log_id",
        "seq",
        F.col("info_stage_id").alias("stage_id"),
        F.col("info_stage_attempt_id").alias("stage_attempt_id"),
        F.col("info_stage_name").alias("stage_name"),
    )


def stage_names(events: DataFrame) -> DataFrame:
    """Name of each stage from its last completion line, whatever the attempt."""
    return (
        stage_completions(events)
        .where(F.col("stage_id").isNotNull())
        .groupBy("log_id", "stage_id")
        .agg(F.max(F.struct("seq", "stage_name")).alias("last"))
        .select("log_id", "stage_id", "last.stage_name")
    )


def stage_attempt_names(events: DataFrame) -> DataFrame:
    """Name of each stage attempt from its last completion line; no attempt id is 0."""
    return (
        stage_completions(events)
        .where(F.col("stage_id").isNotNull())
        .withColumn("stage_attempt_id", zero_if_null(F.col("stage_attempt_id")))
        .groupBy("log_id", "stage_id", "stage_attempt_id")
        .agg(F.max(F.struct("seq", "stage_name")).alias("last"))
        .select("log_id", "stage_id", "stage_attempt_id", "last.stage_name")
    )


def _lower_median(values: DataFrame, below: DataFrame | None = None) -> DataFrame:
    """Smallest run time whose cumulative count reaches half of the stage's tasks.

    ``values`` holds ``log_id, stage_id, run_ms, n, tasks``: counts of distinct
    run times (all of a stage's, or a bracket of them) and the stage's task
    count; ``below`` counts the tasks under the bracket.
    """
    w = Window.partitionBy("log_id", "stage_id").orderBy("run_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.withColumn("cum", F.sum("n").over(w))
    if below is not None:
        cum = cum.join(below, ["log_id", "stage_id"], "left").withColumn(
            "cum", F.col("cum") + F.coalesce(F.col("below"), F.lit(0))
        )
    return cum.groupBy("log_id", "stage_id").agg(
        F.min(F.when(2 * F.col("cum") >= F.col("tasks"), F.col("run_ms"))).alias("median_run_ms")
    )


def stage_skew(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stage: task count, exact lower median and maximum run time, and their ratio.

    The median is exact.  A quantile sketch (rank error at most tasks /
    accuracy) brackets it first, so only the distinct run times inside the
    bracket are ordered per stage, and the tasks below it are just counted;
    a stage whose bracket misses the median falls back to all its distinct
    run times.
    """
    staged = tasks.where(F.col("stage_id").isNotNull())
    slack = 2.0 / accuracy
    bracket = F.percentile_approx("run_ms", [max(0.0, 0.5 - slack), min(1.0, 0.5 + slack)], accuracy)
    stats = staged.groupBy("log_id", "stage_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.max("run_ms").alias("max_run_ms"), bracket.alias("b")
    ).select("log_id", "stage_id", "tasks", "max_run_ms", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    per_value = staged.groupBy("log_id", "stage_id", "run_ms").agg(F.count(F.lit(1)).alias("n"))
    placed = per_value.join(stats.select("log_id", "stage_id", "tasks", "lo", "hi"), ["log_id", "stage_id"])
    below = placed.where(F.col("run_ms") < F.col("lo")).groupBy("log_id", "stage_id").agg(F.sum("n").alias("below"))
    inside = placed.where((F.col("run_ms") >= F.col("lo")) & (F.col("run_ms") <= F.col("hi")))
    found = _lower_median(inside, below)
    missed = stats.join(found.where(F.col("median_run_ms").isNotNull()), ["log_id", "stage_id"], "left_anti")
    fallback = _lower_median(
        per_value.join(missed.select("log_id", "stage_id", "tasks"), ["log_id", "stage_id"])
    )
    medians = found.where(F.col("median_run_ms").isNotNull()).unionByName(fallback)
    return stats.join(medians, ["log_id", "stage_id"]).select(
        "log_id", "stage_id", "tasks", "median_run_ms", "max_run_ms",
        F.when(F.col("median_run_ms") != 0, F.col("max_run_ms") / F.col("median_run_ms")).alias("skew"),
    )


def task_runtime_quantiles(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of task run time per stage (rank error 1/accuracy)."""
    q = F.percentile_approx("run_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        tasks.where(F.col("stage_id").isNotNull())
        .groupBy("log_id", "stage_id")
        .agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"))
        .select(
            "log_id", "stage_id", "tasks",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p95"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def first_stages(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest stage ids of each log's report, numbered from 1."""
    return top_k(report, ["log_id"], [F.col("stage_id").asc()], n)

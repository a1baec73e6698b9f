"""Per-run figures from event logs, run configuration and run comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.functions.columns import config_columns, non_empty, to_gigabytes, to_megabytes
from grapheval.operators.tasks import shuffle_read_bytes
from grapheval.sources.event_log import (
    APPLICATION_END,
    APPLICATION_START,
    ENVIRONMENT_UPDATE,
    EXECUTOR_ADDED,
    EXECUTOR_REMOVED,
    events_of,
)

KRYO = "org.apache.spark.serializer.KryoSerializer"


def first_properties(events: DataFrame) -> DataFrame:
    """``log_id, properties``: the first property map of each log that sets anything; nulls count as unset."""
    set_values = F.map_filter("properties", lambda _, value: value.isNotNull())
    return (
        events_of(events, ENVIRONMENT_UPDATE)
        .withColumn("properties", set_values)
        .where(F.size("properties") > 0)
        .groupBy("log_id")
        .agg(F.min_by("properties", "seq").alias("properties"))
    )


def spark_properties(events: DataFrame) -> DataFrame:
    return first_properties(events).select("log_id", F.explode("properties").alias("key", "value"))


def run_config(events: DataFrame, logs: DataFrame) -> DataFrame:
    """The eight reported settings per good log, as text, null when unset."""
    return logs.join(first_properties(events), "log_id", "left").select(
        "log_id", *config_columns(F.col("properties"))
    )


def with_config(df: DataFrame, config: DataFrame) -> DataFrame:
    """Repeat a log's settings on each of its rows (one config row per log)."""
    return df.join(config, "log_id", "left")


def application_start(events: DataFrame) -> DataFrame:
    """``log_id, app_id, app_name, start`` from the first start of an application in each log."""
    first = F.min(F.struct("seq", "app_id", "app_name", F.col("timestamp").alias("start"))).alias("s")
    return events_of(events, APPLICATION_START).groupBy("log_id").agg(first).select("log_id", "s.app_id", "s.app_name", "s.start")


def application_end(events: DataFrame) -> DataFrame:
    """``log_id, end`` from the last end of an application in each log."""
    last = F.max(F.struct("seq", F.col("timestamp").alias("end"))).alias("e")
    return events_of(events, APPLICATION_END).groupBy("log_id").agg(last).select("log_id", "e.end")


def run_summary(events: DataFrame, tasks: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per good log: application, duration, GC and run time, shuffle and spill."""
    start, end = application_start(events), application_end(events)
    sums = tasks.groupBy("log_id").agg(
        F.sum("gc_ms").alias("gc_ms"),
        F.sum("run_ms").alias("run_ms"),
        F.sum(shuffle_read_bytes()).alias("read"),
        F.sum("written_bytes").alias("written"),
        F.sum("memory_spill_bytes").alias("mem"),
        F.sum("disk_spill_bytes").alias("disk"),
    )
    zero = F.lit(0).cast("long")
    j = logs.join(start, "log_id", "left").join(end, "log_id", "left").join(sums, "log_id", "left")
    return j.select(
        "log_id",
        "app_id",
        "app_name",
        ((F.col("end") - F.col("start")) / F.lit(1000.0)).alias("duration_s"),
        (F.coalesce("gc_ms", zero) / F.lit(1000.0)).alias("gc_s"),
        (F.coalesce("run_ms", zero) / F.lit(1000.0)).alias("exec_runtime_s"),
        to_gigabytes(F.coalesce("read", zero)).alias("shuffle_read_gb"),
        to_gigabytes(F.coalesce("written", zero)).alias("shuffle_write_gb"),
        to_megabytes(F.coalesce("mem", zero)).alias("spill_mem_mb"),
        to_megabytes(F.coalesce("disk", zero)).alias("spill_disk_mb"),
    )


def gc_share_by_run(tasks: DataFrame, config: DataFrame) -> DataFrame:
    sums = tasks.groupBy("log_id").agg(F.sum("run_ms").alias("run_ms"), F.sum("gc_ms").alias("gc_ms"))
    return sums.join(config, "log_id", "left").select(
        "log_id", "run_ms", "gc_ms",
        F.when(F.col("run_ms") != 0, F.col("gc_ms") / F.col("run_ms")).alias("gc_share"),
        "spark_executor_memory", "spark_serializer",
    )


def log_app_ids(summary: DataFrame) -> DataFrame:
    """``app_id, log_id``: one log per application id (the smallest log id if several)."""
    return summary.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(F.min("log_id").alias("log_id"))


def compare_runs(runs: DataFrame, workload: list[str], factor: str, value: str, baseline: str) -> DataFrame:
    """Per workload and factor: run count, mean and median, and change against a baseline.

    ``change_pct`` = 100 * (mean - b) / b, where b is the mean of the same
    workload's row whose factor equals ``baseline``; null when there is none.
    The median of an even count is the mean of the two middle values.
    """
    stats = runs.groupBy(*workload, factor).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(value).alias("mean_s"),
        F.percentile(value, F.lit(0.5)).alias("median_s"),
    )
    base = stats.where(F.col(factor) == F.lit(baseline)).select(
        *[F.col(c).alias(f"_b_{c}") for c in workload], F.col("mean_s").alias("_b")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in workload]
    if not workload:
        raise ValueError("a comparison needs at least one workload column")
    joined = stats.join(base, cond, "left")
    change = F.when(F.col("_b") != 0, F.lit(100.0) * (F.col("mean_s") - F.col("_b")) / F.col("_b"))
    return joined.select(*workload, factor, "runs", "mean_s", "median_s", change.alias("change_pct"))


def config_comparison(sheet_runs: DataFrame, summary: DataFrame, config: DataFrame) -> DataFrame:
    """Recorded runs grouped by workload and serializer, against the Kryo baseline."""
    factor = log_app_ids(summary).join(config.select("log_id", "spark_serializer"), "log_id", "left")
    runs = (
        sheet_runs.where(F.col("duration_s").isNotNull())
        .join(factor, "app_id", "left")
        .select(
            F.upper("algorithm").alias("algorithm"),
            F.upper("dataset").alias("dataset"),
            F.col("spark_serializer").alias("factor"),
            "duration_s",
        )
    )
    return compare_runs(runs, ["algorithm", "dataset"], "factor", "duration_s", KRYO)


def memory_sweep_comparison(summary: DataFrame, config: DataFrame) -> DataFrame:
    """Logged runs per application name and executor memory, against the 3g baseline."""
    runs = (
        summary.where(F.col("duration_s").isNotNull())
        .join(config.select("log_id", "spark_executor_memory"), "log_id", "left")
        .select("app_name", F.col("spark_executor_memory").alias("factor"), "duration_s")
    )
    return compare_runs(runs, ["app_name"], "factor", "duration_s", "3g")


def setting_recommendation(serializer: DataFrame, memory: DataFrame) -> DataFrame:
    """Per workload and kind of setting, the setting with the shortest mean duration.

    A workload is an algorithm and dataset, or an application name.  It gets a
    recommendation only if at least two settings were tried; ties go to the
    setting named first.  The change against the baseline stays beside the
    choice, so that a reader sees what adopting it would bring.
    """
    none = F.lit(None).cast("string")
    workload = ["algorithm", "dataset", "app_name"]
    figures = ["factor", "runs", "mean_s", "change_pct"]
    both = serializer.select(F.lit("serializer").alias("kind"), "algorithm", "dataset", none.alias("app_name"), *figures).unionByName(
        memory.select(F.lit("executor_memory").alias("kind"), none.alias("algorithm"), none.alias("dataset"), "app_name", *figures)
    )
    best = F.min(F.struct("mean_s", "factor", "runs", "change_pct"))
    chosen = both.where("factor is not null").groupBy("kind", *workload).agg(best.alias("b"), F.count(F.lit(1)).alias("settings"))
    return chosen.where("settings > 1").select(
        "kind", *workload, F.col("b.factor").alias("recommended"), "b.runs", "b.mean_s",
        F.col("b.change_pct").alias("change_pct_vs_baseline"), "settings",
    )


def run_sheet_vs_logs(sheet_runs: DataFrame, summary: DataFrame) -> DataFrame:
    logs = log_app_ids(summary).join(
        summary.select("log_id", F.col("duration_s").alias("log_duration_s"), F.col("gc_s").alias("log_gc_s")),
        "log_id",
    )
    return sheet_runs.join(logs, "app_id", "left").select(
        "app_id", "log_id",
        F.col("duration_s").alias("sheet_duration_s"),
        F.col("gc_s").alias("sheet_gc_s"),
        "log_duration_s", "log_gc_s",
        (F.col("duration_s") - F.col("log_duration_s")).alias("diff_duration_s"),
    )


def event_kind_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("log_id", "event").agg(F.count(F.lit(1)).alias("lines"))


def log_coverage(tasks: DataFrame, executor_ids: DataFrame, logs: DataFrame) -> DataFrame:
    t = tasks.groupBy("log_id").agg(F.count(F.lit(1)).alias("tasks"))
    e = executor_ids.groupBy("log_id").agg(F.count(F.lit(1)).alias("executors"))
    zero = F.lit(0).cast("long")
    return logs.join(t, "log_id", "left").join(e, "log_id", "left").select(
        "log_id", F.coalesce("tasks", zero).alias("tasks"), F.coalesce("executors", zero).alias("executors")
    )


def live_run_status(events: DataFrame, tasks: DataFrame, stages_done: DataFrame, summary: DataFrame,
                    logs: DataFrame) -> DataFrame:
    """Progress per log: tasks done and failed, stages completed, executors alive, ended."""
    t = tasks.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("tasks_done"), F.sum("failed").alias("tasks_failed")
    )
    s = (
        stages_done.where(F.col("stage_id").isNotNull())
        .select("log_id", "stage_id", F.coalesce("stage_attempt_id", F.lit(0).cast("long")).alias("a"))
        .distinct()
        .groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("stages_completed"))
    )
    is_add = F.col("event") == EXECUTOR_ADDED
    last = (
        events.where((is_add | (F.col("event") == EXECUTOR_REMOVED)) & non_empty(F.col("executor_id")))
        .groupBy("log_id", "executor_id")
        .agg(F.max(F.struct("seq", is_add.alias("added"))).alias("last"))
        .groupBy("log_id")
        .agg(F.count_if(F.col("last.added")).alias("executors_alive"))
    )
    ended = events_of(events, APPLICATION_END).select("log_id").distinct().withColumn("finished", F.lit(True))
    zero = F.lit(0).cast("long")
    j = (
        logs.join(summary.select("log_id", "app_id"), "log_id", "left")
        .join(t, "log_id", "left").join(s, "log_id", "left").join(last, "log_id", "left")
        .join(ended, "log_id", "left")
    )
    return j.select(
        "log_id", "app_id",
        F.coalesce("tasks_done", zero).alias("tasks_done"),
        F.coalesce("tasks_failed", zero).alias("tasks_failed"),
        F.coalesce("stages_completed", zero).alias("stages_completed"),
        F.coalesce("executors_alive", zero).alias("executors_alive"),
        F.coalesce("finished", F.lit(False)).alias("finished"),
    )


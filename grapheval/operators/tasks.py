"""Finished tasks: flat metrics, executor attribution and per-task figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grapheval.functions.columns import (
    first_nonempty,
    first_nonzero,
    non_empty,
    task_failed,
    to_megabytes,
    zero_if_null,
)
from grapheval.sources.event_log import EXECUTOR_ADDED, TASK_END, events_of

TASK_COLUMNS = (
    "log_id", "seq", "stage_id", "stage_attempt_id", "executor_id", "host", "reason", "failed",
    "run_ms", "gc_ms", "local_bytes", "remote_bytes", "remote_disk_bytes", "written_bytes",
    "memory_spill_bytes", "disk_spill_bytes",
)


def task_metrics(events: DataFrame) -> DataFrame:
    """One row per ``TaskEnd`` line; absent counters and attempt ids are 0.

    Remote-to-disk bytes accept both spellings of the key, taking the first
    that is neither null nor 0.  A task fails unless its reason is exactly
    ``Success``.
    """
    return events_of(events, TASK_END).select(
        "log_id",
        "seq",
        "stage_id",
        zero_if_null(F.col("stage_attempt_id")).alias("stage_attempt_id"),
        F.col("task_executor_id").alias("executor_id"),
        F.col("task_host").alias("host"),
        "reason",
        task_failed(F.col("reason")).alias("failed"),
        zero_if_null(F.col("run_ms")).alias("run_ms"),
        zero_if_null(F.col("gc_ms")).alias("gc_ms"),
        zero_if_null(F.col("local_bytes")).alias("local_bytes"),
        zero_if_null(F.col("remote_bytes")).alias("remote_bytes"),
        first_nonzero(F.col("remote_disk_bytes_spaced"), F.col("remote_disk_bytes_joined")).alias("remote_disk_bytes"),
        zero_if_null(F.col("written_bytes")).alias("written_bytes"),
        zero_if_null(F.col("memory_spill_bytes")).alias("memory_spill_bytes"),
        zero_if_null(F.col("disk_spill_bytes")).alias("disk_spill_bytes"),
    )


def shuffle_read_bytes() -> "F.Column":
    """Local + remote + remote-to-disk bytes, as the reports define a shuffle read."""
    return F.col("local_bytes") + F.col("remote_bytes") + F.col("remote_disk_bytes")


def spill_bytes() -> "F.Column":
    return F.col("memory_spill_bytes") + F.col("disk_spill_bytes")


def shuffle_megabytes(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        "log_id", "seq",
        to_megabytes(shuffle_read_bytes()).alias("shuffle_read_mb"),
        to_megabytes(F.col("written_bytes")).alias("shuffle_write_mb"),
    )


def spill_megabytes(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        "log_id", "seq",
        to_megabytes(F.col("memory_spill_bytes")).alias("memory_spill_mb"),
        to_megabytes(F.col("disk_spill_bytes")).alias("disk_spill_mb"),
        to_megabytes(spill_bytes()).alias("spill_mb"),
    )


def executor_adds(events: DataFrame) -> DataFrame:
    """``log_id, seq, executor_id, host`` of adds with a non-empty id and host."""
    host = first_nonempty(F.col("info_host"), F.col("info_executor_host"))
    return (
        events_of(events, EXECUTOR_ADDED)
        .select("log_id", "seq", "executor_id", host.alias("host"))
        .where(non_empty(F.col("executor_id")) & non_empty(F.col("host")))
    )


def first_adds(events: DataFrame) -> DataFrame:
    """``log_id, host, executor_id, first_seq``: each executor's first add on a host."""
    return executor_adds(events).groupBy("log_id", "host", "executor_id").agg(F.min("seq").alias("first_seq"))


def host_executors(events: DataFrame) -> DataFrame:
    """Executors ever added on each host, in order of their first add there."""
    ordered = F.array_sort(F.collect_list(F.struct("first_seq", "executor_id")))
    return first_adds(events).groupBy("log_id", "host").agg(
        F.transform(ordered, lambda x: x["executor_id"]).alias("executors"),
        F.count(F.lit(1)).alias("executor_count"),
    )


def host_windows(events: DataFrame) -> DataFrame:
    """Per host: its first executor and the lines between which it was alone.

    ``first_seq`` is the first executor's first add, ``second_seq`` the first
    add of a second distinct executor (null if none).  Only the first two
    executors of each host are kept before the per-host window is formed.
    """
    w = Window.partitionBy("log_id", "host").orderBy("first_seq", "executor_id")
    ranked = first_adds(events).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    return ranked.groupBy("log_id", "host").agg(
        F.max(F.when(F.col("_n") == 1, F.col("executor_id"))).alias("only_executor"),
        F.max(F.when(F.col("_n") == 1, F.col("first_seq"))).alias("first_seq"),
        F.max(F.when(F.col("_n") == 2, F.col("first_seq"))).alias("second_seq"),
    )


def attribute_tasks(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``executor_id`` and ``attribution`` ('direct', 'host' or 'none').

    A task naming an executor keeps it.  Otherwise, when exactly one executor
    has been added on the task's host at earlier lines, the task goes to that
    executor: an as-of join on the host's (small) table of add windows.  Only
    the tasks that need it take part in the join.
    """
    direct = non_empty(F.col("executor_id"))
    named = tasks.where(direct).withColumn("attribution", F.lit("direct"))
    unnamed = tasks.where(~direct | F.col("executor_id").isNull())
    windows = host_windows(events)
    alone = (
        non_empty(F.col("host"))
        & (F.col("first_seq") < F.col("seq"))
        & (F.col("second_seq").isNull() | (F.col("seq") < F.col("second_seq")))
    )
    resolved = (
        unnamed.join(windows, ["log_id", "host"], "left")
        .withColumn("executor_id", F.when(alone, F.col("only_executor")))
        .withColumn("attribution", F.when(alone, F.lit("host")).otherwise(F.lit("none")))
        .drop("only_executor", "first_seq", "second_seq")
    )
    return named.unionByName(resolved)


def task_attribution(attributed: DataFrame) -> DataFrame:
    return attributed.select("log_id", "seq", "executor_id", "attribution")


def attribution_counts(attributed: DataFrame, logs: DataFrame) -> DataFrame:
    """Per good log: all tasks, tasks resolved by host, tasks left unattributed."""
    counts = attributed.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("attribution") == "host").alias("via_host"),
        F.count_if(F.col("attribution") == "none").alias("unattributed"),
    )
    zero = F.lit(0).cast("long")
    return logs.join(counts, "log_id", "left").select(
        "log_id",
        F.coalesce("tasks", zero).alias("tasks"),
        F.coalesce("via_host", zero).alias("via_host"),
        F.coalesce("unattributed", zero).alias("unattributed"),
    )


def task_end_reasons(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("log_id", "reason").agg(
        task_failed(F.col("reason")).alias("failed"), F.count(F.lit(1)).alias("tasks")
    ).select("log_id", "reason", "failed", "tasks")


def host_task_failures(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("log_id", "host").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("failed").alias("failed")
    ).select("log_id", "host", "tasks", "failed", (F.col("failed") / F.col("tasks")).alias("failure_rate"))

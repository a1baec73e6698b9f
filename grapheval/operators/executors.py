"""Per-executor lifetime, storage memory, task totals and the combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.functions.columns import first_nonempty, non_empty, to_megabytes, uptime_ms
from grapheval.operators.tasks import shuffle_read_bytes
from grapheval.sources.event_log import BLOCK_MANAGER_ADDED, EXECUTOR_ADDED, EXECUTOR_REMOVED, events_of


def executor_totals(attributed: DataFrame) -> DataFrame:
    """Sums and task counts per attributed executor; unattributed tasks are skipped."""
    return (
        attributed.where(F.col("executor_id").isNotNull())
        .groupBy("log_id", "executor_id")
        .agg(
            F.sum("run_ms").alias("run_ms"),
            F.sum("gc_ms").alias("gc_ms"),
            F.sum(shuffle_read_bytes()).alias("shuffle_read_bytes"),
            F.sum("written_bytes").alias("shuffle_write_bytes"),
            F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
            F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
            F.count(F.lit(1)).alias("tasks_total"),
            F.sum("failed").alias("tasks_failed"),
        )
    )


def executor_lifetime(events: DataFrame) -> DataFrame:
    """Host, cores, profile and add time from the last add; remove time from the last removal.

    The "last" line is the greatest ``seq``: a struct led by ``seq`` is
    aggregated with ``max``, which ignores the rows of the other kind.
    """
    is_add = F.col("event") == EXECUTOR_ADDED
    is_remove = F.col("event") == EXECUTOR_REMOVED
    host = first_nonempty(F.col("info_host"), F.col("info_executor_host"))
    profile = F.coalesce(F.col("info_profile_id"), F.col("profile_id"))
    add = F.struct("seq", host.alias("host"), F.col("info_total_cores").alias("total_cores"),
                   profile.alias("resource_profile_id"), F.col("timestamp").alias("add_time"))
    remove = F.struct("seq", F.col("timestamp").alias("remove_time"))
    return (
        events.where((is_add | is_remove) & non_empty(F.col("executor_id")))
        .groupBy("log_id", "executor_id")
        .agg(F.max(F.when(is_add, add)).alias("a"), F.max(F.when(is_remove, remove)).alias("r"))
        .select("log_id", "executor_id", "a.host", "a.total_cores", "a.resource_profile_id", "a.add_time",
                "r.remove_time")
    )


def executor_uptime(lifetime: DataFrame) -> DataFrame:
    return lifetime.select(
        "log_id", "executor_id", "add_time", "remove_time",
        uptime_ms(F.col("add_time"), F.col("remove_time")).alias("uptime_ms"),
    )


def executor_memory(events: DataFrame) -> DataFrame:
    """Storage capacity from each executor's last block-manager registration.

    Reads Spark's layout (``Block Manager ID`` with top-level capacities) and
    falls back to a nested ``Block Manager`` record; absent capacities are 0.
    """
    bm_id = F.coalesce(F.col("bm_id_executor_id"), F.col("bm_executor_id"))
    on = F.coalesce(F.col("max_onheap"), F.col("bm_onheap"), F.lit(0).cast("long"))
    off = F.coalesce(F.col("max_offheap"), F.col("bm_offheap"), F.lit(0).cast("long"))
    return (
        events_of(events, BLOCK_MANAGER_ADDED)
        .select("log_id", "seq", bm_id.alias("executor_id"), on.alias("on"), off.alias("off"))
        .where(non_empty(F.col("executor_id")))
        .groupBy("log_id", "executor_id")
        .agg(F.max(F.struct("seq", "on", "off")).alias("last"))
        .select("log_id", "executor_id", F.col("last.on").alias("max_onheap_bytes"),
                F.col("last.off").alias("max_offheap_bytes"))
    )


def executor_ids(totals: DataFrame, lifetime: DataFrame, memory: DataFrame) -> DataFrame:
    """Every executor id seen in tasks, lifetime events or block-manager registrations."""
    cols = ["log_id", "executor_id"]
    return totals.select(*cols).unionByName(lifetime.select(*cols)).unionByName(memory.select(*cols)).distinct()


def combine_executors(ids: DataFrame, totals: DataFrame, lifetime: DataFrame, memory: DataFrame) -> DataFrame:
    """One row per executor id: descriptions null when absent, numbers 0."""
    zero = F.lit(0).cast("long")
    key = ["log_id", "executor_id"]
    j = ids.join(lifetime, key, "left").join(memory, key, "left").join(totals, key, "left")
    return j.select(
        "log_id",
        "executor_id",
        "host",
        "total_cores",
        "resource_profile_id",
        uptime_ms(F.col("add_time"), F.col("remove_time")).alias("uptime_ms"),
        to_megabytes(F.coalesce("max_onheap_bytes", zero)).alias("max_onheap_mb"),
        to_megabytes(F.coalesce("max_offheap_bytes", zero)).alias("max_offheap_mb"),
        F.coalesce("run_ms", zero).alias("executor_run_time_ms"),
        F.coalesce("gc_ms", zero).alias("jvm_gc_time_ms"),
        to_megabytes(F.coalesce("shuffle_read_bytes", zero)).alias("shuffle_read_mb"),
        to_megabytes(F.coalesce("shuffle_write_bytes", zero)).alias("shuffle_write_mb"),
        to_megabytes(F.coalesce("memory_spill_bytes", zero)).alias("memory_spill_mb"),
        to_megabytes(F.coalesce("disk_spill_bytes", zero)).alias("disk_spill_mb"),
        F.coalesce("tasks_total", zero).alias("tasks_total"),
        F.coalesce("tasks_failed", zero).alias("tasks_failed"),
    )

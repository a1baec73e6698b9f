"""Why a run was slow or failed: memory headroom, lost work, slow hosts, and where the time went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grapheval.functions.columns import memory_bytes, zero_if_null
from grapheval.operators.cluster_use import running_tasks
from grapheval.operators.runs import application_end, application_start
from grapheval.operators.tasks import spill_bytes
from grapheval.sources.event_log import TASK_END, events_of

OUT_OF_MEMORY = "java.lang.OutOfMemoryError"


def memory_headroom(events: DataFrame, tasks: DataFrame, config: DataFrame) -> DataFrame:
    """Per log with tasks, the highest memory use of an executor against its configured memory.

    A peak is null if no task reports it; ``heap_share`` is null without a limit above 0.
    """
    peaks = events_of(events, TASK_END).groupBy("log_id").agg(
        F.max("heap_bytes").alias("peak_heap_bytes"),
        F.max("offheap_bytes").alias("peak_offheap_bytes"),
        F.max("execution_bytes").alias("peak_execution_bytes"),
        F.count_if(F.col("error_class") == OUT_OF_MEMORY).alias("oom_tasks"),
    )
    spills = tasks.groupBy("log_id").agg(F.sum(spill_bytes()).alias("spill_bytes"))
    limits = config.select("log_id", "spark_executor_memory", memory_bytes(F.col("spark_executor_memory")).alias("limit_bytes"))
    return peaks.join(spills, "log_id").join(limits, "log_id", "left").select(
        "log_id", "spark_executor_memory", "limit_bytes", "peak_heap_bytes", "peak_offheap_bytes", "peak_execution_bytes",
        F.when(F.col("limit_bytes") > 0, F.col("peak_heap_bytes") / F.col("limit_bytes")).alias("heap_share"), "spill_bytes", "oom_tasks",
    )


def _last_attempts(events: DataFrame) -> DataFrame:
    """``log_id, stage_id, partition_id, last_task, last_seq, other_seq``: the task that reported last, and when another one last did."""
    part = ["log_id", "stage_id", "partition_id"]
    named = events_of(events, TASK_END).where("stage_id is not null and partition_id is not null and task_id is not null")
    tasks = named.groupBy(*part, "task_id").agg(F.max("seq").alias("seq"))
    last_two = tasks.withColumn("nth", F.row_number().over(Window.partitionBy(*part).orderBy(F.col("seq").desc()))).where("nth <= 2")
    return last_two.groupBy(*part).agg(
        F.max_by("task_id", "seq").alias("last_task"), F.max("seq").alias("last_seq"), F.max(F.when(F.col("nth") == 2, F.col("seq"))).alias("other_seq")
    )


def failure_costs(events: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per log, end reason and error class of failed tasks: how many there are, the time they took and how many ran again.

    ``lost_share`` is their part of the time of all tasks of the log.  A failed
    task ran again if another task of its stage and partition reports later.
    """
    ended = events_of(events, TASK_END)
    time = F.when(F.col("finish_time") >= F.col("launch_time"), F.col("finish_time") - F.col("launch_time")).otherwise(F.lit(0))
    all_time = ended.groupBy("log_id").agg(F.sum(time).alias("all_ms"))
    failed = ended.where(~F.col("reason").eqNullSafe(F.lit("Success"))).select(
        "log_id", "seq", "stage_id", "partition_id", "task_id", "reason", "error_class", time.alias("ms")
    )
    failed = failed.join(attributed.where("failed = 1").select("log_id", "seq", "executor_id"), ["log_id", "seq"])
    later = F.when(F.col("task_id") == F.col("last_task"), F.col("other_seq")).when(F.col("task_id").isNotNull(), F.col("last_seq"))
    known = failed.join(_last_attempts(events), ["log_id", "stage_id", "partition_id"], "left").withColumn("again", later > F.col("seq"))
    kinds = known.groupBy("log_id", "reason", "error_class").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_distinct("stage_id").alias("stages"), F.count_distinct("executor_id").alias("executors"),
        F.sum("ms").alias("lost_ms"), F.count_if("again").alias("retried"),
    )
    return kinds.join(all_time, "log_id").select(
        "log_id", "reason", "error_class", "tasks", "stages", "executors", "lost_ms",
        F.when(F.col("all_ms") > 0, F.col("lost_ms") / F.col("all_ms")).alias("lost_share"), "retried",
    )


def host_speeds(tasks: DataFrame) -> DataFrame:
    """Per host, the run time of its tasks against the mean of their stage attempt, over all logs.

    Only finished tasks of attempts that ran on several hosts count, since
    nothing can be compared on a single one.
    """
    attempt = ["log_id", "stage_id", "stage_attempt_id"]
    fine = tasks.where("failed = 0 and stage_id is not null and host is not null")
    by_host = fine.groupBy(*attempt, "host").agg(F.count(F.lit(1)).alias("tasks"), F.sum("run_ms").alias("run_ms"))
    whole = Window.partitionBy(*attempt)
    mean = F.sum("run_ms").over(whole) / F.sum("tasks").over(whole)
    compared = by_host.select("*", F.count(F.lit(1)).over(whole).alias("hosts"), (F.col("tasks") * mean).alias("expected_ms")).where("hosts > 1")
    sums = compared.groupBy("host").agg(
        F.count_distinct("log_id").alias("logs"), F.sum("tasks").alias("tasks"), F.sum("run_ms").alias("run_ms"), F.sum("expected_ms").alias("expected_ms")
    )
    return sums.withColumn("slowdown", F.when(F.col("expected_ms") != 0, F.col("run_ms") / F.col("expected_ms")))


def run_time_breakdown(events: DataFrame, logs: DataFrame, config: DataFrame) -> DataFrame:
    """Per good log, how long tasks kept the run busy, how long it idled, and what the time of its tasks went into.

    ``idle_ms`` is the time between the application's start and end in which no
    task runs.  Tasks that do not finish after their launch have no running time.
    """
    span = logs.join(application_start(events).select("log_id", "start"), "log_id", "left").join(application_end(events), "log_id", "left")
    ended = events_of(events, TASK_END)
    within = ended.where("launch_time < finish_time").join(span.where("start < end"), "log_id").select(
        "log_id", "event", F.greatest("launch_time", "start").alias("launch_time"), F.least("finish_time", "end").alias("finish_time")
    )
    used = lambda tasks, name: running_tasks(tasks).groupBy("log_id").agg(F.sum("used_ms").alias(name))
    total = lambda name: F.sum(zero_if_null(F.col(name)))
    sums = ended.groupBy("log_id").agg(
        F.sum(F.when(F.col("finish_time") > F.col("launch_time"), F.col("finish_time") - F.col("launch_time")).otherwise(F.lit(0))).alias("slot_ms"),
        *[total(name).alias(name) for name in ("run_ms", "gc_ms", "deserialize_ms", "serialize_ms", "fetch_wait_ms")],
        (total("cpu_ns") / 1e6).alias("cpu_ms"), (total("shuffle_write_ns") / 1e6).alias("shuffle_write_ms"),
    )
    joined = span.join(used(ended, "busy_ms"), "log_id", "left").join(used(within, "within_ms"), "log_id", "left").join(sums, "log_id", "left")
    wall = F.col("end") - F.col("start")
    whole = ("slot_ms", "run_ms", "gc_ms", "deserialize_ms", "serialize_ms", "fetch_wait_ms")
    return joined.join(config, "log_id", "left").select(
        "log_id", "spark_serializer", "spark_executor_memory", wall.alias("wall_ms"), zero_if_null(F.col("busy_ms")).alias("busy_ms"),
        F.when(wall > 0, wall - zero_if_null(F.col("within_ms"))).when(wall <= 0, F.lit(0)).cast("long").alias("idle_ms"),
        *[zero_if_null(F.col(name)).alias(name) for name in whole],
        F.coalesce("cpu_ms", F.lit(0.0)).alias("cpu_ms"), F.coalesce("shuffle_write_ms", F.lit(0.0)).alias("shuffle_write_ms"),
    )

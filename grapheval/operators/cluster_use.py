"""How busy a run kept its cluster, minute by minute.

Tasks that start count up and tasks that end count down.  What is still running
is carried from minute to minute over one row a minute, so the single starts and
ends of a log are only put in order within a minute, never over the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grapheval.sources.event_log import TASK_END, events_of

MINUTE = 60_000


def _minute(time: Column) -> Column:
    return time - F.pmod(time, F.lit(MINUTE))


def running_tasks(events: DataFrame) -> DataFrame:
    """``log_id, minute_start, busy_ms, used_ms, peak_tasks`` of each minute in which a task runs.

    ``busy_ms`` adds up the time of all tasks; ``used_ms`` counts time in which
    several run only once.  A task runs from its launch up to, but not including, its finish.  Tasks
    without both times, or that do not finish after their launch, are left out.
    """
    timed = events_of(events, TASK_END).where("launch_time < finish_time")
    steps = F.array(
        F.struct(F.col("launch_time").alias("time"), F.lit(1).alias("step")), F.struct(F.col("finish_time").alias("time"), F.lit(-1).alias("step"))
    )
    changes = timed.select("log_id", F.explode(steps).alias("s")).groupBy("log_id", "s.time").agg(F.sum("s.step").alias("step"))
    changes = changes.withColumn("minute_start", _minute(F.col("time")))
    by_minute = Window.partitionBy("log_id").orderBy("minute_start")
    minutes = changes.groupBy("log_id", "minute_start").agg(F.sum("step").alias("net")).select(
        "log_id", "minute_start", F.sum("net").over(by_minute).alias("left"), F.lead("minute_start").over(by_minute).alias("next"),
        (F.sum("net").over(by_minute) - F.col("net")).alias("carried"),
    )
    carried = minutes.select("log_id", F.col("minute_start").alias("time"), F.col("carried").alias("step"), "minute_start")
    # Changes at the same time count together, so a task that ends does not overlap one that starts then.
    in_order = Window.partitionBy("log_id", "minute_start").orderBy("time")
    running = changes.unionByName(carried).select(
        "log_id", "minute_start", F.sum("step").over(in_order).alias("running"),
        (F.coalesce(F.lead("time").over(in_order), F.col("minute_start") + MINUTE) - F.col("time")).alias("lasts"),
    )
    changing = running.groupBy("log_id", "minute_start").agg(
        F.sum(F.col("running") * F.col("lasts")).alias("busy_ms"), F.sum(F.when(F.col("running") > 0, F.col("lasts")).otherwise(0)).alias("used_ms"),
        F.max("running").alias("peak_tasks"),
    )
    quiet = minutes.where(F.col("next") > F.col("minute_start") + MINUTE).where("left > 0").select(
        "log_id", F.explode(F.sequence(F.col("minute_start") + MINUTE, F.col("next") - MINUTE, F.lit(MINUTE))).alias("minute_start"),
        (F.col("left") * MINUTE).alias("busy_ms"), F.lit(MINUTE).cast("long").alias("used_ms"), F.col("left").alias("peak_tasks"),
    )
    return changing.unionByName(quiet).where("busy_ms > 0")


def cluster_use_by_minute(events: DataFrame, lifetime: DataFrame) -> DataFrame:
    """:func:`running_tasks` with ``cores``, those of all executors that were there at some time of the minute.

    ``lifetime`` has ``log_id, total_cores, add_time, remove_time``.  An executor
    without an add time is left out; one never removed stays to the end.
    """
    minutes = running_tasks(events)
    there = lifetime.select(
        "log_id", F.coalesce("total_cores", F.lit(0)).cast("long").alias("cores"),
        _minute(F.col("add_time")).alias("first"), _minute(F.col("remove_time")).alias("last"),
    ).where("first is not null and (last is null or last >= first)")
    changes = F.array(
        F.struct(F.col("first").alias("minute_start"), F.col("cores").alias("change")),
        F.struct((F.col("last") + MINUTE).alias("minute_start"), (-F.col("cores")).alias("change")),
    )
    changes = there.select("log_id", F.explode(changes).alias("c")).select("log_id", "c.*").where("minute_start is not null")
    changes = changes.groupBy("log_id", "minute_start").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("log_id").orderBy("minute_start")
    both = minutes.unionByName(changes, allowMissingColumns=True).withColumn("cores", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
    return both.where("busy_ms is not null").select("log_id", "minute_start", "busy_ms", "peak_tasks", "cores")

"""Jobs (actions) of a run: what they were, how they ended and what their tasks took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grapheval.sources.event_log import JOB_END, JOB_START, events_of


def _starts(events: DataFrame) -> DataFrame:
    """The first start line of each job."""
    start = F.struct("seq", F.col("job_description").alias("description"), "submission_time", "stage_ids")
    named = events_of(events, JOB_START).where("job_id is not null")
    return named.groupBy("log_id", "job_id").agg(F.min(start).alias("start")).select("log_id", "job_id", "start.*")


def tasks_of_jobs(tasks: DataFrame, starts: DataFrame) -> DataFrame:
    """``tasks`` with the ``job_id`` they ran for; tasks of no job are left out.

    A job lists its stages when it starts, and later jobs can list them again.  A
    task belongs to the last job before its line that lists its stage.
    """
    listed = starts.select("log_id", "job_id", F.col("seq").alias("since"), F.explode(F.array_distinct("stage_ids")).alias("stage_id"))
    later = Window.partitionBy("log_id", "stage_id").orderBy("since")
    spans = listed.withColumn("until", F.lead("since").over(later))
    return tasks.join(spans, ["log_id", "stage_id"]).where("since < seq and (until is null or seq < until)").drop("since", "until")


def job_report(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per job with its times, result and the totals of its tasks, 0 if it has none."""
    starts = _starts(events)
    end = F.struct("seq", "completion_time", F.col("job_result").alias("result"))
    ends = events_of(events, JOB_END).groupBy("log_id", "job_id").agg(F.max(end).alias("end")).select("log_id", "job_id", "end.completion_time", "end.result")
    totals = tasks_of_jobs(tasks, starts).groupBy("log_id", "job_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("failed").alias("tasks_failed"), F.sum("run_ms").alias("run_ms"), F.sum("gc_ms").alias("gc_ms")
    )
    job = ["log_id", "job_id"]
    return starts.join(ends, job, "left").join(totals, job, "left").select(
        *job, "description", "submission_time", "completion_time", "result",
        (F.col("completion_time") - F.col("submission_time")).alias("duration_ms"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tasks", "tasks_failed", "run_ms", "gc_ms")],
    )

"""Event-log and run-sheet queries over a folder of tables.

The folder holds ``event_lines`` (and ``run_sheet_lines`` for the run
comparisons).  Every query parses the logs once into a flat events table in
the session's scratch space and builds its answer from there; logs with a
malformed line are left out everywhere except :func:`bad_event_lines`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.functions.columns import CONFIG_COLUMNS
from grapheval.operators import diagnosis
from grapheval.operators import executors as ex
from grapheval.operators import job_totals
from grapheval.operators import runs as rn
from grapheval.operators import stages as st
from grapheval.operators import tasks as tk
from grapheval.operators.cluster_use import cluster_use_by_minute as use_by_minute
from grapheval.sources import event_log as ev
from grapheval.sources import run_sheets as rs
from grapheval.session import ScratchSpace


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class EventLogs:
    """The parsed logs of one folder and the tables derived from them."""

    def __init__(self, spark: SparkSession, lines: DataFrame):
        self.spark = spark
        self.lines = lines
        self.scratch = ScratchSpace(spark, "event-logs")

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "EventLogs":
        return cls(spark, ev.read_event_lines(spark, table(folder, "event_lines")))

    def save(self, path: str) -> None:
        """Write the parsed events and the good-log list, so later reports skip the parse.

        ``path`` is replaced: ``<path>/events`` holds the flat events of the
        good logs, sorted by kind within each file, and ``<path>/logs`` their ids.
        """
        self.events.sortWithinPartitions("event", "log_id", "seq").write.mode("overwrite").parquet(f"{path}/events")
        self.logs.write.mode("overwrite").parquet(f"{path}/logs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EventLogs":
        """Event logs parsed and saved earlier with :meth:`save`."""
        loaded = cls(spark, None)
        loaded.events = spark.read.parquet(f"{path}/events")
        loaded.logs = spark.read.parquet(f"{path}/logs")
        return loaded

    @cached_property
    def _parsed(self) -> tuple[DataFrame, DataFrame]:
        return ev.parse_events(self.lines, self.scratch)

    @cached_property
    def events(self) -> DataFrame:
        return self._parsed[0]

    @cached_property
    def logs(self) -> DataFrame:
        """``log_id`` of every good log, including logs of blank lines only."""
        return self.lines.select("log_id").distinct().join(self._parsed[1], "log_id", "left_anti")

    @cached_property
    def tasks(self) -> DataFrame:
        return tk.task_metrics(self.events)

    @cached_property
    def attributed(self) -> DataFrame:
        return tk.attribute_tasks(self.tasks, self.events)

    @cached_property
    def executor_totals(self) -> DataFrame:
        return ex.executor_totals(self.attributed)

    @cached_property
    def lifetime(self) -> DataFrame:
        return ex.executor_lifetime(self.events)

    @cached_property
    def memory(self) -> DataFrame:
        return ex.executor_memory(self.events)

    @cached_property
    def executor_ids(self) -> DataFrame:
        return ex.executor_ids(self.executor_totals, self.lifetime, self.memory)

    @cached_property
    def config(self) -> DataFrame:
        return rn.run_config(self.events, self.logs)

    @cached_property
    def summary(self) -> DataFrame:
        return rn.run_summary(self.events, self.tasks, self.logs)

    def stage_attempt_report(self) -> DataFrame:
        totals = st.stage_attempt_totals(self.tasks)
        names = st.stage_attempt_names(self.events)
        report = totals.join(names, ["log_id", "stage_id", "stage_attempt_id"], "left").select(
            "log_id", "stage_id", "stage_attempt_id", "stage_name",
            F.col("run_ms").alias("executor_run_time_ms"),
            F.col("gc_ms").alias("gc_time_ms"),
            (F.col("shuffle_read_bytes") / 1e6).alias("shuffle_read_mb"),
            (F.col("shuffle_write_bytes") / 1e6).alias("shuffle_write_mb"),
            (F.col("spill_bytes") / 1e6).alias("spill_mb"),
            "task_failed",
        )
        return rn.with_config(report, self.config).select(*STAGE_ATTEMPT_REPORT_COLUMNS)

    def executor_report(self) -> DataFrame:
        combined = ex.combine_executors(self.executor_ids, self.executor_totals, self.lifetime, self.memory)
        return rn.with_config(combined, self.config).select(*EXECUTOR_REPORT_COLUMNS)

    def job_report(self) -> DataFrame:
        return job_totals.job_report(self.events, self.tasks)

    def stage_report(self) -> DataFrame:
        """Per stage (all attempts): name of the last completion, times, shuffle and spill."""
        totals = st.stage_totals(self.tasks)
        names = st.stage_names(self.events)
        return totals.join(names, ["log_id", "stage_id"], "left").select(
            "log_id", "stage_id", "stage_name",
            F.col("run_ms").alias("executor_run_time_ms"),
            F.col("gc_ms").alias("gc_time_ms"),
            (F.col("shuffle_read_bytes") / 1e6).alias("shuffle_read_mb"),
            (F.col("shuffle_write_bytes") / 1e6).alias("shuffle_write_mb"),
            (F.col("spill_bytes") / 1e6).alias("spill_mb"),
        )


STAGE_ATTEMPT_REPORT_COLUMNS = (
    "log_id", "stage_id", "stage_attempt_id", "stage_name", "executor_run_time_ms", "gc_time_ms",
    "shuffle_read_mb", "shuffle_write_mb", "spill_mb", "task_failed", *CONFIG_COLUMNS,
)
EXECUTOR_REPORT_COLUMNS = (
    "log_id", "executor_id", "host", "total_cores", "resource_profile_id", "uptime_ms", "max_onheap_mb",
    "max_offheap_mb", "executor_run_time_ms", "jvm_gc_time_ms", "shuffle_read_mb", "shuffle_write_mb",
    "memory_spill_mb", "disk_spill_mb", "tasks_total", "tasks_failed", *CONFIG_COLUMNS,
)


def event_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_log_scan(EventLogs.of(spark, folder).events)


def cluster_use_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and minute, task time, most tasks at once and cores there."""
    logs = EventLogs.of(spark, folder)
    return use_by_minute(logs.events, logs.lifetime)


def memory_headroom_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, peak memory of its executors against the configured memory, to size executors."""
    logs = EventLogs.of(spark, folder)
    return diagnosis.memory_headroom(logs.events, logs.tasks, logs.config)


def failure_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and kind of failure, the tasks and time lost and how many tasks ran again."""
    logs = EventLogs.of(spark, folder)
    return diagnosis.failure_costs(logs.events, logs.attributed)


def slow_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each host gets through the same stages as others, over all runs."""
    return diagnosis.host_speeds(EventLogs.of(spark, folder).tasks)


def run_time_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, busy and idle time and what the time of its tasks went into."""
    logs = EventLogs.of(spark, folder)
    return diagnosis.run_time_breakdown(logs.events, logs.logs, logs.config)


def bad_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ev.bad_event_lines(ev.read_event_lines(spark, table(folder, "event_lines")))


def event_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rn.event_kind_counts(EventLogs.of(spark, folder).events)


def event_type_filter(spark: SparkSession, folder: str, kind: str = ev.STAGE_COMPLETED) -> DataFrame:
    events = ev.events_of(EventLogs.of(spark, folder).events, kind)
    return events.select(
        "log_id", "seq",
        F.col("info_stage_id").alias("stage_id"),
        F.col("info_stage_attempt_id").alias("stage_attempt_id"),
        F.col("info_stage_name").alias("stage_name"),
    )


def task_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).tasks


def task_end_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return tk.task_end_reasons(EventLogs.of(spark, folder).tasks)


def task_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return tk.task_attribution(EventLogs.of(spark, folder).attributed)


def attribution_counts(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    return tk.attribution_counts(logs.attributed, logs.logs)


def shuffle_megabytes(spark: SparkSession, folder: str) -> DataFrame:
    return tk.shuffle_megabytes(EventLogs.of(spark, folder).tasks)


def spill_megabytes(spark: SparkSession, folder: str) -> DataFrame:
    return tk.spill_megabytes(EventLogs.of(spark, folder).tasks)


def host_executors(spark: SparkSession, folder: str) -> DataFrame:
    return tk.host_executors(EventLogs.of(spark, folder).events)


def host_task_failures(spark: SparkSession, folder: str) -> DataFrame:
    return tk.host_task_failures(EventLogs.of(spark, folder).tasks)


def stage_names(spark: SparkSession, folder: str) -> DataFrame:
    return st.stage_names(EventLogs.of(spark, folder).events)


def stage_attempt_names(spark: SparkSession, folder: str) -> DataFrame:
    return st.stage_attempt_names(EventLogs.of(spark, folder).events)


def stage_totals(spark: SparkSession, folder: str) -> DataFrame:
    return st.stage_totals(EventLogs.of(spark, folder).tasks)


def stage_attempt_totals(spark: SparkSession, folder: str) -> DataFrame:
    return st.stage_attempt_totals(EventLogs.of(spark, folder).tasks)


def stage_skew(spark: SparkSession, folder: str) -> DataFrame:
    return st.stage_skew(EventLogs.of(spark, folder).tasks)


def task_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return st.task_runtime_quantiles(EventLogs.of(spark, folder).tasks)


def executor_totals(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).executor_totals.select(
        "log_id", "executor_id", "run_ms", "gc_ms", "shuffle_read_bytes", "shuffle_write_bytes",
        "memory_spill_bytes", "disk_spill_bytes", "tasks_total", "tasks_failed",
    )


def executor_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).lifetime


def executor_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return ex.executor_uptime(EventLogs.of(spark, folder).lifetime)


def executor_memory(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).memory


def executor_ids(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).executor_ids


def spark_properties(spark: SparkSession, folder: str) -> DataFrame:
    return rn.spark_properties(EventLogs.of(spark, folder).events)


def run_config(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).config


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).summary


def gc_share_by_run(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    return rn.gc_share_by_run(logs.tasks, logs.config)


def log_coverage(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    return rn.log_coverage(logs.tasks, logs.executor_ids, logs.logs)


def live_run_status(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    return rn.live_run_status(logs.events, logs.tasks, st.stage_completions(logs.events), logs.summary, logs.logs)


def stage_attempt_report(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).stage_attempt_report()


def executor_report(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).executor_report()


def stage_report(spark: SparkSession, folder: str) -> DataFrame:
    return EventLogs.of(spark, folder).stage_report()


def run_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return rs.run_table(rs.read_run_sheet_lines(spark, table(folder, "run_sheet_lines")))


def sheet_runs(spark: SparkSession, folder: str) -> DataFrame:
    return rs.runs_by_app(run_table_scan(spark, folder))


def config_comparison(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    return rn.config_comparison(sheet_runs(spark, folder), logs.summary, logs.config)


def memory_sweep_comparison(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    return rn.memory_sweep_comparison(logs.summary, logs.config)


def run_sheet_vs_logs(spark: SparkSession, folder: str) -> DataFrame:
    return rn.run_sheet_vs_logs(sheet_runs(spark, folder), EventLogs.of(spark, folder).summary)


def setting_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    logs = EventLogs.of(spark, folder)
    serializer = rn.config_comparison(sheet_runs(spark, folder), logs.summary, logs.config)
    memory = rn.memory_sweep_comparison(logs.summary, logs.config)
    return rn.setting_recommendation(serializer, memory)


def stage_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first stages (lowest ids) of each log's stage report, for a quick look."""
    return st.first_stages(EventLogs.of(spark, folder).stage_report(), n)

"""Why runs are slow or fail, on small logs made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from grapheval.functions.columns import memory_bytes
from grapheval.operators import diagnosis
from grapheval.plans.log_queries import EventLogs

from .test_log_cases import lines_df


def ended(task, start, finish, reason="Success", partition=0, stage=0, host="a", run=0, **metrics):
    return json.dumps({
        "Event": "SparkListenerTaskEnd", "Stage ID": stage, "Task End Reason": {"Reason": reason, "Class Name": metrics.pop("error", None)},
        "Task Info": {"Task ID": task, "Partition ID": partition, "Executor ID": "1", "Host": host, "Launch Time": start, "Finish Time": finish},
        "Task Metrics": {"Executor Run Time": run}, "Task Executor Metrics": metrics,
    })


def moment(event, time):
    return json.dumps({"Event": f"SparkListenerApplication{event}", "Timestamp": time})


@pytest.mark.parametrize("text,size", [
    ("3g", 3 << 30), (" 512MB ", 512 << 20), ("7", 7 << 20), ("10b", 10), ("2K", 2048), ("1tb", 1 << 40), ("8191p", 8191 << 50), ("0", 0),
    ("8192p", None), ("9223372036854775808b", None), ("9223372036854775807b", 2**63 - 1), ("1.5g", None), ("-1g", None), ("3 g", None), ("g", None), ("", None), ("3gib", None), (None, None),
])
def test_memory_settings(spark, text, size):
    assert spark.createDataFrame([(text,)], "s string").select(memory_bytes(F.col("s"))).first()[0] == size


def test_memory_headroom(spark):
    lines = [
        '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{"spark.executor.memory":"1k"}}',
        ended(1, 0, 1, JVMHeapMemory=512), ended(2, 0, 1, "ExceptionFailure", error="java.lang.OutOfMemoryError", JVMHeapMemory=768),
    ]
    logs = EventLogs(spark, lines_df(spark, {"small": lines, "unset": [ended(1, 0, 1)], "idle": lines[:1]}))
    got = {r.log_id: tuple(r)[1:] for r in diagnosis.memory_headroom(logs.events, logs.tasks, logs.config).collect()}
    assert got == {"small": ("1k", 1024, 768, None, None, 0.75, 0, 1), "unset": (None, None, None, None, None, None, 0, 0)}


def test_failures_that_ran_again(spark):
    lines = [
        ended(1, 0, 10, "Lost"), ended(1, 0, 10, "Lost"),  # a repeated line is no other attempt
        ended(2, 10, 30, "Lost"), ended(3, 30, 60), ended(2, 10, 30, "Lost"),  # a late repeat follows the last attempt
        ended(4, 50, 40, "Lost", partition=1), ended(5, 0, 10, "Lost", partition=None), ended(6, 0, 10, partition=None),
    ]
    logs = EventLogs(spark, lines_df(spark, {"log": lines}))
    row, = diagnosis.failure_costs(logs.events, logs.attributed).collect()
    assert tuple(row) == ("log", "Lost", None, 6, 1, 1, 70, pytest.approx(0.7 / 1.1), 3)


def test_slow_hosts(spark):
    lines = [ended(1, 0, 1, host="a", run=30), ended(2, 0, 1, host="b", run=10), ended(3, 0, 1, host="b", run=20), ended(4, 0, 1, host="b", stage=1, run=900)]
    got = diagnosis.host_speeds(EventLogs(spark, lines_df(spark, {"log": lines})).tasks).orderBy("host").collect()
    assert [tuple(r) for r in got] == [("a", 1, 1, 30, 20.0, 1.5), ("b", 1, 2, 30, 40.0, 0.75)]


def test_busy_and_idle_time(spark):
    minute = 60_000
    tasks = [ended(1, 0, 100), ended(2, 50, 150), ended(3, 200, 200 + 5 * minute), ended(4, 10, 10), ended(5, None, 40)]
    logs = EventLogs(spark, lines_df(spark, {
        "run": [moment("Start", 20), *tasks, moment("End", 6 * minute)], "crashed": [moment("Start", 20), *tasks], "backwards": [moment("Start", 9), moment("End", 5)],
    }))
    got = {r.log_id: (r.wall_ms, r.busy_ms, r.idle_ms, r.slot_ms) for r in diagnosis.run_time_breakdown(logs.events, logs.logs, logs.config).collect()}
    busy = 150 + 5 * minute
    assert got == {"run": (6 * minute - 20, busy, minute - 150, 200 + 5 * minute), "crashed": (None, busy, None, 200 + 5 * minute), "backwards": (-4, 0, 0, 0)}

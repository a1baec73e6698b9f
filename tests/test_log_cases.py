"""A hand-made event log with hand-worked answers, and run-sheet cases.

The log lines below are made up for the test; they follow the layout of
Spark's JSON event log but describe no real application.
"""

from __future__ import annotations

import pytest

from grapheval.operators import runs as rn
from grapheval.operators import tasks as tk
from grapheval.plans.log_queries import EventLogs
from grapheval.sources import run_sheets as rs

HAND_LOG = [
    '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{}}',
    '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{"spark.executor.memory":"3g"}}',
    '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{"spark.executor.memory":"9g"}}',
    '{"Event":"SparkListenerExecutorAdded","Timestamp":1000,"Executor ID":"1","Executor Info":{"Host":"a","Total Cores":4,"Resource Profile Id":0}}',
    '{"Event":"SparkListenerBlockManagerAdded","Block Manager ID":{"Executor ID":"1"},"Maximum Onheap Memory":2000000,"Maximum Offheap Memory":0}',
    '{"Event":"SparkListenerBlockManagerAdded","Block Manager":{"Executor ID":"3","Maximum OnHeap Memory":5000000}}',
    '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task End Reason":{"Reason":"Success"},"Task Info":{"Executor ID":"1","Host":"a"},"Task Metrics":{"Executor Run Time":100,"JVM GC Time":10,"Memory Bytes Spilled":3000000,"Disk Bytes Spilled":1000000,"Shuffle Read Metrics":{"Local Bytes Read":1000000,"Remote Bytes Read":2000000,"Remote Bytes Read To Disk":500000},"Shuffle Write Metrics":{"Shuffle Bytes Written":250000}}}',
    '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task End Reason":{"Reason":"TaskKilled"},"Task Info":{"Host":"a"},"Task Metrics":{"Executor Run Time":20}}',
    '{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":0,"Stage Name":"load"}}',
    '{"Event":"SparkListenerExecutorAdded","Timestamp":2000,"Executor ID":"2","Executor Info":{"Executor Host":"a","Total Cores":2}}',
    '{"Event":"SparkListenerExecutorRemoved","Timestamp":6000,"Executor ID":"1"}',
    '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":1,"Task End Reason":{"Reason":"Success"},"Task Info":{"Executor ID":"","Host":"a"},"Task Metrics":{"Executor Run Time":7}}',
    '{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":0,"Stage Attempt ID":1,"Stage Name":"load again"}}',
    '{"Event":"SparkListenerTaskEnd","Stage ID":1,"Task Info":{"Executor ID":"2","Host":"a"}}',
    '{"Event":"SparkListenerStageCompleted","Stage Info":{"Stage ID":9,"Stage Name":"no tasks"}}',
    '{"Event":"SparkListenerJobEnd","Job ID":0}',
]


def lines_df(spark, logs: dict[str, list[str]]):
    rows, line_id = [], 0
    for log_id, values in logs.items():
        for n, v in enumerate(values, start=1):
            rows.append((line_id, log_id, log_id, n, v))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, log_id string, file string, line_no bigint, value string")


@pytest.fixture(scope="module")
def hand(spark):
    return EventLogs(spark, lines_df(spark, {"hand": HAND_LOG}))


def test_attribution(hand):
    got = {r.seq: (r.executor_id, r.attribution) for r in tk.task_attribution(hand.attributed).collect()}
    assert got == {7: ("1", "direct"), 8: ("1", "host"), 12: (None, "none"), 14: ("2", "direct")}
    counts = tk.attribution_counts(hand.attributed, hand.logs).collect()
    assert [tuple(r) for r in counts] == [("hand", 4, 1, 1)]


def test_stage_report(hand):
    rows = {r.stage_id: r for r in hand.stage_report().collect()}
    assert set(rows) == {0, 1}
    s0 = rows[0]
    assert (s0.stage_name, s0.executor_run_time_ms, s0.gc_time_ms) == ("load again", 127, 10)
    assert (s0.shuffle_read_mb, s0.shuffle_write_mb, s0.spill_mb) == pytest.approx((3.5, 0.25, 4.0))
    assert rows[1].stage_name is None and rows[1].executor_run_time_ms == 0


def test_stage_attempt_report(hand):
    rows = {(r.stage_id, r.stage_attempt_id): r for r in hand.stage_attempt_report().collect()}
    assert set(rows) == {(0, 0), (0, 1), (1, 0)}
    assert (rows[(0, 0)].stage_name, rows[(0, 0)].executor_run_time_ms, rows[(0, 0)].task_failed) == ("load", 120, 1)
    assert (rows[(0, 1)].stage_name, rows[(0, 1)].executor_run_time_ms, rows[(0, 1)].task_failed) == ("load again", 7, 0)
    assert (rows[(1, 0)].stage_name, rows[(1, 0)].task_failed) == (None, 1)
    assert {r.spark_executor_memory for r in rows.values()} == {"3g"}
    assert {r.spark_serializer for r in rows.values()} == {None}


def test_executor_report(hand):
    rows = {r.executor_id: r for r in hand.executor_report().collect()}
    assert set(rows) == {"1", "2", "3"}
    e1 = rows["1"]
    assert (e1.host, e1.total_cores, e1.resource_profile_id, e1.uptime_ms) == ("a", 4, 0, 5000)
    assert (e1.executor_run_time_ms, e1.jvm_gc_time_ms, e1.tasks_total, e1.tasks_failed) == (120, 10, 2, 1)
    assert (e1.max_onheap_mb, e1.shuffle_read_mb, e1.shuffle_write_mb) == pytest.approx((2.0, 3.5, 0.25))
    assert (e1.memory_spill_mb, e1.disk_spill_mb) == pytest.approx((3.0, 1.0))
    e2 = rows["2"]
    assert (e2.host, e2.total_cores, e2.resource_profile_id, e2.uptime_ms) == ("a", 2, None, None)
    assert (e2.tasks_total, e2.tasks_failed, e2.max_onheap_mb) == (1, 1, 0.0)
    e3 = rows["3"]
    assert (e3.host, e3.max_onheap_mb, e3.tasks_total) == (None, 5.0, 0)


def test_host_executors_in_order_of_first_add(hand):
    rows = [tuple(r) for r in tk.host_executors(hand.events).collect()]
    assert rows == [("hand", "a", ["1", "2"], 2)]


def test_malformed_log_is_set_aside(spark):
    # A crashed log whose last line is cut off, made up for the test.
    logs = EventLogs(spark, lines_df(spark, {
        "good": HAND_LOG[:3],
        "crashed": HAND_LOG[:3] + ['{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task'],
        "blank": ["", "   "],
    }))
    assert sorted(r.log_id for r in logs.logs.collect()) == ["blank", "good"]
    assert {r.log_id for r in logs.events.collect()} == {"good"}


def test_rolling_log_order(spark):
    # Two files of one rolling log, given in the wrong order.
    rows = [
        (0, "eventlog_v2_app", "events_2_app", 1, '{"Event":"B"}'),
        (1, "eventlog_v2_app", "events_10_app", 1, '{"Event":"C"}'),
        (2, "eventlog_v2_app", "events_1_app", 1, '{"Event":"A0"}'),
        (3, "eventlog_v2_app", "events_1_app", 2, '{"Event":"A1"}'),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, log_id string, file string, line_no bigint, value string")
    got = [(r.seq, r.event) for r in EventLogs(spark, df).events.orderBy("seq").collect()]
    assert got == [(1, "A0"), (2, "A1"), (3, "B"), (4, "C")]


SHEET = [
    ("s.csv", 1, "algorithm, dataset, run_id ,app_id,duration_s,gc_s,exec_runtime_s,shuffle_read_gb,"
                 "shuffle_write_gb,spill_mem_mb,spill_disk_mb"),
    ("s.csv", 2, "CC,LJ,1,app-kryo,186,126,1320"),
    ("s.csv", 3, "CC, lj,2,app-java,156,120io"),
    ("s.csv", 3, "CC, lj,2,app-java,156,120io"),
    ("s.csv", 4, "   "),
]


def test_run_table_scan_survives_dirt(spark):
    lines = spark.createDataFrame(SHEET, "sheet string, line_no bigint, value string")
    rows = {r.line_no: r for r in rs.run_table(lines).collect()}
    assert set(rows) == {2, 3}
    assert (rows[2].duration_s, rows[2].gc_s, rows[2].exec_runtime_s, rows[2].shuffle_read_gb) == (186.0, 126.0, 1320.0, None)
    assert (rows[3].dataset, rows[3].run_id, rows[3].duration_s, rows[3].gc_s) == ("lj", 2, 156.0, None)


def test_config_comparison_against_kryo(spark):
    def app(app_id, serializer):
        # Made-up start, settings and end lines of one run.
        return [
            '{"Event":"SparkListenerApplicationStart","App Name":"cc","App ID":"%s","Timestamp":0}' % app_id,
            '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{"spark.serializer":"%s"}}' % serializer,
            '{"Event":"SparkListenerApplicationEnd","Timestamp":1000}',
        ]

    logs = EventLogs(spark, lines_df(spark, {
        "log-k": app("app-kryo", rn.KRYO),
        "log-j": app("app-java", "org.apache.spark.serializer.JavaSerializer"),
    }))
    sheet = rs.runs_by_app(rs.run_table(spark.createDataFrame(SHEET, "sheet string, line_no bigint, value string")))
    rows = {r.factor: r for r in rn.config_comparison(sheet, logs.summary, logs.config).collect()}
    java = rows["org.apache.spark.serializer.JavaSerializer"]
    assert java.change_pct == pytest.approx(-16.129032, abs=1e-6)
    assert rows[rn.KRYO].change_pct == 0.0
    assert (java.algorithm, java.dataset, java.runs, java.median_s) == ("CC", "LJ", 1, 156.0)


def test_stage_preview_and_tidy_columns(spark, hand):
    from grapheval.functions.columns import tidy_columns
    from grapheval.operators.stages import first_stages

    preview = first_stages(hand.stage_report(), n=1).collect()
    assert [(r.stage_id, r.position) for r in preview] == [(0, 1)]
    df = spark.createDataFrame([(1, 2, 3)], "`Stage ID` bigint, `Executor Run Time` bigint, `Other` bigint")
    assert tidy_columns(df, ["stage_id", "missing", "executor_run_time"]).columns == ["stage_id", "executor_run_time"]


def test_stage_summary_job(spark, hand, tmp_out):
    import glob
    import os

    from grapheval.plans import jobs

    result = jobs.run_stage_report(hand, f"{tmp_out}/stages")
    assert result.logs_without_rows == []
    files = glob.glob(os.path.join(tmp_out, "stages", "log_id=hand", "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("stage_id,stage_name,")
    assert [line.split(",")[0] for line in lines[1:]] == ["0", "1"]


def test_saved_logs_give_the_same_reports(spark, hand, tmp_out):
    hand.save(f"{tmp_out}/parsed")
    loaded = EventLogs.load(spark, f"{tmp_out}/parsed")
    for report in ("stage_report", "stage_attempt_report", "executor_report"):
        assert sorted(map(tuple, getattr(loaded, report)().collect()), key=str) == sorted(
            map(tuple, getattr(hand, report)().collect()), key=str
        )


def test_stage_skew_exact_lower_median(spark):
    from grapheval.operators.stages import stage_skew

    # Made-up task rows: one stage with many distinct run times, one tiny stage, one of zeros.
    rows = [("l", 1, (i * 7919) % 1000) for i in range(5001)] + [("l", 2, 5), ("l", 2, 9)] + [("l", 3, 0)] * 3
    tasks = spark.createDataFrame(rows, "log_id string, stage_id bigint, run_ms bigint")
    got = {r.stage_id: (r.tasks, r.median_run_ms, r.max_run_ms, r.skew) for r in stage_skew(tasks, accuracy=100).collect()}
    for stage in (1, 2, 3):
        values = sorted(v for _, s, v in rows if s == stage)
        lower = values[(len(values) + 1) // 2 - 1]
        assert got[stage][:3] == (len(values), lower, max(values))
    assert got[3][3] is None

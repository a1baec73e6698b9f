"""Event-log and run-sheet queries against their reference SQL."""

from __future__ import annotations

import pytest

from grapheval.plans import jobs
from grapheval.plans import log_queries as lq
from grapheval.plans import log_sql

from .compare import duck, same_rows

FOLDERS = ["sf0.01", "sf0.1"]

CASES = [
    (lq.event_log_scan, log_sql.EVENT_LOG_SCAN),
    (lq.task_metrics, log_sql.TASK_METRICS),
    (lq.stage_totals, log_sql.STAGE_TOTALS),
    (lq.stage_attempt_totals, log_sql.STAGE_ATTEMPT_TOTALS),
    (lq.task_attribution, log_sql.TASK_ATTRIBUTION),
    (lq.run_table_scan, log_sql.RUN_TABLE_SCAN),
    (lq.executor_totals, log_sql.EXECUTOR_TOTALS),
    (lq.host_executors, log_sql.HOST_EXECUTORS),
    (lq.executor_lifetime, log_sql.EXECUTOR_LIFETIME),
    (lq.executor_memory, log_sql.EXECUTOR_MEMORY),
    (lq.stage_names, log_sql.STAGE_NAMES),
    (lq.stage_attempt_names, log_sql.STAGE_ATTEMPT_NAMES),
    (lq.spark_properties, log_sql.SPARK_PROPERTIES),
    (lq.run_config, log_sql.RUN_CONFIG),
    (lq.run_summary, log_sql.RUN_SUMMARY),
    (lq.stage_skew, log_sql.STAGE_SKEW),
    (lq.bad_event_lines, log_sql.BAD_EVENT_LINES),
    (lq.event_kind_counts, log_sql.EVENT_KIND_COUNTS),
    (lq.event_type_filter, log_sql.EVENT_TYPE_FILTER),
    (lq.task_end_reasons, log_sql.TASK_END_REASONS),
    (lq.shuffle_megabytes, log_sql.SHUFFLE_MEGABYTES),
    (lq.spill_megabytes, log_sql.SPILL_MEGABYTES),
    (lq.host_task_failures, log_sql.HOST_TASK_FAILURES),
    (lq.attribution_counts, log_sql.ATTRIBUTION_COUNTS),
    (lq.gc_share_by_run, log_sql.GC_SHARE_BY_RUN),
    (lq.executor_ids, log_sql.EXECUTOR_IDS),
    (lq.executor_uptime, log_sql.EXECUTOR_UPTIME),
    (lq.executor_report, log_sql.EXECUTOR_REPORT),
    (lq.log_coverage, log_sql.LOG_COVERAGE),
    (lq.stage_attempt_report, log_sql.STAGE_ATTEMPT_REPORT),
    (lq.stage_report, log_sql.STAGE_REPORT),
    (lq.run_sheet_vs_logs, log_sql.RUN_SHEET_VS_LOGS),
    (lq.config_comparison, log_sql.CONFIG_COMPARISON),
    (lq.memory_sweep_comparison, log_sql.MEMORY_SWEEP_COMPARISON),
    (lq.live_run_status, log_sql.LIVE_RUN_STATUS),
    (lq.stage_preview, log_sql.STAGE_PREVIEW),
    (lq.cluster_use_by_minute, log_sql.CLUSTER_USE_BY_MINUTE),
    (lq.memory_headroom_report, log_sql.MEMORY_HEADROOM_REPORT),
    (lq.failure_cost_report, log_sql.FAILURE_COST_REPORT),
    (lq.slow_hosts, log_sql.SLOW_HOSTS),
    (lq.run_time_breakdown, log_sql.RUN_TIME_BREAKDOWN),
    (jobs.job_report_job, log_sql.JOB_REPORT),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    path = f"{data_dir}/{folder}"
    df = query(spark, path)
    cols, expected = duck(path, sql)
    assert df.columns == cols
    same_rows(df.collect(), expected)


def test_ingest_reference_matches_scan_with_lines(spark, data_dir):
    from .compare import duck as run

    path = f"{data_dir}/sf0.01"
    cols, ingest_rows = run(path, log_sql.EVENT_LOG_INGEST)
    _, scan_rows = run(path, log_sql.EVENT_LOG_SCAN)
    assert cols == ["log_id", "seq", "event", "line"]
    assert sorted(r[:3] for r in ingest_rows) == sorted(scan_rows)

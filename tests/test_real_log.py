"""Reports over an event log that a real local Spark application writes."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import tempfile
import textwrap

import pytest

from grapheval.plans.log_queries import EventLogs
from grapheval.sources import event_log as ev

APP = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").appName("logged-app")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", sys.argv[1])
             .config("spark.eventLog.rolling.enabled", sys.argv[2])
             .config("spark.eventLog.compress", sys.argv[3])
             .config("spark.executor.memory", "1g")
             .getOrCreate())
    spark.range(0, 20000, 1, 4).selectExpr("id % 7 AS k").groupBy("k").count().collect()
    spark.stop()
    """
)


@pytest.fixture(scope="module", params=[("false", "false"), ("true", "false"), ("true", "true")], ids=["plain", "rolling", "compressed"])
def real_log(request):
    folder = tempfile.mkdtemp(prefix="run-")
    script = os.path.join(folder, "app.py")
    logs = os.path.join(folder, "logs")
    os.makedirs(logs)
    with open(script, "w") as fh:
        fh.write(APP)
    subprocess.run([sys.executable, script, "file://" + logs, *request.param], check=True, timeout=300,
                   capture_output=True)
    files = [f for f in glob.glob(f"{logs}/**", recursive=True) if os.path.isfile(f) and "appstatus" not in f
             and not f.endswith(".crc")]
    assert files and all(f.endswith(".zstd") == (request.param[1] == "true") for f in files)
    return files


def test_reports_over_a_real_log(spark, real_log):
    lines = ev.read_event_log_files(spark, real_log)
    logs = EventLogs(spark, lines)
    assert logs.logs.count() == 1
    summary = logs.summary.collect()[0]
    assert summary.app_id.startswith("local-") and summary.app_name == "logged-app"
    assert summary.duration_s is not None and summary.duration_s > 0
    assert summary.exec_runtime_s >= 0
    executors = {r.executor_id: r for r in logs.executor_report().collect()}
    assert "driver" in executors
    driver = executors["driver"]
    assert driver.max_onheap_mb > 0
    assert driver.tasks_total > 0
    assert driver.spark_executor_memory == "1g"
    attempts = logs.stage_attempt_report().collect()
    assert len(attempts) >= 2 and all(r.task_failed == 0 for r in attempts)
    assert sum(r.shuffle_write_mb for r in attempts) > 0

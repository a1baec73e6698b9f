"""Whole jobs: outputs on disk, ordering, checks and the command line."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from grapheval.__main__ import main
from grapheval.plans import jobs
from grapheval.plans.log_queries import EventLogs
from grapheval.sources import edge_lines as el
from grapheval.sources.sinks import read_together, write_together

from .test_graph_cases import line_df
from .test_log_cases import HAND_LOG, lines_df


def read_single_csv(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1, files
    with open(files[0], newline="") as fh:
        return list(csv.reader(fh))


def test_components_job_writes_outputs_and_checks(spark, tmp_out):
    lines = line_df(spark, ["# comment", "1 2", "2 3", "10 11", "20 20", "7 8", "8 9", "9 7"])
    result = jobs.run_components(lines, tmp_out, expected=1)
    assert result.component_count == 4 and not result.ok
    labels = spark.read.parquet(f"{tmp_out}/parquet")
    assert labels.columns == ["vertexId", "componentId"] and labels.count() == 9
    rows = read_single_csv(f"{tmp_out}/component_sizes_csv")
    assert rows[0] == ["componentId", "size"]
    assert rows[1:] == [["1", "3"], ["7", "3"], ["10", "2"], ["20", "1"]]


def test_components_job_rerun_replaces_outputs(spark, tmp_out):
    jobs.run_components(line_df(spark, ["1 2", "3 4"]), tmp_out)
    result = jobs.run_components(line_df(spark, ["1 2"]), tmp_out, expected=1)
    assert result.ok
    assert spark.read.parquet(f"{tmp_out}/parquet").count() == 2


def test_components_job_fails_before_writing_on_bad_lines(spark, tmp_out):
    out = os.path.join(tmp_out, "cc")
    with pytest.raises(el.BadEdgeLines, match="1,2"):
        jobs.run_components(line_df(spark, ["1 2", "1,2"]), out)
    assert not os.path.exists(out)


def test_pagerank_job_top_k(spark, tmp_out):
    lines = line_df(spark, ["1 2", "1 2", "1 3", "2 3", "3 1", "3 4", "5 5", "6 1", "10 11"])
    result = jobs.run_pagerank(lines, tmp_out, num_iter=20, reset_prob=0.15, top_k=3)
    assert result.vertices == 8 and result.sum_rank == pytest.approx(8.0)
    rows = read_single_csv(f"{tmp_out}/topK_csv")
    assert rows[0] == ["vertexId", "rank"]
    assert [r[0] for r in rows[1:]] == ["5", "3", "1"]
    with pytest.raises(ValueError):
        jobs.run_pagerank(lines, tmp_out, num_iter=0)


def test_import_sets_bad_lines_aside_and_replaces_all_tables(spark, tmp_out):
    lines = line_df(spark, ["# comment", "1 2", "+1 002", "2 1", "3 3", "1", "a b"])
    others = lines.limit(1).withColumn("graph", F.lit("empty")).unionByName(lines.where("value = 'a b'").withColumn("graph", F.lit("bad")))
    edges = jobs.run_graph_import(lines.unionByName(others), tmp_out)
    assert sorted(tuple(r)[1:] for r in edges.collect()) == [(1, 2, 2), (2, 1, 1), (3, 3, 1)]
    summary = {tuple(r)[1:] for r in read_together(spark, tmp_out, "summary").collect()}
    assert summary == {(6, 2, 3), (0, 0, 0), (1, 1, 0)}
    bad = read_together(spark, tmp_out, "bad_lines")
    assert sorted((r.value, r.reason) for r in bad.collect()) == [("1", el.TOO_FEW_TOKENS), ("a b", el.NOT_A_LONG), ("a b", el.NOT_A_LONG)]

    jobs.run_graph_import(line_df(spark, ["5 6"]), tmp_out)
    assert [r.src for r in read_together(spark, tmp_out, "edges").collect()] == [5]
    assert read_together(spark, tmp_out, "bad_lines").isEmpty()
    with pytest.raises(Exception, match="[Ss]top"):  # an import that stops halfway changes nothing
        write_together({"edges": line_df(spark, ["7 8"]), "summary": spark.range(1).select(F.raise_error(F.lit("stop")).cast("long").alias("x"))}, tmp_out)
    assert [r.src for r in read_together(spark, tmp_out, "edges").collect()] == [5]


def test_report_jobs_write_one_ordered_csv_per_log(spark, tmp_out):
    logs = EventLogs(spark, lines_df(spark, {"hand": HAND_LOG, "idle": HAND_LOG[:3]}))
    result = jobs.run_stage_attempt_report(logs, f"{tmp_out}/stages")
    assert result.logs_without_rows == ["idle"]
    rows = read_single_csv(f"{tmp_out}/stages/log_id=hand")
    assert rows[0][:3] == ["stage_id", "stage_attempt_id", "stage_name"]
    assert [r[:2] for r in rows[1:]] == [["0", "0"], ["0", "1"], ["1", "0"]]
    result = jobs.run_executor_report(logs, f"{tmp_out}/executors")
    assert ("hand", 4, 1, 1) in result.attribution
    rows = read_single_csv(f"{tmp_out}/executors/log_id=hand")
    assert rows[0][0] == "executor_id" and [r[0] for r in rows[1:]] == ["1", "2", "3"]


def test_command_line_exit_status(spark, tmp_out):
    src = os.path.join(tmp_out, "edges.txt")
    with open(src, "w") as fh:
        fh.write("# two chains\n1 2\n2 3\n10 11\n")
    out = os.path.join(tmp_out, "cc")
    assert main(["components", src, "--out", out, "--expected", "2"]) == 0
    assert main(["components", src, "--out", out, "--expected", "3"]) == 1
    assert os.path.exists(os.path.join(out, "parquet"))
    imported = os.path.join(tmp_out, "imported")
    assert main(["import", src, "--out", imported, "--graph", "chains"]) == 0
    assert {(r.graph, r.src, r.dst) for r in read_together(spark, imported, "edges").collect()} == {("chains", 1, 2), ("chains", 2, 3), ("chains", 10, 11)}

"""Whole jobs: read, validate, compute, write the outputs, report.

These are what a scheduler runs.  Each job rewrites its outputs whole, so a
rerun after a stop replaces any partial output; each returns a small result
object with the figures it reports, and the command line turns a failed
check into exit status 1 after the outputs are written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.operators import components as cc
from grapheval.operators import pagerank as pr
from grapheval.operators import runs as rn
from grapheval.operators.ranking import top_k as first_of_each
from grapheval.operators.tasks import attribution_counts
from grapheval.plans.graph_queries import lines_of
from grapheval.plans.log_queries import EventLogs
from grapheval.session import ScratchSpace
from grapheval.sources import edge_lines as el
from grapheval.sources.sinks import read_together, write_csv_per_key, write_ordered_csv, write_parquet, write_together

log = logging.getLogger(__name__)


@dataclass
class ComponentsResult:
    labels: DataFrame
    component_count: int
    expected: int | None
    ok: bool


@dataclass
class PageRankResult:
    ranks: DataFrame
    vertices: int
    sum_rank: float


@dataclass
class ReportResult:
    report: DataFrame
    logs_without_rows: list[str] = field(default_factory=list)
    attribution: list[tuple] = field(default_factory=list)


def run_components(lines: DataFrame, out: str, expected: int | None = None) -> ComponentsResult:
    """Components job for one graph's edge lines.

    Writes ``<out>/parquet`` (vertexId, componentId) and
    ``<out>/component_sizes_csv`` (one ordered CSV with header), then reports
    the component count.  Bad lines fail the job before anything is written.
    """
    el.require_no_bad_lines(lines)
    edges = el.edges(lines)
    labels = cc.connected_components(edges)
    write_parquet(labels.select("vertexId", "componentId"), f"{out}/parquet")
    written = labels.sparkSession.read.parquet(f"{out}/parquet")
    sizes = cc.component_sizes(written.withColumn("graph", F.lit("")))
    write_ordered_csv(
        sizes.select("componentId", "size"), f"{out}/component_sizes_csv",
        [F.col("size").desc(), F.col("componentId").asc()],
    )
    count = written.where(F.col("vertexId") == F.col("componentId")).count()
    ok = expected is None or count == expected
    if not ok:
        log.error("expected %s components, found %s", expected, count)
    else:
        log.info("components: %s", count)
    graph = lines.select("graph").limit(1).collect()
    name = graph[0]["graph"] if graph else None
    result = written.select(F.lit(name).alias("graph"), "vertexId", "componentId")
    return ComponentsResult(result, count, expected, ok)


def run_pagerank(lines: DataFrame, out: str, num_iter: int = 20, reset_prob: float = 0.15,
                 top_k: int = 100) -> PageRankResult:
    """PageRank job for one graph's edge lines.

    Writes ``<out>/parquet`` (vertexId, rank) and ``<out>/topK_csv`` (the k
    highest ranks, highest first, ties by vertex id), and reports the vertex
    count and rank sum.  Bad lines fail the job before anything is written.
    """
    pr.validate_parameters(num_iter, reset_prob)
    if top_k < 1:
        raise ValueError("top_k must be at least 1")
    el.require_no_bad_lines(lines)
    ranks = pr.pagerank(el.edges(lines), num_iter, reset_prob)
    write_parquet(ranks.select("vertexId", "rank"), f"{out}/parquet")
    written = ranks.sparkSession.read.parquet(f"{out}/parquet")
    best = written.orderBy(F.col("rank").desc(), F.col("vertexId").asc()).limit(top_k)
    write_ordered_csv(best, f"{out}/topK_csv", [F.col("rank").desc(), F.col("vertexId").asc()])
    summary = written.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("s")).first()
    log.info("vertices=%s sumRank=%.6f", summary["n"], summary["s"])
    graph = lines.select("graph").limit(1).collect()
    name = graph[0]["graph"] if graph else None
    result = written.select(F.lit(name).alias("graph"), "vertexId", "rank")
    return PageRankResult(result, summary["n"], summary["s"])


def run_stage_attempt_report(logs: EventLogs, out: str) -> ReportResult:
    """Per-attempt report: one ordered CSV per log under ``<out>/log_id=<id>/``."""
    report = logs.scratch.write(logs.stage_attempt_report(), "stage-attempt-report")
    write_csv_per_key(report, out, "log_id", ["stage_id", "stage_attempt_id"])
    coverage = rn.log_coverage(logs.tasks, logs.executor_ids, logs.logs)
    empty = [r["log_id"] for r in coverage.where(F.col("tasks") == 0).select("log_id").collect()]
    for log_id in empty:
        log.error("log %s has no finished task; it has no stage report", log_id)
    return ReportResult(report, empty)


def run_stage_report(logs: EventLogs, out: str) -> ReportResult:
    """Per-stage report over all attempts: one CSV per log ordered by stage id."""
    report = logs.scratch.write(logs.stage_report(), "stage-report")
    write_csv_per_key(report, out, "log_id", ["stage_id"])
    coverage = rn.log_coverage(logs.tasks, logs.executor_ids, logs.logs)
    empty = [r["log_id"] for r in coverage.where(F.col("tasks") == 0).select("log_id").collect()]
    for log_id in empty:
        log.error("log %s has no finished task; it has no stage report", log_id)
    return ReportResult(report, empty)


def run_job_report(logs: EventLogs, out: str) -> DataFrame:
    """Per-job report: one CSV per log ordered by job id; returns the report."""
    report = logs.scratch.write(logs.job_report(), "job-report")
    write_csv_per_key(report, out, "log_id", ["job_id"])
    return report


def run_executor_report(logs: EventLogs, out: str) -> ReportResult:
    """Per-executor report: one CSV per log ordered by executor id, plus attribution counts."""
    report = logs.scratch.write(logs.executor_report(), "executor-report")
    write_csv_per_key(report, out, "log_id", ["executor_id"])
    coverage = rn.log_coverage(logs.tasks, logs.executor_ids, logs.logs)
    empty = [r["log_id"] for r in coverage.where(F.col("executors") == 0).select("log_id").collect()]
    for log_id in empty:
        log.error("log %s has no executor; it has no executor report", log_id)
    counts = [tuple(r) for r in attribution_counts(logs.attributed, logs.logs).collect()]
    for c in counts:
        log.info("attribution %s: tasks=%s via_host=%s unattributed=%s", *c)
    return ReportResult(report, empty, counts)


def _output_root(spark: SparkSession, name: str) -> str:
    """A fresh output folder under the shared checkpoint root, for one run."""
    return ScratchSpace(spark, name).base


def components_job(spark: SparkSession, folder: str, out: str | None = None, expected: int | None = None) -> DataFrame:
    """Label the components of every graph of ``folder`` that has no bad line, all in one run.

    Writes the labels, one ordered CSV of component sizes for each graph, and
    ``component_counts``, which tells where a count is not the expected one.
    Returns ``graph, vertexId, componentId``.
    """
    out = out or _output_root(spark, "components-job")
    found = cc.connected_components(el.edges(lines_of(spark, folder)))
    write_parquet(found, f"{out}/parquet")
    labels = spark.read.parquet(f"{out}/parquet")
    largest_first = [F.col("size").desc(), F.col("componentId").asc()]
    write_csv_per_key(cc.component_sizes(labels), f"{out}/component_sizes_csv", "graph", largest_first)
    counts = cc.component_count(labels)
    write_parquet(counts if expected is None else cc.check_component_count(counts, expected), f"{out}/component_counts")
    return labels


def pagerank_job(spark: SparkSession, folder: str, out: str | None = None, num_iter: int = 20,
                 reset_prob: float = 0.15, top_k: int = 100) -> DataFrame:
    """Rank the vertices of every graph of ``folder`` that has no bad line, all in one run.

    Writes all ranks, one ordered CSV of the highest ranks for each graph, and
    ``rank_summary``.  Returns ``graph, vertexId, rank``.
    """
    out = out or _output_root(spark, "pagerank-job")
    write_parquet(pr.pagerank(el.edges(lines_of(spark, folder)), num_iter, reset_prob), f"{out}/parquet")
    ranks = spark.read.parquet(f"{out}/parquet")
    highest_first = [F.col("rank").desc(), F.col("vertexId").asc()]
    best = first_of_each(ranks, ["graph"], highest_first, top_k).select("graph", "vertexId", "rank")
    write_csv_per_key(best, f"{out}/topK_csv", "graph", highest_first)
    write_parquet(pr.rank_summary(ranks), f"{out}/rank_summary")
    return ranks


def run_graph_import(lines: DataFrame, out: str) -> DataFrame:
    """Store the edges of raw edge lines, with bad lines set aside instead of failing the import.

    Three tables replace those of the last import together: ``edges`` (``graph,
    src, dst`` and ``copies``, the lines that hold the edge), ``bad_lines`` with
    the reason for each, and ``summary``, a row for each graph, which adds up:
    copies and bad lines make the data lines.  Returns the stored edges.
    """
    spark = lines.sparkSession
    scratch = ScratchSpace(spark, "graph-import")
    text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    parsed = scratch.write(el.parse_lines(lines).select("line_id", "graph", "file", "line_no", text, "reason", "src", "dst"), "parsed")
    edges = scratch.write(parsed.where("reason is null").groupBy("graph", "src", "dst").agg(F.count(F.lit(1)).alias("copies")), "edges")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = (
        parsed.select("graph", one.alias("data_lines"), F.col("reason").isNotNull().cast("long").alias("bad_lines"), none.alias("edges"))
        .unionByName(edges.select("graph", none.alias("data_lines"), none.alias("bad_lines"), one.alias("edges")))
        .unionByName(lines.select("graph", none.alias("data_lines"), none.alias("bad_lines"), none.alias("edges")))
    )
    summary = counted.groupBy("graph").agg(*[F.sum(c).alias(c) for c in ("data_lines", "bad_lines", "edges")])
    bad = parsed.where("reason is not null").select("line_id", "graph", "file", "line_no", "value", "reason")
    write_together({"edges": edges, "bad_lines": bad, "summary": summary}, out)
    scratch.drop("parsed")
    scratch.drop("edges")
    return read_together(spark, out, "edges")


def graph_import_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Import all edge lines of ``folder``; see :func:`run_graph_import`."""
    return run_graph_import(lines_of(spark, folder), out or _output_root(spark, "graph-import"))


def stage_attempt_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _output_root(spark, "stage-attempt-report")
    return run_stage_attempt_report(EventLogs.of(spark, folder), out).report


def job_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_job_report(EventLogs.of(spark, folder), out or _output_root(spark, "job-report"))


def executor_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or _output_root(spark, "executor-report")
    return run_executor_report(EventLogs.of(spark, folder), out).report

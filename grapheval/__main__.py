"""Command line for the whole jobs.

    python -m grapheval components  EDGES... --out OUT [--expected N]
    python -m grapheval pagerank    EDGES... --out OUT [--num-iter 20] [--reset-prob 0.15] [--top-k 100]
    python -m grapheval import      EDGES... --out OUT        (bad lines are set aside)
    python -m grapheval stage-report    LOGS... --out OUT     (per stage attempt)
    python -m grapheval stage-summary   LOGS... --out OUT     (per stage, all attempts)
    python -m grapheval executor-report LOGS... --out OUT

Inputs are text files, folders or globs on any Hadoop file system.  The
session comes from ``spark-submit``; iterative jobs need
``spark.checkpoint.dir`` to name a folder shared by all executors.  A
components run whose count differs from ``--expected`` exits with status 1,
after its outputs are written; so does a report that has no row at all.
Logs that cannot feed a report are named in the log output.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from grapheval.plans import jobs
from grapheval.plans.log_queries import EventLogs
from grapheval.sources import edge_lines as el
from grapheval.sources import event_log as ev


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grapheval")
    sub = parser.add_subparsers(dest="job", required=True)
    c = sub.add_parser("components")
    c.add_argument("paths", nargs="+")
    c.add_argument("--out", required=True)
    c.add_argument("--expected", type=int)
    c.add_argument("--graph", default="graph")
    p = sub.add_parser("pagerank")
    p.add_argument("paths", nargs="+")
    p.add_argument("--out", required=True)
    p.add_argument("--num-iter", type=int, default=20)
    p.add_argument("--reset-prob", type=float, default=0.15)
    p.add_argument("--top-k", type=int, default=100)
    p.add_argument("--graph", default="graph")
    i = sub.add_parser("import")
    i.add_argument("paths", nargs="+")
    i.add_argument("--out", required=True)
    i.add_argument("--graph", default="graph")
    for name in ("stage-report", "stage-summary", "job-report", "executor-report"):
        r = sub.add_parser(name)
        r.add_argument("paths", nargs="+")
        r.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"grapheval-{args.job}").getOrCreate()
    if args.job == "components":
        result = jobs.run_components(el.read_edge_text(spark, args.paths, args.graph), args.out, args.expected)
        print(f"components={result.component_count}")
        return 0 if result.ok else 1
    if args.job == "pagerank":
        result = jobs.run_pagerank(
            el.read_edge_text(spark, args.paths, args.graph), args.out, args.num_iter, args.reset_prob, args.top_k
        )
        print(f"vertices={result.vertices} sumRank={result.sum_rank:.6f}")
        return 0
    if args.job == "import":
        jobs.run_graph_import(el.read_edge_text(spark, args.paths, args.graph), args.out)
        return 0
    logs = EventLogs(spark, ev.read_event_log_files(spark, args.paths))
    if args.job == "job-report":
        return 1 if jobs.run_job_report(logs, args.out).isEmpty() else 0
    if args.job == "stage-report":
        result = jobs.run_stage_attempt_report(logs, args.out)
    elif args.job == "stage-summary":
        result = jobs.run_stage_report(logs, args.out)
    else:
        result = jobs.run_executor_report(logs, args.out)
    return 0 if result.report.limit(1).count() else 1


if __name__ == "__main__":
    sys.exit(main())

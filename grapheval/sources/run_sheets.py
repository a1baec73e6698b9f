"""Hand-kept CSV run sheets: one row per recorded run.

The sheets are typed by hand, so the reader is forgiving: header names may be
padded, rows may be shorter than the header, numbers may carry junk ("120io")
and whole sheets may have been loaded twice.  Fields map to the fixed column
list by position; a field that is not entirely a number becomes null while
the rest of its row survives.

Line table columns: ``sheet, line_no, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.functions.columns import blank, decimal_number, whole_number
from grapheval.operators.ranking import read_order_positions

# Columns of a run sheet, in the order of its header.
RUN_COLUMNS = (
    "algorithm", "dataset", "run_id", "app_id", "duration_s", "gc_s", "exec_runtime_s",
    "shuffle_read_gb", "shuffle_write_gb", "spill_mem_mb", "spill_disk_mb",
)
_TEXT = {"algorithm", "dataset", "app_id"}
_WHOLE = {"run_id"}


def read_run_sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("sheet", "line_no", "value")


def read_run_sheet_files(spark: SparkSession, paths) -> DataFrame:
    """Read CSV sheets from any Hadoop path as the line table, lines numbered in file order."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        "value",
        F.col("_metadata.file_path").alias("sheet"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return read_order_positions(raw, "sheet", "_block").select("sheet", "line_no", "value")


def run_table(lines: DataFrame) -> DataFrame:
    """``sheet, line_no`` and the eleven run columns, one row per data line."""
    once = lines.dropDuplicates(["sheet", "line_no"])
    data = once.where((F.col("line_no") != 1) & ~blank(F.col("value")))
    fields = F.transform(F.split(F.col("value"), ",", -1), lambda x: F.trim(x, F.lit(" \t\r\n")))
    cols = []
    for i, name in enumerate(RUN_COLUMNS):
        raw = F.nullif(F.get(fields, i), F.lit(""))
        if name in _TEXT:
            c = raw
        elif name in _WHOLE:
            c = whole_number(raw)
        else:
            c = decimal_number(raw)
        cols.append(c.alias(name))
    return data.select("sheet", "line_no", *cols)


def runs_by_app(table: DataFrame) -> DataFrame:
    """One run per application id, from its row of smallest (sheet, line_no)."""
    first = F.min(F.struct("sheet", "line_no", *RUN_COLUMNS))
    return (
        table.where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(first.alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in RUN_COLUMNS])
    )

"""Writers for job outputs: Parquet tables, tables that belong together and ordered single-file CSVs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.session import create_empty_file, folder_names, path_exists

_COMPLETE = "_COMPLETE"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace whatever is at ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_ordered_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """One CSV file with a header, rows in ``order``, replacing earlier output.

    Meant for summaries (component sizes, a top-k list): everything upstream
    stays parallel, and only the final rows meet in one writer task.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").option("header", True).csv(path)


def write_csv_per_key(df: DataFrame, path: str, key: str, order: list[str | Column]) -> None:
    """One CSV file per value of ``key`` (in ``<path>/<key>=<value>/``), ordered.

    The key column is left out of the files, as usual for partitioned output.
    Rows are shuffled by key so that each key's rows meet in one writer task.
    """
    (
        df.repartition(F.col(key))
        .sortWithinPartitions(key, *order)
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy(key)
        .csv(path)
    )


def _complete_runs(spark: SparkSession, path: str) -> list[str]:
    runs = [name for name in folder_names(spark, path) if name.startswith("run-")]
    return sorted(name for name in runs if path_exists(spark, f"{path}/{name}/{_COMPLETE}"))


def write_together(tables: dict[str, DataFrame], path: str) -> None:
    """Write tables that only make sense together, replacing those of earlier runs all at once.

    Each run has a folder of its own under ``path``, which readers see once all
    its tables are there.  Earlier runs stay readable for jobs that still use them.
    """
    spark = next(iter(tables.values())).sparkSession
    before = _complete_runs(spark, path)
    number = int(before[-1].split("-")[1]) + 1 if before else 1
    run = f"{path}/run-{number:09d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{run}/{name}")
    create_empty_file(spark, f"{run}/{_COMPLETE}")


def read_together(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` of the last complete run that :func:`write_together` left under ``path``."""
    runs = _complete_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no complete run under {path}")
    return spark.read.parquet(f"{path}/{runs[-1]}/{name}")

"""Session helpers shared by the iterative and report jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
HASH_JOIN_PARTITION = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, taken from the session.

    The cluster names it in ``spark.checkpoint.dir``; a SparkContext that was
    given a folder with ``setCheckpointDir`` is honoured too.  A job that needs
    to cut lineage must not invent a machine-local folder, so a session without
    either setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative jobs write their intermediate tables there"
        )
    return root.rstrip("/")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for a while; the session's own value returns afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _shuffle_files_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark remove the shuffle files of the queries run meanwhile as soon as they end.

    A job that stores many tables would otherwise fill the executors' disks
    with files that nothing reads again.
    """
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def hash_joins(spark: SparkSession, size: str = "64m") -> AbstractContextManager[None]:
    """Let the joins run meanwhile hash the smaller side instead of sorting both, if its partitions are at most ``size``.

    Adaptive execution knows those sizes before it joins; larger partitions are sorted as usual.
    """
    return _setting(spark, HASH_JOIN_PARTITION, size)


def small_arrow_batches(spark: SparkSession, size: int = 4 << 20) -> AbstractContextManager[None]:
    """Let the queries run meanwhile hand rows to Python in batches of about ``size`` bytes.

    Batches are otherwise cut by row count, and ten thousand texts can take
    much of an executor's memory, once in Spark and once in Python.
    """
    return _setting(spark, ARROW_BATCH_BYTES, str(size))


class ScratchSpace:
    """A fresh folder under the checkpoint root for one run of one job.

    Tables written here cut the lineage of iterative plans and give the
    optimizer real sizes.  A table that is no longer read can be released with
    :meth:`drop`, which only ever deletes folders this object created.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{name}"
        with _shuffle_files_removed(self.spark):
            df.write.mode("overwrite").parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df_or_name: str) -> None:
        path = f"{self.base}/{df_or_name}"
        if path not in self._made:
            return
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(jsc.hadoopConfiguration())
        fs.delete(hpath, True)
        self._made.remove(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, False).close()

"""Keep component labels current as edge files arrive, without recomputing.

Each micro-batch brings whole edge-list files.  Files merged before are
skipped; a batch with any bad line is rejected whole (its bad lines are
recorded) and changes nothing.  Otherwise the batch's edges are mapped onto
the current labels, the components of that small *label graph* are found,
and only the labels that change are written:

* a vertex seen for the first time gets its component's smallest id;
* the vertices of an old component that joins a component with a smaller
  label take that label; labels never split.

The store is append-only and versioned by micro-batch:
``labels/batch_id=<b>`` (changed rows), ``merged/batch_id=<b>`` (files merged
in b) and ``rejected/batch_id=<b>`` (bad lines of a rejected batch).  A replay
of batch b reads only earlier batches and overwrites its own folders, so a
stop at any point followed by a rerun gives the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grapheval.operators import components as cc
from grapheval.session import ScratchSpace, path_exists
from grapheval.sources import edge_lines as el

EDGE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("graph", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of the batches before ``batch_id``; empty while nothing was written.

    The declared schema also reads a folder that a stopped first write left without data.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").parquet(path).where(F.col("batch_id") < batch_id)


def current_labels_before(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    rows = _read_before(spark, f"{store}/labels", batch_id, "graph string, vertexId bigint, componentId bigint")
    newest = F.max_by("componentId", "batch_id")
    return rows.groupBy("graph", "vertexId").agg(newest.alias("componentId"))


def merge_batch(batch: DataFrame, store: str, batch_id: int, each_file: bool = False) -> None:
    """Merge one micro-batch of whole edge files into the label store.

    A batch with any bad line is rejected whole: its bad lines are recorded and
    the labels and the list of merged files stay as they are.  With ``each_file``
    every file counts as a batch of its own: only files with a bad line are
    rejected, and the others are merged together, which gives the same labels
    as one after another.
    """
    spark = batch.sparkSession
    merged = _read_before(spark, f"{store}/merged", batch_id, "graph string, file string").select("graph", "file")
    fresh = batch.join(merged, ["graph", "file"], "left_anti")
    bad = el.bad_edge_lines(fresh)
    if bad.limit(1).count():
        bad.write.mode("overwrite").parquet(f"{store}/rejected/batch_id={batch_id}")
        if not each_file:
            return
        fresh = fresh.join(spark.read.parquet(f"{store}/rejected/batch_id={batch_id}").select("graph", "file"), ["graph", "file"], "left_anti")
    edges = el.edges(fresh.select(*EDGE_LINE_SCHEMA.fieldNames())).select("graph", "src", "dst")
    labels = current_labels_before(spark, store, batch_id)
    ends = edges.select("graph", F.explode(F.array("src", "dst")).alias("vertexId")).distinct()
    known = ends.join(labels, ["graph", "vertexId"], "left").select(
        "graph", "vertexId", F.coalesce("componentId", "vertexId").alias("label"), F.col("componentId").isNull().alias("new")
    )
    src_label = known.select("graph", F.col("vertexId").alias("src"), F.col("label").alias("src_label"))
    dst_label = known.select("graph", F.col("vertexId").alias("dst"), F.col("label").alias("dst_label"))
    label_edges = (
        edges.join(src_label, ["graph", "src"]).join(dst_label, ["graph", "dst"])
        .select("graph", F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
        .distinct()
    )
    scratch = ScratchSpace(spark, f"merge-{batch_id}")
    # Nodes of the label graph are old labels and ids of new vertices.
    joined = cc.connected_components(label_edges, scratch)
    moves = joined.where(F.col("componentId") < F.col("vertexId")).select(
        "graph", F.col("vertexId").alias("old"), F.col("componentId").alias("to")
    )
    newcomers = known.where("new").join(
        joined.select("graph", F.col("vertexId").alias("label"), "componentId"), ["graph", "label"]
    ).select("graph", "vertexId", "componentId")
    relabelled = (
        labels.join(moves, (labels["graph"] == moves["graph"]) & (labels["componentId"] == moves["old"]))
        .select(labels["graph"], labels["vertexId"], moves["to"].alias("componentId"))
    )
    changed = newcomers.unionByName(relabelled)
    changed.write.mode("overwrite").parquet(f"{store}/labels/batch_id={batch_id}")
    fresh.select("graph", "file").distinct().write.mode("overwrite").parquet(f"{store}/merged/batch_id={batch_id}")


def run_incremental_components(spark: SparkSession, source: str, store: str, checkpoint: str,
                               max_files_per_trigger: int = 1, each_file: bool = False):
    """Merge every edge-line file under ``source``; returns once all present files are in.

    By default each file is a batch of its own, so that a bad line costs only its file.
    With ``each_file`` that holds for larger triggers too, which catch up sooner.
    """
    reader = spark.readStream.schema(EDGE_LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, store, batch_id, each_file))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_labels(spark: SparkSession, store: str, drop_rejected_graphs: bool = True) -> DataFrame:
    """``graph, vertexId, componentId`` as stored now.

    With ``drop_rejected_graphs``, graphs that ever brought a bad line are
    left out, so that only graphs whose every file was accepted are shown.
    """
    labels = current_labels_before(spark, store, 1 << 62)
    if not drop_rejected_graphs:
        return labels
    rejected = _read_before(spark, f"{store}/rejected", 1 << 62, "graph string").select("graph").distinct()
    return labels.join(rejected, "graph", "left_anti")


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Bad lines of every rejected batch, with the batch id."""
    return _read_before(spark, f"{store}/rejected", 1 << 62, "line_id bigint, graph string, file string, "
                        "line_no bigint, value string, reason string")

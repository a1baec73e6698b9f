"""Spark event logs: reading, validation, line order and a flat events table.

An event log is a file (or, for a rolling log, a folder of files
``events_<n>_<app>``) of JSON lines, each an object with key ``Event``.  Its
events only make sense in line order, so every line gets ``seq``, its 1-based
position in the log: by the rolling index n of its file (0 for a plain file),
then by line number, whatever numbers are missing.  Blank lines are skipped.  A log with any other line that is
not one JSON object (for example a last line cut short by a crash) is bad:
it is listed by :func:`bad_event_lines` and gives no rows anywhere else.

Line table columns: ``line_id, log_id, file, line_no, value``.

The JSON is parsed once, with a declared schema that covers every event kind
the reports use, and flattened into :data:`EVENT_COLUMNS`.  Keys match case-
sensitively; a JSON null is an absent key.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grapheval.functions.columns import blank, one_json_object, plain_path
from grapheval.operators.ranking import positions, read_order_positions
from grapheval.session import ScratchSpace

COMPRESSED = ".zstd"  # ending of log files that Spark compresses
BATCH_CHARS = 4_000_000  # characters of decompressed lines handed on at a time

L, S = T.LongType(), T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The keys read from each event kind, as Spark's JSON listener writes them,
# plus the older nested block-manager layout.
EVENT_SCHEMA = _struct(
    ("Event", S),
    ("Stage ID", L),
    ("Stage Attempt ID", L),
    ("Task End Reason", _struct(("Reason", S), ("Class Name", S))),
    ("Task Info", _struct(
        ("Task ID", L), ("Partition ID", L), ("Executor ID", S), ("Host", S), ("Launch Time", L), ("Finish Time", L),
    )),
    ("Task Executor Metrics", _struct(("JVMHeapMemory", L), ("JVMOffHeapMemory", L))),
    ("Task Metrics", _struct(
        ("Executor Run Time", L),
        ("JVM GC Time", L),
        ("Memory Bytes Spilled", L),
        ("Disk Bytes Spilled", L),
        ("Peak Execution Memory", L),
        ("Executor Deserialize Time", L),
        ("Result Serialization Time", L),
        ("Executor CPU Time", L),
        ("Shuffle Read Metrics", _struct(
            ("Local Bytes Read", L),
            ("Remote Bytes Read", L),
            ("Remote Bytes Read To Disk", L),
            ("Remote Bytes ReadToDisk", L),
            ("Fetch Wait Time", L),
        )),
        ("Shuffle Write Metrics", _struct(("Shuffle Bytes Written", L), ("Shuffle Write Time", L))),
    )),
    ("Stage Info", _struct(("Stage ID", L), ("Stage Attempt ID", L), ("Stage Name", S))),
    ("Spark Properties", T.MapType(S, S)),
    ("Executor ID", S),
    ("Timestamp", L),
    ("Resource Profile Id", L),
    ("Executor Info", _struct(("Host", S), ("Executor Host", S), ("Total Cores", L), ("Resource Profile Id", L))),
    ("Block Manager ID", _struct(("Executor ID", S))),
    ("Maximum Onheap Memory", L),
    ("Maximum Offheap Memory", L),
    ("Block Manager", _struct(("Executor ID", S), ("Maximum OnHeap Memory", L), ("Maximum OffHeap Memory", L))),
    ("App ID", S),
    ("App Name", S),
    ("Job ID", L),
    ("Stage IDs", T.ArrayType(L)),
    ("Properties", _struct(("spark.job.description", S))),
    ("Submission Time", L),
    ("Completion Time", L),
    ("Job Result", _struct(("Result", S))),
    ("_unparsed", S),
)

# Flat events table: (column, path in the parsed JSON).
_FLAT = (
    ("event", "Event"),
    ("stage_id", "`Stage ID`"),
    ("stage_attempt_id", "`Stage Attempt ID`"),
    ("reason", "`Task End Reason`.Reason"),
    ("task_executor_id", "`Task Info`.`Executor ID`"),
    ("task_host", "`Task Info`.Host"),
    ("launch_time", "`Task Info`.`Launch Time`"),
    ("finish_time", "`Task Info`.`Finish Time`"),
    ("run_ms", "`Task Metrics`.`Executor Run Time`"),
    ("gc_ms", "`Task Metrics`.`JVM GC Time`"),
    ("memory_spill_bytes", "`Task Metrics`.`Memory Bytes Spilled`"),
    ("disk_spill_bytes", "`Task Metrics`.`Disk Bytes Spilled`"),
    ("local_bytes", "`Task Metrics`.`Shuffle Read Metrics`.`Local Bytes Read`"),
    ("remote_bytes", "`Task Metrics`.`Shuffle Read Metrics`.`Remote Bytes Read`"),
    ("remote_disk_bytes_spaced", "`Task Metrics`.`Shuffle Read Metrics`.`Remote Bytes Read To Disk`"),
    ("remote_disk_bytes_joined", "`Task Metrics`.`Shuffle Read Metrics`.`Remote Bytes ReadToDisk`"),
    ("written_bytes", "`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`"),
    ("error_class", "`Task End Reason`.`Class Name`"),
    ("task_id", "`Task Info`.`Task ID`"),
    ("partition_id", "`Task Info`.`Partition ID`"),
    ("heap_bytes", "`Task Executor Metrics`.JVMHeapMemory"),
    ("offheap_bytes", "`Task Executor Metrics`.JVMOffHeapMemory"),
    ("execution_bytes", "`Task Metrics`.`Peak Execution Memory`"),
    ("deserialize_ms", "`Task Metrics`.`Executor Deserialize Time`"),
    ("serialize_ms", "`Task Metrics`.`Result Serialization Time`"),
    ("cpu_ns", "`Task Metrics`.`Executor CPU Time`"),
    ("fetch_wait_ms", "`Task Metrics`.`Shuffle Read Metrics`.`Fetch Wait Time`"),
    ("shuffle_write_ns", "`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Write Time`"),
    ("info_stage_id", "`Stage Info`.`Stage ID`"),
    ("info_stage_attempt_id", "`Stage Info`.`Stage Attempt ID`"),
    ("info_stage_name", "`Stage Info`.`Stage Name`"),
    ("properties", "`Spark Properties`"),
    ("executor_id", "`Executor ID`"),
    ("timestamp", "Timestamp"),
    ("profile_id", "`Resource Profile Id`"),
    ("info_host", "`Executor Info`.Host"),
    ("info_executor_host", "`Executor Info`.`Executor Host`"),
    ("info_total_cores", "`Executor Info`.`Total Cores`"),
    ("info_profile_id", "`Executor Info`.`Resource Profile Id`"),
    ("bm_id_executor_id", "`Block Manager ID`.`Executor ID`"),
    ("max_onheap", "`Maximum Onheap Memory`"),
    ("max_offheap", "`Maximum Offheap Memory`"),
    ("bm_executor_id", "`Block Manager`.`Executor ID`"),
    ("bm_onheap", "`Block Manager`.`Maximum OnHeap Memory`"),
    ("bm_offheap", "`Block Manager`.`Maximum OffHeap Memory`"),
    ("app_id", "`App ID`"),
    ("app_name", "`App Name`"),
    ("job_id", "`Job ID`"),
    ("stage_ids", "`Stage IDs`"),
    ("job_description", "Properties.`spark.job.description`"),
    ("submission_time", "`Submission Time`"),
    ("completion_time", "`Completion Time`"),
    ("job_result", "`Job Result`.Result"),
)
EVENT_COLUMNS = ("log_id", "seq") + tuple(name for name, _ in _FLAT)

# Event kinds, as written in the ``Event`` key.
TASK_END = "SparkListenerTaskEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
BLOCK_MANAGER_ADDED = "SparkListenerBlockManagerAdded"
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of event-log lines (one row per text line)."""
    return spark.read.parquet(path).select("line_id", "log_id", "file", "line_no", "value")


def _compressed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, line_no, value`` of every line of the zstd-compressed files, each file read as a stream in one task.

    A file cut short by a crash gives the lines up to there.
    """

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        def batch(path: str, last: int, values: list[str]) -> pa.RecordBatch:
            numbers = pa.array(range(last - len(values) + 1, last + 1), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([path] * len(values), pa.string()), numbers, pa.array(values, pa.string())], ["path", "line_no", "value"])

        for files in batches:
            for path, content in zip(files.column("path"), files.column("content")):
                # Spark ends a frame whenever it flushes the log.
                packed = zstandard.ZstdDecompressor().stream_reader(pa.BufferReader(content.as_buffer()), read_across_frames=True)
                values, size, number = [], 0, 0
                for number, line in enumerate(io.TextIOWrapper(packed, "utf-8", errors="replace"), 1):
                    values.append(line.removesuffix("\n"))
                    size += len(line)
                    if size > BATCH_CHARS:
                        yield batch(path.as_py(), number, values)
                        values, size = [], 0
                if values:
                    yield batch(path.as_py(), number, values)

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{COMPRESSED}").load(paths)
    return files.select("path", "content").mapInArrow(lines, "path string, line_no long, value string")


def read_event_log_files(spark: SparkSession, paths) -> DataFrame:
    """Read event-log files from any Hadoop path or glob into the line table.

    Plain files and files compressed with zstd (``*.zstd``, at most 2 GB each) may lie
    side by side.  ``log_id`` is the file name, or the folder name for a rolling
    log (files ``events_<n>_*``), and names lose the ending ``.zstd``.  Marker
    files ``appstatus_*`` are skipped.  Lines are numbered in file order
    without sorting them (see ``read_order_positions``).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).where(~F.col("_metadata.file_name").endswith(COMPRESSED)).select(
        F.col("value"),
        plain_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    plain = read_order_positions(raw, "path", "_block").select("path", "line_no", "value")
    # Cut at the slashes: a pattern for the end of a path is tried at each of its characters, on every line.
    name = F.regexp_replace(F.substring_index("path", "/", -1), r"\.zstd$", "")
    parent = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    return plain.unionByName(_compressed_lines(spark, paths)).where(~name.startswith("appstatus_")).select(
        F.xxhash64("path", "line_no").alias("line_id"),
        F.when(parent.startswith("eventlog_v2_") | name.rlike("^events_[0-9]+_"), parent).otherwise(name).alias("log_id"),
        name.alias("file"),
        "line_no",
        "value",
    )


def file_index(file) -> "F.Column":
    """Rolling index n of a file named ``events_<n>_<rest>``; 0 for other names."""
    n = F.regexp_extract(file, r"(?:^|/)events_([0-9]+)_[^/]*$", 1)
    return F.coalesce(F.when(n != "", n.try_cast("long")), F.lit(0).cast("long"))


def event_name(value: Column, name: Column) -> Column:
    """``name``, the text read under key ``Event``, if the line holds a string there; otherwise null.

    Only a string can start with a capital letter, so few lines are looked at closely.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.Event", "variant"))
    return F.when(name.rlike("^[A-Z]") | (kind == "STRING"), name)


def _parse(lines: DataFrame) -> DataFrame:
    """Parse lines; ``valid`` is true for exactly one JSON object."""
    j = F.from_json("value", EVENT_SCHEMA, {"columnNameOfCorruptRecord": "_unparsed"})
    parsed = lines.withColumn("_j", j)
    return parsed.withColumn("valid", one_json_object(F.col("value")))


def bad_event_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object; they disqualify their log."""
    return (
        _parse(lines)
        .where(~F.col("valid") & ~blank(F.col("value")))
        .select("line_id", "log_id", "file", "line_no", "value")
    )


def _file_offsets(lines: DataFrame) -> DataFrame:
    """``log_id, file, offset, numbered``: the lines of a log before each of its files.

    ``numbered`` tells whether the lines of all files of the log are numbered 1,
    2, 3 and so on, and no two files share a rolling index.
    """
    n_lines = F.count(F.lit(1))
    files = lines.groupBy("log_id", "file").agg(
        n_lines.alias("lines"), F.count_distinct("line_no").alias("numbers"), F.min("line_no").alias("first"), F.max("line_no").alias("last")
    ).withColumn("n", file_index(F.col("file")))
    whole = (F.col("first") == 1) & (F.col("last") == F.col("lines")) & (F.col("numbers") == F.col("lines"))
    alone = F.count(F.lit(1)).over(Window.partitionBy("log_id", "n")) == 1
    earlier = Window.partitionBy("log_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("ok", F.coalesce(whole & alone, F.lit(False))).withColumn("offset", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return placed.select("log_id", "file", "offset", F.min("ok").over(Window.partitionBy("log_id")).alias("numbered"))


def parse_events(lines: DataFrame, scratch: ScratchSpace | None = None) -> tuple[DataFrame, DataFrame]:
    """The flat events of every good log, and the ids of the bad logs.

    Each line is parsed once.  In a log whose files are numbered without gaps, a
    line's place follows from its number; only the lines of other logs are sorted.
    The parsed columns are written to scratch space, so every report branch reads only the
    columns it needs.
    Event columns are :data:`EVENT_COLUMNS`; the bad-log table has ``log_id``.
    """
    spark = lines.sparkSession
    scratch = scratch or ScratchSpace(spark, "events")
    columns = {name: F.col(f"_j.{path}") for name, path in _FLAT}
    columns["event"] = event_name(F.col("value"), columns["event"])
    flat = _parse(lines).select(
        "log_id", "file", "line_no", "valid", file_index(F.col("file")).alias("n"), blank(F.col("value")).alias("blank"),
        *[c.alias(name) for name, c in columns.items()],
    )
    files = scratch.write(_file_offsets(lines), "files")
    placed = flat.join(files.where("numbered").select("log_id", "file", "offset"), ["log_id", "file"])
    placed = placed.withColumn("seq", F.col("offset") + F.col("line_no")).drop("offset")
    odd = files.where("not numbered").select("log_id").distinct()
    if not odd.isEmpty():
        order = ScratchSpace(spark, "event-order")
        rest = order.write(flat.join(odd, "log_id", "left_semi"), "lines")
        placed = placed.unionByName(positions(rest, ["log_id"], [F.col("n"), F.col("line_no"), F.col("file")], "seq", order))
    placed = placed.where(~F.col("blank")).drop("file", "line_no", "n", "blank")
    # Rows of one kind sit together, so each report's filter on the kind
    # skips the row groups of the other kinds.
    table = scratch.write(placed.sortWithinPartitions("event", "log_id", "seq"), "parsed")
    bad_logs = table.where(~F.col("valid")).select("log_id").distinct()
    events = table.where(F.col("valid")).join(bad_logs, "log_id", "left_anti").select(*EVENT_COLUMNS)
    return events, bad_logs


def good_logs(lines: DataFrame) -> DataFrame:
    """``log_id`` of every log with no malformed line (blank-only logs included)."""
    return lines.select("log_id").distinct().join(
        bad_event_lines(lines).select("log_id").distinct(), "log_id", "left_anti"
    )


def event_log_scan(events: DataFrame) -> DataFrame:
    return events.select("log_id", "seq", "event")


def events_of(events: DataFrame, kind: str) -> DataFrame:
    """Events of one kind, matched exactly; unknown kinds are simply never selected."""
    return events.where(F.col("event") == F.lit(kind))

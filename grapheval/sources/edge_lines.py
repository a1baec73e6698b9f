"""Edge-list text: reading, line filtering, parsing and validation.

An edge-list file holds one ``src dst`` pair per line, with ``#`` comment
lines.  A graph is every line that carries the same ``graph`` name, possibly
spread over many files.  A graph with a single line that cannot be parsed is
rejected whole: no edge of it is used, and the bad lines are listed instead.

Line table columns: ``line_id, graph, file, line_no, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.functions.columns import long_token, plain_path, split_tokens, trim_control
from grapheval.operators.ranking import read_order_positions
from grapheval.session import ScratchSpace

TOO_FEW_TOKENS = "too_few_tokens"
NOT_A_LONG = "not_a_long"


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of edge-list lines (one row per text line)."""
    return spark.read.parquet(path).select("line_id", "graph", "file", "line_no", "value")


def read_edge_text(spark: SparkSession, paths, graph: str) -> DataFrame:
    """Read edge-list text files from any Hadoop path or glob as one graph.

    Gives the line-table columns, with lines numbered in file order.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("value"),
        plain_path(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return read_order_positions(raw, "file", "_block").select(
        F.xxhash64("file", "line_no").alias("line_id"), F.lit(graph).alias("graph"), "file", "line_no", "value"
    )


def read_edge_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read text files laid out as ``graph=<name>/file=<name>/``, one file in each folder.

    Gives the line-table columns with both names as they were before they became
    folder names.  Lines end at LF, CR LF or CR and are numbered in file order,
    however Spark splits the files.
    """
    raw = spark.read.schema("value string, graph string, file string").text(path).select(
        "value", "graph", "file", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return read_order_positions(raw, "_path", "_block").select(
        F.xxhash64("graph", "file", "line_no").alias("line_id"), "graph", "file", "line_no", "value"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that are neither blank nor comments; adds the trimmed ``text``."""
    text = trim_control(F.col("value"))
    return lines.withColumn("text", text).where((F.col("text") != "") & ~F.col("text").startswith("#"))


# A whole line that is certainly a good edge: optional trimmed characters,
# two signed decimal tokens separated by white space, then either white space
# and anything, or only trimmed characters.  Lines that do not match are
# classified by the general rules below; this pattern only saves work.
_GOOD_EDGE = (
    r"^[\x00-\x20]*([+-]?[0-9]+)[ \t\r\n\x0B\f]+([+-]?[0-9]+)"
    r"(?:[ \t\r\n\x0B\f][\s\S]*|[\x00-\x20]*)\z"
)


# The same with ids of up to 18 digits, which are in the 64-bit range without a closer look.
_SHORT_EDGE = _GOOD_EDGE.replace("[0-9]+", "[0-9]{1,18}")


# Nothing but two short numbers, as most lines are: cutting these in two is quicker than extracting groups.
_BARE_EDGE = r"^[0-9]{1,18}[ \t][0-9]{1,18}\z"


def _fast_ids() -> tuple:
    bare = F.col("value").rlike(_BARE_EDGE)
    text = F.replace(F.col("value"), F.lit(" "), F.lit("\t"))
    src = F.regexp_extract(F.col("value"), _GOOD_EDGE, 1)
    dst = F.regexp_extract(F.col("value"), _GOOD_EDGE, 2)
    return (
        F.when(bare, F.substring_index(text, "\t", 1).try_cast("long")).when(src != "", src.try_cast("long")),
        F.when(bare, F.substring_index(text, "\t", -1).try_cast("long")).when(dst != "", dst.try_cast("long")),
    )


def _classify(lines: DataFrame) -> DataFrame:
    """Trim, split and check the data lines token by token; adds ``src, dst, reason``."""
    tokens = split_tokens(F.col("text"))
    parsed = (
        data_lines(lines)
        .withColumn("_tokens", tokens)
        .withColumn("src", long_token(F.get(F.col("_tokens"), 0)))
        .withColumn("dst", long_token(F.get(F.col("_tokens"), 1)))
    )
    reason = (
        F.when(F.size("_tokens") < 2, F.lit(TOO_FEW_TOKENS))
        .when(F.col("src").isNull() | F.col("dst").isNull(), F.lit(NOT_A_LONG))
    )
    return parsed.withColumn("reason", reason).drop("_tokens")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into ``src``, ``dst`` and a ``reason`` (null when good).

    Blank and comment lines are dropped.  Every good line matches one anchored
    pattern and is parsed by it alone; only the other lines (comments, blanks
    and bad lines) are trimmed, split and checked token by token.
    """
    fast_src, fast_dst = _fast_ids()
    fast = lines.withColumn("src", fast_src).withColumn("dst", fast_dst)
    matched = F.col("src").isNotNull() & F.col("dst").isNotNull()
    good = fast.where(matched).withColumn("text", trim_control(F.col("value"))).withColumn(
        "reason", F.lit(None).cast("string")
    )
    return good.unionByName(_classify(fast.where(~matched).drop("src", "dst")))


def bad_edge_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with the reason, across all graphs.

    Only lines that miss the good-edge pattern are looked at closely.
    """
    fast_src, fast_dst = _fast_ids()
    suspect = lines.where(~F.col("value").rlike(_SHORT_EDGE) & (fast_src.isNull() | fast_dst.isNull()))
    return (
        _classify(suspect)
        .where(F.col("reason").isNotNull())
        .select("line_id", "graph", "file", "line_no", "value", "reason")
    )


def bad_graphs(lines: DataFrame) -> DataFrame:
    """Names of graphs that hold at least one bad data line (a small table)."""
    return bad_edge_lines(lines).select("graph").distinct()


def stored_bad_graphs(lines: DataFrame) -> DataFrame:
    """The names of :func:`bad_graphs` as a stored table, so that several steps can use one search."""
    return ScratchSpace(lines.sparkSession, "bad-graphs").write(bad_graphs(lines), "names")


def edges(lines: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Directed edges ``graph, line_id, src, dst`` of every graph with no bad line.

    Every line of a graph is validated before any of its edges is used: the
    names of graphs with a bad line are stored first, so that Spark knows their
    size and, unless they are very many, need not shuffle the edges to remove
    theirs.  Repeated edges and self-loops are kept.  ``bad`` are the names
    from :func:`stored_bad_graphs`, if the caller has them already.
    """
    fast_src, fast_dst = _fast_ids()
    # A filter on plain columns would move below them and match the patterns a second time.
    ids = F.inline(F.array(F.struct(fast_src.alias("src"), fast_dst.alias("dst"))))
    good = lines.select("graph", "line_id", ids).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return good.join(stored_bad_graphs(lines) if bad is None else bad, "graph", "left_anti")


def require_no_bad_lines(lines: DataFrame) -> None:
    """Fail when any data line is bad, with all bad lines written to the scratch space.

    The message names that table and quotes a few of its lines.
    """
    bad = bad_edge_lines(lines)
    quoted = bad.limit(3).collect()
    if quoted:
        table = f"{ScratchSpace(lines.sparkSession, 'bad-edge-lines').base}/lines"
        bad.write.mode("overwrite").parquet(table)
        shown = "; ".join(f"{r['file']}:{r['line_no']} {r['value']!r} ({r['reason']})" for r in quoted)
        raise BadEdgeLines(f"edge list has unparsable lines, all listed in {table}, such as {shown}", table)


class BadEdgeLines(ValueError):
    """An edge list holds data lines that are not ``src dst`` pairs of longs."""

    def __init__(self, message: str, table: str):
        super().__init__(message)
        self.table = table

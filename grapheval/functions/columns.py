"""Column expressions shared by the graph and log jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge-list lines are trimmed of every character from U+0000 to U+0020 at both
# ends, like a JVM String.trim(); Spark's trim() strips only spaces.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Tokens are separated by runs of space, tab, CR, LF, VT or FF.
_TOKEN_SEPARATORS = r"[ \t\r\n\x0B\f]+"
# A vertex id: optional sign, then decimal digits (leading zeros allowed).
_ID_TOKEN = r"^[+-]?[0-9]+\z"
# A whole number and a plain decimal number in a hand-kept CSV sheet.
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# What from_json lets pass by default, but JSON does not.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MEGABYTE = 1e6
GIGABYTE = 1e9


def one_json_object(line: Column) -> Column:
    """Whether a line is exactly one JSON object, white space around it aside.

    Keys may repeat, and strings may be as long as ``from_json`` reads them.
    """
    # Text after the object could close one of the two brackets, but not both.
    in_list = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<_:string>>", _STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"_":'), line, F.lit("}")), "_ struct<_:string>", _STRICT_JSON)
    whole = (F.size(in_list) == 1) & in_object["_"].isNotNull()
    return F.coalesce(F.ltrim(F.translate(line, "\t\r\n", "   ")).startswith("{") & whole, F.lit(False))


def plain_path(path: Column) -> Column:
    """A file's path as it was named; Spark's file metadata gives it escaped like a URL."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def trim_control(c: Column) -> Column:
    """Strip U+0000..U+0020 from both ends of a string."""
    return F.regexp_replace(c, _CONTROL_EDGES, "")


def split_tokens(c: Column) -> Column:
    """Split already trimmed text on runs of ASCII white space."""
    return F.split(c, _TOKEN_SEPARATORS)


def long_token(c: Column) -> Column:
    """The token as a signed 64-bit id, or null when it is not one.

    The pattern rejects what a cast would quietly accept (inner control
    characters, decimals); ``try_cast`` rejects values beyond the 64-bit range.
    """
    return F.when(c.rlike(_ID_TOKEN), c.try_cast("long"))


def whole_number(c: Column) -> Column:
    return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast("long"))


def decimal_number(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL_NUMBER), c.try_cast("double"))


def blank(c: Column) -> Column:
    """True for an empty or white-space-only string."""
    return F.trim(c, F.lit(" \t\r\n\x0b\x0c")) == ""


def task_failed(reason: Column) -> Column:
    """1 unless the end reason is exactly ``Success``; a null reason fails."""
    return F.when(reason.eqNullSafe(F.lit("Success")), F.lit(0)).otherwise(F.lit(1)).cast("long")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def first_nonzero(*cols: Column) -> Column:
    """First value that is neither null nor 0, else 0."""
    return F.coalesce(*[F.nullif(c, F.lit(0)) for c in cols], F.lit(0).cast("long"))


def first_nonempty(*cols: Column) -> Column:
    """First value that is neither null nor the empty string, else null."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def to_megabytes(byte_sum: Column) -> Column:
    """Bytes to megabytes of 10^6 bytes; sum the bytes first, divide once."""
    return (byte_sum / F.lit(MEGABYTE)).cast("double")


def to_gigabytes(byte_sum: Column) -> Column:
    return (byte_sum / F.lit(GIGABYTE)).cast("double")


# Units of a memory setting, as powers of 1024.
_MEMORY_UNITS = {"b": 0, "k": 1, "m": 2, "g": 3, "t": 4, "p": 5}


def memory_bytes(setting: Column) -> Column:
    """A memory setting such as ``3g`` or ``512MB`` in bytes; a bare number means megabytes.

    Null for anything else, and for sizes beyond 64 bits.
    """
    text = F.lower(F.trim(setting, F.lit(" \t\r\n\x0b\x0c")))
    number = F.regexp_extract(text, r"^([0-9]+)(?:b|[kmgtp]b?)?\z", 1)
    number = F.when(number != "", number.try_cast("long"))
    unit = F.regexp_extract(text, r"^[0-9]+([bkmgtp]?)", 1)
    size = None
    for name, power in _MEMORY_UNITS.items():
        fits = F.when(number <= (2**63 - 1) // 1024**power, number * F.lit(1024**power))
        is_unit = unit.isin("", name) if name == "m" else unit == name
        size = F.when(is_unit, fits) if size is None else size.when(is_unit, fits)
    return size


def uptime_ms(added: Column, removed: Column) -> Column:
    """Remove time minus add time; null unless both exist."""
    return removed - added


# The eight settings that every run report repeats, in report order.
CONFIG_KEYS = (
    "spark.executor.instances",
    "spark.executor.cores",
    "spark.executor.memory",
    "spark.executor.memoryOverhead",
    "spark.default.parallelism",
    "spark.serializer",
    "spark.memory.fraction",
    "spark.shuffle.compress",
)


def config_column_name(key: str) -> str:
    """``spark.executor.memoryOverhead`` -> ``spark_executor_memoryoverhead``."""
    return key.lower().replace(".", "_")


CONFIG_COLUMNS = tuple(config_column_name(k) for k in CONFIG_KEYS)


def config_columns(properties: Column, keys=CONFIG_KEYS) -> list[Column]:
    """One text column per property key, null when the key is unset."""
    return [properties.getItem(k).alias(config_column_name(k)) for k in keys]


def tidy_name(name: str) -> str:
    """``Executor Run Time`` -> ``executor_run_time``."""
    return name.strip().lower().replace(" ", "_")


def tidy_columns(df, order):
    """Lower-case column names with ``_`` for spaces, keeping the listed ones that exist, in order."""
    renamed = df.toDF(*[tidy_name(c) for c in df.columns])
    return renamed.select(*[c for c in order if c in renamed.columns])

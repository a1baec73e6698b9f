"""Quality rules over texts, compiled from a table of thresholds into one projection.

Every measure is a Spark expression over the text, so the rules run without
any user function, and a rule is a row of the table below, not code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Function words of English, French, German and Spanish; prose is full of them.
STOP_WORDS = (
    "a an and are as at be by for from had has have he her his i in is it its not of on or that the their they this to was were which with you "
    "au aux avec ce dans de des du elle en est et il la le les ne pas par plus pour que qui sur un une "
    "als auf aus bei das dem den der des die durch ein eine einer es für im ist mit nach nicht sich sie sind und von wird zu zum "
    "al como con del el ella en es esta la las lo los más no para pero por que se su sus un una y"
)


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``least <= measure <= most``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("mean_word_length", 1.5, 25.0),
    Rule("symbols_per_word", most=0.25),
    Rule("dup_line_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# One number for each window of three words.
_WINDOWS = "transform(slice(words, 1, size(words) - 2), (x, i) -> xxhash64(x, words[i + 1], words[i + 2]))"
# The windows' hashes and places, equal windows side by side.
_SORTED = "sort_array(transform(h, (x, i) -> named_struct('hash', x, 'place', i)))"
# The places of windows that have an equal neighbour there, in text order.
_REPEATED = """
    sort_array(transform(
        filter(p, (x, i) -> x.hash = get(p, i + 1).hash or x.hash = get(p, i - 1).hash),
        x -> x.place))
"""
# Each repeated window covers three words, less those that the next one covers.
_COVERED = "aggregate(transform(q, (x, i) -> least(3L, coalesce(get(q, i + 1) - x, 3L))), 0L, (a, b) -> a + b)"
# Most texts repeat no window and need no sorting.
_REPEAT_WORDS = f"""
    transform(array({_WINDOWS}), h -> if(size(array_distinct(h)) = size(h), 0L,
        transform(transform(array({_SORTED}), p -> {_REPEATED}), q -> {_COVERED})[0]))[0]
"""

_LINES = r"filter(split(text, '\n'), x -> length(trim(' \t\n\u000b\u000c\r', x)) > 0)"


def measured(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts, all of them long.

    ``n_words, word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_lines`` with a word, ``n_dup_lines`` (equal to an
    earlier line), ``n_repeat_words`` (words inside three-word windows that the
    text holds twice or more) and ``n_stop_words``.  Windows are compared by
    their 64-bit hash, all within one text.  A null text counts as empty.
    """
    text = docs.withColumn("text", F.coalesce("text", F.lit("")))
    words = text.withColumns({"words": F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"), "lines": F.expr(_LINES)})
    stops = ", ".join(f"'{w}'" for w in STOP_WORDS.split())
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 3, 0L, {_REPEAT_WORDS})",
        "n_stop_words": f"size(filter(words, x -> x in ({stops})))",
    }
    kept = [c for c in docs.columns if c != "text"]
    return words.select(*kept, *(F.expr(sql).cast("long").alias(name) for name, sql in counts.items()))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the counts of :func:`measured`, ``base_failed`` and ``kept``.

    The base rule fails texts under ``MIN_WORDS`` words and those with more
    than ``MAX_REPEAT_PERCENT`` percent repeated words; ``rules`` decide on the
    rest.  Null and empty texts fail; repeated rows are judged each.
    """
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    ratios = {
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "stop_word_ratio": per_word("n_stop_words"),
    }
    good = F.lit(True)
    for rule in rules:
        good &= ratios[rule.measure].between(rule.least, rule.most)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = measured(docs.select("doc_id", "text"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)

"""Group the spellings of a word: words that one inserted, deleted or replaced letter tells apart.

A rare word next to a much more frequent one is taken for a variant of it.

One edit leaves three of a word's four quarters as they are, so near words agree
in the letters before one quarter and in those after it.  Words meet under these
letters.  A task lays the words that meet out as padded matrices of code points
and compares them in blocks: two words are one edit apart if their common
beginning and end together reach the longer length less one.  Words under very
common letters are dealt into tiles of two blocks each, for as many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.session import ScratchSpace

LETTERS = "A-Za-zÀ-ÿ"
QUARTERS = 4
BLOCK = 2_000  # words of one block
CELLS = 4_000_000  # code points compared at once
PLACE = ["shorter", "quarter", "key", "tile_a", "tile_b"]  # where words meet
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_case_runs(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, word``: every run of at least ``least`` letters in the texts, A-Z lower-cased."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least},}})"), 1))
    return docs.select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def with_dropped_letters(runs: DataFrame, every: int) -> DataFrame:
    """Leave out one letter of about one in ``every`` words, chosen by a hash of document and word.

    Such slips show how well variants are found.  A null ``doc_id`` counts as empty text.
    """
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    hashed = runs.withColumn("h", h).withColumn("at", (F.col("h") % F.length("word")).cast("int"))
    short = F.expr("concat(substring(word, 1, at), substring(word, at + 2))")
    return hashed.select("doc_id", F.when(F.col("h") % every == 0, short).otherwise(F.col("word")).alias("word"))


def word_counts(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _meetings(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """``shorter, quarter, key, tile_a, tile_b, block, word, n``: a row for each place where a word meets others.

    ``shorter`` is the length of the shorter word of a pair, so a word also
    looks for words that are one letter shorter.  A place with more than
    ``BLOCK`` words is dealt into blocks, and each two of them make a tile.
    """
    shorter = F.explode(F.array_compact(F.array(F.length("word"), F.when(F.length("word") > 1, F.length("word") - 1))))
    at = words.select("word", "n", shorter.alias("shorter")).select("*", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 1))).alias("quarter"))
    key = F.expr(
        f"concat(substring(word, 1, quarter * shorter div {QUARTERS}), ' ', "
        f"right(word, cast(shorter - (quarter + 1) * shorter div {QUARTERS} as int)))"
    )
    keyed = scratch.write(at.withColumn("key", key), "places")
    place = ["shorter", "quarter", "key"]
    sizes = keyed.groupBy(*place).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = keyed.join(sizes, place).withColumn("blocks", F.expr(f"cast(ceil(size / {BLOCK}) as int)"))
    dealt = crowded.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return dealt.select(*place, F.least("block", "other").alias("tile_a"), F.greatest("block", "other").alias("tile_b"), "block", "word", "n")


def _code_points(words: list[str], width: int) -> np.ndarray:
    """One word a row, as code points with zeros behind it."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points each row of ``a`` shares with the same row of ``b``."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _pairs_of(starts: np.ndarray, ends: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows of each run of rows, about ``budget`` pairs at a time."""
    later = np.repeat(ends, ends - starts) - np.arange(ends[-1]) - 1
    upto, row = np.cumsum(later), 0
    while row < len(later):
        stop = max(row + 1, int(np.searchsorted(upto, (upto[row - 1] if row else 0) + budget, "right")))
        n = later[row:stop]
        left = np.repeat(np.arange(row, stop), n)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        row = stop


def _near_in(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """``word, other, other_n`` of the near words among rows sorted by where they meet."""
    same = np.ones(max(0, len(rows) - 1), bool)
    for c in PLACE:
        column = rows.column(c).combine_chunks()
        same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.flatnonzero(~same) + 1])
    ends = np.append(starts[1:], len(rows))
    words, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
    shorter, quarter, block, tile_a, tile_b = (rows.column(c).to_numpy() for c in ["shorter", "quarter", "block", "tile_a", "tile_b"])
    length = pc.utf8_length(words).to_numpy()
    width = int(length.max())
    fore = _code_points(words.to_pylist(), width)
    back = _code_points(pc.utf8_reverse(words).to_pylist(), width)
    for a, b in _pairs_of(starts, ends, max(1, CELLS // width)):
        ok = (np.minimum(length[a], length[b]) == shorter[a]) & ((tile_a[a] == tile_b[a]) | (block[a] != block[b]))
        a, b = a[ok], b[ok]
        head, m, q = _common(fore[a], fore[b]), shorter[a], quarter[a]
        # Several quarters may bring two words together; the one with the edit counts.
        here = (q * m // QUARTERS <= head) & ((head < (q + 1) * m // QUARTERS) | (q == QUARTERS - 1))
        a, b, head = a[here], b[here], head[here]
        near = head + _common(back[a], back[b]) >= np.maximum(length[a], length[b]) - 1
        a, b = pa.array(np.concatenate([a[near], b[near]])), pa.array(np.concatenate([b[near], a[near]]))
        yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), n.take(b)], ["word", "other", "other_n"])


def near_words(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """``word, other, other_n`` for every two of the distinct words ``word, n`` that are one edit apart, both ways."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = None, 0
        for batch in filter(len, batches):
            held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            cells += len(batch) * (batch.column("shorter")[-1].as_py() + 1)
            if cells > CELLS:  # the rows of the last place may go on in the next batch
                goes_on = [pc.equal(held.column(c), batch.column(c)[-1]) for c in PLACE]
                closed = len(held) - pc.sum(reduce(pc.and_, goes_on)).as_py()
                if closed:
                    yield from _near_in(held.slice(0, closed))
                    held, cells = held.slice(closed), 0
        if held is not None:
            yield from _near_in(held)

    met = _meetings(words, scratch).repartition(*PLACE).sortWithinPartitions(*PLACE)
    return met.mapInArrow(compare, "word string, other string, other_n long")


def spelling_variants(words: DataFrame, ratio: int = 10, scratch: ScratchSpace | None = None) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the distinct words ``word, n``.

    ``form`` is the near word of largest n (of equal ones the first by code
    point), if that is at least ``ratio`` times the word's own n, otherwise null.
    ``root`` follows the forms to the last one and is the word itself if it has
    none.  Null words are left out.
    """
    scratch = scratch or ScratchSpace(words.sparkSession, "spelling-variants")
    words = scratch.write(words.where("word is not null").select("word", "n"), "words")
    best = near_words(words, scratch).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    )
    found = words.join(best, "word", "left").withColumn("best", F.when(-F.col("best.minus") >= ratio * F.col("n"), F.col("best")))
    found = scratch.write(
        found.select("word", F.col("best.other").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.minus")).alias("form_n")),
        "forms",
    )
    # Each round doubles the steps that a root is away, and counts grow at every step, so this ends.
    roots, rounds = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.write(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{rounds}")
        roots, rounds = moved.select("word", "root"), rounds + 1
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

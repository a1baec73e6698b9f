"""Remove passages that an earlier document has already.

A window of ``WIDTH`` words is repeated if a document with a smaller doc_id has
it too.  Words covered by repeated windows go.

1. Every window contributes the smallest hash among its runs of ``SEED`` words
   (winnowing; Schleimer, Wilkerson and Aiken, 2003).  Equal windows choose equal
   seeds, so text without a seed that several documents have is left out from here.
2. Of each repeated window, the text around it in its first document becomes
   reference text.  However often a passage occurs, it is there once.
3. The reference text is dealt into shards of bounded size.  A suffix automaton of
   a shard goes to the tasks that stream the documents sharing a seed with it.
   Their matching statistics, the longest match that ends at each word, give the
   maximal repeated spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.llm.words import text_slices
from grapheval.session import ScratchSpace

WIDTH = 50
SEED = 25
SHARD_WORDS = 60_000  # reference words of one automaton
PIECE_WINDOWS = 5_000  # windows of one piece of reference text
CHUNK_WORDS = 3_000_000  # words streamed past one copy of an automaton
find_words = re.compile("[^ \t-\r]+").findall


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and where each text ends among them."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    solid = pc.not_equal(flat, "")
    n = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.concatenate([[0], np.cumsum(solid.to_numpy(zero_copy_only=False), dtype=np.int64)])[n]
    coded = flat.filter(solid).dictionary_encode()
    known = pd.util.hash_array(np.array([*coded.dictionary.to_pylist(), ""], object), categorize=False)
    return known[coded.indices.to_numpy(zero_copy_only=False)], ends


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on."""
    count = max(0, len(words) - width + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : count + k]
    runs = (runs ^ (runs >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(31))


def _windows(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a whole window starts within one text, and the number of that text."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    starts = np.arange(max(0, len(words) - WIDTH + 1))
    starts = starts[starts + WIDTH <= ends[text[: len(starts)]]]
    return starts, text[starts]


def _seeds(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the seeds of all windows, their hashes, and the numbers of their texts."""
    starts, text = _windows(words, ends)
    if not len(starts):
        return starts, np.zeros(0, np.int64), text
    runs = _runs(words, SEED)
    lowest = np.lib.stride_tricks.sliding_window_view(runs, WIDTH - SEED + 1)
    places, first = np.unique(lowest.argmin(axis=1)[starts] + starts, return_index=True)
    return places, runs[places].view(np.int64), text[first]


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _find_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        words, ends = _split(texts)
        places, seeds, text = _seeds(words, ends)
        rows = pa.array(text)
        at = places - np.concatenate([[0], ends])[text]
        yield _batch(doc_id=batch.column("doc_id").take(rows), copy=batch.column("copy").take(rows), at=pa.array(at, pa.int64()), seed=seeds)


def _cut_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text that windows around shared seeds can cover, as stretches that do not overlap."""
    for batch in batches:
        rows = []
        for doc_id, copy, text, shared in zip(*(batch.column(c).to_pylist() for c in ["doc_id", "copy", "text", "shared"])):
            words, end = find_words(text), -WIDTH
            for at, seed in sorted((s["at"], s["seed"]) for s in shared):
                if at - (WIDTH - SEED) > end:
                    rows.append([doc_id, copy, max(0, at - (WIDTH - SEED)), None, set(), words])
                end = at + WIDTH
                rows[-1][3] = end
                rows[-1][4].add(seed)
        yield _batch(
            doc_id=pa.array([r[0] for r in rows], pa.int64()), copy=pa.array([r[1] for r in rows], pa.int64()),
            begin=pa.array([r[2] for r in rows], pa.int64()), text=pa.array([" ".join(r[5][r[2] : r[3]]) for r in rows], pa.string()),
            seeds=pa.array([list(r[4]) for r in rows], pa.list_(pa.int64())),
        )


def _hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        words, ends = _split(texts)
        starts, text = _windows(words, ends)
        yield _batch(doc_id=batch.column("doc_id").take(pa.array(text)), window=_runs(words, WIDTH)[starts].view(np.int64))


def _cut_reference(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that a document is the first to have, in pieces with their seeds."""
    for batch in batches:
        owners, parts, pieces, seeds = [], [], [], []
        for doc_id, begin, text, owned in zip(*(batch.column(c).to_pylist() for c in ["doc_id", "begin", "text", "owned"])):
            hashes, _ = _split(pa.array([text]))
            starts = np.flatnonzero(np.isin(_runs(hashes, WIDTH).view(np.int64), owned))
            words = text.split(" ")
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                for k in range(0, len(run), PIECE_WINDOWS):
                    first, last = run[k], run[min(k + PIECE_WINDOWS, len(run)) - 1] + WIDTH
                    owners.append(doc_id)
                    parts.append((begin + int(first)) // PIECE_WINDOWS)
                    pieces.append(" ".join(words[first:last]))
                    seeds.append(_seeds(hashes[first:last], np.array([last - first]))[1])
        yield _batch(
            doc_id=pa.array(owners, pa.int64()), part=pa.array(parts, pa.int64()), text=pa.array(pieces, pa.string()),
            seeds=pa.array(seeds, pa.list_(pa.int64())),
        )


class SuffixAutomaton:
    """All runs of words in the texts added, each with the owner of a text that it occurs in."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]
        self.last = 0

    def add(self, words: list[str], owner: int) -> None:
        for word in words:
            self._extend(word, owner)
        self._extend(object(), owner)  # equal to no word, so that no match runs from one text into the next

    def _state(self, following: dict, link: int, length: int, owner: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _extend(self, word: object, owner: int) -> None:
        new = self._state({}, 0, self.length[self.last] + 1, owner)
        at, self.last = self.last, new
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return
        old = self.next[at][word]
        if self.length[old] > self.length[at] + 1:
            split = self._state(dict(self.next[old]), self.link[old], self.length[at] + 1, self.owner[old])
            self.link[old] = split
            while at >= 0 and self.next[at].get(word) == old:
                self.next[at][word] = split
                at = self.link[at]
            old = split
        self.link[new] = old

    def spans(self, words: list[str], least: int, reader: int) -> Iterator[tuple[int, int]]:
        """Maximal spans covered by matches of ``least`` words or more in texts of other owners."""
        state = matched = 0
        begin = end = -1
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= least and self.owner[state] != reader:
                if i + 1 - least > end:
                    if end >= 0:
                        yield begin, end
                    begin = i + 1 - least
                end = i + 1
        if end >= 0:
            yield begin, end


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the automaton of each shard from its reference rows, which come first, and stream the others past it."""
    current, automaton = None, None
    for batch in batches:
        found = []
        for shard, chunk, reading, doc_id, copy, begin, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (shard, chunk) != current:
                current, automaton = (shard, chunk), SuffixAutomaton()
            words = text.split(" ")
            if reading:
                found += [(doc_id, copy, begin + a, begin + b) for a, b in automaton.spans(words, WIDTH, doc_id)]
            else:
                automaton.add(words, doc_id)
        yield _batch(**{name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(["doc_id", "copy", "begin", "end"])})


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows that share a doc_id but not their text are told apart by ``copy``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")


def repeated_spans(docs: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """``doc_id, copy, begin, end``: word positions of spans that a document with a smaller doc_id has too.

    ``copy`` is a hash of the text.  Words stand between ASCII white space.
    Rows without a text or a doc_id have no spans and are compared with nothing.
    """
    scratch = scratch or ScratchSpace(docs.sparkSession, "repeated-passages")
    keyed, key = _keyed(docs.where("doc_id is not null and text is not null")), "doc_id long, copy long"
    seeds = scratch.write(keyed.mapInArrow(_find_seeds, f"{key}, at long, seed long"), "seeds")
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Stored before it meets the seeds, so that the join can broadcast it or split a frequent seed.
    shared = scratch.write(shared.select("seed"), "shared")
    places = seeds.join(shared, "seed").groupBy("doc_id", "copy").agg(F.collect_set(F.struct("at", "seed")).alias("shared"))
    # Stored before they meet the texts, so that the seeds and their shuffles are gone from disk by then.
    places = scratch.write(places, "places")
    scratch.drop("seeds")
    scratch.drop("shared")
    stretches = scratch.write(
        keyed.join(places, ["doc_id", "copy"]).mapInArrow(_cut_stretches, f"{key}, begin long, text string, seeds array<long>"), "stretches"
    )
    scratch.drop("places")

    windows = stretches.select("doc_id", "text").mapInArrow(_hash_windows, "doc_id long, window long")
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("high")).where("doc_id < high")
    owned = scratch.write(firsts.groupBy("doc_id").agg(F.collect_list("window").alias("owned")), "owned")
    reference = stretches.select("doc_id", "begin", "text").join(owned, "doc_id")
    pieces = scratch.write(reference.mapInArrow(_cut_reference, "doc_id long, part long, text string, seeds array<long>"), "pieces")
    scratch.drop("owned")

    n_words = F.size(F.split("text", " "))
    total = pieces.agg(F.sum(n_words)).first()[0] or 0
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "part"), F.lit(total // SHARD_WORDS + 1)))
    stretch = ["doc_id", "copy", "begin"]
    shards = scratch.write(pieces.select(F.explode("seeds").alias("seed"), "shard").distinct(), "shards")
    routes = stretches.select(*stretch, F.explode("seeds").alias("seed")).join(shards, "seed").select(*stretch, "shard").distinct()
    readers = scratch.write(stretches.drop("seeds").join(routes, stretch), "readers")
    scratch.drop("stretches")
    scratch.drop("shards")
    chunks = readers.groupBy("shard").agg(F.ceil(F.sum(n_words) / CHUNK_WORDS).alias("chunks"))
    reading = readers.join(chunks, "shard").select(
        "shard", F.pmod(F.xxhash64(*stretch), "chunks").alias("chunk"), F.lit(True).alias("reading"), *stretch, "text"
    )
    dealt = pieces.join(chunks, "shard").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "shard", "chunk", F.lit(False).alias("reading"), "doc_id", F.lit(0).alias("copy"), F.lit(0).alias("begin"), "text"
    )
    order = ["shard", "chunk", "reading"]
    met = dealt.union(reading).repartition("shard", "chunk").sortWithinPartitions(*order)
    spans = scratch.write(met.mapInArrow(_match, f"{key}, begin long, end long"), "spans")
    scratch.drop("readers")
    scratch.drop("pieces")
    return spans


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every row, ``text`` being the words outside the spans, joined by one space."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
                words = find_words(text or "")
                stays, at = [], 0
                for begin, end in sorted((g["begin"], g["end"]) for g in gone or []):
                    stays += words[at:begin]
                    at = max(at, end)
                stays += words[at:]
                n.append(len(words))
                removed.append(len(words) - len(stays))
                kept.append(" ".join(stays))
            yield _batch(doc_id=batch.column("doc_id"), n_words=pa.array(n, pa.int64()), n_removed=pa.array(removed, pa.int64()), text=pa.array(kept, pa.string()))

    gone = spans.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("begin", "end")).alias("gone"))
    marked = _keyed(docs).join(gone, ["doc_id", "copy"], "left").select("doc_id", "text", "gone")
    return marked.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")

"""Encode texts word by word, each distinct word once per worker.

Words repeat so often that a tokenizer spends most of its time on strings it
has already seen.  The helpers here cut an Arrow column of texts at places
where the tokenizer cuts as well, look the distinct pieces up in a bounded
table, encode only the new ones, and gather the ids of all texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
WHITE = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into slices of about ``size`` bytes of text, nulls read as empty.

    One text is never cut, so memory follows the longest text.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


class WordTable:
    """The token ids of words seen so far, in one flat array.

    ``encode`` maps a list of strings to their id lists.  The table is emptied
    when its words hold more than ``max_chars`` characters, so its size does
    not grow with the corpus.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_chars: int = 20_000_000):
        self.encode, self.max_chars = encode, max_chars
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.chars = 0
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.start, self.length = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _room(self, name: str, size: int) -> None:
        old = getattr(self, name)
        if size > len(old):
            new = np.zeros(max(size, 2 * len(old)), old.dtype)
            new[: len(old)] = old
            setattr(self, name, new)

    def rows(self, words: list[str]) -> np.ndarray:
        """The table row of each word; words not met before are encoded first."""
        if self.chars > self.max_chars:
            self._clear()
        new = [w for w in dict.fromkeys(words) if w not in self.index]
        if new:
            found = self.encode(new)
            first, n = len(self.index), np.fromiter(map(len, found), np.int64, len(found))
            total = int(n.sum())
            self._room("ids", self.used + total)
            self._room("start", first + len(new))
            self._room("length", first + len(new))
            self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.int32, total)
            self.length[first : first + len(new)] = n
            self.start[first : first + len(new)] = self.used + np.cumsum(n) - n
            self.used += total
            self.index.update(zip(new, range(first, first + len(new))))
            self.chars += sum(map(len, new)) + 16 * len(new)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``rows`` one after another, and how many each has."""
        n = self.length[rows]
        ends = np.cumsum(n)
        where = np.repeat(self.start[rows] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[where], n


def distinct_words(lists: pa.ListArray) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Of lists of words: each word's number, the distinct words, and the list ends."""
    coded = lists.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist(), ends


def sums_by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``values`` of words over the texts that end at ``ends``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.concatenate([[0], ends]).astype(np.int64)])


_BYTES_AS_THEMSELVES = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _BYTES_AS_THEMSELVES]
# Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on.
BYTE_CHARS = {b: b if b in _BYTES_AS_THEMSELVES else 256 + _OTHERS.index(b) for b in range(256)}


class WordEncoder:
    """Encode words with a byte-level BPE tokenizer, plain ones by its model alone.

    A plain word is made of Latin-1 letters and may end in punctuation.  The
    tokenizer always cuts between the two and changes at most their case, so
    its model gives the ids of both parts, and parts repeat more than words.
    """

    def __init__(self, tokenizer, lower: bool, max_parts: int = 400_000):
        self.tokenizer, self.model, self.lower, self.max_parts = tokenizer, tokenizer.model, lower, max_parts
        self.plain = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?|]*)").fullmatch
        self.parts: dict[str, list[int]] = {"": []}

    def _part(self, part: str) -> list[int]:
        known = self.parts.get(part)
        if known is None:
            raw = (part.lower() if self.lower else part).encode().decode("latin-1").translate(BYTE_CHARS)
            known = self.parts[part] = [t.id for t in self.model.tokenize(raw)]
        return known

    def __call__(self, words: list[str]) -> list[list[int]]:
        if len(self.parts) > self.max_parts:
            self.parts = {"": []}
        found = [self._part(m[1]) + self._part(m[2]) if (m := self.plain(w)) else None for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, ids in zip(words, found) if ids is None], add_special_tokens=False))
        return [next(rest).ids if ids is None else ids for ids in found]


class TextEncoder:
    """Token ids of whole texts for a tokenizer that always cuts before white space.

    Such a tokenizer never joins a non-space character with a space after it,
    so a text falls into pieces of leading white space and a word.  Texts with
    single spaces only are split by Arrow; others take the ``pieces`` pattern.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], white: str = WHITE, max_chars: int = 20_000_000):
        self.table = WordTable(encode, max_chars)
        self.uneven = f"[{white}][{white}]"
        self.pieces = re.compile(f"[{white}]*[^{white}]+|[{white}]+")

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        codes, words, ends = distinct_words(lists)
        first = np.concatenate([[0], ends[:-1]]).astype(np.int64)  # no space stands before these
        known = self.table.rows([" " + w for w in words] + [words[c] for c in codes[first]])
        rows = known[codes]
        rows[first] = known[len(words) :]
        return self._by_text(rows, ends)

    def _by_text(self, rows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, n = self.table.gather(rows)
        return ids, sums_by_text(n, ends)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in the order of the texts, and the number of ids of each text."""
        uneven = pc.match_substring_regex(texts, self.uneven).to_numpy(zero_copy_only=False)
        if not uneven.any():
            return self._plain(texts)
        found = [self.pieces.findall(t) for t in texts.filter(pa.array(uneven)).to_pylist()]
        ends = np.cumsum([len(x) for x in found])
        odd_ids, odd_n = self._by_text(self.table.rows(list(chain.from_iterable(found))), ends)
        counts = np.zeros(len(texts), np.int64)
        counts[uneven] = odd_n
        if uneven.all():
            return odd_ids, counts
        even_ids, even_n = self._plain(texts.filter(pa.array(~uneven)))
        counts[~uneven] = even_n
        ids, of_uneven = np.empty(counts.sum(), np.int32), np.repeat(uneven, counts)
        ids[of_uneven], ids[~of_uneven] = odd_ids, even_ids
        return ids, counts


def sample_by_class(keys: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, those with the smallest hashed ``doc_id``.

    Only class sizes are gathered; a row is taken by its own hash, so no class
    has to be sorted or brought together.  Null labels are left out.
    """
    known = keys.where(F.col(label).isNotNull())
    sizes = [(r[label], r["count"]) for r in known.groupBy(label).count().collect()]
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    chosen = F.lit(False)
    for value, size in sizes:
        chosen |= (F.col(label) == F.lit(value)) & (draw <= per_class / size)
    return known.where(chosen)

"""Encode texts with a BPE tokenizer, and decode ids, exactly as its library does.

A text is encoded word by word.  A word too long for that (a text without any
white space) is cut into pieces that are encoded side by side and then joined
like a tree: around each join a growing window of both sides is encoded again
until it agrees with the left and with the right side, and replaces what lies
between.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.llm.words import WordEncoder, WordTable, distinct_words, sums_by_text, text_slices

LONG_WORD = 4_096
# A worker's tables of known words and word parts are emptied at these sizes; they then hold some tens of megabytes.
TABLE_CHARS = 5_000_000
TABLE_PARTS = 100_000
_codecs: dict[int, "BpeCodec"] = {}

Token = tuple[int, int, int]  # id, first character, end


class TreeEncoder:
    """Exact ids of a long text without white space, from pieces of ``piece`` characters.

    Two sides of a join agree with a window when ``agree`` tokens in a row are
    the same in place and id.  The window starts with ``overlap`` tokens of each
    side and doubles until both agree or it covers both sides whole.
    """

    def __init__(self, tokenizer, piece: int = 2_048, overlap: int = 16, agree: int = 4):
        self.tokenizer, self.piece, self.overlap, self.agree = tokenizer, piece, overlap, agree
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})") if special else None

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.special.split(text) if self.special else [text]:
            ids += [t[0] for t in self._tree(part)] if part else []
        return ids

    def _tokens(self, text: str, spans: list[tuple[int, int]]) -> list[list[Token]]:
        found = self.tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
        return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets)] for (a, _), x in zip(spans, found)]

    def _tree(self, text: str) -> list[Token]:
        spans = [(a, min(a + self.piece, len(text))) for a in range(0, len(text), self.piece)]
        parts = self._tokens(text, spans)
        while len(parts) > 1:
            joined, merged = [], []
            for k in range(0, len(parts) - 1, 2):
                joined.append(self._join(text, parts[k], parts[k + 1], spans[k][0], spans[k + 1][1]))
                merged.append((spans[k][0], spans[k + 1][1]))
            if len(parts) % 2:
                joined.append(parts[-1])
                merged.append(spans[-1])
            parts, spans = joined, merged
        return parts[0]

    def _join(self, text: str, left: list[Token], right: list[Token], first: int, last: int) -> list[Token]:
        size = self.overlap
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            while i and left[i][1] < left[i - 1][2]:  # a character spread over several tokens
                i -= 1
            a, b = left[i][1] if i else first, right[j][1] if j < len(right) else last
            window = self._tokens(text, [(a, b)])[0]
            from_left = (0, 0) if not i else self._run(left, i, window, False)
            to_right = (len(right), len(window)) if j == len(right) else self._run(right, 0, window, True)
            if from_left and to_right and from_left[1] <= to_right[1]:
                return left[: from_left[0]] + window[from_left[1] : to_right[1]] + right[to_right[0] :]
            size *= 2

    def _run(self, side: list[Token], first: int, window: list[Token], latest: bool) -> tuple[int, int] | None:
        """Where a side and the window share ``agree`` tokens in a row, as places in both."""
        place = {t: k for k, t in enumerate(window)}
        run, found = 0, None
        for k in range(first, min(len(side), first + 2 * len(window))):
            at = place.get(side[k])
            run = run + 1 if at is not None and run and window[at - 1] == side[k - 1] else int(at is not None)
            if run >= self.agree:
                found = (k, at)
                if not latest:
                    break
        return found


class BpeCodec:
    """Encoder and decoder of one tokenizer file that lower-cases texts and drops white space."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tree = TreeEncoder(self.tokenizer)
        self.words = WordEncoder(self.tokenizer, lower=True, max_parts=TABLE_PARTS)
        self.table = WordTable(self._encode, max_chars=TABLE_CHARS)
        # Without a decoder of its own, the library puts spaces between the token strings.
        names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.names = None if self.tokenizer.decoder else pa.array(names, pa.string())

    def _encode(self, words: list[str]) -> list[list[int]]:
        short = iter(self.words([w for w in words if len(w) <= LONG_WORD]))
        return [next(short) if len(w) <= LONG_WORD else self.tree.encode(w) for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's number of ids."""
        codes, words, ends = distinct_words(pc.split_pattern(texts, " "))
        ids, n = self.table.gather(self.table.rows(words)[codes])
        return ids, sums_by_text(n, ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that the library's decoder gives, special tokens kept."""
        ends = np.concatenate([[0], np.cumsum(counts)])
        if self.names is None:
            return pa.array([self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(ends[:-1], ends[1:])], pa.string())
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), self.names.take(pa.array(ids)))
        return pc.binary_join(lists, " ")


def _codec(model: bytes) -> BpeCodec:
    key = zlib.crc32(model)
    return _codecs.get(key) or _codecs.setdefault(key, BpeCodec(model))


def _broadcast_file(docs: DataFrame, path: str):
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` for every text; a null or empty text has no ids, repeated rows stay."""
    model = _broadcast_file(docs, tokenizer_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, size=1 << 20):
            ids, n = _codec(model.value).encode(texts)
            ends = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    model = _broadcast_file(encoded, tokenizer_file)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            text = _codec(model.value).decode(lists.flatten().to_numpy(zero_copy_only=False), n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encode and decode every text, keep the digests.

    The ids are hashed as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8.  Null texts count as empty; repeated rows stay.
    """
    model = _broadcast_file(docs, tokenizer_file)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch, texts in text_slices(batches):
            ids, n = codec.encode(texts)
            ends, raw = np.concatenate([[0], np.cumsum(n)]), ids.astype("<u4")
            decoded = codec.decode(ids, n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n),
                    pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                    pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

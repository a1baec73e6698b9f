"""Count tokens without merging words that are tokens themselves.

Most words of a text stand in the vocabulary as a whole.  Which of these a
SentencePiece BPE model really leaves whole is found once, by encoding every
vocabulary string alone; such words then count as one token each, and only the
rest is merged, once per distinct word and worker.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.llm.words import distinct_words, sums_by_text, text_slices

MARK = "▁"  # what SentencePiece writes for a space
_RUNS = re.compile(" +[^ ]*")
_counters: dict[int, "WordCounter"] = {}


def whole_token_words(processor) -> frozenset[str]:
    """The words, without their leading space, that the model encodes as exactly one token."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    words = [p[1:] for p in pieces if p.startswith(MARK) and MARK not in p[1:] and len(p) > 1]
    return frozenset(w for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1)


class WordCounter:
    """Token counts of words under one model, remembered for ``max_words`` words at a time."""

    def __init__(self, model: bytes, whole: frozenset[str], max_words: int = 400_000):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = _normalizer(model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if not spec or any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("the model must leave texts as they are and never join a word with a space after it")
        self.whole, self.max_words, self.merged = whole, max_words, {"": 1}

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word when a space stands before it."""
        if len(self.merged) > self.max_words:
            self.merged = {"": 1}
        new = [w for w in dict.fromkeys(words) if w not in self.whole and w not in self.merged]
        self.merged.update(zip(new, map(len, self.processor.encode(new, num_threads=1)) if new else ()))
        whole, merged = self.whole, self.merged
        return np.fromiter((1 if w in whole else merged[w] for w in words), np.int64, len(words))

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        uneven = pc.match_substring_regex(texts, f"^ |  |{MARK}").to_numpy(zero_copy_only=False)
        out = np.zeros(len(texts), np.int64)
        if not uneven.all():
            codes, words, ends = distinct_words(pc.split_pattern(texts.filter(pa.array(~uneven)), " "))
            out[~uneven] = sums_by_text(self.counts(words)[codes], ends)
        if uneven.any():
            runs = [[r[1:] for r in _RUNS.findall(" " + t.replace(MARK, " "))] for t in texts.filter(pa.array(uneven)).to_pylist()]
            out[uneven] = sums_by_text(self.counts(list(chain.from_iterable(runs))), np.cumsum([len(r) for r in runs]))
        out[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        return out


def _normalizer(model: bytes) -> bool:
    """Whether the model keeps a text's characters and spaces, adding one space in front."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    return (
        not spec.precompiled_charsmap
        and spec.add_dummy_prefix
        and not spec.remove_extra_whitespaces
        and spec.escape_whitespaces
        and not any(p.type == p.USER_DEFINED for p in proto.pieces)
    )


def count_tokens(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every text.

    ``model_file`` is a SentencePiece BPE model.  A null text counts as empty:
    no bytes, no tokens.  Repeated rows are counted each.  ``over_limit`` tells
    texts of more than ``limit`` tokens.
    """
    import sentencepiece

    with open(model_file, "rb") as f:
        model = f.read()
    whole = whole_token_words(sentencepiece.SentencePieceProcessor(model_proto=model))
    shared = docs.sparkSession.sparkContext.broadcast((model, whole))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, whole = shared.value
        key = zlib.crc32(model)
        counter = _counters.get(key) or _counters.setdefault(key, WordCounter(model, whole))
        for batch, texts in text_slices(batches):
            n = counter.texts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(n), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

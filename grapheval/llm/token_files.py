"""Write a corpus as token ids in Parquet, laid out for selective reads.

Each row holds one document's ids as a list column.  The ids are dictionary
encoded, falling back to delta encoding; document ids and counts are delta
encoded.  Row groups and pages are small enough that the page index leads a
reader to single documents, and counts can be read without the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grapheval.llm.words import BYTE_CHARS, TextEncoder, text_slices
from grapheval.session import ScratchSpace

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2_000
TABLE_CHARS = 8_000_000  # characters of the words whose ids a worker remembers
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level BPE cuts text
_encoders: dict[int, TextEncoder] = {}


class RankEncoder:
    """Encode words by the ranks of a tokenizer's vocabulary, in which merges come in the order of their ids.

    Words that may hold a special token go to the tokenizer itself.
    """

    def __init__(self, tokenizer):
        import tiktoken

        byte_of = {chr(c): b for b, c in BYTE_CHARS.items()}
        special = [str(t) for t in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.tokenizer, self.starts = tokenizer, {t[:2] for t in special}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, words: list[str]) -> list[list[int]]:
        found = [*map(self.plain, words)]
        for start in self.starts:
            for k in [k for k, w in enumerate(words) if start in w]:
                found[k] = self.tokenizer.encode(words[k], add_special_tokens=False).ids
        return found


def _encoder(model: bytes) -> TextEncoder:
    """One encoder per worker process, kept from task to task."""
    key = zlib.crc32(model)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        _encoders[key] = TextEncoder(RankEncoder(tokenizer), max_chars=TABLE_CHARS)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write ``doc_id, n_tokens, part_start, tokens`` in order of doc_id.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library whose
    pre-tokenizer cuts before white space.  ``end_id`` closes each document.  A
    null text is empty and leaves only the end id; repeated doc_ids stay, next
    to each other.  ``part_start`` counts the ids before a document in its part
    of the output.  Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(model.value), 0
        for batch, texts in text_slices(batches):
            ids, n = encoder(texts)
            ends = np.cumsum(n + 1)
            closed = np.full(ends[-1], end_id, np.int32)
            inside = np.ones(len(closed), bool)
            inside[ends - 1] = False
            closed[inside] = ids
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(closed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n + 1), pa.array(before + ends - n - 1), lists],
                ["doc_id", "n_tokens", "part_start", "tokens"],
            )
            before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = rows.mapInArrow(encode, "doc_id long, n_tokens long, part_start long, tokens array<int>").write
    for key, value in {
        "parquet.writer.version": "v2",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true",
        "compression": "zstd",
    }.items():
        writer = writer.option(key, str(value))
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, tokens``; ``start`` counts the ids of all documents before.

    The files' totals, one row per file, come from the count columns alone.  They
    are stored first, so that their size is known when they meet the ids.
    """
    rows = spark.read.schema("doc_id long, n_tokens long, part_start long, tokens array<int>").parquet(path)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"))
    files = rows.groupBy("_file").agg(
        F.min("doc_id").alias("_first"),
        F.min("part_start").alias("_from"),
        F.max(F.col("part_start") + F.col("n_tokens")).alias("_to"),
    )
    earlier = Window.orderBy("_first", "_from").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        "_file", (F.coalesce(F.sum(F.col("_to") - F.col("_from")).over(earlier), F.lit(0)) - F.col("_from")).alias("_offset")
    )
    return rows.join(ScratchSpace(spark, "token-offsets").write(offsets, "files"), "_file").select(
        "doc_id", (F.col("_offset") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: a checksum over each document's little-endian ids."""

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")

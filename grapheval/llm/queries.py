"""The corpus jobs over a folder of tables, each with the settings it is used with."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grapheval.llm import (
    bpe_codec, conversation_trie, language_crf, licences, mixing, near_duplicates, neighbours, quality_rules,
    repeated_passages, spelling_variants, token_counts, token_files, toxicity,
)
from grapheval.session import ScratchSpace

END_ID = 2
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, and read ids, places and checksums back from them."""
    path = f"{ScratchSpace(spark, 'token-files').base}/ids"
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that the sources meet weights 1, 2, 3 in turn."""
    return mixing.plan_mix(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    out = quality_rules.apply_rules(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three parts of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(fold(3) != 1))
    return toxicity.score(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four parts of those with a known one."""
    docs = _table(spark, folder, "documents")
    found = language_crf.predict(docs, language_crf.fit(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "shares")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which do not fit a context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return bpe_codec.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def licence_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, folder, "documents")
    return licences.find_notices(docs, licences.fit(docs))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The beginnings that conversations share, each hundred of them opening like its first one."""
    lists = conversation_trie.turn_lists(_table(spark, folder, "conversations"))
    return conversation_trie.prefix_trie(conversation_trie.with_shared_openings(lists, group=100, most=6))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of the words of all documents, slips in one of 31 words included."""
    runs = spelling_variants.lower_case_runs(_table(spark, folder, "documents"), least=7)
    words = spelling_variants.word_counts(spelling_variants.with_dropped_letters(runs, every=31), least_length=7, least_count=2)
    return spelling_variants.spelling_variants(words, ratio=10)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    docs = _table(spark, folder, "documents")
    kept = repeated_passages.without_spans(docs, repeated_passages.repeated_spans(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

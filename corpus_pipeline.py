"""Prepare a document table for training, stage by stage.

Texts in no known language and toxic texts go, one of each group of near
duplicates stays, the sources are mixed to their weights, and what is left
becomes token ids.  Every stage is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grapheval.llm import bpe_codec, language_crf, mixing, near_duplicates, toxicity
from grapheval.llm.queries import fold
from grapheval.session import ScratchSpace, small_arrow_batches


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that are mostly in one of the languages that the table names."""
    return language_crf.keep_known_languages(docs, language_crf.fit(docs.where(fold(4) != 2)))


def civil_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.keep_civil(docs, toxicity.fit(docs, labels.where(fold(3) != 1)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources meet their weights."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids`` of every document taken."""
    return bpe_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("toxicity", civil_texts),
    ("near duplicates", one_of_each),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    scratch = ScratchSpace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_arrow_batches(spark):
        for name, stage in STAGES:
            docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

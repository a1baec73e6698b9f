"""The corpus pipeline, stage by stage, over the given documents and some made up for the test."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from grapheval.session import ARROW_BATCH_BYTES, ScratchSpace


def test_stages_drop_what_they_should_and_keep_the_rest(spark, data_dir, tokenizer_dir):
    folder = f"{data_dir}/sf0.001"
    given = spark.read.parquet(f"{folder}/documents.parquet").withColumn("target", F.lit("x"))  # a name that stages use themselves
    long = given.where("text is not null and length(text) > 400").orderBy(F.length("text").desc(), "doc_id").first()
    copies = [(5000 + n, f"{long.text} end{n}", long.lang, long.source, 1, "x") for n in range(8)]
    odd = [(6000, None, None, None, None, None), (6001, "", "en", "s", 0, None), (6002, "123 ... 456", None, None, 9, None), (None, long.text[:300], None, None, 300, None)]
    made = spark.createDataFrame([*copies, *odd, copies[0]], "doc_id long, text string, lang string, source string, n_chars long, target string")
    docs = given.unionByName(made).repartition(4)
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    group = {long.doc_id, *range(5000, 5008)}
    scratch, after = ScratchSpace(spark, "stages"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, scratch.write(stage(spark, docs, folder), name.replace(" ", "-"))
        after[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        if name != "tokens":
            assert docs.columns == given.columns

    clean = {r.doc_id for r in given.where("text rlike '[A-Za-z]'").collect()}
    assert not {6000, 6001, 6002} & set(after["language"]) and group < set(after["language"])
    assert len(clean - set(after["language"])) <= 0.02 * len(clean)
    kept = set(after["language"]) - toxic
    assert len(kept - set(after["toxicity"])) <= 0.02 * len(kept)
    assert sum(after["near duplicates"][d] for d in group) == 1
    assert set(after["mixing"]) <= set(after["near duplicates"]) and after["tokens"] == after["mixing"]
    tokenizer, texts = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"), {r.doc_id: r.text for r in before.collect()}
    assert all(list(r.ids) == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids for r in docs.collect())


def test_no_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.collect() == []


def test_long_texts_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    made = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    made.write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, folder: docs.mapInArrow(sizes, "rows long, size long"))])
    before = spark.conf.get(ARROW_BATCH_BYTES)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.rows for r in found) == 3000 and max(r.size for r in found) < 5 << 20
    assert spark.conf.get(ARROW_BATCH_BYTES) == before

"""Token ids and counts against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from grapheval.llm.bpe_codec import BpeCodec, TreeEncoder, decode_ids, encode_texts, round_trip_digests
from grapheval.llm.token_counts import count_tokens
from grapheval.llm.token_files import read_token_files, with_checksums, write_token_files

SCHEMA = "doc_id long, text string, tokens string, ids string, n_tokens string"  # with names the operators use themselves


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_token_files_hold_the_library_ids_in_order(spark, tmp_out, tokenizer_dir, odd_texts):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_files(table(spark, odd_texts), f"{tmp_out}/ids", file, 2)
    tokens = read_token_files(spark, f"{tmp_out}/ids")
    got = {r.doc_id: r for r in tokens.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in with_checksums(tokens).collect()}
    library, start = Tokenizer.from_file(file), 0
    for i, text in enumerate(odd_texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i].tokens == ids, repr(text)[:80]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(got) == len(odd_texts)


def test_token_files_of_an_empty_table(spark, tmp_out, tokenizer_dir):
    write_token_files(table(spark, ["x"]).limit(0), f"{tmp_out}/ids", f"{tokenizer_dir}/byte_bpe_50k.json", 2)
    assert with_checksums(read_token_files(spark, f"{tmp_out}/ids")).collect() == []


def test_repeated_rows_are_each_written(spark, tmp_out, tokenizer_dir):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (0, None)], "doc_id long, text string")
    write_token_files(docs, f"{tmp_out}/ids", f"{tokenizer_dir}/byte_bpe_50k.json", 2)
    assert sorted((r.doc_id, r.start) for r in read_token_files(spark, f"{tmp_out}/ids").collect()) == [(0, 0), (1, 1), (1, 4)]


def test_counts_match_the_library(spark, tokenizer_dir, odd_texts):
    file = f"{tokenizer_dir}/piece_bpe_32k.model"
    got = {r.doc_id: r for r in count_tokens(table(spark, odd_texts), file, 4096).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for i, text in enumerate(odd_texts):
        n = len(library.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 4096), repr(text)[:80]
    assert count_tokens(table(spark, ["x"]).limit(0), file, 4096).count() == 0


def test_codec_matches_the_library(spark, tokenizer_dir, odd_texts):
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    docs = table(spark, odd_texts)
    digests = {r.doc_id: r for r in round_trip_digests(docs, file).collect()}
    encoded = encode_texts(docs, file)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in decode_ids(encoded, file).collect()}
    library = Tokenizer.from_file(file)
    for i, text in enumerate(odd_texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(want, skip_special_tokens=False)
        assert ids[i] == want, repr(text)[:80]
        assert texts[i] == back
        assert digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    assert round_trip_digests(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("letters", ["abcdeilst", "the'sl", "aé́İß漢9", "!?.'s&", "thingerandof"])
def test_tree_joins_give_the_library_ids(tokenizer_dir, letters):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    tree, rnd = TreeEncoder(library, piece=64, overlap=4), random.Random(3)
    for _ in range(150):
        text = "".join(rnd.choice(letters) for _ in range(rnd.randint(65, 900)))
        assert tree.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_known_words_do_not_pile_up(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", "rb") as f:
        codec = BpeCodec(f.read())
    for k in range(6):  # words made up for the test, each met once
        words = ["".join(chr(97 + n // 26**d % 26) for d in range(8)) for n in range(k * 60_000, (k + 1) * 60_000)]
        codec.encode(pa.array([" ".join(words)]))
    assert len(codec.table.index) < 300_000 and len(codec.words.parts) < 200_000

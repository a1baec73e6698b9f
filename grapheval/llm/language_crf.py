"""Label the words of a text with languages, even where languages alternate.

A linear-chain conditional random field scores every word by its affixes,
character n-grams and its place in the learned lexicon, and every step from
one word to the next by learned transitions.  Forward-backward gives each
word's probability for each language; a text takes the language with the
largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grapheval.llm.words import distinct_words, sample_by_class, sums_by_text, text_slices

BUCKETS = 1 << 16  # hashed features
GRAMS = (2, 3, 4)  # with a word's edges as characters, these are its affixes too
BLOCK = 64  # words whose steps are taken together for all texts
SAMPLE_DOCS = 40  # labelled documents per language that a model is fitted on
STEPS = 120  # words in a row that transitions are learned from
UNKNOWN = "und"


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed features that start at each character of the words, one array per length.

    A gram that would run past its word gets the bucket ``BUCKETS``.  The whole
    word, its entry in the lexicon, counts as a feature of its first character.
    Also returns where each word starts.
    """
    chars = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(length)
    left = np.repeat(ends, length) - np.arange(len(chars))  # characters up to the end of the word
    whole = np.full(len(chars), BUCKETS, np.int64)
    whole[ends - length] = (pd.util.hash_array(np.array(words, object), categorize=False) >> np.uint64(20)) % np.uint64(BUCKETS)
    found, code = [whole], np.zeros(len(chars), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        code[: max(0, len(chars) - n + 1)] += chars[n - 1 :]
        code *= np.uint64(0x9E3779B97F4A7C15)
        if n in GRAMS:
            found.append(np.where(left >= n, (code >> np.uint64(40)).astype(np.int64) % BUCKETS, BUCKETS))
    return found, ends - length


def _lettered(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _norm(x: np.ndarray) -> np.ndarray:
    return x / (x @ np.ones(x.shape[-1], x.dtype))[..., None]


def forward_backward(emit, real, trans, enter, leave, moves=None):
    """Label probabilities of every word; adds the expected transitions to ``moves`` if given.

    ``emit[t, n, l]`` are the scores of word ``t`` in row ``n``, ``real[t, n]``
    tells words from padding, ``enter`` and ``leave`` hold what lies before and
    after each row.
    """
    forward, a = np.empty_like(emit), enter
    for t in range(len(emit)):
        a = np.where(real[t, :, None], _norm((a @ trans) * emit[t]), a)
        forward[t] = a
    b, marginal = leave, np.empty_like(emit)
    for t in range(len(emit) - 1, -1, -1):
        marginal[t] = _norm(forward[t] * b)
        after = emit[t] * b
        if moves is not None:
            before = forward[t - 1] if t else enter
            weight = real[t] / np.einsum("ni,ij,nj->n", before, trans, after)
            moves += trans * np.einsum("ni,nj,n->ij", before, after, weight)
        b = np.where(real[t, :, None], _norm(after @ trans.T), b)
    return marginal


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their feature weights and the transition scores."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language; words without a letter fit all alike."""
        if not words:
            return np.ones((0, len(self.languages)))
        found, starts = _grams(words)
        padded = np.concatenate([self.weights, np.zeros((1, len(self.languages)))]).astype(np.float32)
        scores = np.add.reduceat(sum(padded[f] for f in found), starts)
        lettered = _lettered(pa.array(words, pa.string()))
        return np.where(lettered[:, None], np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0)), 1.0)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Of each text, the expected share of every language in its lettered words."""
        codes, words, ends = distinct_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
        known = self.emissions(words)
        lettered = _lettered(pa.array(words, pa.string()))[codes]
        length = np.diff(np.concatenate([[0], ends]))
        blocks = -(-length // BLOCK)
        total, labels = int(blocks.sum()), len(self.languages)
        if not total:
            return np.zeros((len(texts), labels))
        # Each text's words fill blocks of their own; a text's last block is padded.
        first = np.cumsum(blocks) - blocks
        inside = np.arange(len(codes)) - np.repeat(ends - length, length)
        place = (inside % BLOCK) * total + np.repeat(first, length) + inside // BLOCK
        emit, real = np.ones((BLOCK * total, labels)), np.zeros(BLOCK * total, bool)
        emit[place], real[place] = known[codes], True
        emit, real = emit.reshape(BLOCK, total, labels), real.reshape(BLOCK, total)
        trans = np.exp(self.transitions)
        across = np.repeat(np.eye(labels)[None], total, axis=0)
        for t in range(BLOCK):
            step = (across.reshape(-1, labels) @ trans).reshape(across.shape) * emit[t, :, None]
            across = np.where(real[t, :, None, None], step, across)
            if t % 8 == 7:
                across /= across.sum(axis=(1, 2), keepdims=True)
        enter, leave = np.full((total, labels), 1 / labels), np.full((total, labels), 1 / labels)
        for k in range(1, int(blocks.max())):
            at = first[blocks > k] + k
            enter[at] = _norm(np.einsum("ni,nij->nj", enter[at - 1], across[at - 1]))
            at = (first + blocks)[blocks > k] - 1 - k
            leave[at] = _norm(np.einsum("nij,nj->ni", across[at + 1], leave[at + 1]))
        marginal = forward_backward(emit, real, trans, enter, leave)
        by_word = marginal.reshape(-1, labels)[place] * lettered[:, None]
        sums = np.stack([sums_by_text(by_word[:, k], ends) for k in range(labels)], axis=1)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)


def fit(labelled: DataFrame, rounds: int = 40, seed: int = 0) -> LanguageModel:
    """Fit a model on ``doc_id, text, lang`` rows with a known ``lang``.

    Uses the whole texts of about ``SAMPLE_DOCS`` documents per language, those
    with the smallest hashed ids.  They are strung together in random order, so that the transitions learn
    how languages alternate.
    """
    chosen = sample_by_class(labelled.select("doc_id", F.col("lang").cast("string").alias("lang")), "lang", SAMPLE_DOCS)
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    words = texts.select("doc_id", "lang", F.expr(r"array_remove(split(lower(coalesce(text, '')), '\\s+'), '')").alias("words"))
    sample = words.where("size(words) > 0").select("lang", F.xxhash64("doc_id").alias("h"), "words")
    rows = sorted((r.lang, r.h, list(r.words)) for r in sample.collect())
    languages = tuple(sorted({r[0] for r in rows}))
    labels = len(languages)
    if not rows:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    order = np.random.default_rng(seed).permutation(len(rows))
    flat = [(w, languages.index(rows[i][0])) for i in order for w in rows[i][2]]
    vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for w, _ in flat))}
    found, starts = _grams(list(vocabulary))
    owner = np.repeat(np.arange(len(vocabulary)), np.diff([*starts, len(found[0])]))
    n = -(-len(flat) // STEPS)
    in_rows = lambda x: np.swapaxes(x.reshape(n, STEPS, *x.shape[1:]), 0, 1)
    real = np.arange(n * STEPS) < len(flat)
    codes, truth = np.zeros(n * STEPS, int), np.zeros(n * STEPS, int)
    codes[: len(flat)], truth[: len(flat)] = [vocabulary[w] for w, _ in flat], [y for _, y in flat]
    wanted = np.eye(labels)[truth] * real[:, None]
    goes_on = (real & (np.arange(n * STEPS) % STEPS > 0))[1:]
    seen_moves = np.zeros((labels, labels))
    np.add.at(seen_moves, (truth[:-1][goes_on], truth[1:][goes_on]), 1)
    weights, transitions = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
    past, past_moves = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    even = np.full((n, labels), 1 / labels)
    model = LanguageModel(languages, weights, transitions)
    for _ in range(rounds):
        emit, moves = in_rows(model.emissions(list(vocabulary))[codes]), np.zeros((labels, labels))
        marginal = forward_backward(emit, in_rows(real), np.exp(transitions), even, even, moves)
        error = wanted - np.swapaxes(marginal, 0, 1).reshape(-1, labels) * real[:, None]
        by_word = np.stack([np.bincount(codes, error[:, k], len(vocabulary)) for k in range(labels)], axis=1)[owner]
        slope = -0.1 * weights
        for k in range(labels):
            slope[:, k] += sum(np.bincount(f, by_word[:, k], BUCKETS + 1)[:BUCKETS] for f in found)
        past += slope**2
        weights += 0.1 * slope / np.sqrt(past)
        slope = seen_moves - moves * seen_moves.sum() / moves.sum() - 0.1 * transitions
        past_moves += slope**2
        transitions += 0.1 * slope / np.sqrt(past_moves)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def _labels(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and shares of each text."""
    names = np.array([*model.languages, UNKNOWN], object)
    if not model.languages:
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros((len(texts), 0))
    shares = model.shares(texts)
    lettered = _lettered(texts)
    best = np.where(lettered, shares.argmax(axis=1), len(model.languages))
    return names[best], np.where(lettered, np.clip(shares.max(axis=1), 0, 1), 0.0), shares


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, shares`` for every whole text.

    ``score`` is the winning language's share of the words, ``shares`` holds
    that of every language.  A text that is null or has no letter is ``und``
    with score 0, as are all texts under a model without languages.  Repeated
    rows are each labelled.  Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            names, score, shares = _labels(shared.value, texts)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * shares.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.ravel()))],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double, shares array<double>")
    languages = F.array(*map(F.lit, model.languages)).cast("array<string>")
    return rows.withColumn("shares", F.map_from_arrays(languages, F.col("shares")))


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text is in one of the languages: texts without letters, or that no language explains, go."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            names, score, _ = _labels(shared.value, texts)
            yield batch.filter(pa.array((names != UNKNOWN) & (score >= least_score)))

    return docs.mapInArrow(keep, docs.schema)

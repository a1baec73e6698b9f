"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of abusive words is learned from labelled texts, as whole words and
as word stems that inflected forms share, beside a short list of common
insults.  Trees then weigh how dense such words are, how near they stand to
the second person, and how much a text shouts, punctuates or hides words
behind digits and signs.  Isotonic regression turns tree scores into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from grapheval.llm.words import distinct_words, sample_by_class, sums_by_text, text_slices
from grapheval.session import ScratchSpace

SAMPLE = 4_000  # labelled documents per class that a model is fitted on
FOLDS = 4  # a training text's features come from a lexicon that has not seen it
STEMS = (4, 5, 6, 7)
THRESHOLD = 0.7  # score from which a text counts as toxic
NEAR = 4  # words between an insult and the second person

INSULTS = frozenset(
    "asshole bastard bitch clown crap cretin disgusting dumb dumbass filth fool garbage idiot imbecile jerk loser moron pathetic scum "
    "stupid trash ugly useless vermin worthless "
    "abruti connard débile minable ordure salaud arschloch abschaum blödmann dummkopf idiotisch wertlos basura cabrón estúpido idiota imbécil inútil".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch euer ihr tú ti usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

EDGES = ".,;:!?|\"'()"  # punctuation around words
_DISGUISED = re.compile(r"[^\W\d_][\d@$*._-]+[^\W\d_]")

FEATURES = ("insults", "learned", "strongest", "strong_hits", "near_you", "capitals", "exclaimed", "disguised", "length")


def _plain(word: str) -> str:
    return re.sub(r"[\W\d_]+", "", word)


def lexicon(labelled: DataFrame, scratch: ScratchSpace) -> dict[str, tuple[float, ...]]:
    """Terms that mark toxic texts: a weight for each fold left out, and one for all folds.

    ``labelled`` has ``text, toxic, fold``.  A term is a word or, ending in
    ``*``, a stem.  Its weight is the log ratio of its rates in toxic and other
    texts, less one standard error.
    """
    words = F.expr(r"array_distinct(transform(split(lower(coalesce(text, '')), '\\s+'), w -> regexp_replace(w, '[^\\p{L}]+', '')))")
    each = labelled.select("toxic", "fold", F.explode(words).alias("word")).where("word != ''")
    count = lambda toxic, fold: F.sum(((F.col("toxic") == toxic) & (F.col("fold") == fold)).cast("long"))
    names = [(f"t{y}f{f}", y, f) for y in (1, 0) for f in range(FOLDS)]
    by_word = each.groupBy("word").agg(*[count(y, f).alias(name) for name, y, f in names])
    stems = F.array(*[F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS])
    terms = by_word.select(F.explode(F.array_compact(F.concat(F.array("word"), stems))).alias("term"), *[n for n, *_ in names])
    counts = terms.groupBy("term").agg(*[F.sum(n).alias(n) for n, *_ in names])
    texts = labelled.groupBy().agg(*[F.coalesce(count(y, f), F.lit(0)).alias(name) for name, y, f in names]).first()

    def weight(left_out: int | None) -> Column:
        used = [f for f in range(FOLDS) if f != left_out]
        toxic, other = (sum(F.col(f"t{y}f{f}") for f in used) for y in (1, 0))
        n_toxic, n_other = (sum(texts[f"t{y}f{f}"] for f in used) for y in (1, 0))
        ratio = F.log((toxic + 0.5) / (n_toxic + 1.0)) - F.log((other + 0.5) / (n_other + 1.0))
        return F.when(toxic >= 2, F.greatest(ratio - F.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)), F.lit(0.0))).otherwise(0.0)

    weights = F.array(*[weight(f) for f in range(FOLDS)], weight(None))
    marked = scratch.write(counts.select("term", weights.alias("w")).where(F.array_max("w") >= 1.0), "lexicon")
    return {r.term: tuple(r.w) for r in marked.orderBy("term").collect()}


class TextFeatures:
    """The dense features of whole texts under one lexicon.

    Each distinct word gets a row of marks: its weight in every fold's lexicon,
    then insult, second person, capitals, exclamation and disguise.  Most words
    share the row without any mark.
    """

    def __init__(self, terms: dict[str, tuple[float, ...]], max_words: int = 150_000):
        self.terms, self.max_words = terms, max_words
        # No word without one of these beginnings has a mark of its own.
        self.heads = {t.rstrip("*")[: STEMS[0]] for t in [*terms, *INSULTS, *SECOND_PERSON]}
        self.none = (0.0,) * (FOLDS + 1)
        self.marks = {(*self.none, *(0.0,) * 5): 0}
        self.table = np.zeros((1, FOLDS + 6), np.float32)
        self.known: dict[str, int] = {}

    def _row(self, word: str) -> int:
        core = word.strip(EDGES)
        if core.isalpha() and "!" not in word:
            lower = core.lower()
            if lower[: STEMS[0]] not in self.heads and (lower == core or not core.isupper()):
                return 0
        return self.marks.setdefault(self._marks(word, core), len(self.marks))

    def _marks(self, word: str, core: str) -> tuple[float, ...]:
        lower = core.lower()
        plain, clear = _plain(lower), _plain(lower.translate(DISGUISE))
        hidden = len(plain) > 1 and _DISGUISED.search(lower) is not None
        terms = {t for x in (plain, clear) for t in (x, *(f"{x[:n]}*" for n in STEMS if len(x) > n))}
        weights = map(max, zip(self.none, *(self.terms[t] for t in terms if t in self.terms)))
        signs = (plain in INSULTS or clear in INSULTS, plain in SECOND_PERSON, len(core) > 1 and core.isupper(), "!" in word, hidden)
        return (*weights, *map(float, signs))

    def __call__(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        codes, words, ends = distinct_words(pc.utf8_split_whitespace(texts))
        if len(self.known) > self.max_words:
            self.known.clear()
        known = self.known
        for w in words:
            if w not in known:
                known[w] = self._row(w)
        rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        if len(self.marks) > len(self.table):
            new = list(islice(self.marks, len(self.table), None))
            self.table = np.concatenate([self.table, np.array(new, np.float32)])
        table = self.table[rows[codes]]
        n = np.diff(np.concatenate([[0], ends]))
        owner = np.repeat(np.arange(len(texts)), n)
        weight = table[np.arange(len(codes)), folds[owner]] if len(codes) else np.zeros(0)
        insult, you, loud, exclaimed, hidden = table[:, FOLDS + 1 :].T
        hit = (weight > 1.5) | (insult > 0)
        near = np.zeros(len(codes), bool)
        for k in range(1, NEAR + 1):
            same = owner[k:] == owner[:-k]
            near[k:] |= same & (you[:-k] > 0)
            near[:-k] |= same & (you[k:] > 0)
        share = lambda x: sums_by_text(x.astype(np.float64), ends) / np.maximum(n, 1)
        strongest = np.zeros(len(texts))
        np.maximum.at(strongest, owner, weight)
        return np.stack(
            [share(insult), share(weight), strongest, sums_by_text(hit, ends).astype(float), share(hit & near), share(loud), share(exclaimed), share(hidden), np.log1p(n)], axis=1
        )


def features(rows: DataFrame, terms: dict[str, tuple[float, ...]]) -> DataFrame:
    """``row, features``; ``rows`` has ``row`` (carried along), ``text`` and ``fold`` (``FOLDS``: the whole lexicon).

    Without a column ``text`` the text is read from the field of that name in ``row``.
    """
    shared, apart = rows.sparkSession.sparkContext.broadcast(terms), "text" in rows.columns

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = TextFeatures(shared.value)
        if not apart:
            batches = (batch.append_column("text", pc.struct_field(batch.column("row"), "text")) for batch in batches)
        for batch, texts in text_slices(batches):
            found = of(texts, batch.column("fold").to_numpy())
            ends = np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["row", "features"])

    schema = StructType([rows.schema["row"], StructField("features", ArrayType(DoubleType()))])
    return rows.select("row", *["text"] * apart, F.col("fold").cast("int")).mapInArrow(measure, schema)


class ToxicityModel:
    """A lexicon, trees over its features, and their calibration."""

    def __init__(self, terms=None, trees=None, calibration=None, rate: float = 0.0):
        self.terms, self.trees, self.calibration, self.rate = terms or {}, trees, calibration, rate


def fit(docs: DataFrame, labels: DataFrame, scratch: ScratchSpace | None = None) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks with 0 or 1.

    Takes about ``SAMPLE`` labelled documents of each class, those with the
    smallest hashed ids.  Without texts of both classes the model gives every
    text the rate of toxic labels.
    """
    scratch = scratch or ScratchSpace(docs.sparkSession, "toxicity")
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = sample_by_class(known, "toxic", SAMPLE).distinct()
    fold = F.pmod(F.shiftright(F.xxhash64("doc_id"), 8), F.lit(FOLDS)).cast("int").alias("fold")
    sample = scratch.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", fold), "sample")
    classes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return ToxicityModel(rate=float(next(iter(classes), 0)))
    terms = lexicon(sample, scratch)
    rows = features(sample.select(F.struct("toxic", "fold").alias("row"), "text", "fold"), terms)
    rows = rows.select("row.fold", F.col("row.toxic").cast("double").alias("label"), array_to_vector("features").alias("vector"))
    measured = scratch.write(rows.coalesce(2), "features")
    boosted = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=16, maxDepth=3, stepSize=0.3, seed=7, maxMemoryInMB=64)
    trees = boosted.fit(measured.where("fold > 0"))
    held = trees.transform(measured.where("fold = 0")).select("label", _margin())
    return ToxicityModel(terms, trees, IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(held))


def _margin() -> Column:
    """The trees' own probability of a toxic text."""
    return vector_to_array("probability")[1].alias("margin")


def _scored(docs: DataFrame, row: Column, model: ToxicityModel, carries_text: bool = False) -> DataFrame:
    """``row, score`` of every text."""
    if model.trees is None:
        return docs.select(row.alias("row"), F.lit(model.rate).alias("score"))
    text = [] if carries_text else ["text"]
    measured = features(docs.select(row.alias("row"), *text, F.lit(FOLDS).alias("fold")), model.terms)
    margins = model.trees.transform(measured.select("row", array_to_vector("features").alias("vector"))).select("row", _margin())
    return model.calibration.transform(margins).select("row", "score")


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text.

    ``score`` is the probability of a toxic text and ``predicted`` 1 from
    ``threshold`` on.  Null texts count as empty and are scored as such;
    repeated rows are each scored.  Only ``doc_id`` and ``text`` are read.
    """
    scored = _scored(docs, F.struct(F.col("doc_id").cast("long").alias("doc_id")), model)
    return scored.select("row.doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that score below ``threshold``."""
    return _scored(docs, F.struct(*docs.columns), model, carries_text=True).where(F.col("score") < threshold).select("row.*")

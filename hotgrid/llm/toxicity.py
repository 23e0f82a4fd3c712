"""Toxicity scores: boosted trees over dense features of a text, calibrated to probabilities.

The lexicon comes from labelled documents. Its entries are words and word
beginnings that are far more frequent in toxic documents, whatever the
language, so inflected forms count as well. Lexicon and trees are fitted
crosswise on two halves of the sample, so that neither learns from texts it
is then measured on.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.simhash import fingerprint
from hotgrid.llm.texts import id_remainder, per_text, read_documents, read_labels
from hotgrid.llm.training import BoostedTrees, Isotonic, boost, isotonic, sample_by_class

PER_CLASS = 3000  # labelled documents of each class that the model is fitted to
TOXIC = 0.7
_BEGINNINGS = (4, 5, 6, 7)
_LEAST_DOCS = 3
_LEAST_ODDS = 2.0  # log-odds of a lexicon entry
_LEAST_EVIDENCE = 10.0  # log-likelihood ratio against an even spread
_COPY_BITS = 8  # SimHash bits by which near copies differ at most
_NEAR = 5
_MOST_WORDS = 150_000
_WORD = re.compile(r"[^\W\d_]+")
# A letter, then digits or marks that stand for letters, then a letter again.
_OBFUSCATED = re.compile(r"[^\W\d_]+(?:[0-9@$!*]+[^\W\d_]+)+")
_MARK_INSIDE = re.compile(r"[0-9@$!*](?<=[^\W\d_].)[0-9@$!*]*[^\W\d_]")
_STANDS_FOR = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None})
_UPPER = re.compile("[A-ZÀ-ÖØ-Þ]")
# Second-person pronouns of English, German, French and Spanish.
_SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine tu te toi ton ta tes vous votre tú ti usted ustedes".split())
# More lexicon words never speak for a clean text.
_RISING = {0: 1, 1: 1, 2: 1, 3: 1, 4: 1}


def _stems(word: str) -> set[str]:
    return {word[:n] for n in _BEGINNINGS if len(word) >= n} | {word}


class Lexicon(dict):
    """Maps a lower-case word to its weight; words met before are kept, up to a bound."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __reduce__(self):
        return Lexicon, (self.weights,)

    def __missing__(self, word: str) -> float:
        if len(self) >= _MOST_WORDS:
            self.clear()
        weight = self[word] = max(map(self.weights.get, _stems(word), [0.0] * 5))
        return weight


def fit_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Words and word beginnings in several toxic documents whose log-odds stand out from chance."""
    found: list[Counter] = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        found[int(label)].update(set().union(*map(_stems, set(_WORD.findall(text.lower())))))
    clean, bad = np.bincount(toxic.astype(int), minlength=2) + 1.0
    weights = {}
    for stem, n in found[1].items():
        if n >= _LEAST_DOCS:
            other = found[0][stem]
            odds = np.log((n + 1) / bad * clean / (other + 1))
            expected = (n + other) * bad / (bad + clean)
            chance = n * np.log(n / expected) + (other and other * np.log(other / (n + other - expected)))
            if odds >= _LEAST_ODDS and chance >= _LEAST_EVIDENCE:
                weights[stem] = float(odds)
    return Lexicon(weights)


def features(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """Lexicon densities, second-person proximity, capitals, punctuation and obfuscation of a whole text."""
    text = text or ""
    lower = text.lower()
    words = _WORD.findall(lower)
    hidden = [w.translate(_STANDS_FOR) for w in _OBFUSCATED.findall(lower)] if _MARK_INSIDE.search(lower) else []
    weights = list(map(lexicon.__getitem__, words))
    listed = [i for i, weight in enumerate(weights) if weight]
    kinds = sorted({words[i]: weights[i] for i in listed}.values(), reverse=True)
    near = 0
    for i in listed:
        near += not _SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR):i + _NEAR + 1])
    n, chars = max(len(words), 1), max(len(text), 1)
    return (100 * sum(weights) / n, kinds[0] if kinds else 0.0, sum(kinds[:3]), near / n,
            sum(lexicon[w] > 0 for w in hidden), len(hidden) / n, len(_UPPER.findall(text)) / chars,
            sum(map(text.count, "!?")) / n, float(np.log1p(n)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibrate: Isotonic

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities, from 0 to 1, that texts are toxic."""
        if not texts:
            return np.empty(0)
        return self.calibrate(self.trees.score(np.array([features(t, self.lexicon) for t in texts])))


def _distinct(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Rows whose text is no near copy of an earlier one: copies would make all their words look telling."""
    prints = np.array([fingerprint(text) for text, _ in rows], dtype=np.int64).view(np.uint64)
    kept: list[int] = []
    for i, value in enumerate(prints):
        if not (np.bitwise_count(prints[kept] ^ value) <= _COPY_BITS).any():
            kept.append(i)
    return [rows[i] for i in kept]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel | None:
    """Fit the model to ``docs`` and labels ``(doc_id, toxic)``.

    At most about ``per_class`` rows of each class are read; without texts of both classes, near copies apart, there is no model.
    """
    rows, stands_for = sample_by_class(docs, labels, "toxic", per_class)
    rows = _distinct(rows)
    if len({label for _, label in rows}) < 2:
        return None
    texts, y = [r[0] for r in rows], np.array([r[1] for r in rows], dtype=float)
    weight = np.array([stands_for[r[1]] for r in rows])
    half = np.random.default_rng(0).permutation(len(texts)) % 2
    x = np.empty((len(texts), len(features("", Lexicon({})))))
    for part in (0, 1):
        lexicon = fit_lexicon([t for t, h in zip(texts, half) if h != part], y[half != part])
        for i in np.flatnonzero(half == part).tolist():
            x[i] = features(texts[i], lexicon)
    score = np.empty(len(texts))
    for part in (0, 1):
        own = half == part
        score[own] = boost(x[~own], y[~own], _RISING, weight[~own]).score(x[own])
    return ToxicityModel(fit_lexicon(texts, y), boost(x, y, _RISING, weight), isotonic(score, y, weight))


def toxicity_column(model: ToxicityModel | None, text: str = "text") -> Column:
    """The toxicity of a text column from 0 to 1; null texts count as empty, and without a model all is 0."""
    return per_text(lambda texts: pa.array(model.score(texts) if model else np.zeros(len(texts)), pa.float64()), "double")(F.col(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, toxic: float = TOXIC, key: str = "doc_id") -> DataFrame:
    """``(key, score, predicted)`` for every row of ``docs``: predicted is 1 from a score of ``toxic`` on.

    Rows with equal or null keys are kept as they are; other columns of ``docs`` are dropped.
    """
    scored = docs.select(key, toxicity_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic).cast("int"))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that the model may learn from: a fixed two thirds."""
    return read_labels(spark, tables_dir).where(id_remainder("doc_id", 3) != 1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; ``held_out`` marks those whose labels the model never saw."""
    docs = read_documents(spark, tables_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")

"""Language identification by error-correcting output codes.

Every language has a codeword of bits, far apart from those of the others.
One binary classifier per bit, over byte trigrams, predicts whether a text's
language has that bit. The text gets the language whose codeword costs least
when each bit's loss is weighted by how reliable its classifier is, so single
wrong bits are corrected; a second codeword almost as near marks the text as
ambiguous.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.texts import id_remainder, per_text, read_documents
from hotgrid.llm.training import sample_by_class

UNDETERMINED = "und"
PER_LANGUAGE = 1500  # documents of each language that the classifiers are fitted to
AMBIGUOUS = 0.6  # a text whose best language is less probable than this is ambiguous
_BUCKETS = 1 << 15
_AT_ONCE = 1 << 18
_STEEPNESS = 4.0
_LETTER = re.compile(r"[^\W\d_]")
_RETURNS = "lang_pred string, score double, ambiguous boolean"


def codewords(n: int) -> np.ndarray:
    """``n`` rows of bits in which any two rows differ in many places.

    Up to seven classes use every way to part them in two; more use the best
    of many random codes.
    """
    if n <= 7:
        splits = [bits for bits in itertools.product((0, 1), repeat=n) if bits[0] and not all(bits)]
        return np.array(splits, dtype=np.int8).reshape(-1, n).T if n > 1 else np.ones((1, 1), dtype=np.int8)
    rng, width = np.random.default_rng(n), 15 * (n - 1).bit_length()
    codes = [rng.integers(0, 2, (n, width), dtype=np.int8) for _ in range(200)]
    return max(codes, key=lambda c: min((a != b).sum() for a, b in itertools.combinations(c, 2)))


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    return codes * np.uint32(2654435769) >> np.uint32(17)


def _trigram_counts(texts: list[str]) -> pa.Array:
    """The buckets that each text has, and how often."""
    found = [np.unique(trigrams(t), return_counts=True) for t in texts]
    columns = [pa.array([f[i].tolist() for f in found], pa.list_(pa.int32())) for i in (0, 1)]
    return pa.StructArray.from_arrays(columns, ["buckets", "times"])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # -1 or 1: a row per language, a column per bit
    weights: np.ndarray  # log-odds of a bit: a row per trigram bucket
    scale: np.ndarray  # brings the mean log-odds of a bit to about 1
    trust: np.ndarray  # weight of a bit's loss

    def bits(self, text: str) -> np.ndarray:
        """One margin per bit, positive if the text's language has it."""
        found = trigrams(text)
        total = sum(self.weights[found[i:i + _AT_ONCE]].sum(axis=0, dtype=np.float64) for i in range(0, len(found), _AT_ONCE))
        return total / len(found) / self.scale

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability and whether another one is almost as near."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        losses = (np.logaddexp(0, -_STEEPNESS * self.codes * self.bits(text)) * self.trust).sum(axis=1)
        near = np.exp(losses.min() - losses)
        score = float(near.max() / near.sum())
        return self.languages[int(losses.argmin())], score, score < AMBIGUOUS


def fit_languages(known: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit the classifiers to rows with ``doc_id``, ``text`` and ``lang``.

    At most about ``per_language`` rows of each language are read, and only
    their trigram counts leave the executors. Without any there is no model.
    """
    measured = per_text(_trigram_counts, "buckets array<int>, times array<int>")(F.col("text"))
    sample, _ = sample_by_class(known, known, "lang", per_language, measured=measured)
    rows = [(np.array(found.buckets), np.array(found.times) / sum(found.times), language)
            for found, language in sample if found.times]
    languages = sorted({r[2] for r in rows})
    if not languages:
        return None
    codes = codewords(len(languages))
    counts = np.zeros((len(languages), _BUCKETS))
    for buckets, share, language in rows:
        counts[languages.index(language), buckets] += share
    counts = 1000 * counts / counts.sum(axis=1, keepdims=True) + 0.01  # every language weighs the same
    has = codes.T @ counts / np.maximum(codes.sum(axis=0), 1)[:, None]
    lacks = (1 - codes).T @ counts / np.maximum((1 - codes).sum(axis=0), 1)[:, None]
    weights = np.log(has / np.where(lacks > 0, lacks, has)).T.astype(np.float32)
    signs = 2.0 * codes - 1
    margins = np.array([share @ weights[buckets] * signs[languages.index(lang)] for buckets, share, lang in rows])
    scale = np.maximum(np.median(np.abs(margins), axis=0), 1e-6)
    right = np.clip((margins > 0).mean(axis=0), 0.5, 0.999)
    return LanguageModel(languages, signs, weights, scale, np.log(right / (1 - right)) / np.log(999) + 1e-3)


def language_column(model: LanguageModel | None, text: str = "text") -> Column:
    """``struct(lang_pred, score, ambiguous)`` of a text column.

    The language is ``und`` with score 0 for a text that is null or has no letter, and for all texts without a model.
    """

    def compute(texts: list[str | None]) -> pa.Array:
        found = [model.predict(t) if model else (UNDETERMINED, 0.0, False) for t in texts]
        columns = zip(*found) if found else [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_()))],
                                          ["lang_pred", "score", "ambiguous"])

    return per_text(compute, _RETURNS)(F.col(text))


def letters_column(text: str = "text") -> Column:
    """Whether a text has a letter; false for a null text."""

    def compute(texts: list[str | None]) -> pa.Array:
        return pa.array([bool(t and _LETTER.search(t)) for t in texts], pa.bool_())

    return per_text(compute, "boolean")(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id") -> DataFrame:
    """``(key, lang_pred, score, ambiguous)`` for every row of ``docs``; other columns are dropped."""
    return docs.select(key, language_column(model).alias("found")).select(key, "found.*")


def training_rows(docs: DataFrame) -> DataFrame:
    """The documents with a known language that the model may learn from: a fixed three quarters."""
    return docs.select("doc_id", "text", "lang").where(id_remainder("doc_id", 4) != 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents; ``held_out`` marks those that the model never saw."""
    docs = read_documents(spark, tables_dir)
    found = identify_languages(docs, fit_languages(training_rows(docs)))
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")

"""Quality rules: fixed limits first, then boosted trees over statistics of the text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.texts import per_text, read_documents, read_labels
from hotgrid.llm.training import BoostedTrees, boost, sample_by_class

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
PER_CLASS = 4000  # labelled documents of each class that the trees are fitted to
LEAST_PROBABILITY = 0.3  # a document is kept unless the trees are rather sure that it is poor
_SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# More symbols, repeated lines or repeated words never speak for a document.
_FALLING = {2: -1, 3: -1, 4: -1}
_UPPER = re.compile("[A-ZÀ-ÖØ-Þ]")


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + codes[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a whole text.

    Words are separated by ASCII white space; a repeated line has a word and equals an earlier one.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")] if "\n" in text else []
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - spaces, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words))


def _features(texts: list[str | None], counts: np.ndarray) -> np.ndarray:
    """Statistics that the trees see, as shares so that long and short texts compare."""
    words, chars = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    upper = np.array([len(_UPPER.findall(t or "")) for t in texts])
    marks = np.array([sum(map((t or "").count, "!?.,")) for t in texts])
    lines = np.array([(t or "").count("\n") + 1 for t in texts])
    return np.stack([np.log1p(counts[:, 0]), chars / words, counts[:, 2] / words, counts[:, 3] / lines,
                     counts[:, 4] / words, upper / chars, marks / words], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> BoostedTrees | None:
    """Trees for the probability that ``quality`` is 1, from ``docs`` and labels ``(doc_id, quality)``.

    At most about ``per_class`` rows of each class are read, and only their
    statistics leave the executors. Without texts of both classes there is no model.
    """

    def measure(texts: list[str | None]) -> pa.Array:
        counts = np.array([text_counts(t) for t in texts], dtype=np.int64).reshape(-1, len(_COUNTS))
        return pa.array(_features(texts, counts).tolist(), pa.list_(pa.float64()))

    rows, stands_for = sample_by_class(docs, labels, "quality", per_class, measured=per_text(measure, "array<double>")(F.col("text")))
    if len({label for _, label in rows}) < 2:
        return None
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    return boost(x, y, _FALLING, np.array([stands_for[r[1]] for r in rows]))


def judge_quality(docs: DataFrame, trees: BoostedTrees | None, least: float = LEAST_PROBABILITY, key: str = "doc_id") -> DataFrame:
    """``(key, counts, base_failed, quality_score, kept)`` for every row of ``docs``.

    A text fails the fixed rules with fewer than 50 words or more than half of
    them repeated; others are kept if the trees give a probability of
    ``least`` or more, and all of them without trees. Null and empty texts have
    no words and fail. Other columns of ``docs`` are dropped.
    """

    def compute(texts: list[str | None]) -> pa.Array:
        counts = np.array([text_counts(t) for t in texts], dtype=np.int64).reshape(-1, len(_COUNTS))
        score = 1 / (1 + np.exp(-trees.score(_features(texts, counts)))) if trees and texts else np.ones(len(texts))
        return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), pa.array(score)], [*_COUNTS, "quality_score"])

    returns = ", ".join(f"{c} bigint" for c in _COUNTS) + ", quality_score double"
    judged = docs.select(key, per_text(compute, returns)(F.col("text")).alias("q")).select(key, "q.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= least))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for all documents, with trees fitted to the labelled ones."""
    docs = read_documents(spark, tables_dir)
    judged = judge_quality(docs, fit_quality(docs, read_labels(spark, tables_dir)))
    return judged.select("doc_id", *_COUNTS, "base_failed", "kept", "quality_score")

"""Token counts of texts and of all their prefixes.

For each text the exact number of tokens of every prefix is stored once. How
many tokens a cut text has, whether a text fits a budget, and how much of it
does, are then lookups: nothing is encoded again.
"""

from __future__ import annotations

import functools
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.pieces import PieceModel, piece_model
from hotgrid.llm.texts import per_text, read_documents, tokenizer_file

TOKEN_LIMIT = 4096
_LONG_PART = 60  # characters; its counts fit into single bytes


class PrefixCounter(dict):
    """Maps a part of a text to the token counts of its prefixes.

    The parts are those that no piece spans, so counts of a text add up over
    its parts. Short parts are kept, ``max_parts`` at most.
    """

    def __init__(self, model: PieceModel, max_parts: int = 900_000):
        super().__init__()
        self._model = model
        self._max_parts = max_parts

    def __missing__(self, part: str) -> bytes | list[int]:
        model, last, counts = self._model, [(self._model.start, 0)], [0]
        model.extend(part, last)
        for piece, length in last[1:]:
            tokens = 1 if piece != model.unknown else len(part[len(counts) - 1].encode())
            counts.append(counts[-length] + tokens)
        if len(part) > _LONG_PART:
            return counts[1:]
        if len(self) >= self._max_parts:
            self.clear()
        found = self[part] = bytes(counts[1:])
        return found

    def count(self, text: str | None) -> int:
        """Number of tokens of a whole text; none for a null or empty one."""
        return sum([self[part][-1] for part in self._model.parts(text or "")])

    def prefixes(self, text: str | None) -> np.ndarray:
        """Token counts of all prefixes: item ``n`` is the count of the first ``n`` characters."""
        counts, before = [np.zeros(1, dtype=np.int64)], 0
        for i, part in enumerate(self._model.parts(text or "")):
            own = np.array(list(self[part]), dtype=np.int64) + before
            before = int(own[-1])
            counts.append(own if i else own[1:])  # the first space is the model's own
        return np.concatenate(counts)


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """How many characters fit into ``budget`` tokens, by the counts of all prefixes.

    A longer prefix can have fewer tokens than a shorter one; the longest one
    that fits is returned.
    """
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) if len(fits) else 0


@functools.lru_cache(maxsize=4)
def prefix_counter(model_file: str) -> PrefixCounter:
    """One counter per model file and Python worker."""
    return PrefixCounter(piece_model(model_file))


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT, key: str = "doc_id") -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit, limit_chars)`` for every row of ``docs``.

    ``n_tokens`` counts the whole text without begin or end tokens,
    ``over_limit`` tells whether it exceeds ``limit``, and ``limit_chars`` is
    the length of its longest beginning that does not. A null text counts as
    empty. Rows with equal or null keys are kept as they are; other columns of
    ``docs`` are dropped.
    """

    def compute(texts: list[str | None]) -> pa.Array:
        counter = prefix_counter(model_file)
        tokens = [counter.count(t) for t in texts]
        chars = [len(t or "") if n <= limit else longest_prefix(counter.prefixes(t), limit)
                 for t, n in zip(texts, tokens)]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(chars, pa.int64())],
                                          ["n_tokens", "limit_chars"])

    counted = docs.select(F.col(key), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          per_text(compute, "n_tokens bigint, limit_chars bigint")(F.col("text")).alias("counts"))
    return counted.select(key, "n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > limit).alias("over_limit"),
                          "counts.limit_chars")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece SentencePiece vocabulary."""
    return count_tokens(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))

"""Which tokens of one vocabulary stand for which tokens of another, learned from whole texts.

A byte-level vocabulary (A) and a SentencePiece vocabulary (B) cut the same
bytes at different places. Where both end a token, the text falls into groups,
and the last tokens of a group are linked. Most groups are one token each with
the same bytes, and which B id has the bytes of an A id is known beforehand, so
those links are counted in vectors as long as the vocabulary. Only the other
links travel through a shuffle as pairs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hotgrid.jobs import run_dir
from hotgrid.llm.pieces import piece_model
from hotgrid.llm.texts import read_documents, tokenizer_file
from hotgrid.llm.token_ids import WordEncoder

_SPACE = "▁".encode()
_AT_ONCE = 256  # texts aligned together


class _PlainWords(WordEncoder):
    """Byte-level ids of texts in which the strings of special tokens are ordinary text."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file, max_words=200_000)
        self.tokenizer.encode_special_tokens = True
        self._special = []

    def spelled(self) -> list[bytes]:
        """The bytes of every id."""
        byte_of = {c: b for b, c in self._characters.items()}
        names = {i: name for name, i in self.tokenizer.get_vocab().items()}
        return [bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)]


class _PlainPieces(dict):
    """Maps a part of a text, one that no piece spans, to its piece ids; ``max_parts`` are kept."""

    def __init__(self, model_file: str, max_parts: int = 200_000):
        super().__init__()
        self._model = piece_model(model_file)
        self._max_parts = max_parts

    def spelled(self) -> list[bytes]:
        """The bytes of every id, with the mark for a space as a space."""
        return [s.replace(_SPACE, b" ") for s in self._model.spelled]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of ``texts`` as little-endian unsigned 32-bit integers; unknown parts are encoded together."""
        cut = [self._model.parts(t) for t in texts]
        new = list({p for parts in cut for p in parts if p not in self})
        if len(self) + len(new) > self._max_parts:
            self.clear()
            new = list({p for parts in cut for p in parts})
        for part, ids in zip(new, self._model.encode_parts(new)):
            self[part] = np.array(ids, dtype="<u4").tobytes()
        return [b"".join(map(self.__getitem__, parts)) for parts in cut]


class Aligner:
    """Groups and links of texts under a byte-level vocabulary and a SentencePiece vocabulary."""

    def __init__(self, byte_file: str, piece_file: str):
        self._words, self._pieces = _PlainWords(byte_file), _PlainPieces(piece_file)
        a, b = self._words.spelled(), self._pieces.spelled()
        self._bytes_a, self._bytes_b = (np.array([len(s) for s in spelled]) for spelled in (a, b))
        # A character can be a piece and the byte of another piece; the piece comes later in the vocabulary.
        ids_b = {spelled: i for i, spelled in enumerate(b) if spelled}
        self.same_bytes = np.array([ids_b.get(spelled, -1) for spelled in a])
        self._text_a = _written_ids(len(a), (b",", b"|"))
        self._text_b = _written_ids(len(b), (b",", b";"))

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """One row per text, with the columns that :func:`write_alignment` describes."""
        # Vocabulary B puts a space before each text; A gets it here.
        ids_a = [self._words.encode(" " + t) if t else b"" for t in texts]
        ids_b = self._pieces.encode([t or "" for t in texts])
        for i, text in enumerate(texts):
            # Both vocabularies keep all bytes, but B reads its mark for a space as one, which is shorter.
            if text and "▁" in text:
                ids_a[i] = ids_b[i] = b""
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (ids_a, ids_b))
        n_a, n_b = (np.array([len(x) // 4 for x in ids], dtype=np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self._bytes_a[a]), np.cumsum(self._bytes_b[b])
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)  # the last tokens of each group
        text_of = np.repeat(np.arange(len(texts)), n_a)[at_a]
        linked_a, linked_b = a[at_a], b[at_b]
        exact = ((np.diff(at_a, prepend=-1) == 1) & (np.diff(at_b, prepend=-1) == 1)
                 & (self.same_bytes[linked_a] == linked_b))
        size_b = len(self._bytes_b)
        pairs, times = np.unique((text_of * len(self._bytes_a) + linked_a)[~exact] * size_b + linked_b[~exact],
                                 return_counts=True)
        pair_text, pair_a = np.divmod(pairs // size_b, len(self._bytes_a))
        others = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (pair_a, pairs % size_b, times)], ["a", "b", "n"])
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(text_of, minlength=len(texts))),
            "groups_sha256": pa.array(self._digests(a, b, last_a, last_b, at_a, at_b, n_a + n_b), pa.string()),
            "exact": _lists(pa.array(linked_a[exact], pa.int32()), text_of[exact], len(texts)),
            "others": _lists(others, pair_text, len(texts)),
        }

    def _digests(self, a, b, last_a, last_b, at_a, at_b, tokens) -> list[str]:
        """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(a) + len(b), dtype=object)
        written[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = self._text_a[last_a.view(np.int8), a]
        written[np.arange(len(b)) + (at_a + 1)[group_b]] = self._text_b[last_b.view(np.int8), b]
        bounds = np.concatenate([[0], np.cumsum(tokens)])
        return [hashlib.sha256(b"".join(written[start:stop].tolist())[:-1]).hexdigest() if stop > start else ""
                for start, stop in zip(bounds, bounds[1:])]


def _written_ids(size: int, marks: tuple[bytes, bytes]) -> np.ndarray:
    """Ids in decimal with the mark that follows them, inside a group and at its end."""
    return np.array([[b"%d%b" % (i, mark) for i in range(size)] for mark in marks], dtype=object)


def _lists(values: pa.Array, text_of: np.ndarray, texts: int) -> pa.ListArray:
    """``values`` as one list per text; ``text_of`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(texts + 1)), pa.int32()), values)


@functools.lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner per pair of files and Python worker."""
    return Aligner(byte_file, piece_file)


_ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, exact array<int>, "
            "others array<struct<a: int, b: int, n: int>>")


def write_alignment(docs: DataFrame, folder: str, byte_file: str, piece_file: str, key: str = "doc_id") -> DataFrame:
    """Align every whole text of ``docs`` once and keep the result in ``folder``.

    Returns ``(row, key, n_a, n_b, n_groups, groups_sha256, exact, others)``:
    ``row`` numbers the rows, ``exact`` holds the A ids of links between tokens
    with the same bytes, ``others`` the other linked pairs with their number in
    the text. A text that is null, empty, or holds the mark by which vocabulary
    B writes a space has no tokens, zeros and an empty digest. Rows with equal
    or null keys are kept apart; other columns of ``docs`` are dropped.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(byte_file, piece_file)
        for batch in batches:
            for start in range(0, len(batch), _AT_ONCE):
                rows = batch.slice(start, _AT_ONCE)
                columns = found.align(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns.values()], [key, *columns])
            pa.default_memory_pool().release_unused()

    texts = docs.select(key, "text")
    schema = StructType([texts.schema[key], *StructType.fromDDL(_ALIGNED)])
    texts.mapInArrow(align, schema).select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def exact_counts(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``(a, b, n)``: links between tokens with the same bytes, at most one row per id of vocabulary A."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_bytes = aligner(byte_file, piece_file).same_bytes
        counts = np.zeros(len(same_bytes), dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(counts))
        a = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(same_bytes[a], pa.int32()), pa.array(counts[a])],
                                         ["a", "b", "n"])

    return aligned.select("exact").mapInArrow(count, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))


def other_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n)``: all other linked pairs of ids with their number in the corpus."""
    return aligned.select(F.inline("others")).groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_documents(aligned: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id") -> DataFrame:
    """How well the links of each text agree with those of the whole corpus.

    Returns ``(key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``. ``count_sum`` adds up, over the links of the text, how
    often the corpus links the same two ids; ``n_best`` counts the links whose
    two ids are linked as often as any pair with the same B id.
    """
    exact = exact_counts(aligned, byte_file, piece_file).checkpoint()
    others = other_counts(aligned).checkpoint()
    # A row for each id of a vocabulary, whatever the size of the corpus: small enough for the driver and for every task.
    best = F.broadcast(exact.select("b", "n").union(others.select("b", "n")).groupBy("b").agg(F.max("n").alias("most")))
    known = exact.join(best, "b").select("a", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best")).toPandas()
    scores = np.zeros((2, known["a"].max() + 1 if len(known) else 0), dtype=np.int64)
    scores[:, known["a"]] = known["best"], known["n"]

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def add_up(exact: pa.Array) -> pa.Array:
        sums = np.zeros((2, len(exact.flatten()) + 1), dtype=np.int64)
        np.cumsum(scores[:, exact.flatten().to_numpy()], axis=1, out=sums[:, 1:])
        ends = np.concatenate([[0], np.cumsum(exact.value_lengths().to_numpy())])
        return pa.StructArray.from_arrays([pa.array(np.diff(s[ends])) for s in sums], ["n_best", "count_sum"])

    scored = others.join(best, "b").select("a", "b", F.col("n").alias("count"), (F.col("n") == F.col("most")).alias("is_best"))
    links = aligned.select("row", F.inline("others")).join(scored, ["a", "b"])
    by_row = links.groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("n"))).alias("best"),
                                      F.sum(F.col("n") * F.col("count")).alias("sum"))
    total = aligned.withColumn("own", add_up("exact")).drop("exact", "others").join(by_row, "row", "left")

    def with_others(own: str, other: str):
        return (F.col(f"own.{own}") + F.coalesce(F.col(other), F.lit(0))).alias(own)

    return total.select(key, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), with_others("n_best", "best"),
                        with_others("count_sum", "sum"), "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents aligned between the 50,000-token byte-level and the 32,000-piece SentencePiece vocabulary."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return score_documents(write_alignment(read_documents(spark, tables_dir), run_dir(spark, "alignment"), *files), *files)

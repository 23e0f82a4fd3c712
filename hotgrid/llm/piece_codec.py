"""SentencePiece encoding and decoding with bounded memory per text.

A Viterbi search over the lattice of pieces keeps a window of backpointers no
longer than the longest piece. Whenever the paths from all ends in the window
meet at one boundary, everything before it is settled, and its ids are given
out while the rest of the text is still unread.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.pieces import PieceModel, piece_model
from hotgrid.llm.texts import per_array, per_text, read_documents, tokenizer_file

_STEP = 256  # characters read between two looks for a common boundary
_LONG_PART = 64


def _common_boundary(last: list[tuple[int, int]], longest: int) -> int:
    """The last boundary that the paths to all of the ``longest`` newest positions pass."""
    ends = set(range(max(0, len(last) - longest), len(last)))
    while len(ends) > 1:
        end = max(ends)
        ends.remove(end)
        ends.add(end - last[end][1])
    return ends.pop()


def _path(model: PieceModel, text: str, last: list[tuple[int, int]], end: int) -> list[int]:
    """Ids of the pieces from the start of the window to ``end``."""
    ids: list[int] = []
    while end > 0:
        piece, length = last[end]
        if piece == model.unknown:
            ids += reversed(model.byte_ids(text[end - 1]))
        else:
            ids.append(piece)
        end -= length
    ids.reverse()
    return ids


def stream_ids(model: PieceModel, chunks: Iterable[str]) -> Iterator[list[int]]:
    """Ids of the joined ``chunks`` (spaces marked), each run of ids as soon as it is settled."""
    window, last = "", [(model.start, 0)]
    for chunk in chunks:
        window += chunk
        model.extend(window, last)
        settled = _common_boundary(last, model.longest) if len(window) > 2 * model.longest else 0
        if settled:
            yield _path(model, window, last, settled)
            window, last = window[settled:], [(last[settled][0], 0), *last[settled + 1:]]
    yield _path(model, window, last, len(window))


class PieceEncoder(dict):
    """Maps a part of a text, one that no piece spans, to its ids as 32-bit integers; short parts are kept."""

    def __init__(self, model: PieceModel, max_parts: int = 400_000):
        super().__init__()
        self._model = model
        self._max_parts = max_parts

    def __missing__(self, part: str) -> bytes:
        if len(part) > _LONG_PART:
            chunks = [part[i:i + _STEP] for i in range(0, len(part), _STEP)]
            return array("i", chain.from_iterable(stream_ids(self._model, chunks))).tobytes()
        last = [(self._model.start, 0)]  # a short part fits into one window
        self._model.extend(part, last)
        if len(self) >= self._max_parts:
            self.clear()
        ids = self[part] = array("i", _path(self._model, part, last, len(part))).tobytes()
        return ids

    def encode_raw(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; none for a null or empty one."""
        return b"".join(map(self.__getitem__, self._model.parts(text or "")))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, as the ``sentencepiece`` library gives them; none for a null or empty one."""
        return np.frombuffer(self.encode_raw(text), np.int32).tolist()

    def encode_all(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of every text, gathered without a Python object for each id."""
        ids = [self.encode_raw(t) for t in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _read(raw: bytes | memoryview) -> str:
    return str(raw, "utf-8", "replace").replace("▁", " ").removeprefix(" ")


def decode(model: PieceModel, ids: Iterable[int]) -> str:
    """The text of ``ids``: pieces joined, byte pieces read as UTF-8, the model's own first space removed."""
    return _read(b"".join(map(model.spelled.__getitem__, ids)))


def decode_all(spelled: pa.LargeBinaryArray, rows: pa.ListArray) -> pa.Array:
    """The texts that :func:`decode` gives for every row of ids, null ones included; ``spelled`` has the bytes of each piece.

    Taking the pieces of all rows at once lays their bytes end to end.
    """
    pieces = spelled.take(rows.flatten())
    _, starts, joined = pieces.buffers()
    lengths = rows.value_lengths().fill_null(0).to_numpy()
    ends = np.frombuffer(starts, np.int64)[np.cumsum([0, *lengths])].tolist() if len(pieces) else [0] * (len(rows) + 1)
    joined = memoryview(joined or b"")
    return pa.array([_read(joined[a:b]) for a, b in pairwise(ends)], pa.string())


@functools.lru_cache(maxsize=4)
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder per model file and Python worker."""
    return PieceEncoder(piece_model(model_file))


@functools.lru_cache(maxsize=4)
def _spelled_pieces(model_file: str) -> pa.LargeBinaryArray:
    return pa.array(piece_model(model_file).spelled, pa.large_binary())


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``(key, ids, n_tokens)``: the piece ids of every whole text of ``docs``.

    No begin or end ids are added. A null text counts as empty and has no
    ids. Rows with equal or null keys are kept as they are; other columns of
    ``docs`` are dropped.
    """

    def compute(texts: list[str | None]) -> pa.Array:
        return piece_encoder(model_file).encode_all(texts)

    encoded = docs.select(key, per_text(compute, "array<int>")(F.col("text")).alias("ids"))
    return encoded.select(key, "ids", F.size("ids").alias("n_tokens"))


def decode_texts(encoded: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``(key, ids, n_tokens, text)``: rows of :func:`encode_texts` with the text that their ids spell.

    Null ids spell an empty text.
    """

    def compute(rows: pa.Array) -> pa.Array:
        return decode_all(_spelled_pieces(model_file), rows)

    return encoded.select(key, "ids", "n_tokens", per_array(compute, "string")(F.col("ids")).alias("text"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all documents under the 32,000-piece vocabulary, and the texts decoded from them."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    return decode_texts(encode_texts(read_documents(spark, tables_dir), model_file), model_file)

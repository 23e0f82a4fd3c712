"""Document fingerprints by context-triggered piecewise hashing.

A text is cut wherever a hash of the last eight bytes falls below a threshold,
so an edit only moves the cuts around it. Where the same bytes come again, the
hash also takes in how often they came before; so a text that repeats itself is
cut as evenly as any other. Each chunk becomes one symbol. The
threshold sets the mean chunk size (the block size, a power of two); it is
the smallest that gives at most 64 chunks, and the symbols for twice and four
times that block size are kept as well, so that texts of up to four times the
length can still be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hotgrid.llm.texts import per_text

_WINDOW = 8
_MOST_CHUNKS = 64
_LEAST_POWER = 2  # chunks of 4 bytes on average in the shortest texts
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
_MIXER = np.uint64(0xD6E8FEB86659FD93)  # odd, with its bits spread evenly
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_SYMBOL_OF = [a + b for a in _SYMBOLS for b in _SYMBOLS]  # two characters for the 12 bits of a chunk


def _threshold(power: int) -> np.uint64:
    return np.uint64(1 << (64 - power))


def _chunks(data: bytes, cuts: np.ndarray) -> str:
    ends = [*cuts.tolist(), len(data)]
    starts = [0, *ends[:-1]]
    return "".join([_SYMBOL_OF[xxhash.xxh32_intdigest(data[a:b]) >> 20] for a, b in zip(starts, ends) if b > a])


def _window_hashes(data: bytes) -> np.ndarray:
    """A hash for every eight bytes in a row, other ones where they come again."""
    hashes = np.ndarray((len(data) - _WINDOW + 1,), dtype="<u8", buffer=data, strides=(1,)) * _MULTIPLIER
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    before = np.arange(len(ranked)) - np.repeat(first, np.diff(first, append=len(ranked)))
    again = before > 0
    mixed = (ranked[again] ^ before[again].astype(np.uint64) * _MIXER) * _MIXER
    hashes[order[again]] = (mixed ^ mixed >> np.uint64(32)) * _MULTIPLIER
    return hashes


def fingerprint(text: str | None) -> str:
    """``power:symbols:symbols at twice the block size:at four times``; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    power = max(_LEAST_POWER, len(data).bit_length() - 8)  # a text of n bytes has about n / 2**power cuts here
    values = ends = np.empty(0, dtype=np.uint64)
    if len(data) >= _WINDOW:
        hashes = _window_hashes(data)
        cuts = np.flatnonzero(hashes < _threshold(power))
        values, ends = hashes[cuts], cuts + _WINDOW
    while len(ends) >= _MOST_CHUNKS:
        power += 1
        kept = values < _threshold(power)
        values, ends = values[kept], ends[kept]
    return ":".join([str(power), *[_chunks(data, ends[values < _threshold(power + i)]) for i in range(3)]])


def _common(a: str, b: str) -> float:
    """1 less the insertions and deletions that turn one row of symbols into the other, as a share of both."""
    left, right = [a[i:i + 2] for i in range(0, len(a), 2)], [b[i:i + 2] for i in range(0, len(b), 2)]
    if not left or not right:
        return float(left == right)
    where: dict[str, int] = {}
    for i, symbol in enumerate(left):
        where[symbol] = where.get(symbol, 0) | 1 << i
    # Bit-parallel longest common subsequence: a zero bit is a matched symbol.
    row = full = (1 << len(left)) - 1
    for symbol in right:
        hits = row & where.get(symbol, 0)
        row = (row + hits | row - hits) & full
    return 2 * (len(left) - row.bit_count()) / (len(left) + len(right))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1: by edit distance at a block size that both have."""
    (power_a, *rows_a), (power_b, *rows_b) = a.split(":"), b.split(":")
    at_a = {int(power_a) + i: row for i, row in enumerate(rows_a)}
    at_b = {int(power_b) + i: row for i, row in enumerate(rows_b)}
    return max((_common(at_a[p], at_b[p]) for p in at_a.keys() & at_b.keys()), default=0.0)


def fingerprint_column(text: str) -> Column:
    """The fingerprint of a text column; null texts count as empty, equal texts have equal fingerprints."""
    return per_text(lambda texts: pa.array([fingerprint(t) for t in texts], pa.string()), "string")(F.col(text))


@F.arrow_udf(DoubleType())
def likeness_column(a: pa.Array, b: pa.Array) -> pa.Array:
    """The likeness of two fingerprint columns."""
    return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def compare_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprint of ``text`` and its likeness to other texts of the same row.

    ``others`` maps text columns to short names. The new columns are
    ``fingerprint``, and ``<name>_fingerprint`` and ``near_<name>`` for each of
    the others; columns of ``df`` that have these names are replaced.
    """
    made = {"fingerprint": fingerprint_column(text)} | {f"{n}_fingerprint": fingerprint_column(c) for c, n in others.items()}
    return df.withColumns(made).withColumns(
        {f"near_{n}": likeness_column("fingerprint", f"{n}_fingerprint") for n in others.values()})

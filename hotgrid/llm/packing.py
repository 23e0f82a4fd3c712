"""Packing of tokenised documents into training sequences of a fixed capacity.

Texts are cut into pieces of at most the capacity. Which lengths share a
sequence is decided on the counts of each length alone, at most one number
per length whatever the size of the corpus: first combinations of up to three
lengths that fill a gap exactly, each used as often as the counts allow, then
best fit for the rest. The pieces take their places by their number among all
pieces of the same length, so no task sees more than its own pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.jobs import run_dir
from hotgrid.llm.texts import read_documents, tokenizer_file
from hotgrid.llm.token_ids import word_encoder

CAPACITY = 1024
END_ID = 2
_PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, "
           "part int, nth bigint")
_RANK_BITS = 46
# An exact filling must not spend short pieces where a long one fits: its
# longest length may fall short of the longest that fits by one of these shares
# of the capacity, whichever needs the fewest sequences.
_SHORTER = (1 / 32, 1 / 128, 0)


class _Sums:
    """Which available lengths add up to a sum: one, two or three of them, the longest first."""

    def __init__(self, left: np.ndarray):
        self._left = left
        self._pairs: dict[int, tuple[int, int] | None] = {}

    def _pair(self, total: int) -> tuple[int, int] | None:
        found = self._pairs.get(total, ())
        if found is None:  # lengths only run out, so a sum without a pair stays without
            return None
        if not found or self._left[found[0]] <= (found[0] == found[1]) or not self._left[found[1]]:
            longer = np.arange(total - 1, (total - 1) // 2, -1)
            shorter = total - longer
            usable = np.flatnonzero(np.minimum(self._left[longer], self._left[shorter]) > (longer == shorter))
            found = (int(longer[usable[0]]), int(shorter[usable[0]])) if len(usable) else None
            self._pairs[total] = found
        return found

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """Available lengths that fill ``gap`` exactly."""
        left = self._left
        if left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for longest in (np.flatnonzero(left[:max(gap - 1, 0)])[::-1]).tolist():
            if 3 * longest < gap:
                break
            pair = self._pair(gap - longest)
            if pair and left[longest] > pair.count(longest):
                return longest, *pair
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which lengths share a sequence, and how many such sequences there are.

    ``counts[n]`` is the number of pieces of length ``n``; every piece is used once.
    """
    plans = [_plan(counts, capacity, int(share * capacity)) for share in _SHORTER]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: np.ndarray, capacity: int, shorter: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan whose exact fillings begin at most ``shorter`` below the longest piece that fits."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    sums = _Sums(left)
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1  # the piece whose gap is to be filled
            gap = capacity - length
            filling = sums.filling(gap)
            fitting = np.flatnonzero(left[:gap + 1])
            left[length] += 1
            if filling is None or max(filling) < fitting[-1] - shorter:
                break
            lengths = (length, *filling)
            times = min(int(left[n]) // needed for n, needed in Counter(lengths).items())
            for n in lengths:
                left[n] -= times
            plan.append((lengths, times))
    rest = [(length, int(left[length])) for length in range(capacity - 1, 0, -1) if left[length]]
    return plan + _best_fit(rest, capacity)


def _best_fit(rest: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over ``(length, count)``, moving equal pieces and equal sequences together."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, count in rest:
        while count:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                held = min(count, capacity // length)
                lengths, times = (length,) * held, count // held
                count -= times * held
            else:
                lengths, available = open_by_gap[gap].pop()
                times = min(available, count)
                if available > times:
                    open_by_gap[gap].append((lengths, available - times))
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                lengths, count = (*lengths, length), count - times
            open_by_gap.setdefault(capacity - sum(lengths), []).append((lengths, times))
    return [found for same in open_by_gap.values() for found in same]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(key, sequence, offset)`` in order of ``key``: the length and the first number of a run of places."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length << _RANK_BITS | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                  with_ids: bool = True, key: str = "doc_id") -> DataFrame:
    """Token pieces of every text of ``docs``, ready for :func:`pack_pieces`.

    Each text gets ``end_id`` after its ids. Longer ones are cut into pieces
    of ``capacity``, the first of which takes what is left over. A null text
    counts as empty and gives the end id alone; rows with equal or null keys
    are all cut. ``with_ids=False`` leaves out the ids themselves and keeps
    their checksums. Other columns of ``docs`` are dropped.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    own, length = ids[4 * start:4 * stop], stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None, part, seen[length]))
                    seen[length] += 1
                held += len(ids) if with_ids else 0
                if held > 1 << 24:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


_PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                           ("ids_crc32", pa.int64()), ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_PIECES_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES_ARROW)], schema=_PIECES_ARROW)


def pack_pieces(pieces: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and the offset that each one gets.

    The pieces are written to ``folder`` first, since their numbers must not
    change between the count and the placement. Returns ``(doc_id, piece,
    start, length, ids_crc32, ids, sequence_id, offset)``; the pieces of a
    sequence follow each other without gaps from offset 0.
    """
    pieces.write.parquet(folder)
    pieces = pieces.sparkSession.read.schema(_PIECES).parquet(folder)
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    by_length = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        by_length[row.length] = row.n
    places = _places(plan_sequences(by_length, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys = length.to_numpy(zero_copy_only=False) << _RANK_BITS | rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(places[:, 0], keys, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(places[run, 1] + keys - places[run, 0]), pa.array(places[run, 2])],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: each piece's checksum, sequence and offset."""
    pieces = cut_documents(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return pack_pieces(pieces, run_dir(spark, "packing")).drop("ids")

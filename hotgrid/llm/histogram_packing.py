"""Packing with hardly any padding: shortest pack first, on the counts of each length.

How many sequences the tokens fill is known once they are counted, so that many
packs are opened at the start. Lengths are placed longest first, each into the
packs that hold least. What doesn't fit any more is cut: its beginning fills
the pack, and the rest waits among the shorter lengths. A few last packs take
the tokens that fill no whole sequence; their sizes are powers of two, which
need no padding.

All packs with the same content are handled as one pattern with its count, so
the plan takes as long for a large corpus as for a small one. Documents find
their place by their number among all pieces of the same length.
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
from hotgrid.plans.gridjoin import is_small

CAPACITY = 1024
END_ID = 0
_BROADCAST_RANKS = 300_000
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                     ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])
_PLACED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def plan_packs(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces go: rows ``(length, start, rank, taken, sequence, offset)``, in this order.

    ``counts[n]`` is the number of pieces of length ``n``. From number ``rank``
    among them on, up to the next row with the same ``length`` and ``start``,
    each piece has ``taken`` tokens from ``start`` on in a sequence of its own,
    the first of them in ``sequence``.
    """
    total = int((counts * np.arange(len(counts))).sum())
    whole, rest = divmod(total, capacity)
    # Packs with the same content: the first sequence, how many, and where the next piece starts. By free tokens.
    packs: dict[int, list[tuple[int, int, int]]] = {free: [] for free in range(capacity + 1)}
    packs[capacity] = [(0, whole, 0)] if whole else []
    for i, size in enumerate(1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1):
        packs[size].append((whole + i, 1, 0))
    waiting: dict[int, list[tuple[int, int, int, int]]] = {n: [(n, 0, 0, int(c))] for n, c in enumerate(counts) if n and c}
    rows, free = [], capacity
    for length in range(capacity, 0, -1):
        for piece, start, rank, left in waiting.pop(length, ()):
            while left:
                while not packs[free]:
                    free -= 1
                sequence, alike, offset = packs[free].pop()
                taken, times = min(length, free), min(left, alike)
                rows.append((piece, start, rank, taken, sequence, offset))
                if alike > times:
                    packs[free].append((sequence + times, alike - times, offset))
                packs[free - taken].append((sequence, times, offset + taken))
                if length > taken:
                    waiting.setdefault(length - taken, []).append((piece, start + taken, rank, times))
                rank, left = rank + times, left - times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)


def find_places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(piece, start, taken, sequence, offset)`` arrays that together hold every part of every piece."""

    bits = int(plan[:, 0].max(initial=0)).bit_length()

    def key(length, start, rank):
        return (length << bits | start) << 63 - 2 * bits | rank

    keys, piece, start = key(plan[:, 0], plan[:, 1], plan[:, 2]), np.arange(len(length)), np.zeros(len(length), dtype=np.int64)
    while len(piece):
        row = np.searchsorted(keys, key(length[piece], start, rank[piece]), side="right") - 1
        taken = plan[row, 3]
        yield piece, start, taken, plan[row, 4] + rank[piece] - plan[row, 2], plan[row, 5]
        start = start + taken
        more = start < length[piece]
        piece, start = piece[more], start[more]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def encode_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                  key: str = "doc_id") -> DataFrame:
    """Token ids of every text of ``docs`` and ``end_id``, in pieces of ``capacity`` and one with what is left.

    A null text counts as empty and gives the end id alone. Rows with equal or
    null keys are all kept. Other columns of ``docs`` are dropped. ``nth``
    numbers the pieces of a length within their task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for start in range(0, len(ids), 4 * capacity):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, start // 4, length, len(ids) // 4, own, part, seen[length]))
                    seen[length] += 1
                held += len(ids)
                if held > 1 << 24:
                    yield _batch(rows, _PIECES)
                    rows, held = [], 0
            yield _batch(rows, _PIECES)

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, part int, nth bigint")


def pack_shortest_first(pieces: DataFrame, folder: str, capacity: int = CAPACITY, with_ids: bool = True,
                        broadcast_ranks: int = _BROADCAST_RANKS) -> DataFrame:
    """Pack the pieces of :func:`encode_pieces`; no two parts overlap, and no sequence has a gap.

    The pieces are written to ``folder`` first, since their numbers must not
    change between the count and the placement. Returns ``(doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset, ids)``, one row for
    each part of a document that lies in a sequence; ``with_ids=False`` leaves
    ``ids`` null. Without pieces there are no rows.
    """
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = pieces.sparkSession.read.parquet(folder)
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).checkpoint()
    by_length = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        by_length[row.length] = row.n
    plan = plan_packs(by_length, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            doc_id, begin, tokens, ids = (batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))
            rows = []
            for found in find_places(plan, length, rank):
                for i, start, taken, sequence, offset in zip(*(x.tolist() for x in found)):
                    own = ids[i][4 * start:4 * (start + taken)]
                    rows.append((doc_id[i], begin[i] + start, taken, zlib.crc32(own), tokens[i], sequence, offset,
                                 own if with_ids else None))
            yield _batch(rows, _PLACED)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if is_small(counts, broadcast_ranks):
        before = F.broadcast(before)
    ranked = pieces.join(before, ["part", "length"]).select("doc_id", "start", "length", "doc_tokens", "ids",
                                                            (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint, ids binary")


def tightly_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, cut where it saves padding: each part's checksum and place."""
    pieces = encode_pieces(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return pack_shortest_first(pieces, run_dir(spark, "tight-packing"), with_ids=False).drop("ids")

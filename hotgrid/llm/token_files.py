"""Token-id files that readers can open in the middle.

A file holds one zstandard frame per document and ends in a seek table in the
public seekable zstandard format: a skippable frame with each frame's
compressed size, its size in bytes and the low half of its XXH64 checksum.
A reader takes the table from the end of the file and then fetches and
decompresses only the documents it wants. Ids are stored in the smallest of
2 or 4 bytes that the vocabulary needs.

An index table lists the file and frame of every document. It only names files
whose task succeeded: a repeated or lost task leaves at most an unlisted file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.jobs import run_dir
from hotgrid.llm.texts import read_documents, tokenizer_file
from hotgrid.llm.token_ids import word_encoder

END_ID = 2
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")  # skippable frame: magic, size
_FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic
_WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_INDEX = "doc_id bigint, file string, frame bigint, first_id bigint, before bigint, n_tokens bigint"
_READ_AHEAD = 1 << 20  # bytes fetched at once when documents are read in a row
_ROWS_OUT = 256  # documents whose ids are held at once


class FrameWriter:
    """Writes frames and, on ``finish``, the seek table."""

    def __init__(self, out, level: int = 3):
        self._out = out
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._entries: list[tuple[int, int, int]] = []

    def add(self, data: bytes) -> None:
        packed = self._compress(data)
        self._out.write(packed)
        self._entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = np.array(self._entries, dtype=_ENTRY).tobytes()
        self._out.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table) + _FOOTER.size))
        self._out.write(table + _FOOTER.pack(len(self._entries), _WITH_CHECKSUMS, _SEEKABLE_MAGIC))


class FrameReader:
    """Random access to the frames of a seekable file.

    ``ahead`` is the least number of bytes fetched at once: 0 for a few
    scattered documents, more to read many in a row.
    """

    def __init__(self, file, ahead: int = 0):
        self._file = file
        self._ahead = ahead
        self._block, self._block_start = b"", 0
        size = file.size()
        frames, descriptor, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE_MAGIC or descriptor != _WITH_CHECKSUMS:
            raise ValueError("the file does not end in a seek table with checksums")
        table = self._read(size - _FOOTER.size - frames * _ENTRY.itemsize, frames * _ENTRY.itemsize)
        self._entries = np.frombuffer(table, dtype=_ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self._decompress = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self._entries)

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def frame(self, number: int) -> bytes:
        """The content of one frame, checked against its checksum."""
        packed, size, checksum = (int(v) for v in self._entries[number])
        start = int(self._starts[number])
        at = start - self._block_start
        if at < 0 or at + packed > len(self._block):
            self._block, self._block_start, at = self._read(start, max(packed, self._ahead)), start, 0
        data = self._decompress(self._block[at:at + packed], max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} does not match its checksum")
        return data


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      files: int | None = None, key: str = "doc_id") -> DataFrame:
    """Write the token ids of every text of ``docs`` and return the index of the files.

    Documents are written in ascending order of ``key``, each followed by
    ``end_id``; ``folder`` must be new and on storage that all machines share.
    A null text counts as empty, a null key comes before all others, and rows
    with equal keys are all written. ``files`` defaults to the session's number
    of shuffle partitions. Other columns of ``docs`` are not written. The index
    has a row per document: ``(doc_id, file, frame, first_id, before, n_tokens)``,
    where ``first_id`` is the first document of the file and ``before`` counts
    the ids that precede the document in it.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        end = end_id.to_bytes(width, "little")
        system, path = _open_folder(folder)
        name, rows, writer = f"{uuid.uuid4().hex}.u{width}.zst", [], None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                    writer, first_id = FrameWriter(out), doc_id
                data = np.frombuffer(encoder.encode(text.as_py()), dtype="<u4").astype(f"<u{width}").tobytes() + end
                writer.add(data)
                rows.append((doc_id, len(data) // width))
        if writer is not None:
            writer.finish()
            out.close()
            ids, tokens = zip(*rows)
            n, tokens = len(rows), np.array(tokens, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * n), pa.array(np.arange(n)), pa.array([first_id] * n, pa.int64()),
                 pa.array(np.cumsum(tokens) - tokens), pa.array(tokens)],
                names=["doc_id", "file", "frame", "first_id", "before", "n_tokens"])

    ordered = (docs.select(F.col(key).cast("bigint").alias("doc_id"), "text")
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id"))
    index = f"{folder}/index"
    ordered.mapInArrow(write, _INDEX).write.parquet(index)
    return spark.read.schema(_INDEX).parquet(index)


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The rows of ``index`` with ``ids``, read from the files in ``folder``.

    ``index`` is the index of :func:`write_token_files` or some of its rows;
    only their frames are fetched. ``ids`` are little-endian unsigned 32-bit
    integers, the end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        opened, reader, width = None, None, 4
        for batch in batches:
            for part in (batch.slice(i, _ROWS_OUT) for i in range(0, len(batch), _ROWS_OUT)):
                ids = []
                for name, frame in zip(part.column("file").to_pylist(), part.column("frame").to_pylist()):
                    if name != opened:
                        opened, width = name, int(name.split(".")[-2][1:])
                        reader = FrameReader(system.open_input_file(f"{path}/{name}"), _READ_AHEAD)
                    ids.append(np.frombuffer(reader.frame(frame), dtype=f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 names=[*part.schema.names, "ids"])

    files = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = index.repartitionByRange(files, "first_id", "file").sortWithinPartitions("file", "frame")
    return rows.mapInArrow(read, f"{_INDEX}, ids binary")


def file_starts(index: DataFrame) -> DataFrame:
    """``(file, file_start)``: how many ids the files before this one hold. One row per file."""
    files = index.groupBy("file", "first_id").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and read every one back from the files.

    ``(doc_id, start, n_tokens, ids_crc32)`` per document: its place in the
    sequence of all ids, its length and the checksum of its ids.
    """
    folder = run_dir(spark, "token-files")
    index = write_token_files(read_documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    # There are no more files than shuffle partitions, so their starts are small.
    return (read_token_files(index, folder).join(F.broadcast(file_starts(index)), "file")
            .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"),
                    (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))

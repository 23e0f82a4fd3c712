"""Reading the corpus tables and running vectorised code over whole texts."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.tables import table_path


_AT_ONCE = 256  # texts that are Python strings at the same time


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table; columns a plan does not use are not read."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, quality, toxic)`` for the labelled part of the documents."""
    return spark.read.parquet(table_path(tables_dir, "labels"))


def per_array(compute: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to short Arrow arrays of a column's values.

    Only this column travels to Python; the other columns of a row stay in
    the JVM. The function is marked non-deterministic so that a filter on its
    result does not make Spark evaluate it twice.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = range(0, max(len(batch), 1), _AT_ONCE)
            yield pa.concat_arrays([compute(batch.slice(i, _AT_ONCE)) for i in parts])
        pa.default_memory_pool().release_unused()  # workers stay alive for later tasks

    return F.arrow_udf(run, returns).asNondeterministic()


def per_text(compute: Callable[[list[str | None]], pa.Array], returns: str) -> Callable[[Column], Column]:
    """Like :func:`per_array`, for a ``compute`` that takes whole texts as Python strings."""
    return per_array(lambda texts: compute(texts.to_pylist()), returns)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with a number, such that ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in itertools.chain([base], (f"{base}_{i}" for i in itertools.count(1))) if n.lower() not in taken)


def with_result(df: DataFrame, result: Column, name: str = "result") -> tuple[DataFrame, str]:
    """``df`` with ``result`` under a name that clashes with none of its columns, and that name."""
    name = free_name(df, name)
    return df.withColumn(name, result), name


def id_remainder(key: str, buckets: int) -> Column:
    """CRC-32 of the id written as text, modulo ``buckets``: a fixed split of the documents."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets

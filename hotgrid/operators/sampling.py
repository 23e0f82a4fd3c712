"""Uniform random samples of rows, of an exact size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_position() -> list[Column]:
    """What tells the rows of a Parquet table apart however its files are split into tasks."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def sample_rows(df: DataFrame, k: int, seed: int = 42, row_id: list[Column] | None = None) -> DataFrame:
    """``min(k, rows)`` rows drawn uniformly without replacement; the same seed gives the same rows.

    Every row gets a uniform key, hashed from ``row_id`` and the seed; the
    sample is the ``k`` smallest keys. Without ``row_id`` a row is known by its
    place in the partitions of ``df``; for a table on disk :func:`file_position`
    does not depend on them. A first filter keeps only keys below a bound that holds at least
    ``k`` rows with overwhelming probability (checked, with a fallback), so
    the final top-k cut sees about ``k`` rows rather than the whole table.
    """
    n = df.count()
    if n <= k:
        return df
    hashed = F.xxhash64(*(row_id or [F.monotonically_increasing_id()]), F.lit(seed))
    keyed = df.withColumn("__u", F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53)))
    bound = min(1.0, (k + 8.0 * math.sqrt(k) + 64.0) / n)
    candidates = keyed.where(F.col("__u") < bound)
    if candidates.count() < k:
        candidates = keyed
    return candidates.orderBy("__u").limit(k).drop("__u")

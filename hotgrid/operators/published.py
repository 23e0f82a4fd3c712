"""Daily zone counts that are published once and corrected when late trips arrive.

A day's counts lie in a folder of their own, and beside them the later versions
of that day, each named by the time up to which trips had been received. A
correction starts from the counts before it, never from a half-finished
version, and writes only days whose counts change. It can therefore be stopped
and run again, and once finished it has nothing left to write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.zones import daily_zone_counts
from hotgrid.sources.versioned import folder_exists

SCHEMA = "rectangle string, count bigint, day date, received_until bigint"


def _micros(moment: datetime) -> int:
    """``moment``, which has a time zone, in microseconds since 1970."""
    return round(moment.timestamp() * 1_000_000)


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(folder) if folder_exists(spark, folder) else spark.createDataFrame([], SCHEMA)


def read_counts(spark: SparkSession, folder: str, received_until: datetime | None = None) -> DataFrame:
    """``(rectangle, day, count)`` as they stood with the trips received before ``received_until``, or as they stand now."""
    rows = _versions(spark, folder)
    if received_until is not None:
        rows = rows.where(F.col("received_until") <= _micros(received_until))
    # One row per day and version.
    last = rows.groupBy("day").agg(F.max("received_until").alias("received_until"))
    return rows.join(last, ["day", "received_until"]).select("rectangle", "day", "count")


def _write(counts: DataFrame, folder: str, received_until: datetime) -> None:
    """Add a version of each day in ``counts``; days that have this version already stay as they are."""
    until = _micros(received_until)
    done = _versions(counts.sparkSession, folder).where(F.col("received_until") == until).select("day").distinct()
    missing = counts.join(done, "day", "left_anti").checkpoint()
    if not missing.isEmpty():
        # Dynamic overwriting moves each finished day into place as a whole.
        (missing.select("rectangle", "count", "day", F.lit(until).alias("received_until")).repartition("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "received_until").parquet(folder))


def _counts(trips: DataFrame, zones: DataFrame, before_day: str) -> DataFrame:
    return daily_zone_counts(trips.where(F.col("ts") < F.lit(before_day).cast("timestamp_ntz")), zones)


def publish(trips: DataFrame, zones: DataFrame, folder: str, received_until: datetime, before_day: str) -> None:
    """Publish the counts of days before ``before_day`` from trips received before ``received_until``.

    ``trips`` are typed records with ``ts``, ``x``, ``y`` and ``received_at``.
    """
    _write(_counts(trips.where(F.col("received_at") < F.lit(received_until)), zones, before_day), folder, received_until)


def correct(trips: DataFrame, zones: DataFrame, folder: str, received_from: datetime, received_until: datetime,
            before_day: str) -> DataFrame:
    """Add the trips received from ``received_from`` to before ``received_until`` to the published counts.

    Returns ``(rectangle, day, old_count, new_count)`` for every count that changed.
    """
    late = trips.where((F.col("received_at") >= F.lit(received_from)) & (F.col("received_at") < F.lit(received_until)))
    added = _counts(late, zones, before_day).withColumnRenamed("count", "added").checkpoint()
    before = read_counts(trips.sparkSession, folder, received_from)
    changed_days = added.select("day").distinct()
    new = (before.join(changed_days, "day", "left_semi").join(added, ["rectangle", "day"], "full")
           .select("rectangle", "day", F.coalesce("count", F.lit(0)).alias("old_count"),
                   (F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("new_count"))).checkpoint()
    _write(new.select("rectangle", "day", F.col("new_count").alias("count")), folder, received_until)
    return new.where("new_count != old_count")

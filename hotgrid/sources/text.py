"""Readers for headerless delimited text files of points, rectangles and trips.

Point and rectangle files hold one geometry per line in the first
tab-separated field (``x,y`` or ``x1,y1,x2,y2``); trip files are
``;``-separated records whose second field is the pickup time and whose
sixth is the pickup point ``(x,y)``. Fields beyond those read are dropped by
the declared schema. The typed result has the same columns as the Parquet
readers, with a row number from the file in place of a stored id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.typed import type_points, type_rectangles, type_trips

TRIP_FIELDS = "f0 string, pickup_time string, f2 string, f3 string, f4 string, pickup_point string"


def _lines(spark: SparkSession, path: str, schema: str, sep: str) -> DataFrame:
    return (spark.read.schema(schema).option("sep", sep).option("header", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def _numbered(df: DataFrame, id_col: str) -> DataFrame:
    # A unique row number without a shuffle; not consecutive across partitions.
    return df.withColumn(id_col, F.monotonically_increasing_id())


def read_point_file(spark: SparkSession, path: str, id_col: str = "point_id") -> DataFrame:
    """``(point_id, point, x, y)`` from a tab-separated point file."""
    return type_points(_numbered(_lines(spark, path, "point string", "\t"), id_col), id_col)


def read_rectangle_file(spark: SparkSession, path: str, id_col: str = "rect_id") -> DataFrame:
    """``(rect_id, rectangle, x1, y1, x2, y2)`` from a tab-separated rectangle file."""
    return type_rectangles(_numbered(_lines(spark, path, "rectangle string", "\t"), id_col), id_col)


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """``(trip_id, ts, x, y)`` from a ``;``-separated trip file; ``trip_id`` is a row number."""
    raw = _numbered(_lines(spark, path, TRIP_FIELDS, ";"), "trip_id")
    return type_trips(raw, "trip_id").select("trip_id", "ts", "x", "y")


def read_pickup_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``(trip_id, pickup_time, pickup_point)`` records of a ``;``-separated trip file."""
    return _numbered(_lines(spark, path, TRIP_FIELDS, ";"), "trip_id").select("trip_id", "pickup_time", "pickup_point")

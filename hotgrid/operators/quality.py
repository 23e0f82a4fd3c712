"""Data-quality audits: re-delivered trips, unusable geometry, unusable trip records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.tables import read_table
from hotgrid.sources.typed import type_points, type_rectangles, type_trips


def trip_duplicates(raw_trips: DataFrame) -> DataFrame:
    """``(trip_id, copies)`` for trip numbers found on two or more rows.

    A plain aggregation: partial counts are combined on the map side, so a
    trip delivered very many times costs one row per task, not one per copy.
    """
    return (raw_trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def text_reason(text: str) -> F.Column:
    """Why a geometry text is unusable: 'null', 'empty' (blank) or 'malformed'."""
    return (F.when(F.col(text).isNull(), F.lit("null"))
            .when(F.col(text).rlike(r"^\s*$"), F.lit("empty"))
            .otherwise(F.lit("malformed")))


def invalid_geometry(typed_rows: DataFrame, source: str, id_col: str, text: str, first_coord: str) -> DataFrame:
    """``(source, row_id, text, reason)`` for the rows of one typed table whose geometry is unusable."""
    return (typed_rows.where(F.col(first_coord).isNull())
            .select(F.lit(source).alias("source"), F.col(id_col).cast("long").alias("row_id"),
                    F.col(text).alias("text"), text_reason(text).alias("reason")))


def validate_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable rows of the four geometry tables, one union of four filtered scans."""
    parts = [
        invalid_geometry(type_points(read_table(spark, tables_dir, "area_points"), "point_id"),
                         "area_points", "point_id", "point", "x"),
        invalid_geometry(type_points(read_table(spark, tables_dir, "site_points"), "site_id"),
                         "site_points", "site_id", "point", "x"),
        invalid_geometry(type_rectangles(read_table(spark, tables_dir, "area_rects"), "rect_id"),
                         "area_rects", "rect_id", "rectangle", "x1"),
        invalid_geometry(type_rectangles(read_table(spark, tables_dir, "zone_rects"), "zone_id"),
                         "zone_rects", "zone_id", "rectangle", "x1"),
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_trips(raw_trips: DataFrame) -> DataFrame:
    """``(trip_id, pickup_time, pickup_point, reason)`` for records with unusable pickup or time.

    ``reason`` is 'point', 'time' or 'point,time'.
    """
    typed = type_trips(raw_trips, "trip_id")
    reason = quarantine_reason(F.col("x").isNull(), F.col("ts").isNull())
    return (typed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("trip_id", "pickup_time", "pickup_point", "reason"))


def quarantine_reason(bad_point, bad_time):
    """'point', 'time', 'point,time', or NULL for a usable record."""
    return (F.when(bad_point & bad_time, F.lit("point,time"))
            .when(bad_point, F.lit("point"))
            .when(bad_time, F.lit("time")))

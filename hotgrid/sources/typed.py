"""Typed views of the raw tables: parsed coordinates and times next to the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.geometry import parse_time, strip_parentheses, with_point, with_rectangle
from hotgrid.sources.tables import read_table


def type_points(raw: DataFrame, id_col: str, text_col: str = "point") -> DataFrame:
    """``(id, point, x, y)``: one row per raw row, coordinates NULL when unusable."""
    return with_point(raw.select(id_col, text_col), text_col)


def type_rectangles(raw: DataFrame, id_col: str, text_col: str = "rectangle") -> DataFrame:
    """``(id, rectangle, x1, y1, x2, y2)`` with corners as written, NULL when unusable."""
    return with_rectangle(raw.select(id_col, text_col), text_col)


def type_pickups(raw: DataFrame, *keep: str) -> DataFrame:
    """Trip records with ``point`` (parentheses removed) and parsed ``x``, ``y``."""
    df = raw.select(*keep, "pickup_point").withColumn("point", strip_parentheses("pickup_point"))
    return with_point(df, "pickup_point", pickup=True)


def with_pickup(raw: DataFrame) -> DataFrame:
    """Trip records with all their fields and the parsed ``x`` and ``y`` of the pickup point."""
    return with_point(raw, "pickup_point", pickup=True)


def type_trips(raw: DataFrame, *keep: str) -> DataFrame:
    """Trip records typed to ``ts`` (pickup time), ``x`` and ``y`` (pickup point)."""
    df = raw.select(*keep, "pickup_time", "pickup_point")
    return with_point(df, "pickup_point", pickup=True, extra={"ts": parse_time("pickup_time")})


def type_dropoffs(raw: DataFrame, *keep: str) -> DataFrame:
    """Trip records typed to ``ts`` (dropoff time), ``x`` and ``y`` (dropoff point), by the pickup rules."""
    df = raw.select(*keep, "dropoff_time", "dropoff_point")
    return with_point(df, "dropoff_point", pickup=True, extra={"ts": parse_time("dropoff_time")})


def read_points(spark: SparkSession, tables_dir: str, table: str = "area_points") -> DataFrame:
    """Typed point table: ``(point_id|site_id, point, x, y)``."""
    id_col = "site_id" if table == "site_points" else "point_id"
    return type_points(read_table(spark, tables_dir, table, [id_col, "point"]), id_col)


def read_rectangles(spark: SparkSession, tables_dir: str, table: str = "area_rects") -> DataFrame:
    """Typed rectangle table: ``(rect_id|zone_id, rectangle, x1, y1, x2, y2)``."""
    id_col = "zone_id" if table == "zone_rects" else "rect_id"
    return type_rectangles(read_table(spark, tables_dir, table, [id_col, "rectangle"]), id_col)


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, ts, x, y)`` for every trip record, re-delivered copies included.

    Only the pickup time and pickup point fields are read.
    """
    raw = read_table(spark, tables_dir, "taxi_trips", ["trip_id", "pickup_time", "pickup_point"])
    return type_trips(raw, "trip_id").select("trip_id", "ts", "x", "y")


def usable_trips(trips: DataFrame) -> DataFrame:
    """Trip rows whose pickup point and pickup time are both usable."""
    return trips.where(F.col("x").isNotNull() & F.col("ts").isNotNull())

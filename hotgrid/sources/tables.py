"""Readers for the five raw tables, always with a declared schema.

Geometry and times arrive as text. The readers only select the columns a job
needs, so the Parquet scan prunes everything else, and they never infer a
schema. Typing happens in :mod:`hotgrid.sources.typed`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TAXI_TRIPS_SCHEMA = (
    "trip_id bigint, vendor string, medallion string, pickup_time string, "
    "dropoff_time string, passenger_count int, trip_distance double, "
    "pickup_point string, dropoff_point string, fare_amount double, "
    "payment_type string, received_at timestamp"
)
ZONE_RECTS_SCHEMA = "zone_id bigint, rectangle string"
AREA_POINTS_SCHEMA = "point_id bigint, point string"
AREA_RECTS_SCHEMA = "rect_id bigint, rectangle string"
SITE_POINTS_SCHEMA = "site_id bigint, point string"

SCHEMAS = {
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "zone_rects": ZONE_RECTS_SCHEMA,
    "area_points": AREA_POINTS_SCHEMA,
    "area_rects": AREA_RECTS_SCHEMA,
    "site_points": SITE_POINTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read raw table ``name`` with its declared schema, keeping only ``columns``.

    A declared schema that names a subset of the stored columns makes the
    scan read only that subset.
    """
    schema = SCHEMAS[name]
    if columns is not None:
        fields = dict(f.strip().split(" ", 1) for f in schema.split(","))
        schema = ", ".join(f"{c} {fields[c]}" for c in columns)
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))

"""The typed trips table: load, quarantine and merge of raw trip records.

A raw record is usable when its pickup point and pickup time are usable.
Usable records are typed (times to timestamps without zone, points to
coordinates) and keyed by ``trip_id``; re-delivered copies are identical and
collapse to one row. Records with an unusable pickup point or time go to a
quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.geometry import parse_once, parse_time, point_parts, strip_parentheses, with_point_values
from hotgrid.operators.quality import quarantine_reason
from hotgrid.plans.gridjoin import is_small
from hotgrid.sources import versioned
from hotgrid.sources.typed import type_trips

TYPED_TRIPS_SCHEMA = (
    "trip_id bigint, vendor string, medallion string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "passenger_count int, trip_distance double, pickup_x double, pickup_y double, dropoff_x double, "
    "dropoff_y double, fare_amount double, payment_type string, received_at timestamp"
)
TYPED_TRIPS_COLUMNS = [f.strip().split(" ")[0] for f in TYPED_TRIPS_SCHEMA.split(",")]
QUARANTINE_SCHEMA = "trip_id bigint, pickup_time string, pickup_point string, reason string"

# Parsed text of either end of a trip, and the columns of its coordinates.
_ENDS = {"__pickup": ("pickup_x", "pickup_y"), "__dropoff": ("dropoff_x", "dropoff_y")}


def type_records(raw: DataFrame) -> DataFrame:
    """Raw records with every typed column added, parsed once per row, plus ``reason`` (NULL when usable)."""
    parsed = parse_once(raw, {"__pickup": point_parts(strip_parentheses("pickup_point")),
                              "__dropoff": point_parts(strip_parentheses("dropoff_point")),
                              "pickup_ts": parse_time("pickup_time"), "dropoff_ts": parse_time("dropoff_time")})
    typed = with_point_values(parsed, _ENDS)
    return typed.withColumn("reason", quarantine_reason(F.col("pickup_x").isNull(), F.col("pickup_ts").isNull()))


def type_ends(raw: DataFrame) -> DataFrame:
    """``(pickup_x, pickup_y, dropoff_x, dropoff_y)`` of raw records; no other field is read."""
    parsed = parse_once(raw.select("pickup_point", "dropoff_point"),
                        {"__pickup": point_parts(strip_parentheses("pickup_point")),
                         "__dropoff": point_parts(strip_parentheses("dropoff_point"))})
    typed = with_point_values(parsed, _ENDS)
    return typed.select("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")


def typed_trips(raw: DataFrame) -> DataFrame:
    """One typed row per distinct ``trip_id`` among usable records."""
    return _once(_usable(type_records(raw)))


def _usable(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNull()).select(*TYPED_TRIPS_COLUMNS)


def _once(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``. Copies are few, so rows are sorted only after the shuffle, not before it too."""
    return trips.repartition("trip_id").dropDuplicates(["trip_id"])


def _unusable(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select("trip_id", "pickup_time", "pickup_point", "reason")


def quarantined(raw: DataFrame) -> DataFrame:
    """``(trip_id, pickup_time, pickup_point, reason)`` for every unusable record, copies included."""
    pickups = type_trips(raw, "trip_id")
    return _unusable(pickups.withColumn("reason", quarantine_reason(F.col("x").isNull(), F.col("ts").isNull())))


def ingest(raw: DataFrame, table: str, quarantine: str) -> int:
    """Replace the typed trips table with the typed records of ``raw``; returns the committed version.

    Both the table and the quarantine are versioned folders: the new versions
    replace the earlier ones for readers, and nothing is deleted.
    """
    versioned.commit(quarantined(raw), quarantine)
    return versioned.commit(typed_trips(raw), table)


# Largest batch, in trip ids, whose keys are broadcast to the merge instead of shuffling the table.
BROADCAST_KEYS = 1_000_000


def merge(current: DataFrame, batch: DataFrame, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Typed table after merging the typed ``batch``: new trips inserted, existing ones replaced.

    When the batch's keys are provably few (a bounded count), they are
    broadcast, so the existing table is filtered where it lies instead of
    being shuffled by ``trip_id``.
    """
    keys = batch.select("trip_id")
    if is_small(keys, broadcast_keys):
        keys = F.broadcast(keys)
    return current.join(keys, on="trip_id", how="left_anti").unionByName(batch)


def upsert(raw_batch: DataFrame, table: str, quarantine: str) -> int:
    """Merge a raw batch into the typed trips table by ``trip_id``; returns the committed version.

    The merged table is written as a new version, so a stopped merge leaves
    the previous version as the table, and rerunning the same batch produces
    the same content. The quarantine gathers the unusable records of all
    batches, each distinct one once. The batch is parsed once, into a
    checkpoint. The first batch of a table has no trips to look for.
    """
    spark = raw_batch.sparkSession
    records = type_records(raw_batch).select(*TYPED_TRIPS_COLUMNS, "pickup_time", "pickup_point", "reason").checkpoint()
    earlier = versioned.read_latest(spark, quarantine, QUARANTINE_SCHEMA)
    versioned.commit(earlier.unionByName(_unusable(records)).distinct(), quarantine)
    trips = _once(_usable(records))
    if versioned.committed_versions(spark, table):
        trips = merge(versioned.read_latest(spark, table, TYPED_TRIPS_SCHEMA), trips)
    return versioned.commit(trips, table)

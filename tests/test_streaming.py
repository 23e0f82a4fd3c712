"""Stream jobs over a feed filled in two steps, with a stop and restart in between."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

from hotgrid.operators.trips import quarantined
from hotgrid.sources import versioned
from hotgrid.sources.tables import TAXI_TRIPS_SCHEMA
from hotgrid.sources.typed import type_rectangles
from hotgrid.streaming import trips as streams


def _record(trip_id, pickup_time, point, received):
    # A made-up trip record; only the fields the jobs read are filled in.
    return (trip_id, "CXT", "M00001", pickup_time, None, 1, 1.0, point, None, 5.0, "cash", received)


FIRST = [
    _record(1, "2009-01-15 10:00:00", "(-73.985,40.755)", datetime(2009, 1, 15, 11)),
    _record(2, "2009-01-15 11:00:00", "(-73.985,40.755)", datetime(2009, 1, 15, 12)),
    _record(3, "bad time", "(-73.985,40.755)", datetime(2009, 1, 15, 12)),
]
# The second file re-delivers trip 2 (an exact copy) and brings a record 20 days late.
SECOND = [
    _record(2, "2009-01-15 11:00:00", "(-73.985,40.755)", datetime(2009, 1, 15, 12)),
    _record(4, "2009-01-16 09:00:00", "(-73.975,40.755)", datetime(2009, 1, 16, 10)),
    _record(5, "2009-01-15 09:30:00", "(-73.986,40.756)", datetime(2009, 2, 4, 10)),
]


def _run(spark, start, files=(FIRST, SECOND)):
    root = tempfile.mkdtemp(prefix="hotgrid-stream-")
    feed = os.path.join(root, "feed")
    for rows in files:
        spark.createDataFrame(rows, TAXI_TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        for query in start(streams.trip_feed(spark, feed), root):
            query.awaitTermination()
    return root


def test_ingest_keeps_each_trip_once_across_restarts(spark):
    root = _run(spark, lambda feed, root: streams.start_ingest(
        feed, f"{root}/trips", f"{root}/bad", f"{root}/ckpt", available_now=True))
    ids = Counter(r.trip_id for r in streams.read_ingested(spark, f"{root}/trips").collect())
    assert ids == Counter({1: 1, 2: 1, 4: 1, 5: 1})
    bad = [(r.trip_id, r.reason) for r in spark.read.parquet(f"{root}/bad").collect()]
    assert bad == [(3, "time")]


def test_cell_counts_are_exact_after_restart(spark):
    root = _run(spark, lambda feed, root: [streams.start_cell_counts(
        feed, f"{root}/cells", f"{root}/ckpt", available_now=True)])
    cube = {(r.x, r.y, r.z): r["count"] for r in
            versioned.read_latest(spark, f"{root}/cells", "x bigint, y bigint, z bigint, count bigint").collect()}
    # Copies count as separate records; the late record counts in its own cell.
    assert cube == {(-7399, 4075, 15): 4, (-7398, 4075, 16): 1}


def test_daily_zone_counts_take_late_records(spark):
    zones = type_rectangles(spark.createDataFrame([(1, "-74.0,40.7,-73.9,40.8"), (2, "-74.0,40.7,-73.9,40.8")],
                                                  "zone_id long, rectangle string"), "zone_id")
    root = _run(spark, lambda feed, root: [streams.start_daily_zone_counts(
        feed, zones, f"{root}/daily", f"{root}/ckpt", available_now=True)])
    got = {(r.rectangle, str(r.day)): r["count"] for r in
           versioned.read_latest(spark, f"{root}/daily", "rectangle string, day date, count bigint").collect()}
    # The zone is listed twice, so every pickup counts twice.
    assert got == {("-74.0,40.7,-73.9,40.8", "2009-01-15"): 8, ("-74.0,40.7,-73.9,40.8", "2009-01-16"): 2}


def test_ingest_keeps_files_that_arrive_out_of_order(spark):
    # Made-up trips: the second file is weeks older than the first, and repeats one of its trips.
    new = [_record(1, "2009-02-20 10:00:00", "(-73.985,40.755)", datetime(2009, 2, 20, 11))]
    old = [_record(2, "2009-01-10 10:00:00", "(-73.985,40.755)", datetime(2009, 1, 10, 11)), *new]
    root = _run(spark, lambda feed, root: streams.start_ingest(
        feed, f"{root}/trips", f"{root}/quarantine", f"{root}/checkpoint", available_now=True), (new, old))
    assert sorted(r.trip_id for r in streams.read_ingested(spark, f"{root}/trips").collect()) == [1, 2]


def test_daily_counts_take_any_delay_and_survive_a_pickup_far_ahead(spark):
    # Made-up trips: one is dated 2090, and the next file brings one exactly 31 days late and one later still.
    first = [_record(1, "2009-02-01 10:00:00", "(-73.985,40.755)", datetime(2009, 2, 1, 11)),
             _record(2, "2090-01-01 10:00:00", "(-73.985,40.755)", datetime(2009, 2, 1, 12))]
    second = [_record(3, "2009-01-01 10:00:00", "(-73.985,40.755)", datetime(2009, 2, 2, 11)),
              _record(4, "2008-06-01 10:00:00", "(-73.985,40.755)", datetime(2009, 2, 2, 12))]
    zones = type_rectangles(spark.createDataFrame([(1, "-74,40,-73,41")], "zone_id bigint, rectangle string"), "zone_id")
    root = _run(spark, lambda feed, root: [streams.start_daily_zone_counts(
        feed, zones, f"{root}/counts", f"{root}/checkpoint", available_now=True)], (first, second))
    rows = versioned.read_latest(spark, f"{root}/counts", "rectangle string, day date, count bigint").collect()
    assert sorted((str(r.day), r["count"]) for r in rows) == [
        ("2008-06-01", 1), ("2009-01-01", 1), ("2009-02-01", 1), ("2090-01-01", 1)]


def test_quarantine_reads_only_the_pickup_fields(spark):
    raw = spark.createDataFrame(FIRST, TAXI_TRIPS_SCHEMA)
    root = tempfile.mkdtemp(prefix="hotgrid-stream-")
    raw.write.parquet(f"{root}/trips")
    bad = quarantined(spark.read.schema(TAXI_TRIPS_SCHEMA).parquet(f"{root}/trips"))
    assert "dropoff" not in bad._jdf.queryExecution().executedPlan().toString()
    assert [(r.trip_id, r.reason) for r in bad.collect()] == [(3, "time")]


def test_running_counts_keep_their_state_in_few_parts(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        root = _run(spark, lambda feed, root: [streams.start_cell_counts(
            feed, f"{root}/cells", f"{root}/ckpt", available_now=True)])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [name for name in os.listdir(f"{root}/ckpt/state/0") if name.isdigit()]
    assert len(parts) == streams.STATE_PARTS

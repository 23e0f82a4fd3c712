"""Stored tables that are pruned, corrected and replaced: trips by map tile, published daily counts."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hotgrid import jobs
from hotgrid.operators import published, tiles
from hotgrid.sources.tables import read_table
from hotgrid.sources.typed import read_rectangles, type_trips, with_pickup


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="hotgrid-test-"), name)


def _files(folder: str) -> set[str]:
    return set(glob.glob(f"{folder}/**/*.parquet", recursive=True))


WINDOWS = [(-74.0, 40.7, -73.9, 40.8), (-73.794512, 40.656318, -73.794512, 40.656318), (10.0, 10.0, 11.0, 11.0), (-180, -90, 180, 90)]


@pytest.fixture(scope="module")
def store(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "taxi_trips")
    folder = _scratch("tiled")
    return raw, folder, tiles.write_tiled(raw, folder).collect()


@pytest.mark.parametrize("window", WINDOWS)
def test_window_reads_only_its_tiles(spark, store, window):
    raw, folder, listed = store
    west, south, east, north = window
    found = tiles.trips_in_window(spark, folder, window)
    expected = (with_pickup(raw).where(F.col("x").between(max(west, -180), min(east, 180)) & F.col("y").between(south, north))
                .dropDuplicates(["trip_id"]))
    assert found.columns == [*raw.columns, "x", "y"]
    assert sorted(map(tuple, found.drop("received_at").collect()), key=str) == sorted(
        map(tuple, expected.drop("received_at").collect()), key=str)
    met = sum(t.west <= east and t.west + t.side > west and t.south <= north and t.south + t.side > south for t in listed)
    read = {os.path.basename(os.path.dirname(row[0])) for row in found.select("_metadata.file_path").distinct().collect()}
    assert len(read) <= met
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and ("tile" in plan.split("PartitionFilters: [")[1].split("]")[0] or not met)


def test_busy_tiles_get_several_files(spark, data_root, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_FILE", 20)
    raw, folder = read_table(spark, os.path.join(data_root, "sf0.001"), "taxi_trips"), _scratch("tiled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join such small files
    try:
        tiles.write_tiled(raw, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_tile = {}
    for path in _files(f"{folder}/trips"):
        by_tile.setdefault(os.path.dirname(path), []).append(path)
    assert max(map(len, by_tile.values())) > 1


def test_a_new_store_replaces_the_earlier_one(spark, data_root):
    raw, folder = read_table(spark, os.path.join(data_root, "sf0.001"), "taxi_trips"), _scratch("tiled")
    tiles.write_tiled(raw, folder)
    tiles.write_tiled(raw.limit(0), folder)
    assert tiles.read_tiles(spark, folder).count() == 0
    listed = tiles.write_tiled(raw, folder)
    total = listed.agg(F.sum("trips")).first()[0]
    assert tiles.trips_in_window(spark, folder, (-180, -90, 180, 90)).count() == total


def _late_trips(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, tables, "taxi_trips", ["received_at", "pickup_time", "pickup_point"])
    return type_trips(raw, "received_at"), read_rectangles(spark, tables, "zone_rects")


MARCH, MAY = (datetime(2009, month, 1, tzinfo=timezone.utc) for month in (3, 5))


def test_corrections_can_be_stopped_and_repeated(spark, data_root):
    trips, zones = _late_trips(spark, data_root)
    folder = _scratch("days")
    published.publish(trips, zones, folder, MARCH, "2009-03-01")
    before = {tuple(r) for r in published.read_counts(spark, folder).collect()}
    first_files = _files(folder)
    changed = {tuple(r) for r in published.correct(trips, zones, folder, MARCH, MAY, "2009-03-01").collect()}
    after, files = {tuple(r) for r in published.read_counts(spark, folder).collect()}, _files(folder)
    assert changed and {(r, d) for r, d, *_ in changed} == {k[:2] for k in after ^ before}
    changed_days = {str(day) for _, day, *_ in changed}
    assert first_files < files and {p.split("day=")[1][:10] for p in files - first_files} == changed_days
    # Once more: the same answer and not one new file.
    again = published.correct(trips, zones, folder, MARCH, MAY, "2009-03-01")
    assert {tuple(r) for r in again.collect()} == changed and _files(folder) == files
    # A correction that had written only some of its days.
    other = _scratch("days")
    published.publish(trips, zones, other, MARCH, "2009-03-01")
    some = published.read_counts(spark, folder).where(F.col("day").isin(sorted(changed_days)[::2]))
    published._write(some, other, MAY)
    rerun = published.correct(trips, zones, other, MARCH, MAY, "2009-03-01")
    assert {tuple(r) for r in rerun.collect()} == changed
    assert {tuple(r) for r in published.read_counts(spark, other).collect()} == after
    assert {tuple(r) for r in published.read_counts(spark, other, MARCH).collect()} == before


def test_two_corrections_equal_one(spark, data_root):
    trips, zones = _late_trips(spark, data_root)
    one, two, middle = _scratch("days"), _scratch("days"), MARCH + timedelta(days=9)
    for folder in (one, two):
        published.publish(trips, zones, folder, MARCH, "2009-03-01")
    published.correct(trips, zones, one, MARCH, MAY, "2009-03-01")
    published.correct(trips, zones, two, MARCH, middle, "2009-03-01")
    published.correct(trips, zones, two, middle, MAY, "2009-03-01")
    rows = [sorted(map(tuple, published.read_counts(spark, folder).collect())) for folder in (one, two)]
    assert rows[0] == rows[1]


def test_restated_days_go_to_the_named_folder(spark, data_root):
    folder = _scratch("days")
    jobs.restated_zone_days_job(spark, os.path.join(data_root, "sf0.001"), folder)
    assert published.read_counts(spark, folder).count() > 0

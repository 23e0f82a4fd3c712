"""Written outputs: exact CSV text, task lists, resumable monthly folders, atomic table versions, samples."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hotgrid import jobs
from hotgrid.operators import cells, sampling, tasks, trips, zones
from hotgrid.sources import versioned
from hotgrid.sources.tables import TAXI_TRIPS_SCHEMA, read_table, table_path
from hotgrid.sources.typed import read_rectangles, type_pickups, type_trips


def _part_text(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        return f.read()


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="hotgrid-test-")


def test_hot_zone_file_is_the_exact_lines(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(_scratch(), "zones")
    tasks.hot_zone_analysis(spark, table_path(tables, "taxi_trips"), table_path(tables, "zone_rects"), out)
    raw = read_table(spark, tables, "taxi_trips", ["trip_id", "pickup_point"])
    counts = zones.zone_pickups(type_pickups(raw, "trip_id"), read_rectangles(spark, tables, "zone_rects"))
    expected = [r.line for r in zones.hot_zone_lines(counts).orderBy("line_no").collect()]
    assert _part_text(out).splitlines() == expected
    assert expected == sorted(expected, key=lambda s: s.encode())


def test_hot_cell_file_is_in_rank_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(_scratch(), "cells")
    tasks.hot_cell_analysis(spark, table_path(tables, "taxi_trips"), out)
    lines = [r.line for r in jobs.hot_cell_csv_lines_job(spark, tables).orderBy("line_no").collect()]
    assert _part_text(out).splitlines() == lines


def test_task_list_checks_parameter_counts():
    with pytest.raises(ValueError):
        tasks.parse_task_list(["out", "rangequery", "a.parquet"], tasks.SPATIAL_TASKS)
    prefix, parsed = tasks.parse_task_list(["out", "RangeQuery", "a", "1,2,3,4", "distancequery", "a", "1,2", "0.5"],
                                           tasks.SPATIAL_TASKS)
    assert prefix == "out" and [(t.index, t.name, len(t.params)) for t in parsed] == [
        (0, "rangequery", 2), (1, "distancequery", 3)]


def test_spatial_task_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    prefix = os.path.join(_scratch(), "output")
    points = table_path(tables, "area_points")
    report = tasks.run_spatial_tasks(spark, [prefix, "rangequery", points, "-180,-90,180,90"]).collect()
    assert _part_text(prefix + "0").splitlines() == ["rangequery", str(report[0]["count"])]


def test_monthly_rerun_skips_complete_months(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    t = type_trips(read_table(spark, tables, "taxi_trips", ["pickup_time", "pickup_point"]))
    out = os.path.join(_scratch(), "monthly")
    first = cells.write_monthly_top_cells(t, out)
    assert first == ["2009-01", "2009-02", "2009-03"]
    assert cells.write_monthly_top_cells(t, out) == []
    assert sorted(d for d in os.listdir(out) if d.startswith("month=")) == [
        "month=2009-01", "month=2009-02", "month=2009-03"]


def test_named_month_is_replaced(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    t = type_trips(read_table(spark, tables, "taxi_trips", ["pickup_time", "pickup_point"]))
    out = os.path.join(_scratch(), "monthly")
    assert cells.write_monthly_top_cells(t.where("ts < '2009-02-10'"), out) == ["2009-01", "2009-02"]
    assert cells.write_monthly_top_cells(t, out, replace=["2009-02"]) == ["2009-02", "2009-03"]
    fresh = os.path.join(_scratch(), "monthly")
    cells.write_monthly_top_cells(t, fresh)
    replaced, expected = (Counter(map(tuple, cells.read_monthly_top_cells(spark, f).collect())) for f in (out, fresh))
    assert replaced == expected
    # Trips withdrawn since the last run leave their month empty.
    assert cells.write_monthly_top_cells(t.where("ts < '2009-03-01'"), out, replace=["2009-03"]) == ["2009-03"]
    assert {r.month for r in cells.read_monthly_top_cells(spark, out).collect()} == {"2009-01", "2009-02"}


def test_quarantine_gathers_the_rows_of_all_batches(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "taxi_trips")
    root = _scratch()
    table, quarantine = os.path.join(root, "trips"), os.path.join(root, "quarantine")
    for batch in (raw.where("trip_id % 2 = 0"), raw.where("trip_id % 2 = 1 OR trip_id IS NULL"), raw):
        trips.upsert(batch, table, quarantine)
    held = [tuple(r) for r in versioned.read_latest(spark, quarantine, trips.QUARANTINE_SCHEMA).collect()]
    expected = {tuple(r) for r in trips.quarantined(raw).collect()}
    assert expected and len(held) == len(expected) and set(held) == expected


def test_upsert_is_idempotent_and_ignores_unfinished_versions(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = read_table(spark, tables, "taxi_trips")
    root = _scratch()
    table, quarantine = os.path.join(root, "trips"), os.path.join(root, "quarantine")
    assert trips.upsert(raw, table, quarantine) == 1
    once = Counter(tuple(r) for r in versioned.read_latest(spark, table, trips.TYPED_TRIPS_SCHEMA).collect())
    assert trips.upsert(raw, table, quarantine) == 2
    twice = Counter(tuple(r) for r in versioned.read_latest(spark, table, trips.TYPED_TRIPS_SCHEMA).collect())
    assert once == twice
    assert max(once.values()) == 1 and len({k[0] for k in once}) == len(once)
    # A write that stopped before committing leaves a folder without _SUCCESS; readers skip it,
    # and the next commit takes a new number instead of replacing that folder.
    unfinished = os.path.join(table, "v=0000000003.interrupted")
    raw.limit(3).write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert versioned.committed_versions(spark, table) == [1, 2]
    assert Counter(tuple(r) for r in versioned.read_latest(spark, table, trips.TYPED_TRIPS_SCHEMA).collect()) == once
    assert trips.upsert(raw, table, quarantine) == 4
    assert os.path.isdir(unfinished)


def test_merge_replaces_existing_trips(spark):
    schema = trips.TYPED_TRIPS_SCHEMA
    current = spark.createDataFrame([(1, "A", None, None, None, None, None, 1.0, 1.0, None, None, None, None, None),
                                     (2, "A", None, None, None, None, None, 2.0, 2.0, None, None, None, None, None)], schema)
    batch = spark.createDataFrame([(2, "B", None, None, None, None, None, 5.0, 5.0, None, None, None, None, None),
                                   (3, "B", None, None, None, None, None, 3.0, 3.0, None, None, None, None, None)], schema)
    got = sorted((r.trip_id, r.vendor) for r in trips.merge(current, batch).collect())
    assert got == [(1, "A"), (2, "B"), (3, "B")]


def test_sample_size_containment_and_determinism(spark):
    # Rows made up for the test, with repeated copies.
    rows = [(i % 150, f"r{i % 150}") for i in range(400)]
    df = spark.createDataFrame(rows, "trip_id long, text string")
    s1 = [tuple(r) for r in sampling.sample_rows(df, 100, seed=7).collect()]
    s2 = [tuple(r) for r in sampling.sample_rows(df, 100, seed=7).collect()]
    assert len(s1) == 100 and Counter(s1) == Counter(s2)
    assert not Counter(s1) - Counter(rows)
    assert sampling.sample_rows(df, 1000).count() == 400


def test_sample_is_uniform(spark):
    df = spark.range(60).select(F.col("id").alias("row"))
    hits = Counter()
    runs = 40
    for seed in range(runs):
        hits.update(r.row for r in sampling.sample_rows(df, 20, seed=seed).collect())
    # Each row is drawn with probability 1/3; over 40 runs the count is 13.3 on average.
    assert all(2 <= hits[i] <= 28 for i in range(60))
    assert abs(sum(hits.values()) / 60 - runs / 3) < 1e-9


def test_text_files_round_trip_through_the_tasks(spark):
    # Made-up input files in the delimited text layout: tab-separated geometry, ';'-separated trips.
    root = _scratch()
    points = os.path.join(root, "points.tsv")
    rects = os.path.join(root, "rects.tsv")
    trip_file = os.path.join(root, "trips.csv")
    with open(points, "w") as f:
        f.write("1,1\textra\n1,1\n2,2\n9,9\nbad\n")
    with open(rects, "w") as f:
        f.write("0,0,2,2\n0,0,2,2\n2,2,3,3\n5,5,6,6\n0,2,2,0\n")
    with open(trip_file, "w") as f:
        f.write("a;2009-01-15 13:05:00;b;c;d;(1,1);e\n"
                "a;2009-01-15 13:05:00;b;c;d;(1,1)\n"
                "a;2009-01-16 10:00:00;b;c;d;(2,2)\n"
                "a;2009-01-16 10:00:00;b;c;d;(9,9)\n")
    prefix = os.path.join(root, "out")
    report = tasks.run_spatial_tasks(spark, [prefix, "RANGEJOINQUERY", points, rects,
                                             "distancejoinquery", points, points, "1.5"]).collect()
    assert [(r.query, r["count"]) for r in report] == [("rangejoinquery", 7), ("distancejoinquery", 10)]
    hot = tasks.hot_zone_analysis(spark, trip_file, rects, os.path.join(root, "zones"))
    assert [tuple(r) for r in hot.collect()] == [("0,0,2,2", 6), ("2,2,3,3", 1)]
    assert _part_text(os.path.join(root, "zones")).splitlines() == ['"0,0,2,2",6', '"2,2,3,3",1']


def test_hot_zone_rows_keep_quotes_and_line_breaks(spark):
    # Made-up zone text whose ignored fifth part has a quote, a comma and a line break.
    root = tempfile.mkdtemp(prefix="hotgrid-out-")
    zone = '-74,40,-73,41,"a",\nb'
    spark.createDataFrame([(1, zone)], "zone_id bigint, rectangle string").write.parquet(f"{root}/zones.parquet")
    trips = spark.createDataFrame([(1, "2009-01-01", "(-73.5,40.5)")], "trip_id bigint, pickup_time string, pickup_point string")
    trips.write.parquet(f"{root}/trips.parquet")
    rows = tasks.hot_zone_analysis(spark, f"{root}/trips.parquet", f"{root}/zones.parquet", f"{root}/out").collect()
    assert [tuple(r) for r in rows] == [(zone, 1)]


def test_first_merge_searches_no_trips(spark, monkeypatch):
    # A trip record made up for the test.
    raw = spark.createDataFrame([(1, "CXT", "M1", "2009-01-15 10:00:00", None, 1, 1.0, "(-73.9,40.7)", None, 5.0, "cash",
                                  datetime(2009, 1, 15, 11))], TAXI_TRIPS_SCHEMA)
    root, merged = tempfile.mkdtemp(prefix="hotgrid-upsert-"), []
    merge = trips.merge
    monkeypatch.setattr(trips, "merge", lambda *args: merged.append(1) or merge(*args))
    for searches in (0, 1):
        trips.upsert(raw, f"{root}/trips", f"{root}/bad")
        assert len(merged) == searches
        assert versioned.read_latest(spark, f"{root}/trips", trips.TYPED_TRIPS_SCHEMA).count() == 1

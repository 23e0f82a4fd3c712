"""Site choice, waits, blurred flows and forecasts against plain loops on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Row

from hotgrid.operators import coverage, demand


def _places(seed, n, name, spark):
    rng = random.Random(seed)
    rows = [(i, round(rng.gauss(rng.choice([0, 1, 5]), 0.3), rng.choice([1, 3])), round(rng.gauss(0, 0.2), 2)) for i in range(n)]
    rows += [(n, 1e17, 3.0), (n + 1, None, None)]
    return rows, spark.createDataFrame(rows, f"{name} bigint, x double, y double")


def _greedy(points, sites, k, d):
    served = {s[0]: {p[0] for p in points if math.sqrt((p[1] - s[1]) ** 2 + (p[2] - s[2]) ** 2) <= d} for s in sites}
    found, done = [], set()
    while len(found) < k:
        site = min(served, key=lambda s: (-len(served[s] - done), s), default=None)
        if site is None or not served[site] - done:
            break
        added = len(served[site] - done)
        done |= served[site]
        found.append((len(found) + 1, site, added, len(done)))
    return found


@pytest.mark.parametrize("compared", [1, 7, 300])
def test_best_sites(spark, monkeypatch, compared):
    monkeypatch.setattr(coverage, "CANDIDATES", compared)
    points, point_rows = _places(1, 500, "point_id", spark)
    sites, site_rows = _places(2, 90, "site_id", spark)
    k = 5 if compared == 1 else 40
    got = coverage.best_sites(point_rows, site_rows, k, 0.1).collect()
    assert list(map(tuple, got)) == _greedy(points[:-1], sites[:-1], k, 0.1)


def test_parts_of_the_map_tell_which_sites_serve_them(spark):
    # More sites than share one number, in a row so that their circles overlap.
    sites = [Row(site_id=i, x=i / 1000, y=0.0) for i in range(130)]
    points = [(i / 500, 0.01, 1 + i % 3) for i in range(120)]
    n, served = coverage._parts(spark.createDataFrame(points, "x double, y double, n bigint"), sites, 0.1)
    expected = Counter()
    for x, y, weight in points:
        by = tuple(math.sqrt((x - s.x) ** 2 + (y - s.y) ** 2) <= 0.1 for s in sites)
        expected[by] += weight * any(by)
    assert {tuple(map(bool, row)): int(w) for row, w in zip(served, n)} == {by: w for by, w in expected.items() if w}


def test_no_sites(spark):
    none = spark.createDataFrame([], "site_id bigint, x double, y double")
    assert coverage.best_sites(_places(1, 9, "point_id", spark)[1], none, 5, 0.1).collect() == []


FIELDS = ["trip_id", "vendor", "medallion", "pickup_time", "dropoff_time", "pickup_point", "dropoff_point"]
RECORD = (", ".join(f"{f} {'bigint' if f == 'trip_id' else 'string'}" for f in FIELDS)
          + ", passenger_count int, trip_distance double, fare_amount double, payment_type string, received_at timestamp")


def _records(spark, rows):
    """Records from (trip, cab, pickup time, dropoff time, dropoff point)."""
    return spark.createDataFrame([(t, None, cab, up, down, "(-73.995,40.755)", place, 1, 1.0, 1.0, None, None)
                                  for t, cab, up, down, place in rows], RECORD)


def test_waits_cross_hours_and_days(spark):
    here = "(-73.995,40.755)"
    rows = [(1, "M1", "2009-01-01 22:10:00", "2009-01-01 22:20:00", here), (1, "M1", "2009-01-01 22:10:00", "2009-01-01 22:20:00", here),
            (2, "M1", "2009-01-01 22:50:00", "2009-01-01 23:00:00", here), (3, "M1", "2009-01-02 01:00:00.500", "x", here),
            (4, "M1", "2009-01-02 01:30:00", "2009-01-02 01:40:00", here), (5, "M1", "2009-01-02 05:40:01", None, here),
            (6, None, "2009-01-01 22:30:00", "2009-01-01 22:31:00", here), (7, "M2", "2009-01-01 22:30:00", "2009-01-01 22:31:00", here),
            (8, "M2", "2009-01-01 22:30:30", "2009-01-01 22:35:00", here), (9, "M2", "2009-01-01 22:36:00", None, None)]
    # 1800 s to trip 2, 7200.5 s to trip 3; a wait above four hours and one below zero don't count; 60 s to trip 9.
    assert list(map(tuple, demand.cab_waits(_records(spark, rows)).collect())) == [(-7400, 4075, 3, 1800.0)]


def test_flows_are_blurred_until_enough_trips_are_together(spark):
    day = "2009-01-01 10:00:00"
    rows = [(i, "M1", day, None, "(-73.985,40.765)") for i in range(12)] + [(i, "M1", day, None, "(-73.985,40.765)") for i in range(12)]
    rows += [(20 + i, "M1", "2009-01-02", None, f"(-73.9{8 - i % 2}5,40.765)") for i in range(10)]
    rows += [(40 + i, "M1", "2009-01-03", None, "(-73.985,40.765)") for i in range(9)]
    got = {tuple(r) for r in demand.private_trip_flows(_records(spark, rows)).collect()}
    assert got == {(0, -7400, 4075, -7399, 4076, date(2009, 1, 1), 12), (2, -1850, 1018, -1850, 1019, date(2009, 1, 2), 10)}


def test_forecast(spark):
    rng, rows = random.Random(3), []
    for hour in range(90 * 24):
        at = datetime(2009, 1, 1) + timedelta(hours=hour)
        for cell, mean in ((0, 6.0), (1, 1.0)):
            busy = mean * (2 if 8 <= at.hour < 20 else 0.5)
            rows += [(at, -73.995 + cell / 100, 40.755)] * round(max(0, rng.gauss(busy, math.sqrt(busy))))
    trips = spark.createDataFrame([*rows, (None, -73.995, 40.755), (at, None, None)], "ts timestamp_ntz, x double, y double")
    found = demand.forecast_demand(trips, date(2009, 3, 1)).toArrow().to_pandas()
    assert len(found) == 81 * 41 * 31 * 24 and found.forecast.min() >= 0 and found.hour.min() == datetime(2009, 3, 1)
    assert found.actual.sum() == sum(r[0] >= datetime(2009, 3, 1) for r in rows)
    assert abs(found.forecast.sum() / found.actual.sum() - 1) < 0.05
    busy = found[(found.x == -7400) & (found.y == 4075)]
    by_hour = busy.groupby(busy.hour.dt.hour).forecast.mean()
    assert abs(by_hour[12] - 12) < 1 and abs(by_hour[3] - 3) < 1
    before = trips.where("ts < '2009-03-01'")
    alone = demand.forecast_demand(before, date(2009, 3, 1)).toArrow().to_pandas()
    order = ["x", "y", "hour"]
    assert (alone.sort_values(order).forecast.values == found.sort_values(order).forecast.values).all() and alone.actual.sum() == 0

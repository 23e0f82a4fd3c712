"""Binning, grid moments and Gi* on the ten-trip case with hand-computed scores."""

from __future__ import annotations

import math

from hotgrid.operators import cells
from hotgrid.sources.typed import type_trips

# Ten made-up trips (pickup point, pickup time); the last one falls outside the grid.
TRIPS = [
    ("-73.985,40.755", "2009-01-15 00:05:00"),
    ("-73.985,40.755", "2009-01-15 12:05:00"),
    ("-73.985,40.76", "2009-02-15 23:05:00"),
    ("-73.975,40.755", "2009-01-16 08:00:00"),
    ("-73.975,40.755", "2009-01-16 09:00:00"),
    ("-73.965,40.755", "2009-01-17 09:00:00"),
    ("-74.495,40.505", "2009-01-01 10:00:00"),
    ("-73.695,40.905", "2009-01-10 10:00:00"),
    ("-74.205,40.605", "2009-01-31 10:00:00"),
    ("0,0", "2009-01-15 10:00:00"),
]

EXPECTED = {
    (-7398, 4075, 16): (2, 6, 27, 89.83678650694534),
    (-7399, 4075, 15): (3, 5, 27, 74.8580962733985),
    (-7397, 4075, 17): (1, 3, 27, 44.90071580630483),
    (-7450, 4050, 1): (1, 1, 8, 27.495828520127183),
    (-7370, 4090, 10): (1, 1, 12, 22.442830086988952),
    (-7421, 4060, 31): (1, 1, 18, 18.31540613234826),
}


def _trips(spark, rows):
    raw = spark.createDataFrame([(i, t, f"({p})") for i, (p, t) in enumerate(rows)],
                                "trip_id long, pickup_time string, pickup_point string")
    return type_trips(raw, "trip_id")


def test_binning(spark):
    got = {r.trip_id: (r.x, r.y, r.z) for r in cells.assign_cells(_trips(spark, TRIPS), cells.NEW_YORK, "trip_id").collect()}
    assert got[0] == (-7399, 4075, 15)
    assert got[2] == (-7399, 4075, 15)      # 40.76 lands in 4075; months fold
    assert got[9] == (0, 0, 15)             # not clipped by assign_cells


def test_moments(spark):
    m = cells.grid_moments(cells.cell_counts(_trips(spark, TRIPS))).first()
    assert (m.cells, m.total, m.sum_squares) == (102951, 9, 17)
    assert math.isclose(m.mean, 8.742022904100009e-05, rel_tol=1e-12)
    assert math.isclose(m.stddev, 0.012849881594910564, rel_tol=1e-12)


def test_getis_ord(spark):
    got = {(r.x, r.y, r.z): (r["count"], r.neighbor_sum, r.neighbor_count, r.g_score)
           for r in cells.getis_ord(cells.cell_counts(_trips(spark, TRIPS))).collect()}
    assert set(got) == set(EXPECTED)
    for cell, (c, s, w, g) in EXPECTED.items():
        assert got[cell][:3] == (c, s, w)
        assert math.isclose(got[cell][3], g, rel_tol=1e-12)


def test_top_cells_order(spark):
    top = [(r.x, r.y, r.z) for r in cells.hot_cells(_trips(spark, TRIPS), k=3).collect()]
    assert top == [(-7398, 4075, 16), (-7399, 4075, 15), (-7397, 4075, 17)]


def test_only_clipped_trip_gives_no_rows(spark):
    assert cells.hot_cells(_trips(spark, TRIPS[-1:])).count() == 0


def test_zero_variance_gives_null_scores(spark):
    small = cells.Grid(x_min=0, x_max=1, y_min=0, y_max=0, z_min=1, z_max=1)
    rows = [("0.005,0.005", "2009-01-01"), ("0.015,0.005", "2009-01-01")]
    scored = cells.getis_ord(cells.cell_counts(_trips(spark, rows), small), small).collect()
    assert len(scored) == 2 and all(r.g_score is None for r in scored)


def test_day_of_year_grid(spark):
    got = cells.assign_cells(_trips(spark, [("-73.985,40.76", "2009-02-15 23:05:00")]),
                             cells.NEW_YORK_BY_DAY_OF_YEAR).first()
    assert got.z == 46


def test_dense_cube_has_every_cell(spark):
    dense = cells.dense_cell_counts(cells.cell_counts(_trips(spark, TRIPS)))
    agg = dense.groupBy().agg({"count": "sum", "*": "count"}).first()
    assert agg["count(1)"] == 102951 and agg["sum(count)"] == 9


def test_confidence_bins_at_the_critical_values(spark):
    rows = [(1, 0, 0, 1, v) for v in (2.576, 2.5, 1.96, 1.7, 1.645, 1.6, 0.0, -1.645, -1.96, -3.0)] + [(1, 0, 0, 1, None)]
    scored = spark.createDataFrame(rows, "x long, y long, z long, count long, g_score double")
    assert [r.bin for r in cells.confidence_bins(scored).collect()] == [3, 2, 2, 1, 1, 0, 0, -1, -2, -3, 0]


def test_scores_of_cells_with_billions_of_pickups(spark):
    cube = spark.createDataFrame([(-7399, 4075, 15, 4_000_000_000), (-7398, 4075, 15, 7)], "x bigint, y bigint, z bigint, count bigint")
    moments = cells.grid_moments(cube).first()
    assert moments.sum_squares is None and moments.stddev > 0
    assert all(r.g_score > 0 for r in cells.getis_ord(cube).collect())

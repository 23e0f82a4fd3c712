"""Every job against its brute-force DuckDB statement, on the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest

from hotgrid import jobs
from hotgrid.reference_sql import REFERENCE_SQL

from compare import duckdb_rows, same_rows

JOBS = {
    "read_points": jobs.read_points_job,
    "read_rectangles": jobs.read_rectangles_job,
    "read_zone_rects": jobs.read_zone_rects_job,
    "read_trips": jobs.read_trips_job,
    "pickup_points": jobs.pickup_points_job,
    "parse_times": jobs.parse_times_job,
    "day_of_month": jobs.day_of_month_job,
    "day_of_year": jobs.day_of_year_job,
    "assign_cells": jobs.assign_cells_job,
    "clip_cells": jobs.clip_cells_job,
    "cell_counts": jobs.cell_counts_job,
    "dense_cell_counts": jobs.dense_cell_counts_job,
    "grid_moments": jobs.grid_moments_job,
    "grid_clip_report": jobs.grid_clip_report_job,
    "neighbor_pairs": jobs.neighbor_pairs_job,
    "neighbor_sums": jobs.neighbor_sums_job,
    "neighbor_counts": jobs.neighbor_counts_job,
    "getis_ord": jobs.getis_ord_job,
    "hot_cell_scores": jobs.hot_cell_scores_job,
    "hot_spot_bins": jobs.hot_spot_bins_job,
    "hot_cell_analysis": jobs.hot_cell_analysis_job,
    "hot_cells_day_of_year": jobs.hot_cells_day_of_year_job,
    "hot_cells_by_hour": jobs.hot_cells_by_hour_job,
    "dropoff_hot_cells": jobs.dropoff_hot_cells_job,
    "hot_cell_csv_lines": jobs.hot_cell_csv_lines_job,
    "hot_zone_analysis": jobs.hot_zone_analysis_job,
    "hotspot_tasks": jobs.hotspot_tasks_job,
    "spatial_query_tasks": jobs.spatial_query_tasks_job,
    "range_query": jobs.range_query_job,
    "distance_query": jobs.distance_query_job,
    "range_join": jobs.range_join_job,
    "distance_join": jobs.distance_join_job,
    "distance_self_join": jobs.distance_self_join_job,
    "contains_flags": jobs.contains_flags_job,
    "within_flags": jobs.within_flags_job,
    "rect_point_counts": jobs.rect_point_counts_job,
    "point_rect_counts": jobs.point_rect_counts_job,
    "point_neighbor_counts": jobs.point_neighbor_counts_job,
    "site_point_counts": jobs.site_point_counts_job,
    "range_query_count": jobs.range_query_count_job,
    "range_join_count": jobs.range_join_count_job,
    "distance_query_count": jobs.distance_query_count_job,
    "distance_join_count": jobs.distance_join_count_job,
    "sql_range_query": jobs.sql_range_query_job,
    "sql_range_join": jobs.sql_range_join_job,
    "sql_distance_query": jobs.sql_distance_query_job,
    "sql_distance_join": jobs.sql_distance_join_job,
    "sql_hot_zones": jobs.sql_hot_zones_job,
    "trip_range_query": jobs.trip_range_query_job,
    "trip_distance_query": jobs.trip_distance_query_job,
    "trip_space_time_query": jobs.trip_space_time_query_job,
    "trip_zone_pairs": jobs.trip_zone_pairs_job,
    "hot_zones_all": jobs.hot_zones_all_job,
    "hot_zone_ranking": jobs.hot_zone_ranking_job,
    "zone_line_counts": jobs.zone_line_counts_job,
    "zone_hot_spots": jobs.zone_hot_spots_job,
    "trip_od_flows": jobs.trip_od_flows_job,
    "daily_zone_counts": jobs.daily_zone_counts_job,
    "hot_zone_csv_lines": jobs.hot_zone_csv_lines_job,
    "trip_duplicates": jobs.trip_duplicates_job,
    "validate_geometry": jobs.validate_geometry_job,
    "quarantine_trips": jobs.quarantine_trips_job,
    "ingest_trips": jobs.ingest_trips_job,
    "upsert_trips": jobs.upsert_trips_job,
    "monthly_hot_cells": jobs.monthly_hot_cells_job,
    "hot_cell_trends": jobs.hot_cell_trends_job,
    "nearest_sites": jobs.nearest_sites_job,
    "point_clusters": jobs.point_clusters_job,
    "cab_waits": jobs.cab_waits_job,
    "private_trip_flows": jobs.private_trip_flows_job,
    "rect_overlaps": jobs.rect_overlaps_job,
    "unzoned_pickups": jobs.unzoned_pickups_job,
    "hot_spot_regions": jobs.hot_spot_regions_job,
    "restated_zone_days": jobs.restated_zone_days_job,
    "tiled_trip_store": jobs.tiled_trip_store_job,
}

# Results whose row order is part of the answer.
ORDERED = {"hot_cell_scores", "hot_cell_analysis", "hot_cells_day_of_year", "hot_cells_by_hour", "dropoff_hot_cells", "hot_cell_csv_lines",
           "hot_zone_analysis", "hot_zone_csv_lines"}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    df = JOBS[name](spark, tables)
    rows = [tuple(r) for r in df.collect()]
    if name not in REFERENCE_SQL:
        pytest.skip("no reference statement")
    cols, expected = duckdb_rows(tables, REFERENCE_SQL[name])
    assert df.columns == cols
    ok, msg = same_rows(rows, expected, ordered=name in ORDERED)
    assert ok, msg

"""Ready-made jobs over a folder of the five raw tables.

Each job takes a ``SparkSession`` and the folder that holds
``taxi_trips.parquet``, ``zone_rects.parquet``, ``area_points.parquet``,
``area_rects.parquet`` and ``site_points.parquet``, and returns a lazy
DataFrame. Jobs that must also write files (CSV results, quarantine tables,
typed tables) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh folder per run, and then return what
they wrote.

The parameters below are the standard example arguments of the spatial and
hot-spot tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import (cells, coverage, demand, neighbors, published, quality, sampling, spatial, sql_queries, tasks,
                               tiles, trips, zones)
from hotgrid.operators.cells import NEW_YORK, NEW_YORK_BY_DAY_OF_YEAR
from hotgrid.sources import sinks, typed, versioned
from hotgrid.sources.tables import TAXI_TRIPS_SCHEMA, read_table, table_path

# Query window of the range tasks (x1, y1, x2, y2).
RANGE_WINDOW = (-93.63173, 33.0183, -93.359203, 33.219456)
# Centre and distance of the distance-query task.
DISTANCE_CENTER = (-88.331492, 32.324142)
DISTANCE = 1.0
# Distance of the distance-join tasks.
JOIN_DISTANCE = 0.1
# Probe point of the containment flags.
PROBE_POINT = (-93.495, 33.118)
# Window over Manhattan and centre for the trip queries.
TRIP_WINDOW = (-74.0, 40.7, -73.9, 40.8)
TRIP_CENTER = (-73.99, 40.75)
TRIP_DISTANCE = 0.02
# Pickup interval of the space-time query: [start, end).
TRIP_INTERVAL = ("2009-02-01 00:00:00", "2009-02-08 00:00:00")
# Number of hot cells reported.
TOP_CELLS = 50
# Nearest sites listed for each point, and the points that make a place dense.
NEAREST_SITES = 5
DENSE_POINTS = 4
# Number of sites chosen to serve the most points within the join distance.
BEST_SITES = 50
# Month whose pickups are forecast.
FORECAST_MONTH = date(2009, 3, 1)
# Daily zone counts are first published on this day, for the days before it.
PUBLISHED = datetime(2009, 3, 1, tzinfo=timezone.utc)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    there is no local fallback, because executors on other machines must see it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hotgrid-runs/{job}-{uuid.uuid4().hex[:12]}"


def _written_lines(spark: SparkSession, lines: DataFrame, job: str) -> DataFrame:
    """``lines``, computed once and written as one text file."""
    lines = lines.checkpoint()
    sinks.write_lines(lines, run_dir(spark, job))
    return lines


# --------------------------------------------------------------------------- typing

def read_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed area points: ``(point_id, point, x, y)``."""
    return typed.read_points(spark, tables_dir, "area_points")


def read_rectangles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed area rectangles: ``(rect_id, rectangle, x1, y1, x2, y2)``."""
    return typed.read_rectangles(spark, tables_dir, "area_rects")


def read_zone_rects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed city zones: ``(zone_id, rectangle, x1, y1, x2, y2)``, repeated lines kept."""
    return typed.read_rectangles(spark, tables_dir, "zone_rects")


def read_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip records: ``(trip_id, ts, x, y)``, one row per record."""
    return typed.read_trips(spark, tables_dir)


def _raw_trips(spark, tables_dir, *columns):
    return read_table(spark, tables_dir, "taxi_trips", list(columns))


def pickup_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, pickup_point, point, x, y)``: pickup text without parentheses, parsed."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_point")
    return typed.type_pickups(raw, "trip_id").select("trip_id", "pickup_point", "point", "x", "y")


def parse_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, pickup_time, ts)``: pickup time parsed to a timestamp without zone."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_time")
    return raw.select("trip_id", "pickup_time", typed.parse_time("pickup_time").alias("ts"))


def day_of_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, pickup_time, z)``: pickup day of month, months folded."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_time")
    return raw.select("trip_id", "pickup_time",
                      cells.time_step(typed.parse_time("pickup_time"), "day_of_month").alias("z"))


def day_of_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, pickup_time, z)``: pickup day of year."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_time")
    return raw.select("trip_id", "pickup_time",
                      cells.time_step(typed.parse_time("pickup_time"), "day_of_year").alias("z"))


# --------------------------------------------------------------------------- point queries

def _area_points(spark, tables_dir):
    return typed.read_points(spark, tables_dir, "area_points")


def _area_rects(spark, tables_dir):
    return typed.read_rectangles(spark, tables_dir, "area_rects")


def _site_points(spark, tables_dir):
    return typed.read_points(spark, tables_dir, "site_points")


def range_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area points inside the query window: ``(point_id, point, x, y)``."""
    return spatial.range_query(_area_points(spark, tables_dir), RANGE_WINDOW)


def distance_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area points within distance 1 of the centre: ``(point_id, point, x, y)``."""
    return spatial.distance_query(_area_points(spark, tables_dir), DISTANCE_CENTER, DISTANCE)


def range_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rect_id, rectangle, point_id, point)`` for every area rectangle holding an area point."""
    return spatial.range_join(_area_points(spark, tables_dir), _area_rects(spark, tables_dir))


def distance_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area points paired with site points within 0.1."""
    return spatial.distance_join(_area_points(spark, tables_dir), _site_points(spark, tables_dir), JOIN_DISTANCE,
                                 left_id="point_id", right_id="site_id")


def distance_self_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of area points within 0.1, each point with itself included."""
    pts = _area_points(spark, tables_dir)
    return spatial.distance_join(pts, pts, JOIN_DISTANCE, left_id="point_id", right_id="point_id")


def contains_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rect_id, rectangle, contains)``: whether each area rectangle holds the probe point."""
    return spatial.contains_flags(_area_rects(spark, tables_dir), PROBE_POINT)


def within_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, point, within)``: whether each area point is within 1 of the centre."""
    return spatial.within_flags(_area_points(spark, tables_dir), DISTANCE_CENTER, DISTANCE)


def rect_point_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rect_id, rectangle, points)``: area points inside each usable area rectangle."""
    return spatial.rect_point_counts(_area_points(spark, tables_dir), _area_rects(spark, tables_dir))


def point_rect_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, point, rects)``: area rectangles containing each usable area point."""
    return spatial.point_rect_counts(_area_points(spark, tables_dir), _area_rects(spark, tables_dir))


def point_neighbor_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, point, neighbors)``: other area points within 0.1 of each usable area point."""
    return spatial.point_neighbor_counts(_area_points(spark, tables_dir), JOIN_DISTANCE)


def site_point_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(site_id, point, points)``: area points within 0.1 of each usable site point."""
    return spatial.site_point_counts(_site_points(spark, tables_dir), _area_points(spark, tables_dir),
                                     JOIN_DISTANCE)


def nearest_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, rank, site_id, distance)``: the 5 nearest site points of every usable area point."""
    return neighbors.nearest_sites(_area_points(spark, tables_dir), _site_points(spark, tables_dir), NEAREST_SITES)


def point_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, kind, cluster_id)``: area points in dense clusters, at their border or scattered."""
    return neighbors.point_clusters(_area_points(spark, tables_dir), JOIN_DISTANCE, DENSE_POINTS)


def best_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rank, site_id, added, covered)``: the 50 sites that together serve the most area points."""
    return coverage.best_sites(_area_points(spark, tables_dir), _site_points(spark, tables_dir), BEST_SITES, JOIN_DISTANCE)


def rect_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rect_id, other_id, x_min, y_min, x_max, y_max)``: overlapping area rectangles and their shared part."""
    return spatial.rect_overlaps(_area_rects(spark, tables_dir))


def range_query_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``('rangequery', count)``."""
    return spatial.count_report(range_query_job(spark, tables_dir), "rangequery")


def range_join_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``('rangejoinquery', count)``, counted per rectangle without materialising pairs."""
    counts = point_rect_counts_job(spark, tables_dir)
    return counts.agg(F.coalesce(F.sum("rects"), F.lit(0)).cast("long").alias("count")).select(
        F.lit("rangejoinquery").alias("query"), "count")


def distance_query_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``('distancequery', count)``."""
    return spatial.count_report(distance_query_job(spark, tables_dir), "distancequery")


def distance_join_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``('distancejoinquery', count)``: ordered self pairs within 0.1, counted per location."""
    pts = _area_points(spark, tables_dir)
    per_location = spatial.count_within(pts, pts, JOIN_DISTANCE)
    rows = spatial.location_counts(pts).withColumnRenamed("n", "rows")
    total = rows.join(per_location, on=["x", "y"]).agg(
        F.coalesce(F.sum(F.col("rows") * F.col("n")), F.lit(0)).cast("long").alias("count"))
    return total.select(F.lit("distancejoinquery").alias("query"), "count")


# --------------------------------------------------------------------------- trips and zones

def _pickups(spark, tables_dir):
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_point")
    return typed.type_pickups(raw, "trip_id")


def _trips(spark, tables_dir):
    return typed.read_trips(spark, tables_dir)


def _zones(spark, tables_dir):
    return typed.read_rectangles(spark, tables_dir, "zone_rects")


def trip_range_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records with a pickup in the Manhattan window: ``(trip_id, pickup_point, x, y)``."""
    pts = _pickups(spark, tables_dir)
    return spatial.range_query(pts, TRIP_WINDOW).select("trip_id", "pickup_point", "x", "y")


def trip_distance_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records with a pickup within 0.02 of the centre: ``(trip_id, pickup_point, x, y)``."""
    pts = _pickups(spark, tables_dir)
    return spatial.distance_query(pts, TRIP_CENTER, TRIP_DISTANCE).select("trip_id", "pickup_point", "x", "y")


def trip_space_time_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records picked up in the Manhattan window during the interval."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_time", "pickup_point")
    trips = typed.type_trips(raw, "trip_id")
    start, end = (F.lit(t).cast("timestamp_ntz") for t in TRIP_INTERVAL)
    hits = spatial.range_query(trips, TRIP_WINDOW).where((F.col("ts") >= start) & (F.col("ts") < end))
    return hits.select("trip_id", "pickup_point", "x", "y", "ts")


def hot_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rectangle, count)`` per zone text with pickups, ascending by text."""
    return zones.hot_zones(_pickups(spark, tables_dir), _zones(spark, tables_dir))


def hot_zones_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rectangle, count)`` for every usable zone text, 0 included."""
    return zones.hot_zones_all(_pickups(spark, tables_dir), _zones(spark, tables_dir))


def hot_zone_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rectangle, count, rank)``: zones from hottest to coolest."""
    counts = zones.zone_pickups(_pickups(spark, tables_dir), _zones(spark, tables_dir))
    return zones.hot_zone_ranking(counts).orderBy("rank", "rectangle")


def zone_hot_spots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* of every city zone over its touching or overlapping neighbour zones."""
    return zones.zone_hot_spots(_pickups(spark, tables_dir), _zones(spark, tables_dir))


def trip_od_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips counted by pickup zone and dropoff zone: the origin-destination matrix over the city zones."""
    raw = read_table(spark, tables_dir, "taxi_trips")
    return zones.od_flows(trips.type_ends(raw), _zones(spark, tables_dir))


def zone_line_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(zone_id, rectangle, count)`` per usable zone line."""
    return zones.zone_line_counts(_pickups(spark, tables_dir), _zones(spark, tables_dir))


def trip_zone_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(zone_id, rectangle, trip_id, pickup_point)`` per zone line holding a trip's pickup."""
    return zones.trip_zone_pairs(_pickups(spark, tables_dir), _zones(spark, tables_dir))


def daily_zone_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(rectangle, day, count)`` per zone text and pickup date."""
    return zones.daily_zone_counts(_trips(spark, tables_dir), _zones(spark, tables_dir))


def restated_zone_days_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(rectangle, day, old_count, new_count)``: daily zone counts that later trips changed.

    Publishes the counts of the days before March 2009 from the trips received
    by then in ``out``, and corrects them with the trips received since.
    """
    out = out or run_dir(spark, "zone_days")
    raw = _raw_trips(spark, tables_dir, "received_at", "pickup_time", "pickup_point")
    dated, zone_list, before = typed.type_trips(raw, "received_at"), _zones(spark, tables_dir), f"{PUBLISHED:%Y-%m-%d}"
    published.publish(dated, zone_list, out, PUBLISHED, before)
    last = raw.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
    until = max(PUBLISHED, datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=last)) + timedelta(microseconds=1)
    return published.correct(dated, zone_list, out, PUBLISHED, until, before)


def unzoned_pickups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x, y, pickups, unzoned)``: city map cells with pickups that no zone contains."""
    return zones.unzoned_pickups(_pickups(spark, tables_dir), _zones(spark, tables_dir))


def hot_zone_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_no, line)``: the exact lines of the hot-zone CSV file, which it writes."""
    counts = zones.zone_pickups(_pickups(spark, tables_dir), _zones(spark, tables_dir))
    return _written_lines(spark, zones.hot_zone_lines(counts), "hot_zone_csv_lines")


# --------------------------------------------------------------------------- space-time cells

def assign_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, x, y, z)`` for every usable trip record, not clipped."""
    return cells.assign_cells(_trips(spark, tables_dir), NEW_YORK, "trip_id")


def clip_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, x, y, z)`` for usable trip records whose cell is inside the grid."""
    return cells.clip_cells(cells.assign_cells(_trips(spark, tables_dir), NEW_YORK, "trip_id"))


def cell_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse count cube ``(x, y, z, count)``."""
    return cells.cell_counts(_trips(spark, tables_dir))


def dense_cell_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense count cube: all grid cells, empty ones with count 0."""
    return cells.dense_cell_counts(cells.cell_counts(_trips(spark, tables_dir)))


def grid_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(cells, total, sum_squares, mean, stddev)`` over the whole grid."""
    return cells.grid_moments(cells.cell_counts(_trips(spark, tables_dir)))


def neighbor_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied cells paired with the occupied cells of their 3 x 3 x 3 block."""
    return cells.neighbor_pairs(cells.cell_counts(_trips(spark, tables_dir)))


def neighbor_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x, y, z, neighbor_sum)`` per occupied cell."""
    return cells.neighbor_sums(cells.cell_counts(_trips(spark, tables_dir)))


def neighbor_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x, y, z, neighbor_count)`` per occupied cell."""
    return cells.neighbor_counts(cells.cell_counts(_trips(spark, tables_dir)))


def getis_ord_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* of every occupied cell with its count, block sum and block size."""
    return cells.getis_ord(cells.cell_counts(_trips(spark, tables_dir)))


def hot_spot_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occupied cell with its Gi* score and hot/cold spot confidence bin (-3 to +3)."""
    return cells.confidence_bins(cells.getis_ord(cells.cell_counts(_trips(spark, tables_dir))))


def hot_spot_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring hot cells merged into regions, each with its peak, cells, pickups and extent."""
    return cells.hot_spot_regions(cells.cell_counts(_trips(spark, tables_dir)))


def hot_cell_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest cells with their scores, written as one CSV file in rank order and read back."""
    out = run_dir(spark, "hot_cell_scores")
    return tasks.hot_cell_analysis(spark, table_path(tables_dir, "taxi_trips"), out, with_score=True, k=TOP_CELLS)


def hot_cell_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest cells ``(x, y, z)``, written as one CSV file in rank order and read back."""
    out = run_dir(spark, "hot_cell_analysis")
    return tasks.hot_cell_analysis(spark, table_path(tables_dir, "taxi_trips"), out, k=TOP_CELLS)


def hot_zone_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone text, written as one CSV file sorted by text and read back."""
    out = run_dir(spark, "hot_zone_analysis")
    return tasks.hot_zone_analysis(spark, table_path(tables_dir, "taxi_trips"), table_path(tables_dir, "zone_rects"),
                                   out)


def hotspot_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot zone analysis then hot cell analysis, each into its numbered folder; one report row per task."""
    prefix = run_dir(spark, "hotspot_tasks") + "/output"
    trips, zone_list = table_path(tables_dir, "taxi_trips"), table_path(tables_dir, "zone_rects")
    return tasks.run_hotspot_tasks(spark, [prefix, "hotzoneanalysis", trips, zone_list, "hotcellanalysis", trips])


def spatial_query_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four point tasks with the standard arguments; one report row per task."""
    prefix = run_dir(spark, "spatial_query_tasks") + "/output"
    points, rects = table_path(tables_dir, "area_points"), table_path(tables_dir, "area_rects")
    window = ",".join(repr(v) for v in RANGE_WINDOW)
    center = ",".join(repr(v) for v in DISTANCE_CENTER)
    return tasks.run_spatial_tasks(spark, [
        prefix,
        "rangequery", points, window,
        "rangejoinquery", points, rects,
        "distancequery", points, center, repr(DISTANCE),
        "distancejoinquery", points, points, repr(JOIN_DISTANCE),
    ])


def hot_cells_day_of_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest cells when the time step is the day of year."""
    grid = NEW_YORK_BY_DAY_OF_YEAR
    return cells.hot_cells(_trips(spark, tables_dir), grid, TOP_CELLS, with_score=True)


def hot_cells_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest cells when the time step is the pickup hour of day (0-23), days folded."""
    return cells.hot_cells(_trips(spark, tables_dir), cells.NEW_YORK_BY_HOUR, TOP_CELLS, with_score=True)


def dropoff_hot_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest space-time cells of taxi dropoffs (destinations), with Gi* scores."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "dropoff_time", "dropoff_point")
    return cells.hot_cells(typed.type_dropoffs(raw, "trip_id"), NEW_YORK, TOP_CELLS, with_score=True)


def hot_cell_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_no, line)``: the hot-cell CSV lines ``x,y,z`` in rank order, which it writes as one file."""
    top = cells.hot_cells(_trips(spark, tables_dir), NEW_YORK, TOP_CELLS, with_score=True)
    return _written_lines(spark, cells.hot_cell_lines(top), "hot_cell_csv_lines")


def grid_clip_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for every trip record of the hot-cell input.

    The report is written next to the hot cell result of the same run.
    """
    out = run_dir(spark, "hot_cell_analysis")
    tasks.hot_cell_analysis(spark, table_path(tables_dir, "taxi_trips"), f"{out}/cells", k=TOP_CELLS)
    report = cells.clip_report(_trips(spark, tables_dir))
    sinks.write_csv(report, f"{out}/report", single_file=True)
    return sinks.read_csv(spark, f"{out}/report",
                          "rows long, bad_point long, bad_time long, unusable long, outside_grid long, in_grid long")


# --------------------------------------------------------------------------- supply and demand

def cab_waits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x, y, waits, median_wait)``: how long cabs wait after a dropoff in each city cell for their next pickup."""
    return demand.cab_waits(read_table(spark, tables_dir, "taxi_trips"))


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x, y, hour, actual, forecast)``: pickups of every city cell in each hour of March 2009, forecast from before."""
    return demand.forecast_demand(_trips(spark, tables_dir), FORECAST_MONTH)


def private_trip_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips between cells, blurred until every figure stands for at least 10 trips."""
    return demand.private_trip_flows(read_table(spark, tables_dir, "taxi_trips"))


# --------------------------------------------------------------------------- data quality

def trip_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, copies)`` for trip numbers delivered more than once."""
    return quality.trip_duplicates(_raw_trips(spark, tables_dir, "trip_id"))


def validate_geometry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, row_id, text, reason)`` for every unusable geometry row, written to a quarantine table."""
    out = run_dir(spark, "geometry_quarantine")
    sinks.write_table(quality.validate_geometry(spark, tables_dir), out)
    return spark.read.parquet(out)


def quarantine_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, pickup_time, pickup_point, reason)`` for trip records with unusable pickup or time."""
    raw = _raw_trips(spark, tables_dir, "trip_id", "pickup_time", "pickup_point")
    out = run_dir(spark, "trip_quarantine")
    sinks.write_table(quality.quarantine_trips(raw), out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- SQL statements

def _views(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Expose raw tables as temporary views under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def sql_range_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window range query as SQL: ``(point_id, point)``."""
    _views(spark, tables_dir, "area_points")
    return sql_queries.sql_range_query(spark, "area_points", RANGE_WINDOW)


def sql_range_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range join as SQL: ``(rect_id, rectangle, point_id, point)``."""
    _views(spark, tables_dir, "area_points", "area_rects")
    return sql_queries.sql_range_join(spark, "area_points", "area_rects")


def sql_distance_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance query as SQL: ``(point_id, point)``."""
    _views(spark, tables_dir, "area_points")
    return sql_queries.sql_distance_query(spark, "area_points", DISTANCE_CENTER, DISTANCE)


def sql_distance_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self distance join of area points at 0.1 as SQL."""
    _views(spark, tables_dir, "area_points")
    return sql_queries.sql_distance_join(spark, "area_points", "area_points", JOIN_DISTANCE)


def sql_hot_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot zone counts as SQL: ``(rectangle, count)``."""
    _views(spark, tables_dir, "taxi_trips", "zone_rects")
    return sql_queries.sql_hot_zones(spark, "taxi_trips", "zone_rects")


# --------------------------------------------------------------------------- typed trips table

def ingest_trips_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load taxi_trips into a typed trips table (and a quarantine table) in ``out``; returns the table."""
    out = out or run_dir(spark, "trips")
    raw = read_table(spark, tables_dir, "taxi_trips")
    trips.ingest(raw, f"{out}/trips", f"{out}/quarantine")
    return versioned.read_latest(spark, f"{out}/trips", trips.TYPED_TRIPS_SCHEMA)


def upsert_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all of taxi_trips into an empty typed table, then merge it again; returns the table."""
    out = run_dir(spark, "trips")
    raw = read_table(spark, tables_dir, "taxi_trips")
    trips.upsert(raw, f"{out}/trips", f"{out}/quarantine")
    trips.upsert(raw, f"{out}/trips", f"{out}/quarantine")
    return versioned.read_latest(spark, f"{out}/trips", trips.TYPED_TRIPS_SCHEMA)


def tiled_trip_store_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(west, south, side, trips)``: the tiles by which it stores the trips in ``out``."""
    return tiles.write_tiled(read_table(spark, tables_dir, "taxi_trips"), out or run_dir(spark, "tiled_trips"))


# --------------------------------------------------------------------------- months and samples

def monthly_hot_cells_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                          replace: Collection[str] = ()) -> DataFrame:
    """The 50 hottest cells of each pickup month, one output folder per month.

    Given the ``out`` of an earlier run, only months that it lacks and those
    named in ``replace`` are computed.
    """
    out = out or run_dir(spark, "monthly_hot_cells")
    cells.write_monthly_top_cells(_trips(spark, tables_dir), out, NEW_YORK, TOP_CELLS, replace)
    return cells.read_monthly_top_cells(spark, out)


def hot_cell_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of every occupied cell's Gi* score, each month scored alone."""
    return cells.monthly_trends(_trips(spark, tables_dir), NEW_YORK)


SAMPLE_SIZE = 100_000


def trip_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform sample of 100,000 trip records, written as a raw trip table and read back."""
    out = run_dir(spark, "trip_sample")
    sample = sampling.sample_rows(read_table(spark, tables_dir, "taxi_trips"), SAMPLE_SIZE, seed=42,
                                  row_id=sampling.file_position())
    sinks.write_table(sample, out)
    return spark.read.schema(TAXI_TRIPS_SCHEMA).parquet(out)


def sample_hot_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot cells with scores on a 100,000-trip uniform sample, a cheap stand-in for the full data."""
    out = run_dir(spark, "sample_hot_cells")
    sample = sampling.sample_rows(read_table(spark, tables_dir, "taxi_trips"), SAMPLE_SIZE, seed=42,
                                  row_id=sampling.file_position())
    sinks.write_table(sample, f"{out}/taxi_trips.parquet")
    return tasks.hot_cell_analysis(spark, f"{out}/taxi_trips.parquet", f"{out}/cells", with_score=True, k=TOP_CELLS)

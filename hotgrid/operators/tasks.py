"""Task lists: run several spatial or hot-spot tasks named on an argument list.

An argument list is an output prefix followed by task names, each followed
by its parameters, for example::

    ["out/part", "rangequery", "points.parquet", "-93.6,33.0,-93.3,33.2",
                 "distancejoinquery", "points.parquet", "points.parquet", "0.1"]

Task names match ignoring case. Each task's parameter count is checked before
it runs; tasks run one after another in the given order and task ``i`` writes
its result to the folder ``prefix + str(i)``, replacing earlier output.
Inputs named ``*.parquet`` are read as the raw tables; any other path is read
as a headerless delimited text file (:mod:`hotgrid.sources.text`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cells, spatial, zones
from hotgrid.sources import sinks, text
from hotgrid.sources.tables import AREA_POINTS_SCHEMA, AREA_RECTS_SCHEMA, TAXI_TRIPS_SCHEMA, ZONE_RECTS_SCHEMA
from hotgrid.sources.typed import type_pickups, type_points, type_rectangles, type_trips

# Parameter counts of the point tasks.
SPATIAL_TASKS = {"rangequery": 2, "rangejoinquery": 2, "distancequery": 3, "distancejoinquery": 3}
# Parameter counts of the hot-spot tasks.
HOTSPOT_TASKS = {"hotzoneanalysis": 2, "hotcellanalysis": 1}


@dataclass(frozen=True)
class Task:
    index: int
    name: str
    params: tuple[str, ...]


def parse_task_list(args: list[str], known: dict[str, int]) -> tuple[str, list[Task]]:
    """Split ``[prefix, name, params..., name, params...]`` into tasks, checking parameter counts."""
    if not args:
        raise ValueError("the argument list needs an output prefix")
    prefix, rest = args[0], args[1:]
    tasks: list[Task] = []
    i = 0
    while i < len(rest):
        name = rest[i].lower()
        if name not in known:
            raise ValueError(f"unknown task {rest[i]!r}")
        j = i + 1
        while j < len(rest) and rest[j].lower() not in known:
            j += 1
        params = tuple(rest[i + 1:j])
        if len(params) != known[name]:
            raise ValueError(f"task {name} takes {known[name]} parameters, got {len(params)}")
        tasks.append(Task(len(tasks), name, params))
        i = j
    return prefix, tasks


def _numbers(text: str, n: int) -> tuple[float, ...]:
    values = tuple(float(v) for v in text.split(","))
    if len(values) < n:
        raise ValueError(f"expected {n} comma-separated numbers, got {text!r}")
    return values[:n]


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _points(spark: SparkSession, path: str) -> DataFrame:
    if _is_table(path):
        return type_points(spark.read.schema(AREA_POINTS_SCHEMA).parquet(path), "point_id")
    return text.read_point_file(spark, path)


def _rects(spark: SparkSession, path: str) -> DataFrame:
    if _is_table(path):
        return type_rectangles(spark.read.schema(AREA_RECTS_SCHEMA).parquet(path), "rect_id")
    return text.read_rectangle_file(spark, path)


def _zones(spark: SparkSession, path: str) -> DataFrame:
    if _is_table(path):
        return type_rectangles(spark.read.schema(ZONE_RECTS_SCHEMA).parquet(path), "zone_id")
    return text.read_rectangle_file(spark, path, "zone_id")


def _raw_pickups(spark: SparkSession, path: str) -> DataFrame:
    if _is_table(path):
        return spark.read.schema(TAXI_TRIPS_SCHEMA).parquet(path).select("trip_id", "pickup_time", "pickup_point")
    return text.read_pickup_file(spark, path)


def spatial_task_count(spark: SparkSession, task: Task) -> int:
    """Number of matching rows (or ordered row pairs) of one point task."""
    p = task.params
    if task.name == "rangequery":
        return spatial.range_query(_points(spark, p[0]), _numbers(p[1], 4)).count()
    if task.name == "rangejoinquery":
        counts = spatial.point_rect_counts(_points(spark, p[0]), _rects(spark, p[1]))
        return int(counts.agg(F.coalesce(F.sum("rects"), F.lit(0))).first()[0])
    if task.name == "distancequery":
        return spatial.distance_query(_points(spark, p[0]), _numbers(p[1], 2), float(p[2])).count()
    if task.name == "distancejoinquery":
        left, right = _points(spark, p[0]), _points(spark, p[1])
        per_location = spatial.count_within(left, right, float(p[2]))
        total = spatial.location_counts(left).withColumnRenamed("n", "rows").join(per_location, on=["x", "y"]).agg(
            F.coalesce(F.sum(F.col("rows") * F.col("n")), F.lit(0)))
        return int(total.first()[0])
    raise ValueError(task.name)


def run_spatial_tasks(spark: SparkSession, args: list[str]) -> DataFrame:
    """Run the point tasks of ``args``; each writes two lines (name, count) to its folder.

    Returns ``(task_index, query, count)``, one row per task.
    """
    prefix, tasks = parse_task_list(args, SPATIAL_TASKS)
    report = []
    for task in tasks:
        count = spatial_task_count(spark, task)
        lines = spark.createDataFrame([(1, task.name), (2, str(count))], "line_no long, line string")
        sinks.write_lines(lines, f"{prefix}{task.index}")
        report.append((task.index, task.name, count))
    return spark.createDataFrame(report, "task_index long, query string, count long")


def hot_zone_analysis(spark: SparkSession, trips_path: str, zones_path: str, out: str) -> DataFrame:
    """Count pickups per zone text and write them, sorted by text, as one CSV file in ``out``.

    Returns the counted rows themselves, so a quote or a line break in a zone text comes back as it was.
    """
    raw = _raw_pickups(spark, trips_path).select("trip_id", "pickup_point")
    # One row per zone; kept, so that the trips are read once for the file and the result.
    counts = zones.zone_pickups(type_pickups(raw, "trip_id"), _zones(spark, zones_path)).checkpoint()
    # The file holds exactly the '"rectangle",count' lines, sorted by rectangle text.
    sinks.write_lines(zones.hot_zone_lines(counts), out)
    return counts.orderBy("rectangle")


def hot_cell_analysis(spark: SparkSession, trips_path: str, out: str, with_score: bool = False,
                      k: int = 50) -> DataFrame:
    """Write the ``k`` hottest cells (``x,y,z`` and optionally the score) in rank order to ``out``."""
    raw = _raw_pickups(spark, trips_path).select("pickup_time", "pickup_point")
    # The top-k cut leaves one partition already in rank order.
    top = cells.hot_cells(type_trips(raw), k=k, with_score=with_score)
    sinks.write_csv(top, out, single_file=True)
    schema = "x long, y long, z long, g_score double" if with_score else "x long, y long, z long"
    return sinks.read_csv(spark, out, schema)


def run_hotspot_tasks(spark: SparkSession, args: list[str]) -> DataFrame:
    """Run the hot-spot tasks of ``args`` in order; returns ``(task_index, task, rows)``."""
    prefix, tasks = parse_task_list(args, HOTSPOT_TASKS)
    report = []
    for task in tasks:
        out = f"{prefix}{task.index}"
        if task.name == "hotzoneanalysis":
            written = hot_zone_analysis(spark, task.params[0], task.params[1], out)
        else:
            written = hot_cell_analysis(spark, task.params[0], out)
        report.append((task.index, task.name, written.count()))
    return spark.createDataFrame(report, "task_index long, task string, rows long")

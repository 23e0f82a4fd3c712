"""Space-time cells of taxi pickups and the Getis-Ord Gi* hot-spot statistic.

A pickup falls in cell ``(x, y, z)`` with ``x = floor(lon / step)`` and
``y = floor(lat / step)`` (double division, so 40.76 lands in 4075) and ``z``
its time step, by default the day of month. Only cells inside a fixed grid
envelope are kept. The count cube is sparse: only occupied cells have a row.

Statistics follow Getis-Ord Gi* with binary weights over the 3 x 3 x 3 block
around a cell. The grid mean and standard deviation divide by all ``N`` grid
cells, so empty cells count as zeros::

    mean   = total / N
    stddev = sqrt(sum_squares / N - mean^2)          (variance clamped at 0)
    Gi*    = (S - mean * W) / (stddev * sqrt((W * N - W * W) / (N - 1)))

where ``S`` sums the counts of occupied cells in the block (the cell itself
included) and ``W`` is the number of grid cells in the block. A zero
denominator gives NULL, sorted last.

The cube holds at most ``N`` rows whatever the number of trips, so everything
after the first aggregation is small; the trip scan is partially aggregated
on the map side, which also absorbs a hot pickup location.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from hotgrid.plans.components import connected_components
from hotgrid.sources.typed import usable_trips
from hotgrid.sources.versioned import folder_exists


@dataclass(frozen=True)
class Grid:
    """Inclusive integer bounds of the space-time grid and its binning rules.

    ``time_step`` is ``"day_of_month"`` (months fold together, every month
    counting as 31 days), ``"day_of_year"`` or ``"hour_of_day"`` (0-23, all
    days folded together, for daily rhythms).
    """

    x_min: int = -7450
    x_max: int = -7370
    y_min: int = 4050
    y_max: int = 4090
    z_min: int = 1
    z_max: int = 31
    step: float = 0.01
    time_step: str = "day_of_month"

    @property
    def cells(self) -> int:
        """Number of grid cells ``N``, empty ones included."""
        return (self.x_max - self.x_min + 1) * (self.y_max - self.y_min + 1) * (self.z_max - self.z_min + 1)


NEW_YORK = Grid()
NEW_YORK_BY_DAY_OF_YEAR = Grid(z_max=366, time_step="day_of_year")
NEW_YORK_BY_HOUR = Grid(z_min=0, z_max=23, time_step="hour_of_day")


def time_step(ts, kind: str = "day_of_month"):
    """Time index of a timestamp column: day of month (1-31) or day of year (1-366)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if kind == "day_of_month":
        return F.dayofmonth(col).cast("long")
    if kind == "day_of_year":
        return F.dayofyear(col).cast("long")
    if kind == "hour_of_day":
        return F.hour(col).cast("long")
    raise ValueError(f"unknown time step {kind!r}")


def assign_cells(trips: DataFrame, grid: Grid = NEW_YORK, *keep: str) -> DataFrame:
    """``(*keep, x, y, z)`` for every trip with usable pickup point and time; not clipped."""
    return usable_trips(trips).select(
        *keep,
        F.floor(F.col("x") / F.lit(grid.step)).alias("x"),
        F.floor(F.col("y") / F.lit(grid.step)).alias("y"),
        time_step("ts", grid.time_step).alias("z"),
    )


def inside_grid(grid: Grid = NEW_YORK):
    """Predicate on ``x, y, z`` columns: the cell lies in the grid envelope."""
    return (F.col("x").between(grid.x_min, grid.x_max)
            & F.col("y").between(grid.y_min, grid.y_max)
            & F.col("z").between(grid.z_min, grid.z_max))


def clip_cells(cells: DataFrame, grid: Grid = NEW_YORK) -> DataFrame:
    """Cells inside the grid envelope, bounds inclusive."""
    return cells.where(inside_grid(grid))


def cell_counts(trips: DataFrame, grid: Grid = NEW_YORK, *by: str) -> DataFrame:
    """Sparse count cube ``(*by, x, y, z, count)`` of clipped usable trips."""
    cells = clip_cells(assign_cells(trips, grid, *by), grid)
    return cells.groupBy(*by, "x", "y", "z").agg(F.count(F.lit(1)).alias("count"))


def sum_of_squares(count: str) -> Column:
    """Exact sum of squared counts; the square of a count above three billion does not fit a long."""
    wide = F.col(count).cast("decimal(19,0)")
    return F.sum(wide * wide)


def grid_moments(cube: DataFrame, grid: Grid = NEW_YORK, *by: str) -> DataFrame:
    """``(*by, cells, total, sum_squares, mean, stddev)`` over all ``N`` grid cells.

    ``sum_squares`` is NULL where it does not fit a long; the deviation is right there too.
    """
    n = grid.cells
    agg = cube.groupBy(*by).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(sum_of_squares("count"), F.lit(0)).alias("squares"),
    )
    mean = F.col("total") / F.lit(float(n))
    variance = F.col("squares").cast("double") / F.lit(float(n)) - F.col("mean") * F.col("mean")
    return (agg.withColumn("mean", mean)
            .withColumn("stddev", F.sqrt(F.greatest(variance, F.lit(0.0))))
            .select(*by, F.lit(n).cast("long").alias("cells"), "total",
                    F.col("squares").try_cast("long").alias("sum_squares"), "mean", "stddev"))


_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _spread_to_block(cube: DataFrame, *by: str) -> DataFrame:
    """Each occupied cell repeated for the 27 cells of its 3 x 3 x 3 block."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in _OFFSETS])
    return (cube.withColumn("__o", F.explode(offsets))
            .select(*by, "x", "y", "z", "count",
                    (F.col("x") + F.col("__o.dx")).alias("tx"),
                    (F.col("y") + F.col("__o.dy")).alias("ty"),
                    (F.col("z") + F.col("__o.dz")).alias("tz"),
                    ((F.col("__o.dx") == 0) & (F.col("__o.dy") == 0) & (F.col("__o.dz") == 0)).alias("itself")))


def block_sums(cube: DataFrame, *by: str) -> DataFrame:
    """``(*by, x, y, z, count, neighbor_sum)`` for every occupied cell.

    Each cell sends its count to the 27 cells of its block; sums are grouped
    by the receiving cell, and only receivers that are occupied themselves
    (those that received their own count) are kept. No join is needed.
    """
    spread = _spread_to_block(cube, *by)
    sums = spread.groupBy(*by, "tx", "ty", "tz").agg(
        F.sum("count").alias("neighbor_sum"), F.max(F.when(F.col("itself"), F.col("count"))).alias("own"))
    return sums.where(F.col("own").isNotNull()).select(
        *by, F.col("tx").alias("x"), F.col("ty").alias("y"), F.col("tz").alias("z"),
        F.col("own").cast("long").alias("count"), F.col("neighbor_sum").cast("long").alias("neighbor_sum"))


def neighbor_sums(cube: DataFrame, *by: str) -> DataFrame:
    """``(*by, x, y, z, neighbor_sum)``: block sum ``S`` of every occupied cell."""
    return block_sums(cube, *by).drop("count")


def neighbor_pairs(cube: DataFrame) -> DataFrame:
    """``(x, y, z, nx, ny, nz, ncount)``: occupied cells paired with occupied cells of their block.

    An equi-join of the 27 block positions of each cell to the cube; a cell
    is paired with itself.
    """
    spread = _spread_to_block(cube).select("x", "y", "z", "tx", "ty", "tz")
    targets = cube.select(F.col("x").alias("tx"), F.col("y").alias("ty"), F.col("z").alias("tz"),
                          F.col("count").alias("ncount"))
    return spread.join(targets, on=["tx", "ty", "tz"], how="inner").select(
        "x", "y", "z", F.col("tx").alias("nx"), F.col("ty").alias("ny"), F.col("tz").alias("nz"), "ncount")


def neighbor_count(grid: Grid = NEW_YORK):
    """Column ``W``: grid cells in the 3 x 3 x 3 block of ``(x, y, z)``, the cell included.

    27 inside, 18 on a face, 12 on an edge, 8 at a corner.
    """
    def axis(c, lo, hi):
        return F.least(F.col(c) + 1, F.lit(hi)) - F.greatest(F.col(c) - 1, F.lit(lo)) + 1
    return (axis("x", grid.x_min, grid.x_max) * axis("y", grid.y_min, grid.y_max)
            * axis("z", grid.z_min, grid.z_max)).cast("long")


def neighbor_counts(cube: DataFrame, grid: Grid = NEW_YORK) -> DataFrame:
    """``(x, y, z, neighbor_count)`` for every occupied cell."""
    return cube.select("x", "y", "z", neighbor_count(grid).alias("neighbor_count"))


def g_score(s, w, mean, stddev, n: int):
    """Gi* column from neighbourhood sum ``s``, neighbour count ``w`` and grid moments."""
    s, w = s.cast("double"), w.cast("double")
    nf = F.lit(float(n))
    numerator = s - mean * w
    denominator = stddev * F.sqrt(F.try_divide(w * nf - w * w, F.lit(float(n - 1))))
    return F.when(denominator != 0, numerator / denominator)


def getis_ord(cube: DataFrame, grid: Grid = NEW_YORK) -> DataFrame:
    """``(x, y, z, count, neighbor_sum, neighbor_count, g_score)`` for every occupied cell.

    The grid moments enter as one scalar subquery, evaluated once, and the
    cube's shuffle is reused between the subquery and the main plan.
    """
    moments = grid_moments(cube, grid).select(F.struct("mean", "stddev").alias("m")).scalar()
    scored = block_sums(cube).withColumn("neighbor_count", neighbor_count(grid))
    return scored.select(
        "x", "y", "z", "count", "neighbor_sum", "neighbor_count",
        g_score(F.col("neighbor_sum"), F.col("neighbor_count"), moments["mean"], moments["stddev"], grid.cells)
        .alias("g_score"))


def rank_order(*by: str):
    """Sort keys of the hot-cell ranking: highest score first, NULL last, ties by z, y, x."""
    return [*by, F.desc_nulls_last("g_score"), F.asc("z"), F.asc("y"), F.asc("x")]


def top_cells(scored: DataFrame, k: int = 50, with_score: bool = True) -> DataFrame:
    """The ``k`` best cells by Gi*; a top-k sort, not a full sort."""
    cols = ["x", "y", "z", "g_score"] if with_score else ["x", "y", "z"]
    return scored.orderBy(*rank_order()).limit(k).select(*cols)


def hot_cells(trips: DataFrame, grid: Grid = NEW_YORK, k: int = 50, with_score: bool = True) -> DataFrame:
    """Top ``k`` space-time cells of typed trips ``(ts, x, y)`` by Gi*, as one lazy plan."""
    return top_cells(getis_ord(cell_counts(trips, grid), grid), k, with_score)


def dense_cell_counts(cube: DataFrame, grid: Grid = NEW_YORK) -> DataFrame:
    """``(x, y, z, count)`` for all ``N`` grid cells, empty ones with count 0.

    The envelope is generated with ``range`` (bounded by the grid, never by
    the data) and joined to the sparse cube.
    """
    spark = cube.sparkSession
    nx = grid.x_max - grid.x_min + 1
    ny = grid.y_max - grid.y_min + 1
    nz = grid.z_max - grid.z_min + 1
    all_cells = spark.range(grid.cells).select(
        (F.col("id") % nx + grid.x_min).alias("x"),
        ((F.col("id") / nx).cast("long") % ny + grid.y_min).alias("y"),
        ((F.col("id") / (nx * ny)).cast("long") % nz + grid.z_min).alias("z"))
    return (all_cells.join(cube, on=["x", "y", "z"], how="left")
            .select("x", "y", "z", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def per_group_top_cells(scored: DataFrame, group: str, k: int = 50) -> DataFrame:
    """Top ``k`` cells within each value of ``group`` (for example a month)."""
    w = Window.partitionBy(group).orderBy(*rank_order())
    return scored.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).drop("__rank")


def grouped_getis_ord(cube: DataFrame, group: str, grid: Grid = NEW_YORK) -> DataFrame:
    """Gi* per occupied cell, scored separately within each value of ``group``.

    The per-group moments are one row per group and are joined by group key.
    """
    moments = grid_moments(cube, grid, group).select(group, "mean", "stddev")
    scored = (block_sums(cube, group)
              .join(F.broadcast(moments), on=group, how="inner")
              .withColumn("neighbor_count", neighbor_count(grid)))
    return scored.select(group, "x", "y", "z", "count", "neighbor_sum", "neighbor_count",
                         g_score(F.col("neighbor_sum"), F.col("neighbor_count"), F.col("mean"), F.col("stddev"),
                                 grid.cells).alias("g_score"))


def clip_report(trips: DataFrame, grid: Grid = NEW_YORK) -> DataFrame:
    """One row accounting for every trip record: unusable, outside the grid, or in it."""
    x = F.floor(F.col("x") / F.lit(grid.step))
    y = F.floor(F.col("y") / F.lit(grid.step))
    z = time_step("ts", grid.time_step)
    bad_point = F.col("x").isNull()
    bad_time = F.col("ts").isNull()
    usable = ~bad_point & ~bad_time
    inside = (x.between(grid.x_min, grid.x_max) & y.between(grid.y_min, grid.y_max)
              & z.between(grid.z_min, grid.z_max))

    def n(cond):
        return F.count(F.when(cond, 1)).cast("long")

    return trips.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        n(bad_point).alias("bad_point"),
        n(bad_time).alias("bad_time"),
        n(~usable).alias("unusable"),
        n(usable & ~inside).alias("outside_grid"),
        n(usable & inside).alias("in_grid"),
    )


def hot_cell_lines(top: DataFrame) -> DataFrame:
    """``(line_no, line)``: ranked cells as CSV lines ``x,y,z``, line 1 the hottest.

    ``top`` is already cut to k rows, so numbering them in one window is cheap.
    """
    w = Window.orderBy(*rank_order())
    return top.select(
        F.row_number().over(w).cast("long").alias("line_no"),
        F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string"), F.col("z").cast("string")).alias("line"))


def monthly_top_cells(trips: DataFrame, grid: Grid = NEW_YORK, k: int = 50) -> DataFrame:
    """``(month, x, y, z, g_score)``: the ``k`` best cells of each pickup month, each month scored alone.

    One plan for all months: the cube, moments and block sums are keyed by
    month, and the ranking window is partitioned by month (at most ``N``
    occupied cells per month).
    """
    monthly = trips.withColumn("month", F.date_format("ts", "yyyy-MM"))
    cube = cell_counts(monthly, grid, "month")
    scored = grouped_getis_ord(cube, "month", grid)
    return per_group_top_cells(scored, "month", k).select("month", "x", "y", "z", "g_score")


MONTHLY_SCHEMA = "x bigint, y bigint, z bigint, g_score double, month string, run int"


def write_monthly_top_cells(trips: DataFrame, out: str, grid: Grid = NEW_YORK, k: int = 50,
                            replace: Collection[str] = ()) -> list[str]:
    """Write each month's top cells to ``out/month=YYYY-MM``; returns the months written.

    Months that ``out`` already holds are complete and are skipped, so a rerun
    after a stop computes only the missing ones. Months named in ``replace``
    are computed again: their new rows go to a new ``run`` folder inside the
    month's folder, which readers prefer, and nothing is deleted. A month
    without cells in the grid is written as one row of nulls.
    """
    spark = trips.sparkSession
    done = {}
    if folder_exists(spark, out):
        runs = spark.read.schema(MONTHLY_SCHEMA).parquet(out).groupBy("month").agg(F.max("run"))
        done = {month: run for month, run in runs.collect()}
    month = F.date_format("ts", "yyyy-MM")
    found = {r[0] for r in usable_trips(trips).select(month).distinct().collect()}
    pending = sorted(found - done.keys() | set(replace))
    if pending:
        top = monthly_top_cells(trips.where(month.isin(pending)), grid, k)
        rows = spark.createDataFrame([(m,) for m in pending], "month string").join(top, "month", "left")
        (rows.withColumn("run", F.lit(max(done.values(), default=0) + 1)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "run").parquet(out))
    return pending


def read_monthly_top_cells(spark: SparkSession, out: str) -> DataFrame:
    """``(month, x, y, z, g_score)`` of the last run of each month in ``out``."""
    rows = spark.read.schema(MONTHLY_SCHEMA).parquet(out)
    last = rows.groupBy("month").agg(F.max("run").alias("run"))
    return rows.join(last, ["month", "run"]).where(F.col("x").isNotNull()).select("month", "x", "y", "z", "g_score")


# Two-sided standard normal critical values for 90%, 95% and 99% confidence.
CONFIDENCE_LEVELS = ((3, 2.576), (2, 1.960), (1, 1.645))


def confidence_bins(scored: DataFrame) -> DataFrame:
    """``(x, y, z, count, g_score, bin)``: each occupied cell classed as a hot or cold spot.

    ``bin`` is +3, +2, +1 for hot spots at 99, 95 and 90 percent confidence
    (Gi* z-score at or above 2.576, 1.960, 1.645), the negatives for cold
    spots, and 0 for cells that are neither (or have no score).
    """
    magnitude = F.abs(F.col("g_score"))
    level = F.lit(0)
    for b, critical in reversed(CONFIDENCE_LEVELS):
        level = F.when(magnitude >= critical, F.lit(b)).otherwise(level)
    signed = F.when(F.col("g_score") < 0, -level).otherwise(level)
    return scored.select("x", "y", "z", "count", "g_score", F.coalesce(signed, F.lit(0)).cast("long").alias("bin"))


def hot_spot_regions(cube: DataFrame, grid: Grid = NEW_YORK, least_score: float = CONFIDENCE_LEVELS[0][1]) -> DataFrame:
    """Significant hot cells merged into regions: one row each with its peak, size and extent.

    A cell is hot from ``least_score`` on (99% confidence). Hot cells within
    one step of each other on every axis are in one region. Returns the cell
    ``(x, y, z, g_score)`` with the highest score of the region (ties: lowest
    z, y, x), its ``cells`` and ``pickups``, and ``x_min`` to ``z_max``.
    """
    place = F.struct("z", "y", "x")
    hot = getis_ord(cube, grid).where(F.col("g_score") >= least_score).select(
        place.alias("cell"), "x", "y", "z", "count", "g_score").checkpoint()
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                      for dx, dy, dz in _OFFSETS if (dx, dy, dz) > (0, 0, 0)])  # each pair of neighbours once
    near = hot.select("cell", "x", "y", "z", F.explode(steps).alias("o")).select(
        "cell", (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"), (F.col("z") + F.col("o.dz")).alias("z"))
    links = near.join(hot.select(F.col("cell").alias("other"), "x", "y", "z"), ["x", "y", "z"])
    regions = connected_components(links, "cell", "other").withColumnRenamed("node", "cell")
    extent = [f(axis).alias(f"{axis}_{name}") for axis in "xyz" for name, f in (("min", F.min), ("max", F.max))]
    peak = F.min(F.struct((-F.col("g_score")).alias("cold"), "z", "y", "x", "g_score")).alias("peak")
    return (hot.join(regions, "cell", "left").groupBy(F.coalesce("component", "cell"))
            .agg(peak, F.count("*").alias("cells"), F.sum("count").alias("pickups"), *extent)
            .select("peak.x", "peak.y", "peak.z", "peak.g_score", "cells", "pickups", "x_min", "x_max", "y_min", "y_max",
                    "z_min", "z_max"))


def monthly_trends(trips: DataFrame, grid: Grid = NEW_YORK) -> DataFrame:
    """``(month, x, y, z, g_score, previous_g_score, change)`` for every cell occupied in a month.

    Each pickup month is scored alone (as :func:`monthly_top_cells`, without
    the cut). ``previous_g_score`` is the cell's score in the preceding
    calendar month, NULL when the cell was not occupied then; ``change`` is the
    difference. The previous month is matched by an equi-join on the cell and
    month, so no window spans a whole month.
    """
    monthly = trips.withColumn("month", F.date_format("ts", "yyyy-MM"))
    scored = grouped_getis_ord(cell_counts(monthly, grid, "month"), "month", grid).select(
        "month", "x", "y", "z", "g_score")
    following = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    previous = scored.select(following.alias("month"), "x", "y", "z", F.col("g_score").alias("previous_g_score"))
    return (scored.join(previous, on=["month", "x", "y", "z"], how="left")
            .withColumn("change", F.col("g_score") - F.col("previous_g_score")))

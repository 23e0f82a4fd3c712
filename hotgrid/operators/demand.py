"""What taxi trips tell a dispatcher: waits after dropoffs, a pickup forecast, and flows that can be published.

All places are cells of a city grid (see :mod:`hotgrid.operators.cells`).
"""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.geometry import parse_time
from hotgrid.operators.cells import NEW_YORK, Grid
from hotgrid.operators.trips import type_records
from hotgrid.sources.typed import type_dropoffs, usable_trips

LONGEST_WAIT = 14_400  # seconds; a longer one is a break
LEAST_TRIPS = 10
BLUR_LEVELS = 7
HISTORY_WEEKS = 8
# City-wide expectation counts for as much as this many pickups of the cell itself.
PRIOR_PICKUPS = 50.0


def _cell(x: str, y: str, grid: Grid) -> tuple[Column, Column]:
    return F.floor(F.col(x) / F.lit(grid.step)), F.floor(F.col(y) / F.lit(grid.step))


def _in_city(x: str, y: str, grid: Grid) -> Column:
    return F.col(x).between(grid.x_min, grid.x_max) & F.col(y).between(grid.y_min, grid.y_max)


def _hour_number(ts: str) -> Column:
    """Hours since 1970 by the clock, without a time zone."""
    return F.unix_date(F.col(ts).cast("date")).cast("bigint") * 24 + F.hour(ts)


def _clock(ts: str) -> Column:
    """Microseconds since 1970 by the clock, without a time zone."""
    seconds = F.extract(F.lit("SECOND"), F.col(ts)).cast("decimal(8,6)")
    return (_hour_number(ts) * 60 + F.minute(ts)) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def cab_waits(raw: DataFrame, grid: Grid = NEW_YORK, longest: int = LONGEST_WAIT) -> DataFrame:
    """``(x, y, waits, median_wait)``: seconds that cabs wait after a dropoff in each cell for their next pickup.

    A cab's trips are ordered by pickup time, then trip number; re-delivered
    copies are one trip. Negative waits, waits above ``longest`` and dropoffs
    without a usable time or place are left out. Trips are put in order hour by
    hour, and only the last one of an hour looks for the cab's next hour, so a
    cab with very many trips is no single task.
    """
    records = type_dropoffs(raw.withColumn("picked_up", parse_time("pickup_time")), "trip_id", "medallion", "picked_up")
    hour = Window.partitionBy("medallion", "hour").orderBy("picked", "trip_id")
    ordered = (records.where(F.col("picked_up").isNotNull() & F.col("medallion").isNotNull())
               .select("trip_id", "medallion", _hour_number("picked_up").alias("hour"), _clock("picked_up").alias("picked"),
                       _clock("ts").alias("dropped"), *[c.alias(n) for c, n in zip(_cell("x", "y", grid), "xy")])
               .repartition("medallion", "hour").dropDuplicates(["medallion", "hour", "trip_id"])
               .withColumn("next", F.lead("picked").over(hour)).withColumn("first", F.first("picked").over(hour)))
    last = ordered.where(F.col("next").isNull()).withColumn(
        "next", F.lead("first").over(Window.partitionBy("medallion").orderBy("hour")))
    waits = (ordered.where(F.col("next").isNotNull()).unionByName(last).where(_in_city("x", "y", grid))
             .withColumn("wait", (F.col("next") - F.col("dropped")) / 1_000_000).where(F.col("wait").between(0, longest)))
    # Equal waits are counted first: a busy cell has no more rows here than there are lengths of a wait.
    counted = waits.groupBy("x", "y", "wait").agg(F.count("*").alias("n"))
    return counted.groupBy("x", "y").agg(F.sum("n").alias("waits"), F.percentile("wait", 0.5, F.col("n")).alias("median_wait"))


def private_trip_flows(raw: DataFrame, least: int = LEAST_TRIPS, levels: int = BLUR_LEVELS, grid: Grid = NEW_YORK) -> DataFrame:
    """``(level, pickup_x, pickup_y, dropoff_x, dropoff_y, day, trips)``: daily flows of at least ``least`` trips each.

    Trips are grouped by pickup cell, dropoff cell and pickup date. Groups that
    are too small go on to the next level, where cells are twice as wide; what
    is still too small after the last level is withheld. No trip counts twice,
    copies included. Trips are counted once, and levels add up those counts.
    """
    places = ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
    cells = dict(zip(places, [*_cell("pickup_x", "pickup_y", grid), *_cell("dropoff_x", "dropoff_y", grid)]))
    rest = (type_records(raw).where(F.col("pickup_ts").isNotNull())
            .select("trip_id", *[c.alias(n) for n, c in cells.items()], F.col("pickup_ts").cast("date").alias("day"))
            .where(_in_city("pickup_x", "pickup_y", grid) & _in_city("dropoff_x", "dropoff_y", grid))
            .dropDuplicates(["trip_id"]).withColumn("trips", F.lit(1)))
    published = []
    for level in range(levels):
        groups = rest.groupBy(*places, "day").agg(F.sum("trips").alias("trips")).checkpoint()
        published.append(groups.where(F.col("trips") >= least).select(F.lit(level).cast("bigint").alias("level"), *places, "day", "trips"))
        rest = groups.where(F.col("trips") < least).withColumns({p: F.shiftright(p, 1) for p in places})
    return functools.reduce(DataFrame.union, published)


def forecast_demand(trips: DataFrame, month: date, grid: Grid = NEW_YORK, weeks: int = HISTORY_WEEKS,
                    prior: float = PRIOR_PICKUPS) -> DataFrame:
    """``(x, y, hour, actual, forecast)``: pickups of every cell in every hour of ``month``, which begins on that day.

    The forecast is learned from the ``weeks`` before. A cell is expected to
    share the city's weekly rhythm at its own level; the more pickups it has in
    an hour of the week, the more its own mean for that hour counts instead
    (the posterior mean of a Poisson rate). A cell without earlier pickups has
    a forecast of 0. ``trips`` are typed records ``(ts, x, y)``, copies included.
    """
    after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    start, end = ((d - date(1970, 1, 1)).days * 24 for d in (month, after))
    week, columns, rows = 168, grid.x_max - grid.x_min + 1, grid.y_max - grid.y_min + 1
    x, y = _cell("x", "y", grid)
    hourly = (usable_trips(trips).select(x.alias("x"), y.alias("y"), _hour_number("ts").alias("at"))
              .where(_in_city("x", "y", grid) & (F.col("at") >= start - weeks * week) & (F.col("at") < end))
              .groupBy("x", "y", "at").agg(F.count("*").alias("actual")))
    own = (hourly.where(F.col("at") < start).groupBy("x", "y", (F.col("at") % week).alias("slot"))
           .agg(F.sum("actual").alias("own")))
    level = own.groupBy("x", "y").agg(F.sum("own").alias("level"))
    rhythm = own.groupBy("slot").agg(F.sum("own").alias("city"))
    total = own.agg(F.sum("own").alias("total"))
    share = rhythm.select("slot", (F.col("city") / total.scalar()).alias("share"))
    place = F.floor(F.col("id") / (end - start))
    cells = trips.sparkSession.range(columns * rows * (end - start)).select(
        (place % columns + grid.x_min).alias("x"), (F.floor(place / columns) + grid.y_min).alias("y"),
        (F.col("id") % (end - start) + start).alias("at")).withColumn("slot", F.col("at") % week)
    known = (cells.join(hourly.where(F.col("at") >= start), ["x", "y", "at"], "left").join(level, ["x", "y"], "left")
             .join(share, "slot", "left").join(own, ["x", "y", "slot"], "left"))
    expected = F.coalesce(F.col("level") * F.col("share") / weeks, F.lit(0.0))
    hour = F.lit(month.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(hours=(F.col("at") - start).cast("int"))
    return known.select("x", "y", hour.alias("hour"), F.coalesce("actual", F.lit(0)).alias("actual"),
                        (expected * (F.coalesce("own", F.lit(0)) + prior) / (expected * weeks + prior)).alias("forecast"))

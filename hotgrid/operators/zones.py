"""Pickup counts per city zone (hot zones) and their variants.

Zones are keyed by their raw rectangle text, byte for byte: a text listed on
two lines counts every pickup twice, and texts that differ only in spaces or
trailing zeros are different zones.

Plan shape: zone rows are first collapsed to distinct rectangles with a line
multiplicity, so the join carries one build row per distinct rectangle. The
zone list is small and its exploded grid keys are counted before it is
broadcast; the trip side is then joined where it lies, with no shuffle, and
the per-zone aggregation is combined on the map side before its (small)
shuffle. A pickup location shared by a large share of the trips is therefore
never a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hotgrid.functions.geometry import contains
from hotgrid.operators.cells import NEW_YORK, Grid, sum_of_squares
from hotgrid.plans.gridjoin import RangeGrid, is_small, range_join, rectangle_pairs

# Grid of the zone joins: None picks it from the zone list (see gridjoin.choose_grid).
ZONE_GRID: RangeGrid | None = None

_CORNERS = ["x1", "y1", "x2", "y2"]


def distinct_zones(zones: DataFrame) -> DataFrame:
    """``(rectangle, x1, y1, x2, y2, lines)``: usable zone texts with their line count."""
    return (zones.where(F.col("x1").isNotNull())
            .groupBy("rectangle", *_CORNERS)
            .agg(F.count(F.lit(1)).alias("lines")))


def zone_pickups(pickups: DataFrame, zones: DataFrame, *by: str, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(rectangle, *by, count)``: (zone line, pickup) pairs with the pickup inside, per text.

    ``pickups`` are typed trips with ``x``, ``y`` and the ``by`` columns;
    rows with an unusable pickup never match.
    """
    inside = pickups_inside(pickups, zones, *by, grid=grid)
    return inside.select("rectangle", *by, (F.col("pickups") * F.col("lines")).alias("count"))


def pickups_inside(pickups: DataFrame, zones: DataFrame, *by: str, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(rectangle, *by, lines, pickups)``: pickups inside each distinct zone text, with its line count."""
    pts = pickups.select(*by, F.col("x").alias("__px"), F.col("y").alias("__py"))
    pairs = range_join(pts, distinct_zones(zones), point_xy=("__px", "__py"), grid=grid)
    return pairs.groupBy("rectangle", "lines", *by).agg(F.count(F.lit(1)).cast("long").alias("pickups"))


def hot_zones(pickups: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(rectangle, count)`` for zone texts with at least one pickup, ascending by text."""
    return zone_pickups(pickups, zones, grid=grid).orderBy("rectangle")


def hot_zones_all(pickups: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(rectangle, count)`` for every usable zone text, 0 when no pickup is inside."""
    texts = distinct_zones(zones).select("rectangle")
    counts = zone_pickups(pickups, zones, grid=grid)
    return (texts.join(counts, on="rectangle", how="left")
            .select("rectangle", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def zone_line_counts(pickups: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(zone_id, rectangle, count)`` per usable zone line: pickups inside that line's zone.

    Unlike :func:`hot_zones`, a zone listed twice is counted once on each line.
    """
    lines = zones.where(F.col("x1").isNotNull()).select("zone_id", "rectangle")
    per_line = pickups_inside(pickups, zones, grid=grid).select("rectangle", F.col("pickups").alias("count"))
    return (lines.join(per_line, on="rectangle", how="left")
            .select("zone_id", "rectangle", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def hot_zone_ranking(counts: DataFrame) -> DataFrame:
    """``(rectangle, count, rank)`` with rank = 1 + number of zones with a larger count.

    Ranks are computed over the distinct count values (at most one row per
    zone), then joined back, so no window holds the whole result.
    """
    by_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("__zones"))
    w = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_count.select("count", (F.coalesce(F.sum("__zones").over(w), F.lit(0)) + 1).cast("long").alias("rank"))
    return counts.join(F.broadcast(ranks), on="count").select("rectangle", "count", "rank")


def trip_zone_pairs(pickups: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(zone_id, rectangle, trip_id, pickup_point)`` per (zone line, trip record) with the pickup inside."""
    pts = pickups.select("trip_id", "pickup_point", F.col("x").alias("__px"), F.col("y").alias("__py"))
    z = zones.where(F.col("x1").isNotNull()).select("zone_id", "rectangle", *_CORNERS)
    pairs = range_join(pts, z, point_xy=("__px", "__py"), grid=grid)
    return pairs.select("zone_id", "rectangle", "trip_id", "pickup_point")


def daily_zone_counts(trips: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(rectangle, day, count)`` per zone text and pickup date, count at least 1.

    Only trips with a usable pickup time count.
    """
    dated = trips.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    return zone_pickups(dated, zones, "day", grid=grid).select("rectangle", "day", "count")


def hot_zone_lines(counts: DataFrame) -> DataFrame:
    """``(line_no, line)``: the hot-zone CSV lines, ``"rectangle",count``, ascending by text."""
    w = Window.orderBy("rectangle")
    return counts.select(
        F.row_number().over(w).cast("long").alias("line_no"),
        F.concat(F.lit('"'), F.col("rectangle"), F.lit('",'), F.col("count").cast("string")).alias("line"))


def zone_hot_spots(pickups: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """Getis-Ord Gi* over city zones: ``(rectangle, count, neighbor_sum, neighbor_count, g_score)``.

    Each distinct usable zone text is one place, with ``count`` the pickups
    inside it (a zone listed twice is still one place). Two zones are
    neighbours when their closed envelopes intersect or touch; a zone is its
    own neighbour. With ``N`` zones, ``S`` the neighbourhood sum of counts and
    ``W`` the number of neighbours::

        mean = sum(count) / N,  sd = sqrt(sum(count^2) / N - mean^2)
        Gi*  = (S - mean * W) / (sd * sqrt((W * N - W * W) / (N - 1)))

    NULL when the denominator is 0. Neighbour pairs come from a grid join of
    the zone envelopes, not from comparing every pair. Runs one job over the
    trips (per-zone counts, checkpointed); the rest works on the zone list.
    """
    places = distinct_zones(zones).select(
        "rectangle", F.least("x1", "x2").alias("xmin"), F.least("y1", "y2").alias("ymin"),
        F.greatest("x1", "x2").alias("xmax"), F.greatest("y1", "y2").alias("ymax"))
    inside = pickups_inside(pickups, zones, grid=grid).select("rectangle", "pickups")
    # One row per zone: the only part that reads the trips. It is used three times
    # below, so it is written once to the checkpoint folder (which also cuts lineage).
    counted = (places.select("rectangle").join(inside, on="rectangle", how="left")
               .select("rectangle", F.coalesce(F.col("pickups"), F.lit(0)).cast("long").alias("count"))
               .checkpoint(eager=True))
    # Neighbour pairs depend on the zone list only, so their planning never touches the trips.
    a = places.select(*[F.col(c).alias(f"a_{c}") for c in places.columns])
    b = places.select(*[F.col(c).alias(f"b_{c}") for c in places.columns])
    pairs = rectangle_pairs(a, b, left_box=("a_xmin", "a_ymin", "a_xmax", "a_ymax"),
                            right_box=("b_xmin", "b_ymin", "b_xmax", "b_ymax"))
    neighbor_counts = counted.select(F.col("rectangle").alias("b_rectangle"), F.col("count").alias("b_count"))
    sums = (pairs.select("a_rectangle", "b_rectangle").join(neighbor_counts, on="b_rectangle")
            .groupBy(F.col("a_rectangle").alias("rectangle"))
            .agg(F.sum("b_count").cast("long").alias("neighbor_sum"),
                 F.count(F.lit(1)).cast("long").alias("neighbor_count")))
    moments = counted.agg(F.struct(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("count").cast("double").alias("total"),
        sum_of_squares("count").cast("double").alias("squares"))).scalar()
    n = moments["n"]
    mean = F.try_divide(moments["total"], n)
    sd = F.sqrt(F.greatest(F.try_divide(moments["squares"], n) - mean * mean, F.lit(0.0)))
    w = F.col("neighbor_count").cast("double")
    denominator = sd * F.sqrt(F.try_divide(w * n - w * w, n - F.lit(1.0)))
    g = F.when(denominator != 0, (F.col("neighbor_sum") - mean * w) / denominator)
    return (counted.select("rectangle", "count").join(sums, on="rectangle", how="inner")
            .select("rectangle", "count", "neighbor_sum", "neighbor_count", g.alias("g_score")))


def od_flows(trips: DataFrame, zones: DataFrame, grid: RangeGrid | None = ZONE_GRID) -> DataFrame:
    """``(pickup_zone, dropoff_zone, trips)``: trips by the zone of their pickup and of their dropoff.

    ``trips`` are typed records with ``pickup_x, pickup_y, dropoff_x,
    dropoff_y``; both points must be usable. Zones are distinct rectangle
    texts; a trip whose points lie in overlapping zones counts once for each
    (pickup zone, dropoff zone) pair. With a zone list small enough to be
    broadcast, trips stay where they are until they are counted.
    """
    ends = (trips.where(F.col("pickup_x").isNotNull() & F.col("dropoff_x").isNotNull())
            .select("pickup_x", "pickup_y", "dropoff_x", "dropoff_y"))
    places = distinct_zones(zones).select("rectangle", *_CORNERS)
    picked = range_join(ends, places, point_xy=("pickup_x", "pickup_y"), grid=grid).select(
        F.col("rectangle").alias("pickup_zone"), "dropoff_x", "dropoff_y")
    dropped = range_join(picked, places, point_xy=("dropoff_x", "dropoff_y"), grid=grid)
    return (dropped.groupBy("pickup_zone", F.col("rectangle").alias("dropoff_zone"))
            .agg(F.count(F.lit(1)).cast("long").alias("trips")))


# Largest number of (zone, cell) pairs whose table is broadcast to the trips.
BROADCAST_ZONE_CELLS = 300_000


def unzoned_pickups(pickups: DataFrame, zones: DataFrame, grid: Grid = NEW_YORK,
                    broadcast_rows: int = BROADCAST_ZONE_CELLS) -> DataFrame:
    """``(x, y, pickups, unzoned)``: map cells of ``grid`` with pickups that no zone contains.

    ``pickups`` counts all usable pickups of the cell. A cell that lies in one
    zone as a whole is settled without a look at its points; elsewhere a pickup
    is tested against the zones that reach into its cell. Repeated and
    overlapping zones change nothing, since a pickup is never paired with them.
    """
    rounding = 1e-9  # a cell's edges, as doubles, are not exactly its multiples of the step
    corners = {"west": F.least("x1", "x2"), "south": F.least("y1", "y2"), "east": F.greatest("x1", "x2"),
               "north": F.greatest("y1", "y2")}
    boxes = (distinct_zones(zones).where("(x1 <= x2 and y1 <= y2) or (x2 <= x1 and y2 <= y1)")
             .select(*[c.alias(name) for name, c in corners.items()]).distinct())

    def cells(low: str, high: str, first: int, last: int):
        def number(corner, pad):
            inside = F.greatest(F.least((F.col(corner) + pad) / grid.step, F.lit(last + 1.0)), F.lit(first - 1.0))
            return F.floor(inside)
        start, stop = F.greatest(number(low, -rounding), F.lit(first)), F.least(number(high, rounding), F.lit(last))
        return F.explode(F.when(start <= stop, F.sequence(start, stop)))

    reached = (boxes.withColumn("x", cells("west", "east", grid.x_min, grid.x_max))
               .withColumn("y", cells("south", "north", grid.y_min, grid.y_max)))
    whole = F.lit(True)
    for cell, low, high in (("x", "west", "east"), ("y", "south", "north")):
        whole &= ((F.col(low) <= F.col(cell) * grid.step - rounding) & ((F.col(cell) + 1) * grid.step + rounding <= F.col(high)))
    covers = reached.groupBy("x", "y").agg(F.max(whole).alias("whole"), F.collect_list(F.when(~whole, F.struct(*corners))).alias("zones"))
    covers = covers.select("x", "y", "whole", F.when(~F.col("whole"), F.col("zones")).alias("zones"))
    if is_small(reached, broadcast_rows):
        covers = F.broadcast(covers)
    located = (pickups.where(F.col("x").isNotNull())
               .select(F.floor(F.col("x") / F.lit(grid.step)).alias("cx"), F.floor(F.col("y") / F.lit(grid.step)).alias("cy"),
                       F.col("x").alias("px"), F.col("y").alias("py"))
               .where(F.col("cx").between(grid.x_min, grid.x_max) & F.col("cy").between(grid.y_min, grid.y_max)))
    in_some = F.exists("zones", lambda z: contains(z["west"], z["south"], z["east"], z["north"], "px", "py"))
    zoned = F.coalesce(F.col("whole") | in_some, F.lit(False))
    counted = (located.join(covers, (F.col("cx") == F.col("x")) & (F.col("cy") == F.col("y")), "left")
               .groupBy("cx", "cy").agg(F.count("*").alias("pickups"), F.count(F.when(~zoned, 1)).alias("unzoned")))
    return counted.where("unzoned > 0").withColumnsRenamed({"cx": "x", "cy": "y"})

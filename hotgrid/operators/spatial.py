"""Point queries: range and distance queries and joins, their counts and flags.

Inputs are typed tables from :mod:`hotgrid.sources.typed`: points with
``(id, point, x, y)`` and rectangles with ``(id, rectangle, x1, y1, x2, y2)``.
Every operator returns a lazy DataFrame and runs no action of its own, except
the small size probes of the grid joins in :mod:`hotgrid.plans.gridjoin`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.geometry import contains, contains_flag, usable_distance, within, within_flag
from hotgrid.plans import celltree
from hotgrid.plans.gridjoin import (RangeGrid, distance_join as grid_distance_join, range_join as grid_range_join,
                                   rectangle_pairs)


def range_query(points: DataFrame, window: tuple[float, float, float, float]) -> DataFrame:
    """Point rows inside the closed window ``(x1, y1, x2, y2)``.

    The window's corners are literals, so on a typed, stored table the
    comparisons reach the scan as pushed filters.
    """
    x1, y1, x2, y2 = (F.lit(float(v)) for v in window)
    return points.where(contains(x1, y1, x2, y2, "x", "y"))


def box_around(center: tuple[float, float], d: float, pad: float = 1e-9) -> tuple[float, float, float, float]:
    """Window that holds every point within ``d`` of ``center``, padded for rounding."""
    cx, cy = center
    r = d * (1.0 + pad) + (abs(cx) + abs(cy)) * 1e-15
    return cx - r, cy - r, cx + r, cy + r


def distance_query(points: DataFrame, center: tuple[float, float], d: float) -> DataFrame:
    """Point rows within distance ``d`` of ``center``.

    A padded bounding box comes first: it is cheap, can be pushed to a typed
    scan, and lets the square root run only on candidates.
    """
    d = float(d)
    if not usable_distance(d):
        return points.where(F.lit(False))
    cx, cy = (float(v) for v in center)
    if d != float("inf"):
        bx1, by1, bx2, by2 = box_around((cx, cy), d)
        points = points.where(F.col("x").between(bx1, bx2) & F.col("y").between(by1, by2))
    return points.where(within("x", "y", F.lit(cx), F.lit(cy), d))


def contains_flags(rects: DataFrame, probe: tuple[float, float], id_col: str = "rect_id") -> DataFrame:
    """``(id, rectangle, contains)`` for every rectangle row; unusable text gives false."""
    px, py = (F.lit(float(v)) for v in probe)
    return rects.select(id_col, "rectangle", contains_flag("x1", "y1", "x2", "y2", px, py).alias("contains"))


def within_flags(points: DataFrame, center: tuple[float, float], d: float, id_col: str = "point_id") -> DataFrame:
    """``(id, point, within)`` for every point row; unusable text gives false."""
    cx, cy = (F.lit(float(v)) for v in center)
    return points.select(id_col, "point", within_flag("x", "y", cx, cy, d).alias("within"))


def range_join(points: DataFrame, rects: DataFrame, *, point_id: str = "point_id", rect_id: str = "rect_id",
               point_text: str = "point", grid: RangeGrid | None = None) -> DataFrame:
    """``(rect_id, rectangle, point_id, point)`` for every rectangle row holding a point row.

    Equal texts on different rows give separate pairs.
    """
    p = points.select(point_id, point_text, F.col("x").alias("__px"), F.col("y").alias("__py"))
    r = rects.select(rect_id, "rectangle", "x1", "y1", "x2", "y2")
    pairs = grid_range_join(p, r, point_xy=("__px", "__py"), grid=grid)
    return pairs.select(rect_id, "rectangle", point_id, point_text)


def distance_join(left: DataFrame, right: DataFrame, d: float, *, left_id: str, right_id: str,
                  left_text: str = "point", right_text: str = "point", explode_side: str = "auto") -> DataFrame:
    """``(left_id, left_point, right_id, right_point)`` for every pair within ``d``."""
    lt = left.select(F.col(left_id).alias("left_id"), F.col(left_text).alias("left_point"),
                     F.col("x").alias("__lx"), F.col("y").alias("__ly"))
    rt = right.select(F.col(right_id).alias("right_id"), F.col(right_text).alias("right_point"),
                      F.col("x").alias("__rx"), F.col("y").alias("__ry"))
    pairs = grid_distance_join(lt, rt, d, left_xy=("__lx", "__ly"), right_xy=("__rx", "__ry"),
                               explode_side=explode_side)
    return pairs.select("left_id", "left_point", "right_id", "right_point")


def rect_overlaps(rects: DataFrame, rect_id: str = "rect_id") -> DataFrame:
    """``(rect_id, other_id, x_min, y_min, x_max, y_max)``: pairs of rows that share a point, and the shared part.

    ``rect_id`` is below ``other_id``. A shared edge or corner is enough. A
    rectangle given by its other diagonal contains nothing, so it overlaps
    nothing unless its width or height is 0.
    """
    same_order = "(x1 <= x2 and y1 <= y2) or (x2 <= x1 and y2 <= y1)"
    corners = {"west": F.least("x1", "x2"), "south": F.least("y1", "y2"), "east": F.greatest("x1", "x2"),
               "north": F.greatest("y1", "y2")}
    boxes = rects.where(same_order).select(F.col(rect_id).alias("id"), *[c.alias(name) for name, c in corners.items()])
    a, b = (boxes.toDF(*[f"{side}_{c}" for c in boxes.columns]) for side in "ab")
    pairs = rectangle_pairs(a, b, left_box=("a_west", "a_south", "a_east", "a_north"),
                            right_box=("b_west", "b_south", "b_east", "b_north"))
    return pairs.where("a_id < b_id").select(
        F.col("a_id").alias(rect_id), F.col("b_id").alias("other_id"),
        F.greatest("a_west", "b_west").alias("x_min"), F.greatest("a_south", "b_south").alias("y_min"),
        F.least("a_east", "b_east").alias("x_max"), F.least("a_north", "b_north").alias("y_max"))


def location_counts(points: DataFrame) -> DataFrame:
    """``(x, y, n)``: usable points collapsed to distinct locations.

    Counting queries join locations instead of rows, so a location repeated on
    a large share of the rows is one row in the join rather than a hot key.
    """
    return points.where(F.col("x").isNotNull()).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))


def count_within(targets: DataFrame, sources: DataFrame, d: float) -> DataFrame:
    """``(x, y, n)``: for each distinct usable target location with any, the usable source rows within ``d``.

    Cells within reach as a whole add their total, so no pairs are made inside crowded places.
    """
    if not usable_distance(float(d)):
        return location_counts(targets).limit(0)
    around = celltree.keyed(location_counts(targets))
    return celltree.count_within(around, around if sources is targets else celltree.keyed(location_counts(sources)), float(d))


def point_neighbor_counts(points: DataFrame, d: float, id_col: str = "point_id") -> DataFrame:
    """``(id, point, neighbors)``: other usable point rows within ``d`` of each usable row.

    Rows with the same text count as neighbours; the row itself does not.
    Counts are computed per distinct location and joined back to the rows;
    adaptive execution turns that join into a broadcast when the per-location
    result is small, and splits a location shared by many rows otherwise.
    """
    usable = points.where(F.col("x").isNotNull())
    n = count_within(usable, usable, d)
    out = usable.join(n, on=["x", "y"], how="left")
    # The row itself is within d of its own location whenever d is usable.
    self_count = 1 if usable_distance(float(d)) else 0
    return out.select(id_col, "point", (F.coalesce(F.col("n"), F.lit(0)) - F.lit(self_count)).cast("long").alias("neighbors"))


def site_point_counts(sites: DataFrame, points: DataFrame, d: float, site_id: str = "site_id") -> DataFrame:
    """``(site_id, point, points)``: usable area point rows within ``d`` of each usable site."""
    usable_sites = sites.where(F.col("x").isNotNull())
    n = count_within(usable_sites, points, d)
    out = usable_sites.join(n, on=["x", "y"], how="left")
    return out.select(site_id, "point", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("points"))


def rect_point_counts(points: DataFrame, rects: DataFrame, rect_id: str = "rect_id",
                      grid: RangeGrid | None = None) -> DataFrame:
    """``(rect_id, rectangle, points)``: usable point rows inside each usable rectangle, 0 allowed.

    Points are collapsed to distinct locations first, then rectangles are
    counted per rectangle row (pre-aggregated below the join).
    """
    loc = location_counts(points).select(F.col("x").alias("__px"), F.col("y").alias("__py"), "n")
    usable = rects.where(F.col("x1").isNotNull()).select(rect_id, "rectangle", "x1", "y1", "x2", "y2")
    pairs = grid_range_join(loc, usable.select(rect_id, "x1", "y1", "x2", "y2"), point_xy=("__px", "__py"), grid=grid)
    counts = pairs.groupBy(rect_id).agg(F.sum("n").alias("__n"))
    return (usable.join(counts, on=rect_id, how="left")
            .select(rect_id, "rectangle", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("points")))


def point_rect_counts(points: DataFrame, rects: DataFrame, point_id: str = "point_id",
                      grid: RangeGrid | None = None) -> DataFrame:
    """``(point_id, point, rects)``: usable rectangle rows containing each usable point, 0 allowed."""
    usable = points.where(F.col("x").isNotNull())
    loc = usable.select(F.col("x").alias("__px"), F.col("y").alias("__py")).distinct()
    r = rects.where(F.col("x1").isNotNull()).select("x1", "y1", "x2", "y2")
    pairs = grid_range_join(loc, r, point_xy=("__px", "__py"), grid=grid)
    counts = pairs.groupBy(F.col("__px").alias("x"), F.col("__py").alias("y")).agg(F.count(F.lit(1)).alias("__n"))
    return (usable.join(counts, on=["x", "y"], how="left")
            .select(point_id, "point", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("rects")))


def count_report(df: DataFrame, name: str) -> DataFrame:
    """One row ``(query, count)``: the task name and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("query"), "count")

"""Grid-keyed plans for the spatial theta joins.

Spark cannot turn a containment, distance or overlap predicate into an
equi-join, so a plain join of two tables would be a nested loop over every
pair. The joins here give every row integer grid keys, join on equal keys,
and then apply the exact predicate to the candidates, so each output pair is
produced once and no pair is lost.

Range join (points in rectangles)
    Rectangles are put on a *level* of a multi-level grid: level ``L`` has
    cells of side ``cell_size * fanout**L``, and a rectangle goes to the lowest
    level at which it spans at most ``span`` cells per axis. It is then
    exploded over the cells it covers at that level, which is at most
    ``(span + 2) ** 2`` keys however large it is. Each point gets one key per
    level that holds rectangles. A point and a rectangle therefore meet on
    exactly one key when the point is inside. When the rectangles are few and
    alike in size, a single level sized from the data is used instead
    (:func:`choose_grid`), so each point probes one key.

Distance join (pairs within ``d``)
    Cells are the smallest above ``d`` whose side is a power of two, which
    makes cell numbers exact at any coordinate. One side keeps the cell of its
    point; the other is exploded over that cell and its 8 neighbours.

Rectangle overlap join
    Each rectangle lives on its level of the multi-level grid and visits the
    levels of larger ones, where it covers few cells. A pair is kept only in
    the cell that holds the lower-left corner of the overlap.

Build side
    When the exploded side is provably small (counted exactly, or with a
    bounded incremental probe), it is broadcast and the large side is joined
    in place with no shuffle. Otherwise both sides are shuffled on the grid
    key; adaptive execution's skew handling splits a hot key across tasks.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.geometry import contains, usable_distance, within

# Largest exploded build side, in rows, that is broadcast instead of shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class RangeGrid:
    """Shape of the multi-level grid of a range join.

    ``cell_size`` is the cell side at level 0, in coordinate units; each level
    multiplies it by ``fanout``; a rectangle spans at most ``span`` cells per
    axis at its level. The values affect speed only, never the result.
    """

    cell_size: float = 0.01
    fanout: int = 4
    span: int = 8

    @property
    def top_level(self) -> int:
        """The last level whose cell size is a finite double; no rectangle needs a higher one."""
        return int((math.log(sys.float_info.max) - math.log(self.cell_size)) / math.log(self.fanout)) - 1

    def cell_at(self, level: int) -> float:
        """Cell size of a level; the power is taken in two steps, since alone it can exceed a double."""
        half = level // 2
        return self.cell_size * float(self.fanout) ** half * float(self.fanout) ** (level - half)


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    A limited collect of a constant column: Spark scans partitions
    incrementally and stops as soon as ``max_rows + 1`` rows are found, so a
    large input is never read in full, and at most ``max_rows + 1`` small
    rows reach the driver.
    """
    return len(df.select(F.lit(1)).limit(max_rows + 1).collect()) <= max_rows


def _rect_level(x1: Column, y1: Column, x2: Column, y2: Column, grid: RangeGrid) -> Column:
    extent = F.greatest(F.abs(x2 - x1), F.abs(y2 - y1))
    # log of zero is NULL, and greatest() skips NULL, so points and slivers get level 0.
    level = F.ceil(F.log(float(grid.fanout), extent / F.lit(grid.cell_size * grid.span)))
    return F.least(F.greatest(F.lit(0), level), F.lit(grid.top_level)).cast("int")


def _level_cell(level: Column, grid: RangeGrid) -> Column:
    half, fanout = F.floor(level / 2), F.lit(float(grid.fanout))
    return F.lit(grid.cell_size) * F.pow(fanout, half) * F.pow(fanout, level - half)


def choose_grid(rects: DataFrame, corners: tuple[str, str, str, str], broadcast_rows: int,
                default: RangeGrid = RangeGrid()) -> tuple[RangeGrid, bool]:
    """Grid for a range join, from one small aggregate over the rectangles.

    When the rectangles are few enough that ``(span + 2)**2`` keys each is
    provably below ``broadcast_rows``, and their sizes are alike (the largest
    within ``span`` times the median), one level sized just above the largest
    rectangle is used: every rectangle lands on level 0 and every point probes
    a single key. Otherwise the multi-level ``default`` grid keeps keys per
    rectangle bounded whatever the mix of sizes. Returns the grid and whether
    it is the single-level one.
    """
    x1, y1, x2, y2 = (F.col(c) for c in corners)
    extent = F.greatest(F.abs(x2 - x1), F.abs(y2 - y1))
    stats = (rects.where(x1.isNotNull())
             .agg(F.count(F.lit(1)).alias("n"), F.max(extent).alias("largest"),
                  F.percentile_approx(extent, 0.5).alias("median"))
             .first())
    n, largest, median = stats["n"], stats["largest"], stats["median"]
    span = default.span
    if not n or n * (span + 2) ** 2 > broadcast_rows or largest is None or largest > span * median:
        return default, False
    # Slightly above largest / span, so that extent / (cell * span) < 1 for every rectangle.
    cell = max(largest / span * (1.0 + 1e-9), 1e-9)
    return RangeGrid(cell_size=cell, fanout=default.fanout, span=span), True


def range_join(
    points: DataFrame,
    rects: DataFrame,
    *,
    point_xy: tuple[str, str] = ("x", "y"),
    corners: tuple[str, str, str, str] = ("x1", "y1", "x2", "y2"),
    grid: RangeGrid | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every (point row, rectangle row) pair with the point inside the rectangle.

    Rows with NULL coordinates or corners never match. Column names of the two
    inputs must not overlap. The result has the columns of ``rects`` followed
    by those of ``points``. ``grid=None`` picks the grid from the data
    (:func:`choose_grid`); the grid affects speed only, never the result.
    """
    single_level = False
    if grid is None:
        grid, single_level = choose_grid(rects, corners, broadcast_rows)
    px, py = point_xy
    x1, y1, x2, y2 = (F.col(c) for c in corners)
    keyed_rects = (
        rects.where(x1.isNotNull())
        .withColumn("__lv", _rect_level(x1, y1, x2, y2, grid))
        .withColumn("__cell", _level_cell(F.col("__lv"), grid))
        .withColumn("__kx", F.explode(F.sequence(F.floor(F.least(x1, x2) / F.col("__cell")),
                                                 F.floor(F.greatest(x1, x2) / F.col("__cell")))))
        .withColumn("__ky", F.explode(F.sequence(F.floor(F.least(y1, y2) / F.col("__cell")),
                                                 F.floor(F.greatest(y1, y2) / F.col("__cell")))))
        .drop("__cell")
    )
    if single_level:
        # Every rectangle is on level 0 and the key count is bounded by the grid choice.
        return _probe(points, keyed_rects, [0], px, py, corners, grid, broadcast=True)
    # Levels that hold rectangles, and the exploded size: one small aggregate.
    per_level = (
        rects.where(x1.isNotNull())
        .withColumn("__lv", _rect_level(x1, y1, x2, y2, grid))
        .withColumn("__cell", _level_cell(F.col("__lv"), grid))
        .groupBy("__lv")
        .agg(F.sum((F.floor(F.greatest(x1, x2) / F.col("__cell")) - F.floor(F.least(x1, x2) / F.col("__cell")) + 1)
                   * (F.floor(F.greatest(y1, y2) / F.col("__cell")) - F.floor(F.least(y1, y2) / F.col("__cell")) + 1))
             .alias("keys"))
        .collect()
    )
    levels = sorted(int(r["__lv"]) for r in per_level)
    total_keys = sum(int(r["keys"]) for r in per_level)
    if not levels:
        return _empty_pairs(rects, points)

    return _probe(points, keyed_rects, levels, px, py, corners, grid, broadcast=total_keys <= broadcast_rows)


def _probe(points, keyed_rects, levels, px, py, corners, grid, broadcast):
    """Give each point one key per level in ``levels`` and join it to the keyed rectangles."""
    level_cells = F.array(*[F.struct(F.lit(lv).alias("lv"), F.lit(grid.cell_at(lv)).alias("cell"))
                            for lv in levels])
    keyed_points = (
        points.where(F.col(px).isNotNull() & F.col(py).isNotNull())
        .withColumn("__lc", F.explode(level_cells))
        .withColumn("__lv", F.col("__lc.lv"))
        .withColumn("__kx", F.floor(F.col(px) / F.col("__lc.cell")))
        .withColumn("__ky", F.floor(F.col(py) / F.col("__lc.cell")))
        .drop("__lc")
    )
    build = F.broadcast(keyed_rects) if broadcast else keyed_rects
    keys = ["__lv", "__kx", "__ky"]
    joined = build.join(keyed_points, on=keys, how="inner")
    return joined.where(contains(*corners, px, py)).drop(*keys)


def _empty_pairs(rects: DataFrame, points: DataFrame) -> DataFrame:
    spark = rects.sparkSession
    schema = rects.schema
    for f in points.schema.fields:
        schema = schema.add(f)
    return spark.createDataFrame([], schema)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    d: float,
    *,
    left_xy: tuple[str, str],
    right_xy: tuple[str, str],
    explode_side: str = "auto",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    small_side: str | None = None,
) -> DataFrame:
    """Every (left row, right row) pair whose points are within distance ``d``.

    Uses :func:`hotgrid.functions.geometry.within`; ``d <= 0`` or NaN gives an
    empty result. Column names of the two inputs must not overlap. The result
    has the columns of ``left`` followed by those of ``right``.
    ``explode_side="auto"`` spreads (and broadcasts) whichever side is
    provably small, the right one first; with neither small, the right side is
    spread and both are shuffled on the cell key. A caller that already knows
    which side is small (for example from the raw rows behind an aggregate)
    passes ``small_side`` as ``"left"``, ``"right"`` or ``"none"`` and no probe
    runs.
    """
    d = float(d)
    if d == float("inf"):
        raise ValueError("distance must be finite")
    if not usable_distance(d):
        return _empty_pairs(left, right)
    cell = 2.0 ** min(math.ceil(math.log2(d) + 1e-6), sys.float_info.max_exp - 1)
    reach = math.ceil(d / cell)  # 2 for distances near the largest double
    lx, ly = left_xy
    rx, ry = right_xy
    left = left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull())
    right = right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull())

    def number(value):
        # Beyond these numbers the outermost cell goes on without end.
        return F.floor(F.greatest(F.least(F.col(value) / F.lit(cell), F.lit(2.0**62)), F.lit(-(2.0**62))))

    def single(df, x, y):
        return df.withColumns({"__kx": number(x), "__ky": number(y)})

    def spread(df, x, y):
        steps = F.sequence(F.lit(-reach), F.lit(reach))
        return (df.withColumn("__kx", F.explode(F.transform(steps, lambda step: number(x) + step)))
                .withColumn("__ky", F.explode(F.transform(steps, lambda step: number(y) + step))))

    limit = broadcast_rows // 9
    if small_side is not None:
        explode_side = "left" if small_side == "left" else "right"
        small = small_side in ("left", "right")
    elif explode_side == "auto":
        if is_small(right, limit):
            explode_side, small = "right", True
        elif is_small(left, limit):
            explode_side, small = "left", True
        else:
            explode_side, small = "right", False
    else:
        small = is_small(right if explode_side == "right" else left, limit)
    if explode_side == "right":
        kl, kr = single(left, lx, ly), spread(right, rx, ry)
        kr = F.broadcast(kr) if small else kr
    else:
        kl, kr = spread(left, lx, ly), single(right, rx, ry)
        kl = F.broadcast(kl) if small else kl
    joined = kl.join(kr, on=["__kx", "__ky"], how="inner")
    return joined.where(within(lx, ly, rx, ry, d)).drop("__kx", "__ky")


def rectangle_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_box: tuple[str, str, str, str],
    right_box: tuple[str, str, str, str],
    grid: RangeGrid = RangeGrid(),
) -> DataFrame:
    """Every (left row, right row) pair whose closed envelopes intersect (touching counts).

    Boxes are given as ``(xmin, ymin, xmax, ymax)`` column names. The smaller
    box of a pair looks for the larger one on the larger one's level, so a huge
    box has few keys and doesn't meet all small ones in one cell. Each pair
    appears once without a de-duplication step. Column names of the inputs must
    not overlap.
    """
    keys = ["__at", "__kx", "__ky"]

    def levelled(df, box):
        x1, y1, x2, y2 = map(F.col, box)
        return df.where(x1.isNotNull()).withColumn("__lv", _rect_level(x1, y1, x2, y2, grid))

    def covered(df, box):
        x1, y1, x2, y2 = map(F.col, box)
        cell = _level_cell(F.col("__at"), grid)
        return (df.withColumn("__kx", F.explode(F.sequence(F.floor(x1 / cell), F.floor(x2 / cell))))
                .withColumn("__ky", F.explode(F.sequence(F.floor(y1 / cell), F.floor(y2 / cell)))).drop("__lv"))

    left, right = levelled(left, left_box), levelled(right, right_box)
    levels = sorted(r[0] for r in left.select("__lv").union(right.select("__lv")).distinct().collect())
    if not levels:
        return _empty_pairs(left.drop("__lv"), right.drop("__lv"))
    upwards = F.array(*map(F.lit, levels))
    at_home = F.col("__lv").alias("__at")
    visits = F.explode(F.filter(upwards, lambda level: level >= F.col("__lv"))).alias("__at")
    visits_larger = F.explode(F.filter(upwards, lambda level: level > F.col("__lv"))).alias("__at")
    found = [covered(left.select("*", a), left_box).join(covered(right.select("*", b), right_box), keys)
             for a, b in ((visits, at_home), (at_home, visits_larger))]
    lx1, ly1, lx2, ly2, rx1, ry1, rx2, ry2 = map(F.col, (*left_box, *right_box))
    cell = _level_cell(F.col("__at"), grid)
    meets = (lx1 <= rx2) & (rx1 <= lx2) & (ly1 <= ry2) & (ry1 <= ly2)
    corner_cell = ((F.floor(F.greatest(lx1, rx1) / cell) == F.col("__kx"))
                   & (F.floor(F.greatest(ly1, ry1) / cell) == F.col("__ky")))
    return found[0].union(found[1]).where(meets & corner_cell).drop(*keys)

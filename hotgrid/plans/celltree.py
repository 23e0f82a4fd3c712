"""Searches between two point sets that compare whole cells before they compare points.

Points lie in square cells whose sides are powers of two, so that every cell
is part of one cell of each larger size. A pair of cells is judged by the
rectangles that hold its points: from the least and the greatest distance
between them it often follows what holds for all their points at once. Only
undecided pairs are split into smaller cells, and only pairs with few points
are compared point by point. A crowded place is therefore never compared with
another one in full, and a far-off point costs no more than any other.

All distances are computed as ``sqrt(dx*dx + dy*dy)`` in doubles, also those
between rectangles. Each step of that formula keeps order under rounding, so a
decision on rectangles always agrees with the test of the points themselves.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = 2.0**-20  # side of the smallest cells
_BITS = 60
OUTERMOST = UNIT * 2.0**(_BITS - 1)  # cells from this coordinate on have no end
_ROOT = _BITS + 1  # at this size one cell holds everything
_STEP = 2  # a cell is split into at most 4 x 4 smaller ones
_FEW = 64  # locations that are compared one by one with each of another cell
_FEW_PAIRS = 1024


def cell_size(at_least: float) -> int:
    """Size, as a power of two times ``UNIT``, of the smallest cells whose side exceeds ``at_least``, also after rounding."""
    return max(math.ceil(math.log2(at_least / UNIT) + 1e-6), 0) if at_least < UNIT * 2.0**(_ROOT - 1) else _ROOT


def _key(value: str | Column, size: int | Column = 0) -> Column:
    """Cell number on one axis; beyond the outermost cells the last one goes on without end."""
    value = F.col(value) if isinstance(value, str) else value
    number = F.floor(F.greatest(F.least(value / UNIT, F.lit(2.0**(_BITS - 1))), F.lit(-(2.0**(_BITS - 1)))))
    return _larger(number + F.lit(2**(_BITS - 1)), size)


def _larger(key: Column, size: int | Column) -> Column:
    return F.call_function("shiftright", key, F.lit(size) if isinstance(size, int) else size)


def keyed(locations: DataFrame) -> DataFrame:
    """``locations`` (distinct ``x, y``, with a weight ``n``) and their smallest cells, kept for several rounds."""
    return locations.select("*", _key("x").alias("kx"), _key("y").alias("ky")).checkpoint()


def _cells(locations: DataFrame, size: int, side: str, parent: int | None = None) -> DataFrame:
    """Occupied cells with their locations, weight and rectangle; ``side`` begins each column name."""
    found = (locations.groupBy(_larger(F.col("kx"), size).alias(f"{side}x"), _larger(F.col("ky"), size).alias(f"{side}y"))
             .agg(F.count("*").alias(f"{side}_locations"), F.sum("n").alias(f"{side}_n"),
                  F.min("x").alias(f"{side}_west"), F.max("x").alias(f"{side}_east"),
                  F.min("y").alias(f"{side}_south"), F.max("y").alias(f"{side}_north")))
    if parent is None:
        return found
    return found.select("*", *[_larger(F.col(f"{side}{axis}"), parent - size).alias(f"{side}{axis}_in") for axis in "xy"])


def _with_distances(pairs: DataFrame) -> DataFrame:
    """Add ``near`` and ``far``: the least and greatest distance between the two rectangles."""
    c = F.col
    gap_x = F.greatest(F.lit(0.0), c("a_west") - c("b_east"), c("b_west") - c("a_east"))
    gap_y = F.greatest(F.lit(0.0), c("a_south") - c("b_north"), c("b_south") - c("a_north"))
    span_x = F.greatest(c("a_east") - c("b_west"), c("b_east") - c("a_west"))
    span_y = F.greatest(c("a_north") - c("b_south"), c("b_north") - c("a_south"))
    return pairs.select("*", F.sqrt(gap_x * gap_x + gap_y * gap_y).alias("near"),
                        F.sqrt(span_x * span_x + span_y * span_y).alias("far"))


def _next_size(pairs: DataFrame, size: int) -> int | None:
    """A smaller size at which some cell of ``pairs`` falls apart; None without pairs."""
    sides = [F.col(f"{s}_{high}") - F.col(f"{s}_{low}") for s in "ab" for low, high in (("west", "east"), ("south", "north"))]
    widest = pairs.agg(F.max(F.greatest(*sides))).first()[0]
    if widest is None:
        return None
    return max(0, min(size - _STEP, math.floor(math.log2(widest / UNIT)) if widest > UNIT and widest < math.inf else size))


def _split(pairs: DataFrame, a: DataFrame, b: DataFrame, size: int, parent: int, *keep: str) -> DataFrame:
    """The pairs of smaller cells inside ``pairs``."""
    pairs = pairs.select(*keep, *[F.col(c).alias(f"{c}_in") for c in ("ax", "ay", "bx", "by")])
    inside = pairs.join(_cells(a, size, "a", parent), ["ax_in", "ay_in"]).join(_cells(b, size, "b", parent), ["bx_in", "by_in"])
    return _with_distances(inside.drop("ax_in", "ay_in", "bx_in", "by_in"))


def _neighbours(a: DataFrame, b: DataFrame, size: int, reach: int) -> DataFrame:
    """Pairs of cells at most ``reach`` cells apart on each axis."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    spread = (_cells(a, size, "a").withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
              .withColumns({"bx": F.col("ax") + F.col("dx"), "by": F.col("ay") + F.col("dy")}).drop("dx", "dy"))
    return _with_distances(spread.join(_cells(b, size, "b"), ["bx", "by"]))


def _point_pairs(found: list[tuple[int, DataFrame]], a: DataFrame, b: DataFrame, *keep: str) -> DataFrame | None:
    """Locations of both sides for the cell pairs ``found`` at several sizes: ``(*keep, a, b)`` with structs."""
    if not found:
        return None
    sizes = F.array(*[F.lit(size) for size, _ in found])
    pairs = functools.reduce(DataFrame.union, [p.select(F.lit(size).alias("size"), "ax", "ay", "bx", "by", *keep)
                                               for size, p in found])

    def at_sizes(locations: DataFrame, side: str) -> DataFrame:
        row = F.struct(*[c for c in locations.columns if c not in ("kx", "ky")]).alias(side)
        return (locations.select(row, "kx", "ky", F.explode(sizes).alias("size"))
                .select(side, "size", _larger(F.col("kx"), F.col("size")).alias(f"{side}x"),
                        _larger(F.col("ky"), F.col("size")).alias(f"{side}y")))

    return pairs.join(at_sizes(a, "a"), ["size", "ax", "ay"]).join(at_sizes(b, "b"), ["size", "bx", "by"]).select(*keep, "a", "b")


def distance(ax: str, ay: str, bx: str, by: str) -> Column:
    """Planar distance of two points."""
    dx, dy = F.col(ax) - F.col(bx), F.col(ay) - F.col(by)
    return F.sqrt(dx * dx + dy * dy)


def nearest(a: DataFrame, b: DataFrame, k: int) -> DataFrame:
    """For each location of ``a`` those of ``b`` that can hold one of its ``k`` nearest points: ``(a, b, distance)``.

    Both sides are from :func:`keyed`; ``n`` counts the points of ``b`` at a
    location, at most ``k`` of which matter. From the cells near a cell of
    ``a`` follows a distance within which there are ``k`` points, and cells
    beyond it are left out. Cells are split until few locations are left.
    """
    size, done = _ROOT, []
    pairs = _with_distances(_cells(a, size, "a").join(_cells(b, size, "b"), [F.col("ax") == F.col("bx"), F.col("ay") == F.col("by")]))
    while True:
        cell = Window.partitionBy("ax", "ay")
        within = F.sum("b_n").over(cell.orderBy("far"))
        limit = F.min(F.when(F.col("within") >= k, F.col("far"))).over(cell)
        pairs = (pairs.withColumn("within", within).withColumn("limit", limit)
                 .where(F.col("limit").isNull() | (F.col("near") <= F.col("limit"))).drop("within", "limit")
                 .withColumn("few", (F.sum("b_locations").over(cell) <= _FEW) | F.lit(size == 0)).checkpoint())
        done.append((size, pairs.where("few")))
        pairs = pairs.where(~F.col("few"))
        smaller = _next_size(pairs, size)
        if smaller is None:
            break
        pairs, size = _split(pairs, a, b, smaller, size), smaller
    found = _point_pairs(done, a, b)
    return found.withColumn("distance", distance("a.x", "a.y", "b.x", "b.y"))


def _settle(pairs: DataFrame, a: DataFrame, b: DataFrame, size: int, d: float, *keep: str):
    """Split ``pairs`` until each lies within ``d``, lies apart or is small: ``(pairs within, small pairs)`` by size."""
    within, small = [], []
    while True:
        pairs = pairs.where(F.col("near") <= d).checkpoint()
        within.append((size, pairs.where(F.col("far") <= d)))
        few = (F.col("a_locations") * F.col("b_locations") <= _FEW_PAIRS) | F.lit(size == 0)
        small.append((size, pairs.where((F.col("far") > d) & few)))
        pairs = pairs.where((F.col("far") > d) & ~few)
        smaller = _next_size(pairs, size)
        if smaller is None:
            return within, small
        pairs, size = _split(pairs, a, b, smaller, size, *keep), smaller


def count_within(a: DataFrame, b: DataFrame, d: float) -> DataFrame:
    """``(x, y, n)``: for each location of ``a`` the weight of ``b`` within ``d``, where there is any.

    Both sides are from :func:`keyed`. A cell that lies within reach as a whole
    adds its total; only cells at the edge of the reach are looked into.
    """
    size = cell_size(d)
    within, small = _settle(_neighbours(a, b, size, 1), a, b, size, d)
    totals = functools.reduce(DataFrame.union, [p.groupBy(F.lit(s).alias("size"), "ax", "ay").agg(F.sum("b_n").alias("n"))
                                                for s, p in within])
    sizes = F.array(*[F.lit(s) for s, _ in within])
    whole = (a.select("x", "y", "kx", "ky", F.explode(sizes).alias("size"))
             .select("x", "y", "size", _larger(F.col("kx"), F.col("size")).alias("ax"), _larger(F.col("ky"), F.col("size")).alias("ay"))
             .join(totals, ["size", "ax", "ay"]).select("x", "y", "n"))
    single = _point_pairs(small, a, b).where(distance("a.x", "a.y", "b.x", "b.y") <= d).select("a.x", "a.y", "b.n")
    return whole.union(single).groupBy("x", "y").agg(F.sum("n").alias("n"))


def linked_cells(a: DataFrame, size: int, d: float) -> DataFrame:
    """``(ax, ay, bx, by)``: pairs of different cells of ``size`` with two locations within ``d``, each pair once."""
    reach = math.ceil(d / (UNIT * 2.0**size) + 1e-6)
    first = ["from_x", "from_y", "to_x", "to_y"]
    pairs = _neighbours(a, a, size, reach).where("struct(ax, ay) < struct(bx, by)")
    pairs = pairs.withColumns(dict(zip(first, map(F.col, ("ax", "ay", "bx", "by")))))
    within, small = _settle(pairs, a, a, size, d, *first)
    single = _point_pairs(small, a, a, *first).where(distance("a.x", "a.y", "b.x", "b.y") <= d).select(*first)
    return functools.reduce(DataFrame.union, [p.select(*first) for _, p in within], single).distinct().toDF("ax", "ay", "bx", "by")


def cell_of(x: str, y: str, size: int) -> tuple[Column, Column]:
    """Numbers of the cell of ``size`` that holds a point."""
    return _key(x, size), _key(y, size)

"""Grid-keyed joins against brute force, on hand-made and random rows."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import given, settings, strategies as st

from hotgrid.operators import spatial, zones
from hotgrid.plans.gridjoin import RangeGrid, range_join
from hotgrid.sources.typed import type_points, type_rectangles


def _points(spark, texts, id_col="point_id"):
    return type_points(spark.createDataFrame(list(enumerate(texts)), f"{id_col} long, point string"), id_col)


def _rects(spark, texts, id_col="rect_id"):
    return type_rectangles(spark.createDataFrame(list(enumerate(texts)), f"{id_col} long, rectangle string"), id_col)


POINTS = ["1,1", "1,1", "2,2", "9,9"]
RECTS = ["0,0,2,2", "0,0,2,2", "2,2,3,3", "5,5,6,6", "0,2,2,0"]


def test_range_join_small_case(spark):
    pairs = spatial.range_join(_points(spark, POINTS), _rects(spark, RECTS))
    assert pairs.count() == 7


def test_hot_zones_small_case(spark):
    pickups = spark.createDataFrame([(i, f"({p})") for i, p in enumerate(POINTS)], "trip_id long, pickup_point string")
    from hotgrid.sources.typed import type_pickups
    z = _rects(spark, RECTS, "zone_id")
    got = [tuple(r) for r in zones.hot_zones(type_pickups(pickups, "trip_id"), z).collect()]
    assert got == [("0,0,2,2", 6), ("2,2,3,3", 1)]


def test_self_distance_join_small_case(spark):
    pts = _points(spark, POINTS)
    counts = {d: spatial.distance_join(pts, pts, d, left_id="point_id", right_id="point_id").count()
              for d in (1.0, 1.5, 0.0)}
    assert counts == {1.0: 6, 1.5: 10, 0.0: 0}


def test_padding_keeps_pairs_across_cell_edges(spark):
    pts = _points(spark, ["-1e-20,0", "0.1,0"])
    pairs = spatial.distance_join(pts, pts, 0.1, left_id="point_id", right_id="point_id")
    assert pairs.count() == 4


def _brute_contains(r, p):
    x1, y1, x2, y2 = r
    x, y = p
    return (x1 <= x <= x2 and y1 <= y <= y2) or (x2 <= x <= x1 and y2 <= y <= y1)


coord = st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda v: round(v, 2))


@settings(max_examples=12, deadline=None)
@given(points=st.lists(st.tuples(coord, coord), min_size=1, max_size=30),
       rects=st.lists(st.tuples(coord, coord, coord, coord), min_size=1, max_size=15),
       cell=st.sampled_from([None, 0.01, 0.1, 0.7, 3.0]))
def test_range_join_equals_brute_force(spark, points, rects, cell):
    p = _points(spark, [f"{x},{y}" for x, y in points])
    r = _rects(spark, [",".join(map(str, q)) for q in rects])
    grid = None if cell is None else RangeGrid(cell_size=cell, fanout=4, span=2)
    got = Counter((row.rect_id, row.point_id) for row in spatial.range_join(p, r, grid=grid).collect())
    expected = Counter((i, j) for i, q in enumerate(rects) for j, pt in enumerate(points) if _brute_contains(q, pt))
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(points=st.lists(st.tuples(coord, coord), min_size=1, max_size=40),
       d=st.sampled_from([0.05, 0.3, 1.0, 2.5]))
def test_distance_join_equals_brute_force(spark, points, d):
    p = _points(spark, [f"{x},{y}" for x, y in points])
    got = Counter((r.left_id, r.right_id) for r in
                  spatial.distance_join(p, p, d, left_id="point_id", right_id="point_id").collect())
    expected = Counter((i, j) for i, a in enumerate(points) for j, b in enumerate(points)
                       if math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) <= d)
    assert got == expected


def test_counts_agree_with_pairs(spark):
    texts = ["0,0", "0,0", "0.05,0", "0.3,0.3", "bad", None, "0.31,0.3"]
    p = _points(spark, texts)
    neighbors = {r.point_id: r.neighbors for r in spatial.point_neighbor_counts(p, 0.1).collect()}
    pairs = spatial.distance_join(p, p, 0.1, left_id="point_id", right_id="point_id")
    per_left = Counter(r.left_id for r in pairs.collect())
    assert neighbors == {i: per_left[i] - 1 for i in per_left}
    assert 4 not in neighbors and 5 not in neighbors


def test_large_rectangles_use_a_higher_level(spark):
    # A continent-sized box next to a small one; both must find their points.
    p = _points(spark, ["-100,40", "-73.99,40.75", "0,0"])
    r = _rects(spark, ["-125,24,-66,50", "-74,40.7,-73.9,40.8"])
    got = sorted((row.rect_id, row.point_id) for row in spatial.range_join(p, r).collect())
    assert got == [(0, 0), (0, 1), (1, 1)]


def test_distance_join_spreads_the_small_side(spark):
    many = _points(spark, [f"{i * 0.01},0" for i in range(300)])
    few = _points(spark, ["0.5,0", "bad"], "site_id")
    pairs = spatial.distance_join(many, few, 0.05, left_id="point_id", right_id="site_id", explode_side="auto")
    expected = [i for i in range(300) if math.sqrt((i * 0.01 - 0.5) ** 2) <= 0.05]
    assert sorted(r.left_id for r in pairs.collect()) == expected


@settings(max_examples=10, deadline=None)
@given(boxes=st.lists(st.tuples(coord, coord, coord, coord), min_size=1, max_size=25))
def test_rectangle_pairs_equal_brute_force(spark, boxes):
    from hotgrid.plans.gridjoin import rectangle_pairs
    rows = [(i, min(a, c), min(b, d), max(a, c), max(b, d)) for i, (a, b, c, d) in enumerate(boxes)]
    left = spark.createDataFrame(rows, "li long, lx1 double, ly1 double, lx2 double, ly2 double")
    right = spark.createDataFrame(rows, "ri long, rx1 double, ry1 double, rx2 double, ry2 double")
    got = Counter((r.li, r.ri) for r in rectangle_pairs(left, right, left_box=("lx1", "ly1", "lx2", "ly2"),
                                                         right_box=("rx1", "ry1", "rx2", "ry2")).collect())
    expected = Counter((p[0], q[0]) for p in rows for q in rows
                       if p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4])
    assert got == expected


def test_size_probe_boundary(spark):
    from hotgrid.plans.gridjoin import is_small
    df = spark.range(10)
    assert is_small(df, 10) and is_small(df, 11) and not is_small(df, 9)


def test_grid_choice_follows_the_rectangles(spark):
    from hotgrid.plans.gridjoin import choose_grid
    corners = ("x1", "y1", "x2", "y2")
    alike = _rects(spark, ["0,0,1,1", "2,2,3.5,3", "5,5,6,7"])
    grid, single = choose_grid(alike, corners, broadcast_rows=1_000_000)
    assert single and grid.cell_size * grid.span >= 2.0
    mixed = _rects(spark, ["0,0,0.01,0.01", "1,1,1.01,1.01", "2,2,2.01,2.01", "0,0,50,50"])
    assert choose_grid(mixed, corners, broadcast_rows=1_000_000) == (RangeGrid(), False)
    assert choose_grid(alike, corners, broadcast_rows=10) == (RangeGrid(), False)


def test_range_join_with_the_largest_finite_rectangle(spark):
    rects = [(i, f"{i},0,{i + 1},1") for i in range(20)] + [(99, "-1e308,-1e308,1e308,1e308")]
    typed = type_rectangles(spark.createDataFrame(rects, "rect_id bigint, rectangle string"), "rect_id")
    points = type_points(spark.createDataFrame([(1, "3.5,0.5"), (2, "-1e300,5")], "point_id bigint, point string"), "point_id")
    found = range_join(points, typed).select("rect_id", "point_id").collect()
    assert sorted(map(tuple, found)) == [(3, 1), (99, 1), (99, 2)]

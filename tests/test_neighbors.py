"""Nearest sites, neighbour counts and density clusters against plain loops over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from hotgrid.operators import neighbors, spatial


def _near(a, b):
    return math.sqrt((a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2]))


def _points(seed, n, far=True):
    """Clusters of very unlike density, repeated places, points on a grid (ties) and a few far-off ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:
            xy = rng.gauss(-74, 0.001), rng.gauss(40.7, 0.001)
        elif kind < 0.6:
            xy = rng.gauss(-73, 0.2), rng.gauss(41, 0.2)
        elif kind < 0.8:
            xy = -75 + rng.randrange(12) * 0.05, 40 + rng.randrange(12) * 0.05
        elif kind < 0.97 or not far:
            xy = rng.uniform(-120, -70), rng.uniform(25, 48)
        else:
            xy = rng.choice([(1e17, 1e17), (-5e8, 3.0), (0.0, -0.0), (1e17, 1e17 + 16), (2.0**45, 1.0)])
        rows.append((i, *xy))
    return rows + [(n + i, *rows[i][1:]) for i in range(0, n, 9)] + [(9_999_999, None, None)]


def _frame(spark, rows, name="point_id"):
    return spark.createDataFrame([(i, "", x, y) for i, x, y in rows], f"{name} bigint, point string, x double, y double")


@pytest.mark.parametrize("sites", [0, 1, 3, 400])
def test_nearest_sites(spark, sites):
    points, others = _points(1, 500), _points(2, sites)[:-1] + [(8_888_888, None, None)]
    got = neighbors.nearest_sites(_frame(spark, points), _frame(spark, others, "site_id")).collect()
    expected = set()
    for p in points[:-1]:
        ranked = sorted((_near(p, s), s[0]) for s in others[:-1])[:5]
        expected |= {(p[0], rank, site, distance) for rank, (distance, site) in enumerate(ranked, 1)}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("d", [1e-9, 0.05, 0.1, 7.0, 1e18, 0.0])
def test_counts_within_a_distance(spark, d):
    points, others = _points(3, 600), _points(4, 500)
    got = spatial.count_within(_frame(spark, points), _frame(spark, others), d).collect()
    expected = {}
    for p in points[:-1]:
        n = sum(d > 0 and _near(p, o) <= d for o in others[:-1])
        if n:
            expected[p[1:]] = n
    assert {(r.x, r.y): r.n for r in got} == expected and len(got) == len(expected)


def _clusters(points, d, least):
    near = {p[0]: [q[0] for q in points if _near(p, q) <= d] for p in points}
    core = {i for i, others in near.items() if len(others) >= least}
    cluster = {}
    for i in sorted(core):
        waiting = [i] if i not in cluster else []
        while waiting:
            j = waiting.pop()
            if j not in cluster:
                cluster[j] = i
                waiting += [q for q in near[j] if q in core]
    found = set()
    for i, others in near.items():
        ids = [cluster[q] for q in others if q in core]
        kind = "core" if i in core else "border" if ids else "noise"
        found.add((i, kind, cluster[i] if i in core else min(ids, default=None)))
    return found


@pytest.mark.parametrize("seed, d, least", [(5, 0.1, 4), (6, 0.05, 3), (7, 0.5, 9), (8, 0.1, 10_000)])
def test_clusters(spark, seed, d, least):
    points = _points(seed, 700)
    got = neighbors.point_clusters(_frame(spark, points), d, least)
    assert got.columns == ["point_id", "kind", "cluster_id"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(points) - 1 and set(rows) == _clusters(points[:-1], d, least)


def test_no_points(spark):
    none = _frame(spark, [(1, None, None)])
    assert neighbors.point_clusters(none, 0.1, 4).collect() == []
    assert neighbors.nearest_sites(none, _frame(spark, [(1, 2.0, 3.0)], "site_id")).collect() == []


def test_crowded_places_are_not_compared_in_full(spark):
    n = 100_000
    crowd = spark.range(n).selectExpr("id as point_id", "'' as point", "id * 1e-8 as x", "(id % 317) * 1e-6 as y")
    found = neighbors.point_clusters(crowd, 0.1, 4)
    assert found.groupBy("kind", "cluster_id").count().collect() == [("core", 0, n)]

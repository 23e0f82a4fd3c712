"""Spatial predicates callable from Spark SQL, over geometry text.

``register_sql_functions(spark)`` defines, for the session:

``ST_Contains(rectangle STRING, point STRING) -> BOOLEAN``
    The point lies in the closed rectangle (corners in (min, max) or
    (max, min) order). False, never NULL, when either text is unusable.
``ST_Within(point1 STRING, point2 STRING, d DOUBLE) -> BOOLEAN``
    ``d > 0`` and the planar distance is at most ``d``. False, never NULL,
    when either text is unusable.
``ST_X(point)``, ``ST_Y(point)``
    Coordinates of a usable point text, NULL otherwise.
``ST_XMin(rectangle)``, ``ST_YMin``, ``ST_XMax``, ``ST_YMax``
    Envelope of a usable rectangle text, NULL otherwise; handy for grid keys.

They are SQL-bodied functions: Catalyst inlines their bodies into the plan,
so they run as native expressions with no Python worker. Each text is
parsed once per call by binding the parsed values in a one-element array
lambda. A join written only with these predicates is still a nested loop;
the statements in :mod:`hotgrid.operators.sql_queries` add grid keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hotgrid.functions.geometry import MAX_DOUBLE, POINT_PATTERN, RECTANGLE_PATTERN


def _raw(pattern: str) -> str:
    return "R'" + pattern.replace("'", "\\'") + "'"


_POINT = _raw(POINT_PATTERN)
_RECT = _raw(RECTANGLE_PATTERN)
_MAX = repr(MAX_DOUBLE)

_DEFINITIONS = [
    # Parsed point as struct<x, y>, NULL when unusable: one pattern match, then the parts are cast.
    f"""geo_point(p STRING) RETURNS STRUCT<x: DOUBLE, y: DOUBLE> RETURN
    transform(array(transform(array(CASE WHEN p RLIKE {_POINT} THEN split(p, ',', 3) END),
        a -> named_struct('x', try_cast(a[0] AS DOUBLE), 'y', try_cast(a[1] AS DOUBLE)))[0]),
      s -> CASE WHEN abs(s.x) <= {_MAX} AND abs(s.y) <= {_MAX} THEN s END)[0]""",
    # Parsed rectangle as struct<x1, y1, x2, y2> in written corner order, NULL when unusable.
    f"""geo_rectangle(r STRING) RETURNS STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE> RETURN
    transform(array(transform(array(CASE WHEN r RLIKE {_RECT} THEN split(r, ',', 5) END),
        a -> named_struct('x1', try_cast(a[0] AS DOUBLE), 'y1', try_cast(a[1] AS DOUBLE),
                          'x2', try_cast(a[2] AS DOUBLE), 'y2', try_cast(a[3] AS DOUBLE)))[0]),
      s -> CASE WHEN abs(s.x1) <= {_MAX} AND abs(s.y1) <= {_MAX}
                 AND abs(s.x2) <= {_MAX} AND abs(s.y2) <= {_MAX} THEN s END)[0]""",
    "ST_X(p STRING) RETURNS DOUBLE RETURN geo_point(p).x",
    "ST_Y(p STRING) RETURNS DOUBLE RETURN geo_point(p).y",
    """ST_XMin(r STRING) RETURNS DOUBLE RETURN
    transform(array(geo_rectangle(r)), s -> least(s.x1, s.x2))[0]""",
    """ST_XMax(r STRING) RETURNS DOUBLE RETURN
    transform(array(geo_rectangle(r)), s -> greatest(s.x1, s.x2))[0]""",
    """ST_YMin(r STRING) RETURNS DOUBLE RETURN
    transform(array(geo_rectangle(r)), s -> least(s.y1, s.y2))[0]""",
    """ST_YMax(r STRING) RETURNS DOUBLE RETURN
    transform(array(geo_rectangle(r)), s -> greatest(s.y1, s.y2))[0]""",
    """ST_Contains(r STRING, p STRING) RETURNS BOOLEAN RETURN
    coalesce(transform(array(named_struct('c', geo_rectangle(r), 'q', geo_point(p))),
      s -> (s.c.x1 <= s.q.x AND s.q.x <= s.c.x2 AND s.c.y1 <= s.q.y AND s.q.y <= s.c.y2)
        OR (s.c.x2 <= s.q.x AND s.q.x <= s.c.x1 AND s.c.y2 <= s.q.y AND s.q.y <= s.c.y1))[0], false)""",
    """ST_Within(p1 STRING, p2 STRING, d DOUBLE) RETURNS BOOLEAN RETURN
    coalesce(transform(array(named_struct('a', geo_point(p1), 'b', geo_point(p2))),
      s -> d > 0 AND NOT isnan(d)
        AND sqrt((s.a.x - s.b.x) * (s.a.x - s.b.x) + (s.a.y - s.b.y) * (s.a.y - s.b.y)) <= d)[0], false)""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Define the spatial SQL functions as temporary functions of ``spark``'s session."""
    for body in _DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {body}")

"""Containment, proximity and text typing on small hand-made rows."""

from __future__ import annotations

import pytest

from hotgrid.functions.geometry import contains_flag, parse_time, with_point, with_rectangle, within_flag
from hotgrid.functions.sql import register_sql_functions

CONTAINMENT_CASES = [
    ("0,0,2,2", "1,1", True),            # interior
    ("0,0,2,2", "2,1", True),            # edge
    ("0,0,2,2", "0,0", True),            # corner
    ("0,0,2,2", "2.000001,1", False),    # just outside
    ("1,1,1,1", "1,1", True),            # zero area
    ("2,2,0,0", "1,1", True),            # both axes reversed
    ("0,2,2,0", "1,1", False),           # other diagonal
    ("1,2,1,0", "1,1", True),            # zero width counts as reversed
    ("0,0,2,2", None, False),            # NULL point
    ("", "1,1", False),                  # empty rectangle
    ("0,0,2,2", "1, 1,9", True),         # spaces and an extra component
    ("0,0,2", "1,1", False),             # too short
    ("0,0,NaN,2", "1,1", False),         # NaN corner
    ("0,0,1e400,2", "1,1", False),       # overflows to infinity
    (" 0 , 0 , 2 , 2 ", "\t1,1 ", True),  # ASCII white space around numbers
    ("0,0,2,2", "1\u00a0,1", False),     # no-break space is not white space
    ("0,0,2,2", "\uff0d1,1", False),     # full-width minus is not ASCII
    ("0,0,2,2", "1d,1", False),          # type suffix
    ("0,0,2,2", "+.5,1.", True),         # sign and bare fractions
]

PROXIMITY_CASES = [
    ("0,0", "3,4", 5.0, True),
    ("0,0", "3,4", 4.999, False),
    ("1,1", "1,1", 0.0, False),
    ("1,1", "1,1", -1.0, False),
    ("0,0", "0.8,1.5", 1.7, True),        # squares would say false
    ("-1e-20,0", "0.1,0", 0.1, True),
    (None, "0,0", 1.0, False),
    ("0,0", "3,4", float("nan"), False),
]


def test_containment_cases(spark):
    rows = [(i, r, p) for i, (r, p, _) in enumerate(CONTAINMENT_CASES)]
    df = spark.createDataFrame(rows, "i int, rectangle string, point string")
    df = with_point(with_rectangle(df, "rectangle"), "point")
    got = {r.i: r.flag for r in df.select("i", contains_flag("x1", "y1", "x2", "y2", "x", "y").alias("flag")).collect()}
    assert got == {i: expected for i, (_, _, expected) in enumerate(CONTAINMENT_CASES)}


def test_sql_containment_matches_dataframe(spark):
    register_sql_functions(spark)
    rows = [(i, r, p) for i, (r, p, _) in enumerate(CONTAINMENT_CASES)]
    spark.createDataFrame(rows, "i int, rectangle string, point string").createOrReplaceTempView("cases")
    got = {r.i: r.flag for r in spark.sql("SELECT i, ST_Contains(rectangle, point) AS flag FROM cases").collect()}
    assert got == {i: expected for i, (_, _, expected) in enumerate(CONTAINMENT_CASES)}


def test_proximity_cases(spark):
    for p1, p2, d, expected in PROXIMITY_CASES:
        df = spark.createDataFrame([(p1, p2)], "a string, b string")
        df = with_point(with_point(df, "a", "ax", "ay"), "b", "bx", "by")
        got = df.select(within_flag("ax", "ay", "bx", "by", d).alias("w")).first().w
        assert got is expected, (p1, p2, d)


def test_sql_proximity_cases(spark):
    register_sql_functions(spark)
    rows = [(i, a, b, d) for i, (a, b, d, _) in enumerate(PROXIMITY_CASES)]
    spark.createDataFrame(rows, "i int, a string, b string, d double").createOrReplaceTempView("pairs")
    got = {r.i: r.w for r in spark.sql("SELECT i, ST_Within(a, b, d) AS w FROM pairs").collect()}
    assert got == {i: expected for i, (_, _, _, expected) in enumerate(PROXIMITY_CASES)}


@pytest.mark.parametrize("text,expected", [
    ("2009-01-15 13:05:00", "2009-01-15 13:05:00"),
    ("2009-01-15T13:05:00", "2009-01-15 13:05:00"),
    ("2009-01-15 13:05:00.000", "2009-01-15 13:05:00"),
    ("2009-01-15", "2009-01-15 00:00:00"),
    (" 2009-01-15 00:05:00 ", "2009-01-15 00:05:00"),
    ("2009-02-30 01:00:00", None),
    ("2009-02-29 01:00:00", None),
    ("01/15/2009 13:05:00", None),
    ("2009-01-15 13:05:00 EST", None),
    ("2009-01-15 24:00:00", None),
    ("", None),
    (None, None),
])
def test_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_time("t").cast("string").alias("ts")).first().ts
    assert got == expected


def test_pickup_points_strip_parentheses(spark):
    df = spark.createDataFrame([("( -73.985201 , 40.755342 )",), ("(-73.961010,40.781120,0)",), ("(-73.98;40.75)",),
                                ("()",), ("(NaN,40.7522)",), ("(Infinity,40.7)",), ("(-73.9712)",)], "p string")
    got = [(r.x, r.y) for r in with_point(df, "p", pickup=True).collect()]
    assert got == [(-73.985201, 40.755342), (-73.96101, 40.78112)] + [(None, None)] * 5


def test_unusable_point_has_both_coordinates_null(spark):
    df = spark.createDataFrame([("1.5,abc",), ("abc,1.5",), ("1e999,2",)], "p string")
    assert [(r.x, r.y) for r in with_point(df, "p").collect()] == [(None, None)] * 3

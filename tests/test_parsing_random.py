"""Text typing against an independent Python reading of the same rules, on random text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings, strategies as st

from hotgrid.functions.geometry import parse_time, with_point, with_rectangle

ASCII_SPACE = " \t\n\r\f\v"
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def py_number(part: str):
    token = part.strip(ASCII_SPACE)
    if not DECIMAL.fullmatch(token):
        return None
    value = float(token)
    return value if math.isfinite(value) else None


def py_geometry(text, n):
    if text is None:
        return None
    parts = text.split(",")
    if len(parts) < n:
        return None
    values = [py_number(p) for p in parts[:n]]
    return None if any(v is None for v in values) else tuple(values)


# Characters that matter to the rules, including lookalikes that must be rejected
# (no-break space, full-width minus, line and paragraph separators).
ALPHABET = "0123456789.,-+eE \t\nNaIfy － \u0085d;()"
texts = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=14),
    st.builds(lambda a, b, sep, tail: f"{a}{sep}{b}{tail}",
              st.floats(allow_nan=True, allow_infinity=True).map(repr),
              st.floats(allow_nan=False, width=32).map(str),
              st.sampled_from([",", " , ", ";", ", "]),
              st.sampled_from(["", ",", ",9", ", x\ny", "\n", " ", " "])),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_points_follow_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: (None if r.x is None else (r.x, r.y)) for r in with_point(df, "t").collect()}
    assert got == {i: py_geometry(v, 2) for i, v in enumerate(values)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, texts).map(lambda ab: None if ab[0] is None or ab[1] is None
                                            else f"{ab[0]},{ab[1]}"), min_size=1, max_size=60))
def test_rectangles_follow_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: (None if r.x1 is None else (r.x1, r.y1, r.x2, r.y2)) for r in with_rectangle(df, "t").collect()}
    assert got == {i: py_geometry(v, 4) for i, v in enumerate(values)}


def test_times_reject_trailing_line_separators(spark):
    df = spark.createDataFrame([("2009-01-15 ",), ("2009-01-15 10:00:00\u0085",), ("2009-01-15\n",)], "t string")
    assert [r.ts for r in df.select(parse_time("t").cast("string").alias("ts")).collect()] == [
        None, None, "2009-01-15 00:00:00"]

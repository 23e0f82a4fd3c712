"""Typing of geometry and time text, and the two spatial predicates.

Every function here returns native Spark ``Column`` expressions, so parsing
and testing stay inside whole-stage code generation; nothing calls back into
Python per row.

Text rules
----------
* A *number* is a signed ASCII decimal with an optional exponent, optionally
  surrounded by ASCII white space. ``NaN``, ``Infinity``, hexadecimal, type
  suffixes such as ``1d`` and non-ASCII characters (no-break space, full-width
  minus) are unusable, and so is a value that overflows to infinity.
* A *point* is ``x,y``: the first two comma parts are numbers; extra parts are
  ignored; fewer parts make it unusable.
* A *rectangle* is ``x1,y1,x2,y2``, two opposite corners, parsed the same way.
  Corners are kept as written: the containment test accepts (min, max) and
  (max, min) corner orders, while a rectangle given by its other diagonal only
  matches when it has zero width or height.
* A *pickup point* is a point wrapped in parentheses, ``(x,y)``.
* A *time* is ``YYYY-MM-DD`` optionally followed by a space or ``T`` and
  ``HH:MM:SS[.fraction]``, hours 00-23, and must name a real calendar date.

Unusable text gives NULL coordinates; predicates over NULL coordinates are
NULL in filters and joins (so the row drops out), and the ``*_flag`` forms
turn that into ``false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number: a signed ASCII decimal with an optional exponent.
NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
# Patterns end in \z (end of input): Java's $ would also accept a trailing line terminator.
# A number token alone, white space around; group 1 is the number.
NUMBER_PATTERN = rf"^\s*({NUMBER})\s*\z"
# Point text: groups 1 and 2 are x and y; anything after a third comma is ignored.
POINT_PATTERN = rf"(?s)^\s*({NUMBER})\s*,\s*({NUMBER})\s*(?:,.*)?\z"
# Rectangle text: groups 1 to 4 are x1, y1, x2, y2; anything after a fifth comma is ignored.
RECTANGLE_PATTERN = rf"(?s)^\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*(?:,.*)?\z"
# Pickup time: a date, optionally with a space or 'T' and a time of day; group 1 is the token.
TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?)\s*\z"

# Largest finite double; anything above (infinity) or unordered (NaN) is unusable.
MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a finite double; false or NULL for NULL, NaN and infinities."""
    return F.abs(_col(c)) <= F.lit(MAX_DOUBLE)


def strip_parentheses(text: Column | str) -> Column:
    """Pickup text with every '(' and ')' removed; NULL stays NULL."""
    return F.replace(F.replace(_col(text), F.lit("("), F.lit("")), F.lit(")"), F.lit(""))


def point_parts(text: Column | str) -> Column:
    """Comma parts ``[x, y, rest]`` of well-formed point text, NULL when it does not match.

    One pattern match validates the whole text; the parts are then plain
    decimals (with ASCII white space) that a cast reads exactly.
    """
    t = _col(text)
    return F.when(t.rlike(POINT_PATTERN), F.split(t, ",", 3))


def rectangle_parts(text: Column | str) -> Column:
    """Comma parts ``[x1, y1, x2, y2, rest]`` of well-formed rectangle text, NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(RECTANGLE_PATTERN), F.split(t, ",", 5))


def part_value(parts: Column | str, i: int) -> Column:
    """Double value of part ``i`` of validated parts; the cast trims the white space around it."""
    return F.get(_col(parts), i).try_cast("double")


def parse_time(text: Column | str) -> Column:
    """Timestamp without zone of a pickup time text, NULL when unusable.

    The pattern admits only the listed forms; the cast then rejects impossible
    dates (2009-02-30) and hours past 23.
    """
    return F.regexp_extract(_col(text), TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_once(df, columns: dict[str, Column]):
    """Add ``columns`` to ``df``, evaluating each expression exactly once per row.

    The expressions are computed inside a one-row generator. Catalyst does not
    push later filters below a generator's output, so a filter on a parsed
    value reads the parsed column instead of re-running the regular
    expressions that produced it.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_point(df, text: str, x: str = "x", y: str = "y", *, pickup: bool = False, extra: dict | None = None):
    """Add typed ``x`` and ``y`` columns parsed from the point text column ``text``.

    Both are NULL when the text is unusable. ``pickup=True`` strips the
    parentheses of a trip record's pickup point first. ``extra`` adds more
    parsed columns in the same single evaluation.
    """
    source = strip_parentheses(text) if pickup else F.col(text)
    parts = f"__{x}_{y}_parts"
    df = parse_once(df, {parts: point_parts(source), **(extra or {})})
    return with_point_values(df, {parts: (x, y)})


def with_point_values(df, points: dict[str, tuple[str, str]]):
    """Replace each validated parts column by its point's ``(x, y)`` columns; both NULL unless both are finite.

    The numbers are read inside a generator too, so filters and cell numbers
    computed from a coordinate do not read its text again.
    """
    numbers = {f"__{name}": part_value(parts, i) for parts, xy in points.items() for i, name in enumerate(xy)}
    df = parse_once(df, numbers)
    values = {name: F.when(finite(f"__{x}") & finite(f"__{y}"), F.col(f"__{name}"))
              for x, y in points.values() for name in (x, y)}
    return df.withColumns(values).drop(*numbers, *points)


def with_rectangle(df, text: str, names=("x1", "y1", "x2", "y2")):
    """Add four typed corner columns parsed from the rectangle text column ``text``.

    All four are NULL unless all four parts are usable. Corners keep the order
    in which they were written.
    """
    parts = "__rect_parts"
    df = parse_once(df, {parts: rectangle_parts(text)})
    values = [part_value(parts, i) for i in range(4)]
    ok = finite(values[0])
    for v in values[1:]:
        ok = ok & finite(v)
    return df.withColumns({n: F.when(ok, v) for n, v in zip(names, values)}).drop(parts)


def contains(x1, y1, x2, y2, x, y) -> Column:
    """Closed-rectangle containment for corners in either (min, max) or (max, min) order.

    The other diagonal, e.g. ``0,2,2,0``, contains nothing unless it has zero
    width or height. NULL when any input is NULL; callers that need a flag use
    :func:`contains_flag`.
    """
    x1, y1, x2, y2, x, y = (_col(c) for c in (x1, y1, x2, y2, x, y))
    forward = (x1 <= x) & (x <= x2) & (y1 <= y) & (y <= y2)
    backward = (x2 <= x) & (x <= x1) & (y2 <= y) & (y <= y1)
    return forward | backward


def contains_flag(x1, y1, x2, y2, x, y) -> Column:
    """:func:`contains` with NULL (unusable geometry) turned into ``false``."""
    return F.coalesce(contains(x1, y1, x2, y2, x, y), F.lit(False))


def within(ax, ay, bx, by, d) -> Column:
    """Planar distance test: ``d > 0`` and ``sqrt(dx*dx + dy*dy) <= d`` in doubles.

    Equal points are not within a distance of zero or less. The square root is
    kept on purpose: comparing squared distances gives a different answer on
    some boundary pairs.
    """
    ax, ay, bx, by = (_col(c) for c in (ax, ay, bx, by))
    dx = ax - bx
    dy = ay - by
    distance = F.sqrt(dx * dx + dy * dy)
    if isinstance(d, Column):
        # Spark orders NaN above every number, so NaN must be excluded explicitly.
        return (d > 0) & ~F.isnan(d) & (distance <= d)
    if not usable_distance(float(d)):
        return F.lit(False)
    return distance <= F.lit(float(d))


def within_flag(ax, ay, bx, by, d) -> Column:
    """:func:`within` with NULL (unusable geometry) turned into ``false``."""
    return F.coalesce(within(ax, ay, bx, by, d), F.lit(False))


def usable_distance(d: float) -> bool:
    """Whether a distance can match anything: positive and not NaN."""
    return d == d and d > 0

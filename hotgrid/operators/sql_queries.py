"""The four point tasks and the hot-zone count, written as Spark SQL statements.

Inputs are exposed as temporary views and answered with the registered
``ST_Contains`` / ``ST_Within`` functions (:mod:`hotgrid.functions.sql`),
which decide every match. The join statements add integer grid keys in SQL
(``LATERAL VIEW explode``) so that Spark plans an equi-join on the keys and
only evaluates the predicate on candidate pairs, instead of a nested loop
over all pairs; the key scheme is the one described in
:mod:`hotgrid.plans.gridjoin`. Point text is parsed once per row for the
keys, inside ``LATERAL VIEW inline(...)`` so later filters do not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.functions.sql import register_sql_functions
from hotgrid.plans.gridjoin import DEFAULT_BROADCAST_ROWS, RangeGrid, is_small


def _double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _text(*values: float) -> str:
    return ",".join(repr(float(v)) for v in values)


def sql_range_query(spark: SparkSession, points_view: str, window: tuple[float, float, float, float]) -> DataFrame:
    """``(point_id, point)`` of the rows of ``points_view`` inside the window."""
    register_sql_functions(spark)
    rect = _text(*window)
    return spark.sql(f"SELECT point_id, point FROM {points_view} WHERE ST_Contains('{rect}', point)")


def sql_distance_query(spark: SparkSession, points_view: str, center: tuple[float, float], d: float) -> DataFrame:
    """``(point_id, point)`` of the rows of ``points_view`` within ``d`` of ``center``."""
    register_sql_functions(spark)
    return spark.sql(f"SELECT point_id, point FROM {points_view} "
                     f"WHERE ST_Within(point, '{_text(*center)}', {_double(d)})")


def _rect_level_sql(grid: RangeGrid) -> str:
    extent = "greatest(xmax - xmin, ymax - ymin)"
    base = _double(grid.cell_size * grid.span)
    return f"CAST(least(greatest(0, ceil(log({float(grid.fanout)!r}, {extent} / {base}))), {grid.top_level}) AS INT)"


def _keyed_rectangles(spark: SparkSession, view: str, id_col: str, grid: RangeGrid) -> tuple[DataFrame, list[int]]:
    """Rectangles of ``view`` with their grid keys, and the list of levels in use."""
    envelope = spark.sql(
        f"SELECT {id_col}, rectangle, xmin, xmax, ymin, ymax, {_rect_level_sql(grid)} AS lv FROM "
        f"(SELECT {id_col}, rectangle, ST_XMin(rectangle) AS xmin, ST_XMax(rectangle) AS xmax, "
        f"ST_YMin(rectangle) AS ymin, ST_YMax(rectangle) AS ymax FROM {view}) WHERE xmin IS NOT NULL")
    envelope.createOrReplaceTempView("__hotgrid_rect_envelopes")
    levels = sorted(r[0] for r in spark.sql("SELECT DISTINCT lv FROM __hotgrid_rect_envelopes").collect())
    keyed = spark.sql(
        f"SELECT {id_col}, rectangle, xmin, xmax, ymin, ymax, lv, kx, ky FROM "
        f"(SELECT *, {_double(grid.cell_size)} * pow({float(grid.fanout)!r}, lv DIV 2) * pow({float(grid.fanout)!r}, lv - lv DIV 2) AS c FROM __hotgrid_rect_envelopes) "
        f"LATERAL VIEW explode(sequence(floor(xmin / c), floor(xmax / c))) ex AS kx "
        f"LATERAL VIEW explode(sequence(floor(ymin / c), floor(ymax / c))) ey AS ky")
    return keyed, levels


def _in_envelope(r: str, p: str) -> str:
    """Cheap necessary condition for containment, tested before the full predicate."""
    return f"{r}.xmin <= {p}.x AND {p}.x <= {r}.xmax AND {r}.ymin <= {p}.y AND {p}.y <= {r}.ymax"


def _level_array(levels: list[int], grid: RangeGrid) -> str:
    items = ", ".join(f"named_struct('lv', {lv}, 'c', {_double(grid.cell_at(lv))})"
                      for lv in levels)
    return f"array({items})"


def sql_range_join(spark: SparkSession, points_view: str, rects_view: str, grid: RangeGrid = RangeGrid(),
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(rect_id, rectangle, point_id, point)`` with ``ST_Contains(rectangle, point)`` true."""
    register_sql_functions(spark)
    keyed, levels = _keyed_rectangles(spark, rects_view, "rect_id", grid)
    if not levels:
        return spark.sql(f"SELECT r.rect_id, r.rectangle, p.point_id, p.point FROM {rects_view} r, {points_view} p "
                         f"WHERE false")
    keyed.createOrReplaceTempView("__hotgrid_rect_keys")
    hint = "/*+ BROADCAST(rk) */" if is_small(keyed, broadcast_rows) else ""
    return spark.sql(f"""
        WITH p AS (SELECT point_id, point, g.x, g.y
                   FROM (SELECT point_id, point, geo_point(point) AS pg FROM {points_view})
                   LATERAL VIEW inline(array(pg)) g AS x, y),
        pk AS (SELECT point_id, point, x, y, l.lv AS lv, floor(x / l.c) AS kx, floor(y / l.c) AS ky
               FROM p LATERAL VIEW explode({_level_array(levels, grid)}) t AS l WHERE x IS NOT NULL)
        SELECT {hint} rk.rect_id, rk.rectangle, pk.point_id, pk.point
        FROM __hotgrid_rect_keys rk JOIN pk ON rk.lv = pk.lv AND rk.kx = pk.kx AND rk.ky = pk.ky
        WHERE {_in_envelope("rk", "pk")} AND ST_Contains(rk.rectangle, pk.point)""")


# Left points of one grid cell that are paired in one task; busier cells are shared out over several.
SHARE_POINTS = 200


def sql_distance_join(spark: SparkSession, left_view: str, right_view: str, d: float) -> DataFrame:
    """``(left_id, left_point, right_id, right_point)`` with ``ST_Within(left, right, d)`` true.

    Both views have ``(point_id, point)``; pass the same view twice for a self join.
    Pairs too far apart by their parsed coordinates never reach ``ST_Within``,
    which reads both texts. The pairs of a busy cell are many although its rows
    are few, so its left points are dealt out in shares and the number of
    tasks does not depend on the size of the rows.
    """
    register_sql_functions(spark)
    d = float(d)
    if not (d == d and 0 < d < float("inf")):
        return spark.sql(f"SELECT a.point_id AS left_id, a.point AS left_point, b.point_id AS right_id, "
                         f"b.point AS right_point FROM {left_view} a, {right_view} b WHERE false")
    cell = _double(d * (1.0 + 1e-6))
    pad = _double(d * (1.0 + 1e-9))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)

    def parsed(view: str) -> str:
        return (f"SELECT point_id, point, g.x, g.y FROM (SELECT point_id, point, geo_point(point) AS pg FROM {view}) "
                f"LATERAL VIEW inline(array(pg)) g AS x, y WHERE g.x IS NOT NULL")

    return spark.sql(f"""
        WITH a AS (SELECT *, floor(x / {cell}) AS kx, floor(y / {cell}) AS ky FROM ({parsed(left_view)})),
        cells AS (SELECT kx, ky, ceil(count(*) / {SHARE_POINTS}) AS shares FROM a GROUP BY kx, ky),
        b AS (SELECT point_id, point, x, y, kx, ky FROM
                (SELECT *, {pad} + abs(x) * 1e-15 AS px, {pad} + abs(y) * 1e-15 AS py FROM ({parsed(right_view)}))
              LATERAL VIEW explode(sequence(floor((x - px) / {cell}), floor((x + px) / {cell}))) ex AS kx
              LATERAL VIEW explode(sequence(floor((y - py) / {cell}), floor((y + py) / {cell}))) ey AS ky),
        dealt_a AS (SELECT /*+ REPARTITION({tasks}, kx, ky, share) */ * FROM
                      (SELECT a.*, pmod(xxhash64(a.point_id, a.point), shares) AS share
                       FROM a JOIN cells ON a.kx = cells.kx AND a.ky = cells.ky)),
        dealt_b AS (SELECT /*+ REPARTITION({tasks}, kx, ky, share) */ * FROM
                      (SELECT b.*, share FROM b JOIN cells ON b.kx = cells.kx AND b.ky = cells.ky
                       LATERAL VIEW explode(sequence(0L, shares - 1)) s AS share))
        SELECT a.point_id AS left_id, a.point AS left_point, b.point_id AS right_id, b.point AS right_point
        FROM dealt_a a JOIN dealt_b b ON a.kx = b.kx AND a.ky = b.ky AND a.share = b.share
        WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {_double(d)}
          AND ST_Within(a.point, b.point, {_double(d)})""")


def sql_hot_zones(spark: SparkSession, trips_view: str, zones_view: str,
                  grid: RangeGrid = RangeGrid(cell_size=0.005)) -> DataFrame:
    """``(rectangle, count)``: (zone line, trip) pairs with ``ST_Contains`` true, per zone text."""
    register_sql_functions(spark)
    keyed, levels = _keyed_rectangles(spark, zones_view, "zone_id", grid)
    if not levels:
        return spark.sql("SELECT CAST(NULL AS STRING) AS rectangle, CAST(0 AS BIGINT) AS count WHERE false")
    keyed.createOrReplaceTempView("__hotgrid_zone_keys")
    hint = "/*+ BROADCAST(zk) */" if is_small(keyed, DEFAULT_BROADCAST_ROWS) else ""
    return spark.sql(f"""
        WITH t AS (SELECT point, g.x, g.y
                   FROM (SELECT point, geo_point(point) AS pg
                         FROM (SELECT translate(pickup_point, '()', '') AS point FROM {trips_view}))
                   LATERAL VIEW inline(array(pg)) g AS x, y),
        tk AS (SELECT point, x, y, l.lv AS lv, floor(x / l.c) AS kx, floor(y / l.c) AS ky
               FROM t LATERAL VIEW explode({_level_array(levels, grid)}) s AS l WHERE x IS NOT NULL)
        SELECT {hint} zk.rectangle, count(*) AS count
        FROM __hotgrid_zone_keys zk JOIN tk ON zk.lv = tk.lv AND zk.kx = tk.kx AND zk.ky = tk.ky
        WHERE {_in_envelope("zk", "tk")} AND ST_Contains(zk.rectangle, tk.point)
        GROUP BY zk.rectangle""")

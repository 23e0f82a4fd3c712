"""Brute-force DuckDB SQL for the jobs in :mod:`hotgrid.jobs`.

Each statement runs over the raw tables registered as views under their own
names (``taxi_trips``, ``zone_rects``, ``area_points``, ``area_rects``,
``site_points``) and states what a job returns in the plainest way: joins
are cross products filtered by the predicate, neighbourhoods are self-joins.
They share no code with the Spark plans, so agreement between the two is a
real check. Tests run them on small tables only.
"""

from __future__ import annotations

from hotgrid.functions.geometry import NUMBER_PATTERN, TIME_PATTERN
from hotgrid.jobs import (DENSE_POINTS, DISTANCE, DISTANCE_CENTER, JOIN_DISTANCE, NEAREST_SITES, PROBE_POINT, PUBLISHED, RANGE_WINDOW,
                          TOP_CELLS, TRIP_CENTER, TRIP_DISTANCE, TRIP_INTERVAL, TRIP_WINDOW)


def _num(part: str) -> str:
    token = f"regexp_extract({part}, '{NUMBER_PATTERN}', 1)"
    value = f"TRY_CAST(NULLIF({token}, '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def _typed_points(table: str, id_col: str, text: str = "point", pickup: bool = False, keep: str = "") -> str:
    src = f"replace(replace({text}, '(', ''), ')', '')" if pickup else text
    x0 = _num(f"string_split({src}, ',')[1]")
    y0 = _num(f"string_split({src}, ',')[2]")
    extra = f", {keep}" if keep else ""
    return (f"(SELECT {id_col}, {text}{extra}, "
            f"CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x, "
            f"CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y "
            f"FROM (SELECT *, {x0} AS x0, {y0} AS y0 FROM {table}))")


def _typed_rects(table: str, id_col: str) -> str:
    parts = [_num(f"string_split(rectangle, ',')[{i}]") for i in range(1, 5)]
    ok = " AND ".join(f"c{i} IS NOT NULL" for i in range(4))
    corners = ", ".join(f"CASE WHEN {ok} THEN c{i} END AS {n}" for i, n in enumerate(["x1", "y1", "x2", "y2"]))
    inner = ", ".join(f"{p} AS c{i}" for i, p in enumerate(parts))
    return f"(SELECT {id_col}, rectangle, {corners} FROM (SELECT *, {inner} FROM {table}))"


def _time(text: str) -> str:
    token = f"regexp_extract({text}, '{TIME_PATTERN}', 1)"
    return f"TRY_CAST(NULLIF({token}, '') AS TIMESTAMP)"


def _inside_at(r: str, x: str, y: str) -> str:
    return (f"(({r}.x1 <= {x} AND {x} <= {r}.x2 AND {r}.y1 <= {y} AND {y} <= {r}.y2) OR "
            f"({r}.x2 <= {x} AND {x} <= {r}.x1 AND {r}.y2 <= {y} AND {y} <= {r}.y1))")


def _inside(r: str, p: str) -> str:
    return _inside_at(r, f"{p}.x", f"{p}.y")


def _within(a: str, b: str, d: float) -> str:
    return f"({d!r} > 0 AND sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y)) <= {d!r})"


def _window(w) -> str:
    x1, y1, x2, y2 = (repr(float(v)) for v in w)
    return f"(SELECT {x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2)"


def _center(c) -> str:
    return f"(SELECT {float(c[0])!r} AS x, {float(c[1])!r} AS y)"


AREA_POINTS = _typed_points("area_points", "point_id")
SITE_POINTS = _typed_points("site_points", "site_id")
AREA_RECTS = _typed_rects("area_rects", "rect_id")
ZONE_RECTS = _typed_rects("zone_rects", "zone_id")
PICKUPS = _typed_points("taxi_trips", "trip_id", "pickup_point", pickup=True, keep="pickup_time")
TRIPS = (f"(SELECT trip_id, pickup_point, pickup_time, x, y, {_time('pickup_time')} AS ts FROM {PICKUPS})")
USABLE_TRIPS = f"(SELECT * FROM {TRIPS} WHERE x IS NOT NULL AND ts IS NOT NULL)"

# Cells of usable trips, not clipped, and the default grid's clip.
CELLS = (f"(SELECT trip_id, CAST(floor(x / 0.01::DOUBLE) AS BIGINT) AS x, "
         f"CAST(floor(y / 0.01::DOUBLE) AS BIGINT) AS y, CAST(day(ts) AS BIGINT) AS z FROM {USABLE_TRIPS})")
GRID_CLIP = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31"
GRID_N = 102951
CUBE = f"(SELECT x, y, z, count(*) AS count FROM {CELLS} WHERE {GRID_CLIP} GROUP BY x, y, z)"


def _scored(cube: str, n: int, z_hi: int, z_lo: int = 1) -> str:
    """Gi* of every occupied cell of ``cube`` by a self-join over the 3 x 3 x 3 block."""
    w = (f"(LEAST(c.x + 1, -7370) - GREATEST(c.x - 1, -7450) + 1) * "
         f"(LEAST(c.y + 1, 4090) - GREATEST(c.y - 1, 4050) + 1) * "
         f"(LEAST(c.z + 1, {z_hi}) - GREATEST(c.z - 1, {z_lo}) + 1)")
    return f"""(WITH cube AS {cube},
m AS (SELECT coalesce(sum(count), 0) / {n}.0::DOUBLE AS mean,
             sqrt(greatest(coalesce(sum(count * count), 0) / {n}.0::DOUBLE
                  - (coalesce(sum(count), 0) / {n}.0::DOUBLE) * (coalesce(sum(count), 0) / {n}.0::DOUBLE), 0)) AS sd
      FROM cube),
s AS (SELECT c.x, c.y, c.z, c.count, CAST(sum(o.count) AS BIGINT) AS neighbor_sum,
             CAST({w} AS BIGINT) AS neighbor_count
      FROM cube c JOIN cube o ON abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1 AND abs(c.z - o.z) <= 1
      GROUP BY c.x, c.y, c.z, c.count)
SELECT s.x, s.y, s.z, CAST(s.count AS BIGINT) AS count, s.neighbor_sum, s.neighbor_count,
  CASE WHEN m.sd * sqrt((s.neighbor_count * {n} - s.neighbor_count * s.neighbor_count) / ({n} - 1)) <> 0
       THEN (s.neighbor_sum - m.mean * s.neighbor_count)
            / (m.sd * sqrt((s.neighbor_count * {n} - s.neighbor_count * s.neighbor_count) / ({n} - 1))) END AS g_score
FROM s, m)"""


SCORED = _scored(CUBE, GRID_N, 31)
TOP_ORDER = "g_score DESC NULLS LAST, z, y, x"

CELLS_BY_DAY_OF_YEAR = (f"(SELECT CAST(floor(x / 0.01::DOUBLE) AS BIGINT) AS x, "
                        f"CAST(floor(y / 0.01::DOUBLE) AS BIGINT) AS y, CAST(dayofyear(ts) AS BIGINT) AS z "
                        f"FROM {USABLE_TRIPS})")
CUBE_BY_DAY_OF_YEAR = (f"(SELECT x, y, z, count(*) AS count FROM {CELLS_BY_DAY_OF_YEAR} "
                       f"WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 366 "
                       f"GROUP BY x, y, z)")

CUBE_BY_HOUR = (f"(SELECT x, y, z, count(*) AS count FROM (SELECT CAST(floor(x / 0.01::DOUBLE) AS BIGINT) AS x, "
                f"CAST(floor(y / 0.01::DOUBLE) AS BIGINT) AS y, CAST(hour(ts) AS BIGINT) AS z FROM {USABLE_TRIPS}) "
                f"WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 0 AND 23 GROUP BY x, y, z)")

DROPOFF_CUBE = (f"(SELECT x, y, z, count(*) AS count FROM (SELECT CAST(floor(x / 0.01::DOUBLE) AS BIGINT) AS x, "
                f"CAST(floor(y / 0.01::DOUBLE) AS BIGINT) AS y, CAST(day({_time('dropoff_time')}) AS BIGINT) AS z "
                f"FROM {_typed_points('taxi_trips', 'trip_id', 'dropoff_point', pickup=True, keep='dropoff_time')} "
                f"WHERE x IS NOT NULL AND {_time('dropoff_time')} IS NOT NULL) WHERE {GRID_CLIP} GROUP BY x, y, z)")

# Zone pairs: every (zone line, usable pickup) with the pickup inside.
ZONE_PAIRS = f"(SELECT r.zone_id, r.rectangle, p.trip_id, p.pickup_point, p.ts FROM {ZONE_RECTS} r, {TRIPS} p WHERE {_inside('r', 'p')})"
HOT_ZONES = f"(SELECT rectangle, count(*) AS count FROM {ZONE_PAIRS} GROUP BY rectangle)"

POINTS_IN_WINDOW_SQL = f"SELECT p.point_id, p.point, p.x, p.y FROM {AREA_POINTS} p, {_window(RANGE_WINDOW)} r WHERE {_inside('r', 'p')}"
POINTS_NEAR_CENTER_SQL = f"SELECT p.point_id, p.point, p.x, p.y FROM {AREA_POINTS} p, {_center(DISTANCE_CENTER)} c WHERE {_within('p', 'c', DISTANCE)}"
RECTANGLE_POINT_PAIRS_SQL = f"SELECT r.rect_id, r.rectangle, p.point_id, p.point FROM {AREA_RECTS} r, {AREA_POINTS} p WHERE {_inside('r', 'p')}"
AREA_SITE_PAIRS_SQL = (f"SELECT a.point_id AS left_id, a.point AS left_point, s.site_id AS right_id, s.point AS right_point "
                       f"FROM {AREA_POINTS} a, {SITE_POINTS} s WHERE {_within('a', 's', JOIN_DISTANCE)}")
AREA_SELF_PAIRS_SQL = (f"SELECT a.point_id AS left_id, a.point AS left_point, b.point_id AS right_id, b.point AS right_point "
                       f"FROM {AREA_POINTS} a, {AREA_POINTS} b WHERE {_within('a', 'b', JOIN_DISTANCE)}")

_DROPOFFS = _typed_points("taxi_trips", "trip_id", "dropoff_point", pickup=True,
                          keep="vendor, medallion, pickup_time, dropoff_time, passenger_count, trip_distance, "
                               "pickup_point, fare_amount, payment_type, received_at")
TYPED_TRIPS_SQL = (
    f"SELECT DISTINCT d.trip_id, d.vendor, d.medallion, {_time('d.pickup_time')} AS pickup_ts, "
    f"{_time('d.dropoff_time')} AS dropoff_ts, d.passenger_count, d.trip_distance, p.x AS pickup_x, p.y AS pickup_y, "
    f"d.x AS dropoff_x, d.y AS dropoff_y, d.fare_amount, d.payment_type, d.received_at "
    f"FROM {_DROPOFFS} d POSITIONAL JOIN {PICKUPS} p "
    f"WHERE p.x IS NOT NULL AND {_time('d.pickup_time')} IS NOT NULL")

MONTHLY_CUBE = (f"(SELECT strftime(ts, '%Y-%m') AS month, CAST(floor(x / 0.01::DOUBLE) AS BIGINT) AS x, "
                f"CAST(floor(y / 0.01::DOUBLE) AS BIGINT) AS y, CAST(day(ts) AS BIGINT) AS z FROM {USABLE_TRIPS})")
MONTHLY_TOP_CELLS_SQL = f"""WITH cube AS (SELECT month, x, y, z, count(*) AS count FROM {MONTHLY_CUBE} WHERE {GRID_CLIP}
                     GROUP BY month, x, y, z),
m AS (SELECT month, sum(count) / {GRID_N}.0::DOUBLE AS mean,
             sqrt(greatest(sum(count * count) / {GRID_N}.0::DOUBLE
                  - (sum(count) / {GRID_N}.0::DOUBLE) * (sum(count) / {GRID_N}.0::DOUBLE), 0)) AS sd FROM cube GROUP BY month),
s AS (SELECT c.month, c.x, c.y, c.z, sum(o.count) AS neighbor_sum,
             (LEAST(c.x + 1, -7370) - GREATEST(c.x - 1, -7450) + 1) * (LEAST(c.y + 1, 4090) - GREATEST(c.y - 1, 4050) + 1)
             * (LEAST(c.z + 1, 31) - GREATEST(c.z - 1, 1) + 1) AS w
      FROM cube c JOIN cube o ON c.month = o.month AND abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1 AND abs(c.z - o.z) <= 1
      GROUP BY c.month, c.x, c.y, c.z),
g AS (SELECT s.month, s.x, s.y, s.z,
        CASE WHEN m.sd * sqrt((s.w * {GRID_N} - s.w * s.w) / ({GRID_N} - 1)) <> 0
             THEN (s.neighbor_sum - m.mean * s.w) / (m.sd * sqrt((s.w * {GRID_N} - s.w * s.w) / ({GRID_N} - 1))) END AS g_score
      FROM s JOIN m ON s.month = m.month)
SELECT month, x, y, z, g_score FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY g_score DESC NULLS LAST, z, y, x) AS rn FROM g)
WHERE rn <= {TOP_CELLS}"""

# Every occupied cell's monthly score next to its score in the preceding calendar month.
MONTHLY_TRENDS_SQL = MONTHLY_TOP_CELLS_SQL[:MONTHLY_TOP_CELLS_SQL.index("SELECT month, x, y, z, g_score FROM (")] + """
SELECT c.month, c.x, c.y, c.z, c.g_score, p.g_score AS previous_g_score, c.g_score - p.g_score AS change
FROM g c LEFT JOIN g p ON p.x = c.x AND p.y = c.y AND p.z = c.z
  AND p.month = strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

ZONE_HOT_SPOTS_SQL = f"""WITH z AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM {ZONE_RECTS} WHERE x1 IS NOT NULL),
c AS (SELECT z.rectangle, least(z.x1, z.x2) AS xmin, least(z.y1, z.y2) AS ymin,
             greatest(z.x1, z.x2) AS xmax, greatest(z.y1, z.y2) AS ymax, count(p.trip_id) AS count
      FROM z LEFT JOIN {PICKUPS} p ON {_inside('z', 'p')}
      GROUP BY z.rectangle, z.x1, z.y1, z.x2, z.y2),
m AS (SELECT count(*)::DOUBLE AS n, sum(count)::DOUBLE AS total, sum(count * count)::DOUBLE AS sq FROM c),
s AS (SELECT a.rectangle, a.count, sum(b.count) AS neighbor_sum, count(*) AS neighbor_count FROM c a JOIN c b
      ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
      GROUP BY a.rectangle, a.count)
SELECT s.rectangle, CAST(s.count AS BIGINT) AS count, CAST(s.neighbor_sum AS BIGINT) AS neighbor_sum,
  CAST(s.neighbor_count AS BIGINT) AS neighbor_count,
  CASE WHEN sqrt(greatest(m.sq / m.n - (m.total / m.n) * (m.total / m.n), 0))
            * sqrt((s.neighbor_count * m.n - s.neighbor_count * s.neighbor_count) / (m.n - 1)) <> 0
       THEN (s.neighbor_sum - (m.total / m.n) * s.neighbor_count)
            / (sqrt(greatest(m.sq / m.n - (m.total / m.n) * (m.total / m.n), 0))
               * sqrt((s.neighbor_count * m.n - s.neighbor_count * s.neighbor_count) / (m.n - 1))) END AS g_score
FROM s, m"""

OD_FLOWS_SQL = f"""WITH z AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM {ZONE_RECTS} WHERE x1 IS NOT NULL),
t AS (SELECT p.x AS px, p.y AS py, d.x AS dx, d.y AS dy
      FROM {PICKUPS} p POSITIONAL JOIN {_DROPOFFS} d WHERE p.x IS NOT NULL AND d.x IS NOT NULL)
SELECT a.rectangle AS pickup_zone, b.rectangle AS dropoff_zone, CAST(count(*) AS BIGINT) AS trips
FROM t JOIN z a ON {_inside_at('a', 't.px', 't.py')}
       JOIN z b ON {_inside_at('b', 't.dx', 't.dy')}
GROUP BY a.rectangle, b.rectangle"""

# A point is near itself; pairs are ordered.
_NEAR = (f"(SELECT a.point_id AS a, b.point_id AS b FROM {AREA_POINTS} a, {AREA_POINTS} b WHERE {_within('a', 'b', JOIN_DISTANCE)})")
POINT_CLUSTERS_SQL = f"""WITH RECURSIVE near AS MATERIALIZED {_NEAR},
core AS MATERIALIZED (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= {DENSE_POINTS}),
links AS MATERIALIZED (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reached(id, other) AS (SELECT id, id FROM core UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
clusters AS (SELECT id, min(other) AS cluster_id FROM reached GROUP BY id)
SELECT n.a AS point_id,
  CASE WHEN n.a IN (FROM core) THEN 'core' WHEN count(c.id) > 0 THEN 'border' ELSE 'noise' END AS kind,
  min(c.cluster_id) AS cluster_id
FROM near n LEFT JOIN clusters c ON c.id = n.b GROUP BY n.a"""

NEAREST_SITES_SQL = f"""SELECT point_id, rank, site_id, distance FROM (
  SELECT a.point_id, s.site_id, sqrt((a.x - s.x) * (a.x - s.x) + (a.y - s.y) * (a.y - s.y)) AS distance,
         row_number() OVER (PARTITION BY a.point_id ORDER BY distance, s.site_id) AS rank
  FROM {AREA_POINTS} a, {SITE_POINTS} s WHERE a.x IS NOT NULL AND s.x IS NOT NULL) WHERE rank <= {NEAREST_SITES}"""

_BOXES = (f"(SELECT rect_id, least(x1, x2) AS x1, least(y1, y2) AS y1, greatest(x1, x2) AS x2, greatest(y1, y2) AS y2 "
          f"FROM {AREA_RECTS} WHERE (x1 <= x2 AND y1 <= y2) OR (x2 <= x1 AND y2 <= y1))")
RECT_OVERLAPS_SQL = f"""SELECT a.rect_id, b.rect_id AS other_id, greatest(a.x1, b.x1) AS x_min, greatest(a.y1, b.y1) AS y_min,
  least(a.x2, b.x2) AS x_max, least(a.y2, b.y2) AS y_max
FROM {_BOXES} a, {_BOXES} b
WHERE a.rect_id < b.rect_id AND a.x1 <= b.x2 AND b.x1 <= a.x2 AND a.y1 <= b.y2 AND b.y1 <= a.y2"""

UNZONED_PICKUPS_SQL = f"""SELECT x, y, CAST(count(*) AS BIGINT) AS pickups, CAST(count(*) FILTER (NOT zoned) AS BIGINT) AS unzoned FROM (
  SELECT CAST(floor(p.x / 0.01::DOUBLE) AS BIGINT) AS x, CAST(floor(p.y / 0.01::DOUBLE) AS BIGINT) AS y,
         EXISTS (SELECT 1 FROM {ZONE_RECTS} r WHERE {_inside('r', 'p')}) AS zoned
  FROM {PICKUPS} p WHERE p.x IS NOT NULL)
WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 GROUP BY x, y HAVING unzoned > 0"""

_RECEIVED = _typed_points("taxi_trips", "trip_id", "pickup_point", pickup=True, keep="pickup_time, received_at")
RESTATED_ZONE_DAYS_SQL = f"""SELECT r.rectangle, CAST({_time('p.pickup_time')} AS DATE) AS day,
  CAST(count(*) FILTER (p.received_at < TIMESTAMPTZ '{PUBLISHED}') AS BIGINT) AS old_count, CAST(count(*) AS BIGINT) AS new_count
FROM {ZONE_RECTS} r, {_RECEIVED} p
WHERE {_inside('r', 'p')} AND {_time('p.pickup_time')} < TIMESTAMP '{PUBLISHED:%Y-%m-%d}'
GROUP BY r.rectangle, day HAVING old_count <> new_count"""

TRIP_TILES_SQL = f"""WITH trips AS (SELECT DISTINCT trip_id, x, y FROM {PICKUPS} WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90),
sized AS (SELECT 512.0::DOUBLE / pow(2, depth) AS side, depth FROM range(17) t(depth)),
tiles AS (SELECT depth, side, floor((x + 256) / side) * side - 256 AS west, floor((y + 256) / side) * side - 256 AS south,
                 count(*) AS trips, 100 * count(*) > (SELECT count(*) FROM trips) AS busy FROM trips, sized GROUP BY ALL)
SELECT t.west, t.south, t.side, CAST(t.trips AS BIGINT) AS trips FROM tiles t JOIN tiles p ON p.depth = t.depth - 1 AND p.busy
  AND p.west <= t.west AND t.west < p.west + p.side AND p.south <= t.south AND t.south < p.south + p.side
WHERE NOT t.busy OR t.depth = 16"""

HOT_SPOT_REGIONS_SQL = f"""WITH RECURSIVE hot AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY g_score DESC, z, y, x) AS id
  FROM ({SCORED}) WHERE g_score >= 2.576),
links AS MATERIALIZED (SELECT a.id AS a, b.id AS b FROM hot a, hot b WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1),
reached(id, other) AS (SELECT id, id FROM hot UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
regions AS (SELECT id, min(other) AS peak FROM reached GROUP BY id)
SELECT p.x, p.y, p.z, p.g_score, CAST(count(*) AS BIGINT) AS cells, CAST(sum(h.count) AS BIGINT) AS pickups, min(h.x) AS x_min,
  max(h.x) AS x_max, min(h.y) AS y_min, max(h.y) AS y_max, min(h.z) AS z_min, max(h.z) AS z_max
FROM regions r JOIN hot h ON h.id = r.id JOIN hot p ON p.id = r.peak GROUP BY p.x, p.y, p.z, p.g_score"""

# Trips whose both ends lie in the city, blurred level by level until ten are together.
_BLURRED = ", ".join(f"CAST(floor({c} / {{side}}) AS BIGINT) AS {c}" for c in ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y"))
PRIVATE_FLOWS_SQL = (
    f"WITH ends AS (SELECT DISTINCT a.trip_id, a.ts::DATE AS day, floor(a.x / 0.01) AS pickup_x, floor(a.y / 0.01) AS pickup_y, "
    f"floor(b.x / 0.01) AS dropoff_x, floor(b.y / 0.01) AS dropoff_y FROM {TRIPS} a "
    f"JOIN {_typed_points('taxi_trips', 'trip_id', 'dropoff_point', pickup=True)} b ON a.trip_id = b.trip_id WHERE a.ts IS NOT NULL), "
    "rest0 AS (SELECT * FROM ends WHERE pickup_x BETWEEN -7450 AND -7370 AND pickup_y BETWEEN 4050 AND 4090 "
    "AND dropoff_x BETWEEN -7450 AND -7370 AND dropoff_y BETWEEN 4050 AND 4090)"
    + "".join(f", all{n} AS (SELECT *, count(*) OVER (PARTITION BY day, pickup_x, pickup_y, dropoff_x, dropoff_y) AS trips FROM "
              f"(SELECT trip_id, day, {_BLURRED.format(side=2 if n else 1)} FROM rest{n})), "
              f"rest{n + 1} AS (SELECT trip_id, day, pickup_x, pickup_y, dropoff_x, dropoff_y FROM all{n} WHERE trips < 10)"
              for n in range(7))
    + " " + " UNION ALL ".join(f"SELECT DISTINCT CAST({n} AS BIGINT) AS level, pickup_x, pickup_y, dropoff_x, dropoff_y, day, trips "
                               f"FROM all{n} WHERE trips >= 10" for n in range(7)))

CAB_WAITS_SQL = (
    f"WITH trips AS (SELECT DISTINCT d.trip_id, d.medallion, {_time('d.pickup_time')} AS picked, {_time('d.dropoff_time')} AS dropped, d.x, d.y "
    f"FROM {_typed_points('taxi_trips', 'trip_id', 'dropoff_point', pickup=True, keep='medallion, pickup_time, dropoff_time')} d), "
    "waits AS (SELECT CAST(floor(x / 0.01) AS BIGINT) AS x, CAST(floor(y / 0.01) AS BIGINT) AS y, "
    "(epoch_us(lead(picked) OVER (PARTITION BY medallion ORDER BY picked, trip_id)) - epoch_us(dropped)) / 1e6 AS wait "
    "FROM trips WHERE picked IS NOT NULL AND medallion IS NOT NULL) "
    "SELECT x, y, count(*) AS waits, median(wait) AS median_wait FROM waits WHERE wait BETWEEN 0 AND 14400 "
    "AND x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 GROUP BY x, y")

REFERENCE_SQL: dict[str, str] = {
    "point_clusters": POINT_CLUSTERS_SQL,
    "nearest_sites": NEAREST_SITES_SQL,
    "rect_overlaps": RECT_OVERLAPS_SQL,
    "unzoned_pickups": UNZONED_PICKUPS_SQL,
    "restated_zone_days": RESTATED_ZONE_DAYS_SQL,
    "tiled_trip_store": TRIP_TILES_SQL,
    "hot_spot_regions": HOT_SPOT_REGIONS_SQL,
    "hot_cell_trends": MONTHLY_TRENDS_SQL,
    "trip_od_flows": OD_FLOWS_SQL,
    "private_trip_flows": PRIVATE_FLOWS_SQL,
    "cab_waits": CAB_WAITS_SQL,
    "zone_hot_spots": ZONE_HOT_SPOTS_SQL,
    "monthly_hot_cells": MONTHLY_TOP_CELLS_SQL,
    "ingest_trips": TYPED_TRIPS_SQL,
    "upsert_trips": TYPED_TRIPS_SQL,
    "read_points": f"SELECT point_id, point, x, y FROM {AREA_POINTS}",
    "read_rectangles": f"SELECT rect_id, rectangle, x1, y1, x2, y2 FROM {AREA_RECTS}",
    "read_zone_rects": f"SELECT zone_id, rectangle, x1, y1, x2, y2 FROM {ZONE_RECTS}",
    "read_trips": f"SELECT trip_id, ts, x, y FROM {TRIPS}",
    "pickup_points": (f"SELECT trip_id, pickup_point, replace(replace(pickup_point, '(', ''), ')', '') AS point, x, y "
                      f"FROM {PICKUPS}"),
    "parse_times": f"SELECT trip_id, pickup_time, {_time('pickup_time')} AS ts FROM taxi_trips",
    "day_of_month": f"SELECT trip_id, pickup_time, CAST(day({_time('pickup_time')}) AS BIGINT) AS z FROM taxi_trips",
    "day_of_year": f"SELECT trip_id, pickup_time, CAST(dayofyear({_time('pickup_time')}) AS BIGINT) AS z FROM taxi_trips",
    "assign_cells": f"SELECT trip_id, x, y, z FROM {CELLS}",
    "clip_cells": f"SELECT trip_id, x, y, z FROM {CELLS} WHERE {GRID_CLIP}",
    "cell_counts": f"SELECT x, y, z, CAST(count AS BIGINT) AS count FROM {CUBE}",
    "dense_cell_counts": (f"SELECT gx.x, gy.y, gz.z, CAST(coalesce(c.count, 0) AS BIGINT) AS count "
                          f"FROM range(-7450, -7369) gx(x) CROSS JOIN range(4050, 4091) gy(y) CROSS JOIN range(1, 32) gz(z) "
                          f"LEFT JOIN {CUBE} c ON c.x = gx.x AND c.y = gy.y AND c.z = gz.z"),
    "grid_moments": (f"SELECT CAST({GRID_N} AS BIGINT) AS cells, CAST(coalesce(sum(count), 0) AS BIGINT) AS total, "
                     f"CAST(coalesce(sum(count * count), 0) AS BIGINT) AS sum_squares, "
                     f"coalesce(sum(count), 0) / {GRID_N}.0::DOUBLE AS mean, "
                     f"sqrt(greatest(coalesce(sum(count * count), 0) / {GRID_N}.0::DOUBLE - "
                     f"(coalesce(sum(count), 0) / {GRID_N}.0::DOUBLE) * (coalesce(sum(count), 0) / {GRID_N}.0::DOUBLE), 0)) AS stddev "
                     f"FROM {CUBE}"),
    "grid_clip_report": (f"SELECT CAST(count(*) AS BIGINT) AS rows, "
                         f"CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS bad_point, "
                         f"CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS bad_time, "
                         f"CAST(count(*) FILTER (WHERE x IS NULL OR ts IS NULL) AS BIGINT) AS unusable, "
                         f"CAST(count(*) FILTER (WHERE x IS NOT NULL AND ts IS NOT NULL AND NOT ("
                         f"floor(x / 0.01::DOUBLE) BETWEEN -7450 AND -7370 AND floor(y / 0.01::DOUBLE) BETWEEN 4050 AND 4090 "
                         f"AND day(ts) BETWEEN 1 AND 31)) AS BIGINT) AS outside_grid, "
                         f"CAST(count(*) FILTER (WHERE x IS NOT NULL AND ts IS NOT NULL AND "
                         f"floor(x / 0.01::DOUBLE) BETWEEN -7450 AND -7370 AND floor(y / 0.01::DOUBLE) BETWEEN 4050 AND 4090 "
                         f"AND day(ts) BETWEEN 1 AND 31) AS BIGINT) AS in_grid FROM {TRIPS}"),
    "neighbor_pairs": (f"WITH cube AS {CUBE} SELECT c.x, c.y, c.z, o.x AS nx, o.y AS ny, o.z AS nz, "
                       f"CAST(o.count AS BIGINT) AS ncount FROM cube c JOIN cube o "
                       f"ON abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1 AND abs(c.z - o.z) <= 1"),
    "neighbor_sums": f"SELECT x, y, z, neighbor_sum FROM {SCORED}",
    "neighbor_counts": f"SELECT x, y, z, neighbor_count FROM {SCORED}",
    "getis_ord": f"SELECT x, y, z, count, neighbor_sum, neighbor_count, g_score FROM {SCORED}",
    "hot_spot_bins": (f"SELECT x, y, z, count, g_score, CAST(CASE "
                      f"WHEN g_score >= 2.576 THEN 3 WHEN g_score >= 1.960 THEN 2 WHEN g_score >= 1.645 THEN 1 "
                      f"WHEN g_score <= -2.576 THEN -3 WHEN g_score <= -1.960 THEN -2 WHEN g_score <= -1.645 THEN -1 "
                      f"ELSE 0 END AS BIGINT) AS bin FROM {SCORED}"),
    "hot_cell_scores": f"SELECT x, y, z, g_score FROM {SCORED} ORDER BY {TOP_ORDER} LIMIT {TOP_CELLS}",
    "hot_cells_day_of_year": (f"SELECT x, y, z, g_score FROM {_scored(CUBE_BY_DAY_OF_YEAR, 81 * 41 * 366, 366)} "
                              f"ORDER BY {TOP_ORDER} LIMIT {TOP_CELLS}"),
    "dropoff_hot_cells": f"SELECT x, y, z, g_score FROM {_scored(DROPOFF_CUBE, GRID_N, 31)} ORDER BY {TOP_ORDER} LIMIT {TOP_CELLS}",
    "hot_cells_by_hour": (f"SELECT x, y, z, g_score FROM {_scored(CUBE_BY_HOUR, 81 * 41 * 24, 23, 0)} "
                          f"ORDER BY {TOP_ORDER} LIMIT {TOP_CELLS}"),
    "hot_cell_csv_lines": (f"SELECT CAST(row_number() OVER (ORDER BY {TOP_ORDER}) AS BIGINT) AS line_no, "
                           f"concat(x, ',', y, ',', z) AS line FROM "
                           f"(SELECT * FROM {SCORED} ORDER BY {TOP_ORDER} LIMIT {TOP_CELLS}) ORDER BY line_no"),
    "hot_cell_analysis": f"SELECT x, y, z FROM {SCORED} ORDER BY {TOP_ORDER} LIMIT {TOP_CELLS}",
    "hot_zone_analysis": f"SELECT rectangle, CAST(count AS BIGINT) AS count FROM {HOT_ZONES} ORDER BY rectangle COLLATE C",
    "hotspot_tasks": (f"SELECT * FROM (VALUES (0::BIGINT, 'hotzoneanalysis', (SELECT count(*) FROM {HOT_ZONES})::BIGINT), "
                      f"(1::BIGINT, 'hotcellanalysis', (SELECT least(count(*), {TOP_CELLS}) FROM {SCORED})::BIGINT)) "
                      f"t(task_index, task, rows)"),
    "spatial_query_tasks": (f"SELECT * FROM (VALUES "
                            f"(0::BIGINT, 'rangequery', (SELECT count(*) FROM ({POINTS_IN_WINDOW_SQL}))::BIGINT), "
                            f"(1::BIGINT, 'rangejoinquery', (SELECT count(*) FROM ({RECTANGLE_POINT_PAIRS_SQL}))::BIGINT), "
                            f"(2::BIGINT, 'distancequery', (SELECT count(*) FROM ({POINTS_NEAR_CENTER_SQL}))::BIGINT), "
                            f"(3::BIGINT, 'distancejoinquery', (SELECT count(*) FROM ({AREA_SELF_PAIRS_SQL}))::BIGINT)) "
                            f"t(task_index, query, count)"),
    "range_query": POINTS_IN_WINDOW_SQL,
    "distance_query": POINTS_NEAR_CENTER_SQL,
    "range_join": RECTANGLE_POINT_PAIRS_SQL,
    "distance_join": AREA_SITE_PAIRS_SQL,
    "distance_self_join": AREA_SELF_PAIRS_SQL,
    "contains_flags": (f"SELECT r.rect_id, r.rectangle, coalesce({_inside('r', 'p')}, false) AS contains "
                       f"FROM {AREA_RECTS} r, {_center(PROBE_POINT)} p"),
    "within_flags": (f"SELECT p.point_id, p.point, coalesce({_within('p', 'c', DISTANCE)}, false) AS within "
                     f"FROM {AREA_POINTS} p, {_center(DISTANCE_CENTER)} c"),
    "rect_point_counts": (f"SELECT r.rect_id, r.rectangle, CAST(count(p.point_id) AS BIGINT) AS points "
                          f"FROM {AREA_RECTS} r LEFT JOIN {AREA_POINTS} p ON {_inside('r', 'p')} "
                          f"WHERE r.x1 IS NOT NULL GROUP BY r.rect_id, r.rectangle"),
    "point_rect_counts": (f"SELECT p.point_id, p.point, CAST(count(r.rect_id) AS BIGINT) AS rects "
                          f"FROM {AREA_POINTS} p LEFT JOIN {AREA_RECTS} r ON {_inside('r', 'p')} "
                          f"WHERE p.x IS NOT NULL GROUP BY p.point_id, p.point"),
    "point_neighbor_counts": (f"SELECT a.point_id, a.point, CAST(count(b.point_id) AS BIGINT) AS neighbors "
                              f"FROM {AREA_POINTS} a LEFT JOIN {AREA_POINTS} b "
                              f"ON a.point_id <> b.point_id AND {_within('a', 'b', JOIN_DISTANCE)} "
                              f"WHERE a.x IS NOT NULL GROUP BY a.point_id, a.point"),
    "site_point_counts": (f"SELECT s.site_id, s.point, CAST(count(a.point_id) AS BIGINT) AS points "
                          f"FROM {SITE_POINTS} s LEFT JOIN {AREA_POINTS} a ON {_within('s', 'a', JOIN_DISTANCE)} "
                          f"WHERE s.x IS NOT NULL GROUP BY s.site_id, s.point"),
    "range_query_count": f"SELECT 'rangequery' AS query, CAST(count(*) AS BIGINT) AS count FROM ({POINTS_IN_WINDOW_SQL})",
    "range_join_count": f"SELECT 'rangejoinquery' AS query, CAST(count(*) AS BIGINT) AS count FROM ({RECTANGLE_POINT_PAIRS_SQL})",
    "distance_query_count": f"SELECT 'distancequery' AS query, CAST(count(*) AS BIGINT) AS count FROM ({POINTS_NEAR_CENTER_SQL})",
    "distance_join_count": f"SELECT 'distancejoinquery' AS query, CAST(count(*) AS BIGINT) AS count FROM ({AREA_SELF_PAIRS_SQL})",
    "sql_range_query": f"SELECT point_id, point FROM ({POINTS_IN_WINDOW_SQL})",
    "sql_range_join": RECTANGLE_POINT_PAIRS_SQL,
    "sql_distance_query": f"SELECT point_id, point FROM ({POINTS_NEAR_CENTER_SQL})",
    "sql_distance_join": AREA_SELF_PAIRS_SQL,
    "sql_hot_zones": f"SELECT rectangle, CAST(count AS BIGINT) AS count FROM {HOT_ZONES}",
    "trip_range_query": f"SELECT p.trip_id, p.pickup_point, p.x, p.y FROM {PICKUPS} p, {_window(TRIP_WINDOW)} r WHERE {_inside('r', 'p')}",
    "trip_distance_query": (f"SELECT p.trip_id, p.pickup_point, p.x, p.y FROM {PICKUPS} p, {_center(TRIP_CENTER)} c "
                            f"WHERE {_within('p', 'c', TRIP_DISTANCE)}"),
    "trip_space_time_query": (f"SELECT p.trip_id, p.pickup_point, p.x, p.y, p.ts FROM {TRIPS} p, {_window(TRIP_WINDOW)} r "
                              f"WHERE {_inside('r', 'p')} AND p.ts >= TIMESTAMP '{TRIP_INTERVAL[0]}' "
                              f"AND p.ts < TIMESTAMP '{TRIP_INTERVAL[1]}'"),
    "trip_zone_pairs": f"SELECT zone_id, rectangle, trip_id, pickup_point FROM {ZONE_PAIRS}",
    "hot_zones_all": (f"SELECT t.rectangle, CAST(coalesce(h.count, 0) AS BIGINT) AS count FROM "
                      f"(SELECT DISTINCT rectangle FROM {ZONE_RECTS} WHERE x1 IS NOT NULL) t "
                      f"LEFT JOIN {HOT_ZONES} h ON h.rectangle = t.rectangle"),
    "hot_zone_ranking": (f"SELECT rectangle, CAST(count AS BIGINT) AS count, CAST(rank() OVER (ORDER BY count DESC) AS BIGINT) AS rank "
                         f"FROM {HOT_ZONES} ORDER BY rank, rectangle"),
    "zone_line_counts": (f"SELECT r.zone_id, r.rectangle, CAST(count(p.trip_id) AS BIGINT) AS count "
                         f"FROM {ZONE_RECTS} r LEFT JOIN {PICKUPS} p ON {_inside('r', 'p')} "
                         f"WHERE r.x1 IS NOT NULL GROUP BY r.zone_id, r.rectangle"),
    "daily_zone_counts": (f"SELECT rectangle, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS count "
                          f"FROM {ZONE_PAIRS} WHERE ts IS NOT NULL GROUP BY rectangle, CAST(ts AS DATE)"),
    "hot_zone_csv_lines": (f"SELECT CAST(row_number() OVER (ORDER BY rectangle COLLATE C) AS BIGINT) AS line_no, "
                           f"concat('\"', rectangle, '\",', count) AS line FROM {HOT_ZONES} ORDER BY line_no"),
    "trip_duplicates": (f"SELECT trip_id, CAST(count(*) AS BIGINT) AS copies FROM taxi_trips "
                        f"GROUP BY trip_id HAVING count(*) >= 2"),
    "validate_geometry": " UNION ALL ".join(
        f"SELECT '{src}' AS source, CAST({idc} AS BIGINT) AS row_id, {txt} AS text, "
        f"CASE WHEN {txt} IS NULL THEN 'null' WHEN regexp_full_match({txt}, '\\s*') THEN 'empty' ELSE 'malformed' END AS reason "
        f"FROM {typed} WHERE {first} IS NULL"
        for src, idc, txt, typed, first in [
            ("area_points", "point_id", "point", AREA_POINTS, "x"),
            ("site_points", "site_id", "point", SITE_POINTS, "x"),
            ("area_rects", "rect_id", "rectangle", AREA_RECTS, "x1"),
            ("zone_rects", "zone_id", "rectangle", ZONE_RECTS, "x1"),
        ]),
    "quarantine_trips": (f"SELECT trip_id, pickup_time, pickup_point, "
                         f"concat_ws(',', CASE WHEN x IS NULL THEN 'point' END, CASE WHEN ts IS NULL THEN 'time' END) AS reason "
                         f"FROM {TRIPS} WHERE x IS NULL OR ts IS NULL"),
}

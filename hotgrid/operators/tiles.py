"""Trips stored by map tiles of balanced size, so that a window query reads only the tiles it meets.

Tiles come from counts of the smallest tiles. Since a busy tile holds more than
a fixed share of all trips, each size has only a bounded number of busy tiles,
and the list of tiles stays short however many trips there are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.geometry import contains
from hotgrid.sources import versioned
from hotgrid.sources.typed import with_pickup

ORIGIN, SIDE = -256.0, 512.0  # the first tile: its western and southern edge, and its side
LEVELS = 16  # how often it can be split; the smallest side is 1/128 of a degree
BUSY_SHARE = 100  # a tile with more than 1/100 of all trips is split
ROWS_PER_FILE = 2_000_000
TILES_SCHEMA = "west double, south double, side double, trips bigint, tile string, folder string"


def _tile_number(value: str):
    """Number of the smallest tile on one axis."""
    return F.floor((F.col(value) - F.lit(ORIGIN)) / F.lit(SIDE / 2**LEVELS))


def _at_level(df: DataFrame, levels) -> DataFrame:
    """Each smallest tile ``(i, j)`` with the tiles ``(level, ti, tj)`` around it; level 0 is the smallest."""
    return df.withColumn("level", F.explode(levels)).withColumns(
        {f"t{c}": F.call_function("shiftright", F.col(c), F.col("level")) for c in "ij"})


def balanced_tiles(counts: DataFrame) -> DataFrame:
    """``(level, ti, tj, trips)``: the final tiles, from ``(i, j, n)`` for each occupied smallest tile.

    They are the tiles with few trips, or of the smallest size, whose surrounding tile is busy.
    """
    sums = _at_level(counts, F.sequence(F.lit(0), F.lit(LEVELS))).groupBy("level", "ti", "tj").agg(F.sum("n").alias("trips"))
    sums = sums.checkpoint()
    total = sums.where(F.col("level") == LEVELS).agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    busy = F.col("trips") * BUSY_SHARE > total
    # Fewer than BUSY_SHARE busy tiles on each level.
    around = F.broadcast(sums.where(busy & (F.col("level") > 0)).select(
        (F.col("level") - 1).alias("level"), F.col("ti").alias("around_i"), F.col("tj").alias("around_j")))
    final = sums.where(~busy | (F.col("level") == 0)).withColumns(
        {f"around_{c}": F.call_function("shiftright", F.col(f"t{c}"), F.lit(1)) for c in "ij"})
    return final.join(around, ["level", "around_i", "around_j"]).select("level", "ti", "tj", "trips")


def write_tiled(raw: DataFrame, folder: str) -> DataFrame:
    """Store trips in ``folder`` by tile, with the list of tiles beside them; returns the list.

    ``raw`` holds trip records. Each ``trip_id`` with a usable pickup between
    -180 and 180 east and -90 and 90 north is stored once, with all its fields
    and the pickup's ``x`` and ``y``. The list ``(west, south, side, trips)``
    is written last and names the trips it belongs to, so readers see the
    earlier store until the new one is complete. Tiles with very many trips get
    several files.
    """
    spark = raw.sparkSession
    trips = (with_pickup(raw).where(F.col("x").between(-180, 180) & F.col("y").between(-90, 90))
             .dropDuplicates(["trip_id"]).withColumns({"i": _tile_number("x"), "j": _tile_number("y")}))
    store = f"{folder}/trips/{uuid.uuid4().hex}"
    tiles = balanced_tiles(trips.groupBy("i", "j").agg(F.count("*").alias("n"))).withColumn(
        "tile", F.format_string("t%02d-%05d-%05d", "level", "ti", "tj")).checkpoint()
    levels = [r.level for r in tiles.select("level").distinct().collect()]
    # The list is short: no more than four tiles for each busy one.
    placed = _at_level(trips, F.array(*map(F.lit, levels)).cast("array<int>")).join(
        F.broadcast(tiles.withColumnRenamed("trips", "in_tile")), ["level", "ti", "tj"])
    spread = F.pmod(F.xxhash64("trip_id"), F.ceil(F.col("in_tile") / ROWS_PER_FILE))
    (placed.repartition("tile", spread).select(*raw.columns, "x", "y", "tile")
     .write.partitionBy("tile").parquet(store))
    side = F.pow(F.lit(2.0), F.col("level")) * (SIDE / 2**LEVELS)
    listed = tiles.select((F.col("ti") * side + ORIGIN).alias("west"), (F.col("tj") * side + ORIGIN).alias("south"),
                          side.alias("side"), "trips", "tile", F.lit(store).alias("folder"))
    versioned.commit(listed, f"{folder}/tiles")
    return read_tiles(spark, folder)


def read_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """``(west, south, side, trips)`` of every tile of the store."""
    return versioned.read_latest(spark, f"{folder}/tiles", TILES_SCHEMA).select("west", "south", "side", "trips")


def trips_in_window(spark: SparkSession, folder: str, window: tuple[float, float, float, float]) -> DataFrame:
    """Stored trips with a pickup in the closed window ``(west, south, east, north)``; only tiles that meet it are read."""
    west, south, east, north = map(float, window)
    tiles = versioned.read_latest(spark, f"{folder}/tiles", TILES_SCHEMA)
    meets = ((F.col("west") <= east) & (F.col("west") + F.col("side") > west)
             & (F.col("south") <= north) & (F.col("south") + F.col("side") > south))
    store = tiles.select("folder").first()
    if store is None:
        raise ValueError(f"{folder} holds no trips")
    met = [r.tile for r in tiles.where(meets).select("tile").collect()]
    trips = spark.read.parquet(store.folder).where(F.col("tile").isin(met))
    return trips.where(contains(*map(F.lit, (west, south, east, north)), "x", "y")).drop("tile")

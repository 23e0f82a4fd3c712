"""Structured Streaming jobs over the trip feed.

The feed is a folder that receives Parquet files of raw trip records in
arrival (``received_at``) order; it is read with the declared raw schema, a
bounded number of files per micro-batch. Every query keeps its progress and
state in a checkpoint folder on shared storage, so a stopped query restarts
where it left off, and every sink is idempotent per micro-batch, so a batch
replayed after a failure writes the same result again instead of adding to it.

Jobs:

* :func:`start_ingest` keeps the typed trips table current (a trip seen in an
  earlier batch is not written again) and sends unusable records to a
  quarantine sink.
* :func:`start_zone_counts`, :func:`start_cell_counts` keep running counts per
  zone text and per space-time cell; their state is bounded by the number of
  zones and grid cells.
* :func:`start_hot_cells` republishes the top Gi* cells after every batch.
* :func:`start_daily_zone_counts` keeps counts per zone and pickup day, however
  late a record arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotgrid.operators import cells, zones
from hotgrid.operators.trips import TYPED_TRIPS_COLUMNS, TYPED_TRIPS_SCHEMA, quarantined, typed_trips
from hotgrid.sources import versioned
from hotgrid.sources.tables import TAXI_TRIPS_SCHEMA
from hotgrid.sources.typed import type_trips

# Partition column of the trips table.
ARRIVAL_DATE = "received_date"
_INGESTED_SCHEMA = f"{TYPED_TRIPS_SCHEMA}, {ARRIVAL_DATE} date"


def trip_feed(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trip records arriving as Parquet files in ``feed_dir``, as a stream."""
    return (spark.readStream.schema(TAXI_TRIPS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed_dir))


# Parts of the state of a running count. Each batch writes every part anew, and the counted groups are few.
STATE_PARTS = 8


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _start_counts(counts: DataFrame, mode: str, publish, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that keeps ``counts`` and hands them to ``publish`` after each batch.

    A query takes the session's settings when it starts, so the number of state
    parts is set only for that moment.
    """
    conf = counts.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(STATE_PARTS, int(usual)))
    try:
        return _trigger(counts.writeStream.outputMode(mode).foreachBatch(publish)
                        .option("checkpointLocation", checkpoint), available_now).start()
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def snapshot_sink(table: str):
    """foreachBatch function writing each batch's complete result as a version of ``table``.

    The version number is the batch id, so a batch replayed after a failure
    writes the same rows again as the same version; nothing is deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(batch, table, version=batch_id + 1)
    return write


def start_ingest(feed: DataFrame, table: str, quarantine: str, checkpoint: str,
                 available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two queries that keep the typed trips table and the quarantine current.

    Files may arrive in any order. A trip is written unless the table has it:
    copies of a record share ``received_at``, so only the table's partitions of
    the same arrival dates are searched. A batch replayed after a failure finds
    its own rows there and writes the missing ones only.
    """
    def add_new(records: DataFrame, batch_id: int) -> None:
        # The dates come from the raw records, so that a batch is parsed only once.
        spark = records.sparkSession
        trips = typed_trips(records).withColumn(ARRIVAL_DATE, F.to_date("received_at"))
        if versioned.folder_exists(spark, table):
            dates = [r[0] for r in records.select(F.to_date("received_at")).distinct().collect()]
            known = spark.read.schema(_INGESTED_SCHEMA).parquet(table).where(F.col(ARRIVAL_DATE).isin(dates))
            trips = trips.join(known.select("trip_id"), "trip_id", "left_anti")
        trips.write.mode("append").partitionBy(ARRIVAL_DATE).parquet(table)

    bad = quarantined(feed)
    q1 = _trigger(feed.writeStream.foreachBatch(add_new)
                  .option("checkpointLocation", f"{checkpoint}/trips").outputMode("append"), available_now).start()
    q2 = _trigger(bad.writeStream.format("parquet").option("path", quarantine)
                  .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"), available_now).start()
    return q1, q2


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed trips table written by :func:`start_ingest` (committed files only)."""
    return spark.read.schema(_INGESTED_SCHEMA).parquet(table).select(*TYPED_TRIPS_COLUMNS)


def start_zone_counts(feed: DataFrame, zone_rects: DataFrame, table: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Running ``(rectangle, count)`` over the feed; ``zone_rects`` is the typed, static zone list."""
    pickups = type_trips(feed, "trip_id")
    counts = zones.zone_pickups(pickups, zone_rects)
    return _start_counts(counts, "complete", snapshot_sink(table), checkpoint, available_now)


def start_cell_counts(feed: DataFrame, table: str, checkpoint: str, grid: cells.Grid = cells.NEW_YORK,
                      available_now: bool = False) -> StreamingQuery:
    """Running sparse cube ``(x, y, z, count)`` over the feed."""
    cube = cells.cell_counts(type_trips(feed, "trip_id"), grid)
    return _start_counts(cube, "complete", snapshot_sink(table), checkpoint, available_now)


def start_hot_cells(feed: DataFrame, table: str, checkpoint: str, grid: cells.Grid = cells.NEW_YORK, k: int = 50,
                    available_now: bool = False) -> StreamingQuery:
    """Top ``k`` Gi* cells ``(x, y, z, g_score)``, recomputed from the running cube after every batch."""
    cube = cells.cell_counts(type_trips(feed, "trip_id"), grid)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The scores read the cube several times; the state is read once.
        cube_now = batch.persist()
        top = cells.top_cells(cells.getis_ord(cube_now, grid), k, with_score=True)
        versioned.commit(top.coalesce(1), table, version=batch_id + 1)
        cube_now.unpersist()

    return _start_counts(cube, "complete", publish, checkpoint, available_now)


def start_daily_zone_counts(feed: DataFrame, zone_rects: DataFrame, table: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Counts per ``(rectangle, day)``, updated per batch and merged into a versioned table.

    No day is ever closed: there is one count per zone and day with pickups, so
    the state stays small, and neither a late record nor a pickup time far in
    the future makes the job drop anything.
    """
    trips = type_trips(feed, "trip_id").where(F.col("ts").isNotNull())
    counts = zones.zone_pickups(trips.withColumn("day", F.to_date("ts")), zone_rects, "day").select("rectangle", "day", "count")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = "rectangle string, day date, count bigint"
        current = versioned.read_latest(spark, table, schema)
        merged = current.join(batch.select("rectangle", "day"), ["rectangle", "day"], "left_anti").unionByName(batch)
        versioned.commit(merged, table, version=batch_id + 1)

    return _start_counts(counts, "update", merge, checkpoint, available_now)

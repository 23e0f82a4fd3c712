"""Nearest points and density clusters of typed points ``(id, point, x, y)``.

Both work on distinct locations with the number of rows at each, so a
location on a third of all rows is one entry, and compare cells before points
(see :mod:`hotgrid.plans.celltree`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.geometry import usable_distance
from hotgrid.operators.spatial import count_within, location_counts
from hotgrid.plans import celltree
from hotgrid.plans.components import connected_components
from hotgrid.plans.gridjoin import distance_join


def nearest_sites(points: DataFrame, sites: DataFrame, k: int = 5, point_id: str = "point_id",
                  site_id: str = "site_id") -> DataFrame:
    """``(point_id, rank, site_id, distance)``: the ``k`` nearest usable sites of each usable point, however far.

    Ties go to the smaller site id. Sites at one location each take a rank.
    With fewer than ``k`` sites there are as many ranks as sites.
    """
    usable = points.where(F.col("x").isNotNull())
    at_site = (sites.where(F.col("x").isNotNull())
               .withColumn("nth", F.row_number().over(Window.partitionBy("x", "y").orderBy(site_id))).where(F.col("nth") <= k)
               .groupBy("x", "y").agg(F.collect_list(site_id).alias("ids"), F.count("*").alias("n")))
    found = celltree.nearest(celltree.keyed(location_counts(usable)), celltree.keyed(at_site), k)
    ranked = found.select("a.x", "a.y", "distance", F.explode("b.ids").alias(site_id)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("x", "y").orderBy("distance", site_id)).cast("bigint"))
    return (usable.select(point_id, "x", "y").join(ranked.where(F.col("rank") <= k), ["x", "y"])
            .select(point_id, "rank", site_id, "distance"))


def point_clusters(points: DataFrame, d: float, least: int, point_id: str = "point_id") -> DataFrame:
    """``(point_id, kind, cluster_id)``: density clusters of all usable points.

    A point with ``least`` points within ``d``, itself included, is ``core``.
    Core points within ``d`` of each other are in one cluster, which has the
    least id of its core points. Another point within ``d`` of a core point is
    ``border`` and takes the least such cluster; the others are ``noise``.

    Cells are so small that all their points are near each other: the core
    points of a cell share a cluster, and clusters are grown over cells.
    """
    size = celltree.cell_size(d / math.sqrt(2)) - 1
    if not usable_distance(d) or d == math.inf or size < 0:
        raise ValueError("the distance must be finite and above the smallest cell")
    usable = points.where(F.col("x").isNotNull()).select(F.col(point_id).alias("id"), "x", "y")
    counts = count_within(usable, usable, d)
    rows = usable.join(counts, ["x", "y"]).select("id", "x", "y", (F.col("n") >= least).alias("core")).checkpoint()
    # Cells without end can hold points far from each other, so there each location is a cell of its own.
    outside = F.greatest(F.abs("x"), F.abs("y")) >= celltree.OUTERMOST
    cell_x, cell_y = celltree.cell_of("x", "y", size)
    cell = {"cx": cell_x, "cy": cell_y, "own_x": F.when(outside, F.col("x")).otherwise(0.0),
            "own_y": F.when(outside, F.col("y")).otherwise(0.0)}
    core = rows.where("core").groupBy("x", "y").agg(F.min("id").alias("id"), F.count("*").alias("n")).withColumns(cell)
    names = core.groupBy(*cell).agg(F.min("id").alias("name")).checkpoint()
    named = core.join(names, [*cell]).select("x", "y", "name")
    links = celltree.linked_cells(celltree.keyed(core.where(~outside).select("x", "y", "n")), size, d)
    for side in "ab":
        inside = names.where("own_x = 0 and own_y = 0").select("cx", "cy", "name").toDF(f"{side}x", f"{side}y", side)
        links = links.join(inside, [f"{side}x", f"{side}y"])
    far_off = named.where(outside).toDF("ox", "oy", "a")
    far_links = distance_join(far_off, named.withColumnRenamed("name", "b"), d, left_xy=("ox", "oy"), right_xy=("x", "y"))
    found = connected_components(links.select("a", "b").union(far_links.select("a", "b")), "a", "b")
    clusters = (names.join(found.withColumnRenamed("node", "name"), "name", "left")
                .select(*cell, F.coalesce("component", "name").alias("cluster_id")).checkpoint())

    def with_cluster(found: DataFrame) -> DataFrame:
        return found.withColumns(cell).join(clusters, [*cell]).drop(*cell)

    # A point that isn't core has fewer than ``least`` points near it, so these pairs are few.
    others = rows.where(~F.col("core")).select("id", F.col("x").alias("ox"), F.col("y").alias("oy"))
    near = distance_join(others, with_cluster(core.select("x", "y")), d, left_xy=("ox", "oy"), right_xy=("x", "y"))
    border = near.groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))
    rest = others.join(border, "id", "left").select(
        "id", F.when(F.col("cluster_id").isNull(), "noise").otherwise("border").alias("kind"), "cluster_id")
    cores = with_cluster(rows.where("core")).select("id", F.lit("core").alias("kind"), "cluster_id")
    return cores.union(rest).withColumnRenamed("id", point_id)

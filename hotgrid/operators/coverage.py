"""Sites chosen one by one so that together they serve the most points."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hotgrid.functions.geometry import within
from hotgrid.operators.spatial import location_counts
from hotgrid.plans import celltree
from hotgrid.plans.gridjoin import distance_join

CANDIDATES = 300  # sites compared at once; their circles cut the map into fewer than 300 * 300 parts
WORD = 60  # candidates whose bits share a number


def _parts(points: DataFrame, candidates: list[Row], d: float) -> tuple[np.ndarray, np.ndarray]:
    """How the candidates' circles cut up the map: the points in each part, and which candidates serve them.

    A part travels as one bit per candidate, so what arrives here is bounded by
    the number of candidates, however many points and sites there are.
    """
    words = range(math.ceil(len(candidates) / WORD))
    sites = points.sparkSession.createDataFrame([(i // WORD, 1 << i % WORD, c.x, c.y) for i, c in enumerate(candidates)],
                                                "word int, bit bigint, sx double, sy double")
    served = distance_join(points.select("x", "y", "n"), sites, d, left_xy=("x", "y"), right_xy=("sx", "sy"), small_side="right")
    by_place = served.groupBy("x", "y", "n").agg(*[F.sum(F.when(F.col("word") == w, F.col("bit")).otherwise(0)).alias(f"w{w}") for w in words])
    parts = by_place.groupBy(*[f"w{w}" for w in words]).agg(F.sum("n").alias("n")).collect()
    bits = np.array([part[:-1] for part in parts], "int64").reshape(-1, len(words), 1) >> np.arange(WORD) & 1
    return np.array([part.n for part in parts], "int64"), bits.astype(bool).reshape(len(parts), -1)[:, :len(candidates)]


def best_sites(points: DataFrame, sites: DataFrame, k: int, d: float) -> DataFrame:
    """``(rank, site_id, added, covered)``: up to ``k`` sites, always the one that serves the most points not yet served.

    A site serves the points within ``d``. Ties go to the smaller site id, and
    sites that add nothing are not chosen. Rows without coordinates are ignored.

    Each round counts the unserved points of every site and compares the best
    ones exactly. How their circles overlap is known from the number of points
    in each part of the map, so several sites are chosen in one round, until
    one outside the comparison could be as good.
    """
    places = celltree.keyed(sites.where(F.col("x").isNotNull()).groupBy("x", "y")
                            .agg(F.min("site_id").alias("site_id"), F.lit(1).alias("n")))
    unserved, chosen, covered = celltree.keyed(location_counts(points)), [], 0
    while len(chosen) < k:
        gains = celltree.count_within(places, unserved, d).withColumnRenamed("n", "gain")
        best = places.join(gains, ["x", "y"]).orderBy(F.desc("gain"), "site_id").limit(CANDIDATES + 1).collect()
        compared, others = best[:CANDIDATES], best[CANDIDATES:]
        if not compared:
            break
        (n, served), found = _parts(unserved, compared, d), []
        gain = [int(n[column].sum()) for column in served.T]
        while len(chosen) < k:
            i = min(range(len(compared)), key=lambda i: (-gain[i], compared[i].site_id))
            site = compared[i].site_id
            if not gain[i] or any((-gain[i], site) > (-o.gain, o.site_id) for o in others):
                break
            covered += gain[i]
            chosen.append((len(chosen) + 1, site, gain[i], covered))
            found.append(compared[i])
            newly = served[:, i]
            gain = [g - int(n[newly & column].sum()) for g, column in zip(gain, served.T)]
            n = np.where(newly, 0, n)
        if len(chosen) == k or not found or not others:
            break
        # Joined, not filtered: filters on former choices would pile up in the plans of later rounds.
        just = F.broadcast(points.sparkSession.createDataFrame([(c.x, c.y) for c in found], "sx double, sy double"))
        unserved = unserved.join(just, within("x", "y", "sx", "sy", d), "left_anti").checkpoint()
    return points.sparkSession.createDataFrame(chosen, "rank bigint, site_id bigint, added bigint, covered bigint")

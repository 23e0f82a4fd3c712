"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_least(links: DataFrame) -> DataFrame:
    """Each ``high`` with the least of its ``low`` partners, as ``(high, least)``; combined before the shuffle."""
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _pairs(df: DataFrame, names: tuple[str, str], *pairs: tuple[str, str]) -> DataFrame:
    """Each of the ``pairs`` of columns of every row, as a row of its own."""
    return df.select(F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(pair, names)]) for pair in pairs])))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node in ``links``, where the component is named by its least node.

    Alternates two steps until nothing changes: larger neighbours of a node
    move to the least node it knows, then smaller neighbours do. The number of
    rounds grows with the logarithm of the longest chain. A node with very many
    links is only ever the key of a combined aggregate or of a join, whose large
    partitions Spark can split. Links to null and to itself are ignored. Each
    round is checkpointed to the shared folder.
    """
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct().checkpoint())
    state = None
    while True:
        found = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("hash")).first()
        if found == state or found.n == 0:
            break
        state = found
        # Larger neighbours: both directions of each link, so that "high" here is any node.
        both = _pairs(links, ("high", "low"), ("high", "low"), ("low", "high"))
        moved = (both.join(_hang_on_least(both), "high").where(F.col("low") > F.col("high"))
                 .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())
        # Smaller neighbours.
        least = _hang_on_least(moved)
        links = (_pairs(moved.join(least, "high"), ("high", "low"), ("low", "least"), ("high", "least"))
                 .where(F.col("high") != F.col("low")).distinct().checkpoint())
    return _pairs(links, ("node", "component"), ("high", "low"), ("low", "low")).distinct()

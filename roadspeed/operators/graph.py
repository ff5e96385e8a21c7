"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.sinks.tables import stored


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest one that it knows."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest(both), "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = _nearest(links)
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (two columns of one orderable type) can reach.

    Returns ``node`` and ``component``, without the smallest nodes themselves. Stars
    are contracted until nothing changes; the number of links never grows, and each
    round's links are kept in the shared folder.
    """
    left, right = links.columns
    links = stored(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                   .where(F.col("a") != F.col("b")).distinct(), "links")
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))]
    before, now = None, links.agg(*mark).first()
    while now != before:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, links.agg(*mark).first()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

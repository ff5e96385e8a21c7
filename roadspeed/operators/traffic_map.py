"""Regions on the map: which ones adjoin, how far a jam reaches, and a layer of current speeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.times import iso_dow
from roadspeed.operators.graph import connected_components
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.operators.live_stats import CONGESTED_BELOW
from roadspeed.operators.regions import box_edges
from roadspeed.sinks.tables import stored

#: No box is cut into more cells than this along one side, however large it is.
MOST_CELLS = 512
EARTH_RADIUS_MILES = 3958.76
#: Drives last whole multiples of this part of a minute, so that sums are exact in any order.
MINUTE_PARTS = float(1 << 40)


def adjoining_regions(boxes: DataFrame) -> DataFrame:
    """Pairs of different regions whose boxes share at least a point, each pair once: ``left`` below ``right``.

    ``boxes`` holds ``_region_id, north, west, south, east``, several rows per region at
    most.  Edges and corners count as shared.  Boxes meet by grid cell; a cell is about as
    large as the average box, so only near boxes are compared.
    """
    boxes = boxes.select("_region_id", "north", "west", "south", "east").where(
        (F.col("west") <= F.col("east")) & (F.col("south") <= F.col("north"))).distinct()
    side = F.avg(F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west")))
    extent = F.greatest(F.max("north") - F.min("south"), F.max("east") - F.min("west"))
    size = boxes.agg(F.greatest(side, extent / MOST_CELLS)).first()[0] or 1.0

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    placed = boxes.withColumn("row", cells("south", "north")).withColumn("column", cells("west", "east"))
    other = placed.select("row", "column", *[F.col(c).alias("other_" + c) for c in boxes.columns])
    touch = ((F.greatest("west", "other_west") <= F.least("east", "other_east"))
             & (F.greatest("south", "other_south") <= F.least("north", "other_north")))
    return (placed.join(other, ["row", "column"]).where((F.col("_region_id") < F.col("other__region_id")) & touch)
            .select(F.col("_region_id").alias("left"), F.col("other__region_id").alias("right")).distinct())


def map_layer(current: DataFrame, profile: DataFrame) -> DataFrame:
    """Current conditions as boxes on the map, beside each region's usual speed at that hour.

    ``ring`` is the box as a closed polygon of (longitude, latitude) points; it is NULL where
    the corners do not read.  A speed below 0 means no data and becomes NULL.
    """
    edges = box_edges()
    readable = edges["north"].isNotNull() & edges["west"].isNotNull() & edges["south"].isNotNull() & edges["east"].isNotNull()
    corners = [("west", "south"), ("east", "south"), ("east", "north"), ("west", "north"), ("west", "south")]
    usual = bounded_broadcast(profile.select(F.col("_REGION_ID").alias("_region_id"), "dow", "hour", F.col("avg_speed").alias("usual_speed")))
    rows = current.select(
        "_region_id", "region", F.when(readable, F.array(*[F.array(edges[x], edges[y]) for x, y in corners])).alias("ring"),
        F.when(F.col("current_speed") >= 0, F.col("current_speed")).alias("current_speed"), "reading_ts",
        iso_dow(F.col("reading_ts")).alias("dow"), F.hour("reading_ts").alias("hour"))
    return rows.join(usual, ["_region_id", "dow", "hour"], "left").select(
        "_region_id", "region", "ring", "current_speed", "usual_speed", "reading_ts")


def congestion_zones(series: DataFrame, boxes: DataFrame, below: float = CONGESTED_BELOW) -> DataFrame:
    """Congested regions at each point in time, with the zone of adjoining ones that each belongs to.

    A zone is named by its smallest region.  Regions without a box are zones of their own.
    """
    slow = stored(series.where(F.col("current_speed") < below).select("point_ts", "_region_id"), "congested")
    pairs = bounded_broadcast(adjoining_regions(boxes))
    # A node is a region at a point in time, so zones at different times never meet.
    node = lambda region: F.struct("point_ts", F.col(region).alias("_region_id"))
    both = slow.withColumnRenamed("_region_id", "left").join(pairs, "left").join(
        slow.withColumnRenamed("_region_id", "right"), ["point_ts", "right"])
    found = connected_components(both.select(node("left").alias("a"), node("right").alias("b"))).select(
        "node.*", F.col("component._region_id").alias("zone_id"))
    zoned = slow.join(found, ["point_ts", "_region_id"], "left").withColumn("zone_id", F.coalesce("zone_id", "_region_id"))
    sizes = zoned.groupBy("point_ts", "zone_id").agg(F.count("*").alias("zone_regions"))
    return zoned.join(sizes, ["point_ts", "zone_id"]).select("point_ts", "_region_id", "zone_id", "zone_regions")


def drives(boxes: DataFrame, speeds: DataFrame) -> DataFrame:
    """Drives between adjoining regions, both ways: ``from_id, to_id, minutes``.

    A drive leads from one box's centre to the other's along the great circle, half of it at each
    region's speed (``_region_id, speed``, miles per hour).  Regions without a speed above 0, and those
    with different boxes, take no part.
    """
    edges = ["north", "west", "south", "east"]
    one = F.lit(True)
    for edge in edges:
        one = one & (F.min(edge) == F.max(edge))
    single = boxes.groupBy("_region_id").agg(*[F.min(e).alias(e) for e in edges], one.alias("one")).where("one").drop("one")
    taking = stored(single.join(speeds.where(F.col("speed") > 0), "_region_id"), "regions")
    half = lambda low, high: F.radians((F.col(low) + F.col(high)) / 2)
    centres = taking.select("_region_id", half("south", "north").alias("lat"), half("west", "east").alias("lon"), "speed")
    side = lambda name: centres.select(F.col("_region_id").alias(name), F.struct("lat", "lon", "speed").alias(f"{name}_at"))
    pairs = adjoining_regions(taking).join(side("left"), "left").join(side("right"), "right")
    a, b = F.col("left_at"), F.col("right_at")
    chord = F.pow(F.sin((a.lat - b.lat) / 2), 2) + F.cos(a.lat) * F.cos(b.lat) * F.pow(F.sin((a.lon - b.lon) / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    minutes = F.rint((miles / 2 / a.speed + miles / 2 / b.speed) * 60 * MINUTE_PARTS) / MINUTE_PARTS
    timed = pairs.select("left", "right", minutes.alias("minutes"))
    return timed.toDF("from_id", "to_id", "minutes").unionAll(timed.select("right", "left", "minutes"))


def travel_times(boxes: DataFrame, speeds: DataFrame) -> DataFrame:
    """The shortest time between any two different regions that drives connect: ``from_id, to_id, minutes``.

    Each round lengthens only the ways that the round before found or shortened, by one drive.  It ends when
    none gets shorter, after as many rounds as the longest of the shortest ways has drives.  Ways meet by
    shuffles: a broadcast in every round would send the tables through the driver that often.
    """
    steps = stored(drives(boxes, speeds), "drives")
    onward = steps.select(F.col("from_id").alias("to_id"), F.col("to_id").alias("next"), F.col("minutes").alias("more"))
    best = new = steps
    while not new.isEmpty():
        longer = (new.join(onward.hint("merge"), "to_id").where(F.col("from_id") != F.col("next"))
                  .groupBy("from_id", F.col("next").alias("to_id")).agg(F.min(F.col("minutes") + F.col("more")).alias("minutes")))
        known = best.withColumnRenamed("minutes", "known")
        new = stored(longer.join(known.hint("merge"), ["from_id", "to_id"], "left").where(
            F.col("known").isNull() | (F.col("minutes") < F.col("known"))).drop("known"), "shorter-ways")
        best = stored(best.unionByName(new).groupBy("from_id", "to_id").agg(F.min("minutes").alias("minutes")), "travel-times")
    return best

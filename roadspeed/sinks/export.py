"""Main as a Parquet folder partitioned by source and reading date.

Downstream readers prune by ``source`` and ``day`` from folder names alone.
A rewrite replaces the folder's whole content (static overwrite), so a rerun
never duplicates rows; a NULL date is its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.schemas import MAIN, MAIN_COLUMNS

EXPORT = T.StructType(MAIN.fields + [T.StructField("source", T.StringType()),
                                     T.StructField("day", T.DateType())])


def export_main(normalized: DataFrame, path: str) -> None:
    """Write main rows (with ``source`` and ``reading_ts``) partitioned by source and day.

    Rows are dealt out by source and day first, so a day is one file, unless it is so large
    that several tasks share it.  The rows are computed once: dealing them out by ranges
    would compute them a second time, to find where the ranges begin.
    """
    rows = normalized.select(*MAIN_COLUMNS, "source", F.to_date("reading_ts").alias("day"))
    (rows.hint("rebalance", "source", "day")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("source", "day")
     .parquet(path))


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_export(spark: SparkSession, path: str, listing_tasks: int = 64) -> DataFrame:
    """Read the export back; the declared schema keeps every column's type.

    One folder per day means thousands of folders; the listing runs as a
    Spark job with at most ``listing_tasks`` tasks instead of one per folder.
    """
    previous = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(listing_tasks))
    try:
        df = spark.read.schema(EXPORT).parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, previous)
    return df.select(*MAIN_COLUMNS, "source", "day")


def write_geojson(layer: DataFrame, path: str) -> None:
    """Write a map layer as one GeoJSON feature collection, a feature to a line, in the only part file of ``path``.

    Column ``ring`` is the polygon; the other columns become properties.  A layer has one
    row per region, so one task can write it.
    """
    properties = F.struct(*[c for c in layer.columns if c != "ring"])
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(F.lit("Polygon").alias("type"), F.array("ring").alias("coordinates")).alias("geometry"),
                       properties.alias("properties"))
    lines = layer.select(F.lit(1).alias("part"), "_region_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))
    first = layer.agg(F.min("_region_id")).first()[0]
    lines = lines.withColumn("value", F.when(F.col("_region_id") == F.lit(first), F.col("value")).otherwise(F.concat(F.lit(","), "value")))
    frame = layer.sparkSession.createDataFrame([(0, None, '{"type":"FeatureCollection","features":['), (2, None, "]}")], lines.schema)
    lines.unionByName(frame).coalesce(1).sortWithinPartitions("part", "_region_id").select("value").write.mode("overwrite").text(path)

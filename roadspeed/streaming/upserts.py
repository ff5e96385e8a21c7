"""The current-conditions table, kept up to date by upserts as messages arrive.

Each micro-batch picks its latest reading per region and merges it into the
table: a region's row is replaced only by a newer reading (later reading
time, then later publish time, larger message id, smaller position), so an
older reading never overwrites a newer one and any order or batching of the
messages ends in the same table.

The table has one row per region.  Every batch writes the merged table as a
new version (its own ``version=<batch id>`` folder, replaced if the batch is
replayed); readers take the newest version.  Old versions can be removed by
the table's owner at leisure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.operators import feed, live_stats
from roadspeed.sinks.tables import path_exists

CURRENT = T.StructType([
    T.StructField("_region_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("_description", T.StringType()),
    T.StructField("current_speed", T.DoubleType()),
    T.StructField("p1", T.StringType()),
    T.StructField("p2", T.StringType()),
    T.StructField("_last_updt", T.StringType()),
    T.StructField("reading_ts", T.TimestampNTZType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
])
VERSION = "version"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(T.StructType(CURRENT.fields + [T.StructField(VERSION, T.LongType())])) \
        .parquet(path)


def read_current(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of the table (or the newest before batch ``before``)."""
    all_versions = _versions(spark, path)
    if all_versions is None:
        return None
    if before is not None:
        all_versions = all_versions.where(F.col(VERSION) < before)
    newest = all_versions.agg(F.max(VERSION)).first()[0]
    if newest is None:
        return None
    return all_versions.where(F.col(VERSION) == newest).drop(VERSION)


def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert: per region, the newer of the table's row and the batch's rows."""
    rows = updates.select(*CURRENT.fieldNames())
    if current is not None:
        rows = current.select(*CURRENT.fieldNames()).unionByName(rows)
    rank = F.struct("reading_ts", "publish_time", "message_id", (-F.col("pos")).alias("neg_pos"))
    cols = [c for c in CURRENT.fieldNames() if c != "_region_id"]
    best = rows.groupBy("_region_id").agg(F.max_by(F.struct(*cols), rank).alias("r"))
    return best.select("_region_id", *[F.col("r")[c].alias(c) for c in cols])


def batch_updates(messages: DataFrame) -> DataFrame:
    """Latest-reading candidates of a batch of messages."""
    recs = live_stats.live_records(
        feed.accepted_readings(messages, extra=["message_id", "publish_time", "pos"]))
    return recs.where(F.col("reading_ts").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def start_current_conditions(spark: SparkSession, log_stream: DataFrame, path: str,
                             checkpoint: str, trigger: dict | None = None):
    """Maintain the table at ``path`` from a stream of messages.

    Redelivered or replayed messages need no de-duplication: merging the same
    reading twice leaves the table unchanged.
    """
    msgs = log_stream

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge(read_current(spark, path, before=batch_id), batch_updates(batch))
        (merged.withColumn(VERSION, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION).parquet(path))

    return (msgs.writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

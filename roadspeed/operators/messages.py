"""Message-log views: exactly-once dedup, republished payloads, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.times import floor_seconds, ltz_epoch_micros, ntz_epoch_micros
from roadspeed.operators import sequence

ID_BUCKET = 1 << 17


def republished_snapshots(log: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct message ids, compared as bytes.

    One aggregation keyed by the payload bytes; repeated deliveries fold in
    the map-side partial step and ``collect_set`` keeps each id once.
    """
    first = F.min(F.struct("publish_time", "message_id"))
    return (log.groupBy("value")
            .agg(first.alias("_first"), F.collect_set("message_id").alias("_ids"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish"))
            .where(F.size("_ids") >= 2)
            .select(F.col("_first.message_id").alias("first_message_id"),
                    F.array_sort("_ids").alias("message_ids"),
                    F.size("_ids").cast("bigint").alias("n_ids"),
                    "first_publish", "last_publish",
                    F.octet_length("value").cast("bigint").alias("payload_bytes")))


def message_lateness(distinct: DataFrame, records: DataFrame) -> DataFrame:
    """Per message: publish delay after its newest reading, and whether a
    message with a smaller id was published later.

    ``distinct`` has one row per message id; ``records`` are its accepted
    readings with a parsed ``reading_ts``.  The out-of-order test is a running
    maximum over message ids, computed in fixed-width id ranges so no task
    holds the whole log.
    """
    newest = (records.where(F.col("reading_ts").isNotNull())
              .groupBy("message_id").agg(F.max("reading_ts").alias("_newest")))
    msgs = distinct.select("message_id", "publish_time",
                           ltz_epoch_micros(F.col("publish_time")).alias("_pub_us"))
    bucket = F.floor(F.col("message_id") / F.lit(ID_BUCKET)).cast("bigint")
    ordered = sequence.running_max(msgs, [], ["message_id"], "_pub_us", bucket, "_max_before",
                                   include_current=False)
    joined = ordered.join(newest, "message_id", "inner")
    lag = F.col("_pub_us") - ntz_epoch_micros(F.col("_newest"))
    return joined.select(
        "message_id", "publish_time",
        F.timestamp_micros(ntz_epoch_micros(F.col("_newest"))).alias("newest_reading"),
        floor_seconds(lag).alias("lag_seconds"),
        F.coalesce(F.col("_max_before") > F.col("_pub_us"), F.lit(False)).alias("out_of_order"))

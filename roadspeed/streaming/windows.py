"""Event-time aggregates of the live feed, on publish time.

Windows are aligned to the epoch (UTC) and closed by a watermark: a window is
appended once, after the lateness allowance has passed it.  The same
functions run on a batch DataFrame, which gives the final answer over a whole
log, and on a stream, which emits it window by window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.operators import feed

LATENESS = "1 hour"


def readings_with_time(messages: DataFrame) -> DataFrame:
    """Accepted readings of every delivery, each with its message's publish time."""
    return feed.accepted_readings(messages, extra=["publish_time"])


def region_speed_windows(readings: DataFrame, length: str, slide: str | None = None,
                         watermark: str | None = LATENESS) -> DataFrame:
    """Per (window, region): readings, usable readings and their mean speed."""
    if watermark:
        readings = readings.withWatermark("publish_time", watermark)
    win = F.window("publish_time", length, slide) if slide else F.window("publish_time", length)
    usable = F.col("current_speed") >= 0
    return (readings.groupBy(win.alias("w"), "_region_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(usable).alias("usable"),
                 F.avg(F.when(usable, F.col("current_speed"))).alias("avg_speed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "_region_id", "readings", "usable", "avg_speed"))


def feed_throughput(messages: DataFrame, length: str = "20 minutes",
                    watermark: str | None = LATENESS) -> DataFrame:
    """Per publish-time window: deliveries, distinct messages, bytes, readings
    and messages rejected whole.

    Distinct counts are exact per window: they are kept as sets of ids in the
    window's state, which the watermark drops once the window closes.
    """
    audit = feed.message_audit(messages.select("message_id", "publish_time", "value",
                                               F.octet_length("value").alias("_bytes")))
    if watermark:
        audit = audit.withWatermark("publish_time", watermark)
    return (audit.groupBy(F.window("publish_time", length).alias("w"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.size(F.collect_set("message_id")).cast("bigint").alias("messages"),
                 F.sum("_bytes").cast("bigint").alias("bytes"),
                 F.sum("loaded").cast("bigint").alias("readings"),
                 F.size(F.collect_set(F.when(~F.col("message_ok"), F.col("message_id"))))
                 .cast("bigint").alias("rejected_messages"))
            .select(F.col("w.start").alias("window_start"), "deliveries", "messages", "bytes",
                    "readings", "rejected_messages"))


def dedup_messages(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop redelivered messages by id; state is kept only within ``lateness``
    of the newest publish time seen."""
    return (stream.withWatermark("publish_time", lateness)
            .dropDuplicatesWithinWatermark(["message_id"]))

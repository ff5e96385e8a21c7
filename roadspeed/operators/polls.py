"""Endpoint polls ``(poll_id, endpoint_id, url, fetched_at, http_status, body)``.

A poll is *successful* with a 2xx status and a body.  Successful polls become
messages of the message log, one whole snapshot per message.  Per-endpoint
ordering (gaps, unchanged snapshots) uses day buckets so a busy endpoint is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions import payloads as P
from roadspeed.functions.times import floor_seconds, ltz_epoch_micros
from roadspeed.operators import sequence

POLL_PERIOD_SECONDS = 1200
DAY_MICROS = 86_400 * 1_000_000


def succeeded() -> Column:
    """Whether a poll gave a snapshot: a 2xx status and a body."""
    return F.coalesce(F.col("http_status").between(200, 299) & F.col("body").isNotNull(), F.lit(False))


def successful(polls: DataFrame) -> DataFrame:
    return polls.where(succeeded())


def poll_messages(polls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One message per successful poll, in the message log's columns and the polls' own columns ``keep``.

    The payload is the body byte for byte.  Unchanged, empty or cut-off bodies are
    published as they are; checking belongs to the consumer.  The message takes its id
    from the poll, so publishing a poll again gives the same message.
    """
    return successful(polls).select(F.col("poll_id").alias("message_id"), F.col("fetched_at").alias("publish_time"),
                                    F.col("body").cast("binary").alias("value"), *keep)


def failed_fetches(polls: DataFrame) -> DataFrame:
    """Polls that produced no message, with the reason."""
    reason = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
              .when(~F.col("http_status").between(200, 299), F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .otherwise(F.lit("no_body")))
    return polls.where(~succeeded()).select("poll_id", "url", "fetched_at", "http_status", reason.alias("reason"))


def endpoint_health(polls: DataFrame) -> DataFrame:
    """Poll outcomes per endpoint and the share that gave a usable snapshot."""
    ok2xx = F.col("http_status").between(200, 299)
    items = P.strict_array(F.col("body"))
    n_items = F.size(items)
    usable = ok2xx & items.isNotNull() & (n_items > 0)
    empty = ok2xx & items.isNotNull() & (n_items == 0)
    malformed = ok2xx & (F.col("body").isNull() | items.isNull())
    return (polls.groupBy("endpoint_id")
            .agg(F.min("url").alias("url"), F.count(F.lit(1)).alias("polls"),
                 F.count_if(usable).alias("ok"), F.count_if(empty).alias("empty"),
                 F.count_if(malformed).alias("malformed"),
                 F.count_if(F.col("http_status").between(400, 499)).alias("client_errors"),
                 F.count_if(F.col("http_status").between(500, 599)).alias("server_errors"),
                 F.min("fetched_at").alias("first_poll"), F.max("fetched_at").alias("last_poll"))
            .withColumn("usable_share", F.col("ok") / F.col("polls"))
            .select("endpoint_id", "url", "polls", "ok", "empty", "malformed", "client_errors",
                    "server_errors", "usable_share", "first_poll", "last_poll"))


def _with_day(polls: DataFrame) -> tuple[DataFrame, object]:
    rows = polls.withColumn("_us", ltz_epoch_micros(F.col("fetched_at")))
    return rows, F.floor(F.col("_us") / F.lit(DAY_MICROS)).cast("bigint")


def poll_gaps(polls: DataFrame, period_seconds: int = POLL_PERIOD_SECONDS) -> DataFrame:
    """Intervals between consecutive polls of an endpoint longer than 1.5 periods."""
    rows, day = _with_day(polls.select("poll_id", "endpoint_id", "fetched_at"))
    prev = sequence.previous_row(rows, ["endpoint_id"], ["fetched_at", "poll_id"],
                                 ["fetched_at", "_us"], day)
    gap_us = F.col("_us") - F.col("prev__us")
    out = prev.where(F.col("prev__us").isNotNull()
                     & (gap_us > F.lit(int(1.5 * period_seconds) * 1_000_000)))
    secs = floor_seconds(gap_us)
    return out.select("endpoint_id", F.col("prev_fetched_at").alias("gap_start"),
                      F.col("fetched_at").alias("gap_end"), secs.alias("gap_seconds"),
                      (F.round(secs / F.lit(period_seconds)) - 1).cast("bigint").alias("missed_polls"))


def unchanged_polls(polls: DataFrame) -> DataFrame:
    """Successful polls whose body equals the endpoint's previous successful body."""
    rows, day = _with_day(successful(polls).select("poll_id", "endpoint_id", "fetched_at", "body"))
    prev = sequence.previous_row(rows, ["endpoint_id"], ["fetched_at", "poll_id"],
                                 ["poll_id", "_us", "body"], day)
    out = prev.where(F.col("prev_poll_id").isNotNull())
    return out.select("poll_id", "endpoint_id", F.col("prev_poll_id").alias("previous_poll_id"),
                      (F.col("body") == F.col("prev_body")).alias("unchanged"),
                      floor_seconds(F.col("_us") - F.col("prev__us")).alias("seconds_since"))

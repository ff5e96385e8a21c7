"""Building blocks shared by the jobs: each is a lazy DataFrame over a data folder.

Nothing here runs a Spark action on the large tables; Catalyst sees each
job's whole plan, prunes the columns it does not need and pushes filters into
the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import payloads as P
from roadspeed.functions.text import with_once
from roadspeed.functions.times import parse_live_time
from roadspeed.operators import feed, live_stats, regions
from roadspeed.schemas import MAIN_COLUMNS
from roadspeed.sources import history as hist
from roadspeed.sources import snapshots, tables


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_messages(spark, folder)


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    return feed.distinct_messages(message_log(spark, folder))


def live_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of every log row (redeliveries included)."""
    return feed.accepted_readings(message_log(spark, folder))


def live_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of distinct messages with message id, publish time,
    array position and parsed reading time."""
    msgs = distinct_messages(spark, folder).drop("copies")
    rows = feed.accepted_readings(msgs, extra=["message_id", "publish_time", "pos"])
    return live_stats.live_records(rows)


def live_records_all(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of every log row, each with its message's publish time."""
    return feed.accepted_readings(message_log(spark, folder), extra=["publish_time"])


def history_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.history_lines(spark, folder)


def history(spark: SparkSession, folder: str, keep_position: bool = False) -> DataFrame:
    return hist.history_rows(history_lines(spark, folder), keep_position=keep_position)


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.snapshot_files(spark, folder)


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.staging_rows(snapshot_files(spark, folder))


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_lookup(staging(spark, folder))


def enriched_history(spark: SparkSession, folder: str) -> DataFrame:
    """History updated from the lookup; a used duplicate lookup id fails the
    query in the same pass over history."""
    return _enriched(history(spark, folder), lookup(spark, folder))


def _enriched(rows: DataFrame, lookup_rows: DataFrame) -> DataFrame:
    return regions.enrich_history(regions.widen_history(rows), lookup_rows, check="inline")


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the backfill appends to main, without writing anything."""
    return _ready_for_main(enriched_history(spark, folder))


def _ready_for_main(enriched: DataFrame) -> DataFrame:
    return regions.main_ready(regions.align_history(enriched)).select(*MAIN_COLUMNS)


def main_rows(spark: SparkSession, folder: str) -> DataFrame:
    return live_stats.main_union(live_readings(spark, folder), backfill_rows(spark, folder))


def main_of(spark: SparkSession, folder: str, history_rows: DataFrame, lookup_rows: DataFrame) -> DataFrame:
    """``main_rows`` from history and lookup rows that were parsed before."""
    return live_stats.main_union(live_readings(spark, folder), _ready_for_main(_enriched(history_rows, lookup_rows)))


def normalized_main(spark: SparkSession, folder: str) -> DataFrame:
    return live_stats.normalize_times(live_readings(spark, folder), backfill_rows(spark, folder))


def distinct_live(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable live readings ``(_region_id, reading_ts, current_speed)``.

    Only the live side of the main table matters here, so history is not read.
    """
    live = live_readings(spark, folder)
    normalized = with_once(live.select(F.lit("live").alias("source"), *MAIN_COLUMNS),
                           reading_ts=parse_live_time(F.col("_last_updt")))
    return live_stats.distinct_live_readings(normalized)


def snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid snapshot records with their original field texts and positions."""
    items = snapshots.snapshot_items(snapshot_files(spark, folder)).where(F.col("record_ok"))
    s = P.string_columns()
    rec = F.struct(s["region"].alias("region"), s["_region_id"].alias("_region_id"),
                   s["_description"].alias("_description"),
                   s["current_speed"].alias("current_speed"),
                   s["_last_updt"].alias("_last_updt"),
                   P.corner(s["_north"], s["_west"]).alias("p1"),
                   P.corner(s["_south"], s["_east"]).alias("p2"))
    return items.select("file_name", "pos", rec.alias("record"))

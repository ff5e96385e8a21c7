"""Analytics over main-table readings, live and historical.

``normalize_times`` tags each main row with its source and reads its time
text into ``reading_ts`` (live text ``yyyy-MM-dd HH:mm:ss[.f]``, history text
``MM/dd/yyyy hh:mm:ss AM|PM``).  The sequence analytics (lag, trailing hour,
congestion episodes) partition by region *and* day, carrying boundary rows
through small per-day tables, so no task ever holds a whole region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadspeed.functions.text import with_once
from roadspeed.functions.times import (EPOCH_TEXT, floor_seconds, iso_dow, ltz_epoch_micros,
                                       ntz_epoch_micros, parse_history_time, parse_live_time)
from roadspeed.operators import sequence
from roadspeed.schemas import MAIN_COLUMNS

DAY_MICROS = 86_400 * 1_000_000
CONGESTED_BELOW = 15.0
EPISODE_GAP_SECONDS = 3600


def main_union(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Bag union of live readings and aligned history; overlap is kept."""
    return live.select(*MAIN_COLUMNS).unionByName(backfill.select(*MAIN_COLUMNS))


def normalize_times(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Main rows with ``source`` (live or history) and the parsed ``reading_ts``."""
    lv = with_once(live.select(F.lit("live").alias("source"), *MAIN_COLUMNS),
                   reading_ts=parse_live_time(F.col("_last_updt")))
    hs = with_once(backfill.select(F.lit("history").alias("source"), *MAIN_COLUMNS),
                   reading_ts=parse_history_time(F.col("_last_updt")))
    return lv.unionByName(hs)


def region_speed_summary(main: DataFrame) -> DataFrame:
    """Readings per region with summaries of the usable (non-negative) speeds.

    The numeric summaries are one hash aggregate; the region name (the
    smallest spelling) comes from the distinct (id, name) pairs, a separate
    small aggregate, so the big aggregate never buffers strings and stays a
    hash aggregate with a map-side partial step.
    """
    ok = F.col("current_speed") >= 0
    speed = F.when(ok, F.col("current_speed"))
    names = (main.select("_region_id", "region").distinct()
             .groupBy("_region_id").agg(F.min("region").alias("region")))
    stats = (main.groupBy("_region_id")
             .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("current_speed") < 0).alias("no_data"),
                 F.avg(speed).alias("avg_speed"), F.min(speed).alias("min_speed"),
                 F.max(speed).alias("max_speed"),
                 F.avg(F.when(ok, (F.col("current_speed") == 0).cast("double"))).alias("zero_share")))
    return stats.join(names, "_region_id", "left").select(
        "_region_id", "region", "readings", "no_data", "avg_speed", "min_speed", "max_speed",
        "zero_share")


def daily_region_speed(normalized: DataFrame) -> DataFrame:
    """Daily statistics per region over live and history rows together."""
    rows = normalized.where(F.col("reading_ts").isNotNull() & (F.col("current_speed") >= 0))
    return (rows.groupBy("_region_id", F.to_date("reading_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("current_speed").alias("avg_speed"),
                 F.min("current_speed").alias("min_speed"), F.max("current_speed").alias("max_speed"),
                 F.count_if(F.col("source") == "live").alias("live_n")))


def distinct_live_readings(normalized: DataFrame) -> DataFrame:
    """Distinct (region, reading time, speed) of usable live rows."""
    return (normalized.where((F.col("source") == "live") & F.col("reading_ts").isNotNull()
                             & (F.col("current_speed") >= 0))
            .select("_region_id", "reading_ts",
                    # -0.0 and 0.0 are one speed.
                    (F.col("current_speed") + F.lit(0.0)).alias("current_speed"))
            .distinct())


def _with_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("_us", ntz_epoch_micros(F.col("reading_ts")))


def _day_bucket():
    return F.floor(F.col("_us") / F.lit(DAY_MICROS)).cast("bigint")


def speed_change_lag(readings: DataFrame) -> DataFrame:
    """Each reading with the region's previous reading and the change since."""
    rows = _with_micros(readings)
    out = sequence.previous_row(rows, ["_region_id"], ["reading_ts", "current_speed"],
                                ["reading_ts", "current_speed", "_us"], _day_bucket())
    return out.select("_region_id", "reading_ts", "current_speed",
                      F.col("prev_reading_ts").alias("prev_ts"),
                      F.col("prev_current_speed").alias("prev_speed"),
                      (F.col("current_speed") - F.col("prev_current_speed")).alias("delta"),
                      floor_seconds(F.col("_us") - F.col("prev__us")).alias("seconds"))


def rolling_hour_speed(readings: DataFrame) -> DataFrame:
    """Each reading with the count and mean speed of the region's readings
    in the hour up to and including it."""
    rows = _with_micros(readings)
    out = sequence.trailing_range_stats(rows, ["_region_id"], "_us", "current_speed", 3600)
    return out.select("_region_id", "reading_ts", "current_speed",
                      F.col("window_n").cast("bigint").alias("window_n"), "window_avg")


def speed_series(readings: DataFrame, step_seconds: int = 1200, hold_seconds: int = 3600) -> DataFrame:
    """Each region's last known speed at even steps of the clock.

    A reading stands for ``hold_seconds`` at most, so longer gaps have no rows.  Every
    reading is sent to the few points that it may stand for, and each point keeps the
    latest one, or the lowest speed of several at that time: a region is spread over
    its points, and no window runs over it.
    """
    step, hold = step_seconds * 1_000_000, hold_seconds * 1_000_000
    last = F.floor((F.col("_us") + hold) / step)
    sent = _with_micros(readings).withColumn("_first", F.ceil(F.col("_us") / step)).where(F.col("_first") <= last).select(
        "_region_id", "reading_ts", "current_speed", F.explode(F.sequence("_first", last)).alias("_point"))
    best = sent.groupBy("_region_id", "_point").agg(
        F.max(F.struct("reading_ts", (-F.col("current_speed")).alias("slowness"))).alias("r"))
    point = F.timestamp_add("SECOND", F.col("_point") * step_seconds, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))
    age = floor_seconds(F.col("_point") * step - ntz_epoch_micros(F.col("r.reading_ts")))
    return best.select("_region_id", point.alias("point_ts"), (-F.col("r.slowness") + F.lit(0.0)).alias("current_speed"),
                       F.col("r.reading_ts").alias("reading_ts"), age.alias("age_seconds"))


def congestion_episodes(readings: DataFrame, below: float = CONGESTED_BELOW,
                        gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Runs of a region's readings below ``below`` with no gap over ``gap_seconds``."""
    rows = _with_micros(readings).withColumn("_slow", F.col("current_speed") < below)
    order = ["reading_ts", "current_speed"]
    prev = sequence.previous_row(rows, ["_region_id"], order, ["_us", "_slow"], _day_bucket())
    gap = F.col("_us") - F.col("prev__us")
    start = F.col("_slow") & (F.col("prev__slow").isNull() | ~F.col("prev__slow")
                              | (gap > F.lit(gap_seconds * 1_000_000)))
    marked = prev.withColumn("_start_us", F.when(start, F.col("_us")))
    tagged = sequence.running_max(marked, ["_region_id"], order, "_start_us", _day_bucket(),
                                  "_episode")
    return (tagged.where(F.col("_slow"))
            .groupBy("_region_id", "_episode")
            .agg(F.min("reading_ts").alias("start_ts"), F.max("reading_ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"), F.min("current_speed").alias("min_speed"),
                 F.avg("current_speed").alias("avg_speed"))
            .drop("_episode"))


def live_vs_history_profile(readings: DataFrame, profile: DataFrame) -> DataFrame:
    """Each live reading beside its region's historical speed for the same weekday and hour.

    The profile has at most 168 rows per region and is broadcast after a size check.
    """
    from roadspeed.operators.joins import bounded_broadcast

    prof = bounded_broadcast(profile.select(
        F.col("_REGION_ID").alias("_region_id"), "dow", "hour",
        F.col("avg_speed").alias("profile_avg"), F.col("n").alias("profile_n"),
        F.col("std_speed").alias("profile_std")))
    rows = readings.withColumn("dow", iso_dow(F.col("reading_ts"))) \
        .withColumn("hour", F.hour("reading_ts"))
    return (rows.join(prof, ["_region_id", "dow", "hour"], "inner")
            .select("_region_id", "reading_ts", "current_speed", "profile_avg", "profile_n",
                    "profile_std",
                    (F.col("current_speed") - F.col("profile_avg")).alias("deviation"),
                    F.when(F.col("profile_avg") != 0,
                           F.col("current_speed") / F.col("profile_avg")).alias("ratio")))


def speed_anomaly_flags(compared: DataFrame, min_n: int = 5, threshold: float = 3.0) -> DataFrame:
    """Live readings more than ``threshold`` standard deviations from their profile."""
    z = (F.col("current_speed") - F.col("profile_avg")) / F.col("profile_std")
    rows = compared.where((F.col("profile_n") >= min_n) & (F.col("profile_std") > 0))
    return (rows.withColumn("z", z).where(F.abs(F.col("z")) > threshold)
            .select("_region_id", "reading_ts", "current_speed", "z",
                    F.when(F.col("z") < 0, F.lit("slow")).otherwise(F.lit("fast")).alias("direction")))


def live_records(readings_with_message: DataFrame) -> DataFrame:
    """Adds ``reading_ts`` (live time text read as wall-clock) to live records."""
    return with_once(readings_with_message, reading_ts=parse_live_time(F.col("_last_updt")))


def current_conditions(records: DataFrame) -> DataFrame:
    """Latest reading per region: newest reading time, then later publish time,
    then larger message id, then smaller array position.

    A max-by aggregate: order-independent (so replays and any batching give
    the same table) and partially aggregated on each executor.
    """
    rows = records.where(F.col("reading_ts").isNotNull())
    rank = F.struct("reading_ts", "publish_time", "message_id", (-F.col("pos")).alias("neg_pos"))
    cols = ["region", "_description", "current_speed", "p1", "p2", "_last_updt", "reading_ts",
            "message_id"]
    best = rows.groupBy("_region_id").agg(F.max_by(F.struct(*cols), rank).alias("r"))
    return best.select("_region_id", *[F.col("r")[c].alias(c) for c in cols])


def stale_readings(records: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Readings whose update time lags the message's publish time by over ``max_lag``."""
    lag_us = ltz_epoch_micros(F.col("publish_time")) - ntz_epoch_micros(F.col("reading_ts"))
    rows = records.where(F.col("reading_ts").isNotNull()).withColumn("_lag_us", lag_us)
    return (rows.where(F.col("_lag_us") > F.lit(max_lag_seconds * 1_000_000))
            .select("message_id", F.col("pos").cast("int").alias("pos"), "_region_id", "_last_updt",
                    floor_seconds(F.col("_lag_us")).alias("lag_seconds")))


def region_attribute_versions(records: DataFrame) -> DataFrame:
    """Each distinct attribute tuple of a region with first and last sighting.

    ``current`` marks, per region, the version seen last (then the one with
    more readings, then the smaller description); that ranking runs over the
    small table of versions, not over readings.
    """
    key = ["_region_id", "region", "_description", "p1", "p2"]
    versions = (records.groupBy(*key)
                .agg(F.min("publish_time").alias("first_seen"),
                     F.max("publish_time").alias("last_seen"),
                     F.count(F.lit(1)).alias("readings")))
    w = Window.partitionBy("_region_id").orderBy(F.desc("last_seen"), F.desc("readings"),
                                                 F.asc("_description"))
    return versions.withColumn("current", F.row_number().over(w) == 1)

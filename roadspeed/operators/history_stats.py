"""Analytics over parsed history rows ``(TIME, _REGION_ID, BUS_COUNT, NR, SPEED)``.

A *usable* row has buses behind it (``BUS_COUNT > 0``) and a real speed
(``SPEED >= 0``; ``-1`` means no data).  Times are read with
``parse_history_time``; rows whose time does not read are skipped where a
time is needed.  Every aggregate here is a hash aggregate with a map-side
partial step, so a hot region is folded on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadspeed.functions.text import with_once
from roadspeed.functions.times import history_year, iso_dow, parse_history_time


def usable(history: DataFrame) -> DataFrame:
    return history.where((F.col("BUS_COUNT") > 0) & (F.col("SPEED") >= 0))


def with_time(history: DataFrame) -> DataFrame:
    """Adds ``ts`` and drops rows whose TIME does not read."""
    return (with_once(history, ts=parse_history_time(F.col("TIME")))
            .where(F.col("ts").isNotNull()))


def usable_timed(history: DataFrame) -> DataFrame:
    return with_time(usable(history))


def hourly_speed_profile(history: DataFrame) -> DataFrame:
    """Per (region, day of week, hour): usable rows, mean, sample std and reads."""
    rows = usable_timed(history)
    return (rows.groupBy("_REGION_ID", iso_dow(F.col("ts")).alias("dow"),
                         F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("SPEED").alias("avg_speed"),
                 F.stddev_samp("SPEED").alias("std_speed"), F.sum("NR").alias("reads")))


def hour_profiles(history: DataFrame) -> DataFrame:
    """Per (region, hour 0..23): mean usable speed over all days."""
    rows = usable_timed(history)
    return (rows.groupBy("_REGION_ID", F.hour("ts").alias("hour"))
            .agg(F.avg("SPEED").alias("avg_speed")))


def profile_vectors(history: DataFrame) -> DataFrame:
    """Regions with all 24 hours present, with their 24-value speed profile."""
    hours = hour_profiles(history)
    return (hours.groupBy("_REGION_ID")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.array_sort(F.collect_list(F.struct("hour", "avg_speed"))).alias("cells"))
            .where(F.col("hours") == 24)
            .select("_REGION_ID", F.transform("cells", lambda c: c["avg_speed"]).alias("profile")))


def monthly_region_trend(history: DataFrame) -> DataFrame:
    """Monthly mean and reads-weighted speed with the change from a year before."""
    rows = usable_timed(history)
    monthly = (rows.groupBy("_REGION_ID", F.year("ts").alias("year"), F.month("ts").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("SPEED").alias("avg_speed"),
                    F.sum(F.col("NR") * F.col("SPEED")).alias("_wsum"),
                    F.sum("NR").alias("_nr")))
    monthly = monthly.withColumn(
        "weighted_speed", F.when(F.col("_nr") != 0, F.col("_wsum") / F.col("_nr")))
    before = monthly.select("_REGION_ID", (F.col("year") + 1).alias("year"), "month",
                            F.col("avg_speed").alias("_prev_avg"))
    return (monthly.join(before, ["_REGION_ID", "year", "month"], "left")
            .select("_REGION_ID", "year", "month", "n", "avg_speed", "weighted_speed",
                    (F.col("avg_speed") - F.col("_prev_avg")).alias("yoy_change")))


def speed_rollup(history: DataFrame) -> DataFrame:
    """Region-year-month averages rolled up to region-year, region and total."""
    rows = usable_timed(history).select("_REGION_ID", F.year("ts").alias("year"),
                                        F.month("ts").alias("month"), "SPEED")
    level = (3 - F.grouping("_REGION_ID") - F.grouping("year") - F.grouping("month")).cast("int")
    return (rows.rollup("_REGION_ID", "year", "month")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("n"),
                 F.avg("SPEED").alias("avg_speed"))
            .select("level", "_REGION_ID", "year", "month", "n", "avg_speed"))


def hourly_count_pivot(history: DataFrame) -> DataFrame:
    """Rows per region for each hour of the day, one column per hour."""
    rows = with_time(history).select("_REGION_ID", F.hour("ts").alias("hour"))
    pivoted = rows.groupBy("_REGION_ID").pivot("hour", list(range(24))).count()
    cols = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)]
    out = pivoted.select("_REGION_ID", *cols)
    total = sum((F.col(f"h{h:02d}") for h in range(24)), F.lit(0)).cast("bigint")
    return out.withColumn("total", total)


def bus_coverage_yearly(history: DataFrame) -> DataFrame:
    """Buses, reads and empty readings behind the speeds, per region and year."""
    rows = history.withColumn("year", history_year(F.col("TIME")))
    return (rows.groupBy("_REGION_ID", "year")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("BUS_COUNT").alias("buses"),
                 F.sum("NR").alias("reads"),
                 F.avg((F.col("BUS_COUNT") == 0).cast("double")).alias("empty_share"),
                 F.count_if(F.col("SPEED") < 0).alias("no_data"))
            .withColumn("reads_per_bus",
                        F.when(F.col("buses") != 0, F.col("reads") / F.col("buses"))))


def history_dedup(history: DataFrame) -> DataFrame:
    """Distinct readings across all files with the number of lines holding each."""
    return (history.groupBy("TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED")
            .agg(F.count(F.lit(1)).alias("copies")))


def slowest_regions_daily(history: DataFrame, top: int = 5) -> DataFrame:
    """For each day, the ``top`` regions with the lowest mean usable speed.

    The ranking window runs over the per-(day, region) aggregate, whose
    partitions hold one row per region of a day.
    """
    rows = usable_timed(history)
    daily = (rows.groupBy(F.to_date("ts").alias("day"), "_REGION_ID")
             .agg(F.avg("SPEED").alias("avg_speed"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("day").orderBy("avg_speed", "_REGION_ID")
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("day", "rank", "_REGION_ID", "avg_speed", "n"))


def speed_quantiles_approx(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of usable speed per region (rank error ~1/accuracy)."""
    q = F.percentile_approx("SPEED", [0.5, 0.9, 0.99], accuracy)
    return (usable(history).groupBy("_REGION_ID")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("_REGION_ID", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def distinct_readings_approx(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per year: exact line count and a HyperLogLog++ estimate of distinct
    (region, time text) readings."""
    rows = history.withColumn("year", history_year(F.col("TIME")))
    return (rows.groupBy("year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct(F.struct("_REGION_ID", "TIME"), rsd)
                 .alias("distinct_readings")))


def heavy_regions(history: DataFrame, share: float = 0.05) -> DataFrame:
    """Regions holding at least ``share`` of all lines, in one aggregation pass.

    Counting per region is a single hash aggregate whose partial step folds a
    hot region on every executor; its counts are exact, which is within any
    error a frequency sketch would be allowed.
    """
    counts = history.groupBy("_REGION_ID").agg(F.count(F.lit(1)).alias("est_rows"))
    n = counts.agg(F.sum("est_rows")).first()[0] or 0
    return (counts.where(F.col("est_rows") >= F.lit(share * n))
            .select("_REGION_ID", "est_rows",
                    (F.col("est_rows") / F.lit(max(n, 1))).cast("double").alias("share")))


def stratified_sample(history_with_position: DataFrame, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Each usable row kept independently with probability ``fraction``.

    The decision is a hash of the row's file, line number and the seed, so a
    rerun keeps the same rows however the input is partitioned.
    """
    rows = usable(history_with_position).withColumn("year", history_year(F.col("TIME")))
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.col("file_name"), F.col("line_no"), F.lit(seed)), F.lit(scale))
    return (rows.where(h < F.lit(int(fraction * scale)))
            .select("TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED", "year"))

"""Batch jobs over a data folder, one function per job: ``job(spark, folder)``.

Each returns a DataFrame.  Jobs that own tables (staging, lookup, history,
main, exports) write them under a fresh folder of the shared work root and
return what they wrote, read back; the rest are pure plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import payloads as P
from roadspeed.operators import feed, history_stats, live_stats, messages, models, polls, regions, traffic_map, versions
from roadspeed.plans import backfill
from roadspeed.plans import inputs as I
from roadspeed.schemas import HISTORY, HISTORY_WIDE, MAIN, MAIN_COLUMNS
from roadspeed.session import new_work_dir
from roadspeed.sinks import catalog, tables
from roadspeed.sources import history as hist
from roadspeed.sources import tables as src_tables


# ---------------------------------------------------------------- message log

def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row's payload decoded as UTF-8, or marked invalid."""
    text = P.decode_utf8(F.col("value"))
    return I.message_log(spark, folder).select("message_id", text.isNotNull().alias("valid"),
                                               text.alias("text"))


def payload_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element of each distinct, well-formed message."""
    items = feed.elements(I.distinct_messages(spark, folder).select("message_id", "value"),
                          with_text=True)
    return items.select("message_id", F.col("pos").cast("int"), "is_object", "element")


def bbox_corners(spark: SparkSession, folder: str) -> DataFrame:
    """Two corner strings per object element whose four edges are all strings."""
    items = feed.with_field_strings(
        feed.elements(I.distinct_messages(spark, folder).select("message_id", "value")))
    s = P.string_columns()
    p1 = P.corner(s["_north"], s["_west"])
    p2 = P.corner(s["_south"], s["_east"])
    return (items.where(F.col("is_object") & p1.isNotNull() & p2.isNotNull())
            .select("message_id", F.col("pos").cast("int"), p1.alias("p1"), p2.alias("p2")))


def record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the live feed: rejected messages, elements and records."""
    return feed.record_rejects(I.distinct_messages(spark, folder).select("message_id", "value"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct message: loaded and rejected counts and delivery count."""
    msgs = I.distinct_messages(spark, folder)
    return (feed.message_audit(msgs.select("message_id", "value", "copies"))
            .select("message_id", "message_ok", "loaded", "rejected",
                    F.col("copies").alias("delivered")))


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly-once view of the log: one row per message id with its copies."""
    return I.distinct_messages(spark, folder).select("message_id", "publish_time", "value", "copies")


def republished_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published under two or more message ids."""
    return messages.republished_snapshots(I.message_log(spark, folder))


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct live readings with how many times each was loaded."""
    return I.live_readings(spark, folder).groupBy(*MAIN_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Publish delay after each message's newest reading, and out-of-order arrival."""
    return messages.message_lateness(I.distinct_messages(spark, folder),
                                     I.live_records(spark, folder))


def stale_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than an hour older than their message."""
    return live_stats.stale_readings(I.live_records(spark, folder))


def region_attribute_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute version seen for each region, with the current one marked."""
    return live_stats.region_attribute_versions(I.live_records_all(spark, folder))


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading per region (batch form of the upserted table)."""
    return live_stats.current_conditions(I.live_records(spark, folder))


# ---------------------------------------------------------------- live sequences

def speed_change_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Change in speed since each region's previous distinct live reading."""
    return live_stats.speed_change_lag(I.distinct_live(spark, folder))


def rolling_hour_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's average speed over the hour up to each reading."""
    return live_stats.rolling_hour_speed(I.distinct_live(spark, folder))


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of slow readings (below 15) per region, split by gaps over an hour."""
    return live_stats.congestion_episodes(I.distinct_live(spark, folder))


def speed_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's last known live speed, one point per poll period."""
    return live_stats.speed_series(I.distinct_live(spark, folder))


def congestion_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Congested regions at each point in time, joined into zones of adjoining ones."""
    return traffic_map.congestion_zones(speed_series(spark, folder), regions.bbox_numeric(I.lookup(spark, folder)))


def travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest travel time between all regions that connect on the map, at their usual speeds."""
    usual = history_stats.usable(I.history(spark, folder)).groupBy(F.col("_REGION_ID").alias("_region_id")).agg(F.avg("SPEED").alias("speed"))
    return traffic_map.travel_times(regions.bbox_numeric(I.lookup(spark, folder)), usual)


def live_vs_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each live reading beside its region's weekday-hour history profile."""
    prof = history_stats.hourly_speed_profile(I.history(spark, folder))
    out = live_stats.live_vs_history_profile(I.distinct_live(spark, folder), prof)
    return out.drop("profile_std")


def speed_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings more than three standard deviations from their profile."""
    prof = history_stats.hourly_speed_profile(I.history(spark, folder))
    return live_stats.speed_anomaly_flags(
        live_stats.live_vs_history_profile(I.distinct_live(spark, folder), prof))


# ---------------------------------------------------------------- snapshots, lookup

def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files to staging through newline-delimited JSON; returns staging."""
    wh = backfill.Warehouse(new_work_dir(spark, "staging"))
    return backfill.staging_load(spark, I.snapshot_files(spark, folder), wh)


def ndjson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows written as NDJSON (NULLs written out) and read back."""
    path = new_work_dir(spark, "ndjson")
    tables.write_ndjson(I.staging(spark, folder), path)
    return tables.read_ndjson(spark, path, MAIN)


def payload_serialize(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot file's accepted records as one JSON array document.

    Records are gathered per file (one snapshot), ordered by array position.
    """
    recs = I.snapshot_records(spark, folder)
    per_file = recs.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("pos", "record"))).alias("_items"))
    docs = per_file.select("file_name", F.transform("_items", lambda x: x["record"]).alias("_recs"))
    return docs.select("file_name", F.size("_recs").cast("int").alias("records"),
                       F.to_json("_recs", {"ignoreNullFields": "false"}).alias("document"))


def region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the lookup table from staging; returns the lookup as written."""
    wh = backfill.Warehouse(new_work_dir(spark, "lookup"))
    return backfill.build_lookup(spark, I.staging(spark, folder), wh)


def region_bbox_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric bounding box, centre and size of each lookup row."""
    return regions.bbox_numeric(I.lookup(spark, folder))


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Region ids with several lookup rows, and whether history uses them."""
    return regions.lookup_conflicts(I.lookup(spark, folder), I.history(spark, folder))


def unmatched_history_regions(spark: SparkSession, folder: str) -> DataFrame:
    """History region ids the lookup does not know."""
    return regions.unmatched_history_regions(I.history(spark, folder), I.lookup(spark, folder))


# ---------------------------------------------------------------- history

def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each history file's delimiter and normalized header names."""
    return hist.file_headers(I.history_lines(spark, folder))


def history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load history lines into the five-column history table; returns it."""
    wh = backfill.Warehouse(new_work_dir(spark, "history"))
    backfill.create_tables(spark, wh)
    lines = I.history_lines(spark, folder)
    tables.write_load(backfill.line_quarantine(hist.checked_lines(lines)), wh.rejects("history_lines"),
                      backfill.BACKFILL_LOAD)
    tables.write_load(hist.history_rows(lines), wh.history, backfill.BACKFILL_LOAD)
    return tables.read_table(spark, wh.history, HISTORY)


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """History data lines that fail loading, with the fields at fault."""
    return hist.history_rejects(I.history_lines(spark, folder))


def history_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """History widened by four nullable columns and updated from the lookup."""
    wh = backfill.Warehouse(new_work_dir(spark, "enrich"))
    backfill.create_tables(spark, wh)
    rows = I.history(spark, folder)
    lookup = I.lookup(spark, folder)
    regions.assert_no_used_duplicates(lookup, rows)
    tables.write_load(rows, wh.history, backfill.BACKFILL_LOAD)
    wide = tables.read_table(spark, wh.history, HISTORY_WIDE)
    enriched = regions.enrich_history(wide, lookup, check=None)
    tables.write_load(enriched, wh.history_enriched, backfill.BACKFILL_LOAD)
    return tables.read_table(spark, wh.history_enriched, HISTORY_WIDE)


def traffic_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole backfill job; returns the rows it appended to main."""
    wh = backfill.Warehouse(new_work_dir(spark, "backfill"))
    return backfill.traffic_backfill(spark, I.snapshot_files(spark, folder),
                                     I.history_lines(spark, folder), wh)


def lookup_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the region attributes in the register, with the days on which it holds."""
    return versions.lookup_versions(src_tables.region_register(spark, folder))


def history_backfill_dated(spark: SparkSession, folder: str) -> DataFrame:
    """History in main with the region attributes valid on each reading's own day."""
    wh = backfill.Warehouse(new_work_dir(spark, "dated"))
    return backfill.dated_backfill(spark, src_tables.region_register(spark, folder), I.history_lines(spark, folder), wh)


def register_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """How many history readings each register entry set and changed, with main's history brought in line.

    History is loaded before the register is known, so all of it waits in quarantine until the entries arrive.
    """
    wh = backfill.Warehouse(new_work_dir(spark, "corrected"))
    register = src_tables.region_register(spark, folder)
    backfill.dated_backfill(spark, register.limit(0), I.history_lines(spark, folder), wh)
    backfill.correct_history(spark, register, wh)
    return versions.register_corrections(register, tables.read_table(spark, wh.history, HISTORY))


def history_to_main(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched history aligned to main by name and appended; returns those rows."""
    return traffic_backfill(spark, folder)


def main_union(spark: SparkSession, folder: str) -> DataFrame:
    """Main as a whole: live readings plus aligned history, overlap kept."""
    return I.main_rows(spark, folder)


def catalog_tables(spark: SparkSession, folder: str, database: str = "roadspeed") -> DataFrame:
    """Fill the catalog tables of ``database`` and profile each of their columns.

    Several tables need the rows of history and staging, so these are parsed once and kept.
    """
    history, staging = tables.stored(I.history(spark, folder), "history"), tables.stored(I.staging(spark, folder), "staging")
    lookup = tables.stored(regions.region_lookup(staging), "lookup")
    catalog.load_tables(spark, database, I.main_of(spark, folder, history, lookup), staging, lookup, history,
                        new_work_dir(spark, "catalog"))
    return catalog.column_profile(spark, database)


def reading_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Main rows with their source and a parsed reading timestamp."""
    return I.normalized_main(spark, folder)


def region_speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and usable-speed summary per region over all of main."""
    return live_stats.region_speed_summary(I.main_rows(spark, folder))


def daily_region_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily speed statistics per region, live and history together."""
    return live_stats.daily_region_speed(I.normalized_main(spark, folder))


def hourly_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical speed per region, weekday and hour from history."""
    return history_stats.hourly_speed_profile(I.history(spark, folder))


def monthly_region_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean and reads-weighted speed with year-over-year change."""
    return history_stats.monthly_region_trend(I.history(spark, folder))


def slowest_regions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The five slowest regions of each history day."""
    return history_stats.slowest_regions_daily(I.history(spark, folder))


def speed_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """History averages rolled up from region-year-month to the grand total."""
    return history_stats.speed_rollup(I.history(spark, folder))


def hourly_count_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """History readings per region for each hour of the day."""
    return history_stats.hourly_count_pivot(I.history(spark, folder))


def bus_coverage_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Bus data behind history speeds per region and year."""
    return history_stats.bus_coverage_yearly(I.history(spark, folder))


def history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct history readings with their number of copies."""
    return history_stats.history_dedup(I.history(spark, folder))


def speed_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of usable history speed per region."""
    return history_stats.speed_quantiles_approx(I.history(spark, folder))


def distinct_readings_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct history readings per year."""
    return history_stats.distinct_readings_approx(I.history(spark, folder))


def heavy_regions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Regions holding at least five percent of history lines."""
    return history_stats.heavy_regions(I.history(spark, folder))


def history_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible one-percent sample of usable history in every region and year."""
    return history_stats.stratified_sample(I.history(spark, folder, keep_position=True))


# ---------------------------------------------------------------- endpoint polls

def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return src_tables.endpoint_polls(spark, folder)


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Poll outcomes per endpoint."""
    return polls.endpoint_health(_polls(spark, folder))


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missed polls: gaps over 1.5 poll periods."""
    return polls.poll_gaps(_polls(spark, folder))


def unchanged_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Successful polls that returned the same body as the previous one."""
    return polls.unchanged_polls(_polls(spark, folder))


def main_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Main written as Parquet partitioned by source and reading date, read back."""
    from roadspeed.sinks.export import export_main, read_export

    path = new_work_dir(spark, "export")
    export_main(I.normalized_main(spark, folder), path)
    return read_export(spark, path)


# ---------------------------------------------------------------- models

def region_profile_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """For each region, the five regions with the most correlated hourly profiles."""
    return models.profile_similarity(history_stats.profile_vectors(I.history(spark, folder)))


def region_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Regions grouped into eight k-means clusters of hourly speed profiles."""
    return models.kmeans(history_stats.profile_vectors(I.history(spark, folder)), k=8)


def speed_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Speed learnt from 2013-2017 history, scored on 2018, per region."""
    rows = history_stats.usable_timed(I.history(spark, folder))
    return models.speed_forecast(rows)


def congestion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of congestion learnt from 2013-2017 history, for every 2018 row."""
    rows = history_stats.usable_timed(I.history(spark, folder))
    return models.congestion_classifier(rows)

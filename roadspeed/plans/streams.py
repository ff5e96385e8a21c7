"""Streaming jobs over a data folder, one function per job: ``job(spark, folder)``.

Each starts its stream with a durable checkpoint under a fresh folder of the
shared work root, runs it over everything available (``availableNow``), and
returns what the stream wrote, read back.  In production the same starters
run with a processing-time trigger (the feed is polled every 20 minutes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.functions.times import parse_live_time
from roadspeed.operators import feed, history_stats, polls, recovery
from roadspeed.operators.traffic_map import map_layer
from roadspeed.plans import backfill, live
from roadspeed.plans import inputs as I
from roadspeed.plans.backfill import Warehouse
from roadspeed.schemas import FEED_DECLARED, MAIN, MESSAGE_LOG
from roadspeed.session import new_work_dir
from roadspeed.sinks import export, tables
from roadspeed.sources import endpoint
from roadspeed.sources import tables as src
from roadspeed.streaming import alerts, ingest, publish, windows


class StopAfterWrite(RuntimeError):
    """Raised to stop a stream between a batch's write and its commit."""


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.read_message_log(spark, src.stream_path(folder, src.FEED_MESSAGES))


def _run_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> None:
    q = (df.writeStream.format("parquet").outputMode(mode)
         .option("path", path).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    ingest.run_to_end(q)


def live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into main; returns the rows the stream appended."""
    wd = new_work_dir(spark, "live")
    wh, ck = Warehouse(f"{wd}/tables"), f"{wd}/checkpoint"
    q = ingest.start_live_ingest(spark, src.stream_path(folder, src.FEED_MESSAGES), wh, ck)
    ingest.run_to_end(q)
    return ingest.live_main_rows(spark, wh, ck)


def live_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the ingest after its first batch is written but before it is
    committed, restart from the checkpoint, and return main's live rows."""
    wd = new_work_dir(spark, "restart")
    wh, ck = Warehouse(f"{wd}/tables"), f"{wd}/checkpoint"
    log = src.stream_path(folder, src.FEED_MESSAGES)

    def stop(batch_id: int) -> None:
        raise StopAfterWrite(f"stopped after writing batch {batch_id}")

    first = ingest.start_live_ingest(spark, log, wh, ck, after_write=stop)
    try:
        ingest.run_to_end(first)
    except ingest.StreamFailed as exc:
        if "stopped after writing batch" not in str(exc):
            raise
    ingest.run_to_end(ingest.start_live_ingest(spark, log, wh, ck))
    return ingest.live_main_rows(spark, wh, ck)


def ingest_batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch of the live ingest read, loaded and rejected, as noted when the batch ended."""
    wd = new_work_dir(spark, "totals")
    wh, ck = Warehouse(f"{wd}/tables"), f"{wd}/checkpoint"
    ingest.run_to_end(ingest.start_live_ingest(spark, src.stream_path(folder, src.FEED_MESSAGES), wh, ck))
    return ingest.live_table_rows(spark, wh, ck, ingest.TOTALS_TABLE, ingest.TOTALS).where("deliveries > 0")


def rejects_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message log, then recover the rejected records that only lack sound region attributes."""
    wd = new_work_dir(spark, "reload")
    wh = Warehouse(f"{wd}/tables")
    ingest.run_to_end(ingest.start_live_ingest(spark, src.stream_path(folder, src.FEED_MESSAGES), wh, f"{wd}/checkpoint"))
    return ingest.reload_rejects(spark, wh, I.lookup(spark, folder))


def subscription_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Two subscriptions, each with its own checkpoint, over the same log.

    Subscription ``a`` is also stopped and restarted; its checkpoint resumes
    where it left off, so no row is skipped or repeated.
    """
    wd = new_work_dir(spark, "subscriptions")
    outs = []
    for name, runs in (("a", 2), ("b", 1)):
        for _ in range(runs):
            _run_sink(_log_stream(spark, folder), f"{wd}/{name}", f"{wd}/checkpoint_{name}")
        outs.append(spark.read.schema(MESSAGE_LOG).parquet(f"{wd}/{name}")
                    .select(F.lit(name).alias("subscription"), "message_id", "publish_time", "value"))
    return outs[0].unionByName(outs[1])


def _closed_and_open(spark: SparkSession, folder: str, label: str, stream_df: DataFrame,
                     batch_df: DataFrame, keys: list[str]) -> DataFrame:
    """Windows the stream appended, plus the windows still open at the end of
    the log (which a running stream would append later), from the same
    operator applied to the log in batch."""
    wd = new_work_dir(spark, label)
    _run_sink(stream_df, f"{wd}/out", f"{wd}/checkpoint")
    closed = spark.read.schema(stream_df.schema).parquet(f"{wd}/out")
    still_open = batch_df.join(closed.select(*keys), keys, "left_anti")
    return closed.unionByName(still_open.select(*closed.columns))


def stream_hourly_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-region speed in tumbling one-hour windows of publish time."""
    stream = windows.region_speed_windows(windows.readings_with_time(_log_stream(spark, folder)),
                                          "1 hour")
    batch = windows.region_speed_windows(windows.readings_with_time(I.message_log(spark, folder)),
                                         "1 hour", watermark=None)
    return _closed_and_open(spark, folder, "hourly", stream, batch, ["window_start", "_region_id"])


def stream_sliding_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-region speed in one-hour windows sliding every 20 minutes."""
    stream = windows.region_speed_windows(windows.readings_with_time(_log_stream(spark, folder)),
                                          "1 hour", "20 minutes")
    batch = windows.region_speed_windows(windows.readings_with_time(I.message_log(spark, folder)),
                                         "1 hour", "20 minutes", watermark=None)
    return _closed_and_open(spark, folder, "sliding", stream, batch, ["window_start", "_region_id"])


def stream_feed_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and readings per 20-minute publish-time window."""
    stream = windows.feed_throughput(_log_stream(spark, folder))
    batch = windows.feed_throughput(I.message_log(spark, folder), watermark=None)
    return _closed_and_open(spark, folder, "throughput", stream, batch, ["window_start"])


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The log with redelivered copies dropped by message id."""
    wd = new_work_dir(spark, "dedup")
    _run_sink(windows.dedup_messages(_log_stream(spark, folder)), f"{wd}/out", f"{wd}/checkpoint")
    return spark.read.schema(MESSAGE_LOG).parquet(f"{wd}/out").select(
        "message_id", "publish_time", "value")


def stream_congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for three consecutive slow readings of a region, one per run."""
    wd = new_work_dir(spark, "alerts")
    records = feed.accepted_readings(_log_stream(spark, folder), extra=["message_id", "pos", "publish_time"])
    out = alerts.congestion_alerts(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_load(batch, f"{wd}/alerts", f"batch-{batch_id:012d}")

    q = (out.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{wd}/checkpoint").trigger(availableNow=True).start())
    ingest.run_to_end(q)
    tables.ensure_table(spark, f"{wd}/alerts", out.schema)
    return alerts.final_runs(tables.read_table(spark, f"{wd}/alerts", out.schema))


def declared_records(messages: DataFrame) -> DataFrame:
    """Accepted records typed under the declared feed schema.

    Records whose update time does not read are left to ``declared_rejects``.  An edge is trimmed
    before it is converted, and is NULL when it is not a number.
    """
    from roadspeed.functions import payloads as P

    items = feed.typed_items(messages).where(F.col("record_ok"))
    s = P.string_columns()
    typed = P.typed_fields(s)
    out = items.select(
        typed["region"].alias("region"), typed["_region_id"].alias("_region_id"),
        typed["_description"].alias("_description"), typed["current_speed"].alias("current_speed"),
        parse_live_time(s["_last_updt"]).alias("_last_updt"),
        *[F.btrim(s[e]).try_cast("double").alias(e) for e in ("_west", "_east", "_south", "_north")])
    return out.where(F.col("_last_updt").isNotNull()).select(*[F.col(f.name).cast(f.dataType) for f in FEED_DECLARED.fields])


def declared_rejects(messages: DataFrame) -> DataFrame:
    """The live feed's rejects, and records that are sound but for an update time that does not read."""
    undated = feed.typed_items(messages.select("message_id", "value"), with_text=True).where(
        F.col("record_ok") & parse_live_time(F.col("s__last_updt")).isNull())
    return feed.record_rejects(messages).unionByName(undated.select(
        "message_id", F.col("pos").cast("int").alias("pos"), F.lit("record").alias("level"),
        F.array(F.lit("_last_updt")).alias("bad_columns"), F.col("element").alias("raw")))


def live_ingest_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Stream typed feed records (edges separate, time parsed) into a table
    created from the declared schema, and the rejected ones beside it; returns the table."""
    wd = new_work_dir(spark, "declared")
    target = f"{wd}/feed_records"
    tables.ensure_table(spark, target, FEED_DECLARED)

    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"batch-{batch_id:012d}"
        tables.write_load(declared_records(batch), target, load)
        tables.write_load(declared_rejects(batch), f"{wd}/rejects", load)

    q = (_log_stream(spark, folder).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{wd}/checkpoint").trigger(availableNow=True).start())
    ingest.run_to_end(q)
    return tables.read_table(spark, target, FEED_DECLARED)


def _archived_polls(spark: SparkSession, folder: str) -> DataFrame:
    """The poll archive as a stream: what the endpoints returned, poll by poll."""
    schema = src.endpoint_polls(spark, folder).schema
    return spark.readStream.schema(schema).parquet(src.stream_path(folder, src.ENDPOINT_POLLS))


def feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Successful polls published to a message log, one message per snapshot.

    Failed fetches go to a table of their own.  A restart publishes no poll twice.
    """
    wd = new_work_dir(spark, "publish")
    log = f"{wd}/message_log"
    ingest.run_to_end(publish.start_publishing(_archived_polls(spark, folder), log, f"{wd}/checkpoint_log", keep=["endpoint_id"]))
    ingest.run_to_end(publish.start_failure_log(_archived_polls(spark, folder), f"{wd}/failed_fetches", f"{wd}/checkpoint_failed"))
    sent = spark.read.schema(T.StructType([*MESSAGE_LOG, T.StructField("endpoint_id", T.LongType())])).parquet(log)
    return sent.select(F.col("message_id").alias("poll_id"), "endpoint_id", F.col("publish_time").alias("fetched_at"), "value")


def poll_to_main(spark: SparkSession, folder: str) -> DataFrame:
    """The live path as one chain: polls are published to the message log, and the ingest reads that log.

    The poll archive stands in for the endpoints' responses.  Returns the rows added to main.
    """
    wd = new_work_dir(spark, "live-path")
    path = live.LivePath(wd)
    for query in path.start(spark, _archived_polls(spark, folder)):
        ingest.run_to_end(query)
    return path.readings(spark)


def polls_replay_to_main(spark: SparkSession, folder: str) -> DataFrame:
    """Archived polls straight into main readings, under their own load id."""
    wd = new_work_dir(spark, "replay")
    wh = Warehouse(f"{wd}/tables")
    ingest.prepare_tables(spark, wh)
    msgs = polls.poll_messages(src.endpoint_polls(spark, folder))
    load = "replay-polls"
    tables.write_load(feed.record_rejects(msgs), wh.rejects(ingest.REJECT_TABLE), load)
    tables.write_load(feed.accepted_readings(msgs), wh.main, load)
    return tables.read_table(spark, wh.main, MAIN, load_ids=[load])


def live_gap_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message log, then add to main what the archived polls returned and no message brought.

    The recovered readings are one load of main, made anew from the live rows by each run:
    a rerun adds none again, and readings whose message arrives late are taken back.
    """
    wd = new_work_dir(spark, "gaps")
    wh, ck = Warehouse(f"{wd}/tables"), f"{wd}/checkpoint"
    ingest.run_to_end(ingest.start_live_ingest(spark, src.stream_path(folder, src.FEED_MESSAGES), wh, ck))
    messages = polls.poll_messages(src.endpoint_polls(spark, folder))
    polled = feed.accepted_readings(messages, extra=["message_id", "publish_time", "pos"]).withColumnsRenamed(
        {"message_id": "poll_id", "publish_time": "fetched_at"})
    found = tables.stored(recovery.missing_readings(polled, ingest.live_main_rows(spark, wh, ck)), "missing-readings")
    tables.write_load(found.select(*MAIN.fieldNames()), wh.main, "polls-missing")
    return found


def traffic_map(spark: SparkSession, folder: str) -> DataFrame:
    """Current conditions as a map layer, also written as one GeoJSON document; returns the layer.

    Regions without a readable box are listed in a table beside it.
    """
    wd = new_work_dir(spark, "map")
    layer = tables.stored(map_layer(current_conditions(spark, folder), history_stats.hourly_speed_profile(I.history(spark, folder))), "map-layer")
    shown = layer.where(F.col("ring").isNotNull())
    export.write_geojson(shown, f"{wd}/layer")
    layer.where(F.col("ring").isNull()).drop("ring").write.parquet(f"{wd}/without_box")
    return shown


def history_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load history in two batches of whole files, then the first batch again
    (which is skipped); returns main's backfilled rows.

    Files are split into the two batches by a hash of their name; together
    the batches hold every file, so main ends with every accepted line once.
    """
    wd = new_work_dir(spark, "incremental")
    wh = Warehouse(f"{wd}/tables")
    files = I.snapshot_files(spark, folder)
    lines = I.history_lines(spark, folder)
    part = F.pmod(F.xxhash64("file_name"), F.lit(2))
    for k in (0, 1, 0):
        backfill.history_incremental_load(spark, files, lines.where(part == k), wh)
    return backfill.backfilled_main(spark, wh)


def endpoint_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every endpoint URL of the poll archive on the cluster, bodies unparsed."""
    endpoints = src.endpoint_polls(spark, folder).select("endpoint_id", "url").distinct()
    return endpoint.fetch_urls(endpoints, timeout=10.0)


def endpoint_poll_stream(spark: SparkSession, folder: str, polls_to_run: int = 2) -> DataFrame:
    """Poll every endpoint of the archive as a stream that is stopped and restarted after each poll.

    The clock is set on by one period for each run, so none has to wait.  Returns what the stream wrote.
    """
    endpoints = src.endpoint_polls(spark, folder).select("url")
    wd = new_work_dir(spark, "polls")
    for poll in range(polls_to_run):
        stream = endpoint.poll_endpoints(spark, endpoints, timeout=10.0, now=poll * endpoint.POLL_PERIOD_SECONDS)
        ingest.run_to_end(publish.start_landing(stream, f"{wd}/polls", f"{wd}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{wd}/polls")


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The current-conditions table maintained by upserts from the message stream."""
    from roadspeed.streaming import upserts

    wd = new_work_dir(spark, "current")
    q = upserts.start_current_conditions(spark, _log_stream(spark, folder), f"{wd}/table",
                                         f"{wd}/checkpoint")
    ingest.run_to_end(q)
    table = upserts.read_current(spark, f"{wd}/table")
    if table is None:
        return spark.createDataFrame([], upserts.CURRENT).drop("publish_time", "pos")
    return table.select("_region_id", "region", "_description", "current_speed", "p1", "p2",
                        "_last_updt", "reading_ts", "message_id")

"""Whole jobs over the small tables, against brute force and their own laws."""

from collections import Counter

from pyspark.sql import functions as F

from roadspeed.operators import live_stats
from roadspeed.plans import backfill, inputs, reports, streams
from roadspeed.plans.backfill import Warehouse
from roadspeed.schemas import MAIN, MAIN_COLUMNS
from roadspeed.sinks import tables
from roadspeed.streaming import ingest
from tests import brute


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*MAIN_COLUMNS).collect())


def test_live_ingest_stream_equals_reference(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{folder}/feed_messages.parquet")
    expected = brute.live_rows([bytes(r.value) for r in log.select("value").collect()])
    assert rows_of(streams.live_ingest(spark, folder)) == expected


def test_stream_in_small_batches_with_restart(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{folder}/feed_messages.parquet")
    # the log re-landed as several files, so the stream reads it in several batches
    log.repartition(4, "message_id").write.parquet(f"{workdir}/log")
    wh, ck = Warehouse(f"{workdir}/tables"), f"{workdir}/checkpoint"
    state = {"stopped": False}

    def stop_once(batch_id):
        if batch_id == 1 and not state["stopped"]:
            state["stopped"] = True
            raise streams.StopAfterWrite("stop")

    first = ingest.start_live_ingest(spark, f"{workdir}/log", wh, ck, max_files_per_trigger=1,
                                     after_write=stop_once)
    try:
        ingest.run_to_end(first)
    except RuntimeError:
        pass
    ingest.run_to_end(ingest.start_live_ingest(spark, f"{workdir}/log", wh, ck,
                                               max_files_per_trigger=1))
    expected = brute.live_rows([bytes(r.value) for r in log.select("value").collect()])
    assert rows_of(ingest.live_main_rows(spark, wh, ck)) == expected
    audit = ingest.live_table_rows(spark, wh, ck, ingest.AUDIT_TABLE,
                                   spark.read.parquet(f"{workdir}/tables/live_audit").drop("load_id").schema)
    assert audit.count() == log.count()


def test_backfill_rerun_leaves_main_unchanged(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    wh = Warehouse(f"{workdir}/tables")
    files, lines = inputs.snapshot_files(spark, folder), inputs.history_lines(spark, folder)
    # rows another writer already put in main stay untouched
    tables.ensure_table(spark, wh.main, MAIN)
    live = inputs.live_readings(spark, folder)
    tables.write_load(live, wh.main, "live-other")
    first = rows_of(backfill.traffic_backfill(spark, files, lines, wh))
    second = rows_of(backfill.traffic_backfill(spark, files, lines, wh))
    assert first == second
    main = rows_of(tables.read_table(spark, wh.main, MAIN))
    assert main == first + rows_of(live)
    assert first == rows_of(inputs.backfill_rows(spark, folder))


def test_backfill_matches_reference(spark, data_root):
    folder = f"{data_root}/sf0.001"
    staging = inputs.staging(spark, folder)
    lookup = {r._region_id: r for r in staging.select("_region_id", "region", "_description", "p1", "p2").distinct().collect()}
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/history_csv.parquet").collect()]
    ok, _ = brute.history_rows(lines)
    expected = Counter()
    for (time, rid, _bus, _nr, speed), n in ok.items():
        if rid in lookup:
            r = lookup[rid]
            expected[(speed, rid, r.region, r._description, r.p1, r.p2, time)] += n
    assert rows_of(inputs.backfill_rows(spark, folder)) == expected


def test_incremental_load_equals_backfill(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert rows_of(streams.history_incremental_load(spark, folder)) == \
        rows_of(inputs.backfill_rows(spark, folder))


def test_main_union_counts_add_up(spark, data_root):
    folder = f"{data_root}/odd"
    live = inputs.live_readings(spark, folder).count()
    hist = inputs.backfill_rows(spark, folder).count()
    assert reports.main_union(spark, folder).count() == live + hist


def test_stream_windows_equal_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r.window_start, r._region_id): (r.readings, r.usable)
           for r in streams.stream_hourly_speed(spark, folder).collect()}
    rows = inputs.live_records_all(spark, folder).collect()
    exp = Counter()
    usable = Counter()
    for r in rows:
        key = (r.publish_time.replace(minute=0, second=0, microsecond=0), r._region_id)
        exp[key] += 1
        usable[key] += r.current_speed >= 0
    assert {k: v[0] for k, v in got.items()} == dict(exp)
    assert {k: v[1] for k, v in got.items()} == dict(usable)


def test_stream_dedup_equals_batch_dedup(spark, data_root):
    folder = f"{data_root}/odd"
    a = {r.message_id for r in streams.stream_message_dedup(spark, folder).collect()}
    b = {r.message_id for r in reports.message_dedup(spark, folder).collect()}
    assert a == b


def test_current_conditions_ignore_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    recs = inputs.live_records(spark, folder)
    whole = {tuple(r) for r in live_stats.current_conditions(recs).collect()}
    shuffled = {tuple(r) for r in live_stats.current_conditions(
        recs.repartition(7).union(recs.where(F.col("message_id") % 3 == 0))).collect()}
    assert whole == shuffled


def test_partitioned_export_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    out = reports.main_partitioned_export(spark, folder)
    assert rows_of(out) == rows_of(inputs.main_rows(spark, folder))
    assert dict(out.dtypes)["_region_id"] == "bigint"


def test_current_conditions_stream_equals_batch(spark, data_root, workdir):
    from roadspeed.streaming import upserts

    folder = f"{data_root}/sf0.01"
    log = spark.read.parquet(f"{folder}/feed_messages.parquet")
    # the log re-landed as several files, newest messages first, so upserts meet old readings late
    log.orderBy(F.desc("message_id")).repartition(5, "message_id").write.parquet(f"{workdir}/log")
    stream = ingest.read_message_log(spark, f"{workdir}/log", max_files_per_trigger=1)
    ingest.run_to_end(upserts.start_current_conditions(spark, stream, f"{workdir}/t", f"{workdir}/ck"))
    got = {tuple(r) for r in upserts.read_current(spark, f"{workdir}/t").select(
        "_region_id", "region", "_description", "current_speed", "p1", "p2", "_last_updt",
        "reading_ts", "message_id").collect()}
    expected = {tuple(r) for r in reports.current_conditions(spark, folder).collect()}
    assert got == expected


def test_backfill_fails_with_nothing_written(spark, workdir):
    import json
    import os

    import pytest

    from roadspeed.operators.regions import DuplicateLookupError

    # made-up snapshot: region 5 listed twice with two spellings of its description
    rec = {"region": "X", "_region_id": "5", "_description": "a", "current_speed": "1",
           "_last_updt": "2019-07-01 00:00:00.0", "_west": "1", "_east": "2", "_south": "3",
           "_north": "4"}
    files = spark.createDataFrame(
        [("s.json", 1, None, json.dumps([rec, {**rec, "_description": "b"}]))],
        "file_name string, endpoint_id long, fetched_at timestamp, content string")
    lines = spark.createDataFrame(
        [("h.csv", 0, "TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED"),
         ("h.csv", 1, "01/31/2018 11:50:27 PM;5;12;240;25.23")],
        "file_name string, line_no long, line string")
    wh = Warehouse(f"{workdir}/tables")
    with pytest.raises(DuplicateLookupError):
        backfill.traffic_backfill(spark, files, lines, wh)
    assert not os.path.exists(f"{workdir}/tables")
    unused = lines.where("line_no = 0").unionByName(spark.createDataFrame(
        [("h.csv", 1, "01/31/2018 11:50:27 PM;6;12;240;25.23")], "file_name string, line_no long, line string"))
    assert backfill.traffic_backfill(spark, files, unused, wh).count() == 0

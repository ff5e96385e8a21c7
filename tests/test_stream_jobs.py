"""Streams over a small made-up message log return the rows written out here."""

import datetime
import json

import pytest

from roadspeed.operators import polls
from roadspeed.plans import reports, streams

START = datetime.datetime(2019, 7, 1, 10)
RECORD = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": "20", "_last_updt": "2019-07-01 10:00:00.0",
          "_west": "1", "_east": "2", "_south": "3", "_north": "4"}


@pytest.fixture()
def folder(spark, workdir):
    """Message 1 is delivered twice; 2 holds an undated record; 3 is cut off; 4 is no UTF-8."""
    later = RECORD | {"current_speed": "10", "_last_updt": "2019-07-01 10:30:00.0"}
    bodies = [(1, 0, json.dumps([RECORD, later]).encode()), (1, 0, json.dumps([RECORD, later]).encode()),
              (2, 30, json.dumps([RECORD | {"_last_updt": "soon"}, 5]).encode()), (3, 70, b"[1, "), (4, 200, b"[\xff]")]
    rows = [(i, START + datetime.timedelta(minutes=m), bytearray(v)) for i, m, v in bodies]
    spark.createDataFrame(rows, "message_id long, publish_time timestamp, value binary").coalesce(1).write.parquet(f"{workdir}/feed_messages.parquet")
    return workdir


def test_each_subscription_sees_every_delivery(spark, folder):
    found = sorted((r.subscription, r.message_id, bytes(r.value)[:2]) for r in streams.subscription_stream(spark, folder).collect())
    assert found == [(name, i, start) for name in "ab" for i, start in ((1, b"[{"), (1, b"[{"), (2, b"[{"), (3, b"[1"), (4, b"[\xff"))]


def test_sliding_windows_and_throughput(spark, folder):
    rows = streams.stream_sliding_speed(spark, folder).where("_region_id = 7").orderBy("window_start").collect()
    at = lambda minutes: START + datetime.timedelta(minutes=minutes)
    # Deliveries at minute 0 (four readings) and 30 (one) fall into windows of an hour that start every 20 minutes.
    assert [(r.window_start, r.readings) for r in rows] == [(at(-40), 4), (at(-20), 5), (at(0), 5), (at(20), 1)]
    found = {r.window_start: r for r in streams.stream_feed_throughput(spark, folder).collect()}
    assert sorted(found) == [at(0), at(20), at(60), at(200)]
    assert tuple(found[at(0)])[1:3] == (2, 1)


def test_undated_records_are_rejected_by_the_declared_ingest(spark, folder):
    assert streams.live_ingest_declared(spark, folder).count() == 4
    log = spark.read.parquet(f"{folder}/feed_messages.parquet")
    found = sorted((r.message_id, r.pos if r.pos is not None else -1, r.level, r.bad_columns) for r in streams.declared_rejects(log).collect())
    assert found == [(2, 0, "record", ["_last_updt"]), (2, 1, "element", []), (3, -1, "message", []), (4, -1, "message", [])]


def test_decoding_and_corners(spark, folder):
    found = sorted((r.message_id, r.valid, r.text and r.text[:3]) for r in reports.payload_decode(spark, folder).collect())
    assert found == [(1, True, '[{"'), (1, True, '[{"'), (2, True, '[{"'), (3, True, "[1, "[:3]), (4, False, None)]
    corners = {(r.message_id, r.pos, r.p1, r.p2) for r in reports.bbox_corners(spark, folder).collect()}
    assert corners == {(1, 0, "4, 1", "3, 2"), (1, 1, "4, 1", "3, 2"), (2, 0, "4, 1", "3, 2")}


def test_live_sequences(spark, folder):
    changes = sorted(tuple(r) for r in reports.speed_change_lag(spark, folder).collect())
    half = START + datetime.timedelta(minutes=30)
    assert changes == [(7, START, 20.0, None, None, None, None), (7, half, 10.0, START, 20.0, -10.0, 1800)]
    assert sorted(tuple(r) for r in reports.rolling_hour_speed(spark, folder).collect()) == [(7, START, 20.0, 1, 20.0), (7, half, 10.0, 2, 15.0)]
    assert [tuple(r) for r in reports.congestion_episodes(spark, folder).collect()] == [(7, half, half, 1, 10.0, 10.0)]
    assert sorted((r.current_speed, list(r)[-1]) for r in reports.reading_dedup(spark, folder).collect())[0] == (10.0, 2)


def test_messages_hold_the_bodies_bytes(spark):
    rows = [(1, "u", START, 200, 'é "x"'), (2, "u", START, 299, ""), (3, "u", START, 300, "x"), (4, "u", START, None, None)]
    table = spark.createDataFrame(rows, "poll_id long, url string, fetched_at timestamp, http_status int, body string")
    found = {r.message_id: bytes(r.value) for r in polls.poll_messages(table).collect()}
    assert found == {1: 'é "x"'.encode(), 2: b""}
    assert {r.poll_id: r.reason for r in polls.failed_fetches(table).collect()} == {3: "http_300", 4: "no_response"}

"""The chain from polls over the message log to main, with stops between writes and commits."""

import datetime
import json
import os

import pytest

from roadspeed.plans.live import LivePath
from roadspeed.schemas import AUDIT, MESSAGE_LOG
from roadspeed.sinks import tables
from roadspeed.streaming import ingest

POLLS = "poll_id long, endpoint_id long, url string, fetched_at timestamp, http_status int, body string"


def snapshot(speed, *more):
    record = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": str(speed), "_last_updt": "2019-07-01 10:00:00.0",
              "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    return json.dumps([record, *more])


def add_polls(spark, folder, rows):
    start = datetime.datetime(2019, 7, 1)
    polls = [(i, 1, "http://x", start + datetime.timedelta(minutes=20 * i), status, body) for i, status, body in rows]
    spark.createDataFrame(polls, POLLS).coalesce(1).write.mode("append").parquet(folder)


def forget_last_commit(checkpoint):
    """Leave a checkpoint as a stop just before the commit of its last batch would."""
    folder = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(folder) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_no_stop_loses_or_repeats_a_message(spark, workdir):
    archive, path = f"{workdir}/polls", LivePath(f"{workdir}/live")

    def run(**more):
        polls = spark.readStream.schema(POLLS).parquet(archive)
        for query in path.start(spark, polls, **more):
            ingest.run_to_end(query)

    def stop(batch_id):
        raise RuntimeError("stopped after the write")

    add_polls(spark, archive, [(1, 200, snapshot(10)), (2, 200, snapshot(10)), (3, 500, "busy"), (4, 200, None), (5, 200, "[1, cut")])
    with pytest.raises(ingest.StreamFailed, match="stopped after the write"):
        run(after_write=stop)
    run()
    for part in ("publish", "failures", "ingest"):
        forget_last_commit(path.checkpoint(part))
    add_polls(spark, archive, [(6, 204, snapshot(20, 2)), (7, None, None)])
    run()
    forget_last_commit(path.checkpoint("publish"))
    run()
    assert sorted(r.current_speed for r in path.readings(spark).collect()) == [10, 10, 20]
    log = spark.read.schema(MESSAGE_LOG).parquet(f"{path.root}/message_log").collect()
    assert sorted(r.message_id for r in log) == [1, 2, 5, 6]
    failed = spark.read.parquet(f"{path.root}/failed_fetches").collect()
    assert sorted((r.poll_id, r.reason) for r in failed) == [(3, "http_500"), (4, "no_body"), (7, "no_response")]
    audit = tables.read_table(spark, path.warehouse.path("live_audit"), AUDIT).collect()
    assert sorted((r.message_id, r.loaded, r.rejected) for r in audit) == [(1, 1, 0), (2, 1, 0), (5, 0, 1), (6, 1, 1)]


def test_batch_totals_equal_the_audit(spark, workdir):
    log, path = f"{workdir}/log", LivePath(f"{workdir}/live")
    wh, start = path.warehouse, datetime.datetime(2019, 7, 1)
    for i, bodies in enumerate([[snapshot(10), snapshot(20, 2, None), "cut"], ["[]"], [snapshot(10)] * 2]):
        rows = [(10 * i + k, start, bytearray(body.encode())) for k, body in enumerate(bodies)]
        spark.createDataFrame(rows, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(log)

    def run(**more):
        ingest.run_to_end(ingest.start_live_ingest(spark, log, wh, f"{workdir}/ck", max_files_per_trigger=1, **more))

    def stop(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped after the write")

    with pytest.raises(ingest.StreamFailed):
        run(after_write=stop)
    run()
    totals = ingest.live_table_rows(spark, wh, f"{workdir}/ck", ingest.TOTALS_TABLE, ingest.TOTALS).collect()
    assert sorted(tuple(r)[1:] for r in totals) == [(1, 0, 0, 0), (2, 0, 2, 0), (3, 1, 2, 2)]
    assert sorted(r.batch_id for r in totals) == [0, 1, 2]
    audit = ingest.live_table_rows(spark, wh, f"{workdir}/ck", ingest.AUDIT_TABLE, AUDIT).agg(*ingest.audit_totals()).first()
    assert tuple(audit) == tuple(map(sum, zip(*[tuple(r)[1:] for r in totals])))


def test_polled_endpoints_reach_main(spark, workdir):
    page = f"{workdir}/feed.json"
    urls = spark.createDataFrame([(f"file://{page}",), ("file:///no/such/file",)], "url string")
    path = LivePath(f"{workdir}/live")
    for speed, now in ((10, 1200), (20, 2400), (30, 2500)):
        with open(page, "w") as fh:
            fh.write(snapshot(speed))
        for query in path.start_polling(spark, urls, now=now):
            ingest.run_to_end(query)
    assert sorted(r.current_speed for r in path.readings(spark).collect()) == [10, 20]
    assert spark.read.parquet(f"{path.root}/failed_fetches").count() == 2

"""Late messages and interrupted loads give the rows of an undisturbed run."""

import datetime
import json

import pytest

from roadspeed.plans import backfill
from roadspeed.schemas import MAIN
from roadspeed.sinks import tables
from roadspeed.streaming import alerts


class KeptState:
    """Stands in for a region's state between micro-batches."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def runs_of(batches):
    """Valid runs after the micro-batches, each a list of (message id, speed)."""
    import pandas as pd

    state, valid = KeptState(), {}
    for batch in batches:
        frame = pd.DataFrame([(m, 0, m * 1200, s) for m, s in batch], columns=["message_id", "pos", "time", "current_speed"])
        for out in alerts._advance((7,), iter([frame]), state):
            for row in out.itertuples(index=False):
                valid[row.start_message_id] = (row.alert_message_id, row.run_length, row.min_speed)
    return {start: run for start, run in valid.items() if run[1] >= alerts.RUN_FOR_ALERT}


def test_late_messages_correct_the_runs():
    speeds = [5.0, 6.0, 4.0, 3.0, 30.0, 9.0, 8.0, 7.0, 25.0, 1.0, 2.0]
    log = list(enumerate(speeds, start=1))
    expected = {1: (3, 4, 3.0), 6: (8, 3, 7.0)}
    assert runs_of([log]) == expected
    assert runs_of([log[::2], log[1::2]]) == expected
    assert runs_of([[entry] for entry in reversed(log)]) == expected
    assert runs_of([log, log[:4]]) == expected


def test_old_readings_leave_the_state():
    month = 31 * 72
    log = [(m, 5.0) for m in range(1, 2 * month)]
    assert runs_of([log[:month], log[month:], [(2 * month, 5.0)]]) == {1: (3, 2 * month, 5.0)}


def test_stream_of_interleaved_files(spark, workdir):
    record = {"region": "A", "_region_id": "7", "_description": "d", "_last_updt": "2019-07-01 10:00:00.0",
              "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    from roadspeed.plans.streams import stream_congestion_alerts

    speeds = ["5", "6", "4", "30", "9", "8", "7"]
    start = datetime.datetime(2019, 7, 1)
    log = [(i, start + datetime.timedelta(hours=i), bytearray(json.dumps([record | {"current_speed": s}]).encode()))
           for i, s in enumerate(speeds, start=1)]
    rows = spark.createDataFrame(log, "message_id long, publish_time timestamp, value binary")
    rows.coalesce(1).write.parquet(f"{workdir}/feed_messages.parquet")
    found = stream_congestion_alerts(spark, workdir).collect()
    assert sorted(tuple(r) for r in found) == [(7, 1, 3, 3, 4.0), (7, 5, 7, 3, 7.0)]


def test_an_interrupted_history_load_is_replaced(spark, workdir, monkeypatch):
    region = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": "20", "_last_updt": "2019-07-01 10:00:00.0",
              "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    files = spark.createDataFrame([("s.json", 1, datetime.datetime(2019, 7, 1), json.dumps([region]))],
                                  "file_name string, endpoint_id long, fetched_at timestamp, content string")
    text = ["TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED", "07/01/2018 10:00:00 AM;7;1;2;20.5", "07/01/2018 10:20:00 AM;7;1;2;21.5"]
    lines = spark.createDataFrame([(name, i, t) for name in ("a.csv", "b.csv") for i, t in enumerate(text)],
                                  "file_name string, line_no long, line string")
    warehouse, write = backfill.Warehouse(f"{workdir}/w"), backfill._history_to_main

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(backfill, "_history_to_main", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.history_incremental_load(spark, files, lines.where("file_name = 'a.csv'"), warehouse)
    monkeypatch.setattr(backfill, "_history_to_main", write)
    assert backfill.history_incremental_load(spark, files, lines, warehouse)
    assert backfill.history_incremental_load(spark, files, lines, warehouse) is None
    assert tables.read_table(spark, warehouse.main, MAIN).count() == 4
    assert backfill.backfilled_main(spark, warehouse).count() == 4

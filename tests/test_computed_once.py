"""Rows that are costly to make are made once, whatever is done with them afterwards."""

import datetime
import json

from pyspark.sql import functions as F

from roadspeed.operators import feed
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.plans import backfill, inputs, reports
from roadspeed.schemas import AUDIT, HISTORY, MAIN, MAIN_COLUMNS, REJECTS
from roadspeed.sinks import export, tables
from roadspeed.sources import history as hist
from roadspeed.streaming import ingest


def counted(spark, rows, schema):
    """A table, and how many of its rows were computed so far."""
    made = spark.sparkContext.accumulator(0)

    def count(row):
        made.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), schema), made


def test_a_side_too_large_to_broadcast_is_computed_once(spark):
    side, made = counted(spark, [(i, str(i)) for i in range(20)], "id long, name string")
    joined = spark.range(30).join(bounded_broadcast(side, max_rows=5), "id", "left")
    assert {(r.id, r.name) for r in joined.collect()} == {(i, str(i) if i < 20 else None) for i in range(30)}
    assert made.value == 20


def test_replaced_loads_are_computed_once(spark, workdir):
    path = f"{workdir}/table"
    first, _ = counted(spark, [(1, "a"), (2, "b"), (3, "c")], "n long, load_id string")
    tables.replace_loads(first, path, {"a", "b", "c"})
    # Load b has no rows any more, c is not replaced, d is new.
    again, made = counted(spark, [(4, "a"), (5, "a"), (6, "d")], "n long, load_id string")
    tables.replace_loads(again, path, {"a", "b", "d"})
    assert sorted(spark.read.parquet(path).select("n", "load_id").collect()) == [(3, "c"), (4, "a"), (5, "a"), (6, "d")]
    assert made.value == 3


def test_exported_rows_are_computed_once(spark, workdir):
    days = [datetime.datetime(2018, 1, 1 + i % 3) if i % 4 else None for i in range(24)]
    rows = [(1.5, i, "r", "d", "p", "q", str(day), "live" if i % 2 else "history", day) for i, day in enumerate(days)]
    main, made = counted(spark, rows, ", ".join(
        f"{c} {t}" for c, t in zip(MAIN_COLUMNS, ["double", "long", *["string"] * 5])) + ", source string, reading_ts timestamp_ntz")
    export.export_main(main, f"{workdir}/export")
    back = export.read_export(spark, f"{workdir}/export")
    expected = main.select(*MAIN_COLUMNS, "source", F.to_date("reading_ts").alias("day"))
    assert made.value == 24
    assert sorted(map(str, back.collect())) == sorted(map(str, expected.collect()))


def test_rows_of_catalog_tables_are_computed_once(spark, workdir, monkeypatch):
    # Made-up rows: two regions in history, of which the lookup knows one, and one message without readings.
    history, parsed_lines = counted(spark, [(f"01/0{1 + i}/2018 01:00:00 AM", 7 + i % 2, 1, 2, 20.5) for i in range(6)], HISTORY)
    staging, parsed_records = counted(spark, [(float(i), 7, "A", "d", "1, 2", "3, 4", "t") for i in range(4)], MAIN)
    spark.createDataFrame([(1, datetime.datetime(2019, 7, 1), b"[]")], "message_id long, publish_time timestamp, value binary") \
        .write.parquet(f"{workdir}/feed_messages.parquet")
    monkeypatch.setattr(inputs, "history", lambda *_: history)
    monkeypatch.setattr(inputs, "staging", lambda *_: staging)
    found = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
             for r in reports.catalog_tables(spark, workdir, "computed_once").collect()}
    assert found["history", "TIME"] == (6, 0, 6) and found["history", "region"] == (6, 3, 1)
    assert found["main", "_last_updt"] == (3, 0, 3) and found["staging", "current_speed"] == (4, 0, 4)
    assert (parsed_lines.value, parsed_records.value) == (6, 4)


def test_headers_of_history_files_are_looked_up_once(spark, workdir, monkeypatch):
    with open(f"{workdir}/a.csv", "w") as file:
        file.write("TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED\n01/01/2018 01:00:00 AM;7;1;2;20.5\nx;7\n")
    looked_up, headers = [], hist.file_headers
    monkeypatch.setattr(hist, "file_headers", lambda lines: looked_up.append(1) or headers(lines))
    wh = backfill.Warehouse(f"{workdir}/tables")
    assert [r.SPEED for r in backfill.history_files_load(spark, f"{workdir}/a.csv", wh).collect()] == [20.5]
    rejects = tables.read_table(spark, wh.rejects("history_lines"), backfill.HISTORY_REJECTS)
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(2, "field_count")]
    assert len(looked_up) == 1


def test_only_messages_with_rejects_are_parsed_for_the_quarantine(spark, workdir, monkeypatch):
    # Made-up messages: sound, delivered twice, partly sound, missing, empty, broken, and one id with two payloads.
    sound = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": "20", "_last_updt": "t",
             "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    payloads = [(1, [sound]), (2, [sound, sound]), (2, [sound, sound]), (3, [sound, sound | {"_west": None}, 5]), (5, []), (7, [sound]), (7, [{}])]
    rows = [(i, bytearray(json.dumps(value).encode())) for i, value in payloads] + [(4, None), (6, bytearray(b"[{"))]
    batch = spark.createDataFrame([(i, datetime.datetime(2019, 7, 1), value) for i, value in rows], "message_id long, publish_time timestamp, value binary")
    expected = [feed.accepted_readings(batch), feed.record_rejects(batch), feed.message_audit(batch).select(*AUDIT.fieldNames())]
    expected = [sorted(map(str, df.collect())) for df in expected]

    searched, rejects = [], feed.record_rejects
    monkeypatch.setattr(feed, "record_rejects", lambda messages: searched.extend(r.message_id for r in messages.collect()) or rejects(messages))
    wh = backfill.Warehouse(f"{workdir}/tables")
    ingest.IngestBatchWriter(wh, f"{workdir}/checkpoint")(batch, 0)
    written = [(wh.main, MAIN), (wh.rejects(ingest.REJECT_TABLE), REJECTS), (wh.path(ingest.AUDIT_TABLE), AUDIT)]
    assert [sorted(map(str, tables.read_table(spark, path, schema).collect())) for path, schema in written] == expected
    assert sorted(searched) == [3, 4, 6, 7]


def test_an_incremental_load_parses_snapshots_once_and_reads_lines_once_for_their_files(spark, workdir):
    # Made-up snapshot and lines: region 8 is unknown, c.csv holds no sound line, and a line comes twice.
    region = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": "20", "_last_updt": "t",
              "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    files, parsed = counted(spark, [("s.json", json.dumps([region])), ("t.json", "{")], "file_name string, content string")
    header = "TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED"
    texts = {"a.csv": [header, "x;7;1;2;20.5", "x;7;1;2;20.5", "x;8;1;2;1.5"], "b.csv": [header, "y;7;1;2;21.5"], "c.csv": [header, "z"]}
    lines, read = counted(spark, [(f, i, t) for f, rows in texts.items() for i, t in enumerate(rows)], "file_name string, line_no long, line string")
    wh = backfill.Warehouse(f"{workdir}/tables")
    assert len(backfill.history_incremental_load(spark, files, lines, wh)) == 3
    assert sorted((r._last_updt, r.current_speed) for r in backfill.backfilled_main(spark, wh).collect()) == [("x", 20.5), ("x", 20.5), ("y", 21.5)]
    assert parsed.value == 2
    # Read for the files' names, their headers, the rejects and the accepted rows.
    assert read.value == 4 * 8
    assert backfill.history_incremental_load(spark, files, lines, wh) is None
    assert parsed.value == 2 and read.value == 5 * 8

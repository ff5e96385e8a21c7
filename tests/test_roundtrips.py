"""Round trips and stateful streams against brute force."""

import json
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.operators import feed
from roadspeed.plans import inputs, reports, streams
from roadspeed.schemas import MAIN, MAIN_COLUMNS
from roadspeed.sinks import tables
from tests import brute


def test_serialized_documents_parse_back(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = reports.payload_serialize(spark, folder).collect()
    files = {r.file_name: r.content for r in spark.read.parquet(f"{folder}/snapshot_files.parquet").collect()}
    keys = ["region", "_region_id", "_description", "current_speed", "_last_updt", "p1", "p2"]
    for d in docs:
        parsed = json.loads(d.document)
        assert len(parsed) == d.records
        expected = [
            {"region": e["region"], "_region_id": e["_region_id"], "_description": e["_description"],
             "current_speed": e["current_speed"], "_last_updt": e["_last_updt"],
             "p1": e["_north"] + ", " + e["_west"], "p2": e["_south"] + ", " + e["_east"]}
            for e in json.loads(files[d.file_name]) if brute.record_ok(e)]
        assert [{k: p[k] for k in keys} for p in parsed] == expected


def test_ndjson_writes_nulls_and_reads_back(spark, workdir):
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in MAIN.fields])
    df = spark.createDataFrame([(1.5, 1, "a", "b", None, "q", "t"), (1.5, 1, "a", "b", None, "q", "t")], schema)
    tables.write_ndjson(df, f"{workdir}/out")
    lines = [ln for ln in spark.read.text(f"{workdir}/out").collect()]
    assert len(lines) == 2 and all('"p1":null' in r.value for r in lines)
    back = tables.read_ndjson(spark, f"{workdir}/out", MAIN)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_congestion_alerts_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r._region_id, r.start_message_id): (r.alert_message_id, r.run_length, r.min_speed)
           for r in streams.stream_congestion_alerts(spark, folder).collect()}
    msgs = feed.distinct_messages(inputs.message_log(spark, folder)).drop("copies")
    rows = (feed.accepted_readings(msgs, extra=["message_id", "pos"])
            .where(F.col("current_speed") >= 0)
            .orderBy("_region_id", "message_id", "pos").collect())
    expected, runs = {}, {}
    for r in rows:
        run = runs.setdefault(r._region_id, [])
        if r.current_speed < 10:
            run.append(r)
        else:
            runs[r._region_id] = []
            run = None
        if run is not None and len(run) >= 3:
            expected[(r._region_id, run[0].message_id)] = (
                run[2].message_id, len(run), min(x.current_speed for x in run))
    assert got == expected


def test_main_columns_never_swap(spark, data_root):
    out = reports.traffic_backfill(spark, f"{data_root}/sf0.001")
    assert out.columns == MAIN_COLUMNS
    lookup = {(r._region_id, r.region, r._description) for r in inputs.lookup(spark, f"{data_root}/sf0.001").collect()}
    seen = {(r._region_id, r.region, r._description) for r in out.select("_region_id", "region", "_description").distinct().collect()}
    assert seen <= lookup


def test_snapshot_files_read_whole_whatever_the_layout(spark, workdir):
    from roadspeed.sources import snapshots

    # made-up snapshot records for the test
    recs = [{"region": "Harbor", "_region_id": "1", "_description": "Pier", "current_speed": "27.50",
             "_last_updt": "2020-01-05 10:20:30.0", "_west": "-87.70", "_east": "-87.65",
             "_south": "41.90", "_north": "42.00", "_remarks": ""},
            {"region": "Côte", "_region_id": "2", "_description": "5th", "current_speed": "0",
             "_last_updt": "2020-01-05 10:20:31.0", "_west": "-87.80", "_east": "-87.70",
             "_south": "41.80", "_north": None}]
    with open(f"{workdir}/compact.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(recs, separators=(",", ":")))
    with open(f"{workdir}/pretty.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(recs, indent=2, ensure_ascii=True))
    files = snapshots.read_snapshot_files(spark, [f"{workdir}/compact.json", f"{workdir}/pretty.json"])
    rows = snapshots.staging_rows(files, keep_position=True).collect()
    assert len(rows) == 2
    assert {r.file_name.rsplit("/", 1)[-1] for r in rows} == {"compact.json", "pretty.json"}
    assert {(r.p1, r.p2, r.current_speed) for r in rows} == {("42.00, -87.70", "41.90, -87.65", 27.5)}
    rejects = snapshots.staging_rejects(files).collect()
    assert sorted(r.bad_columns for r in rejects) == [["_north"], ["_north"]]

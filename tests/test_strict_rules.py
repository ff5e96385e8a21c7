"""Rules at the edge of what is accepted: trailing text, times, reruns, odd edges, constant profiles."""

import datetime
import json

from pyspark.sql import functions as F

from roadspeed.functions.payloads import strict_array
from roadspeed.functions.times import parse_history_time, parse_live_time
from roadspeed.operators import feed
from roadspeed.operators.models import standardized
from roadspeed.plans.streams import declared_records
from roadspeed.sinks import tables


def test_only_one_whole_array_is_accepted(spark):
    good = ["[]", " [1, 2]\n", '[{"a": "]["}]', "[[1], [2]]"]
    bad = ['[{"a":"1"}][{"a":"2"}]', "[1],[2]", "[1] x ]", "[1]]", '[1],"b":[2]', "[1]],[[2]", "[1]}, {]", "['a']", "[1", "null", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    accepted = [r["text"] for r in rows.where(strict_array(F.col("text")).isNotNull()).collect()]
    assert accepted == good


def test_repeated_keys_load_with_their_last_value(spark):
    record = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": "20", "_last_updt": "2019-07-01 10:00:00.0",
              "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    text = json.dumps(record)
    repeated = text[:-1] + ', "region": "B", "region": "C"}'
    # The last value counts, so this record ends with an edge that is no text.
    bad_edge = text[:-1] + ', "_north": 4}'
    payloads = [f'[{repeated}, {bad_edge}, 2, null, "text"]', f'[{text[:-1]}, "_note": {{"a": 1, "a": 2}}}}]', f"[{repeated}] x"]
    log = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "message_id long, value binary")
    audit = {row.message_id: tuple(row)[1:] for row in feed.message_audit(log).collect()}
    assert audit == {0: (True, 1, 4), 1: (True, 1, 0), 2: (False, 0, 1)}
    assert [row.region for row in feed.accepted_readings(log.where("message_id = 0")).collect()] == ["C"]
    rejects = feed.record_rejects(log.where("message_id = 0")).orderBy("pos").collect()
    assert [(row.pos, row.level, row.bad_columns) for row in rejects] == [
        (1, "record", ["_north"]), (2, "element", []), (3, "element", []), (4, "element", [])]


def test_arrays_beyond_one_variant_load(spark):
    million = F.array_join(F.array_repeat(F.repeat(F.lit("x"), 1_000_000), 135), '","')
    row = spark.range(1).select(F.concat(F.lit('["'), million, F.lit('"]')).alias("text"))
    assert row.select(F.size(strict_array(F.col("text")))).first()[0] == 135
    assert row.select(strict_array(F.concat("text", F.lit("]")))).first()[0] is None


def test_seconds_do_not_spill_into_the_next_minute(spark):
    live = ["2019-07-01 10:00:59.9999999", "2019-07-01 10:00:60", "2019-07-01 10:00:05.5"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in live], "t string").select(parse_live_time(F.col("t"))).collect()]
    assert found == [datetime.datetime(2019, 7, 1, 10, 0, 59, 999999), None, datetime.datetime(2019, 7, 1, 10, 0, 5, 500000)]
    history = spark.createDataFrame([("07/01/2018 10:00:60 AM",)], "t string").select(parse_history_time(F.col("t")))
    assert history.first()[0] is None


def test_a_rerun_without_rows_leaves_none(spark, workdir):
    rows = spark.createDataFrame([(1,)], "x int")
    for load, df in (("a", rows), ("b", rows), ("a", rows.where("false"))):
        tables.write_load(df, f"{workdir}/t", load)
    left = tables.read_table(spark, f"{workdir}/t", rows.schema, keep_load_id=True).collect()
    assert [tuple(r) for r in left] == [(1, "b")]


def test_declared_records_keep_odd_edges(spark):
    record = {"region": "A", "_region_id": "1", "_description": "d", "current_speed": "20", "_last_updt": "2019-07-01 10:00:00.0",
              "_west": " 42.0", "_east": "west", "_south": "1", "_north": "2"}
    payload = bytearray(json.dumps([record, record | {"_last_updt": "soon"}]).encode())
    log = spark.createDataFrame([(1, datetime.datetime(2019, 7, 1), payload)], "message_id long, publish_time timestamp, value binary")
    found = declared_records(log).collect()
    assert [(r["_west"], r["_east"], r["_south"]) for r in found] == [(42.0, None, 1.0)]


def test_constant_profiles_have_no_correlation(spark):
    rows = [(1, [0.1] * 24), (2, [23.7] * 24), (3, [float(h) for h in range(24)])]
    kept = standardized(spark.createDataFrame(rows, "_REGION_ID long, profile array<double>"))
    assert [r["_REGION_ID"] for r in kept.collect()] == [3]

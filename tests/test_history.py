"""History lines: header normalization, field rules, rejects."""

from collections import Counter

from roadspeed.operators import history_stats
from roadspeed.sources import history as hist
from tests import brute

LINES = [
    ("a.csv", 0, "\ufeffTIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED\r"),
    ("a.csv", 1, "01/31/2018 11:50:27 PM;1;12;240;25.23\r"),
    ("a.csv", 2, "01/31/2018 11:50:27 PM;1;12;240;25.23\r"),      # repeated line
    ("a.csv", 3, "01/31/2018 11:50:27 PM;2;0;0;0\r"),
    ("a.csv", 4, "01/31/2018 11:50:27 PM;2;0;0;-1\r"),
    ("a.csv", 5, "02/01/2018 01:00:00 AM;3;10;1,234;20\r"),        # digit grouping
    ("a.csv", 6, "02/01/2018 01:00:00 AM;3;10;NA;20\r"),
    ("a.csv", 7, "02/01/2018 01:00:00 AM;3;10;100\r"),             # four fields
    ("a.csv", 8, "02/01/2018 01:00:00 AM;3;10;100;20;0\r"),        # six fields
    ("a.csv", 9, ";3;10;100;20\r"),                                # empty time
    ("a.csv", 10, "\r"),                                           # empty line
    ("b.csv", 0, "\ufeffTIME,REGION_ID,BUS COUNT,NUMBER OF READS,SPEED"),
    ("b.csv", 1, "06/05/2015 10:30:50 PM,35,15,600,21.07"),
    ("b.csv", 2, "06/05/2015 10:30:50 PM,35,15,600,"),
    ("c.csv", 0, "TIME;_REGION_ID;BUS_COUNT;NR;SPEED"),
    ("c.csv", 1, "11/07/2017 12:24:52 PM;7.0;17;1020;3"),
    ("c.csv", 2, "11/07/2017 12:24:52 PM;7;17;1020;3.50"),
]
SCHEMA = "file_name string, line_no bigint, line string"


def test_header_normalize_is_idempotent(spark):
    heads = {r.file_name: (r.delimiter, r.names)
             for r in hist.file_headers(spark.createDataFrame(LINES, SCHEMA)).collect()}
    expected = ["TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED"]
    assert heads["a.csv"] == (";", expected)
    assert heads["b.csv"] == (",", expected)
    assert heads["c.csv"] == (";", expected)


def test_rows_match_reference(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    got = Counter(tuple(r) for r in hist.history_rows(df).collect())
    ok, bad = brute.history_rows(LINES)
    assert got == ok
    assert got[("01/31/2018 11:50:27 PM", 1, 12, 240, 25.23)] == 2
    rejected = {(r.file_name, r.line_no) for r in hist.history_rejects(df).collect()}
    assert rejected == set(bad)


def test_reject_reasons(spark):
    rej = {(r.file_name, r.line_no): (r.n_fields, r.bad_fields)
           for r in hist.history_rejects(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert rej[("a.csv", 5)] == (5, ["NR"])
    assert rej[("a.csv", 6)] == (5, ["NR"])
    assert rej[("a.csv", 7)] == (4, [])
    assert rej[("a.csv", 8)] == (6, [])
    assert rej[("a.csv", 9)] == (5, ["TIME"])
    assert rej[("b.csv", 2)] == (5, ["SPEED"])
    assert rej[("c.csv", 1)] == (5, ["_REGION_ID"])
    assert ("a.csv", 10) not in rej


def test_table_matches_reference(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/history_csv.parquet")
    got = Counter(tuple(r) for r in hist.history_rows(lines).collect())
    ok, _ = brute.history_rows([tuple(r) for r in lines.collect()])
    assert got == ok


def test_lines_are_parsed_once(spark):
    """However many columns and filters use a line's fields and time, each is worked out in one place."""
    rows = history_stats.hourly_speed_profile(hist.history_rows(spark.createDataFrame(LINES, SCHEMA)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2     # one for each delimiter
    assert plan.count("try_make_timestamp") + plan.count("make_timestamp_ntz") <= 2

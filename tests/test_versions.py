"""Region attributes over time, and history enriched with those of each reading's own day."""

import datetime
import json
from collections import Counter

import pytest

from roadspeed.operators import versions
from roadspeed.operators.versions import attributes_by_day, lookup_versions
from roadspeed.plans import backfill, reports
from roadspeed.schemas import MAIN
from roadspeed.sinks import tables

REGISTER = "entry_id long, valid_from date, _region_id long, region string, _description string, p1 string, p2 string"
LINES = "file_name string, line_no long, line string"


def day(text):
    return datetime.date.fromisoformat(text)


# Made-up entries: restated, corrected, returning, incomplete and recorded late.
ENTRIES = [
    (1, day("2015-01-10"), 7, "A", "old", "1, 2", "3, 4"),
    (2, day("2015-06-01"), 7, "A", "old", "1, 2", "3, 4"),
    (3, day("2016-02-29"), 7, "A", "wrong", "1, 2", "3, 4"),
    (5, day("2016-02-29"), 7, "A", "New", "1, 2", "3, 4"),
    (4, day("2017-01-01"), 7, "A", "old", "1, 2", "3, 4"),
    (6, day("2017-03-01"), 7, "A", "old", None, "3, 4"),
    (7, day("2017-04-01"), 7, "A", "old", None, "3, 4"),
    (8, day("2017-05-01"), 7, "A", "", "1, 2", "3, 4"),
    (9, day("2016-01-01"), 8, "B", "only", "1, 2", "3, 4"),
]


def test_versions_neither_overlap_nor_leave_gaps(spark):
    found = lookup_versions(spark.createDataFrame(ENTRIES, REGISTER)).orderBy("_region_id", "valid_from").collect()
    assert [(r._region_id, r._description, r.p1, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in found] == [
        (7, "old", "1, 2", "2015-01-10", "2016-02-29"), (7, "New", "1, 2", "2016-02-29", "2017-01-01"),
        (7, "old", "1, 2", "2017-01-01", "2017-03-01"), (7, "old", None, "2017-03-01", "2017-05-01"),
        (7, "", "1, 2", "2017-05-01", None), (8, "only", "1, 2", "2016-01-01", None)]
    assert lookup_versions(spark.createDataFrame([], REGISTER)).count() == 0


def attributes_on(entries, region, date):
    stated = {}
    for entry in sorted(entries):
        if entry[2] == region:
            stated[entry[1]] = entry[3:]
    before = [d for d in stated if d <= date]
    return stated[max(before)] if before else (None,) * 4


def test_readings_take_the_attributes_of_their_day(spark):
    start, rows = day("2014-12-01"), []
    for i in range(0, 1300, 3):
        rows += [((start + datetime.timedelta(days=i)).strftime("%m/%d/%Y 11:59:59 PM"), region, 1, 1, float(i)) for region in (7, 8, 9)]
    rows.append(("no time", 7, 1, 1, 0.5))
    history = spark.createDataFrame(rows, "TIME string, _REGION_ID long, BUS_COUNT long, NR long, SPEED double")

    def enriched(entries):
        found = attributes_by_day(history, lookup_versions(spark.createDataFrame(entries, REGISTER)))
        return {(r.TIME, r._REGION_ID): (r.region, r._description, r.p1, r.p2) for r in found.collect()}

    def expected(entries):
        return {(t, r): attributes_on(entries, r, datetime.datetime.strptime(t[:10], "%m/%d/%Y").date()) if t[0] != "n" else (None,) * 4
                for t, r, *_ in rows}

    before = enriched(ENTRIES)
    assert before == expected(ENTRIES)
    changed = [e if e[0] != 5 else (*e[:4], "newer", *e[5:]) for e in ENTRIES]
    after = enriched(changed)
    assert after == expected(changed)
    days = {datetime.datetime.strptime(t[:10], "%m/%d/%Y").date() for (t, r), v in after.items() if v != before[t, r]}
    assert min(days) >= day("2016-02-29") and max(days) < day("2017-01-01") and len(days) == 102
    assert set(enriched([]).values()) == {(None,) * 4}


@pytest.fixture()
def sources(spark):
    region = {"region": "A", "_region_id": "7", "_description": "today", "current_speed": "20", "_last_updt": "2019-07-01 10:00:00.0",
              "_west": "1", "_east": "2", "_south": "3", "_north": "4"}
    files = spark.createDataFrame([("s.json", 1, datetime.datetime(2019, 7, 1), json.dumps([region]))],
                                  "file_name string, endpoint_id long, fetched_at timestamp, content string")
    text = {"a.csv": ["TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED", "07/01/2016 10:00:00 AM;7;1;2;20.5", "07/01/2016 10:00:00 AM;8;1;2;21.5"],
            "b.csv": ["TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED", "07/01/2018 10:00:00 AM;7;1;2;22.5", "07/01/2018 10:00:00 AM;7;1;2;22.5", "x"],
            "c.csv": ["TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED", "07/01/2013 10:00:00 AM;7;1;2;23.5"]}
    return files, spark.createDataFrame([(name, i, t) for name, found in text.items() for i, t in enumerate(found)], LINES)


def test_each_line_stands_in_main_once_whichever_backfill_ran(spark, workdir, sources):
    files, lines = sources
    register, wh = spark.createDataFrame(ENTRIES, REGISTER), backfill.Warehouse(f"{workdir}/w")

    def main():
        return Counter((r.current_speed, r._description) for r in tables.read_table(spark, wh.main, MAIN).collect())

    live = spark.createDataFrame([(9.0, 7, "A", "live", "1, 2", "3, 4", "2019-07-01 10:00:00")], MAIN)
    tables.write_load(live, wh.main, "live-x")
    undated = Counter({(9.0, "live"): 1, (20.5, "today"): 1, (22.5, "today"): 2, (23.5, "today"): 1})
    dated = Counter({(9.0, "live"): 1, (20.5, "New"): 1, (21.5, "only"): 1, (22.5, ""): 2})
    backfill.history_incremental_load(spark, files, lines.where("file_name = 'a.csv'"), wh)
    assert main() == Counter({(9.0, "live"): 1, (20.5, "today"): 1})
    backfill.traffic_backfill(spark, files, lines, wh)
    assert main() == undated
    assert backfill.history_incremental_load(spark, files, lines, wh) is None
    assert backfill.dated_backfill(spark, register, lines, wh).count() == 4
    assert main() == dated
    rejects = tables.read_table(spark, wh.rejects("history_rows"), backfill.MAIN_REJECTS)
    assert [(r.current_speed, r.reason) for r in rejects.collect()] == [(23.5, "region_unknown")]
    assert tables.read_table(spark, wh.rejects("history_lines"), backfill.HISTORY_REJECTS).count() == 1
    backfill.traffic_backfill(spark, files, lines, wh)
    assert main() == undated


def test_dated_backfill_keeps_or_quarantines_every_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    entries = [tuple(r) for r in spark.read.parquet(f"{folder}/region_master.parquet").select(*REGISTER.replace(",", "").split()[::2]).collect()]
    expected = Counter()
    for r in reports.history_load(spark, folder).collect():
        found = attributes_on(entries, r._REGION_ID, datetime.datetime.strptime(r.TIME[:10], "%m/%d/%Y").date())
        if None not in found:
            expected[(r.SPEED, r._REGION_ID, *found, r.TIME)] += 1
    assert Counter(tuple(r) for r in reports.history_backfill_dated(spark, folder).collect()) == expected


def test_versions_travel_as_one_row_per_region(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(versions, "bounded_broadcast", lambda small: sent.append(small.count()) or small)
    history = spark.createDataFrame([("07/01/2016 10:00:00 AM", 7)], "TIME string, _REGION_ID long")
    assert [r._description for r in attributes_by_day(history, lookup_versions(spark.createDataFrame(ENTRIES, REGISTER))).collect()] == ["New"]
    assert sent == [2]

"""Lookup, enrichment as an UPDATE, and alignment to main."""

import pytest

from roadspeed.operators import regions
from roadspeed.schemas import HISTORY, LOOKUP, MAIN_COLUMNS


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def lookup(spark, rows):
    return spark.createDataFrame(rows, LOOKUP)


def test_lookup_keeps_each_spelling(spark):
    staging = spark.createDataFrame(
        [(1.0, 1, "Harbor", "Pier to 5th", "a", "b", "t1"),
         (2.0, 1, "Harbor", "Pier to 5th", "a", "b", "t2"),
         (3.0, 1, "Harbor", "Pier to 5th ", "a", "b", "t3")],
        "current_speed double, _region_id long, region string, _description string, "
        "p1 string, p2 string, _last_updt string")
    assert regions.region_lookup(staging).count() == 2


def test_enrich_is_an_update(spark):
    h = regions.widen_history(history(spark, [("t", 1, 1, 1, 1.0), ("t", 2, 1, 1, 2.0),
                                              ("t", 9, 1, 1, 3.0)]))
    lk = lookup(spark, [(1, "Harbor", "Pier", "42.00, -87.70", "41.90, -87.65"),
                        (2, "Cote", "5th", None, None),
                        (5, "X", "a", "p", "q"), (5, "X", "b", "p", "q")])
    out = {r._REGION_ID: r for r in regions.enrich_history(h, lk).collect()}
    assert len(out) == 3
    assert (out[1].region, out[1]._description, out[1].p1) == ("Harbor", "Pier", "42.00, -87.70")
    assert out[2].region == "Cote" and out[2].p1 is None
    assert out[9].region is None and out[9].p1 is None
    aligned = regions.align_history(regions.enrich_history(h, lk))
    assert aligned.columns == MAIN_COLUMNS
    assert regions.main_ready(aligned).count() == 1
    assert {r.reason for r in regions.main_quarantine(aligned).collect()} == {"region_unknown"}


def test_used_duplicate_fails(spark):
    h = regions.widen_history(history(spark, [("t", 5, 1, 1, 1.0)]))
    lk = lookup(spark, [(5, "X", "a", "p", "q"), (5, "X", "b", "p", "q")])
    with pytest.raises(regions.DuplicateLookupError):
        regions.enrich_history(h, lk)
    with pytest.raises(Exception, match="more than one lookup row"):
        regions.main_ready(regions.align_history(regions.enrich_history(h, lk, check="inline"))).count()
    unused = regions.widen_history(history(spark, [("t", 6, 1, 1, 1.0)]))
    assert regions.main_ready(regions.align_history(
        regions.enrich_history(unused, lk, check="inline"))).count() == 0
    assert regions.enrich_history(unused, lk, check="inline").count() == 1
    conflicts = regions.lookup_conflicts(lk, history(spark, [("t", 5, 1, 1, 1.0)])).collect()
    assert [(r._region_id, r.lookup_rows, r.descriptions, r.history_rows, r.blocking)
            for r in conflicts] == [(5, 2, ["a", "b"], 1, True)]


def test_the_smallest_used_duplicate_is_named(spark):
    """All of history is looked through, not just the part where a duplicate is met first."""
    lk = lookup(spark, [(i, "X", d, "p", "q") for i in (5, 9) for d in "ab"])
    rows = history(spark, [("t", i, 1, 1, 1.0) for i in (9, 7, 7, 5)]).coalesce(1)
    with pytest.raises(regions.DuplicateLookupError, match="region id 5 "):
        regions.assert_no_used_duplicates(lk, rows)


def test_bbox_numeric(spark):
    lk = lookup(spark, [(1, "Harbor", "Pier", "42.00, -87.70", "41.90, -87.65"),
                        (2, "Cote", "5th", None, "41.8, -87.7"),
                        (3, "Bad", "x", "north, west", "1, 2")])
    rows = regions.bbox_numeric(lk).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.north, r.west, r.south, r.east) == (42.0, -87.7, 41.9, -87.65)
    assert abs(r.center_lat - 41.95) < 1e-12 and abs(r.width_deg - 0.05) < 1e-9

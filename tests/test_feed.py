"""Live feed parsing: messages, elements, records, audit and rejects.

All payloads here are made up for the tests.
"""

from collections import Counter

from pyspark.sql import functions as F

from roadspeed.operators import feed
from roadspeed.schemas import MESSAGE_LOG
from tests import brute

GOOD = ('{"region": "Harbor", "_region_id": "1", "_description": "Pier to 5th", '
        '"current_speed": "27.50", "_last_updt": "2020-01-05 10:20:30.0", '
        '"_west": "-87.70", "_east": "-87.65", "_south": "41.90", "_north": "42.00"}')
GOOD2 = ('{"region": "C\\u00f4te", "_region_id": "2", "_description": "5th to 9th", '
         '"current_speed": "0", "_last_updt": "2020-01-05 10:20:31.0", '
         '"_west": "-87.80", "_east": "-87.70", "_south": "41.80", "_north": "41.90"}')


def rec(**changes):
    base = {"region": " Glenview  ", "_region_id": "4", "_description": "Kiln Rd",
            "current_speed": "12.5", "_last_updt": "2019-07-06 12:54:47.0",
            "_west": "-74.26", "_east": "-74.15", "_south": "46.10", "_north": "46.15"}
    for k, v in changes.items():
        if v is ...:
            base.pop(k)
        else:
            base[k] = v
    import json
    return json.dumps(base)


PAYLOADS = [
    (1, ("[" + GOOD + ", " + GOOD2 + "]").encode()),
    (1, ("[" + GOOD + ", " + GOOD2 + "]").encode()),           # redelivered copy
    (2, bytes([0xFF, 0x41])),                                   # not UTF-8
    (3, b'[{"region": "x"'),                                    # truncated
    (4, b""),                                                   # empty
    (5, b"null"),
    (6, b"[{'region': 'x'}]"),                                  # single quotes
    (7, b'{"error": true}'),                                    # an object, not an array
    (8, b"[]"),
    (9, ("[" + GOOD + ", 2, null]").encode()),                  # non-object elements
    (10, ("[" + ", ".join([
        rec(_north=45.98),                 # edge sent as a number
        rec(_east=None),                   # null edge
        rec(_description=...),             # missing description
        rec(current_speed="fast"),
        rec(current_speed=""),
        rec(_region_id="7.0"),
        rec(current_speed="-1", _note="extra key"),
        rec(current_speed="0"),
    ]) + "]").encode()),
    (11, "\ufeff[]".encode()),                                  # byte-order mark
]


def log_df(spark):
    return spark.createDataFrame(
        [(mid, None, payload) for mid, payload in PAYLOADS], MESSAGE_LOG)


def test_accepted_readings_match_reference(spark):
    rows = feed.accepted_readings(log_df(spark)).collect()
    got = Counter(tuple(r) for r in rows)
    assert got == brute.live_rows([p for _, p in PAYLOADS])
    # the snapshot delivered twice contributes twice
    assert got[(27.5, 1, "Harbor", "Pier to 5th", "42.00, -87.70", "41.90, -87.65",
                "2020-01-05 10:20:30.0")] == 3
    assert got[(0.0, 2, "Côte", "5th to 9th", "41.90, -87.80", "41.80, -87.70",
                "2020-01-05 10:20:31.0")] == 2


def test_trailing_zeros_spaces_and_negative_speed_kept(spark):
    rows = feed.accepted_readings(log_df(spark).where("message_id = 10")).collect()
    speeds = sorted(r.current_speed for r in rows)
    assert speeds == [-1.0, 0.0]
    assert {r.region for r in rows} == {" Glenview  "}
    assert {r.p1 for r in rows} == {"46.15, -74.26"}


def test_audit_counts(spark):
    msgs = feed.distinct_messages(log_df(spark))
    audit = {r.message_id: (r.message_ok, r.loaded, r.rejected, r.copies)
             for r in feed.message_audit(msgs).collect()}
    assert audit[1] == (True, 2, 0, 2)
    for mid in (2, 3, 4, 5, 6, 7, 11):
        assert audit[mid] == (False, 0, 1, 1), mid
    assert audit[8] == (True, 0, 0, 1)
    assert audit[9] == (True, 1, 2, 1)
    assert audit[10] == (True, 2, 6, 1)


def test_rejects_name_the_columns(spark):
    msgs = feed.distinct_messages(log_df(spark)).drop("copies")
    rej = feed.record_rejects(msgs).collect()
    by_key = {(r.message_id, r.pos): r for r in rej}
    assert by_key[(2, None)].level == "message"
    assert by_key[(2, None)].raw == "�A"
    assert by_key[(9, 1)].level == "element" and by_key[(9, 1)].raw == "2"
    assert by_key[(9, 2)].level == "element" and by_key[(9, 2)].raw == "null"
    assert by_key[(10, 0)].bad_columns == ["_north"]
    assert by_key[(10, 1)].bad_columns == ["_east"]
    assert by_key[(10, 2)].bad_columns == ["_description"]
    assert by_key[(10, 3)].bad_columns == ["current_speed"]
    assert by_key[(10, 4)].bad_columns == ["current_speed"]
    assert by_key[(10, 5)].bad_columns == ["_region_id"]
    assert (10, 6) not in by_key and (10, 7) not in by_key
    assert by_key[(10, 0)].raw.startswith('{"region":" Glenview  "')


def test_accepted_plus_rejected_is_every_element(spark):
    msgs = feed.distinct_messages(log_df(spark)).drop("copies")
    elements = feed.elements(msgs).count()
    accepted = feed.accepted_readings(msgs).count()
    element_rejects = feed.record_rejects(msgs).where(F.col("pos").isNotNull()).count()
    assert accepted + element_rejects == elements


def test_same_result_however_batched(spark):
    log = log_df(spark)
    whole = Counter(tuple(r) for r in feed.accepted_readings(log).collect())
    parts = Counter()
    for ids in ([1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]):
        parts.update(tuple(r) for r in feed.accepted_readings(log.where(F.col("message_id").isin(ids))).collect())
    assert parts == whole


def test_records_are_read_once(spark):
    """However many columns and filters use a record's fields, the payload is parsed and each field read in one place."""
    log = spark.createDataFrame([], "message_id long, publish_time timestamp, value binary")
    plan = feed.accepted_readings(log)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("$.current_speed") <= 3

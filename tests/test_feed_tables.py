"""Feed views over the odd tables (nulls, repeated rows, repeated keys) against brute force."""

import json
import os

from roadspeed.plans import reports
from tests import brute

NAMES = brute.FIELDS
SCALE = os.environ.get("FEED_TEST_SCALE", "odd")


def distinct_payloads(spark, folder):
    rows = spark.read.parquet(f"{folder}/feed_messages.parquet").collect()
    return {r.message_id: bytes(r.value) for r in rows}


def expected_rejects(payloads):
    out = {}
    for mid, payload in payloads.items():
        items = brute.parse_array(payload)
        if items is None:
            out[(mid, None)] = ("message", [])
            continue
        for pos, e in enumerate(items):
            if not isinstance(e, dict):
                out[(mid, pos)] = ("element", [])
            elif not brute.record_ok(e):
                bad = [k for k in NAMES if not isinstance(e.get(k), str)]
                if isinstance(e.get("_region_id"), str) and not brute.INTEGER.match(e["_region_id"]):
                    bad.append("_region_id")
                if isinstance(e.get("current_speed"), str) and not brute.DECIMAL.match(e["current_speed"]):
                    bad.append("current_speed")
                out[(mid, pos)] = ("record", sorted(set(bad)))
    return out


def test_record_rejects_match_reference(spark, data_root):
    folder = f"{data_root}/{SCALE}"
    got = {(r.message_id, r.pos): (r.level, r.bad_columns)
           for r in reports.record_rejects(spark, folder).collect()}
    assert got == expected_rejects(distinct_payloads(spark, folder))


def test_exploded_elements_keep_key_order(spark, data_root):
    folder = f"{data_root}/{SCALE}"
    payloads = distinct_payloads(spark, folder)
    got = {(r.message_id, r.pos): (r.is_object, r.element)
           for r in reports.payload_explode(spark, folder).collect()}
    expected_keys = set()
    for mid, payload in payloads.items():
        for pos, e in enumerate(brute.parse_array(payload) or []):
            expected_keys.add((mid, pos))
            is_obj, text = got[(mid, pos)]
            assert is_obj == isinstance(e, dict)
            assert json.loads(text) == e
            if isinstance(e, dict):
                assert list(json.loads(text)) == list(e)
    assert set(got) == expected_keys


def test_load_audit_matches_reference(spark, data_root):
    folder = f"{data_root}/{SCALE}"
    log = spark.read.parquet(f"{folder}/feed_messages.parquet").collect()
    delivered = {}
    for r in log:
        delivered[r.message_id] = delivered.get(r.message_id, 0) + 1
    payloads = distinct_payloads(spark, folder)
    for r in reports.load_audit(spark, folder).collect():
        items = brute.parse_array(payloads[r.message_id])
        if items is None:
            assert (r.message_ok, r.loaded, r.rejected) == (False, 0, 1)
        else:
            ok = sum(1 for e in items if brute.record_ok(e))
            assert (r.message_ok, r.loaded, r.rejected) == (True, ok, len(items) - ok)
        assert r.delivered == delivered[r.message_id]

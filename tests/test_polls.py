"""Poll archive views on made-up polls (gaps across midnight, failures, ties)."""

from datetime import datetime, timedelta

from roadspeed.operators import polls

SCHEMA = "poll_id long, endpoint_id long, url string, fetched_at timestamp, http_status int, body string"


def made_up_polls():
    # made-up poll archive for the test
    t0 = datetime(2019, 7, 1, 22, 0, 0)
    rows, pid = [], 0
    offsets = {1: [0, 1200, 2400, 6000, 7200, 7200, 12000], 2: [0, 1199, 3000]}
    bodies = ['[{"a":"1"}]', '[{"a":"1"}]', "[]", '[{"a":"2"}]', None, '[{"a":"2"}]', "<html>"]
    for ep, offs in offsets.items():
        for i, off in enumerate(offs):
            pid += 1
            status = 500 if (ep == 1 and i == 6) else 200
            body = bodies[i % len(bodies)]
            rows.append((pid, ep, f"https://e{ep}.example.invalid/x", t0 + timedelta(seconds=off), status, body))
    return rows


def test_poll_gaps_cross_midnight(spark):
    rows = made_up_polls()
    got = {(r.endpoint_id, r.gap_seconds, r.missed_polls)
           for r in polls.poll_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = set()
    for ep in {r[1] for r in rows}:
        seq = sorted((r[3], r[0]) for r in rows if r[1] == ep)
        for (a, _), (b, _) in zip(seq, seq[1:]):
            gap = int((b - a).total_seconds())
            if gap > 1800:
                expected.add((ep, gap, int(gap / 1200 + 0.5) - 1))
    assert got == expected and len(got) == 3


def test_unchanged_polls_skip_failures(spark):
    rows = made_up_polls()
    got = {r.poll_id: (r.previous_poll_id, r.unchanged)
           for r in polls.unchanged_polls(spark.createDataFrame(rows, SCHEMA)).collect()}
    ok = sorted((r for r in rows if 200 <= r[4] <= 299 and r[5] is not None), key=lambda r: (r[1], r[3], r[0]))
    expected = {}
    for prev, cur in zip(ok, ok[1:]):
        if prev[1] == cur[1]:
            expected[cur[0]] = (prev[0], prev[5] == cur[5])
    assert got == expected


def test_endpoint_health_counts(spark):
    rows = made_up_polls()
    got = {r.endpoint_id: (r.polls, r.ok, r.empty, r.malformed, r.server_errors)
           for r in polls.endpoint_health(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == (7, 4, 1, 1, 1)
    assert got[2] == (3, 2, 1, 0, 0)

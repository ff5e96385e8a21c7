"""Speeds at even steps of the clock, and zones of adjoining congested regions, against plain Python."""

import datetime
import random

from roadspeed.operators.live_stats import speed_series
from roadspeed.operators.traffic_map import adjoining_regions, congestion_zones

START = datetime.datetime(2019, 7, 1)
READINGS = "_region_id long, reading_ts timestamp_ntz, current_speed double"


def made_up_readings():
    chance = random.Random(7)
    rows = {(region, START + datetime.timedelta(seconds=chance.randrange(0, 86_400, 150)), float(chance.randrange(0, 40)))
            for region in range(12) for _ in range(30)}
    exact = START + datetime.timedelta(hours=30)
    return sorted(rows | {(1, exact, 5.0), (1, exact, 0.0), (1, exact + datetime.timedelta(microseconds=1), 9.0)})


def expected_series(rows):
    out = set()
    for region in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == region]
        for k in range(0, 110):
            point = START + datetime.timedelta(minutes=20 * k)
            known = [(ts, -speed) for _, ts, speed in own if point - datetime.timedelta(hours=1) <= ts <= point]
            if known:
                ts, speed = max(known)
                out.add((region, point, -speed, ts, int((point - ts).total_seconds())))
    return out


def test_series_holds_the_last_speed_for_an_hour(spark):
    rows = made_up_readings()
    found = [tuple(r) for r in speed_series(spark.createDataFrame(rows, READINGS)).collect()]
    assert len(found) == len(set(found))
    assert {(r, p, s, t, a) for r, p, s, t, a in found} == expected_series(rows)
    assert str([r for r in found if r[2] == 0][0][2]) == "0.0"


# Made-up boxes (north, west, south, east): a row of corners that touch, a far one, one inside another, one turned inside out.
BOXES = [(0, 1.0, 0.0, 0.0, 1.0), (1, 2.0, 1.0, 1.0, 2.0), (2, 3.0, 2.0, 2.0, 3.0), (3, 3.0, 3.0000001, 2.0, 4.0), (4, 50.0, 50.0, 49.0, 51.0),
         (5, 49.5, 50.2, 49.4, 50.3), (6, 0.0, 9.0, 1.0, 8.0), (7, -5.0, -5.0, -6.0, -4.0), (7, 2.0, 0.0, 1.0, 1.0), (8, 60.0, -60.0, -60.0, 60.0)]


def touching(boxes):
    pairs = set()
    for a, n, w, s, e in boxes:
        for b, n2, w2, s2, e2 in boxes:
            if a < b and max(w, w2) <= min(e, e2) and max(s, s2) <= min(n, n2):
                pairs.add((a, b))
    return pairs


def test_boxes_that_share_a_point_adjoin(spark):
    schema = "_region_id long, north double, west double, south double, east double"
    for boxes in (BOXES, BOXES[:-1], BOXES[:1], []):
        found = [tuple(r) for r in adjoining_regions(spark.createDataFrame(boxes, schema)).collect()]
        assert sorted(found) == sorted(touching(boxes))
    assert (0, 1) in touching(BOXES) and (2, 3) not in touching(BOXES)


def test_zones_join_adjoining_regions_at_one_point_in_time(spark):
    boxes, rows = BOXES[:-1], made_up_readings()
    series = speed_series(spark.createDataFrame(rows, READINGS))
    found = {tuple(r) for r in congestion_zones(series, spark.createDataFrame(
        boxes, "_region_id long, north double, west double, south double, east double")).collect()}
    pairs, expected, slow = touching(boxes), set(), {}
    for region, point, speed, _, _ in expected_series(rows):
        if speed < 15:
            slow.setdefault(point, set()).add(region)
    for point, regions in slow.items():
        zone = {r: r for r in regions}
        for _ in regions:
            for a, b in pairs:
                if a in zone and b in zone:
                    zone[a] = zone[b] = min(zone[a], zone[b])
        expected |= {(point, r, z, list(zone.values()).count(z)) for r, z in zone.items()}
    assert found == expected
    assert max(row[3] for row in found) > 2

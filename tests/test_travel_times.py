"""Shortest travel times on made-up maps, against plain Python."""

import math
import random

from roadspeed.operators import traffic_map
from roadspeed.operators.traffic_map import travel_times

BOXES = "_region_id long, north double, west double, south double, east double"


def expected(boxes, speeds):
    own = {}
    for region, *edges in boxes:
        own.setdefault(region, set()).add(tuple(edges))
    part = {r: next(iter(e)) for r, e in own.items() if len(e) == 1 and (speeds.get(r) or 0) > 0}
    times = {}
    for a, (n, w, s, e) in part.items():
        for b, (n2, w2, s2, e2) in part.items():
            if a != b and max(w, w2) <= min(e, e2) and max(s, s2) <= min(n, n2):
                x, y, x2, y2 = (math.radians(v) for v in ((w + e) / 2, (s + n) / 2, (w2 + e2) / 2, (s2 + n2) / 2))
                cosine = math.sin(y) * math.sin(y2) + math.cos(y) * math.cos(y2) * math.cos(x - x2)
                miles = 3958.76 * math.acos(min(1.0, cosine))
                times[a, b] = 30 * miles / speeds[a] + 30 * miles / speeds[b]
    for c in part:
        for a in part:
            for b in part:
                if a != b and (a, c) in times and (c, b) in times:
                    times[a, b] = min(times.get((a, b), math.inf), times[a, c] + times[c, b])
    return times


def found_times(spark, boxes, speeds):
    rows = travel_times(spark.createDataFrame(boxes, BOXES), spark.createDataFrame(list(speeds.items()), "_region_id long, speed double"))
    found = [tuple(r) for r in rows.collect()]
    assert len({f[:2] for f in found}) == len(found)
    return {(a, b): minutes for a, b, minutes in found}


def test_times_match_plain_python(spark):
    """A street of slow and fast regions, an island, and regions without speed, with two boxes, or with one box twice."""
    draw = random.Random(4)
    boxes = [(i, y + 1.0, float(x), float(y), x + 1.0) for i, (x, y) in enumerate((x, y) for x in range(4) for y in range(4))]
    boxes += [(20, 50.0, 50.0, 49.0, 51.0), (21, 50.0, 51.0, 49.0, 52.0), (5, 9.0, 9.0, 8.0, 9.5), boxes[2]]
    speeds = {region: draw.choice([1.0, 5.0, 30.0, 60.0]) for region, *_ in boxes} | {6: 0.0, 9: None}
    times, found = expected(boxes, speeds), found_times(spark, boxes, speeds)
    assert found.keys() == times.keys() and (20, 21) in found and (0, 20) not in found
    assert all(math.isclose(found[k], times[k], rel_tol=1e-6) for k in times)
    assert all(found[a, b] == found[b, a] for a, b in found)
    assert all(found[a, b] <= found[a, c] + found[c, b] for a, c in found for b in range(16) if b != a and (c, b) in found)


def test_no_regions(spark):
    assert found_times(spark, [], {}) == {}


def test_no_round_sends_a_table_through_the_driver(spark, monkeypatch):
    plans, stored = [], traffic_map.stored

    def noted(df, label):
        if label == "shorter-ways":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(traffic_map, "stored", noted)
    found_times(spark, [(i, 1.0, float(i), 0.0, i + 1.0) for i in range(3)], {i: 30.0 for i in range(3)})
    assert plans and not any("Broadcast" in plan for plan in plans)

"""Stateful congestion alerts: three consecutive slow readings of a region.

Records count in (message id, array position) order, whatever order they arrive
in.  Per region the state holds the readings of the last ``LATENESS_DAYS`` days
of publish time and the run of slow readings that older ones left open.  A late
reading is put in its place and the runs after it are worked out again: a run
that changed is emitted anew, and one that no longer exists with length zero.  The
row of highest revision for each ``(_region_id, start_message_id)`` is the valid one.

At one reading every 20 minutes a region's state is some 2,200 small records,
however long the stream runs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SLOW_BELOW = 10.0
RUN_FOR_ALERT = 3

LATENESS_DAYS = 31

ALERT_SCHEMA = ("_region_id long, start_message_id long, alert_message_id long, "
                "run_length long, min_speed double, revision long")
STATE_SCHEMA = ("last_message_id long, last_pos long, start_message_id long, alert_message_id long, "
                "run_length long, min_speed double, revision long, message_ids array<long>, "
                "positions array<long>, times array<long>, speeds array<double>")
NO_RUN = (None, None, 0, None)

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _extend(run: tuple, message_id: int, speed: float) -> tuple:
    """The run ``(start, alert message, length, lowest speed)`` after one more reading."""
    if speed >= SLOW_BELOW:
        return NO_RUN
    start, alert, length, low = run
    if not length:
        start, low = message_id, speed
    length += 1
    return start, message_id if length == RUN_FOR_ALERT else alert, length, min(low, speed)


def _alerting_runs(run: tuple, readings: dict) -> dict:
    """Runs long enough for an alert, by start, when ``readings`` follow the open ``run``."""
    found = {run[0]: run} if run[2] >= RUN_FOR_ALERT else {}
    for (message_id, _), (_, speed) in sorted(readings.items()):
        run = _extend(run, message_id, speed)
        if run[2] >= RUN_FOR_ALERT:
            found[run[0]] = run
    return found


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    settled, run, revision, readings = (-1, -1), NO_RUN, 0, {}
    if state.exists:
        *first, revision, ids, positions, times, speeds = state.get
        settled, run = tuple(first[:2]), tuple(first[2:])
        readings = dict(zip(zip(ids, positions), zip(times, speeds)))
    before = _alerting_runs(run, readings)
    for batch in batches:
        for mid, pos, time, speed in zip(*(batch[c].tolist() for c in ("message_id", "pos", "time", "current_speed"))):
            if (mid, pos) > settled:
                readings[mid, pos] = (time, speed)
    after = _alerting_runs(run, readings)
    revision += 1
    out = [(key[0], *found, revision) for start, found in after.items() if before.get(start) != found]
    out += [(key[0], start, found[1], 0, found[3], revision) for start, found in before.items() if start not in after]

    oldest = max((time for time, _ in readings.values()), default=0) - LATENESS_DAYS * 86_400
    for place in sorted(readings):
        if readings[place][0] >= oldest:
            break
        settled, run = place, _extend(run, place[0], readings.pop(place)[1])
    places, values = list(readings), list(readings.values())
    state.update((*settled, *run, revision, [p[0] for p in places], [p[1] for p in places],
                  [v[0] for v in values], [v[1] for v in values]))
    if out:
        yield pd.DataFrame(out, columns=["_region_id", "start_message_id", "alert_message_id",
                                         "run_length", "min_speed", "revision"])


def congestion_alerts(records: DataFrame) -> DataFrame:
    """Alert rows from usable records ``(_region_id, message_id, pos, publish_time, current_speed)``.

    Repeated deliveries of a record count once.
    """
    usable = records.where(F.col("current_speed") >= 0).select(
        "_region_id", "message_id", F.col("pos").cast("long").alias("pos"),
        F.col("publish_time").cast("long").alias("time"), "current_speed")
    return usable.groupBy("_region_id").applyInPandasWithState(
        _advance, ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def final_runs(alerts: DataFrame) -> DataFrame:
    """The valid row of each run: its full length once the stream has ended."""
    latest = F.max_by(F.struct("alert_message_id", "run_length", "min_speed"), F.col("revision"))
    return (alerts.groupBy("_region_id", "start_message_id").agg(latest.alias("r"))
            .where(F.col("r.run_length") >= RUN_FOR_ALERT)
            .select("_region_id", "start_message_id", "r.alert_message_id", "r.run_length",
                    "r.min_speed"))

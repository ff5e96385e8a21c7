"""Readings that the live path lost: quarantined records, and polls that never became messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.text import as_double, as_long
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.schemas import EDGE_FIELDS, MAIN_COLUMNS

ATTRIBUTE_FIELDS = ["region", "_description", *EDGE_FIELDS]


def recoverable_records(rejects: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows of main for rejected records, with their region's attributes taken from ``lookup``.

    A record qualifies when its id, speed and time are sound and exactly one lookup row has
    its region id; that row must be complete, as main requires.  Returns ``message_id`` and ``pos`` before main's columns, each record of
    a message once, however often the message was delivered.
    """
    record = F.from_json("raw", "_region_id string, current_speed string, _last_updt string", {"allowSingleQuotes": "false"})
    only_attributes = F.size(F.array_except("bad_columns", F.array(*map(F.lit, ATTRIBUTE_FIELDS)))) == 0
    sound = (rejects.where((F.col("level") == "record") & only_attributes)
             .select("message_id", "pos", record.alias("r")).dropDuplicates(["message_id", "pos"])
             .select("message_id", "pos", as_long(F.col("r._region_id")).alias("_region_id"),
                     as_double(F.col("r.current_speed")).alias("current_speed"), F.col("r._last_updt").alias("_last_updt")))
    complete = F.col("p1").isNotNull() & F.col("p2").isNotNull()
    single = lookup.groupBy("_region_id").agg(F.count("*").alias("rows"), *[F.first(c).alias(c) for c in ("region", "_description", "p1", "p2")])
    return sound.join(bounded_broadcast(single.where((F.col("rows") == 1) & complete).drop("rows")), "_region_id").select("message_id", "pos", *MAIN_COLUMNS)


def missing_readings(polled: DataFrame, live: DataFrame) -> DataFrame:
    """Readings that an endpoint returned but that ``live`` lacks, one per region and time text.

    ``polled`` holds main's columns with ``poll_id``, ``fetched_at`` and ``pos``.  Of several
    records of one reading the one polled last counts, then the larger poll id, then the first
    in the body.  They are reduced to one before they meet the live rows.
    """
    latest = F.struct("fetched_at", "poll_id", (-F.col("pos")).alias("first"))
    key = ["_region_id", "_last_updt"]
    rest = [c for c in ("poll_id", *MAIN_COLUMNS) if c not in key]
    best = polled.groupBy(*key).agg(F.max_by(F.struct(*rest), latest).alias("r"))
    return best.join(live.select(*key).distinct(), key, "left_anti").select(*key, "r.*").select("poll_id", *MAIN_COLUMNS)

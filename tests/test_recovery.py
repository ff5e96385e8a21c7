"""Quarantined records whose region attributes are at fault come back through the lookup."""

import datetime
import json

from roadspeed.plans.backfill import Warehouse
from roadspeed.schemas import LOOKUP, MAIN
from roadspeed.sinks import tables
from roadspeed.streaming import ingest

# A made-up record that is sound.
GOOD = {"region": "A", "_region_id": "7", "_description": "d", "current_speed": "20", "_last_updt": "2019-07-01 10:00:00.0",
        "_west": "1", "_east": "2", "_south": "3", "_north": "4"}


def test_only_attribute_faults_are_recovered_and_only_once(spark, workdir):
    no_text = {k: v for k, v in GOOD.items() if k != "_description"}
    records = [GOOD, no_text, GOOD | {"_north": 4}, GOOD | {"_north": None, "current_speed": "fast"}, GOOD | {"_region_id": "7.0"},
               no_text | {"_region_id": "8"}, no_text | {"_region_id": "9"}, 2]
    value = bytearray(json.dumps(records).encode())
    when = datetime.datetime(2019, 7, 1)
    log, wh = f"{workdir}/log", Warehouse(f"{workdir}/tables")
    schema = "message_id long, publish_time timestamp, value binary"
    spark.createDataFrame([(1, when, value), (1, when, value), (2, when, value)], schema).write.parquet(log)
    ingest.run_to_end(ingest.start_live_ingest(spark, log, wh, f"{workdir}/ck"))
    lookup = spark.createDataFrame([(7, "Now", "new", "n, w", None), (8, "B", "one", "1, 2", "3, 4"), (8, "B", "two", "1, 2", "3, 4")], LOOKUP)
    # A NULL corner in the lookup would be NULL in main, so such a row recovers nothing.
    assert ingest.reload_rejects(spark, wh, lookup).count() == 0
    lookup = lookup.fillna("s, e", ["p2"])

    def main():
        return sorted((r._region_id, r.region, r.p1, r.p2) for r in tables.read_table(spark, wh.main, MAIN).collect())

    live = [(7, "A", "4, 1", "3, 2")] * 3
    want = [(1, 1), (1, 2), (2, 1), (2, 2)]
    for _ in range(2):
        found = ingest.reload_rejects(spark, wh, lookup).collect()
        assert sorted((r.message_id, r.pos) for r in found) == want
        assert main() == sorted(live + [(7, "Now", "n, w", "s, e")] * 4)
    state = ingest.quarantine(spark, wh)
    assert sorted({(r.message_id, r.pos) for r in state.where("recovered").collect()}) == want
    # A lookup that knows more regions adds only what is still open.
    more = lookup.where("_description <> 'two'")
    assert ingest.reload_rejects(spark, wh, more).count() == 6 and len(main()) == 9

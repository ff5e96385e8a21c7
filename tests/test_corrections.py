"""Register entries that arrive late or correct earlier ones, and main's history after them."""

import datetime
import random
from collections import Counter

from roadspeed.operators.versions import register_corrections
from roadspeed.plans import backfill
from roadspeed.schemas import MAIN
from roadspeed.sinks import tables

from .test_versions import ENTRIES, LINES, REGISTER, attributes_on, day

HEADER = "TIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED"


def expected_effects(entries, readings):
    out, known = {}, []
    for entry in sorted(entries):
        before = {d: attributes_on(known, entry[2], d) if any(e[2] == entry[2] and e[1] <= d for e in known) else None
                  for _, d in readings}
        known.append(entry)
        held = lambda d: max((e[1], e[0]) for e in known if e[2] == entry[2] and e[1] <= d)
        set_now = [d for region, d in readings if region == entry[2] and entry[1] <= d and held(d)[1] == entry[0]]
        out[entry[0]] = (entry[2], len(set_now), sum(before[d] != entry[3:] for d in set_now))
    return out


def test_effects_of_entries_match_plain_python(spark):
    draw = random.Random(3)
    made_up = [(i, day("2015-01-01") + datetime.timedelta(days=draw.randrange(12)), draw.randrange(2), draw.choice("AB"), draw.choice(["x", None]), "1, 2", "3, 4")
               for i in range(60)]
    readings = [(draw.randrange(3), day("2014-12-30") + datetime.timedelta(days=draw.randrange(20))) for _ in range(300)]
    rows = [(d.strftime("%m/%d/%Y 11:59:59 PM"), region) for region, d in readings] + [("no time", 0), (None, 1)]
    history = spark.createDataFrame(rows, "TIME string, _REGION_ID long")
    found = register_corrections(spark.createDataFrame(made_up, REGISTER), history).collect()
    assert len(found) == 60
    assert {r.entry_id: (r._region_id, r.readings, r.changed) for r in found} == expected_effects(made_up, readings)


def test_history_follows_the_register_in_any_batches(spark, workdir):
    text = {"a": ["07/01/2016 10:00:00 AM;7;1;2;20.5", "07/01/2016 10:00:00 AM;8;1;2;21.5"], "b": ["03/10/2017 10:00:00 AM;7;1;2;22.5"],
            "c": ["07/01/2013 10:00:00 AM;7;1;2;23.5", "07/01/2018 10:00:00 AM;7;1;2;24.5"]}
    lines = spark.createDataFrame([(name, i, t) for name, found in text.items() for i, t in enumerate([HEADER, *found])], LINES)
    wh = backfill.Warehouse(f"{workdir}/w")
    register = lambda entries: spark.createDataFrame(entries, REGISTER)
    in_main = lambda: Counter((r.current_speed, r._description) for r in tables.read_table(spark, wh.main, MAIN).collect())
    waiting = lambda: sorted(r.current_speed for r in tables.read_table(spark, wh.rejects("history_rows"), backfill.MAIN_REJECTS).collect())

    tables.write_load(spark.createDataFrame([(9.0, 7, "A", "live", "1, 2", "3, 4", "2019-07-01 10:00:00")], MAIN), wh.main, "live-x")
    backfill.dated_backfill(spark, register(ENTRIES[:3]), lines, wh)
    assert in_main() == Counter({(9.0, "live"): 1, (20.5, "wrong"): 1, (22.5, "wrong"): 1, (24.5, "wrong"): 1})
    assert waiting() == [21.5, 23.5]
    # The correction of 2016 reaches all three files; a reading of 2017 becomes incomplete.
    assert len(backfill.correct_history(spark, register(ENTRIES), wh)) == 3
    assert in_main() == Counter({(9.0, "live"): 1, (20.5, "New"): 1, (21.5, "only"): 1, (24.5, ""): 1})
    assert waiting() == [22.5, 23.5]
    assert backfill.correct_history(spark, register(ENTRIES), wh) == set()
    # An entry recorded late concerns one file alone.
    late = [*ENTRIES, (10, day("2013-01-01"), 7, "A", "first", "1, 2", "3, 4")]
    assert len(backfill.correct_history(spark, register(late), wh)) == 1
    assert in_main()[23.5, "first"] == 1 and waiting() == [22.5]

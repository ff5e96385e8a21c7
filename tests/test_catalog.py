"""Catalog tables: columns added later, inserts by name, and exact column profiles."""

from roadspeed.schemas import HISTORY, LOOKUP, MAIN
from roadspeed.sinks import catalog

# Made-up rows; the last region has no lookup row.
ROWS = [("01/31/2018 11:50:27 PM", 7, 1, 2, 20.5), ("01/31/2018 11:50:27 PM", 7, 1, 2, 0.0), ("02/01/2018 01:00:00 AM", 9, 1, 2, -0.0)]


def test_widened_history_and_inserts_by_name(spark, workdir):
    catalog.create_tables(spark, "widening", f"{workdir}/db")
    history = "widening.history"
    catalog.replace_rows(history, spark.createDataFrame(ROWS, HISTORY))
    assert spark.table(history).columns == HISTORY.fieldNames()
    for _ in range(2):
        catalog.widen_history(spark, "widening")
        assert spark.table(history).columns == [*HISTORY.fieldNames(), "_description", "region", "p1", "p2"]
        assert spark.table(history).where("region is null and p1 is null").count() == 3
    lookup = spark.createDataFrame([(7, "A", "words", "1, 2", None)], LOOKUP)
    catalog.replace_rows("widening.lookup", lookup.select("_description", "p2", "p1", "region", "_region_id"))
    assert spark.table("widening.lookup").collect() == lookup.collect()


def test_loaded_tables_and_their_profile(spark, workdir):
    main = spark.createDataFrame([(1.5, 7, "A", "d", "1, 2", "3, 4", "t"), (1.5, 7, "a", "d", "1, 2", "3, 4", "t ")], MAIN)
    lookup = spark.createDataFrame([(7, "A", "words", "1, 2", None)], LOOKUP)
    for _ in range(2):
        catalog.load_tables(spark, "profiles", main, main.limit(0), lookup, spark.createDataFrame(ROWS, HISTORY), f"{workdir}/db")
        found = {(r.table_name, r.column_name): (r.position, r.rows, r.nulls, r.distinct_values)
                 for r in catalog.column_profile(spark, "profiles").collect()}
        assert len(found) == 7 + 7 + 5 + 9
        assert found["main", "region"] == (3, 2, 0, 2) and found["main", "_last_updt"] == (7, 2, 0, 2)
        assert found["staging", "p1"] == (5, 0, 0, 0)
        assert found["history", "SPEED"] == (5, 3, 0, 2)
        assert found["history", "region"] == (7, 3, 1, 1) and found["history", "p2"] == (9, 3, 3, 0)
        assert found["lookup", "p2"] == (5, 1, 1, 0)
    assert spark.sql("SELECT region FROM profiles.history WHERE _REGION_ID = 7").distinct().count() == 1

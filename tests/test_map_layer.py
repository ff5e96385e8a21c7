"""The map layer and its GeoJSON document, and readings that only the polls hold."""

import datetime
import glob
import json

from roadspeed.operators.recovery import missing_readings
from roadspeed.operators.traffic_map import map_layer
from roadspeed.schemas import MAIN
from roadspeed.sinks.export import write_geojson

MONDAY = datetime.datetime(2019, 7, 1, 10, 59)


def test_layer_and_document(spark, workdir):
    rows = [(1, 'A "x"', "2.5, -1", " 1 , 3", 20.0, MONDAY), (2, "B", "2, 1", "1", 5.0, MONDAY), (3, "é", "2, 1", "1, 2", -1.0, MONDAY)]
    current = spark.createDataFrame(rows, "_region_id long, region string, p1 string, p2 string, current_speed double, reading_ts timestamp_ntz")
    profile = spark.createDataFrame([(1, 1, 10, 30.5), (1, 1, 11, 9.0), (3, 2, 10, 9.0)], "_REGION_ID long, dow int, hour int, avg_speed double")
    layer = map_layer(current, profile)
    ring = [[-1.0, 1.0], [3.0, 1.0], [3.0, 2.5], [-1.0, 2.5], [-1.0, 1.0]]
    found = {r._region_id: tuple(r)[2:5] for r in layer.collect()}
    assert found[1] == (ring, 20.0, 30.5) and found[2] == (None, 5.0, None) and found[3][1:] == (None, None)
    for i, part in enumerate((layer.where("ring is not null"), layer.limit(0))):
        write_geojson(part, f"{workdir}/{i}")
        (name,) = glob.glob(f"{workdir}/{i}/part-*")
        with open(name, encoding="utf-8") as text:
            document = json.load(text)
        assert document["type"] == "FeatureCollection"
        assert [f["properties"]["region"] for f in document["features"]] == ([] if i else ['A "x"', "é"])
        assert i or document["features"][0]["geometry"] == {"type": "Polygon", "coordinates": [ring]}


def test_missing_readings_take_the_last_poll(spark):
    def reading(speed, time, region=7):
        return (speed, region, "A", "d", "1, 2", "3, 4", time)

    polled = [(1, MONDAY, 0, *reading(1.0, "t1")), (2, MONDAY, 0, *reading(2.0, "t1")), (2, MONDAY, 1, *reading(3.0, "t1")),
              (9, MONDAY - datetime.timedelta(1), 0, *reading(4.0, "t1")), (1, MONDAY, 2, *reading(5.0, "t2")),
              (1, MONDAY, 3, *reading(6.0, "t2 ")), (1, MONDAY, 4, *reading(7.0, "t2", 8))]
    schema = "poll_id long, fetched_at timestamp, pos int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MAIN)
    live = spark.createDataFrame([reading(99.0, "t2"), reading(99.0, "t2")], MAIN)
    found = missing_readings(spark.createDataFrame(polled, schema), live).collect()
    assert sorted((r.poll_id, r.current_speed) for r in found) == [(1, 6.0), (1, 7.0), (2, 2.0)]

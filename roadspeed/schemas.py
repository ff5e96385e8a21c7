"""Table schemas.

Main holds one reading per row.  Staging has main's shape.  History is the
five delimited fields, later widened by four nullable region attributes.  The
lookup maps region ids to their attributes and corner strings.
"""

from pyspark.sql import types as T

# Fields of one feed record, as JSON keys; every value is sent as a string.
FEED_FIELDS = ["region", "_region_id", "_description", "current_speed", "_last_updt",
               "_west", "_east", "_south", "_north"]
EDGE_FIELDS = ["_west", "_east", "_south", "_north"]

MAIN_COLUMNS = ["current_speed", "_region_id", "region", "_description", "p1", "p2", "_last_updt"]

MAIN = T.StructType([
    T.StructField("current_speed", T.DoubleType(), False),
    T.StructField("_region_id", T.LongType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("_description", T.StringType(), False),
    T.StructField("p1", T.StringType(), False),
    T.StructField("p2", T.StringType(), False),
    T.StructField("_last_updt", T.StringType(), False),
])

STAGING = MAIN

HISTORY_COLUMNS = ["TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED"]

HISTORY = T.StructType([
    T.StructField("TIME", T.StringType(), False),
    T.StructField("_REGION_ID", T.LongType(), False),
    T.StructField("BUS_COUNT", T.LongType(), False),
    T.StructField("NR", T.LongType(), False),
    T.StructField("SPEED", T.DoubleType(), False),
])

# Columns added to history before enrichment, in the order they are added.
HISTORY_WIDENING = T.StructType([
    T.StructField("_description", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("p1", T.StringType(), True),
    T.StructField("p2", T.StringType(), True),
])

HISTORY_WIDE = T.StructType(HISTORY.fields + HISTORY_WIDENING.fields)

LOOKUP_COLUMNS = ["_region_id", "region", "_description", "p1", "p2"]

LOOKUP = T.StructType([
    T.StructField("_region_id", T.LongType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("_description", T.StringType(), False),
    T.StructField("p1", T.StringType(), True),
    T.StructField("p2", T.StringType(), True),
])

# A typed feed record, edges still separate and the update time parsed.
FEED_DECLARED = T.StructType([
    T.StructField("region", T.StringType(), True),
    T.StructField("_region_id", T.LongType(), True),
    T.StructField("_description", T.StringType(), True),
    T.StructField("current_speed", T.DoubleType(), True),
    T.StructField("_last_updt", T.TimestampNTZType(), True),
    T.StructField("_west", T.DoubleType(), True),
    T.StructField("_east", T.DoubleType(), True),
    T.StructField("_south", T.DoubleType(), True),
    T.StructField("_north", T.DoubleType(), True),
])

MESSAGE_LOG = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

REJECTS = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("level", T.StringType(), True),
    T.StructField("bad_columns", T.ArrayType(T.StringType()), True),
    T.StructField("raw", T.StringType(), True),
])

AUDIT = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("message_ok", T.BooleanType(), True),
    T.StructField("loaded", T.LongType(), True),
    T.StructField("rejected", T.LongType(), True),
])

"""Region attributes over time: dated register entries merged into validity intervals.

The register states a region's attributes from a day on.  ``lookup_versions`` turns its
entries into versions that neither overlap nor leave gaps, and ``attributes_by_day`` gives
each reading the version that holds on its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roadspeed.functions.text import with_once
from roadspeed.functions.times import parse_history_time
from roadspeed.operators.joins import bounded_broadcast

ATTRIBUTES = ["region", "_description", "p1", "p2"]
LOOKUP_VERSIONS = T.StructType([
    T.StructField("_region_id", T.LongType()),
    *[T.StructField(name, T.StringType()) for name in ATTRIBUTES],
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])


def stated_days(register: DataFrame) -> DataFrame:
    """One row per region and stated day: the entry recorded last, with its attributes in ``stated``."""
    entry = F.struct("entry_id", *ATTRIBUTES)
    return register.groupBy("_region_id", "valid_from").agg(F.max_by(entry, "entry_id").alias("stated"))


def lookup_versions(register: DataFrame) -> DataFrame:
    """Every version of a region's attributes, valid from ``valid_from`` until before ``valid_to``.

    Stated days in a row with equal attributes form one version; text is compared
    exactly, and NULL equals NULL.  The last version's ``valid_to`` is NULL.  A region
    has one row per stated day at most, so a window over a region is bounded by the calendar.
    """
    days = Window.partitionBy("_region_id").orderBy("valid_from")
    attributes = F.struct(*[F.col("stated")[c].alias(c) for c in ATTRIBUTES])
    marked = stated_days(register).select("_region_id", "valid_from", attributes.alias("now")).withColumn(
        "new", (F.row_number().over(days) == 1) | ~F.col("now").eqNullSafe(F.lag("now").over(days)))
    return marked.where("new").select(
        "_region_id", *[F.col("now")[c].alias(c) for c in ATTRIBUTES], "valid_from",
        F.lead("valid_from").over(days).alias("valid_to"))


def attributes_by_day(history: DataFrame, versions: DataFrame) -> DataFrame:
    """History rows with the region attributes valid on the day of their ``TIME``.

    Every row is kept; the attributes are NULL where no version holds or the time does not
    read.  A region's versions, of which the calendar allows only so many, travel as one row,
    so what is broadcast grows with the regions alone.
    """
    per_region = versions.groupBy(F.col("_region_id").alias("_id")).agg(
        F.collect_list(F.struct(*ATTRIBUTES, "valid_from", "valid_to")).alias("_versions"))
    rows = with_once(history, _day=F.to_date(parse_history_time(F.col("TIME"))))
    joined = rows.join(bounded_broadcast(per_region), F.col("_REGION_ID") == F.col("_id"), "left")
    holds = lambda v: (v["valid_from"] <= F.col("_day")) & (v["valid_to"].isNull() | (F.col("_day") < v["valid_to"]))
    found = with_once(joined, _valid=F.get(F.filter("_versions", holds), 0))
    return found.select(*history.columns, *[F.col("_valid")[c].alias(c) for c in ATTRIBUTES])


def register_effects(register: DataFrame) -> DataFrame:
    """What each register entry changed when it took effect, entries taking effect by ``entry_id``.

    An entry sets a region's attributes from ``valid_from`` until before ``valid_to``, the next day
    that an earlier entry of the region states (NULL: for good).  ``differs`` tells whether other
    attributes, or none, held on those days just before.  Entries meet the region's stated days, of which
    the calendar allows only so many, never all other entries.
    """
    register = register.select("entry_id", "_region_id", "valid_from", F.struct(*ATTRIBUTES).alias("now")).distinct()
    days = register.groupBy("_region_id", F.col("valid_from").alias("_day")).agg(F.min("entry_id").alias("_first"))
    stated = lambda when: F.when((F.col("_first") < F.col("entry_id")) & when, F.col("_day"))
    placed = register.join(days, "_region_id", "left").groupBy("entry_id", "_region_id", "valid_from", "now").agg(
        F.min(stated(F.col("_day") > F.col("valid_from"))).alias("valid_to"),
        F.max(stated(F.col("_day") <= F.col("valid_from"))).alias("_day"))
    # On the day that it takes over from, an entry finds the last one recorded before itself.
    asking = placed.withColumn("_asks", F.lit(True)).withColumn("_known", F.lit(None).cast(register.schema["now"].dataType))
    telling = register.select("entry_id", "_region_id", F.col("valid_from").alias("_day"), F.col("now").alias("_known"), F.lit(False).alias("_asks"))
    recorded = Window.partitionBy("_region_id", "_day").orderBy("entry_id", F.desc("_asks"))
    found = asking.unionByName(telling, allowMissingColumns=True).withColumn(
        "_before", F.last("_known", ignorenulls=True).over(recorded.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("_asks").select(
        "entry_id", "_region_id", "valid_from", "valid_to",
        (F.col("_day").isNull() | ~F.col("now").eqNullSafe(F.col("_before"))).alias("differs"))


def register_corrections(register: DataFrame, history: DataFrame) -> DataFrame:
    """Per register entry, the history ``readings`` whose attributes it set, and those that it ``changed``.

    History is counted by region and day first; readings whose time does not read count nowhere.
    """
    daily = history.groupBy(F.col("_REGION_ID").alias("_id"), F.to_date(parse_history_time(F.col("TIME"))).alias("_day")).count()
    holds = ((F.col("_region_id") == F.col("_id")) & (F.col("valid_from") <= F.col("_day"))
             & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to"))))
    counted = register_effects(register).join(daily, holds, "left").groupBy("entry_id", "_region_id", "valid_from", "differs").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("readings"))
    return counted.select("entry_id", "_region_id", "readings", F.when(F.col("differs"), F.col("readings")).otherwise(0).alias("changed"))

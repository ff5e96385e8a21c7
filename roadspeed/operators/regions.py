"""Region lookup, enrichment of history, and alignment to main.

The lookup is the set of distinct ``(_region_id, region, _description, p1, p2)``
tuples of staging: not one row per id, since a region spelled two ways keeps
both spellings.  Enrichment is an UPDATE: every history row is kept, matched
rows take the lookup's values (NULLs included), unmatched rows keep theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.text import as_double
from roadspeed.functions.times import history_year
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.schemas import HISTORY_COLUMNS, HISTORY_WIDENING, LOOKUP_COLUMNS, MAIN_COLUMNS

ENRICHED_COLUMNS = ["_description", "region", "p1", "p2"]


class DuplicateLookupError(RuntimeError):
    """A region id used by history has more than one lookup row."""


def region_lookup(staging: DataFrame) -> DataFrame:
    """Distinct region attribute tuples of staging (speeds and times play no part)."""
    return staging.select(*LOOKUP_COLUMNS).distinct()


def lookup_duplicates(lookup: DataFrame) -> DataFrame:
    """Region ids with two or more lookup rows, with their count and descriptions."""
    return (lookup.groupBy("_region_id")
            .agg(F.count(F.lit(1)).alias("lookup_rows"),
                 F.array_sort(F.collect_set("_description")).alias("descriptions"))
            .where(F.col("lookup_rows") > 1))


def lookup_conflicts(lookup: DataFrame, history: DataFrame) -> DataFrame:
    """Duplicate lookup ids with how many history rows use them.

    The duplicate list is small (bounded by the lookup), so the history side
    is reduced to counts per id after a semi-join against it; history is
    never shuffled whole.
    """
    dups = lookup_duplicates(lookup)
    ids = bounded_broadcast(dups.select(F.col("_region_id").alias("_REGION_ID")))
    used = (history.select("_REGION_ID").join(ids, "_REGION_ID", "left_semi")
            .groupBy("_REGION_ID").agg(F.count(F.lit(1)).alias("history_rows"))
            .withColumnRenamed("_REGION_ID", "_region_id"))
    out = dups.join(used, "_region_id", "left")
    rows = F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint")
    return out.select("_region_id", "lookup_rows", "descriptions",
                      rows.alias("history_rows"), (rows > 0).alias("blocking"))


def assert_no_used_duplicates(lookup: DataFrame, history: DataFrame) -> None:
    """Fail when a region id that history uses has two lookup rows.

    Unused duplicates pass.  When the lookup has no duplicates at all the
    history is not scanned.  Otherwise one job scans it on all task slots; looking
    for just any such row would start with a few tasks and repeat with more.
    """
    dups = lookup_duplicates(lookup).select(F.col("_region_id").alias("_REGION_ID"))
    if dups.isEmpty():
        return
    ids = bounded_broadcast(dups)
    used = history.select("_REGION_ID").join(ids, "_REGION_ID", "left_semi").agg(F.min("_REGION_ID")).first()[0]
    if used is not None:
        raise DuplicateLookupError(
            f"region id {used} used by history has more than one lookup row")


def widen_history(history: DataFrame) -> DataFrame:
    """History with the four nullable region attributes added (NULL for now)."""
    return history.select(*HISTORY_COLUMNS,
                          *[F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_WIDENING.fields])


def enrich_history(wide: DataFrame, lookup: DataFrame, check: str | None = "before") -> DataFrame:
    """UPDATE history from the lookup by region id, keeping every row.

    The lookup is broadcast after a size check, so history streams through a
    map-only hash join and one hot region id costs nothing extra.

    ``check`` decides how a used duplicate lookup id fails the job:
    ``"before"`` runs a separate check first (nothing is computed or written
    when it fails); ``"inline"`` fails the query itself on the first history
    row that meets a duplicate id, which costs no extra pass over history;
    ``None`` skips the check (the caller has made it).
    """
    if check == "before":
        assert_no_used_duplicates(lookup, wide)
    per_id = (lookup.groupBy("_region_id")
              .agg(F.count(F.lit(1)).alias("lookup_rows"),
                   F.first(F.struct(*ENRICHED_COLUMNS)).alias("new")))
    right = bounded_broadcast(per_id.select(F.col("_region_id").alias("_REGION_ID"),
                                            "lookup_rows", "new"))
    joined = wide.join(right, "_REGION_ID", "left")
    if check == "inline":
        # The message names a history column besides the key, so the check
        # stays above the join and never runs on unused lookup rows.
        message = F.concat(F.lit("region id "), F.col("_REGION_ID").cast("string"),
                           F.lit(" used by history has more than one lookup row (history time "),
                           F.coalesce(F.col("TIME"), F.lit("")), F.lit(")"))
        joined = joined.where(F.when(F.col("lookup_rows") > 1, F.raise_error(message))
                              .otherwise(F.lit(True)))
    matched = F.col("lookup_rows").isNotNull()
    passthrough = [c for c in wide.columns if c not in ENRICHED_COLUMNS]
    return joined.select(
        *passthrough,
        *[F.when(matched, F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in ENRICHED_COLUMNS])


def align_history(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """History in main's columns and order, chosen by name (never by position), and the columns ``keep``."""
    return enriched.select(
        F.col("SPEED").alias("current_speed"),
        F.col("_REGION_ID").alias("_region_id"),
        F.col("region"), F.col("_description"), F.col("p1"), F.col("p2"),
        F.col("TIME").alias("_last_updt"), *keep)


def main_ready(aligned: DataFrame) -> DataFrame:
    """Rows whose main columns are all non-null."""
    cond = F.lit(True)
    for c in MAIN_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return aligned.where(cond)


def main_quarantine(aligned: DataFrame) -> DataFrame:
    """Rows that break main's required columns, with a reason."""
    unknown = F.col("region").isNull() | F.col("_description").isNull() | \
        F.col("p1").isNull() | F.col("p2").isNull()
    cond = F.lit(False)
    for c in MAIN_COLUMNS:
        cond = cond | F.col(c).isNull()
    return aligned.where(cond).withColumn(
        "reason", F.when(unknown, F.lit("region_unknown")).otherwise(F.lit("null_required")))


def unmatched_history_regions(history: DataFrame, lookup: DataFrame) -> DataFrame:
    """History region ids that the lookup does not know, with rows and year span."""
    ids = bounded_broadcast(lookup.select(F.col("_region_id").alias("_REGION_ID")).distinct())
    year = history_year(F.col("TIME"))
    return (history.join(ids, "_REGION_ID", "left_anti")
            .groupBy("_REGION_ID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(year).alias("first_year"), F.max(year).alias("last_year")))


def box_edges() -> dict[str, Column]:
    """Numeric edges from the corner texts ``p1`` (north, west) and ``p2`` (south, east).

    Each corner splits at its first comma; an edge that is no decimal number is NULL.
    """
    def part(corner: str, i: int) -> Column:
        return as_double(F.trim(F.get(F.split(F.col(corner), ",", 2), i)))

    return {"north": part("p1", 0), "west": part("p1", 1), "south": part("p2", 0), "east": part("p2", 1)}


def bbox_numeric(lookup: DataFrame) -> DataFrame:
    """Numeric edges, centre and size of each lookup row's bounding box.

    Rows whose corners do not parse are left out.
    """
    out = lookup.select("_region_id", "region", "_description", *[c.alias(name) for name, c in box_edges().items()])
    out = out.where(F.col("north").isNotNull() & F.col("west").isNotNull()
                    & F.col("south").isNotNull() & F.col("east").isNotNull())
    return out.select("*",
                      ((F.col("north") + F.col("south")) / 2).alias("center_lat"),
                      ((F.col("west") + F.col("east")) / 2).alias("center_lon"),
                      (F.col("north") - F.col("south")).alias("height_deg"),
                      (F.col("east") - F.col("west")).alias("width_deg"))

"""The backfill job: landed snapshots and history files into main.

Snapshots become staging (via newline-delimited JSON, as loaded) and feed the
region lookup; history lines are parsed, written, widened by four nullable
columns, enriched from the lookup, aligned to main's columns and appended to
main.  Staging readings never reach main.

Every table write owns ``load_id`` partitions, so a rerun replaces its own
output; rows other writers put in main (the live stream) are untouched.  The
duplicate-lookup check runs before anything is written, so a failing job
leaves every table as it was.

A history file's load id is made from the file's name.  Whichever backfill loads
the file replaces what an earlier or interrupted one wrote, so main holds each
line once.  A manifest lists the files whose load was completed; incremental
loads skip those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.operators import regions, versions
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.schemas import HISTORY, HISTORY_WIDE, LOOKUP, MAIN, MAIN_COLUMNS, STAGING
from roadspeed.sinks import tables
from roadspeed.sources import history as hist
from roadspeed.sources import snapshots

BACKFILL_LOAD = "backfill"

STAGING_REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("bad_columns", T.ArrayType(T.StringType())),
    T.StructField("raw", T.StringType()),
])
HISTORY_REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("bad_fields", T.ArrayType(T.StringType())),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def line_quarantine(checked: DataFrame) -> DataFrame:
    """Rejects among checked history lines with a reason: a wrong field count, or bad fields."""
    return hist.rejected(checked).withColumn(
        "reason", F.when(F.col("n_fields") != 5, F.lit("field_count")).otherwise(F.lit("bad_fields")))
MAIN_REJECTS = T.StructType(MAIN.fields + [T.StructField("reason", T.StringType())])
MANIFEST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("history_load", T.StringType()),
])


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the tables under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def main(self) -> str:
        return self.path("main")

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def staging_ndjson(self) -> str:
        return self.path("staging_ndjson")

    @property
    def history(self) -> str:
        return self.path("history")

    @property
    def history_enriched(self) -> str:
        return self.path("history_enriched")

    @property
    def lookup(self) -> str:
        return self.path("lookup")

    @property
    def manifest(self) -> str:
        return self.path("history_manifest")

    @property
    def lookup_versions(self) -> str:
        return self.path("lookup_versions")

    def rejects(self, name: str) -> str:
        return self.path(f"rejects/{name}")


def create_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create main, staging, history, lookup and the reject tables if absent."""
    tables.ensure_table(spark, wh.main, MAIN)
    tables.ensure_table(spark, wh.staging, STAGING)
    tables.ensure_table(spark, wh.history, HISTORY)
    tables.ensure_table(spark, wh.lookup, LOOKUP, partitioned=False)
    tables.ensure_table(spark, wh.rejects("staging"), STAGING_REJECTS)
    tables.ensure_table(spark, wh.rejects("history_lines"), HISTORY_REJECTS)
    tables.ensure_table(spark, wh.rejects("history_rows"), MAIN_REJECTS)


def staging_load(spark: SparkSession, files: DataFrame, wh: Warehouse,
                 load_id: str = BACKFILL_LOAD) -> DataFrame:
    """Landed snapshot files to staging, through newline-delimited JSON.

    Records are reshaped (edges folded into corners), written one object per
    line with NULLs written out, loaded back under the main schema and
    written to staging.  Rejected records go to the staging reject table.
    """
    tables.ensure_table(spark, wh.staging, STAGING)
    tables.ensure_table(spark, wh.rejects("staging"), STAGING_REJECTS)
    ndjson = f"{wh.staging_ndjson}/{tables.LOAD_ID}={load_id}"
    tables.write_ndjson(snapshots.staging_rows(files), ndjson)
    loaded = tables.read_ndjson(spark, ndjson, STAGING)
    tables.write_load(loaded, wh.staging, load_id)
    tables.write_load(snapshots.staging_rejects(files), wh.rejects("staging"), load_id)
    return tables.read_table(spark, wh.staging, STAGING, load_ids=[load_id])


def build_lookup(spark: SparkSession, staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Rebuild the lookup from staging, inserted by column name, replacing the old one."""
    lookup = regions.region_lookup(staging).select(*[f.name for f in LOOKUP.fields])
    tables.replace_table(lookup, wh.lookup)
    return tables.read_table(spark, wh.lookup, LOOKUP, partitioned=False)


def history_load_id() -> Column:
    """The load that a history file's rows belong to, in every table."""
    return F.concat(F.lit("history-"), F.substring(F.sha2(F.col("file_name"), 256), 1, 24)).alias(tables.LOAD_ID)


def _file_loads(files: DataFrame) -> set[str]:
    """The loads of the files that ``files`` names: one id per file, made once per file."""
    return {row[0] for row in files.select("file_name").distinct().select(history_load_id()).collect()}


def _load_lines(lines: DataFrame, wh: Warehouse, loads: set[str]) -> None:
    """Put the accepted lines of whole files into history and the others into quarantine.

    Both come from the same checked lines, so the files' headers are looked up once.
    """
    checked = hist.checked_lines(lines)
    tables.replace_loads(line_quarantine(checked).select("*", history_load_id()), wh.rejects("history_lines"), loads)
    rows = hist.accepted(checked, keep_position=True).select(*HISTORY.fieldNames(), history_load_id())
    tables.replace_loads(rows, wh.history, loads)


def _replace_in_main(aligned: DataFrame, wh: Warehouse, loads: set[str]) -> None:
    """Put complete rows into main and the others into quarantine, in place of what both held of these loads."""
    tables.replace_loads(regions.main_quarantine(aligned), wh.rejects("history_rows"), loads)
    tables.replace_loads(regions.main_ready(aligned).select(*MAIN_COLUMNS, tables.LOAD_ID), wh.main, loads)


@contextmanager
def _kept(small: DataFrame) -> Iterator[DataFrame]:
    """A small table made from a large one, computed once while the block runs."""
    kept = small.cache()
    try:
        yield kept
    finally:
        kept.unpersist()


def _file_names(lines: DataFrame) -> DataFrame:
    """The names of the files that ``lines`` come from, one row each."""
    return lines.select("file_name").distinct()


def _history_to_main(spark: SparkSession, lines: DataFrame, names: DataFrame, wh: Warehouse,
                     attributed: Callable[[DataFrame, set[str]], DataFrame]) -> set[str]:
    """Load whole history files into history and main, each line once; returns their loads.

    ``names`` are the files' names.  ``attributed`` turns the history rows of these loads into
    rows of main that may lack region attributes; the incomplete ones are quarantined.
    """
    loads = _file_loads(names)
    _load_lines(lines, wh, loads)
    # Widening: rows written with five columns read NULL in the four new ones.
    wide = tables.read_table(spark, wh.history, HISTORY_WIDE, load_ids=sorted(loads), keep_load_id=True)
    _replace_in_main(attributed(wide, loads), wh, loads)
    # Commit: from here on the files count as loaded.
    names.select("file_name", history_load_id().alias("history_load")).write.mode("append").parquet(wh.manifest)
    return loads


def _from_lookup(spark: SparkSession, lookup: DataFrame, wh: Warehouse) -> Callable[[DataFrame, set[str]], DataFrame]:
    """Enrich history rows from the lookup, through the table of enriched history."""

    def attributed(wide: DataFrame, loads: set[str]) -> DataFrame:
        tables.replace_loads(regions.enrich_history(wide, lookup, check=None), wh.history_enriched, loads)
        enriched = tables.read_table(spark, wh.history_enriched, HISTORY_WIDE, load_ids=sorted(loads), keep_load_id=True)
        return regions.align_history(enriched, keep=[tables.LOAD_ID])

    return attributed


def traffic_backfill(spark: SparkSession, files: DataFrame, lines: DataFrame,
                     wh: Warehouse) -> DataFrame:
    """Run the whole backfill and return the rows it appended to main.

    The duplicate-lookup check runs first, so a failing job writes nothing,
    not even empty tables.
    """
    staging_new = snapshots.staging_rows(files)
    history_rows = hist.history_rows(lines)
    regions.assert_no_used_duplicates(regions.region_lookup(staging_new), history_rows)
    create_tables(spark, wh)

    staging = staging_load(spark, files, wh, BACKFILL_LOAD)
    lookup = build_lookup(spark, staging, wh)
    with _kept(_file_names(lines)) as names:
        loads = _history_to_main(spark, lines, names, wh, _from_lookup(spark, lookup, wh))
    return tables.read_table(spark, wh.main, MAIN, load_ids=sorted(loads))


def dated_backfill(spark: SparkSession, register: DataFrame, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Load history with the region attributes valid on each reading's own day; returns those rows of main.

    ``register`` holds dated entries of region attributes.  Its versions are kept as a
    table.  Readings without a complete version are quarantined.
    """
    create_tables(spark, wh)
    tables.replace_table(versions.lookup_versions(register), wh.lookup_versions)
    valid = tables.read_table(spark, wh.lookup_versions, versions.LOOKUP_VERSIONS, partitioned=False)
    with _kept(_file_names(lines)) as names:
        loads = _history_to_main(spark, lines, names, wh, lambda wide, _: _dated(wide, valid))
    return tables.read_table(spark, wh.main, MAIN, load_ids=sorted(loads))


def _dated(wide: DataFrame, valid: DataFrame) -> DataFrame:
    """History rows as rows of main, with the attributes valid on their own day."""
    return regions.align_history(versions.attributes_by_day(wide.drop(*regions.ENRICHED_COLUMNS), valid), keep=[tables.LOAD_ID])


def correct_history(spark: SparkSession, register: DataFrame, wh: Warehouse) -> set[str]:
    """Bring the history in main in line with ``register`` after entries were added or corrected.

    Only files with a reading whose attributes differ from those of the last run are written again,
    from the history table: readings that became complete move from quarantine to main, incomplete ones
    the other way, and live rows stay as they are.  Returns the loads rewritten, none in a rerun.  The
    kept versions change last, so an interrupted run is made good by the next one.
    """
    create_tables(spark, wh)
    tables.ensure_table(spark, wh.lookup_versions, versions.LOOKUP_VERSIONS, partitioned=False)
    before = tables.read_table(spark, wh.lookup_versions, versions.LOOKUP_VERSIONS, partitioned=False)
    now = tables.stored(versions.lookup_versions(register), "versions")
    wide = tables.read_table(spark, wh.history, HISTORY_WIDE, keep_load_id=True)
    rows = versions.attributes_by_day(wide.select("_REGION_ID", "TIME", tables.LOAD_ID), before)
    rows = rows.select("_REGION_ID", "TIME", tables.LOAD_ID, F.struct(*versions.ATTRIBUTES).alias("before"))
    moved = versions.attributes_by_day(rows, now).where(~F.col("before").eqNullSafe(F.struct(*versions.ATTRIBUTES)))
    # One id per file.
    loads = {row[0] for row in moved.select(tables.LOAD_ID).distinct().collect()}
    if loads:
        _replace_in_main(_dated(wide.where(F.col(tables.LOAD_ID).isin(sorted(loads))), now), wh, loads)
    tables.replace_table(now, wh.lookup_versions)
    return loads


def history_files_load(spark: SparkSession, path: str, wh: Warehouse) -> DataFrame:
    """Load a folder of raw delimited files into history; returns the accepted rows.

    Rejected lines are quarantined with their file, line number and reason.
    """
    create_tables(spark, wh)
    loads = _file_loads(hist.history_file_names(spark, path))
    _load_lines(hist.read_history_files(spark, path), wh, loads)
    return tables.read_table(spark, wh.history, HISTORY, load_ids=sorted(loads))


def committed_history_loads(spark: SparkSession, wh: Warehouse) -> DataFrame:
    tables.ensure_table(spark, wh.manifest, MANIFEST, partitioned=False)
    return tables.read_table(spark, wh.manifest, MANIFEST, partitioned=False)


def history_incremental_load(spark: SparkSession, files: DataFrame, lines: DataFrame,
                             wh: Warehouse) -> set[str] | None:
    """Load the history files of ``lines`` that no completed load holds yet.

    Returns the new files' loads, or None when every file was already loaded.
    The lookup is rebuilt from ``files`` (the landed snapshots).
    """
    create_tables(spark, wh)
    manifest = committed_history_loads(spark, wh)
    new_lines = lines.join(bounded_broadcast(manifest.select("file_name").distinct()),
                           "file_name", "left_anti")
    with _kept(_file_names(new_lines)) as names:
        if names.isEmpty():
            return None
        with _kept(regions.region_lookup(snapshots.staging_rows(files))) as known:
            regions.assert_no_used_duplicates(known, hist.history_rows(new_lines))
            lookup = build_lookup(spark, known, wh)
        return _history_to_main(spark, new_lines, names, wh, _from_lookup(spark, lookup, wh))


def backfilled_main(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Main's rows from history files whose load was completed."""
    loads = [row[0] for row in committed_history_loads(spark, wh).select("history_load").distinct().collect()]
    return tables.read_table(spark, wh.main, MAIN, load_ids=sorted(loads))

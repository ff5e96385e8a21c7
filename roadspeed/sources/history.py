"""History files, one row per stored line ``(file_name, line_no, line)``.

Line 0 of a file is its header.  A byte-order mark and a trailing carriage
return are removed from every line, empty lines are skipped, and a file's
delimiter is ``;`` when its header holds one, else ``,``.  Fields are taken by
position.  A data line is accepted when it has exactly five fields, a
non-empty time, whole decimal integers for region id, bus count and number of
reads, and a decimal number for the speed.  Digit grouping (``1,234``) is not
a number.

The per-file header is tiny (one row per file) and is broadcast after a size
check, so the lines themselves are never shuffled: one hot file holding a third
of all lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.text import as_double, as_long, strip_bom_cr, with_once
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.schemas import HISTORY_COLUMNS

# Header names after spaces are removed, mapped to the history table's names.
HEADER_RENAMES = {"REGION_ID": "_REGION_ID", "BUSCOUNT": "BUS_COUNT", "NUMBEROFREADS": "NR"}


def normalize_name(name: Column) -> Column:
    """Remove all spaces, then map whole names; idempotent."""
    bare = F.regexp_replace(name, " ", "")
    out = bare
    for old, new in HEADER_RENAMES.items():
        out = F.when(bare == F.lit(old), F.lit(new)).otherwise(out)
    return out


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, delimiter, names`` (normalized, in order)."""
    header = strip_bom_cr(F.col("line"))
    delim = F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(","))
    parts = F.when(delim == ";", F.split(header, ";", -1)).otherwise(F.split(header, ",", -1))
    return (lines.where(F.col("line_no") == 0)
            .select("file_name", delim.alias("delimiter"),
                    F.transform(parts, normalize_name).alias("names")))


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines with their file's delimiter and the split fields.

    Adds ``text`` (cleaned line), ``fields`` and ``n_fields``.
    """
    delims = bounded_broadcast(file_headers(lines).select("file_name", "delimiter"))
    data = (with_once(lines.where(F.col("line_no") > 0), text=strip_bom_cr(F.col("line")))
            .where(F.col("text") != ""))
    joined = data.join(delims, "file_name", "left")
    delim = F.coalesce(F.col("delimiter"), F.lit(","))
    fields = F.when(delim == ";", F.split(F.col("text"), ";", -1)) \
        .otherwise(F.split(F.col("text"), ",", -1))
    return (with_once(joined, fields=fields)
            .withColumn("n_fields", F.size("fields").cast("int"))
            .drop("delimiter"))


def _typed(fields: Column) -> dict[str, Column]:
    return {
        "TIME": F.when(F.get(fields, 0) != "", F.get(fields, 0)),
        "_REGION_ID": as_long(F.get(fields, 1)),
        "BUS_COUNT": as_long(F.get(fields, 2)),
        "NR": as_long(F.get(fields, 3)),
        "SPEED": as_double(F.get(fields, 4)),
    }


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line with typed fields, ``ok`` and ``bad_fields``."""
    split = split_fields(lines)
    typed = _typed(F.col("fields"))
    five = F.col("n_fields") == 5
    checked = with_once(split, **{n: F.when(five, c) for n, c in typed.items()})
    flags = [F.when(F.col(name).isNull(), F.lit(name)) for name in HISTORY_COLUMNS]
    bad = F.when(five, F.array_sort(F.array_compact(F.array(*flags)))) \
        .otherwise(F.array().cast("array<string>"))
    out = checked.select("file_name", "line_no", "line", "n_fields", *HISTORY_COLUMNS, bad.alias("bad_fields"))
    ok = five
    for name in HISTORY_COLUMNS:
        ok = ok & F.col(name).isNotNull()
    return out.withColumn("ok", ok)


def history_rows(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Accepted history rows: ``TIME, _REGION_ID, BUS_COUNT, NR, SPEED``.

    Repeated lines stay repeated.  ``keep_position`` also keeps ``file_name``
    and ``line_no``, which identify a line for sampling and lineage.
    """
    return accepted(checked_lines(lines), keep_position)


def accepted(checked: DataFrame, keep_position: bool = False) -> DataFrame:
    """The history rows of ``checked_lines``."""
    pos = ["file_name", "line_no"] if keep_position else []
    return checked.where(F.col("ok")).select(*pos, *HISTORY_COLUMNS)


def history_rejects(lines: DataFrame) -> DataFrame:
    """Rejected data lines: file, line number, field count, fields at fault, raw text."""
    return rejected(checked_lines(lines))


def rejected(checked: DataFrame) -> DataFrame:
    """The rejects of ``checked_lines``."""
    return (checked.where(~F.col("ok"))
            .select("file_name", "line_no", "n_fields", "bad_fields",
                    F.col("line").alias("raw")))


def row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that two tables with equal columns hold unequally often, with ``left_rows`` and ``right_rows``.

    NULL equals NULL.  Both sides are counted where they lie before they are shuffled.
    """
    one, none = F.lit(1), F.lit(0)
    both = left.select("*", one.alias("_l"), none.alias("_r")).unionByName(right.select("*", none.alias("_l"), one.alias("_r")))
    return (both.groupBy(*left.columns).agg(F.sum("_l").alias("left_rows"), F.sum("_r").alias("right_rows"))
            .where("left_rows <> right_rows"))


def history_file_names(spark, paths) -> DataFrame:
    """The ``file_name`` of each file that ``read_history_files`` reads; no file is opened."""
    return spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("file_name"))


def read_history_files(spark, paths, max_block_rows: int = 2_000_000) -> DataFrame:
    """Raw delimited files to ``(file_name, line_no, line)``, lines numbered from 0.

    Files are read as text split across tasks (lines end at ``\\n`` only, so a
    stray ``\\r`` inside a line stays in it).  A line's number is its
    position inside its split plus the number of lines in the file's earlier
    splits; those counts come from a small table with one row per split, so
    the lines themselves are never shuffled or gathered per file.  The text
    reader drops a byte-order mark at the start of a file, which the line
    rules would remove anyway.
    """
    from pyspark.sql.window import Window

    from roadspeed.operators.joins import bounded_broadcast

    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "block").agg(F.min("_seq").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = raw.join(bounded_broadcast(offsets, max_block_rows), ["file_name", "block"])
    line_no = (F.col("_before") + F.col("_seq") - F.col("_first")).cast("bigint")
    return joined.select("file_name", line_no.alias("line_no"), "line")

"""Landed snapshot files ``(file_name, endpoint_id, fetched_at, content)``.

Each file holds one JSON array of region objects, compact or spread over many
lines; the whole file is one row, so its formatting does not matter.  Records
follow the same rules as live messages (see ``roadspeed.functions.payloads``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import payloads as P
from roadspeed.operators import feed


def read_snapshot_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed JSON-array files as ``(file_name, content)``, one row per file.

    A snapshot is a single JSON document, so each file is read whole (one
    file per row, files spread across tasks); a file must fit in one task.
    """
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("value").alias("content")))


def _as_texts(files: DataFrame) -> DataFrame:
    return files.select("file_name", F.col("content").alias("text"))


def snapshot_items(files: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per array element of each file, with field texts and ``record_ok``."""
    return feed.typed_items(_as_texts(files), with_text=with_text)


def staging_rows(files: DataFrame, keep_position: bool = False) -> DataFrame:
    """Valid records of every file in main's seven columns (repeats kept)."""
    typed = P.typed_fields(P.string_columns())
    pos = ["file_name", "pos"] if keep_position else []
    return (snapshot_items(files).where(F.col("record_ok"))
            .select(*pos, *P.main_row_of(typed)))


def staging_rejects(files: DataFrame) -> DataFrame:
    """Files that are not one JSON array, and elements that are not valid records."""
    parsed = feed.parsed_messages(_as_texts(files))
    whole = (parsed.where(~F.col("message_ok"))
             .select("file_name", F.lit(None).cast("int").alias("pos"),
                     F.lit("file").alias("level"),
                     F.array().cast("array<string>").alias("bad_columns"),
                     F.col("text").alias("raw")))
    items = snapshot_items(files, with_text=True).where(~F.col("record_ok"))
    typed = P.typed_fields(P.string_columns())
    parts = items.select(
        "file_name", F.col("pos").cast("int"),
        F.when(F.col("is_object"), F.lit("record")).otherwise(F.lit("element")).alias("level"),
        F.when(F.col("is_object"), P.bad_columns_of(typed))
        .otherwise(F.array().cast("array<string>")).alias("bad_columns"),
        F.col("element").alias("raw"))
    return whole.unionByName(parts)

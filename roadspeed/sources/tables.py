"""Reading the landed tables of a data folder.

Each table is Parquet, named ``<table>.parquet`` inside the folder.  Only the
columns a job selects are read (the scan prunes the rest), and filters on
scalar columns are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_FILES = "snapshot_files"
ENDPOINT_POLLS = "endpoint_polls"
FEED_MESSAGES = "feed_messages"
HISTORY_CSV = "history_csv"
REGION_MASTER = "region_master"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A glob that matches the table for a file-stream source.

    File streams take a folder or a glob, not a bare file; a one-letter
    character class turns the path into a glob that matches only that file
    (or folder of part files).
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it arrived in fewer splits.

    Parsing text and JSON costs far more than moving it: a table stored as
    one unsplittable row group would otherwise be parsed by a single task.
    Large inputs already have more splits than slots and pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, FEED_MESSAGES))


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, SNAPSHOT_FILES))


def endpoint_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENDPOINT_POLLS)


def history_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, HISTORY_CSV))


def region_register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGION_MASTER)

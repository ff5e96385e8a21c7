"""Path-based Parquet tables with idempotent, load-scoped writes.

Every writer owns a ``load_id`` partition of the tables it appends to.  A write
replaces only its own partition, so a rerun or a
replayed micro-batch replaces its earlier output instead of adding to it, and
other writers' rows are never touched.  ``load_id`` is storage bookkeeping;
readers get the table's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.session import new_work_dir

LOAD_ID = "load_id"


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can read it before anything was written."""
    fs, hpath = _file_system(spark, path)
    fs.mkdirs(hpath)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partitioned: bool = True) -> None:
    """Create an empty table with ``schema`` when ``path`` does not exist yet."""
    if path_exists(spark, path):
        return
    fields = list(schema.fields)
    if partitioned:
        fields.append(T.StructField(LOAD_ID, T.StringType(), True))
    empty = spark.createDataFrame([], T.StructType(fields))
    writer = empty.write.mode("errorifexists")
    if partitioned:
        writer = writer.partitionBy(LOAD_ID)
    writer.parquet(path)


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Replace partition ``load_id`` of the table at ``path`` with ``df``.

    The partition's own folder is overwritten, so a rerun without rows leaves
    none of its earlier rows.
    """
    df.write.mode("overwrite").parquet(f"{path}/{LOAD_ID}={load_id}")


def load_ids(spark: SparkSession, path: str) -> set[str]:
    """The loads that the table at ``path`` holds, from the names of its partitions."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return set()
    names = [entry.getPath().getName() for entry in fs.listStatus(hpath)]
    return {name.partition("=")[2] for name in names if name.startswith(f"{LOAD_ID}=")}


def _part_files(spark: SparkSession, path: str, loads: set[str]) -> set[tuple[str, str]]:
    """Load and name of each file with rows in the partitions ``loads``; no column is read."""
    files = spark.read.schema(f"{LOAD_ID} string").parquet(path).where(F.col(LOAD_ID).isin(sorted(loads)))
    return {tuple(row) for row in files.select(LOAD_ID, "_metadata.file_name").distinct().collect()}


def replace_loads(df: DataFrame, path: str, loads: set[str]) -> None:
    """Replace the partitions ``loads`` of the table at ``path`` with ``df``, which names each row's load.

    A load without rows is emptied if the table held it before.  Such loads are known by the
    files that the write left in place, so ``df`` is computed only once.
    """
    spark = df.sparkSession
    before = load_ids(spark, path) & loads
    files = _part_files(spark, path, before) if before else set()
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_ID).parquet(path))
    if files:
        for load_id in {load for load, _ in files & _part_files(spark, path, before)}:
            write_load(df.drop(LOAD_ID).limit(0), path, load_id)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table (for tables rebuilt from scratch on each run)."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               partitioned: bool = True, load_ids: list[str] | None = None,
               keep_load_id: bool = False) -> DataFrame:
    """Read a table under its declared schema; columns it lacks read as NULL.

    Passing the schema keeps ``load_id`` a string and lets rows written
    before a column was added read NULL in it.
    """
    fields = list(schema.fields)
    if partitioned:
        fields.append(T.StructField(LOAD_ID, T.StringType(), True))
    df = spark.read.schema(T.StructType(fields)).parquet(path)
    if partitioned and load_ids is not None:
        df = df.where(F.col(LOAD_ID).isin(load_ids))
    if partitioned and not keep_load_id:
        df = df.drop(LOAD_ID)
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    This cuts the lineage: later steps read the files, which outlive the
    executors that wrote them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_ndjson(df: DataFrame, path: str) -> None:
    """Newline-delimited JSON, one compact object per row, NULLs written out."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("allowSingleQuotes", "false").json(path)

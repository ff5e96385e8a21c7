"""Main, staging, history and lookup as catalog tables that SQL users query by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.operators import regions
from roadspeed.schemas import HISTORY, HISTORY_WIDENING, LOOKUP, MAIN, STAGING

TABLES = {"main": MAIN, "staging": STAGING, "lookup": LOOKUP, "history": HISTORY}


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and its four tables where they are absent; history with five columns.

    ``location`` is where a new database keeps its tables, by default in the warehouse.
    """
    place = " LOCATION '" + location.replace("'", "\\'") + "'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    for name, schema in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_columns(schema)}) USING parquet")


def replace_rows(table: str, rows: DataFrame) -> None:
    """Replace a table's rows, by column name; columns that ``rows`` lacks become NULL."""
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} BY NAME SELECT * FROM {{rows}}", rows=rows)


def widen_history(spark: SparkSession, database: str) -> None:
    """Add the region attributes to the history table; rows loaded before read NULL in them."""
    table = f"`{database}`.`history`"
    present = spark.table(table).columns
    missing = T.StructType([f for f in HISTORY_WIDENING if f.name not in present])
    if len(missing):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns(missing)})")


def load_tables(spark: SparkSession, database: str, main: DataFrame, staging: DataFrame, lookup: DataFrame,
                history: DataFrame, location: str | None = None) -> None:
    """Fill the four tables; a rerun replaces their rows.

    Nothing is written when a region id that history uses has two lookup rows.  ``history``
    is read several times, so rows that are costly to make should be stored before.
    """
    regions.assert_no_used_duplicates(lookup, history)
    create_tables(spark, database, location)
    for name, rows in (("main", main), ("staging", staging), ("lookup", lookup), ("history", history)):
        replace_rows(f"`{database}`.`{name}`", rows)
    widen_history(spark, database)
    # A table cannot be overwritten from itself, so the rows to enrich come from where they were loaded.
    wide = regions.widen_history(history)
    replace_rows(f"`{database}`.`history`", regions.enrich_history(wide, spark.table(f"`{database}`.`lookup`"), check=None))


def column_profile(spark: SparkSession, database: str, tables: tuple[str, ...] = tuple(TABLES)) -> DataFrame:
    """Rows, NULLs and exact distinct values of each column of the database's ``tables``.

    Every column is read by itself, and its equal values are counted where they lie before
    they are shuffled.
    """
    found = []
    for name in tables:
        table = spark.table(f"`{database}`.`{name}`")
        for i, column in enumerate(table.columns, start=1):
            values = table.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            counts = {"rows": F.sum("n"), "nulls": F.sum(F.when(F.col("value").isNull(), F.col("n"))), "distinct_values": F.count("value")}
            found.append(values.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(k) for k, c in counts.items()]).select(
                F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(column).alias("column_name"), *counts))
    return reduce(DataFrame.unionByName, found)

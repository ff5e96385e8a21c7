"""Reading the text tables; intermediate tables are kept with ``stored``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sinks.tables import stored
from ..sources.tables import read_table

__all__ = ["benchmark", "documents", "labels", "pages", "read_table", "stored"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "benchmark")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pages")

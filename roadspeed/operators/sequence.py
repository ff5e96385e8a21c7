"""Ordered-sequence operators that never put a whole key into one task.

A window partitioned only by region (or endpoint) sends every row of that key
to one task; with one key holding a third of all rows that task becomes the
whole job.  These helpers partition by ``(key, bucket)`` instead, where the
bucket is a slice of the ordering column (a day, an hour, an id range), and
carry what crosses a bucket boundary through a small per-bucket table:

* ``previous_row``: the preceding row's values (lag over the whole key);
* ``running_max``: the running maximum of a value over the whole key;
* ``trailing_range_stats``: count and mean over a trailing time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadspeed.operators.joins import bounded_broadcast

BUCKET = "_bucket"


def _join_bucket_table(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(bounded_broadcast(table), [*keys, BUCKET], "left")


def previous_row(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                 bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: the value of the previous
    row of the same key in ``order`` (which must be a total order), NULL for
    the key's first row."""
    data = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    local = data.select("*", F.row_number().over(w).alias("_rn"),
                        *[F.lag(c).over(w).alias("_local_" + c) for c in carry])
    last = (data.groupBy(*keys, BUCKET)
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = last.select(*keys, BUCKET, F.lag("_last").over(wb).alias("_carry"))
    joined = _join_bucket_table(local, carried, keys)
    first = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("_carry")[c]).otherwise(F.col("_local_" + c)).alias(prefix + c)
          for c in carry])


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str,
                bucket: Column, out: str, include_current: bool = True) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the key's rows up to this one
    (or strictly before it when ``include_current`` is false)."""
    data = df.withColumn(BUCKET, bucket)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = data.withColumn("_local", F.max(value).over(w))
    per_bucket = data.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, BUCKET, F.max("_bmax").over(wb).alias("_carry"))
    joined = _join_bucket_table(local, carried, keys)
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(out))


def trailing_range_stats(df: DataFrame, keys: list[str], micros: str, value: str,
                         span_seconds: int, prefix: str = "window_") -> DataFrame:
    """Count and mean of ``value`` over the key's rows with time in
    ``[t - span, t]`` (the row itself and its peers included).

    Rows are bucketed by ``span``; each row is also copied into the next
    bucket as context, so every frame lies inside one bucket partition.
    """
    span = span_seconds * 1_000_000
    base = df.withColumn(BUCKET, F.floor(F.col(micros) / F.lit(span)).cast("bigint"))
    own = base.withColumn("_own", F.lit(True))
    ctx = base.withColumn(BUCKET, F.col(BUCKET) + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(ctx)
    w = Window.partitionBy(*keys, BUCKET).orderBy(micros).rangeBetween(-span, 0)
    stats = both.select("*", F.count(F.lit(1)).over(w).alias(prefix + "n"),
                        F.avg(value).over(w).alias(prefix + "avg"))
    return stats.where(F.col("_own")).select(*df.columns, prefix + "n", prefix + "avg")

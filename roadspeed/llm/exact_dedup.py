"""Exact deduplication of texts that differ in white space only.

Copies are merged in three steps, and each step groups by the whole normalised
text beside its digest, so that texts are compared in full each time:

1. every task merges the copies among its own rows (the partial aggregation);
2. the rest meets by digest and salt, so a text with very many copies is spread
   over several tasks;
3. one row for each salt is merged into the group's result.

A group's best row is found through one decimal number that orders rows by
length and id. Such buffers let Spark aggregate by hashing; a struct would make
it sort the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _last_id() -> Column:
    return F.lit((1 << 63) - 1).cast("decimal(20,0)")


def _id_range() -> Column:
    return F.lit("20000000000000000000").cast("decimal(20,0)")


def rank(text: Column, row_id: Column) -> Column:
    """A number that is larger for longer texts and, among equally long ones, for smaller ids."""
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(10,0)")
    return (length * _id_range() + (_last_id() - row_id.cast("decimal(20,0)"))).cast("decimal(38,0)")


def ranked_id(number: Column) -> Column:
    """The id inside a rank."""
    return (_last_id() - number % _id_range()).cast("long")


def without_white_space(text: Column) -> Column:
    """The text without spaces and the controls 9 to 13; null becomes empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = 8) -> DataFrame:
    """Name the row that stays for every row of ``docs``.

    Of equal texts the longest original stays, then the smallest id. Null and
    blank texts are equal to each other. Returns one row per input row: the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text). Ids must be unique integers. An empty table gives an empty result.
    Should two different texts ever share a digest, the job fails and names it.
    """
    text = without_white_space(F.col(text_column))
    source = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"),
                         text.alias("_content"))
    rows = source.select(
        F.sha2("_content", 256).alias("_digest"), "_content",
        F.pmod(F.xxhash64("_id"), F.lit(salts)).alias("_salt"),
        rank(F.col("_text"), F.col("_id")).alias("_rank"))
    salted = rows.groupBy("_digest", "_content", "_salt").agg(F.max("_rank").alias("_rank"),
                                                              F.count("*").alias("_rows"))
    texts = (salted.repartition("_digest").groupBy("_digest", "_content")
             .agg(F.max("_rank").alias("_rank"), F.sum("_rows").alias("_rows")))
    one_text = F.when(F.count("*") == 1, F.max("_rank")).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the digest "), F.first("_digest"))).cast("decimal(38,0)"))
    groups = (texts.groupBy("_digest").agg(one_text.alias("_rank"), F.sum("_rows").alias("group_size"))
              .select("_digest", "group_size", ranked_id(F.col("_rank")).alias("keep_id")))
    # A large group meets its members under every salt; a single row has only its own.
    own = lambda row_id: F.pmod(F.xxhash64(row_id), F.lit(salts))
    met = groups.withColumn("_salt", F.explode(F.when(F.col("group_size") == 1, F.array(own("keep_id"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))))
    members = source.select("_id", own("_id").alias("_salt"), F.sha2("_content", 256).alias("_digest"))
    return members.join(met, ["_digest", "_salt"]).select(
        F.col("_id").alias(id_column), "keep_id", "group_size", (F.col("_id") == F.col("keep_id")).alias("kept"),
        F.col("_digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Of rows that share the id that stays, one is kept.
    """
    found = stored(exact_duplicates(docs, id_column, text_column).select(id_column, "kept"), "exact-copies")
    unique = docs.join(found.where(~F.col("kept")).select(id_column), id_column, "left_anti").select(*docs.columns)
    repeated = found.where("kept").groupBy(id_column).count().where("count > 1").select(id_column)
    if repeated.isEmpty():
        return unique
    once = unique.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return unique.join(repeated, id_column, "left_anti").unionByName(once).select(*docs.columns)

"""Finding benchmark passages inside documents by a prefix-filtered set join.

A window is a run of consecutive words of a benchmark item. A document can hold
a window only if it holds every word of it, the rarest one included: with full
containment asked for, the filter's prefix is that single word. So the documents'
words are joined with the rarest word of each window, the word's place in the
window and the document's length bound where the window can lie, and the words
there are compared one by one.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in their own case; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _folded(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def benchmark_windows(items: DataFrame, docs: DataFrame, window: int, item_column: str,
                      text_column: str) -> DataFrame:
    """All windows of all items, each with its rarest word by the documents' own counts."""
    words = items.select(F.col(item_column).cast("string").alias("item_id"),
                         word_array(_folded(F.col(text_column))).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    windows = (words.select("item_id", "_words", F.explode(starts).alias("_start"))
               .select("item_id", F.slice("_words", F.col("_start"), F.lit(window)).alias("_window")).distinct())
    vocabulary = words.select(F.explode("_words").alias("_word")).select(_key(F.col("_word")).alias("_key")).distinct()
    counts = (docs.select(F.explode(word_array(F.col(text_column))).alias("_word"))
              .select(_key(F.col("_word")).alias("_key")).join(vocabulary, "_key").groupBy("_key").count())
    ranked = (windows.select("item_id", "_window", F.posexplode("_window").alias("_offset", "_word"))
              .withColumn("_key", _key(F.col("_word"))).join(counts, "_key", "left")
              .select("item_id", "_window",
                      F.struct(F.coalesce("count", F.lit(0)).alias("count"), "_key", "_offset").alias("_rarity")))
    rarest = ranked.groupBy("item_id", "_window").agg(F.min("_rarity").alias("_rarest"))
    return (rarest.where("_rarest.count > 0")
            .select("item_id", F.size("_window").alias("_size"), F.array_join("_window", " ").alias("_window"),
                    F.col("_rarest._key").alias("_key"), F.col("_rarest._offset").alias("_offset")))


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                      text_column: str = "text", window: int = 13, keys_at_once: int = 1_000_000) -> DataFrame:
    """Every occurrence of a window in a document: the id, ``item_id``, ``start`` and ``size`` in words.

    Words are compared with A-Z folded to a-z. Items shorter than ``window``
    words, but not empty, are one window. The windows' rarest words are sent to
    all executors in parts of at most ``keys_at_once`` 8-byte keys.
    """
    windows = stored(benchmark_windows(items, docs, window, item_column, text_column), "benchmark-windows")
    keys = windows.select("_key").distinct()
    parts = max(1, ceil(keys.count() / keys_at_once))
    words = docs.select(F.col(id_column).alias("_id"), word_array(F.col(text_column)).alias("_words"))
    placed = words.select("_id", "_words", F.posexplode("_words").alias("_at", "_word")).withColumn(
        "_key", _key(F.col("_word")))
    before = F.least(F.col("_at"), F.lit(window - 1))
    found = reduce(DataFrame.unionAll, [
        placed.join(F.broadcast(keys.where(F.pmod(F.col("_key"), F.lit(parts)) == part)), "_key")
        .select("_id", "_key", "_at", before.alias("_before"),
                F.slice("_words", F.col("_at") - before + 1, before + window).alias("_near"))
        for part in range(parts)])
    begins = F.col("_before") - F.col("_offset")
    fits = (begins >= 0) & (begins + F.col("_size") <= F.size("_near"))
    same = _folded(F.array_join(F.slice("_near", begins + 1, F.col("_size")), " ")) == F.col("_window")
    return (found.join(windows, "_key").where(fits).where(same)
            .select(F.col("_id").alias(id_column), "item_id", (F.col("_at") - F.col("_offset")).alias("start"),
                    F.col("_size").alias("size")))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                      text_column: str = "text", window: int = 13, words_per_hit: int = 20) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    Returns one row per document: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids of the items found) and
    ``contaminated`` (some word is hit, and at least one in ``words_per_hit``).
    Null and empty texts have no words and are clean; an item that is repeated
    counts once; an empty benchmark leaves every document clean.
    """
    matches = benchmark_matches(docs, items, id_column, item_column, text_column, window)
    places = F.transform("_spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))
    hits = (matches.groupBy(F.col(id_column).alias("_hit_id"))
            .agg(F.collect_set(F.struct("start", "size")).alias("_spans"), F.collect_set("item_id").alias("_items"))
            .select("_hit_id", F.size(F.array_distinct(F.flatten(places))).cast("long").alias("_hit"),
                    F.array_sort("_items").alias("_items")))
    sizes = docs.select(F.col(id_column), F.size(word_array(F.col(text_column))).cast("long").alias("n_words"))
    n_hit = F.coalesce("_hit", F.lit(0).cast("long"))
    return sizes.join(hits, sizes[id_column] == hits["_hit_id"], "left").select(
        id_column, "n_words", n_hit.alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``benchmark_overlap`` finds contaminated."""
    found = benchmark_overlap(docs, items, id_column)
    return docs.join(found.where("contaminated").select(id_column), id_column, "left_anti").select(*docs.columns)

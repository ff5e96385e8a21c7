"""Near duplicates: an exact Jaccard join over word shingles by signature trees.

1. Every text becomes the set of its distinct shingles. Equal sets are one class from
   here on.
2. Shingles are put in one order for all texts, common ones last. The common ones
   are told by a vector of counters of fixed size. Two similar sets must share several of
   the first shingles in that order, a number that follows from their sizes, so sets
   that share too few with any others are done.
3. The rest falls into clusters by size and shared shingles. Clusters of bounded size, or pairs of
   parts of larger ones, become signature trees, one in each task. A task returns only the
   links that connect its similar sets, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .linear import summed_counters
from .signature_tree import similar_sets
from .tables import stored
from .text import U64, Block, blocks, mix, words

COUNTER_BITS = 20
_CLASS_SHIFT = 58
_FACTOR = U64(0xD6E8FEB86659FD93)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words and its text's number; shorter texts are one run."""
    _, _, hashes, rows = words(block)
    counts = np.bincount(rows, minlength=len(block.edges) - 1)
    firsts = np.cumsum(counts) - counts
    starts = np.arange(len(rows) - size + 1)
    starts = starts[rows[starts] == rows[starts + size - 1]] if len(starts) else starts
    runs = np.full(len(starts), size, U64)
    for k in range(size):
        runs = runs * _FACTOR + hashes[starts + k]
    found, owners = [mix(runs)], [rows[starts]]
    for short in range(1, size):
        texts = np.flatnonzero(counts == short)
        runs = np.full(len(texts), short, U64)
        for k in range(short):
            runs = runs * _FACTOR + hashes[firsts[texts] + k]
        found.append(mix(runs))
        owners.append(texts)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], owners[order]


def shingle_sets(block: Block, size: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in the common order, one text after the other, and where each begins."""
    hashes, owners = shingles(block, size)
    keys = classes[(hashes >> U64(64 - COUNTER_BITS)).astype(np.int64)] << U64(_CLASS_SHIFT) | hashes >> U64(64 - _CLASS_SHIFT)
    texts = len(block.edges) - 1
    edges = np.searchsorted(owners, np.arange(texts + 1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[new], np.searchsorted(owners[new], np.arange(texts + 1))


def commonness(docs: DataFrame, size: int) -> np.ndarray:
    """A class from 0 to 60 for each counter: how far its shingles exceed the mean count, in powers of two."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for block in blocks(batch.column(0)):
            hashes, _ = shingles(block, size)
            np.add.at(total, (hashes >> U64(64 - COUNTER_BITS)).astype(np.int64), np.int32(1))

    counts = summed_counters(docs.select("text"), count, 1 << COUNTER_BITS)
    usual = 2 * counts.mean() + 8
    return np.clip(np.ceil(np.log2(np.maximum(counts, 1) / usual)), 0, 60).astype(U64)


def _needed(n: Column | np.ndarray, percent: int) -> tuple:
    """How many shingles a set sends, and how many of them a similar set shares at least."""
    kept = -(-n * percent // 100)
    return n - kept + 1 + n // 16, 1 + kept // 16


def _describe(docs: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """For each text: its set's size and identifier, and the first shingles in the common order."""
    classes = classes.astype(np.uint8)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = classes.astype(U64)
        for batch in batches:
            sent: set[int] = set()
            for block in blocks(batch.column(1)):
                keys, edges = shingle_sets(block, size, order)
                n = np.diff(edges)
                sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(keys + U64(1)))])
                ids = mix(sums[edges[1:]] - sums[edges[:-1]] + n.astype(U64)).view(np.int64)
                first = np.minimum(_needed(n, percent)[0], n)
                for i, set_id in enumerate(ids.tolist()):
                    if set_id in sent:
                        first[i] = 0
                    sent.add(set_id)
                ends = np.append(0, np.cumsum(first))
                places = np.arange(ends[-1]) + np.repeat(edges[:-1] - ends[:-1], first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(n)), pa.array(n), pa.array(ids),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[places].view(np.int64)))],
                    ["id", "n", "set_id", "first"])

    return docs.mapInArrow(describe, "id long, n long, set_id long, first array<long>")


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and set, those whose token belongs to two sets or more, once each."""
    held, matched = None, False
    for batch in batches:
        table = np.stack([np.asarray(batch.column(i)) for i in range(3)])
        if held is not None:
            table = np.concatenate([held, table], axis=1)
        new = np.ones(table.shape[1], bool)
        new[1:] = (table[:2, 1:] != table[:2, :-1]).any(axis=0)
        table = table[:, new]
        same = table[0, 1:] == table[0, :-1]
        keep = np.append(same, False) | np.append(matched, same)
        held, matched = table[:, -1:], bool(keep[-1])
        rows = table[:, :-1][:, keep[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in rows], ["token", "set_id", "n"])
    if matched:
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in held], ["token", "set_id", "n"])


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a similar one, each with its clusters: ``set_id``, ``n``, ``cluster``.

    Similar sets lie in the same band of sizes or in neighbouring ones. Each pair of
    neighbouring bands is clustered by itself, so a set has up to two clusters.
    """
    tokens = sets.select(F.explode("first").alias("token"), "set_id", "n")
    common = F.shiftrightunsigned("token", _CLASS_SHIFT) > 0
    schema = "token long, set_id long, n long"
    rare = tokens.where(~common).repartition("token").sortWithinPartitions("token", "set_id").mapInArrow(_shared_only, schema)
    band = F.floor(F.log(F.col("n")) / (log(100 / percent) * 1.0001)) if percent < 100 else F.col("n")
    shared = stored(rare.unionAll(tokens.where(common).distinct())
                    .select("token", "set_id", "n", F.explode(F.array(band, band - 1)).alias("band"))
                    .select(F.xxhash64("token", "band").alias("token"), F.xxhash64("set_id", "band").alias("member"), "set_id", "n"),
                    "shared-shingles")
    kept = F.ceil(F.col("n") * percent / 100)
    enough = shared.groupBy("member", "n").count().where(F.col("count") >= 1 + F.floor(kept / 16)).select("member")
    likely = shared.join(enough, "member")
    leaders = likely.groupBy("token").agg(F.min("member").alias("leader"), F.max("member").alias("last")).where("leader < last")
    links = stored(likely.join(leaders, "token").select("member", "leader", "set_id", "n").distinct(), "shared-links")
    found = connected_components(links.select("member", "leader"))
    members = links.select("member", "set_id", "n").distinct()
    return members.join(found, members["member"] == found["node"], "left").select(
        "set_id", "n", F.coalesce("component", "member").alias("cluster"))


def similar_links(docs: DataFrame, sets: DataFrame, size: int, percent: int, task_shingles: int) -> DataFrame:
    """Links between the representatives of similar sets, enough to connect all that are similar."""
    clusters = stored(_clusters(sets, percent), "clusters")
    extent = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / task_shingles).alias("parts"))
    bins = 1 + (clusters.agg(F.sum("n")).first()[0] or 0) // task_shingles
    first = sets.groupBy("set_id").agg(F.min("id").alias("id"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    placed = (clusters.join(extent, "cluster").join(first, "set_id").withColumn("part", part)
              .select("id", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"),
                      (F.col("parts") > 1).alias("alone"),
                      F.when(F.col("parts") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins))).alias("bin"))
              .select("id", "part", "alone", "bin", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    texts = docs.join(placed, "id")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        no_classes = np.zeros(1 << COUNTER_BITS, U64)
        sets = []
        for block in blocks(table["text"]):
            keys, edges = shingle_sets(block, size, no_classes)
            sets += [keys[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        ids = table["id"].to_numpy()
        links = similar_sets(sets, table["part"].to_numpy(), percent, key[2].as_py() != key[3].as_py())
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return texts.groupBy("alone", "bin", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                    percent: int = 80, task_shingles: int = 2_000_000) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Words stand between white space, with A-Z folded to a-z. A text with fewer than
    ``size`` words is one shingle; null and blank texts have none and stay alone.
    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the
    smallest id that a chain of similar texts reaches. Ids must be unique integers.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(_describe(docs, size, percent, commonness(docs, size)), "shingle-sets")
    found = connected_components(similar_links(docs, sets.where("n > 0"), size, percent, task_shingles))
    classes = sets.where("n > 0").groupBy("set_id").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    moved = (classes.join(found, classes["first_id"] == found["node"], "left").where("copies > 1 or component is not null")
             .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    alone = F.col("n") == 0
    return sets.select("id", "n", "set_id").join(moved, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.coalesce("component_id", "id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id."""
    found = near_duplicates(docs, id_column, text_column)
    dropped = found.where(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)

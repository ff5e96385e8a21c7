"""Linear classifiers over hashed character n-grams.

A text's features are the n-grams that it holds, however often: each is hashed into
one of ``2 ** BITS`` buckets. Counts over many texts are summed as vectors of that
fixed size. A trained model has weights for a bounded number of buckets and zero
for the rest, so scoring a text is one look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import U64, Block, Spans, blocks, mix, words

BITS = 20
_SLICE = 1 << 16
#: Vectors of so many tasks are summed together first.
TASKS_TOGETHER = 64
#: In place of an n-gram size: how much a text repeats itself.
REPETITION = 0


def repetition_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """One bucket for each text with two words or more: the tenth in which its share of new word pairs lies."""
    _, _, hashes, rows = words(block)
    inside = rows[1:] == rows[:-1]
    pairs = mix(hashes[:-1] * U64(3) + hashes[1:])[inside]
    owners, texts = rows[1:][inside], len(block.edges) - 1
    total = np.bincount(owners, minlength=texts)
    order = np.lexsort((pairs, owners))
    new = np.ones(len(order), bool)
    new[1:] = (pairs[order][1:] != pairs[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    distinct = np.bincount(owners[order][new], minlength=texts)
    having = np.flatnonzero(total)
    return (distinct[having] * 10 // total[having]).astype(np.int32), having.astype(np.int32)


def ngram_buckets(block: Block, sizes: tuple[int, ...], fold_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of every n-gram of a block and its text's number."""
    starts = np.flatnonzero((block.data & 0xC0) != 0x80)
    counts = np.diff(np.searchsorted(starts, block.edges))
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    bounds = np.append(starts, len(block.data))
    spans = Spans(block.data, fold_case)
    for size in sizes:
        if size == REPETITION:
            yield repetition_buckets(block)
            continue
        if len(rows) < size:
            continue
        inside = rows[:len(rows) - size + 1] == rows[size - 1:]
        hashes = spans.hashes(bounds[:-size][inside], bounds[size:][inside]) + U64(size)
        hashes = (hashes ^ (hashes >> U64(32))) * U64(0xD6E8FEB86659FD93)
        yield (hashes >> U64(64 - BITS)).astype(np.int32), rows[:len(inside)][inside]


def text_features(block: Block, sizes: tuple[int, ...], fold_case: bool, wanted: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of a block whose bucket is wanted, by text."""
    found = [rows[keep].astype(np.int64) << BITS | buckets[keep]
             for buckets, rows in ngram_buckets(block, sizes, fold_case)
             for keep in [wanted[buckets]]]
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def task_counters(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> DataFrame:
    """Each task's vector of counters, cut into slices, with the number of the group of tasks it is summed with."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int32)
        for batch in batches:
            count(batch, total)
        for i in range(0, size, _SLICE):
            if total[i:i + _SLICE].any():
                # All lowest bytes first: the other ones are mostly zero and shrink to nothing in the shuffle.
                planes = total[i:i + _SLICE].view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_pydict({"slice": [i], "counts": [planes]})

    found = rows.mapInArrow(partial, "slice long, counts binary")
    return found.withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_TOGETHER))


def counter_slices(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int,
                   finish: Callable[[int, np.ndarray], np.ndarray] = lambda first, total: total) -> Iterator[tuple[int, bytes]]:
    """Sum a vector of ``size`` counters over all rows; ``count`` adds a batch's rows to it.

    Every task fills a vector of its own. The vectors are cut into slices and summed slice by slice
    on the executors, first over groups of tasks and then over the groups, so that no worker holds all
    tasks' vectors. The driver gets what ``finish`` makes of each slice and its start, a few slices at a
    time; slices of zeros are left out.
    """

    def from_planes(counts: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(counts, np.uint8).reshape(4, -1).T).view(np.int32)[:, 0].astype(np.int64)

    def add_tasks(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": frame["slice"][:1], "counts": [sum(map(from_planes, frame["counts"])).tobytes()]})

    def add_groups(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in frame["counts"])
        return pd.DataFrame({"slice": frame["slice"][:1], "counts": [finish(int(frame["slice"].iloc[0]), total).tobytes()]})

    schema = "slice long, counts binary"
    groups = task_counters(rows, count, size).groupBy("slice", "tasks").applyInPandas(add_tasks, schema)
    for part in groups.groupBy("slice").applyInPandas(add_groups, schema).toLocalIterator():
        yield part["slice"], part["counts"]


def summed_counters(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """The whole vector of ``counter_slices``."""
    total = np.zeros(size, np.int64)
    for first, counts in counter_slices(rows, count, size):
        total[first:first + len(counts) // 8] = np.frombuffer(counts, np.int64)
    return total


class Examples(NamedTuple):
    """Texts as lists of features: ``features[edges[i]:edges[i + 1]]`` are those of text i."""

    features: np.ndarray
    edges: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0.0], np.cumsum(weights[self.features])])
        return running[self.edges[1:]] - running[self.edges[:-1]]

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.features, np.repeat(values, np.diff(self.edges)), size)


def minimise(examples: Examples, scale: np.ndarray, slopes: Callable[[np.ndarray], np.ndarray], penalty: float,
             steps: int, rate: float = 0.1, bias: float = 0.0, start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Fit weights over scaled features by full-batch steps of adaptive size.

    ``slopes`` turns the texts' scores into the slope of the loss at each of them;
    ``start`` and ``bias`` are the first weights, zero unless given. Returns the weights of the unscaled features and the bias.
    """
    point = np.append(np.zeros(len(scale)) if start is None else start, bias)
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        slope = slopes(examples.sums(point[:-1] * scale) + point[-1])
        gradient = np.append(examples.spread(slope, len(scale)) * scale + penalty * point[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        point -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return point[:-1] * scale, float(point[-1])


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


class LinearModel(NamedTuple):
    """Bucket weights, a bias, and how texts become features."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    sizes: tuple[int, ...]
    fold_case: bool

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance of label 1 for each whole text; null and empty texts get the bias alone."""
        table = np.zeros(1 << BITS)
        table[self.buckets] = self.weights
        wanted, out = table != 0, np.full(len(column), self.bias)
        for block in blocks(column):
            rows, buckets = text_features(block, self.sizes, self.fold_case, wanted)
            out[block.first:block.first + len(block.edges) - 1] += np.bincount(rows, table[buckets], len(block.edges) - 1)
        return sigmoid(out)


def score_texts(docs: DataFrame, model: LinearModel, id_column: str, text_column: str) -> DataFrame:
    """One row per input row: the id and ``score``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)


def collect_examples(rows: DataFrame, sizes: tuple[int, ...], fold_case: bool, buckets: np.ndarray
                     ) -> tuple[np.ndarray, Examples]:
    """Bring a bounded set of rows (``label`` int, ``text``) to the driver, as labels and chosen features."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            for block in blocks(batch.column(1)):
                count = len(block.edges) - 1
                rows, found = text_features(block, sizes, fold_case, place >= 0)
                ends = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, count),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(place[found]))], ["label", "features"])

    table = rows.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(
        extract, "label int, features array<int>").toArrow()
    features = table["features"].combine_chunks()
    edges = np.append(0, np.cumsum(np.asarray(features.value_lengths()))).astype(np.int64)
    return table["label"].to_numpy(), Examples(features.flatten().to_numpy(zero_copy_only=False).astype(np.int64), edges)


def keep_scores(docs: DataFrame, model: LinearModel, text_column: str,
                wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose texts have a wanted score."""
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(model.scores(batch.column(place)))))

    return docs.mapInArrow(keep, docs.schema)

"""Toxicity scores from a linear classifier over character n-grams.

Every feature is scaled by its naive Bayes log-count ratio, the log of how much more
often toxic texts hold the n-gram than others, before a logistic regression learns
the weights. The ratios favour telling n-grams from the start, so that a few
thousand labelled texts suffice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import (
    BITS, LinearModel, collect_examples, keep_scores, minimise, score_texts, sigmoid, summed_counters, text_features,
)
from .text import blocks

SIZES = (3, 4, 5, 6)
#: Texts count as toxic from this score on.
TOXIC_FROM = 0.3


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, most_rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Up to ``most_rows`` labelled texts, chosen by a hash of their id: ``label`` and ``text``.

    The choice is small, so it goes to the texts, which stay where they are.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("id"), "id").limit(most_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("label", "text")


def label_counts(sample: DataFrame, sizes: tuple[int, ...], fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of label 0 and of label 1 each bucket appears."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        label = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            rows, buckets = text_features(block, sizes, fold_case, np.ones(1 << BITS, bool))
            positive = label[block.first + rows] == 1
            np.add.at(total, buckets + (positive.astype(np.int64) << BITS), np.int32(1))

    counts = summed_counters(sample.select("label", "text"), count, 2 << BITS)
    return counts[:1 << BITS], counts[1 << BITS:]


def telling_buckets(without: np.ndarray, having: np.ndarray, most: int, least_texts: int = 5) -> np.ndarray:
    """The buckets whose share of texts differs most between the labels, against its chance variation."""
    total = without + having
    share = having.sum() / max(1, total.sum())
    strength = np.abs(having - total * share) / np.sqrt(total * share * (1 - share) + 1)
    strength[total < least_texts] = 0
    best = np.argsort(-strength, kind="stable")[:most]
    return np.sort(best[strength[best] > 0])


def train_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id",
                   text_column: str = "text", most_rows: int = 16_000, most_features: int = 4_096,
                   penalty: float = 1.0, steps: int = 150) -> LinearModel:
    """Fit the classifier on at most ``most_rows`` labelled texts with at most ``most_features`` n-grams.

    Null labels are left out. Without both labels, every text scores 0.
    """
    sample = labelled_sample(docs, labels, label_column, most_rows, id_column, text_column).persist()
    try:
        without, having = label_counts(sample, SIZES, True)
        buckets = telling_buckets(without, having, most_features)
        if not having.any() or not without.any():
            return LinearModel(np.zeros(0, np.int64), np.zeros(0), -30.0, SIZES, True)
        label, examples = collect_examples(sample, SIZES, True, buckets)
    finally:
        sample.unpersist()
    positive = max(1, label.sum())
    ratios = np.log((having[buckets] + 1) / (positive + 2)) - np.log((without[buckets] + 1) / (len(label) - positive + 2))
    weights, bias = minimise(examples, ratios, lambda scores: sigmoid(scores) - label, penalty, steps,
                             bias=float(np.log(positive / max(1, len(label) - positive))))
    return LinearModel(buckets, weights, bias, SIZES, True)


def toxicity_scores(docs: DataFrame, model: LinearModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each whole text is toxic: the id and ``score``, one row per input row."""
    return score_texts(docs, model, id_column, text_column)


def keep_below(docs: DataFrame, model: LinearModel, limit: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, all columns unchanged, in one pass and without a join."""
    return keep_scores(docs, model, text_column, lambda scores: scores < limit)

"""Quality scores learnt from good texts and unlabelled ones.

Only texts known to be good are trusted; the web text beside them is a mixture whose
labels are never read. The classifier minimises the non-negative risk of
positive-unlabelled learning: the loss on positives, weighted by the share of good
texts in the mixture, plus what the mixture loses as negatives beyond the positives'
part in it, which is kept from falling below zero. That share is estimated first.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import REPETITION, Examples, LinearModel, collect_examples, minimise, score_texts, sigmoid
from .toxicity import label_counts, labelled_sample, telling_buckets

SIZES = (REPETITION, 1, 2, 3, 4)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.05) -> float:
    """The share of positives in a mixture, from scores that rise with the chance of a positive.

    Above any threshold, the mixture holds at least its share of the positives there.
    The tightest of these bounds, each widened by its chance error, is the estimate.
    """
    if not len(positive) or not len(unlabelled):
        return 0.5
    cuts = np.quantile(positive, np.linspace(0, 1 - least_share, 200))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    error = np.sqrt(np.log(20) / 2) * (len(unlabelled) ** -0.5 + len(positive) ** -0.5)
    best = np.argmin((above(unlabelled) + error) / above(positive))
    return float(np.clip(above(unlabelled)[best] / above(positive)[best], 0.01, 0.99))


def risk_slopes(scores: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """The slope of the non-negative unbiased risk, times the number of texts, at each text's score.

    The loss of a text is the chance given to the wrong label. Unlike a logarithm it is
    bounded, so an error in ``prior`` can't outweigh the negatives in the mixture.
    """
    weights = np.where(positive, prior / positive.sum(), 1 / (~positive).sum()) * len(scores)
    chance = sigmoid(scores)
    steepness = chance * (1 - chance) * weights
    if (chance * weights)[~positive].sum() < (chance * weights)[positive].sum():
        return np.where(positive, steepness, -steepness)
    return np.where(positive, -2 * steepness, steepness)


def _part(examples: Examples, chosen: np.ndarray) -> Examples:
    sizes = np.diff(examples.edges)
    return Examples(examples.features[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[chosen])))


def train_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                  text_column: str = "text", most_rows: int = 8_000, most_features: int = 2_048, penalty: float = 0.1,
                  steps: int = 200) -> LinearModel:
    """Fit the classifier on at most ``most_rows`` good texts and as many unlabelled ones.

    Only labels of 1 are read. Without any, every text scores 0.
    """
    trusted = labels.where(F.col(label_column) == 1)
    good = labelled_sample(docs, trusted, label_column, most_rows, id_column, text_column)
    others = docs.select(id_column, F.lit(0).alias("mixed")).join(trusted.select(id_column), id_column, "left_anti")
    mixture = labelled_sample(docs, others, "mixed", most_rows, id_column, text_column)
    sample = good.unionAll(mixture).persist()
    try:
        buckets = telling_buckets(*label_counts(sample, SIZES, False), most_features)
        label, examples = collect_examples(sample, SIZES, False, buckets)
    finally:
        sample.unpersist()
    positive = label == 1
    if not positive.any() or positive.all():
        return LinearModel(np.zeros(0, np.int64), np.zeros(0), -30.0, SIZES, False)
    scale = np.ones(len(buckets))
    first = np.arange(len(label)) % 2 == 0
    weights, _ = minimise(_part(examples, first), scale, lambda s: sigmoid(s) - positive[first], 100 * penalty, steps)
    scores = examples.sums(weights)
    prior = class_prior(scores[~first & positive], scores[~first & ~positive])
    border = float(np.quantile(scores[~positive], 1 - prior))
    weights, bias = minimise(examples, scale, partial(risk_slopes, positive=positive, prior=prior), penalty, steps,
                             bias=-border, start=weights)
    return LinearModel(buckets, weights, bias, SIZES, False)


def quality_scores(docs: DataFrame, model: LinearModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each whole text is good: the id and ``score``, one row per input row."""
    return score_texts(docs, model, id_column, text_column)

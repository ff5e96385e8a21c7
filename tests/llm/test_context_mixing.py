import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadspeed.llm import context_mixing
from roadspeed.llm.context_mixing import EVIDENCE, GATES, LEVELS, PLACE_LEVELS, fit_mixture, huffman, language_scores, tokens
from roadspeed.llm.text import blocks


def made_up_texts(count=400):
    """Invented prose in two vocabularies, and odd texts."""
    draw = random.Random(2)
    pools = [[a + b for a in half for b in half + [""]] for half in (["ka", "lo", "mi", "re"], ["tu", "ne", "so", "vi"])]
    values = [" ".join(draw.choice(pools[i % 2]) for _ in range(draw.randint(5, 60))) for i in range(count)]
    return [*values, None, "", " \n ", "KALO  kalo", "unseen words here é", "x" * 20_000]


def test_counts_and_base_score_match_brute_force(texts):
    values = made_up_texts()
    rows = language_scores(texts(values), F.col("doc_id") % 3 != 0).collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["\n"] for text in values]
    counts = Counter(w for i, own in enumerate(split) if i % 3 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(values)
    for r in rows:
        own = split[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r["score"] < 0
    held = [r for r in rows if r["doc_id"] % 3 == 0 and r["doc_id"] < 400]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_codes_are_complete():
    """The paths of a tree split the whole probability, so that the model's chances add up to one."""
    codes = huffman([np.array([5, 1, 1, 3]), np.ones(7, np.int64)])
    assert np.isclose(sum(0.5 ** codes.sizes[:4]), 1) and np.isclose(sum(0.5 ** codes.sizes[4:]), 1)
    paths = {tuple(codes.steps[f:f + n]) for f, n in zip(codes.firsts, codes.sizes, strict=True)}
    assert len(paths) == 11
    assert sorted(codes.gates) == [0, 1, 1, 4, 5, 5, 5, 5, 5]


def test_fitted_chances_add_up_and_follow_the_better_predictor():
    """In made-up outcomes that follow the third predictor alone, its level decides the fitted chance."""
    shape = (GATES, PLACE_LEVELS, len(EVIDENCE) + 1, LEVELS, len(EVIDENCE) + 1, LEVELS, 2)
    truth = np.sin((np.arange(LEVELS) + 0.5) * np.pi / 2 / LEVELS) ** 2
    tally = np.zeros(shape)
    tally[...] = np.round(1000 * np.stack([1 - truth, truth], axis=1))
    logs = fit_mixture(tally.ravel())
    chances = np.exp(logs.reshape(shape))
    assert np.allclose(chances.sum(axis=-1), 1, atol=1e-5)
    assert np.abs(chances[..., 1] - truth).max() < 0.05
    assert np.allclose(np.exp(fit_mixture(np.zeros(tally.size))).reshape(-1, 2).sum(axis=1), 1, atol=1e-5)


def test_repeated_rows_count_once_each(texts):
    """Two rows with one id keep their own tokens, also the words that are not among the most common."""
    rows = texts(["a b c", "a b"]).withColumn("doc_id", F.lit(7))
    found = language_scores(rows, F.lit(True)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"]) for r in found) == [(7, 3, 3), (7, 4, 4)]


def test_every_text_has_an_end():
    found = tokens(next(blocks(pa.array(["", "a b", None, "c"]))))
    assert np.bincount(found.rows).tolist() == [1, 3, 1, 2]


def test_no_texts(texts):
    assert language_scores(texts([]), F.lit(True)).count() == 0
    assert [r["n_known"] for r in language_scores(texts(["a", None]), F.lit(False)).collect()] == [0, 0]


def test_slots_without_counts_take_little_memory():
    """What unseen slots say is worked out once, not for each of millions of slots."""
    gates = np.arange(1000) % context_mixing.GATES
    tracemalloc.start()
    states = context_mixing.unseen_states(gates, 1 << 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (states == context_mixing.slot_states(gates, 0, np.zeros((1 << 20, 2), np.int8))).all()
    assert peak < 2 * states.nbytes

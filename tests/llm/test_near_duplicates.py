import random
import re

import numpy as np
import pytest

from roadspeed.operators.graph import connected_components
from roadspeed.llm.near_duplicates import drop_near_duplicates, near_duplicates
from roadspeed.llm.signature_tree import similar_sets


def made_up_texts():
    """Texts with edited copies, chains of edits, a shared passage and odd values."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 6)))
    passage = [word() for _ in range(40)]
    values = [None, "", " \n", "one", "ONE", "a b c d", "a b c d e", "a  b\tc d", "é x"]
    for size in (8, 30, 200):
        for _ in range(12):
            text = [word() for _ in range(size)] + passage * draw.randint(0, 1)
            for _ in range(draw.randint(1, 6)):
                values.append(" ".join(text))
                text = list(text)
                for _ in range(draw.randint(0, 1 + size // 60)):
                    text[draw.randrange(len(text))] = word()
    draw.shuffle(values)
    return values


def expected(values, percent=80):
    sets = []
    for text in values:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("task_shingles", [1_000_000, 600])
def test_matches_brute_force(texts, task_shingles):
    values = made_up_texts()
    found = near_duplicates(texts(values), task_shingles=task_shingles).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(values)


def test_dropping_keeps_one_of_each_group_and_odd_tables(texts):
    values = made_up_texts()
    kept = drop_near_duplicates(texts(values))
    assert {r["doc_id"] for r in kept.collect()} == {group for _, group in expected(values).values()}
    assert near_duplicates(texts([])).count() == 0
    assert {r["component_id"] for r in near_duplicates(texts([None, ""])).collect()} == {0, 1}


def test_tree_links_connect_what_pairs_connect():
    draw = np.random.default_rng(3)
    base = [np.unique(draw.integers(0, 1 << 58, 60, np.uint64)) for _ in range(30)]
    sets = [np.unique(np.append(s[draw.random(len(s)) < 0.95], draw.integers(0, 1 << 58, 2, np.uint64))) for s in base for _ in range(8)]
    links = similar_sets(sets, np.zeros(len(sets), np.int64), 80, False)
    assert len(links) < len(sets)
    above = list(range(len(sets)))
    for a, b in links:
        above = [min(above[a], above[b]) if g in (above[a], above[b]) else g for g in above]
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                assert above[i] == above[j]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 100), (119, 101)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 120), 200]}

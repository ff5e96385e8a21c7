import hashlib
from collections import defaultdict

import pytest

from roadspeed.llm import prefix_trie
from roadspeed.llm.prefix_trie import SpillingQueue, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def expected(rows):
    """Every prefix with its members, children and subtree totals, from plain lists."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [row[2:] for row in sorted(found)] for c, found in turns.items()}
    members = defaultdict(list)
    for conv, found in turns.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv)
    out, below = set(), defaultdict(lambda: [0, 0, 0])
    for prefix in sorted(members, key=len, reverse=True):
        convs, (children, leaves, saved) = members[prefix], below[prefix]
        leaves, saved = leaves or 1, saved + (len(convs) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(prefix))))
        out.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children, leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
        if prefix:
            for i, value in enumerate((1, leaves, saved)):
                below[prefix[:-1]][i] += value
    return out


# Made-up chats: shared starts, copies, long ones, nulls, and columns that clash with working names.
def chats():
    rows = []

    def add(conv, *texts):
        rows.extend((conv, i, "user" if i % 2 == 0 else "bot", text, "x", "y") for i, text in enumerate(texts))

    for conv in range(40):
        add(conv, "hello", "hi", "how are you", *(["same end"] if conv % 3 else [f"end {conv}", "é" * conv]))
    add(100, *[f"turn {i}" for i in range(50)])
    add(101, *[f"turn {i}" for i in range(50)])
    add(102, *[f"turn {i}" for i in range(30)], "other")
    add(103, "")
    rows += [(104, None, None, None, None, None), (104, 3, "user", "hello", None, None), (-7, 0, "user", "hello", None, None)]
    return rows


@pytest.mark.parametrize(("size", "share"), [(4096, 1 / 500), (7, 0.2)])
def test_equals_a_plain_trie(spark, monkeypatch, size, share):
    monkeypatch.setattr(prefix_trie, "SLICE", size)
    monkeypatch.setattr(prefix_trie, "SHARD_SHARE", share)
    rows = chats()
    found = [tuple(row) for row in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_spills_and_keeps_the_order():
    queue, values = SpillingQueue(most=10), [(i * 37 % 101, i % 3, -i, 1, 2) for i in range(200)]
    for value in values[:150]:
        queue.push(value)
    found = [queue.pop() for _ in range(40)]
    assert found == sorted(values[:150])[:40]
    for value in values[150:]:
        queue.push(value)
    rest = []
    while queue.first():
        rest.append(queue.pop())
    assert rest == sorted(set(values) - set(found))

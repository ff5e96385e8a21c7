import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadspeed.llm import packing
from roadspeed.llm.packing import packed_sequences, place_pieces, plan_places, token_pieces
from roadspeed.llm.tables import stored


def filled(plan):
    """The pieces of each sequence as (position, length), in order."""
    found = defaultdict(list)
    for place in plan:
        for k in range(place.n):
            found[place.sequence + k // place.each].append((place.position + k % place.each * place.length, place.length))
    return [sorted(pieces) for pieces in found.values()]


def test_plan_equals_best_fit_over_single_pieces():
    chance = random.Random(3)
    for _ in range(400):
        capacity = chance.choice([1, 5, 16, 33])
        counts = {length: chance.randint(0, 9) for length in range(1, capacity + 1)}
        sequences = filled(plan_places(counts, capacity))
        assert Counter(length for pieces in sequences for _, length in pieces) == Counter(counts)
        for pieces in sequences:
            ends = [0, *[at + length for at, length in pieces]]
            assert [at for at, _ in pieces] == ends[:-1] and ends[-1] <= capacity
        rooms = []
        for length in sorted(Counter(counts).elements(), reverse=True):
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                room = capacity
            else:
                rooms.remove(room)
            rooms.append(room - length)
        assert len(rooms) == len(sequences)


@pytest.mark.parametrize("size", [4096, 3])
def test_texts_come_back_from_the_sequences(spark, texts, monkeypatch, size):
    monkeypatch.setattr(packing, "SLICE", size)
    values = ["a b", None, "", "", "", "x", "été <|endoftext|> \n\n  y", "word " * 300, "word " * 31, "word " * 31, "z" * 90] * 3
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [[*tokens.encode(value or "", add_special_tokens=False).ids, 0] for value in values]
    placed = place_pieces(stored(token_pieces(texts(values), capacity=32), "test-pieces"), 32)
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed_sequences(placed).collect()}
    assert all(len(ids) <= 32 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(map(len, want))
    assert len(sequences) <= -(-sum(map(len, want)) // 32) + 1
    found = defaultdict(list)
    for row in placed.orderBy("doc_id", "piece").collect():
        assert row.start == len(found[row.doc_id])
        assert row.piece == 0 or row.length == 32
        found[row.doc_id] += sequences[row.sequence_id][row.offset:row.offset + row.length]
    assert [found[i] for i in range(len(values))] == want


def test_no_texts(texts):
    assert place_pieces(token_pieces(texts([]))).count() == 0


def test_pieces_beyond_the_capacity_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        place_pieces(spark.createDataFrame([(1, 9)], "doc_id long, length long"), 8)

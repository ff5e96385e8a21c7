"""Language-model scores by logistic mixing of hashed contexts.

A text is a sequence of binary decisions: each word follows its path through a Huffman
tree of frequent words, and a rare word is spelt after an escape, byte by byte. Three
predictors look at a decision in its context: the place in the tree alone; with the last
very common word, which tells the language, and the last two bytes of a word being spelt;
and with the word or the four bytes before it. The last two are hashed into tables whose
size, like the number of coded words, grows with the fourth root of the training tokens.
Their predictions are mixed in the logistic domain with weights that the decision's kind
and depth and the evidence behind each context select, and an adaptive map corrects what
the mixture gets wrong.

All training texts take part in both steps of training. Each half of them first fills its own
counts. Then every text meets the other half's counts, and what the predictors said is
tallied beside the outcome. Predictions are rounded to a few levels, so this tally has a fixed
size, adds up exactly however rows are split over tasks, and is all that fitting weights and
map needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .linear import counter_slices, sigmoid, summed_counters
from .tables import stored
from .text import U64, Block, blocks, mix, words

_FACTOR = U64(0xD6E8FEB86659FD93)
END = U64(0x51ED270B27A1F3C5)
COUNTED = 1 << 16
VERY_COMMON = 10
#: Slots for each hashed predictor at one training token; they grow with the fourth root of the tokens.
SLOTS = 30_000
#: So many times more slots than coded words.
SLOTS_PER_WORD = 16
#: Gates: words and spelt bytes, each by depth in the tree (0, 1 to 2, 3 to 6, deeper).
GATES = 8
#: Levels to which the chance of a 1 is rounded, for places in the tree and for hashed contexts.
PLACE_LEVELS, LEVELS = 24, 12
#: A context's evidence: never seen, or at least so many times.
EVIDENCE = np.array([1, 4, 24])
STATES = LEVELS * (len(EVIDENCE) + 1)
CELLS = GATES * PLACE_LEVELS * STATES * STATES
MAP_STEPS = 32
SPELT_BEFORE = 4
#: Words and spelt bytes that are turned into decisions at once.
PART = 1 << 14
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


class Tokens(NamedTuple):
    """The words of a block and one end for each text, in order."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def tokens(block: Block) -> Tokens:
    found = words(block)
    texts = np.arange(len(block.edges) - 1)
    ends = np.searchsorted(found.rows, texts, "right")
    return Tokens(np.insert(found.hashes, ends, END), np.insert(found.rows, ends, texts), np.insert(found.starts, ends, 0),
                  np.insert(found.ends - found.starts, ends, 0))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, by its hash, occurs in the texts; ends count as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(block).hashes for block in blocks(batch.column(0))]
            found, counts = np.unique(np.concatenate(parts or [np.zeros(0, U64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Codes(NamedTuple):
    """Paths through Huffman trees: symbol s takes ``sizes[s]`` steps from ``firsts[s]`` on, each ``2 * node + bit``."""

    firsts: np.ndarray
    sizes: np.ndarray
    steps: np.ndarray
    gates: np.ndarray


def huffman(trees: list[np.ndarray]) -> Codes:
    """Number the symbols and inner nodes of up to two trees, built from their symbols' weights, one after the other."""
    steps, sizes, gates, numbered = [], [], [], 0
    for tree, weights in enumerate(trees):
        size = len(weights)
        heap = [(int(w), i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        above, side = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.int64)
        for node in range(size, 2 * size - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left] = above[right] = node
            side[right] = 1
            heapq.heappush(heap, (a + b, node))
        depths = np.zeros(2 * size - 1, np.int64)
        for node in range(2 * size - 3, -1, -1):
            depths[node] = depths[above[node]] + 1
        gates.append(np.searchsorted([1, 3, 7], depths[size:], "right") + tree * GATES // 2)
        # All symbols climb to the root together and fill their paths from the end.
        path, place, climbing = np.zeros(depths[:size].sum(), np.int32), np.cumsum(depths[:size]) - 1, np.arange(size)
        while len(climbing):
            path[place] = 2 * (numbered + above[climbing] - size) + side[climbing]
            below = above[climbing] != 2 * size - 2
            climbing, place = above[climbing][below], place[below] - 1
        steps.append(path)
        sizes.append(depths[:size])
        numbered += size - 1
    sizes = np.concatenate(sizes)
    return Codes(np.cumsum(sizes) - sizes, sizes, np.concatenate(steps), np.concatenate(gates))


class Decisions(NamedTuple):
    """Consecutive decisions: their outcomes, their slots in each predictor's table, and where each text's begin."""

    bits: np.ndarray
    slots: tuple[np.ndarray, np.ndarray, np.ndarray]
    rows: np.ndarray
    starts: np.ndarray


class Coder(NamedTuple):
    """Frequent words, sorted by hash, which of them are very common, the codes of words, the escape and bytes,
    and the number of bits of a hashed predictor's slots."""

    frequent: np.ndarray
    usual: np.ndarray
    codes: Codes
    slot_bits: int

    def slots(self) -> int:
        """Slots of all predictors together: the places in the trees come first."""
        return len(self.codes.gates) + (2 << self.slot_bits)

    def decisions(self, block: Block) -> Iterator[Decisions]:
        """The decisions of a block in order, in parts of bounded size however long its texts are."""
        found = tokens(block)
        places = np.minimum(np.searchsorted(self.frequent, found.hashes), len(self.frequent) - 1)
        known = self.frequent[places] == found.hashes
        before, common = np.zeros((2, len(places)), U64), np.zeros(len(places), np.int64)
        usual = np.flatnonzero(self.usual[places[:-1]] & known[:-1]) + 1
        common[usual] = usual
        common = np.maximum.accumulate(common)
        same = np.flatnonzero((common > 0) & (found.rows[common - 1] == found.rows))
        before[0, same] = found.hashes[common[same] - 1]
        same = np.flatnonzero(found.rows[1:] == found.rows[:-1])
        before[1, same + 1] = found.hashes[same]
        counts = np.where(known, 1, found.sizes + 2)
        ends = np.cumsum(counts)
        for first in range(0, int(ends[-1]), PART):
            yield self._steps(block, found, np.where(known, places, len(self.frequent)), before, ends, first)

    def _steps(self, block: Block, found: Tokens, places: np.ndarray, before: np.ndarray, ends: np.ndarray, first: int) -> Decisions:
        """The decisions for ``PART`` symbols of a block from ``first`` on: words, escapes, bytes and ends of spelling."""
        escape = len(self.frequent)
        at = np.arange(first, min(first + PART, int(ends[-1])))
        owners = np.searchsorted(ends, at, "right")
        inside = at - np.where(owners > 0, ends[owners - 1], 0)
        symbols = places[owners]
        one, two = before[0][owners], before[1][owners]
        spelt = np.flatnonzero(inside)
        if len(spelt):
            starts, sizes, inside = found.starts[owners[spelt]], found.sizes[owners[spelt]], inside[spelt] - 1
            letter = lambda i: _LOWER[block.data[np.clip(starts + i, 0, len(block.data) - 1)]] + escape + 1
            symbols[spelt] = np.where(inside < sizes, letter(inside), escape + 1 + 32) if len(block.data) else escape + 1 + 32
            behind = [np.where(inside >= back, letter(inside - back), escape * (inside == back - 1)).astype(U64)
                      if len(block.data) else np.zeros(len(spelt), U64) for back in range(1, SPELT_BEFORE + 1)]
            two[spelt] = ((behind[0] * _FACTOR + behind[1]) * _FACTOR + behind[2]) * _FACTOR + behind[3]
            one[spelt] += (behind[0] * _FACTOR + behind[1]) * _FACTOR
        contexts = [(mix(context + U64(k)) >> U64(32)).astype(np.uint32) for k, context in ((1, one), (2, two))]
        sizes = self.codes.sizes[symbols]
        ends = np.cumsum(sizes)
        steps = self.codes.steps[np.arange(ends[-1]) + np.repeat(self.codes.firsts[symbols] - (ends - sizes), sizes)]
        nodes = steps >> 1
        salt = nodes.astype(np.uint32) * np.uint32(0x9E3779B1)
        salt ^= salt >> np.uint32(15)
        slots = [((np.repeat(context, sizes) ^ salt) * np.uint32(0x85EBCA77) >> np.uint32(32 - self.slot_bits)).astype(np.intp)
                 + (len(self.codes.gates) + (k << self.slot_bits)) for k, context in enumerate(contexts)]
        rows = found.rows[owners]
        new = np.flatnonzero(np.diff(rows, prepend=-1))
        return Decisions(steps & 1, (nodes, *slots), rows[new], (ends - sizes)[new])


def slot_states(gates: np.ndarray, first: int, seen: np.ndarray) -> np.ndarray:
    """What the counts of 0 and 1 say in slots ``first`` onwards, a byte each: the rounded chance of a 1, with the
    gate of a place in the trees or a context's evidence.

    Levels are even in the arcsine of the chance's root, where rounding costs the same everywhere.
    """
    total = seen.sum(axis=1)
    angle = np.arcsin(np.sqrt((seen[:, 1] + 0.4) / (total + 0.8))) * (2 / np.pi)
    states = np.searchsorted(EVIDENCE, total, "right") * LEVELS + (angle * LEVELS).astype(np.int64)
    gates = gates[first:first + len(seen)]
    states[:len(gates)] = gates * PLACE_LEVELS + (angle[:len(gates)] * PLACE_LEVELS).astype(np.int64)
    return states.astype(np.uint8)


def unseen_states(gates: np.ndarray, slots: int) -> np.ndarray:
    """Three rows of what slots without any counts say.

    All hashed contexts say the same, so only the places in the trees and one context are worked out.
    """
    unseen = slot_states(gates, 0, np.zeros((len(gates) + 1, 2), np.int8))
    states = np.full((3, slots), unseen[-1])
    states[:, :len(gates)] = unseen[:-1]
    return states


def cells(states: np.ndarray, found: Decisions) -> np.ndarray:
    """The number of the predictors' joint state and the outcome, for each decision."""
    place, one, two = (states.take(slots) for slots in found.slots)
    return ((place.astype(np.int32) * STATES + one) * STATES + two) * 2 + found.bits


def fit_mixture(tally: np.ndarray, rounds: int = 12, prior: float = 20.0) -> np.ndarray:
    """The natural logarithm of the chance of each outcome in each joint state, from how often it occurred.

    Every gate's weights maximise the likelihood of all outcomes (Newton's method, drawn to equal
    weights). Then, for each gate and step of the mixture's prediction, the map takes what
    really happened, and the result is the mean of both chances.
    """
    evidence = len(EVIDENCE) + 1
    seen = (tally.reshape(GATES, PLACE_LEVELS, evidence, LEVELS, evidence, LEVELS, 2).transpose(0, 2, 4, 1, 3, 5, 6)
            .reshape(GATES * evidence ** 2, -1, 2).astype(float))
    centres = [np.log(np.tan((np.arange(n) + 0.5) * np.pi / 2 / n) ** 2) for n in (PLACE_LEVELS, LEVELS, LEVELS)]
    inputs = np.stack([axis.ravel() for axis in np.meshgrid(*centres, indexing="ij")], axis=1)
    total, start = seen.sum(axis=2), np.array([0.6, 0.2, 0.2])
    weights = np.tile(start, (len(seen), 1))
    for _ in range(rounds):
        chance = sigmoid(weights @ inputs.T)
        slope = (seen[:, :, 1] - total * chance) @ inputs - prior * (weights - start)
        bend = np.einsum("gc,ci,cj->gij", total * chance * (1 - chance), inputs, inputs, optimize=True) + prior * np.eye(3)
        weights += np.clip(np.linalg.solve(bend, slope[:, :, None])[:, :, 0], -0.5, 0.5)
    mixed = np.clip(weights @ inputs.T, -11.9, 11.9)
    step = ((mixed + 12) * (MAP_STEPS / 24)).astype(np.int64) + np.arange(len(seen))[:, None] * MAP_STEPS
    chance = sigmoid(mixed)
    size = len(seen) * MAP_STEPS
    ones = np.bincount(step.ravel(), (seen[:, :, 1]).ravel(), size)[step] + prior * chance
    chance = (chance + ones / (np.bincount(step.ravel(), total.ravel(), size)[step] + prior)) / 2
    logs = np.log(np.stack([1 - chance, chance], axis=2)).reshape(GATES, evidence, evidence, PLACE_LEVELS, LEVELS, LEVELS, 2)
    return logs.transpose(0, 3, 1, 4, 2, 5, 6).ravel().astype(np.float32)


class Mixture(NamedTuple):
    """A trained model: what each slot says, and the log chance of each outcome in each joint state."""

    coder: Coder
    states: np.ndarray
    logs: np.ndarray

    def log_chances(self, block: Block) -> np.ndarray:
        """The log10 probability of each text of a block."""
        total = np.zeros(len(block.edges) - 1)
        for found in self.coder.decisions(block):
            chances = self.logs.take(cells(self.states, found))
            total[found.rows] += np.add.reduceat(chances, found.starts, dtype=float)
        return total / np.log(10)


def train_mixture(docs: DataFrame, counts: DataFrame, tokens_seen: int) -> Mixture:
    """Train on all texts of ``docs`` (``id``, ``text``); ``counts`` are their words' counts, ``tokens_seen`` the sum."""
    slot_bits = int(np.ceil(np.log2(SLOTS * max(tokens_seen, 1) ** 0.25)))
    common = counts.orderBy(F.desc("count"), "word").limit((1 << slot_bits) // SLOTS_PER_WORD).toPandas()
    frequent = common["word"].to_numpy(np.int64).view(U64)
    order = np.argsort(frequent)

    def count_bytes(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for block in blocks(batch.column(0)):
            total += np.bincount(block.data, minlength=256).astype(np.int32)

    spelling = summed_counters(docs.select("text"), count_bytes, 256)
    spelling = np.bincount(_LOWER, spelling, 256).astype(np.int64) + 1
    rare = tokens_seen - int(common["count"].sum())
    if not len(order):
        order, frequent, common = np.zeros(1, np.int64), np.array([END]), common.reindex([0]).fillna(1)
    codes = huffman([np.append(common["count"].to_numpy(np.int64)[order], rare + 1), spelling])
    coder = Coder(frequent[order], order < VERY_COMMON, codes, slot_bits)
    # Each task fills a whole table, so its texts should outweigh it.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, tokens_seen >> (slot_bits + 2))
    halves = docs.select("text", (F.xxhash64("id") % 2 == 0).alias("half")).coalesce(tasks)

    def by_half(batch: pa.RecordBatch) -> Iterator[tuple[int, Decisions]]:
        for half, chosen in enumerate((batch.column(1), pc.invert(batch.column(1)))):
            for block in blocks(batch.column(0).filter(chosen)):
                for found in coder.decisions(block):
                    yield half, found

    def count_bits(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for half, found in by_half(batch):
            outcomes = found.bits + 2 * half
            for slots in found.slots:
                np.add.at(total, slots * 4 + outcomes, np.int32(1))

    gates = codes.gates

    def three_states(start: int, counted: np.ndarray) -> np.ndarray:
        """What the second half's counts say, the first half's, and both together."""
        seen = counted.reshape(-1, 2, 2)
        return np.stack([slot_states(gates, start // 4, chosen) for chosen in (seen[:, 1], seen[:, 0], seen.sum(axis=1))])

    states = unseen_states(gates, coder.slots())
    for start, found in counter_slices(halves, count_bits, 4 * coder.slots(), three_states):
        part = np.frombuffer(found, np.uint8).reshape(3, -1)
        states[:, start // 4:start // 4 + part.shape[1]] = part
    others = docs.sparkSession.sparkContext.broadcast(states[:2])

    def tally_states(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for half, found in by_half(batch):
            np.add.at(total, cells(others.value[half], found), np.int32(1))

    return Mixture(coder, states[2], fit_mixture(summed_counters(halves, tally_states, 2 * CELLS)))


def language_scores(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score each whole text under a model of the texts for which ``training`` holds.

    Words stand between white space, with A-Z folded to a-z; every text ends with one
    more token. Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under add-one
    word counts), ``score`` (under the mixture) and ``bits_per_byte``. Null and empty texts
    consist of their end. Frequent words' counts go to every task, at most ``COUNTED`` of
    them; the others are joined.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    learnt = docs.where(training).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = stored(word_counts(learnt), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = train_mixture(learnt, counts, total)
    top = counts.orderBy(F.desc("count"), "word").limit(COUNTED).toPandas().sort_values("word")
    known, known_counts = top["word"].to_numpy(np.int64), top["count"].to_numpy(np.int64)
    broadcast = docs.sparkSession.sparkContext.broadcast((model, known, np.log10(known_counts + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, logs = broadcast.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, texts = tokens(block), len(block.edges) - 1
                hashes = found.hashes.view(np.int64)
                places = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                seen = known[places] == hashes if len(known) else np.zeros(len(hashes), bool)
                rest = np.append(0, np.cumsum(np.bincount(found.rows[~seen], minlength=texts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, texts), pa.array(np.bincount(found.rows, minlength=texts)),
                    pa.array(np.bincount(found.rows[seen], minlength=texts)),
                    pa.array(np.bincount(found.rows[seen], logs[places[seen]] if len(known) else None, texts).astype(float)),
                    pa.ListArray.from_arrays(pa.array(rest), pa.array(hashes[~seen])),
                    pa.array(model.log_chances(block)), pa.array(np.diff(block.edges)), batch.column(2).slice(block.first, texts)],
                    ["id", "n_tokens", "n_known", "logs", "rest", "score", "n_bytes", "row"])

    scored = stored(rows.mapInArrow(score, "id long, n_tokens long, n_known long, logs double, rest array<long>, "
                                           "score double, n_bytes long, row long"), "mixture-scores")
    others = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row")
              .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs")))
    usual = float(np.log10(total + distinct + 1))
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * usual).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))

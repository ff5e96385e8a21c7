"""The trie of conversation prefixes, with totals over each subtree.

Conversations that start with the same turns share the nodes of those turns, so the trie
tells how much text could be stored, or computed, once for several conversations.

A prefix is named by the XOR of hashes of its turns with their depths. Such names can be
accumulated in slices, so a very long conversation is spread over many tasks. Nodes in a
row that have the same members form a *chain*; only chains take part in the totals, and
chains of a single conversation need none.

Totals are found by time-forward processing. The chains are cut into shards: whole
subtrees with few members. A task reads its shard from the deepest level upwards, and each
chain sends its totals to its parent through a priority queue that spills to disk. The
chains above the shards have so many members that there are few of them; they are
processed last, from the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.joins import bounded_broadcast
from .tables import stored

#: Turns, or ids, that one task handles together at most.
SLICE = 4096
#: Subtrees with more than this fraction of all conversations lie above the shards.
SHARD_SHARE = 1 / 500
_FIRST_SLICE = -(1 << 62)
_ENTRY = struct.Struct("<5q")


class SpillingQueue:
    """A priority queue of five integers each; sorted runs go to temporary files when it is full."""

    def __init__(self, most: int = 1 << 19):
        self._most, self._heap, self._runs, self._heads = most, [], [], []

    def push(self, entry: tuple[int, ...]) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) > self._most:
            run = tempfile.TemporaryFile()
            for held in sorted(self._heap):
                run.write(_ENTRY.pack(*held))
            run.seek(0)
            self._heap = []
            self._runs.append(run)
            self._advance(len(self._runs) - 1)

    def _advance(self, run: int) -> None:
        data = self._runs[run].read(_ENTRY.size)
        if data:
            heapq.heappush(self._heads, (_ENTRY.unpack(data), run))
        else:
            self._runs[run].close()

    def first(self) -> tuple[int, ...] | None:
        """The smallest entry, which stays in the queue."""
        found = [*self._heap[:1], *(entry for entry, _ in self._heads[:1])]
        return min(found, default=None)

    def pop(self) -> tuple[int, ...]:
        if self._heads and (not self._heap or self._heads[0][0] < self._heap[0]):
            entry, run = heapq.heappop(self._heads)
            self._advance(run)
            return entry
        return heapq.heappop(self._heap)


def send_totals(chains: Iterator[tuple[int, ...]], queue: SpillingQueue) -> Iterator[tuple[int, int, int, int]]:
    """Names and totals of chains that come in reverse level order.

    Each chain is ``(depth, a, b, parent_depth, parent_a, parent_b, leaves, saved)``, the
    last two without what lies below. A parent depth of -1 ends the way upwards.
    """
    for depth, a, b, up_depth, up_a, up_b, leaves, saved in chains:
        while (entry := queue.first()) and entry[:3] == (-depth, a, b):
            leaves, saved = leaves + entry[3], saved + entry[4]
            queue.pop()
        if up_depth >= 0:
            queue.push((-up_depth, up_a, up_b, leaves, saved))
        yield a, b, leaves, saved


def _totals(chains: DataFrame, shard: Column, shards: int | None) -> DataFrame:
    """Add up ``leaves`` and ``saved`` over the subtrees within each shard."""

    def process(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue = SpillingQueue()
        for frame in frames:
            rows = (tuple(map(int, row)) for row in frame.itertuples(index=False, name=None))
            yield pd.DataFrame(send_totals(rows, queue), columns=["a", "b", "leaves", "saved"])

    placed = chains.repartition(shard) if shards is None else chains.repartition(shards, shard)
    ordered = placed.sortWithinPartitions(F.desc("bottom"), "a", "b")
    return ordered.select("bottom", "a", "b", "up_depth", "up_a", "up_b", "leaves", "saved").mapInPandas(
        process, "a long, b long, leaves long, saved long")


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Each turn as ``conv_id``, ``position`` (from 1), ``digest_a``, ``digest_b`` and ``n_bytes`` of its text.

    Turns are ordered by ``turn``, null first; equal ones by their digests. Null roles and
    texts are empty. Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("digest_a"), F.xxhash64(F.lit(1), text, role).alias("digest_b"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    rows = rows.withColumn("slice", F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(_FIRST_SLICE)))
    order = Window.partitionBy("conv_id", "slice").orderBy(F.asc_nulls_first("turn"), "digest_a", "digest_b")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "slice").agg(F.count("*").alias("n"))
              .select("conv_id", "slice", F.sum("n").over(earlier).alias("before")).where("before > 0"))
    return (rows.withColumn("position", F.row_number().over(order)).join(before, ["conv_id", "slice"], "left")
            .select("conv_id", (F.col("position") + F.coalesce("before", F.lit(0))).alias("position"),
                    "digest_a", "digest_b", "n_bytes"))


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The prefixes of each conversation: names of the prefix and of its parent, and bytes up to here."""
    own = turns.select("conv_id", F.col("position").cast("long").alias("depth"),
                       F.xxhash64("digest_a", "digest_b", "position").alias("x"),
                       F.xxhash64("position", "digest_b", "digest_a").alias("y"), "n_bytes")
    zero = F.lit(0).cast("long")
    tops = members.select("conv_id", zero.alias("depth"), zero.alias("x"), zero.alias("y"), zero.alias("n_bytes"))
    rows = own.unionByName(tops).withColumn("slice", F.floor(F.col("depth") / SLICE))
    upto = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.bit_xor("x").alias("x0"), F.bit_xor("y").alias("y0"), F.sum("n_bytes").alias("n0")]
    before = rows.groupBy("conv_id", "slice").agg(*sums).select(
        "conv_id", "slice", F.bit_xor("x0").over(earlier).alias("x0"), F.bit_xor("y0").over(earlier).alias("y0"),
        F.sum("n0").over(earlier).alias("n0")).where("slice > 0")
    found = rows.select("*", F.bit_xor("x").over(upto).alias("px"), F.bit_xor("y").over(upto).alias("py"),
                        F.sum("n_bytes").over(upto).alias("pn")).join(before, ["conv_id", "slice"], "left")
    a = F.col("px").bitwiseXOR(F.coalesce("x0", zero))
    b = F.col("py").bitwiseXOR(F.coalesce("y0", zero))
    return found.select("conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("up_a"),
                        b.bitwiseXOR(F.col("y")).alias("up_b"), "n_bytes",
                        (F.col("pn") + F.coalesce("n0", zero)).alias("total_bytes"))


def _ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at a node, hashed as a stream of slices."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"], strict=True):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["a", "b", "ends_sha256"])

    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("node"))
    slices = (last.groupBy("node.a", "node.b", F.floor(F.col("conv_id") / SLICE).alias("slice"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return slices.repartition("a", "b").sortWithinPartitions("a", "b", "slice").select("a", "b", "ids").mapInPandas(
        digest, "a long, b long, ends_sha256 string")


def _shard_roots(light: DataFrame) -> DataFrame:
    """The topmost chain above each chain of ``light``, found by doubling the steps upwards."""
    names = light.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.lit(True).alias("inside"))
    inner = light.join(names, ["up_a", "up_b"], "left")
    roots = stored(inner.select("a", "b", *[F.when(F.col("inside"), F.col("up_" + c)).otherwise(F.col(c)).alias("root_" + c)
                                            for c in "ab"], F.lit(True).alias("moved")), "trie-roots")
    while not roots.where("moved").isEmpty():
        above = roots.select(F.col("a").alias("root_a"), F.col("b").alias("root_b"), F.col("root_a").alias("next_a"),
                             F.col("root_b").alias("next_b"))
        roots = stored(roots.join(above, ["root_a", "root_b"]).select(
            "a", "b", F.col("next_a").alias("root_a"), F.col("next_b").alias("root_b"),
            ((F.col("next_a") != F.col("root_a")) | (F.col("next_b") != F.col("root_b"))).alias("moved")), "trie-roots")
    return roots.drop("moved")


def _subtree_totals(chains: DataFrame, most: int) -> DataFrame:
    """``leaves`` and ``saved`` over the subtree of each chain with two members or more."""
    light, heavy = chains.where(F.col("n_convs") <= most), chains.where(F.col("n_convs") > most)
    placed = light.join(_shard_roots(light), ["a", "b"])
    is_root = (F.col("a") == F.col("root_a")) & (F.col("b") == F.col("root_b"))
    within = placed.withColumn("up_depth", F.when(is_root, F.lit(-1)).otherwise(F.col("up_depth")))
    lower = stored(_totals(within, F.struct("root_a", "root_b"), None), "trie-totals")
    sent = (light.drop("leaves", "saved").join(lower, ["a", "b"]).join(
        placed.where(is_root).select("a", "b"), ["a", "b"], "left_semi")
        .groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.sum("leaves").alias("more"), F.sum("saved").alias("more_saved")))
    zero = F.lit(0)
    above = heavy.join(sent, ["a", "b"], "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("more", zero), "saved": F.col("saved") + F.coalesce("more_saved", zero)})
    return lower.unionByName(_totals(above, F.lit(0), 1))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns``, as ``turn_digests`` returns them.

    ``members`` (``conv_id``, each once) also names conversations without turns; they are
    members of the root. Returns one row for each distinct prefix:

    * ``conv_id``: its smallest member; ``depth``: its number of turns, 0 for the root;
    * ``parent_conv_id``: the parent's smallest member, null for the root;
    * ``n_convs``: its members; ``n_children``; ``n_leaves``: childless nodes in its subtree;
    * ``saved_tokens``: over its subtree, the bytes of each last text times the members but one;
    * ``ends_sha256``: digest of the sorted ids of the conversations that end here.

    Without conversations there are no nodes.
    """
    if members is None:
        members = turns.select("conv_id").distinct()
    prefixes = stored(_prefixes(turns, members), "trie-prefixes")
    # Everything but the members follows from the name; as keys, the columns keep the aggregate in hash tables.
    nodes = stored(prefixes.groupBy("a", "b", "up_a", "up_b", "depth", "n_bytes", "total_bytes").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    everyone = nodes.where("depth = 0").agg(F.coalesce(F.max("n_convs"), F.lit(0))).first()[0]
    most = max(1, int(everyone * SHARD_SHARE))

    runs = nodes.groupBy("conv_id", "n_convs").agg(
        F.max_by(F.struct("a", "b"), "depth").alias("last"), F.min_by(F.struct("up_a", "up_b"), "depth").alias("up"),
        F.min("depth").alias("top"), F.max("depth").alias("bottom"),
        F.min(F.col("total_bytes") - F.col("n_bytes")).alias("bytes_before"), F.max("total_bytes").alias("bytes_upto")
    ).select("conv_id", "n_convs", "last.*", "up.*", "top", "bottom", "bytes_before", "bytes_upto")
    children = runs.where("top > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    n_children = F.coalesce("n_children", F.lit(0))
    chains = stored(runs.join(children, ["a", "b"], "left").withColumns({
        "n_children": n_children, "up_depth": F.col("top") - 1,
        "leaves": F.coalesce("single", F.lit(0)) + (n_children == 0).cast("long"),
        "saved": (F.col("n_convs") - 1) * (F.col("bytes_upto") - F.col("bytes_before"))}).drop("single"), "trie-chains")

    shared = chains.where("n_convs > 1")
    totals = _subtree_totals(shared, most).select("a", "b", F.col("leaves").alias("n_leaves"), F.col("saved").alias("below"))
    names = shared.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"), "n_convs")
    # Many chains hang on a chain with many members; such parents are few.
    hung = chains.select("a", "b", "up_a", "up_b").where(F.col("up_depth") >= 0).join(
        bounded_broadcast(names.where(F.col("n_convs") > most).drop("n_convs")), ["up_a", "up_b"], "left")
    parents = hung.where(F.col("parent").isNotNull()).unionByName(
        hung.where(F.col("parent").isNull()).drop("parent").join(names.where(F.col("n_convs") <= most).drop("n_convs"), ["up_a", "up_b"]))
    full = (chains.drop("up_a", "up_b").join(totals, ["a", "b"], "left").join(parents.select("a", "b", "parent"), ["a", "b"], "left")
            .join(_ends(prefixes), ["a", "b"], "left").drop("a", "b", "leaves", "saved", "up_depth", "bytes_upto")
            .withColumn("slice", F.explode(F.sequence(F.floor(F.col("top") / SLICE), F.floor(F.col("bottom") / SLICE)))))

    at_top, at_bottom = F.col("depth") == F.col("top"), F.col("depth") == F.col("bottom")
    above = F.col("total_bytes") - F.col("n_bytes") - F.col("bytes_before")
    return (nodes.drop("a", "b", "up_a", "up_b").withColumn("slice", F.floor(F.col("depth") / SLICE))
            .join(full, ["conv_id", "n_convs", "slice"])
            .select("conv_id", "depth", F.when(at_top, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                    "n_convs", F.when(at_bottom, F.col("n_children")).otherwise(F.lit(1)).cast("long").alias("n_children"),
                    F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    (F.coalesce("below", F.lit(0)) - (F.col("n_convs") - 1) * above).cast("long").alias("saved_tokens"),
                    F.when(at_bottom & F.col("ends_sha256").isNotNull(), F.col("ends_sha256"))
                    .otherwise(F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all conversations (``conv_id``, ``turn``, ``role``, ``text``); see ``prefix_trie``."""
    return prefix_trie(turn_digests(conversations))

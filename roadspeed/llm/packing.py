"""Packing texts into training sequences of a fixed number of tokens.

The plan is made over lengths, not documents: at most as many lengths exist as a sequence
has tokens, however many documents there are. Best fit places the longest pieces first,
each into the fullest sequence that has room; pieces of one length, and sequences with
equal room, are handled together. Then the pieces are numbered within their length, and
each takes the place that the plan holds for its number.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .vocabulary import byte_encoding, tokenizer_file

CAPACITY = 2048
END_ID = 0
#: Pieces of one length that are numbered in one task.
SLICE = 512
_OUT_BYTES = 8 << 20


class Places(NamedTuple):
    """Places for ``n`` pieces of one length, numbered from ``first``.

    They fill consecutive sequences, ``each`` to a sequence, from token ``position`` on.
    """

    length: int
    first: int
    n: int
    each: int
    sequence: int
    position: int


def plan_places(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Best-fit places for ``counts`` pieces of each length, longest first."""
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: (first sequence, how many)
    plan, sequences = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        placed, count = 0, counts[length]
        free = length
        while placed < count:
            while free < capacity and not room[free]:
                free += 1
            each = free // length
            if free < capacity:
                start, n = room[free].pop()
            else:
                start, n = sequences, -(-(count - placed) // each)
                sequences += n
            full = min(n, (count - placed) // each)
            rest = min(count - placed - full * each, each) if full < n else 0
            for used, each_here in ((full, each), (int(rest > 0), rest)):
                if used:
                    plan.append(Places(length, placed, used * each_here, each_here, start, capacity - free))
                    room[free - each_here * length].append((start, used))
                    placed, start, n = placed + used * each_here, start + used, n - used
            if n:
                room[free].append((start, n))
    return plan


def token_pieces(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of whole texts, each followed by id 0 and cut into pieces of ``capacity`` tokens at most.

    Only the first piece of a text is shorter than ``capacity``. Returns the id, ``piece``
    (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    Null counts as empty, which gives a piece of one token. ``ranks_file`` holds the
    vocabulary of a byte-level tokenizer; by default, it is ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    ranks_file = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    schema = pa.schema([("row", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks_file)
        for batch in batches:
            rows, held = [], 0
            for row, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append((row.as_py(), piece, start, end - start, ids[start:end].tobytes()))
                held += ids.nbytes
                if held > _OUT_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        cut, "row long, piece int, start long, length long, ids binary").withColumnRenamed("row", id_column)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there, by its ``length``.

    The table is read several times, so pass a written one. All its columns stay; rows that
    are equal in all of them are placed one after the other. Lengths must lie between 1
    and ``capacity``.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    # One row for each length, and one for each group of places; neither number depends on how many pieces there are.
    slices = spark.createDataFrame([(n, count // SLICE + 1) for n, count in counts.items()], "length long, _slices long")
    plan = spark.createDataFrame(plan_places(counts, capacity), "_length long, _first long, _n long, _each long, _sequence long, _position long")
    rows = pieces.join(F.broadcast(slices), "length").withColumn("_slice", F.pmod(F.xxhash64(*pieces.columns), "_slices")).drop("_slices")
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("length", "_slice").count().select("length", "_slice", F.sum("count").over(earlier).alias("_before"))
    order = Window.partitionBy("length", "_slice").orderBy(*[c for c in pieces.columns if c != "length"])
    numbered = rows.withColumn("_place", F.row_number().over(order) - 1).join(before, ["length", "_slice"]).withColumn(
        "_place", F.col("_place") + F.coalesce("_before", F.lit(0)))
    held = (F.col("length") == F.col("_length")) & (F.col("_place") >= F.col("_first")) & (F.col("_place") < F.col("_first") + F.col("_n"))
    nth = F.col("_place") - F.col("_first")
    return numbered.join(F.broadcast(plan), held).select(
        *[F.col(c) for c in pieces.columns], (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_position") + nth % F.col("_each") * F.col("length")).alias("offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, ``sequence_id`` and ``ids``, from placed pieces with their ``ids``."""
    held = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(held, lambda p: p["ids"]), "")).alias("ids"))

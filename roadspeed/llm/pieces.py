"""SentencePiece encoding and decoding as a shortest path through a transducer.

A byte-pair model is compiled into a transducer over characters: the normaliser
writes spaces as ``▁`` and puts one before the text, every piece is an arc
that reads its characters, and characters that no piece covers leave as their
UTF-8 bytes. Two pieces may follow each other only if merging their joint text
gives just these two; the other transitions weigh infinity. The tropical shortest path through
the composition with a text is then the model's own segmentation of it.

No piece crosses from a word into the next run of spaces or over a line break, and
in many models none mixes letters with other characters. So texts are composed run
by run, and a task remembers the runs it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
WORDS_KEPT = 500_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_LETTER_RUNS = re.compile(f"{SPACE}*[^\\W\\d_²³¹]+|{SPACE}*(?:[^\\w{SPACE}\n]|[\\d_²³¹])+|{SPACE}+|\n")


class PieceTransducer:
    """A compiled byte-pair model with byte fallback."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        """``pieces`` gives each piece's id and score, ``byte_ids`` the ids of the 256 bytes."""
        self.pieces, self.byte_ids = pieces, byte_ids
        self._reach: dict[str, int] = {}
        self._chunks = _LETTER_RUNS if all(_LETTER_RUNS.fullmatch(piece) for piece in pieces) else _WORDS
        for piece in pieces:
            self._reach[piece[:2]] = max(self._reach.get(piece[:2], 1), len(piece))
        self._text = {i: piece.encode() for piece, (i, _) in pieces.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_ids)}
        self._follows: dict[tuple[str, str], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_model(cls, model: bytes) -> PieceTransducer:
        """Compile a serialised model. Models that the transducer would encode differently are rejected:
        other kinds than byte-pair ones, and those that rewrite more of a text than its spaces.
        """
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        training, rules = spec.trainer_spec, spec.normalizer_spec
        if training.model_type != training.BPE:
            raise ValueError("the model is not a byte-pair model")
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or training.treat_whitespace_as_suffix):
            raise ValueError("the model's normaliser does more than to replace spaces and put one first")
        if any(piece.type == piece.USER_DEFINED for piece in spec.pieces):
            raise ValueError("the model has user-defined pieces")
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        byte_ids = [i for i in ids if table.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        return cls({table.id_to_piece(i): (i, table.get_score(i)) for i in ids
                    if not (table.is_byte(i) or table.is_control(i) or table.is_unknown(i))}, byte_ids)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored first and leftmost among equals, until none is a piece."""
        parts = list(text)
        while True:
            merges = [(-self.pieces[parts[i] + parts[i + 1]][1], i) for i in range(len(parts) - 1)
                      if parts[i] + parts[i + 1] in self.pieces]
            if not merges:
                return parts
            _, i = min(merges)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self._follows) >= 4 * WORDS_KEPT:
            self._follows.clear()
        fits = self._merged(left + right) == ([left, right] if left else [right])
        self._follows[left, right] = fits
        return fits

    def _shortest_path(self, word: str) -> list[str]:
        """The arcs of the lightest path over ``word``.

        A prefix has one path of finite weight at most, so the longest arcs are
        tried first, and a place from which no arc leads on is never tried again.
        """
        pieces, reach, follows = self.pieces, self._reach, self._follows
        path, start, size, dead = [""], 0, len(word), set()
        end = min(size, reach.get(word[:2], 1))
        while start < size:
            before = path[-1]
            while end > start:
                arc = word[start:end]
                if (arc in pieces or end == start + 1) and end not in dead:
                    fits = follows.get((before, arc))
                    if self._may_follow(before, arc) if fits is None else fits:
                        break
                end -= 1
            if end > start:
                path.append(arc)
                start, end = end, min(size, end + reach.get(word[end:end + 2], 1))
            else:
                dead.add(start)
                end = start - 1
                start -= len(path.pop())
        return path[1:]

    def word_ids(self, word: str) -> tuple[int, ...]:
        ids = self._words.get(word)
        if ids is None:
            out: list[int] = []
            for arc in self._shortest_path(word):
                if arc in self.pieces:
                    out.append(self.pieces[arc][0])
                else:
                    out += [self.byte_ids[b] for b in arc.encode()]
            if len(self._words) >= WORDS_KEPT:
                self._words.clear()
            ids = self._words[word] = tuple(out)
        return ids

    def encode(self, text: str | None) -> array:
        """The ids of a whole text; null and empty texts have none."""
        ids = array("i")
        if text:
            for word in self._chunks.findall(SPACE + text.replace(" ", SPACE)):
                ids.extend(self.word_ids(word))
        return ids

    def decode(self, ids: Iterator[int]) -> str:
        """The text of a list of ids; ``▁`` in an original text comes back as a space."""
        text = b"".join(map(self._text.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")
        return text[1:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Encode each whole text and decode it again.

    Returns one row per input row: the id, ``piece_ids``, ``n_pieces`` and
    ``round_trip`` (decoding gives the text back, which fails only for texts that
    hold ``▁`` themselves). Null and empty texts have no pieces. The model
    file is read once, by the driver; it defaults to the 32,000-piece model in the
    folder that TOKENIZER_DIR names.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer.from_model(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids, ends, same = array("i"), [0], []
                for text in part.column(1).to_pylist():
                    own = transducer.encode(text)
                    same.append(transducer.decode(own) == (text or ""))
                    ids.extend(own)
                    ends.append(len(ids))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                             pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32())),
                    pa.array(np.diff(ends), pa.int32()), pa.array(same)], ["id", "piece_ids", "n_pieces", "round_trip"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, piece_ids array<int>, n_pieces int, round_trip boolean"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)

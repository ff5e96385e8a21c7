"""Vocabulary files of byte-level tokenizers."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How a byte-level tokenizer splits texts before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def byte_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks stand in ``ranks_file``; the id after the last rank marks the end of a text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLITS, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})

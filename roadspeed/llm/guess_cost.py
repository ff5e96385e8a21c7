"""Secrets in texts: fixed key shapes, and credential values that are hard to guess.

Three fixed shapes are always reported: values assigned to a credential's name,
cloud access keys, and long hexadecimal strings. Beyond them, the value after any
word that announces a credential is measured by the number of guesses it would
take: dynamic programming finds the cheapest way to cut it into common words,
dates, repeats, keyboard walks and characters tried one by one. Values above a
threshold are reported, ordinary words are not: the dictionary holds the words of the
texts themselves, ranked by the number of texts that use them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log10
from types import MappingProxyType
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "api")
CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "api", "bearer", "credential", "private", "access")
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|bearer|credentials?|private[_-]?key|"""
    r"""access[_-]?key)(?=["']?(?:\x20+is)?\x20*(?:[:=]+>?)?\x20*["']?([\x21\x23-\x26\x28-\x7E]{6}))""",
    re.IGNORECASE | re.ASCII)
VALUE = re.compile(r"[\x21\x23-\x26\x28-\x7E]+")
KINDS = ("assign", "access", "hex", "guess")

# Words that people often use in passwords, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "secret", "test",
    "user", "guest", "root", "hello", "love", "sunshine", "princess", "football", "baseball", "shadow",
    "summer", "winter", "spring", "autumn", "superman", "batman", "michael", "jordan", "charlie", "ninja",
    "changeme", "default", "example", "sample", "token", "key", "pass", "the", "and", "for", "you", "with",
    "this", "that", "from", "have", "null", "none", "true", "false", "value", "string", "your", "here",
)
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
LETTERS = re.compile("[a-z]+")
SHORTEST_RUN, LONGEST_RUN = 3, 64
#: What often follows a word in prose and in compound names.
MARKS = frozenset(".,;:!?)-_/")
#: Words are counted in memory up to this number before they are passed on.
COUNTED_AT_ONCE = 1 << 18
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:], strict=False)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d)")
CLASSES = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10),
           (re.compile("[^a-zA-Z0-9]"), 33))


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def guess_cost(value: str, ranks: Mapping[str, int] = MappingProxyType({})) -> float:
    """Log10 of the guesses for the cheapest segmentation of ``value``; 0 for none.

    ``COMMON_WORDS`` are found anywhere; the words of ``ranks``, lower-case ones by their rank from 1 on,
    only between other characters than letters, since short ones turn up in random letters too.
    Time and memory grow in proportion to the value's length.
    """
    if not value:
        return 0.0
    small, n = value.lower(), len(value)
    per_character = log10(sum(size for shape, size in CLASSES if shape.search(value)))
    same, walk = [1] * (n + 1), [1] * (n + 1)
    runs = {m.start(): m.end() for m in LETTERS.finditer(small) if m[0] in ranks} if ranks else {}
    for i in range(n - 2, -1, -1):
        if small[i] == small[i + 1]:
            same[i] = same[i + 1] + 1
        if small[i:i + 2] in NEXT_KEYS:
            walk[i] = walk[i + 1] + 1
    best = [0.0] + [float("inf")] * n
    for i in range(n):
        steps = [(i + 1, per_character)]
        if same[i] >= 3:
            steps.append((i + same[i], log10(95 * same[i])))
        if walk[i] >= 3:
            steps.append((i + walk[i], log10(47 * 2 * walk[i])))
        if date := DATE.match(value, i):
            steps.append((date.end(), log10(366 * 120)))
        if end := runs.get(i):
            changed = 0 if value[i:end] == small[i:end] else log10(2 * (end - i))
            steps.append((end, log10(ranks[small[i:end]] + 1) + changed))
            if end < n and value[end] in MARKS:
                steps.append((end + 1, steps[-1][1] + log10(len(MARKS))))
        for size in range(3, min(LONGEST_WORD, n - i) + 1):
            if rank := RANKS.get(small[i:i + size]):
                changed = 0 if value[i:i + size] == small[i:i + size] else log10(2 * size)
                steps.append((i + size, log10(rank + 1) + changed))
        for end, cost in steps:
            best[end] = min(best[end], best[i] + cost)
    return best[n]


def announced_values(text: str) -> Iterator[tuple[int, int, int]]:
    """The start and end of each value after a credential word, once, and where the word's letters begin that it continues.

    The last is the value's own start, unless it follows the credential word directly, as in "tokenization".

    Every credential word is looked at, also one that stands where the value of the word before it would be.
    """
    end = 0
    for name in CONTEXT.finditer(text):
        if name.start(1) >= end:
            end = VALUE.match(text, name.start(1)).end()
            yield name.start(1), end, name.start() if name.start(1) == name.end() else name.start(1)


def find_secrets(text: str | None, least_cost: float = 10.0, ranks: Mapping[str, int] = MappingProxyType({})) -> list[Span]:
    """All secrets of a whole text, by start and kind; null and empty texts have none. ``ranks`` as for ``guess_cost``."""
    if not text:
        return []
    spans = [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    small = text.lower()
    if any(name in small for name in NAMES):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(name in small for name in CONTEXT_NAMES):
        spans += [Span(start, 3, end) for start, end, whole in announced_values(text)
                  if guess_cost(text[start:end], ranks) >= least_cost
                  and (whole == start or guess_cost(text[whole:end], ranks) >= least_cost)]
    return sorted(spans)


def prose_words(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case and without the values after credential words."""
    if not text:
        return set()
    small = text.lower()
    if any(name in small for name in CONTEXT_NAMES):
        parts, at = [], 0
        for start, end, whole in announced_values(text):
            if whole == start:
                parts.append(text[at:start])
                at = end
        small = " ".join([*parts, text[at:]]).lower()
    return {word for word in LETTERS.findall(small) if SHORTEST_RUN <= len(word) <= LONGEST_RUN}


def word_ranks(docs: DataFrame, text_column: str = "text", least_texts: int = 3, most_words: int = 200_000) -> dict[str, int]:
    """The words that at least ``least_texts`` texts use, ranked by the number of texts.

    Where there are more than ``most_words``, the rarest are left out: the dictionary goes to every task.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(prose_words(text))
                if len(total) >= COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(total), "texts": list(total.values())})
                    total.clear()
        yield pd.DataFrame({"word": list(total), "texts": list(total.values())}).astype({"word": "str", "texts": "int64"})

    words = stored(docs.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, texts long")
                   .groupBy("word").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least_texts), "word-texts")
    levels = words.groupBy("texts").count().toPandas().sort_values("texts", ascending=False)
    fitting = levels["texts"][levels["count"].cumsum() <= most_words]
    if fitting.empty:
        return {}
    found = words.where(F.col("texts") >= int(fitting.min())).toPandas().sort_values(["texts", "word"], ascending=[False, True])
    return {word: rank for rank, word in enumerate(found["word"], 1)}


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 least_cost: float = 10.0) -> DataFrame:
    """The secrets of each text, one row per input row.

    ``secrets`` lists ``kind``, ``start`` and ``end`` (in code points, end
    exclusive) by start. Values whose guess cost is at least ``10 ** least_cost``
    have the kind ``guess``. Texts without secrets, null ones too, have an empty
    list. All texts are read once before, for the words that they use.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text_column))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(text, least_cost, ranks.value)]
                     for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "secrets": found})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, secrets array<struct<kind: string, start: int, end: int>>"
    return rows.mapInPandas(scan, schema).withColumnRenamed("id", id_column)

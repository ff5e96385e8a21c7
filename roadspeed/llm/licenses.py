"""Licence findings by rules over known sentences.

Licence texts are made of fixed sentences. Each known sentence has an identifier,
and a rule names identifiers that must appear in this order; sentences that are not
known do not count. A document's sentences are normalised (case, comment
marks, line breaks and punctuation do not count), mapped to identifiers, and the
rules are matched against the resulting sequence, the longest first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_names import known_notices

# Sentences of public licences and of the notices that name them.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License "
                    "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                    "or implied.",
    "apache-heading": "Apache License Version 2.0, January 2004",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
                 "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gnu-appendix": "How to Apply These Terms to Your New Programs",
    "mpl-heading": "Mozilla Public License Version 2.0 1. Definitions",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "Dedicated to the public domain under CC0 1.0.",
    "all-rights": "All rights reserved.",
}

# Other wordings of these sentences. Names of organisations differ, so what follows them identifies the sentence.
WORDINGS = (
    ("apache-copy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions, and the "
                   "following disclaimer"),
    ("bsd-names", "nor the names of its contributors may be used to endorse or promote products derived from this software "
                  "without specific prior written permission."),
    ("bsd-names", "nor the names of other contributors may be used to endorse or promote products derived from this software "
                  "without specific prior written permission."),
    ("gpl-warranty", SENTENCES["gpl-warranty"].replace("This program", "This library")),
    ("gpl-warranty", SENTENCES["gpl-warranty"].replace("This program", "This file")),
    ("gpl-warranty", SENTENCES["gpl-warranty"].replace("This program", "This software")),
    ("gnu-appendix", "How to Apply These Terms to Your New Libraries"),
)

# Licence, and the sentences that must appear, in order.
RULES = (
    ("Apache-2.0", ("apache-heading", "apache-grant", "apache-copy", "apache-as-is")),
    ("Apache-2.0", ("apache-heading",)),
    ("MPL-2.0", ("mpl-heading", "notice:MPL-2.0")),
    ("MPL-2.0", ("mpl-heading",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("Apache-2.0", ("apache-grant", "apache-copy", "apache-as-is")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant", "mit-condition", "mit-as-is")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-grant", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("LicenseRef-all-rights-reserved", ("all-rights",)),
)
# A plus behind a version stands for later ones.
_WORD = re.compile(r"[^\W_]+|(?<=\d)\+")


class Finding(NamedTuple):
    license: str
    start: int
    end: int


def all_rules() -> tuple[list[tuple[str, str]], list[tuple[str, tuple[str, ...]]]]:
    """Every sentence with its name, and every rule: those above, and those for the notices of each licence."""
    sentences, rules = [], list(RULES)
    for kind, license, text in known_notices():
        name = f"{kind}:{license}"
        sentences.append((name, text))
        if kind == "heading":
            later = f"grant:{license.removesuffix('only')}or-later"
            rules += [(license, (name, "gnu-appendix", later, "gpl-warranty")), (license, (name, "gnu-appendix", later))]
        if kind == "grant":
            rules.append((license, (name, "gpl-warranty")))
        rules.append((license, (name,)))
    return sentences + [*WORDINGS, *SENTENCES.items(), ("grant:GPL-3.0-or-later", SENTENCES["gpl-grant"])], list(dict.fromkeys(rules))


def lower(text: str) -> str:
    """``text`` in lower case, each character in its place."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class SentenceRules:
    """Known sentences and ordered rules over them; all public licences' unless given."""

    def __init__(self, sentences: dict[str, str] | None = None, rules=None):
        every, every_rule = all_rules() if sentences is None or rules is None else ([], [])
        self.known = {tuple(_WORD.findall(text.lower())): name for name, text in (every if sentences is None else sentences.items())}
        sizes: dict[tuple[str, ...], set[int]] = {}
        seconds: dict[str, set[str]] = {}
        #: Parts of words of which every known sentence has one.
        self.signs = ["licen"]
        for words in self.known:
            sizes.setdefault(words[:2], set()).add(len(words))
            seconds.setdefault(words[0], set()).add(r"[\W_]+" + re.escape(words[1]) if words[1:] else "")
            if not any(sign in word for word in words for sign in self.signs):
                self.signs.append(max(words, key=len))
        self.sizes = {opening: sorted(found, reverse=True) for opening, found in sizes.items()}
        openings = [f"{re.escape(first)}(?:{'|'.join(sorted(found, reverse=True))})" for first, found in sorted(seconds.items())]
        self.opening = re.compile(r"(?<![^\W_])(?:" + "|".join(openings) + r")(?![^\W_])")
        self.rules = sorted(every_rule if rules is None else rules, key=lambda rule: -len(rule[1]))

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """The known sentences of a whole text, the longest at each place, with their spans."""
        found, at, small = [], 0, lower(text)
        if not any(sign in small for sign in self.signs):
            return []
        while opening := self.opening.search(small, at):
            at = opening.end()
            longest = self.sizes.get(tuple(_WORD.findall(opening[0])), [0])[0]
            words = []
            for word in _WORD.finditer(text, opening.start()):
                words.append(word)
                if len(words) == longest:
                    break
            folded = tuple(word[0].lower() for word in words)
            for size in self.sizes.get(folded[:2], []):
                if name := self.known.get(folded[:size]) if size <= len(folded) else None:
                    at = words[size - 1].end()
                    found.append((name, opening.start(), at))
                    break
        return found

    def find(self, text: str | None) -> list[Finding]:
        """Licences by place. Sentences that complete no rule say nothing; each serves one rule."""
        sequence, findings = self.sentences(text or ""), []
        places: dict[str, list[int]] = {}
        for i, (sentence, _, _) in enumerate(sequence):
            places.setdefault(sentence, []).append(i)
        free = [True] * len(sequence)
        for name, wanted in self.rules:
            if not all(sentence in places for sentence in wanted):
                continue
            # Each next finding of a rule lies further on in all its sentences, so no place is looked at twice.
            nexts = [0] * len(wanted)
            while True:
                taken = [-1]
                for k, sentence in enumerate(wanted):
                    own = places[sentence]
                    while nexts[k] < len(own) and (own[nexts[k]] <= taken[-1] or not free[own[nexts[k]]]):
                        nexts[k] += 1
                    if nexts[k] == len(own):
                        break
                    taken.append(own[nexts[k]])
                else:
                    findings.append(Finding(name, sequence[taken[1]][1], sequence[taken[-1]][2]))
                    for i in taken[1:]:
                        free[i] = False
                    continue
                break
        return sorted(findings, key=lambda f: (f.start, f.end, f.license))


@cache
def public_licenses() -> SentenceRules:
    """The rules for all public licences, built once in each process."""
    return SentenceRules()


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences that each text names or contains, one row per input row.

    ``licenses`` lists ``license``, ``start`` and ``end`` (in code points, end
    exclusive) by place. Texts without licences, null ones too, have an empty list.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = public_licenses()
        for frame in frames:
            found = [[f._asdict() for f in rules.find(text)] for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "licenses": found})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, licenses array<struct<license: string, start: int, end: int>>"
    return rows.mapInPandas(scan, schema).withColumnRenamed("id", id_column)

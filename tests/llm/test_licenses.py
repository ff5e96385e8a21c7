import random

from roadspeed.llm.licenses import SENTENCES, SentenceRules, scan_licenses

MIT = " ".join(SENTENCES[name] for name in ("mit-grant", "mit-condition", "mit-as-is"))


def test_wrapped_and_commented_text_is_one_finding():
    wrapped = "/* " + MIT.replace(" software ", "\n *  software\n * ").upper() + " */"
    assert [f.license for f in SentenceRules().find(wrapped)] == ["MIT"]


def test_rules_need_their_order():
    rules = SentenceRules()
    bsd = [SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    assert [f.license for f in rules.find(" ".join(bsd))] == ["BSD-3-Clause"]
    assert [f.license for f in rules.find("1. ".join(bsd[:3]))] == ["BSD-2-Clause"]
    assert rules.find(" ".join(bsd[::-1])) == []


def test_notices_spans_and_odd_texts(texts):
    line = "Licensed under the Apache License, Version 2.0."
    values = [f"é {line} Two.\nAll rights reserved.", None, "", "licensed under", line * 2, "x " * 50_000 + line]
    found = {r["doc_id"]: [(f["license"], values[r["doc_id"]][f["start"]:f["end"]]) for f in r["licenses"]]
             for r in scan_licenses(texts(values)).collect()}
    apache = ("Apache-2.0", line[:-1])
    assert found == {0: [apache, ("LicenseRef-all-rights-reserved", "All rights reserved")], 1: [], 2: [], 3: [],
                     4: [apache] * 2, 5: [apache]}


def test_standard_notices_name_their_licence_and_version():
    gnu = ("This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}General Public\n"
           " * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.")
    notices = {
        gnu.format("program", "", "2"): "GPL-2.0-or-later",
        gnu.format("program", "", "3"): "GPL-3.0-or-later",
        gnu.format("library", "Lesser ", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero ", "3"): "AGPL-3.0-or-later",
        gnu.format("program", "", "2").replace("either\n * version", "version").split(", or")[0]: "GPL-2.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "made available under the terms of the Eclipse Public License 2.0 which is available at": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and "
        "redistribute it\nfreely, subject to the following restrictions:": "Zlib",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0-only",
        "// SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
        "This work is licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    }
    rules = SentenceRules()
    assert {text: [f.license for f in rules.find(f"Ä İ. {text} More.")] for text in notices} == {t: [name] for t, name in notices.items()}


def test_a_whole_text_with_its_appendix_is_one_finding():
    text = ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n...\nHow to Apply These Terms to Your New Programs\n...\n"
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.\n"
            + SENTENCES["gpl-warranty"])
    assert [f.license for f in SentenceRules().find(text)] == ["GPL-2.0-only"]


def test_many_notices_match_like_a_search_from_the_start(monkeypatch):
    chance, rules = random.Random(1), SentenceRules(rules=[("ABA", ("a", "b", "a")), ("AB", ("a", "b")), ("C", ("c",)), ("B", ("b",))])
    for size in [*range(0, 30)] * 8:
        sequence = [(chance.choice("abc"), i, i + 1) for i in range(size)]
        monkeypatch.setattr(rules, "sentences", lambda text: list(sequence))
        left, expected = list(sequence), []
        for name, wanted in rules.rules:
            while True:
                taken = []
                for sentence in wanted:
                    taken += [s for s in left if s[0] == sentence and (not taken or s[1] > taken[-1][1])][:1]
                if len(taken) < len(wanted):
                    break
                expected.append((taken[0][1], taken[-1][2], name))
                left = [s for s in left if s not in taken]
        assert [(f.start, f.end, f.license) for f in rules.find("x")] == sorted(expected)
    monkeypatch.undo()
    assert len(SentenceRules().find("Licensed under the Apache License, Version 2.0.\n" * 20_000)) == 20_000

"""Names, header notices and headings of public licences and their versions, as data for ``licenses``.

The tables list each licence by its SPDX identifier. ``known_notices`` combines them
with the usual wordings around them.
"""

from __future__ import annotations

from collections.abc import Iterator

# Names by which notices call a licence. Case and punctuation do not count.
NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"),
    "AFL-3.0": ("Academic Free License version 3.0", "Academic Free License 3.0"),
    "Apache-1.1": ("Apache Software License, Version 1.1", "Apache License 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache 2.0"),
    "Artistic-1.0": ("Artistic License 1.0",),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause \"Simplified\" License",
                     "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License",
                     "New BSD License", "Revised BSD License", "Modified BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0", "Common Development and Distribution License 1.0",
                 "Common Development and Distribution License (CDDL) Version 1.0", "CDDL 1.0"),
    "CDDL-1.1": ("Common Development and Distribution License, Version 1.1", "Common Development and Distribution License 1.1",
                 "Common Development and Distribution License (CDDL) Version 1.1", "CDDL 1.1"),
    "CPL-1.0": ("Common Public License, Version 1.0", "Common Public License 1.0", "Common Public License v1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License v 1.0", "Eclipse Public License 1.0",
                "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v 2.0", "Eclipse Public License 2.0",
                "Eclipse Public License, Version 2.0"),
    "EUPL-1.1": ("EUPL, Version 1.1", "European Union Public Licence 1.1", "European Union Public License, Version 1.1"),
    "EUPL-1.2": ("EUPL, Version 1.2", "European Union Public Licence 1.2", "European Union Public License, Version 1.2"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)", "Expat License"),
    "MPL-1.0": ("Mozilla Public License, Version 1.0", "Mozilla Public License Version 1.0", "Mozilla Public License 1.0"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License v2.0", "MPL 2.0"),
    "MS-PL": ("Microsoft Public License", "Microsoft Public License (Ms-PL)"),
    "NCSA": ("University of Illinois/NCSA Open Source License", "University of Illinois Open Source License"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"),
    "PostgreSQL": ("PostgreSQL License",),
    "PSF-2.0": ("Python Software Foundation License Version 2", "PSF License Version 2"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License", "Do What The Fuck You Want To Public License, Version 2"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"),
}

# Licences of the GNU family: identifier, names, versions, and each version's date in the heading of its text.
GNU = (
    ("GPL", ("GNU General Public License", "GNU GPL", "GPL"), {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"}),
    ("LGPL", ("GNU Lesser General Public License", "GNU LGPL", "LGPL"), {"2.1": "February 1999", "3.0": "29 June 2007"}),
    ("LGPL", ("GNU Library General Public License",), {"2.0": "June 1991"}),
    ("AGPL", ("GNU Affero General Public License", "GNU AGPL", "AGPL"), {"3.0": "19 November 2007"}),
)

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# Sentences that only one licence's text or header has.
TELLING = (
    ("Apache-1.1", "The Apache Software License, Version 1.1 Copyright"),
    ("Artistic-2.0", "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CDDL-1.0", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0 1. Definitions."),
    ("CDDL-1.1", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.1 1. Definitions."),
    ("EPL-1.0", "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions."),
    ("OFL-1.1", "SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007"),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, "
                   "and without a written agreement is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE Version 2, December 2004"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions:"),
)

_INTRODUCTIONS = [f"{verb} {article}".strip() for verb in (
    "Licensed under", "This work is licensed under", "This project is licensed under", "This software is licensed under", "Released under",
    "Distributed under", "Made available under", "Available under", "Subject to")
    for article in ("", "the", "a", "an", "the terms of the", "the terms of a")]
_SUBJECTS = ("This program is free software; you can", "This library is free software; you can", "This file is free software; you can",
             "This software is free software; you can", "you can", "you may")


def gnu_grants(name: str, version: str) -> Iterator[tuple[bool, str]]:
    """The standard header notices of a GNU licence, and whether they allow later versions."""
    for subject in _SUBJECTS:
        terms = f"{subject} redistribute it and/or modify it under the terms of the {name}"
        for number in {version, version.removesuffix(".0")}:
            for start in (f"{terms} as published by the Free Software Foundation; either version {number}",
                          f"{terms} as published by the Free Software Foundation; version {number}",
                          f"{terms} version {number} as published by the Free Software Foundation",
                          f"{terms} version {number}"):
                for middle in ("", " of the License", " of the licence"):
                    yield False, start + middle
                    yield True, f"{start}{middle}, or (at your option) any later version"
                    yield True, f"{start}{middle}, or any later version"


def known_notices() -> Iterator[tuple[str, str, str]]:
    """Every notice as its kind (``grant``, ``heading`` or ``notice``), the licence and the wording."""
    names = [(license, name) for license, known in NAMES.items() for name in known]
    for short, words in CREATIVE_COMMONS.items():
        for version, region in CREATIVE_COMMONS_VERSIONS.items():
            license, full = f"CC-{short}-{version}", f"Creative Commons {words} {version}"
            names += [(license, name) for name in (f"CC {short} {version}", full, f"{full} License", f"{full} {region}",
                                                   f"{full} {region} License")]
            yield "notice", license, f"the terms and conditions of this {full} {region} Public License"
    for family, known, versions in GNU:
        for version, date in versions.items():
            only, later = f"{family}-{version}-only", f"{family}-{version}-or-later"
            for number in {version, version.removesuffix(".0")}:
                yield "heading", only, f"{known[0]} Version {number}, {date}"
                for name in (f"{name}{joint}{number}" for name in known for joint in (" ", " v", "v", " version ")):
                    names += [(only, name), (only, f"{name} only"), (later, f"{name}+"), (later, f"{name} or later"), (later, f"{name} or any later version"),
                              (later, f"{name} or (at your option) any later version")]
            for further, wording in gnu_grants(known[0], version):
                yield "grant", later if further else only, wording
            for license, written in ((only, only), (later, later), (only, f"{family}-{version}"), (later, f"{family}-{version}+")):
                yield "notice", license, f"SPDX-License-Identifier: {written}"
    for license in dict(names):
        yield "notice", license, f"SPDX-License-Identifier: {license}"
    for license, name in names:
        for introduction in _INTRODUCTIONS:
            yield "notice", license, f"{introduction} {name}"
    for license, wording in TELLING:
        yield "notice", license, wording

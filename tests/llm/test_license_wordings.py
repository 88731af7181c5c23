"""Licences as people state them, in words that differ from project to project."""

from bazaarlens.llm import license_scan

BSD = """Copyright (c) 2020, Example Widgets Inc. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    * Redistributions of source code must retain the above copyright notice, this
      list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright notice,
      this list of conditions and the following disclaimer in the documentation
      and/or other materials provided with the distribution.
    * Neither the name of Example Widgets Inc. nor the names of its contributors may
      be used to endorse or promote products derived from this software without
      specific prior written permission."""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
AGPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
EPL = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/"""

#: Texts (the company and projects are made up) and the licences that they state.
STATED = [
    (BSD, "BSD-3-Clause"), (BSD.replace("Widgets Inc.", "Widgets"), "BSD-3-Clause"),
    (BSD.split("    * Neither")[0], "BSD-2-Clause"), (LGPL, "LGPL-2.1-or-later"), (AGPL, "AGPL-3.0-or-later"),
    (LGPL.replace("2.1", "3"), "LGPL-3.0-or-later"), (ISC, "ISC"), (ISC.replace("and/or", "and"), "ISC"),
    (ISC.split(", provided")[0] + ".", "0BSD"), (ZLIB, "Zlib"), (EPL, "EPL-2.0"),
    ("This project is licensed under the MIT License.", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", "MIT"),
    ("The code is released under the terms of the Apache License 2.0.", "Apache-2.0"),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", "BSL-1.0"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "OFL-1.1"),
    ("Licensed under the EUPL-1.2", "EUPL-1.2"), ("Released under the Artistic License 2.0.", "Artistic-2.0"),
    ("Licensed under the GPLv3.", "GPL-3.0-only"), ("Licensed under the GNU GPL v2 or later.", "GPL-2.0-or-later"),
    ("Licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
     "CC-BY-NC-SA-4.0"),
    ("Available under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("The text is available under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
    ("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: GPL-2.0+\nint x;", "GPL-2.0-or-later"),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause) */", "BSD-2-Clause GPL-2.0-only"),
    # No licence is granted here.
    ("This project is not licensed under the MIT License.", ""), ("We compare the MIT License with others.", ""),
]


def test_stated_licences(spark):
    rows = [(i, text) for i, (text, _) in enumerate(STATED)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {STATED[r.doc_id][0]: " ".join(r.licenses) for r in found} == dict(STATED)


def test_every_licence_is_found_by_its_identifier(spark):
    names = sorted({name for _, name in license_scan.RULES if not name.startswith("LicenseRef")})
    assert len(names) >= 25
    found = license_scan.scan_licenses(spark.createDataFrame(
        [(name, f"# SPDX-License-Identifier: {name}\nimport os") for name in names], "doc_id string, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == {name: [name] for name in names}


def test_an_empty_table_has_no_licences(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0

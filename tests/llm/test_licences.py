"""Licence notices in their usual forms."""

from __future__ import annotations

import pytest

from reviscope.llm import licences

GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""


@pytest.fixture(scope="module")
def finder():
    return licences.NoticeFinder(licences.standard_notices(), 0.15)


def names(finder, text: str) -> list[str]:
    return [hit[2] for hit in finder.find(f"Some words before.\n\n{text}\n\nAnd some words after it.")]


@pytest.mark.parametrize("text, want", [
    (GPL, ["GPL-3.0"]), (GPL.replace("version 3", "version 2"), ["GPL-2.0"]),
    (GPL.replace("GNU", "GNU Affero"), ["AGPL-3.0"]), (MPL, ["MPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]), ("Released under the MIT License.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]), ("License: GPLv3", ["GPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public "
     "License 2.0 which is available at", ["EPL-2.0"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0", ["GPL-2.0"]),
    ("// SPDX-License-Identifier: (MIT OR Apache-2.0)", ["MIT", "Apache-2.0"]),
    ("Licensed under the BSD license.", ["BSD"]),
    ("Licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Walk with the crowd to the exit; a driving license is needed for version 3 of the course.", []),
])
def test_usual_notices(finder, text, want):
    assert names(finder, text) == want


@pytest.mark.parametrize("path", sorted(licences.TEXTS.glob("*.txt")), ids=lambda p: p.stem)
def test_full_texts(finder, path):
    text = path.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0]
    commented = "\n".join(f" * {line}" for line in text.split("\n"))
    assert names(finder, text) == names(finder, commented) == [path.stem]


def test_rows_of_notices(spark):
    rows = [(1, f"é {GPL}"), (2, None), (3, "no notice"), (4, "SPDX-License-Identifier: ISC")]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, rows[r.doc_id - 1][1][r.start:r.end]) for r in found) == [
        (1, "GPL-3.0", GPL[GPL.index("is free"):-1]), (4, "ISC", "ISC")]

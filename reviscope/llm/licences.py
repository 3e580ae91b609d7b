"""Licence notices in texts, told apart by conditional compression.

A block of text that resembles a notice shrinks most when compressed with that notice
as dictionary.  Of the notices that shrink a block and whose wording differs from it in
nothing that matters, the one that explains most of its words wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope.llm.shared import read_table

#: Full texts, one file for each SPDX name.
TEXTS = Path(__file__).with_name("licence_texts")
#: What licences are called, by SPDX name.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    **{f"{short}-{version}": [f"GNU {name} General Public License, version {version}",
                              f"GNU {name} General Public License {version}", f"GNU {short} version {version}",
                              f"GNU {short} {version}", f"{short} {version}",
                              f"GNU {short}v{version}", f"{short}v{version}"]
       for short, name, versions in (("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser", ("2.1", "3.0")),
                                     ("LGPL", "Library", ("2.0",)), ("AGPL", "Affero", ("3.0",)))
       for version in versions},
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"], "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"], "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License", "ISC"], "0BSD": ["Zero-Clause BSD License", "0BSD"], "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "Unlicense": ["Unlicense"],
    "BSD": ["BSD License"],
    **{f"CC-{short}-{version}": [f"Creative Commons {name} {version} {area} License",
                                 f"Creative Commons {name} {version}", f"CC {short} {version}"]
       for version, area in (("4.0", "International"), ("3.0", "Unported"))
       for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
GNU = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public "
       "License as published by the Free Software Foundation, either version {} of the License")
#: Standard headers, titles and opening sentences.  The opening of the BSD licences doesn't tell their clauses.
HEADERS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License."),
    *((f"{short}-{version}", GNU.format(name, version) + tail)
      for short, name, version in (("GPL", "", "1.0"), ("GPL", "", "2.0"), ("GPL", "", "3.0"),
                                   ("LGPL", "Library", "2.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"),
                                   ("AGPL", "Affero", "3.0"))
      for tail in ("", ", or (at your option) any later version.")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"EPL-{v}", "This program and the accompanying materials are made available under the terms of the "
                   f"Eclipse Public License v{v}") for v in ("1.0", "2.0")),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE "
                "PUBLIC LICENSE"),
    *((f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License")
      for short, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
#: Words that may differ between a notice and its use.
MINOR = {"a", "an", "the", "this", "is", "are", "be", "work", "software", "code", "text", "file", "document",
         "licensed", "and", "or", "of", "to", "under", "terms", "subject", "either",
         "with", "by", "v", "version", "license", "copyright", "c"}
#: Words that mean the same in a notice.
ALIKE = {"licence": "license", "licenced": "licensed", "released": "licensed", "distributed": "licensed",
         "available": "licensed"}
TERM = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
#: Wordings with more terms are full texts, in which names of holders and the like differ.
SHORT = 90
#: An SPDX line, whose expression names one licence or several.
SPDX = r"[Ss](?i:PDX-License-Identifier):[ \t]*"
EXPRESSION = re.compile(SPDX + r"(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)")


def term(word: str) -> str:
    """A word as it is compared: 3.0 is 3."""
    word = word.lower()
    return ALIKE.get(word, word[:-2] if word[0].isdigit() and word.endswith(".0") else word)


def standard_notices() -> list[tuple[str, str]]:
    """Pairs of SPDX name and wording: short notices, headers and full texts."""
    short = [(key, f"{verb} {name}") for key, names in NAMES.items() for name in names
             for verb in ("This work is licensed under the", "Licensed under the", "Licensed under", "License:")]
    # What follows the terms only tells how to apply them, and is often left out.
    full = [(path.stem, path.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0])
            for path in sorted(TEXTS.glob("*.txt"))]
    return short + HEADERS + full


def cues(want: list[str]) -> list[tuple[int, int]]:
    """Places of the word pairs that give a wording away, those with most letters.

    A notice has all words of a short wording that aren't minor, so one pair finds
    it; a full text may differ anywhere and has several.
    """
    major = [i for i, w in enumerate(want) if w not in MINOR] or [0]
    pairs = [(i, j) for i, j in zip(major, major[1:]) if j - i <= 5] or [(major[0], major[0])]
    return sorted(pairs, key=lambda p: (-len(want[p[0]]) - len(want[p[1]]), p))[:1 if len(want) <= SHORT else 4]


def cue_pattern(notices: list[tuple[str, str]]) -> str:
    """Matches the first word of every cue, where its second follows, and SPDX lines."""
    seconds = defaultdict(set)
    for _, text in notices:
        want = [term(w) for w in TERM.findall(text)]
        for i, j in cues(want):
            seconds[want[i]].add(want[j] if i < j else "")
    written = lambda w: "(?:" + "|".join([re.escape(w), *(k for k, v in ALIKE.items() if v == w)]) + ")" + (
        r"(?:\.0)?" if w.isdigit() else "")
    follows = lambda words: "" if "" in words else (
        r"(?=[\W_]*(?:[^\W_]+[\W_]+){0,8}?v?(?:" + "|".join(written(w) for w in sorted(words)) + "))")
    # First letters as sets let the matcher pass over most words at once.
    by_letter = defaultdict(list)
    for first, words in sorted(seconds.items()):
        for form in [first, *(k for k, v in ALIKE.items() if v == first)]:
            by_letter[form[0]].append(re.escape(form[1:]) + (r"(?:\.0)?" if form.isdigit() else "")
                                      + "(?![a-z])" + follows(words))
    return SPDX + "|(?<![A-Za-z])(?:" + "|".join(
        f"[{c.upper()}{c}](?i:{'|'.join(rest)})" for c, rest in by_letter.items()) + ")"


class NoticeFinder:
    """Finds notices in texts; ``notices`` are pairs of a licence's name and its wording."""

    def __init__(self, notices: list[tuple[str, str]], least_gain: float):
        import zstandard as zstd
        self.least_gain = least_gain
        self.plain = zstd.ZstdCompressor(level=3)
        self.cue = re.compile(cue_pattern(notices))
        self.known = {name.lower(): name for name, _ in notices}
        self.notices, self.cued = [], defaultdict(list)
        for k, (name, text) in enumerate(notices):
            want = [term(w) for w in TERM.findall(text)]
            title = len(TERM.findall(text.split("\n")[0]))
            words = zstd.ZstdCompressionDict(" ".join(want).encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            self.notices.append((name, want, title, zstd.ZstdCompressor(dict_data=words)))
            for i, j in cues(want):
                self.cued[want[i]].append((want[j], i, k))
        self.fit = lru_cache(2_000)(self._fit)

    def _fit(self, k: int, block: str) -> tuple | None:
        """Words explained, first and last word in the block, name, gain, missing and added words."""
        name, want, title, packer = self.notices[k]
        part = block.encode(errors="replace")
        gain = 1 - len(packer.compress(part)) / len(self.plain.compress(part))
        if gain < self.least_gain:
            return None
        have = block.split(" ")
        same = [m for m in SequenceMatcher(None, want, have, autojunk=len(want) > SHORT).get_matching_blocks() if m.size]
        if not same:
            return None
        start, end = same[0].b, same[-1].b + same[-1].size
        covered = {m.b + i: m.a + i for m in same for i in range(m.size)}
        kept = set(covered.values())
        missing = [i for i in range(len(want)) if i not in kept]
        added = [i for i in range(start, end) if i not in covered]
        # A full text's title must agree as a short notice does.
        strict = len(want) if len(want) <= SHORT else title
        until = max((b for b, a in covered.items() if a < strict), default=start)
        differ = {want[i] for i in missing if i < strict} | {have[i] for i in added if i < until}
        if differ - MINOR or (5 * len(kept) < 4 * len(want) if len(want) <= SHORT
                              else 12 * (len(missing) + len(added)) > len(want)):
            return None
        return (len(kept) - len(missing) - len(added), start, end - 1, name, gain,
                [want[i] for i in missing], [have[i] for i in added])

    def identifiers(self, text: str, at: int) -> Iterator[tuple]:
        """The licences that an SPDX line names, without exceptions to them."""
        if line := EXPRESSION.match(text, at):
            for m in re.finditer(r"(WITH[ \t]+)?\b(?!(?:AND|OR|WITH)\b)[\w.+:-]+", line[1]):
                if not m[1]:
                    name = re.sub(r"(?:-only|-or-later|\+)$", "", m[0])
                    yield (line.start(1) + m.start(), line.start(1) + m.end(), self.known.get(name.lower(), name),
                           None, [], [])

    def find(self, text: str) -> Iterator[tuple]:
        """Start, end, name, gain, missing and added words of each notice in a text.

        Of notices that overlap, such as a text and a header it quotes, the one that
        explains most words stays.
        """
        taken: list[tuple] = []
        for _, hit in sorted(self.hits(text), key=lambda h: (-h[0], h[1][:2])):
            if all(hit[1] <= other[0] or other[1] <= hit[0] for other in taken):
                taken.append(hit)
        yield from sorted(taken, key=lambda hit: hit[:2])

    def hits(self, text: str) -> Iterator[tuple[int, tuple]]:
        """Words explained by each notice found, and the notice; they may overlap."""
        after = 0
        for cue in self.cue.finditer(text):
            at = cue.start()
            if at < after:
                continue
            if text[at:at + 5].lower() == "spdx-":
                for found in self.identifiers(text, at):
                    after = found[1]
                    yield 1, found
                continue
            near = [term(m[0]) for m in islice(TERM.finditer(text, at), 10)]
            won = None
            for second, offset, k in self.cued.get(near[0], ()):
                if second not in near:
                    continue
                # The notice begins as many words before its cue as its wording does, whatever lines they are on.
                room = offset + offset // 16 + 2 if offset else 0
                before = [m.start() for m in TERM.finditer(text, max(0, at - 20 * room), at)][-room:] if room else []
                n = len(self.notices[k][1])
                words = list(islice(TERM.finditer(text, before[0] if before else at), n * 5 // 4 + 4))
                fits = self.fit(k, " ".join(term(m[0]) for m in words))
                if fits and (won is None or (fits[0], fits[4]) > won[0]):
                    won = (fits[0], fits[4]), (words[fits[1]].start(), words[fits[2]].end(), *fits[3:])
            if won:
                after = won[1][1]
                yield won[0][0], won[1]


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", least_gain: float = 0.15) -> DataFrame:
    """A row for each licence notice in each text, with its place in code points.

    ``gain`` is the share by which the notice's wording shrinks the compressed block,
    null for the licences that an SPDX line names; ``missing`` and ``added`` are the
    words in which they differ.  A notice starts at its first word that matters: at "licensed",
    not at "This file is".  "Or later" doesn't change a licence's name.  Texts without a
    notice, null ones included, give no row; repeated rows give repeated results.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, end long, licence string, gain double, "
              "missing array<string>, added array<string>")
    wordings = standard_notices() if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(wordings, least_gain)
        for batch in batches:
            rows = [(key, *hit) for key, text in zip(*(c.to_pylist() for c in batch.columns))
                    for hit in finder.find(text)]
            columns = list(zip(*rows)) or [()] * 7
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.float64(),
                     pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "start", "end", "licence", "gain", "missing", "added"])

    return docs.filter(F.col(text_col).rlike(cue_pattern(wordings))).select(id_col, text_col).mapInArrow(scan, schema)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_table(spark, data_dir, "documents"))

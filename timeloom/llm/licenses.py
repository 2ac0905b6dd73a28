"""Find licence notices in texts by how well licence wordings help to compress them.

A candidate block is the text around mentions of licensing, wide enough for the longest wording.
It is compressed alone and with each wording as a dictionary; the wording that saves most is the
likeliest. A wording is confirmed word by word: which of its words the notice lacks, and whether
versions and names agree. The words of a confirmed notice are taken, so a licence whose name
contains another one counts once, and several notices on one line are all found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wordings by SPDX identifier: short notices, file headers and the telling part of full texts.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright under CC0 1.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Proprietary": ("All rights reserved.",),
}
MENTION = r"(?i)licen[sc]e|copyright|rights reserved|public domain|hereby granted"
WORDS = re.compile(r"\w+(?:[.\-]\w+)*")
#: Names without which a notice is that of another licence.
NAMES = {"apache", "mozilla", "lesser", "general"}
#: Tags that name a licence by its identifier, and the endings that leave the licence the same.
TAG = "SPDX-License-Identifier: "
ENDINGS = re.compile(r"-(?:only|or-later)$")


def words_of(text: str) -> list[str]:
    """Lower-case words; identifiers of one licence count as the same word."""
    return [ENDINGS.sub("", w.lower()) for w in WORDS.findall(text)]


class Wording:
    """One wording of a licence, ready to compress with and to compare."""

    def __init__(self, name: str, text: str, most_missing: float):
        self.name, self.words = name, words_of(text)
        self.most = int(most_missing * len(self.words))
        # Versions and short names tell licences apart, so none of them may be missing.
        self.telling = {ENDINGS.sub("", w.lower()) for w in WORDS.findall(text) if re.search(r"\d|-", w) or w.isupper()} | NAMES & set(self.words)
        # With at most `most` words missing, one unbroken run of the others is at least this long.
        self.run = max(1, -(-(len(self.words) - self.most) // (self.most + 1)))
        dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)

    def notices(self, words: list[str]) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, end, missing words) of each place with this wording; the words found are blanked."""
        present = set(words)
        if not self.telling <= present or len(set(self.words) - present) > self.most:
            return
        left = list(words)
        while True:
            best = SequenceMatcher(None, left, self.words, autojunk=False).find_longest_match()
            if best.size < self.run:
                return
            # Where the whole wording would lie, with room for as many added words as may be missing.
            start = max(0, best.a - best.b - self.most)
            end = best.a - best.b + len(self.words) + self.most
            same = [m for m in SequenceMatcher(None, left[start:end], self.words, autojunk=False).get_matching_blocks() if m.size]
            held = {i for m in same for i in range(m.b, m.b + m.size)}
            missing = [w for i, w in enumerate(self.words) if i not in held]
            first, last = start + same[0].a, start + same[-1].a + same[-1].size
            if len(missing) <= self.most and not self.telling & set(missing):
                words[first:last] = [""] * (last - first)
                left[first:last] = [""] * (last - first)
                yield first, last, missing
            else:
                left[best.a:best.a + best.size] = [""] * best.size


class Matcher:
    """All wordings, applied to whole texts."""

    def __init__(self, templates: dict[str, tuple[str, ...]], most_missing: float):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.wordings = [Wording(name, text, most_missing) for name, texts in templates.items() for text in (*texts, TAG + name)]
        self.reach = max((len(w.words) + w.most for w in self.wordings), default=0)

    def find(self, text: str) -> Iterator[tuple[int, str, float, list[str]]]:
        """(line, licence, bytes saved, missing words) of all notices in a text."""
        mentions = [m.start() for m in re.finditer(MENTION, text)]
        if not mentions:
            return
        places = [m.span() for m in WORDS.finditer(text)]
        starts = [a for a, _ in places]
        breaks = [m.start() for m in re.finditer("\n", text)]
        telling_lines = {bisect_right(breaks, at) for at in mentions}
        blocks: list[list[int]] = []
        for at in mentions:
            word = bisect_right(starts, at) - 1
            first, end = max(0, word - self.reach), min(len(places), word + self.reach)
            if blocks and first <= blocks[-1][1]:
                blocks[-1][1] = end
            else:
                blocks.append([first, end])
        for first, end in blocks:
            block = text[places[first][0]:places[end - 1][1]]
            words = [ENDINGS.sub("", text[a:b].lower()) for a, b in places[first:end]]
            data = block.encode()
            alone = len(self.plain.compress(data))
            saved = [(alone - len(w.compressor.compress(data)), w) for w in self.wordings]
            # Savings only rank: a short wording in a wide block may save nothing and still stand there.
            for gain, wording in sorted(saved, key=lambda s: (-s[0], -len(s[1].words), s[1].name)):
                for start, _, missing in wording.notices(words):
                    line = bisect_right(breaks, places[first + start][0])
                    while line - 1 in telling_lines:
                        line -= 1
                    yield line, wording.name, float(gain), missing


def find_licenses(docs: DataFrame, key: str, text: str, templates: dict[str, tuple[str, ...]] | None = None, most_missing: float = 0.2) -> DataFrame:
    """Licence notices in texts: (key, line, license, saved, missing), a row for each notice found.

    templates: wordings by licence; the SPDX tag of each licence counts as one more. line is the
    first line of the run of lines on licensing that the notice stands in, saved the bytes that the
    wording spares the compressed block, missing the words of the wording that the notice lacks (at
    most the share `most_missing`). Texts without notices, null and empty ones included, give no row.
    """
    chosen = templates or TEMPLATES
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(MENTION))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(chosen, most_missing)
        for batch in batches:
            found = [(i, *notice) for i, body in enumerate(batch.column(1).to_pylist()) for notice in matcher.find(body)]
            columns = list(zip(*found)) or [[]] * 5
            types = (pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, t) for c, t in zip(columns[1:], types)]],
                                             names=["key", "line", "license", "saved", "missing"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, line long, license string, saved double, missing array<string>")

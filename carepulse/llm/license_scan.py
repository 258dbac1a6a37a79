"""Licence notices in documents: which one, how much of it, and where.

The letters and digits of every template are hashed in overlapping runs, and
winnowing keeps the smallest hash of each window.  An inverted index of these
fingerprints tells, for a matching run of a document, which templates hold it
and at which place.  Around each such place the template's words are aligned
with the document's words inside a narrow band, which tolerates changed, added
and missing words and yields the matched coverage and the span.  Words that
tell licences apart, such as name and version, have to be there as well.

SPDX tags are read by their own grammar, so every licence in them is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters in a hashed run, and runs per window: any shared text of RUN + WINDOW - 1 letters is found.
RUN = 12
WINDOW = 6
MIN_COVERAGE = 0.8
# Words that document and template may drift apart during alignment.
BAND = 8

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {}General Public License}} as published by the Free Software Foundation, either {{version {}}} of the License, or (at your option) any later version."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the "
)

# Licence identifiers, with the notices that projects put into files and pages and the titles of the full texts.
# A notice counts only if the words in each pair of braces stand in it side by side.
TEMPLATES = {
    "MIT": [
        "Released under the {MIT} License.",
        "Licensed under the {MIT} License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.{apache}.org/licenses/LICENSE-{2.0}",
        "{Apache License Version 2.0}, January 2004",
    ],
    "GPL-2.0": [
        "This work is licensed under the {GNU General Public License, version 2}.",
        _GNU.format("", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General Public License version 2} as published by the Free Software Foundation.",
        "{GNU General Public License Version 2, June 1991}",
    ],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License, version 3}.",
        _GNU.format("", "3"),
        "{GNU General Public License Version 3, 29 June 2007}",
    ],
    "LGPL-2.1": [_GNU.format("Lesser ", "2.1"), "{GNU Lesser General Public License Version 2.1, February 1999}"],
    "LGPL-3.0": [
        "This work is licensed under the {GNU Lesser General Public License, version 3}.",
        _GNU.format("Lesser ", "3"),
        "{GNU Lesser General Public License Version 3, 29 June 2007}",
    ],
    "AGPL-3.0": [
        "This work is licensed under the {GNU Affero General Public License, version 3}.",
        _GNU.format("Affero ", "3"),
        "{GNU Affero General Public License Version 3, 19 November 2007}",
    ],
    "BSD-2-Clause": [_BSD + "{distribution. THIS SOFTWARE IS PROVIDED BY}"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        _BSD + "distribution. 3. {Neither the name} of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {provided that the above copyright notice} and this permission notice appear in all copies."],
    "Unlicense": ["This is free and {unencumbered} software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.", "{Mozilla Public License Version 2.0}"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License} {2.0}", "{Eclipse Public License - v 2.0}"],
    "CC-BY-4.0": ["Licensed under {CC BY 4.0}.", "This work is licensed under a {Creative Commons Attribution 4.0} International License."],
    "CC-BY-SA-4.0": ["Licensed under {CC BY-SA 4.0}.", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."],
    "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}.", "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "Creative Commons Legal Code {CC0 1.0} Universal"],
}

_ID = rb"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_spdx = re.compile(rb"(?i:SPDX-License-Identifier)\s*:[\s(]*(" + _ID + rb"(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+" + _ID + rb")*)")
# Licences of an SPDX expression: neither operators nor the exceptions that follow WITH.
_licence = re.compile(rb"WITH[ \t(]+" + _ID + rb"|(?:AND|OR)(?=[ \t(])|(" + _ID + rb")")
_token = re.compile(rb"[a-z0-9\x80-\xff]+")
# Byte classes: letters and digits in lower case, zero for everything that is skipped.
_FOLD = np.zeros(256, dtype=np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum():
        _FOLD[_b] = ord(chr(_b).lower()) if _b < 128 else _b
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``RUN`` letters, and the byte offset of each run's first letter."""
    folded = _FOLD[np.frombuffer(text, dtype=np.uint8)]
    places = np.flatnonzero(folded)
    if len(places) < RUN:
        return np.zeros(0, dtype=np.uint64), places[:0]
    letters = folded[places].astype(np.uint64)
    # Runs of 4 letters are exact in 32 bits; three of them are mixed into one hash.
    four = letters[:-3] | letters[1:-2] << np.uint64(8) | letters[2:-1] << np.uint64(16) | letters[3:] << np.uint64(24)
    n = len(letters) - RUN + 1
    hashes = four[:n] * _FACTOR
    for part in range(4, RUN, 4):
        hashes = (hashes ^ hashes >> np.uint64(29) ^ four[part : part + n]) * _FACTOR
    return hashes, places[:n]


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in every window, the last of equals."""
    if len(hashes) <= WINDOW:
        return np.array([len(hashes) - 1 - hashes[::-1].argmin()]) if len(hashes) else np.zeros(0, dtype=int)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[:, ::-1]
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows.argmin(axis=1))


def align(template: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """Most template words matched in order, with the first and last matching word of the document.

    Template word *i* is compared with document words ``i + shift`` within
    ``BAND`` places only; skipped words cost nothing but their coverage.
    """
    width = 2 * BAND + 1
    nothing = (0, -1, 0)
    # best[k]: words matched, first and negated last match, for the template so far
    # and the document up to word i + shift + k - BAND.  The largest tuple has the
    # most matches, and of those the shortest span.
    best = [nothing] * (width + 1)
    for i, word in enumerate(template):
        row: list[tuple[int, int, int]] = []
        for k in range(width):
            j = i + shift + k - BAND
            found = max(best[k + 1], row[-1]) if row else best[k + 1]
            if 0 <= j < len(words) and words[j] == word:
                count, start, _ = best[k]
                found = max(found, (count + 1, start if count else j, -j))
            row.append(found)
        best = [*row, nothing]
    count, start, last = max(best)
    return count, start, -last


class LicenseIndex:
    """Winnowed fingerprints of templates in an inverted index."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, notices in templates.items() for _ in notices]
        notices = [t for notices in templates.values() for t in notices]
        self.texts = [re.sub("[{}]", "", t).encode("utf-8") for t in notices]
        # Words that must stand side by side, with a space around each.
        self.needed = [[_spaced(_token.findall(part.lower().encode("utf-8"))) for part in re.findall("{(.*?)}", t)] for t in notices]
        self.words = [_token.findall(t.lower()) for t in self.texts]

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted fingerprints, with the template and the template's word number of each."""
        prints, owners, places = [], [], []
        for t, text in enumerate(self.texts):
            hashes, offsets = run_hashes(text)
            for p in winnow(hashes):
                prints.append(hashes[p])
                owners.append(t)
                places.append(_words_before(text, offsets[p]))
        order = np.argsort(np.array(prints, dtype=np.uint64), kind="stable")
        return tuple(np.array(x)[order] for x in (np.array(prints, dtype=np.uint64), owners, places))

    @cached_property
    def marked(self) -> np.ndarray:
        """Whether any fingerprint has these upper 16 bits: settles most runs with one look."""
        marks = np.zeros(1 << 16, dtype=bool)
        marks[(self.postings[0] >> np.uint64(48)).astype(int)] = True
        return marks

    def find(self, text: bytes, min_coverage: float) -> list[tuple[str, float, int, int, int]]:
        """Notices in a text: name, coverage, matched words, start and end byte; none overlap."""
        prints, owners, places = self.postings
        hashes, offsets = run_hashes(text)
        likely = np.flatnonzero(self.marked[(hashes >> np.uint64(48)).astype(np.int64)])
        lo = np.searchsorted(prints, hashes[likely], "left")
        hi = np.searchsorted(prints, hashes[likely], "right")
        hit = np.flatnonzero(hi > lo)
        found = spdx_tags(text)
        if not len(hit) and not found:
            return []
        spans = [(m.start(), m.end()) for m in _token.finditer(text.lower())]
        words = [text[a:b].lower() for a, b in spans]
        starts = np.array([a for a, _ in spans])
        tried = set()
        for h in hit:
            at = int(np.searchsorted(starts, offsets[likely[h]], "right")) - 1
            for posting in range(lo[h], hi[h]):
                template, shift = int(owners[posting]), at - int(places[posting])
                # Fingerprints of one notice agree on the shift but for words added or missing.
                if (key := (template, shift // BAND)) in tried:
                    continue
                tried.add(key)
                wanted = self.words[template]
                matched, first, last = align(wanted, words, shift)
                if matched >= min_coverage * len(wanted) and all(n in _spaced(words[first : last + 1]) for n in self.needed[template]):
                    found.append((matched, matched / len(wanted), self.names[template], spans[first][0], spans[last][1]))
        chosen: list[tuple[str, float, int, int, int]] = []
        for matched, coverage, name, start, end in sorted(found, key=lambda m: (-m[1] * m[0], m[3], m[2])):
            if all(end <= c[3] or start >= c[4] for c in chosen):
                chosen.append((name, coverage, matched, start, end))
        return sorted(chosen, key=lambda c: c[3])


def spdx_tags(text: bytes) -> list[tuple[int, float, str, int, int]]:
    """Licences in SPDX tags: words, coverage, name, start and end byte.  The first of a tag includes the tag's own words.

    Whether later versions are allowed does not change the name.
    """
    found = []
    for tag in _spdx.finditer(text):
        start = tag.start()
        for licence in _licence.finditer(text, tag.start(1), tag.end(1)):
            if licence[1]:
                name = re.sub(r"(-only|-or-later|\+)$", "", licence[1].decode("ascii"))
                found.append((len(_token.findall(text[start : licence.end()].lower())), 1.0, name, start, licence.end()))
            start = licence.end() + 1
    return found


def _spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _words_before(text: bytes, offset: int) -> int:
    return sum(1 for m in _token.finditer(text.lower()) if m.end() <= offset)


def scan(documents: DataFrame, templates: dict[str, list[str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Licence notices in every ``text``.

    Returns one row per notice: ``doc_id``, ``license``, ``coverage`` (share of
    the template's words found in order), ``matched_words`` and the notice's
    place as ``start_char`` and ``end_char``.  Of overlapping notices the best
    is kept.  Texts that are null, empty or free of notices give no row.
    Templates of fewer than ``RUN`` letters cannot be found.  Words in braces
    must stand side by side in a notice.  SPDX tags are found without templates.
    """
    index = LicenseIndex(templates or TEMPLATES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                for name, coverage, matched, start, end in index.find(text, min_coverage) if text else ():
                    before = len(text[:start].decode("utf-8"))
                    rows.append((doc_id, name, coverage, matched, before, before + len(text[start:end].decode("utf-8"))))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("matched_words", pa.int32()), ("start_char", pa.int32()), ("end_char", pa.int32())]
    )
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, coverage double, matched_words int, start_char int, end_char int"
    )

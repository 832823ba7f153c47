"""License notices in whole texts, found by patience alignment with templates.

Words that occur once in a passage and once in a template are anchors.  The
longest run of anchors in the same order on both sides is kept, and the gaps
between them are aligned in the same way.  A notice counts when most of its
template's words are covered, so small edits do not hide it.

Only passages dense in a template's words are aligned.  They are found for all
texts of a batch at once, so texts without notices cost little.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import text_slices, word_hashes, word_spans

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met")
_BSD_CLAUSES = (f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
                " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
                " following disclaimer in the documentation and/or other materials provided with the distribution.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction")

# Usual notices of common licenses, by SPDX name.  "BSD" is the sentence that all BSD licenses begin with, when nothing tells which.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", _MIT],
    "MIT-0": [f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
              " copies of the Software, and to permit persons to whom the Software is furnished to do so. The software is provided"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
            " provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD": [_BSD],
    "BSD-2-Clause": [f"{_BSD_CLAUSES} This software is provided by the copyright holders and contributors"],
    "BSD-3-Clause": [f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission"],
    "BSD-4-Clause": [f"{_BSD_CLAUSES} All advertising materials mentioning features or use of this software must display the following"
                     " acknowledgement"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License v2.0",
                "made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any"
             " damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1", "SIL Open Font License Version 1.1 - 26 February 2007"],
}
for _name, _kind, _version, _date in [
        ("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.0", "Library", "2", "June 1991"), ("LGPL-2.0", "Lesser", "2", "June 1991"), ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser", "3", "29 June 2007"), ("AGPL-3.0", "Affero", "3", "19 November 2007")]:
    _license = f"GNU {_kind} General Public License"
    NOTICES.setdefault(_name, []).extend([
        f"This work is licensed under the {_license}, version {_version}", f"{_license} Version {_version}, {_date}",
        f"it under the terms of the {_license} as published by the Free Software Foundation, either version {_version}",
        f"it under the terms of the {_license} version {_version} as published by the Free Software Foundation",
        f"under the terms of version {_version} of the {_license}"])
for _name in ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0"]:
    _short, _version = _name.removesuffix(".0").split("-")
    NOTICES[_name] += [f"licensed under the {_short}v{_version}", f"licensed under {_short}v{_version}"]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")]:
    for _version, _area in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        _notices = NOTICES.setdefault(f"CC-{_short}-{_version}", [f"Licensed under CC {_short} {_version}"])
        _notices += [f"This work is licensed under a Creative Commons {_long} {_version} {_area} License",
                     f"under the terms of the Creative Commons {_long} {_version} {_area} License",
                     f"https://creativecommons.org/licenses/{_short.lower()}/{_version}"]
for _name in NOTICES.keys() - {"BSD"}:
    NOTICES[_name].append(f"SPDX-License-Identifier: {_name}")

# Words that tell licenses with nearly the same notice apart.  A passage must have those of its template and no others.
KINDS = ("GNU Lesser Library Affero Apache Mozilla Eclipse Boost Attribution SA NC ND ShareAlike NonCommercial NoDerivatives NoDerivs"
         " subject endorse advertising")
# The same for version numbers, where the template has one; elsewhere numbers may count clauses.
VERSIONS = "1 2 3 4 5 6 7 8 9 v1 v2 v3"
LEAST_COVERAGE = 0.85

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), _LETTERS)
    return word_hashes(data, starts, ends, letters=_LETTERS)


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence."""
    tails, last, before = [], [], []
    for k, value in enumerate(values):
        pile = bisect_left(tails, value)
        before.append(last[pile - 1] if pile else -1)
        tails[pile:pile + 1] = [value]
        last[pile:pile + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Matched positions (in text, in template), rising on both sides."""
    head = 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        head += 1
    tail = 0
    while tail < min(len(text), len(template)) - head and text[-1 - tail] == template[-1 - tail]:
        tail += 1
    matched = [(k, k) for k in range(head)]
    inner, inner_template = text[head:len(text) - tail], template[head:len(template) - tail]
    places = {word: k for k, word in enumerate(inner_template) if inner_template.count(word) == 1}
    anchors = [(k, places[word]) for k, word in enumerate(inner) if word in places and inner.count(word) == 1]
    anchors = [anchors[k] for k in longest_rising([place for _, place in anchors])]
    if anchors:
        a = b = 0
        for x, y in [*anchors, (len(inner), len(inner_template))]:
            matched += [(head + a + i, head + b + j) for i, j in align(inner[a:x], inner_template[b:y])]
            if x < len(inner):
                matched.append((head + x, head + y))
            a, b = x + 1, y + 1
    return matched + [(len(text) - k, len(template) - k) for k in range(tail, 0, -1)]


def _dense_passages(hits: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches (first word, end) in which enough of a template's words lie close together."""
    least = max(1, int(np.ceil(LEAST_COVERAGE * size)))
    if len(hits) < least:
        return
    width = size + size // 4 + 1
    starts = hits[:len(hits) - least + 1]
    for first in starts[hits[least - 1:] - starts < width].tolist():
        yield first, first + width


class Template:
    """A notice to look for, and the words in it that a passage must share exactly."""

    def __init__(self, name: str, notice: str):
        self.name, self.hashes = name, _words(notice)
        self.words = self.hashes.tolist()
        kinds, versions = (set(_words(words).tolist()) for words in (KINDS, VERSIONS))
        self.telling = kinds | versions if versions & set(self.words) else kinds
        self.told = [word for word in self.words if word in self.telling]

    def may_occur(self, present: set[int]) -> bool:
        """Whether texts with the words ``present`` can hold the notice."""
        return present.issuperset(self.told) and sum(word in present for word in self.words) >= LEAST_COVERAGE * len(self.words)

    def match(self, text: np.ndarray, start: int, end: int) -> tuple[int, int, int] | None:
        """(number of matched words, first word, end) of the notice between ``start`` and ``end``; None if it is another or none."""
        matched = align(text[start:end].tolist(), self.words)
        if len(matched) < LEAST_COVERAGE * len(self.words):
            return None
        (first, before), (last, reached) = matched[0], matched[-1]
        whole = text[max(start + first - before, 0):start + last + len(self.words) - reached].tolist()
        if [word for word in whole if word in self.telling] != self.told:
            return None
        return len(matched), start + first, start + last + 1


def _apart(passages: set[tuple]) -> list[tuple]:
    """Of the (matched words, first word, end, length, name) passages that share words, keep those that match most."""
    kept: list[tuple] = []
    for passage in sorted(passages, key=lambda p: (-p[0], p[3], p[1], p[4])):
        place = bisect_left(kept, passage[1], key=lambda p: p[1])
        if (not place or kept[place - 1][2] <= passage[1]) and (place == len(kept) or passage[2] <= kept[place][1]):
            kept.insert(place, passage)
    return kept


def _best(passages: set[tuple]) -> list[tuple[str, float, int]]:
    """(license, coverage, first word) of each license's best passage, best license first."""
    ranked = sorted((-matched / length, -length, name, first) for matched, first, _, length, name in _apart(passages))
    best: dict[str, tuple[str, float, int]] = {}
    for coverage, _, name, first in ranked:
        best.setdefault(name, (name, -coverage, first))
    return list(best.values())


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, license, coverage, found) for every row.

    ``found`` lists each license with its best coverage and the first word of
    that passage, among those whose words no better one covers; ``license`` is the best one, ties going to the longer notice
    and then to the name.  Without a notice, or without a text, ``license`` is null,
    ``coverage`` 0 and ``found`` empty.  Repeated rows are scanned each; other
    columns are ignored.
    """
    templates = [Template(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    everything = np.unique(np.concatenate([template.hashes for template in templates]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                starts, ends, before = word_spans(data, offsets, _LETTERS)
                hashes = word_hashes(data, starts, ends, letters=_LETTERS)
                near = np.minimum(np.searchsorted(everything, hashes), len(everything) - 1)
                candidates = np.flatnonzero(everything[near] == hashes)
                present = set(np.unique(hashes[candidates]).tolist())
                passages: list[set] = [set() for _ in range(end - first)]
                for template in templates:
                    if not template.may_occur(present):
                        continue
                    size = len(template.words)
                    for a, b in _dense_passages(candidates[np.isin(hashes[candidates], template.hashes)], size):
                        row = int(np.searchsorted(before, a, "right")) - 1
                        found = template.match(hashes[before[row]:before[row + 1]], int(a - before[row]), int(b - before[row]))
                        if found:
                            passages[row].add((*found, size, template.name))
                ranked = [_best(row) for row in passages]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array([row[0][0] if row else None for row in ranked], pa.string()),
                    pa.array([row[0][1] if row else 0.0 for row in ranked]),
                    pa.array([[{"license": name, "coverage": coverage, "word": word} for name, coverage, word in row] for row in ranked],
                             pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("word", pa.int64())])))],
                    names=["id", "license", "coverage", "found"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, license string, coverage double, found array<struct<license string, coverage double, word long>>"
                           ).withColumnRenamed("id", id_column)

"""Licence notices inside documents, found by fingerprints and alignment.

Every licence template is turned into hashes of short word runs; of each few
neighbouring hashes the smallest is kept (winnowing), and an inverted index
leads from these fingerprints to template and position. A document's word runs
are looked up in the index. Hits on neighbouring diagonals of one template make
a candidate, and the best alignment within a band around these diagonals tells
which words match, allowing for words changed, added or missing. The words that
tell licences apart (name, variant, version) must match without a change.

Templates are common notices, short licences and the full texts in the folder
``license_texts``.

Each sufficiently covered match is one row with its span of characters. Null
and empty texts, and texts without a notice, have no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.texts import read_documents
from gradewise.operators.tasks import ship_by_value

# Statements and notices by which works name their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0 notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "MIT": "Released under the MIT License",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "All rights reserved": "All rights reserved",
    "BSD": "Released under the BSD License",
    "ISC": "Released under the ISC License",
    "CC0-1.0": "Released under CC0 1.0",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
    "ISC grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD terms": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution."
    ),
}
GNU = {"GPL-2.0": "", "GPL-3.0": "", "LGPL-2.1": "Lesser ", "LGPL-3.0": "Lesser ", "AGPL-3.0": "Affero "}
for _name, _kind in GNU.items():
    _version = _name.split("-")[1].removesuffix(".0")
    TEMPLATES[_name] = f"This work is licensed under the GNU {_kind}General Public License, version {_version}"
    TEMPLATES[f"{_name} notice"] = TEMPLATES["GPL-3.0 notice"].replace(
        "General Public License", f"{_kind}General Public License"
    ).replace("version 3", f"version {_version}")
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _kind, _words in CREATIVE_COMMONS.items():
    for _version in ("3.0", "4.0"):
        TEMPLATES[f"CC-{_kind}-{_version}"] = f"Licensed under CC {_kind} {_version}"
        TEMPLATES[f"CC-{_kind}-{_version} notice"] = f"licensed under a Creative Commons {_words} {_version}"

# Names, variants and versions, in lower-case words with single spaces.
TELLING = re.compile(
    r"\b(?:gnu (?:\w+ )?general public license|(?:apache|mit|bsd|isc|mozilla public) license|cc0 1 0"
    r"|cc by (?:\w\w )*\d 0|creative commons attribution (?:\w+ )*?\d 0|(?:version|v) \d(?: \d)?)\b"
)

TEMPLATE_WORD = re.compile(r"\w+")
RUN = 3  # words per fingerprint
WINDOW = 2  # neighbouring runs of which one fingerprint is kept
BAND = 4  # words by which a match may drift from the diagonals of its hits
LONG = 300  # words from which a template is a full text, told apart by its title
TITLE = 15  # words at a full text's start that hold its title
MIN_COVERAGE = 0.8

# A matched word counts more than any number of words passed over.
MATCHED = 1 << 32

MATCHES = "array<struct<license: string, template: string, coverage: double, matched_words: int, start_char: int, end_char: int>>"


class Match(NamedTuple):
    license: str
    template: str
    coverage: float
    matched_words: int
    start_char: int
    end_char: int


def full_texts() -> dict[str, str]:
    """Full licence texts by name."""
    return {f"{p.stem} text": p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def align(template: list[int], words: np.ndarray, shift: int, last: int) -> list[tuple[int, int]]:
    """Matching (template, document) word positions of the best alignment.

    The document position less the template position lies between ``shift`` and
    ``last``, or at most ``BAND`` words outside. Among equally long alignments the one
    that passes over the fewest words of the document is taken.
    """
    low, width = shift - BAND, last - shift + 2 * BAND + 1
    there = np.full(len(template) + width, -1, dtype=np.int64)
    begin, end = max(low, 0), min(low + len(there), len(words))
    there[begin - low : end - low] = words[begin:end]
    column = np.arange(width)
    best = np.zeros(width + 1, dtype=np.int64)
    steps = np.zeros((len(template), width), dtype=np.uint8)
    for i, word in enumerate(template):
        matched = np.where(there[i : i + width] == word, best[:-1] + MATCHED, 0)
        without = np.maximum(matched, best[1:])
        # Passing over a word costs one, so the best earlier column is a running maximum.
        row = np.maximum.accumulate(without + column) - column
        steps[i] = np.where(row <= 0, 0, np.where(row == matched, 1, np.where(row == best[1:], 2, 3)))
        best[:-1] = np.maximum(row, 0)
    pairs, i, k = [], len(template) - 1, int(np.argmax(best))
    while i >= 0 and k < width and steps[i, k]:
        step = steps[i, k]
        if step == 1:
            pairs.append((i, i + low + k))
        if step == 3:
            k -= 1
        else:
            i, k = i - 1, k + (step == 2)
    return pairs[::-1]


class TemplateIndex:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        words = [TEMPLATE_WORD.findall(t.lower()) for t in templates.values()]
        self._code = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
        self.templates = [[self._code[w] for w in ws] for ws in words]
        self._counts = [np.bincount(t, minlength=len(self._code) + 1) for t in self.templates]
        self._telling = [self._telling_words(ws) for ws in words]
        index = defaultdict(list)
        for number, template in enumerate(self.templates):
            runs = self._runs(np.array(template))
            _, which, often = np.unique(runs, return_inverse=True, return_counts=True)
            once = often[which] == 1
            for first in range(max(1, len(runs) - WINDOW + 1)):
                at = first + int(np.argmin(runs[first : first + WINDOW]))
                # A run that the template repeats would lie on several diagonals.
                if once[at] and (number, at) not in index[int(runs[at])]:
                    index[int(runs[at])].append((number, at))
        self._index = dict(index)
        self._fingerprints = np.array(sorted(index))

    @staticmethod
    def _telling_words(words: list[str]) -> list[range]:
        """Places of the phrases that must match as they are."""
        joined = " ".join(words[:TITLE] if len(words) > LONG else words)
        starts = [(joined.count(" ", 0, m.start()), m.group().count(" ") + 1) for m in TELLING.finditer(joined)]
        return [range(start, start + n) for start, n in starts]

    def _may_match(self, number: int, window: np.ndarray) -> bool:
        """Whether the words of ``window``, in any order, could cover the template."""
        template, counts = self.templates[number], self._counts[number]
        there = np.bincount(window, minlength=len(counts))
        return all(there[template[i]] for phrase in self._telling[number] for i in phrase) and (
            np.minimum(there, counts)[1:].sum() >= MIN_COVERAGE * len(template)
        )

    def _runs(self, codes: np.ndarray) -> np.ndarray:
        """A number for each run of words; 0 where a word is in no template."""
        if len(codes) < RUN:
            return np.zeros(0, np.int64)
        base, total = len(self._code) + 1, np.zeros(len(codes) - RUN + 1, np.int64)
        known = np.ones(len(total), dtype=bool)
        for i in range(RUN):
            own = codes[i : len(codes) - RUN + 1 + i]
            total = total * base + own
            known &= own > 0
        # An odd factor spreads the numbers, so that the smallest is not always the same word's.
        return np.where(known, (total * 0x9E3779B1) & 0xFFFFFFFFFFFF, 0)

    def find(self, text: str | None) -> list[Match]:
        """All sufficiently covered matches of a whole text, without overlaps, in order."""
        text = text or ""
        lowered = text.lower()
        # Lower-casing can change the length of a text and where its words end.
        words = TEMPLATE_WORD.findall(lowered) if len(lowered) == len(text) else [w.lower() for w in TEMPLATE_WORD.findall(text)]
        codes = np.fromiter((self._code.get(w, 0) for w in words), np.int64, len(words))
        runs = self._runs(codes)
        near = np.searchsorted(self._fingerprints[:-1], runs)
        hits = np.flatnonzero((self._fingerprints[near] == runs) & (runs > 0))
        if not len(hits):
            return []
        shifts = defaultdict(set)
        for at in hits.tolist():
            for number, place in self._index[int(runs[at])]:
                shifts[number].add(at - place)
        spans = None
        found = []
        for number, diagonals in shifts.items():
            template = self.templates[number]
            # Words may be added or missing up to half the template; its next copy is further away.
            reach = min(len(template) - 1, max(BAND, len(template) // 2))
            bands: list[list[int]] = []
            for shift in sorted(diagonals):
                # A band wider than the template holds several copies, which are aligned one by one.
                if bands and shift - bands[-1][1] <= reach and shift - bands[-1][0] <= max(len(template), 2 * BAND):
                    bands[-1][1] = shift
                else:
                    bands.append([shift, shift])
            for shift, last in bands:
                if not self._may_match(number, codes[max(shift - BAND, 0) : last + len(template) + BAND]):
                    continue
                pairs = align(template, codes, shift, last)
                places = dict(pairs)
                if any(places.get(i, -1) != places.get(phrase[0], -2) + i - phrase[0] for phrase in self._telling[number] for i in phrase):
                    continue
                if len(pairs) >= MIN_COVERAGE * len(template):
                    spans = spans or [m.span() for m in TEMPLATE_WORD.finditer(text)]
                    name = self.names[number]
                    found.append(
                        Match(
                            re.sub(" (notice|text|grant|terms)$", "", name), name, len(pairs) / len(template), len(pairs),
                            spans[pairs[0][1]][0], spans[pairs[-1][1]][1],
                        )
                    )
        found.sort(key=lambda m: (-m.matched_words, -m.coverage, m.start_char, m.template))
        kept: list[Match] = []
        for match in found:
            if all(match.end_char <= k.start_char or k.end_char <= match.start_char for k in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m.start_char)


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, license, template, coverage, matched_words, start_char, end_char) of every match."""
    templates = templates or TEMPLATES | full_texts()

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TemplateIndex(templates)
        names = [(name, pa.string()) for name in ("license", "template")]
        places = [(name, pa.int32()) for name in ("matched_words", "start_char", "end_char")]
        kind = pa.list_(pa.struct([*names, ("coverage", pa.float64()), *places]))
        for batch in batches:
            yield pa.array([[m._asdict() for m in index.find(t)] for t in batch.to_pylist()], kind)

    found = F.arrow_udf(scan, MATCHES).asNondeterministic()(docs["text"])
    return docs.select(docs["doc_id"], found.alias("_found")).select("doc_id", F.inline("_found"))


def run_license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents, with coverage and span."""
    return scan_licenses(read_documents(spark, base_dir))


ship_by_value(__name__)

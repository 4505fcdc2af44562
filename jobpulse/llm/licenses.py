"""Find licence notices in texts, also reworded or reflowed ones.

Every template's words are cut into k-grams and winnowed: of each few
neighbouring k-gram hashes the least is kept.  An inverted index leads from
these fingerprints to templates.  A text's k-grams are looked up in it; where
enough of a template's fingerprints hit at about the right distances, the template is
aligned with the words there within a band, and the match is reported with how
much of the template it covers and where it stands.  Short notices and full
licence texts are found alike.  Words that tell licences apart, such as name and
version, must agree exactly.  Texts are read in parallel and as a whole; the
templates are a short fixed list."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from jobpulse.llm.words import located_words, mix, utf8_texts

GRAM = 3
WINDOW = 2
# Share of a template's fingerprints that must hit.  With every fifth word
# changed, two of five k-grams are still whole.
HITS = 0.25

# Notices as their licences word them.  What stands in braces must occur in a
# match word for word, or else one of the forms after a bar.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0|v2.0|version 2|v2}.",
        "Licensed under the {Apache} License, Version {2.0|v2.0|version 2|v2} (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the {MIT} License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so",
    ),
    # All BSD licences begin so.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, {provided that the above copyright notice} and this permission notice appear in all copies.",
    ),
}
for _version in ("1.1", "2.0"):
    TEMPLATES[f"MPL-{_version}"] = (
        f"Licensed under the {{Mozilla}} Public License, Version {{{_version}|v{_version}}}.",
        f"This Source Code Form is subject to the terms of the {{Mozilla}} Public License, v. {{{_version}|v{_version}}}.",
    )
for _short, _name, _form in (
    ("GPL-2.0", "GNU General Public License", "version 2|v2"),
    ("GPL-3.0", "GNU General Public License", "version 3|v3"),
    ("LGPL-2.0", "GNU Library General Public License", "version 2|v2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "version 2.1|v2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "version 3|v3"),
    ("AGPL-3.0", "GNU Affero General Public License", "version 3|v3"),
):
    TEMPLATES[_short] = (
        f"This work is licensed under the {{{_name}}}, {{{_form}}}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_name}}} as"
        f" published by the Free Software Foundation, either {{{_form}}} of the License, or (at your option) any later version.",
    )
for _short, _name in (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"CC-{_short}-{_version}"] = (
            f"This work is licensed under a Creative Commons {{{_name} {_version}}} {_scope} License.",
            f"Licensed under {{CC {_short} {_version}}}.",
        )

# Licences with their full text in ``license_texts``, and the words in it that
# no other licence has.
FULL_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSD-2-Clause": "",
    "BSD-3-Clause": "Neither the name",
    "BSD-4-Clause": "All advertising materials mentioning features",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "ISC": "provided that the above copyright notice",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MIT": "",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def all_templates() -> dict[str, tuple[str, ...]]:
    """``TEMPLATES`` and the full texts."""
    found = dict(TEMPLATES)
    for name, own in FULL_TEXTS.items():
        text = re.sub("[{}]", " ", (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text(encoding="utf-8"))
        if own:
            text = re.sub(r"\s+".join(map(re.escape, own.split())), r"{\g<0>}", text, count=1, flags=re.IGNORECASE)
        found[name] = (*found.get(name, ()), text)
    return found


# Punctuation does not count: words are letters, digits and non-ASCII characters.
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _grams(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out = mix(out + words[k : k + n])
    return out


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the least hash in each ``WINDOW`` neighbouring ones."""
    if len(hashes) <= WINDOW:
        return np.array([int(np.argmin(hashes))]) if len(hashes) else np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.argmin(windows, axis=1) + np.arange(len(windows)))


_PLACE = 1 << 21  # more than the words of any template and its band


def align(template: np.ndarray, words: np.ndarray, width: int) -> tuple[int, int, int]:
    """Align ``template`` with ``words``, shifted against it by less than
    ``width`` places.  Returns how many words agree, and the first and last that do."""
    padded = np.zeros(len(template) + width, np.uint64)
    padded[: len(words)] = words[: len(padded)]
    # The best alignment up to each place, as one number: words that agree, then
    # where the first stands, then where the last stands, counted backwards.
    best = np.zeros(width + 1, np.int64)
    places = np.arange(width, dtype=np.int64)
    for i, word in enumerate(template):
        row = np.maximum(best[:-1], best[1:])
        agree = np.flatnonzero(padded[i : i + width] == word)
        if len(agree):
            before, at = best[agree], places[agree] + i
            first = np.where(before > 0, before // _PLACE, at)
            row[agree] = np.maximum(row[agree], (first + _PLACE) * _PLACE + _PLACE - 1 - at)
            row = np.maximum.accumulate(row)
        best[:-1] = row
    top = int(best.max())
    return top // _PLACE**2, top // _PLACE % _PLACE, _PLACE - 1 - top % _PLACE


def _hashed(text: str) -> np.ndarray:
    return located_words(text.encode(), True, _IS_WORD)[0]


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.logical_and.reduce([words[k : k + n] == w for k, w in enumerate(phrase)]).any())


class Index:
    """Fingerprints of all templates, sorted, with where they stand."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        self.templates, self.needed = [], []
        for name, texts in templates.items():
            for text in texts:
                self.templates.append((name, _hashed(re.sub(r"\{([^|}]*)[^}]*\}", r"\1", text))))
                self.needed.append([[_hashed(form) for form in forms.split("|")] for forms in re.findall(r"\{([^}]*)\}", text)])
        marks = [(g := _grams(words), winnow(g)) for _, words in self.templates]
        hashes = np.concatenate([g[p] for g, p in marks])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(marks)), [len(p) for _, p in marks])[order]
        self.places = np.concatenate([p for _, p in marks])[order]
        self.least_hits = np.array([max(1, int(HITS * len(p))) for _, p in marks])

    def _agrees(self, t: int, words: np.ndarray) -> bool:
        """Whether the words that tell template ``t`` from others are there."""
        return all(any(_holds(words, form) for form in forms) for forms in self.needed[t])

    def _candidates(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """Templates, and about where in the text each may begin."""
        low, high = (np.searchsorted(self.hashes, grams, side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        n = (high - low)[hits]
        found = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[hits], n)
        owners, begins = self.owners[found], np.repeat(hits, n) - self.places[found]
        for t in np.flatnonzero(np.bincount(owners, minlength=len(self.templates)) >= self.least_hits).tolist():
            own, width = np.sort(begins[owners == t]), self.width(t)
            near = np.searchsorted(own, own + width, "left") - np.arange(len(own))
            enough, i = np.flatnonzero(near >= self.least_hits[t]), 0
            while (k := np.searchsorted(enough, i)) < len(enough):
                i = int(enough[k])
                # Of the places nearby, the one with most hits.
                i += int(np.argmax(near[i : i + near[i]]))
                last = int(own[i + near[i] - 1])
                yield t, (int(own[i]) + last - width) // 2
                i += int(near[i])

    def width(self, t: int) -> int:
        """How far words of template ``t`` may be shifted against each other."""
        return 5 + len(self.templates[t][1]) // 4

    def matches(self, text: memoryview | None, least: float) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, start, end) of each notice, in characters."""
        words, starts, ends = located_words(text, True, _IS_WORD)
        grams = _grams(words)
        if not len(grams):
            return []
        found = []
        for t, begin in self._candidates(grams):
            name, template = self.templates[t]
            # Words before the text's first one do not exist.
            shift = max(0, -begin)
            around = np.concatenate([np.zeros(shift, np.uint64), words[begin + shift : begin + len(template) + self.width(t)]])
            agree, first, last = align(template, around, self.width(t) + 1)
            if agree >= least * len(template) and self._agrees(t, words[begin + first : begin + last + 1]):
                found.append((agree, agree / len(template), name, begin + first, begin + last))
        # Sorted by place: a match can only overlap its neighbours there.
        chosen: list[tuple] = []
        for match in sorted(found, key=lambda m: (-m[0], -m[1], m[3], m[2])):
            at = bisect(chosen, match[3], key=lambda m: m[3])
            if (at == 0 or chosen[at - 1][4] < match[3]) and (at == len(chosen) or match[4] < chosen[at][3]):
                chosen.insert(at, match)
        if not chosen:
            return []
        # Characters before each byte.
        place = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        return [(m[2], m[1], int(place[starts[m[3]]]), int(place[ends[m[4]]])) for m in chosen]


def _scan(templates: dict[str, tuple[str, ...]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)
        names = ["doc_id", "license", "coverage", "start", "end"]
        for batch in batches:
            rows, at = [], []
            for i, text in enumerate(utf8_texts(batch.column("text"))):
                for match in index.matches(text, least):
                    rows.append(match)
                    at.append(i)
            if rows:
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), *columns], names)

    return run


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, tuple[str, ...]] | None = None,
    least_coverage: float = 0.8,
) -> DataFrame:
    """One row per notice found: doc_id, license, coverage (share of the
    template's words that agree), start and end (characters, end exclusive).
    In ``templates``, braces mark words that must agree, as in ``TEMPLATES``.

    Of notices that overlap, the one with most words agreeing is reported.
    NULL and empty texts have none.  Repeated rows are reported each for
    itself; other columns are ignored.  An empty table gives no rows."""
    named = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    schema = StructType([named.schema["doc_id"]]).add("license", "string").add("coverage", "double").add("start", "long").add("end", "long")
    return named.mapInArrow(_scan(templates or all_templates(), least_coverage), schema)

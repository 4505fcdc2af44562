"""Licence notices against a plain alignment, and the names of similar licences."""

from __future__ import annotations

import re

import numpy as np
import pytest

from jobpulse.llm import licenses


def common_words(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        below, row = row, [0]
        for j, y in enumerate(b):
            row.append(below[j] + 1 if x == y else max(row[j], below[j + 1]))
    return row[-1]


def test_alignment_finds_the_most_common_words():
    rng = np.random.default_rng(5)
    for _ in range(200):
        template, words = (rng.integers(1, 6, n).astype(np.uint64) for n in rng.integers(1, 30, 2))
        # Wide enough for every shift.
        padded = np.concatenate([np.zeros(len(template), np.uint64), words])
        agree, first, last = licenses.align(template, padded, len(padded))
        assert agree == common_words(template.tolist(), words.tolist())
        if agree:
            assert common_words(template.tolist(), padded[first : last + 1].tolist()) == agree


@pytest.fixture(scope="module")
def index():
    return licenses.Index(licenses.all_templates())


def full_text(name: str) -> str:
    return re.sub("[{}]", "", licenses.all_templates()[name][-1])


def names(index, text: str) -> list[str]:
    return [m[0] for m in sorted(index.matches(text.encode(), 0.8), key=lambda m: m[2])]


def test_bsd_licences_are_told_apart(index):
    for name in ("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"):
        assert names(index, full_text(name)) == [name]
    half = " ".join(full_text("BSD-2-Clause").split()[:90])
    assert names(index, half) == ["BSD"]


@pytest.mark.parametrize("name", ["MIT", "GPL-3.0", "MPL-2.0"])
def test_full_text_with_every_eighth_word_changed(index, name):
    own = full_text(name).split()
    keep = {w.lower() for form in re.findall(r"\{([^}]*)\}", licenses.all_templates()[name][-1]) for w in form.split()}
    changed = [w if i % 8 or w.lower() in keep else "other" for i, w in enumerate(own)]
    # Made-up text around the licence.
    text = "some words before " * 40 + " ".join(changed) + " and after" * 40
    assert name in names(index, text)
    (match,) = [m for m in index.matches(text.encode(), 0.8) if m[0] == name]
    assert match[1] < 0.95 and abs(match[2] - 720) < 60


def test_plain_prose_has_no_licence(index):
    # Made-up prose with word groups that licences use too.
    text = "in the case of the work any person may use the software for any purpose and subject to the terms of the contract " * 300
    assert names(index, text) == []

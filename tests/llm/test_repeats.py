"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random

from jobpulse.llm.repeats import repeated_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def check(spark, texts: list[str | None]) -> int:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = 0
    for row in repeated_runs(rows).collect():
        words = (texts[row["doc_id"]] or "").split()
        expected = plain_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert [tuple(run) for run in row["runs"]] == expected
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
        total += len(expected)
    return total


def test_runs_of_all_periods_are_found(spark):
    pick = random.Random(3)
    texts = []
    for _ in range(150):
        kinds, length = pick.choice([1, 2, 60]), pick.choice([5, 40, 300, 700])
        words = [str(pick.randint(0, kinds)) for _ in range(length)]
        for _ in range(pick.randint(0, 3)):
            start, period = pick.randrange(len(words)), pick.randint(1, len(words) // 3)
            for i in range(start + period, pick.randint(start, len(words))):
                words[i] = words[i - period]
        texts.append(" ".join(words))
    assert check(spark, texts) > 100


def test_odd_texts(spark):
    block = [f"word{i}" for i in range(900)]
    # Made-up texts: NULL, blank, one word, copies next to each other, odd blanks and a long period.
    texts = [None, "", " \t\n", "one", "a b " * 2, "a b " * 2, "x\x0b" * 9, "é ü " * 30, " ".join(block * 5 + ["end"])]
    assert check(spark, texts) == 3


def test_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([("k", None, "a a a a a a", 1)], "doc_id string, runs string, text string, n_words int")
    (row,) = repeated_runs(rows).collect()
    assert (row["doc_id"], row["n_words"], row["collapsed"]) == ("k", 6, "a")
    assert repeated_runs(rows.where("false")).count() == 0

"""The rule classifier on made-up texts, its rules against the tree they come from."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from jobpulse.llm.rule_classifier import score_quality, text_statistics, tree_rules

WORDS = "river stone light over under green field small house every winter garden quiet morning train paper".split()


def text(pick: random.Random, good: bool) -> str:
    words = [pick.choice(WORDS) for _ in range(pick.choice([20, 150, 900]))]
    if not good:
        words = [word + pick.choice(["###", "&&&", "$$$"]) for word in words] if pick.random() < 0.5 else words[:3] * 40
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(1)
    # Made-up texts; every fifth is junk.
    rows = [(i, text(pick, i % 5 > 0), "junk" if i % 7 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), i) for i in range(400)], "doc_id long, quality int, label int")
    found = {row["doc_id"]: row["score"] for row in score_quality(docs, labels).collect()}
    assert len(found) == 600 and all(0 <= score <= 1 for score in found.values())
    assert sum((found[i] >= 0.3) == (i % 5 > 0) for i in range(400, 600)) >= 195


def test_odd_rows_and_labels(spark):
    rows = [(1, None), (2, ""), (2, " \n"), (None, "a word"), (3, "one"), (4, "two " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one_label = spark.createDataFrame([(1, 1), (2, 1), (3, None), (9, 0), (None, 0)], "doc_id long, quality int")
    scores = [row["score"] for row in score_quality(docs, one_label).collect()]
    # Three labelled rows, all good.
    assert scores == pytest.approx([4 / 5] * len(rows))
    none = one_label.where("false")
    assert {row["score"] for row in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.where("false"), one_label).count() == 0


def test_statistics(spark):
    rows = [("Ab 12##\nab cd! Ab",), (None,), ("\n\n",)]
    found = spark.createDataFrame(rows, "t string").select(*[v.alias(k) for k, v in text_statistics(F.col("t")).items()]).collect()
    assert found[0].asDict() == pytest.approx(
        {
            "word_length": 13 / 5,
            "letters": 8 / 13,
            "capitals": 2 / 13,
            "digits": 2 / 13,
            "odd_characters": 2 / 13,
            "calls": 1 / 5,
            "stops": 0,
            "distinct_words": 4 / 5,
            "distinct_lines": 1,
            "words_a_line": 5 / 2,
        }
    )
    assert set(found[1]) == set(found[2]) == {0.0}


def test_every_path_of_a_tree_is_a_rule():
    tree = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 1 <= 0.5)
   If (feature 1 <= 0.25)
    Predict: 0.0
   Else (feature 1 > 0.25)
    Predict: 1.0
  Else (feature 1 > 0.5)
   If (feature 0 <= 2.0E-4)
    Predict: 1.0
   Else (feature 0 > 2.0E-4)
    Predict: 0.0
"""
    low, high = -math.inf, math.inf
    assert tree_rules(tree, ["a", "b"]) == {
        (("b", low, 0.5),),
        (("b", low, 0.25),),
        (("b", 0.25, 0.5),),
        (("b", 0.5, high),),
        (("a", low, 2e-4), ("b", 0.5, high)),
        (("a", 2e-4, high), ("b", 0.5, high)),
    }

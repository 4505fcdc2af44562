"""A text quality classifier made of few, readable rules.

Small decision trees are grown on statistics of labelled texts.  Every path from
a root down to some node is a rule, such as "over 4% odd characters and under 30%
distinct words".  Logistic regression with a lasso penalty then gives each rule a
weight, and most of them none.  What is left compiles to one column expression, so
that whole corpora are scored without leaving Spark's own functions.

Statistics are shares and means, so that texts of all lengths compare."""

from __future__ import annotations

import math
import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.words import words
from jobpulse.sources.tables import materialize, run_dir

TREES = 20
DEPTH = 3
# Weight of the lasso penalty: a greater one leaves fewer rules.
PENALTY = 0.0005
SEED = 7
# Words repeat more in longer texts, so distinct ones are counted among so many in a row.
STRETCH = 100

_BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Rule(NamedTuple):
    """A weight, and for each statistic (low, high]: the range it must be in."""

    weight: float
    ranges: tuple[tuple[str, float, float], ...]


class RuleModel(NamedTuple):
    bias: float
    rules: list[Rule]

    def score(self) -> Column:
        """The probability of label 1, from 0 to 1, over the statistics."""
        terms = [F.when(holds(rule.ranges), F.lit(rule.weight)).otherwise(F.lit(0.0)) for rule in self.rules]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.bias))))


def holds(ranges: tuple[tuple[str, float, float], ...]) -> Column:
    """Whether a row keeps to all ranges of a rule."""
    sides = [F.col(name) > low for name, low, _ in ranges if low > -math.inf]
    sides += [F.col(name) <= high for name, _, high in ranges if high < math.inf]
    return reduce(lambda a, b: a & b, sides)


def text_statistics(text: Column) -> dict[str, Column]:
    """What rules are made of.  All are 0 for NULL and blank texts."""
    text = F.coalesce(text, F.lit(""))
    found, lines = words(text), F.split(text, "\n")
    n, chars = F.size(found), F.length(F.regexp_replace(text, r"\s+", ""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    placed = F.transform(found, lambda word, i: F.xxhash64(word, F.floor(i / STRETCH)))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    return {
        "word_length": share(chars, n),
        "letters": share(without(r"\P{L}+"), chars),
        "capitals": share(without(r"\P{Lu}+"), chars),
        "digits": share(without(r"[^0-9]+"), chars),
        "odd_characters": share(without(r"[\p{L}\p{N}\s.,;:!?'\"()-]+"), chars),
        "calls": share(without(r"[^!?]+"), n),
        "stops": share(without(r"[^.,;:]+"), n),
        "distinct_words": share(F.size(F.array_distinct(placed)), n),
        "distinct_lines": F.when(n > 0, share(F.size(F.array_distinct(lines)), F.size(lines))).otherwise(F.lit(0.0)),
        "words_a_line": share(n, F.size(lines)),
    }


def tree_rules(tree: str, names: list[str]) -> set[tuple[tuple[str, float, float], ...]]:
    """The ranges of every path in a printed decision tree."""
    found, path = set(), []
    for depth, feature, side, value in _BRANCH.findall(tree):
        depth = len(depth)
        path = [step for step in path if step[0] < depth] + [(depth, names[int(feature)], side, float(value))]
        ranges: dict[str, tuple[float, float]] = {}
        for _, name, way, bound in path:
            low, high = ranges.get(name, (-math.inf, math.inf))
            ranges[name] = (max(low, bound), high) if way == ">" else (low, min(high, bound))
        found.add(tuple(sorted((name, *bounds) for name, bounds in ranges.items())))
    return found


def fit_rules(examples: DataFrame, names: list[str], label: str = "label") -> RuleModel:
    """Learn from rows of statistics with a label, 0 or 1.

    Rows without a label are not used.  If only one label occurs, the score is
    that label's share, smoothed; without any, it is 0.5."""
    examples = examples.where(F.col(label).isin(0, 1)).select(*names, F.col(label).cast("double").alias("_label"))
    n, ones = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), [])
    table = VectorAssembler(inputCols=names, outputCol="_row").transform(examples)
    forest = RandomForestClassifier(
        featuresCol="_row", labelCol="_label", numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=SEED
    ).fit(table)
    rules = sorted(set().union(*[tree_rules(tree.toDebugString, names) for tree in forest.trees]))
    if not rules:
        return RuleModel(math.log(ones / (n - ones)), [])
    columns = [f"_rule{i}" for i in range(len(rules))]
    held = examples.select("_label", *[holds(rule).cast("double").alias(c) for rule, c in zip(rules, columns)])
    held = VectorAssembler(inputCols=columns, outputCol="_row").transform(held).select("_label", "_row")
    fitted = LogisticRegression(featuresCol="_row", labelCol="_label", elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(held)
    weights = zip(fitted.coefficients.toArray().tolist(), rules)
    return RuleModel(fitted.intercept, [Rule(weight, ranges) for weight, ranges in weights if weight])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability of
    label 1, learned from the documents that ``labels`` names by the same id.

    NULL and blank texts have a score too.  Repeated rows are scored, and learned
    from, as often as they stand there; a NULL id has no label.  Other columns
    are ignored.  An empty table gives no rows."""
    folder = run_dir(docs.sparkSession, "rule_classifier")
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    measured = docs.select(F.col(id_col).alias("id"), *[value.alias(name) for name, value in statistics.items()])
    measured = materialize(measured, f"{folder}/statistics")
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    examples = materialize(measured.join(known, F.col("id") == F.col("_id")).select("label", *names), f"{folder}/examples")
    return measured.select(F.col("id").alias(id_col), fit_rules(examples, names).score().alias("score"))

"""Quality scores from a sparse ensemble of rules.

Paths of small decision trees over text statistics become conjunctive rules. A logistic model
with a lasso penalty keeps the few that matter, and these become one column expression, so
scoring needs no model at run time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.functions.columns import uniform_hash
from salescast.llm.text_statistics import with_counts

#: Labelled documents that a fit uses at most, about; beyond it a hash of the id draws them.
TRAINING_ROWS = 50_000
TREES, DEPTH = 20, 3
PENALTY = 0.001
THRESHOLD = 0.3


def _features() -> dict[str, Column]:
    """Statistics that rules compare, from the counts of a text."""
    per = lambda amount, base: F.col(amount) / F.greatest(F.col(base), F.lit(1))
    return {
        "word_count": F.log1p("n_words"),
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "n_words"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "capitals": per("n_capitals", "word_chars"),
        "exclamation": per("n_marks", "n_words"),
        "stops": per("n_stops", "n_words"),
    }


@dataclass(frozen=True)
class Rule:
    """Holds when every named statistic is inside its bounds: above the first, up to the second."""

    bounds: tuple[tuple[str, float, float], ...]

    def holds(self) -> Column:
        out = F.lit(True)
        for name, low, high in self.bounds:
            if low > -math.inf:
                out &= F.col(name) > low
            if high < math.inf:
                out &= F.col(name) <= high
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the intercept and the weights that apply."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(rule.holds(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], bounds: dict[str, tuple[float, float]]) -> list[Rule]:
    """A rule for every node below the root of a fitted tree."""
    found = [Rule(tuple((n, *b) for n, b in sorted(bounds.items())))] if bounds else []
    if node.subtreeDepth() == 0:
        return found
    split = node.split()
    name, cut = names[split.featureIndex()], split.threshold()
    low, high = bounds.get(name, (-math.inf, math.inf))
    found += _paths(node.leftChild(), names, bounds | {name: (low, min(high, cut))})
    return found + _paths(node.rightChild(), names, bounds | {name: (max(low, cut), high)})


def fit_rules(labelled: DataFrame, names: list[str], label: str = "label") -> RuleEnsemble:
    """Learn an ensemble from numeric columns ``names`` and a 0/1 label.

    With labels of one kind only, or none, the score is their smoothed share everywhere.
    """
    rows = labelled.select(*names, F.col(label).cast("double").alias("label")).where("label in (0, 1)").checkpoint()
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)), {})
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, subsamplingRate=0.7, seed=1).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), names, {})}, key=lambda r: r.bounds)
    if not rules:
        return RuleEnsemble(math.log(good / bad), {})
    truths = rows.select("label", array_to_vector(F.array(*[r.holds().cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100).fit(truths)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out.

    Every fifth document by a checksum of its id is held out. One row per input row with
    ``doc_id``, ``held_out``, ``score`` (higher: good quality is likelier) and ``predicted``.
    A missing text counts as empty; a missing ``doc_id`` is not held out and has no label.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    features = _features()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    counted = with_counts(docs.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), *[c.alias(n) for n, c in features.items()]).checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label")).where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    known = known.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    share = TRAINING_ROWS / max(known.count(), 1)
    training = counted.join(known.where(uniform_hash("doc_id") < share), "doc_id")
    score = fit_rules(training, list(features)).score()
    return counted.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))

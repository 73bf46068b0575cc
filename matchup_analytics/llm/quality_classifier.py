"""Quality classifier: a sparse ensemble of rules over text statistics.

A small forest is grown on a bounded sample of labelled documents.  Every path
from a root to a node is a rule, a conjunction of bounds on statistics.  A
lasso-penalised logistic regression weighs the rules and drops most of them.
The rest becomes one column expression, so all texts are scored in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.sampling import fold, label_sample
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: Labelled documents of each class that the rules are learned from.
SAMPLE = 4000
TREES, DEPTH, LASSO = 12, 3, 0.002
THRESHOLD = 0.7

_COUNTED = {
    "upper": "[^A-Z]+",
    "digits": "[^0-9]+",
    "symbols": "[^#*$%&|<>]+",
    "marks": "[^!?]+",
    "stops": "[^.,;:]+",
}
STATISTICS = ("chars", "words", "word_length", "distinct_words", "line_length", *_COUNTED)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by the STATISTICS; all are 0 for a null or blank text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    rows = docs.withColumn("text", text).withColumn("_words", words)
    chars, n_words = F.length("text"), F.size("_words")
    values = {
        "chars": F.log1p(chars),
        "words": F.log1p(n_words),
        "word_length": F.aggregate("_words", F.lit(0), lambda n, w: n + F.length(w)) / F.greatest(n_words, F.lit(1)),
        "distinct_words": F.size(F.array_distinct("_words")) / F.greatest(n_words, F.lit(1)),
        "line_length": F.log1p(chars / (F.length(F.regexp_replace("text", r"[^\n]+", "")) + 1)),
    }
    for name, others in _COUNTED.items():
        values[name] = F.length(F.regexp_replace("text", others, "")) / F.greatest(chars, F.lit(1))
    kept = [c for c in docs.columns if c != "text"]
    return rows.select(*kept, *(v.cast("double").alias(k) for k, v in values.items()))


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that must all hold: (statistic, ``<=`` or ``>``, value)."""

    bounds: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        tests = (F.col(s) <= v if sign == "<=" else F.col(s) > v for s, sign, v in self.bounds)
        return reduce(Column.__and__, tests)


def tree_rules(description: str) -> set[Rule]:
    """The paths of a tree, from its printed form."""
    rules, path = set(), []
    for depth, word, number, sign, value in re.findall(r"\n( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", description):
        path = [p for p in path if p[0] < len(depth)] + [(len(depth), (STATISTICS[int(number)], sign, float(value)))]
        rules.add(Rule(tuple(bound for _, bound in path)))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        """Probability of good quality, over columns named as in STATISTICS."""
        terms = (F.when(rule.column(), F.lit(w)).otherwise(0.0) for rule, w in self.weights)
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def train(rows: DataFrame) -> RuleEnsemble:
    """Fits the rules on STATISTICS and ``label`` (0 or 1).

    Without both labels there is nothing to tell apart: every text then gets
    the score 0.5.
    """
    if rows.select("label").distinct().count() < 2:
        return RuleEnsemble(0.0)
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=3, featureSubsetStrategy="onethird").fit(assembled)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)), key=repr)
    if not rules:
        return RuleEnsemble(0.0)
    names = [f"rule{k}" for k in range(len(rules))]
    held = rows.select("label", *(r.column().cast("double").alias(n) for r, n in zip(rules, names, strict=True)))
    held = VectorAssembler(inputCols=names, outputCol="features").transform(held)
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60, standardization=False).fit(held)
    weights = ((r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w)
    return RuleEnsemble(lasso.intercept, tuple(weights))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from THRESHOLD on).

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality; other columns
    are ignored.  Labels of the held-out fold, and null ones, aren't learned from.
    Null and blank texts are scored by their statistics, which are 0; repeated
    rows give repeated results.
    """
    learned = labels.where(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = stage_table(label_sample(learned, "label", SAMPLE), "quality-labels")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    model = train(stage_table(with_statistics(texts), "quality-sample"))
    own = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", own.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

"""Text quality by a sparse ensemble of readable rules.

A small random forest is grown over statistics of labelled texts. Every path in
its trees, from the root to any node, is a rule: a conjunction of thresholds. A
logistic regression with an L1 penalty weighs the rules and drops most of them.
What remains is compiled into one Spark column expression, so scoring a corpus
is a single pass without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.sources.workspace import materialize

TRAINING_ROWS = 20_000
TRAINING_PARTITIONS = 4
_SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_statistics(text: Column) -> Column:
    """A struct of doubles that describe one text; a null text counts as empty.

    Shares are per character or per word, so they do not depend on length.
    """
    text = F.coalesce(text, F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return part.cast("double") / F.greatest(whole, F.lit(1)).cast("double")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    size = F.length(text)
    words = _let(F.split(F.trim(text), r"\s+"), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    lines = _let(F.split(text, "\n"), lambda x: share(F.size(F.array_distinct(x)), F.size(x)))
    return _let(words, lambda w: F.struct(
        F.log1p(w["n"].cast("double")).alias("log_words"),
        share(size, w["n"]).alias("chars_per_word"),
        share(w["distinct"], w["n"]).alias("distinct_words"),
        share(w["distinct"], F.sqrt(w["n"].cast("double"))).alias("distinct_words_by_root"),
        lines.alias("distinct_lines"),
        share(count(r"\p{Lu}"), size).alias("capitals"),
        share(count(r"\p{N}"), size).alias("digits"),
        share(count(r"[^\p{L}\p{N}\s.,]"), size).alias("symbols"),
        share(count(r"[.,]"), w["n"]).alias("stops_per_word"),
    ))


@dataclass(frozen=True)
class Rule:
    """All of ``terms`` hold: (statistic, "<=" or ">", threshold)."""

    terms: tuple[tuple[str, str, float], ...]

    def column(self, statistics: Column) -> Column:
        held = F.lit(True)
        for name, sign, at in self.terms:
            held = held & (statistics[name] <= at if sign == "<=" else statistics[name] > at)
        return held.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, text: Column) -> Column:
        """Probability that the text is of good quality, 0 to 1."""
        def logistic(s: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total = total + rule.column(s) * weight
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

        return _let(text_statistics(text), logistic)


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The rule of every branch in the printed form of a tree or a forest."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    rules = []
    for line in description.splitlines():
        if split := _SPLIT.search(line):
            depth = len(line) - len(line.lstrip())
            path = [(d, t) for d, t in path if d < depth] + [(depth, (names[int(split[2])], split[3], float(split[4])))]
            rules.append(Rule(tuple(sorted({t for _, t in path}))))
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(dict.fromkeys(rules))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics and label of at most ``rows`` labelled texts, picked by a hash of their id.

    ``labels(id, label)``; the bound makes the broadcast of picked ids safe.
    """
    picked = labels.where("label is not null").groupBy(id_col).agg(F.max("label").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    texts = docs.select(id_col, text_col).join(F.broadcast(picked), id_col)
    return texts.select(F.col("label").cast("double").alias("label"), text_statistics(F.col(text_col)).alias("s")).select("label", "s.*")


def fit_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Grow trees over ``sample`` (``label`` and statistics), then weigh their rules.

    With labels of one kind only, or none, the result is their smoothed share for every text.
    """
    # Every pass of the training starts a task per partition, so a sample of bounded size gets a fixed few.
    sample = materialize(sample.repartition(TRAINING_PARTITIONS))
    total, good = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = math.log((good + 1) / (total - good + 1))
    if good in (0, total):
        return RuleEnsemble(prior, ())
    names = [c for c in sample.columns if c != "label"]
    vectors = VectorAssembler(inputCols=names, outputCol="x").transform(sample)
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleEnsemble(prior, ())
    row = F.struct(*names)
    held = sample.select("label", *[r.column(row).alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="x").transform(held).select("label", "x")
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(held)
    return RuleEnsemble(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w))

"""Quality of texts by a sparse ensemble of rules.

Small decision trees over text statistics propose rules: each path into a tree
is a conjunction of comparisons. A logistic regression with a lasso penalty
keeps few of them and weighs them, and the result is one Spark expression.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.session import materialize

# Bound of the labelled rows that are learnt from, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002
STATISTICS = ["chars", "words", "word_chars", "symbols", "capitals", "digits", "lines", "repeated_lines"]

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> list[Column]:
    """The columns ``STATISTICS`` of a text: its length in characters, words and lines, and shares of its characters."""
    text = F.coalesce(text, F.lit(""))
    chars, some = F.length(text), F.greatest(F.length(text), F.lit(1))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    lines = F.split(text, "\n")
    values = [chars, words, chars / F.greatest(words, F.lit(1)),
              F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,]+", "")) / some,
              F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / some,
              F.length(F.regexp_replace(text, "[^0-9]+", "")) / some,
              F.size(lines), 1 - F.size(F.array_distinct(lines)) / F.size(lines)]
    return [v.cast("double").alias(name) for v, name in zip(values, STATISTICS)]


def tree_rules(description: str) -> set[Rule]:
    """The conditions on the way to every node of the trees that Spark describes in indented text."""
    rules: set[Rule] = set()
    path: list[tuple[str, str, float]] = []
    root = 0
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        found = re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree " in line:
            root = depth + 2
        elif found:
            path[depth - root:] = [(STATISTICS[int(found[1])], found[2], float(found[3]))]
            rules.add(tuple(path))
    return rules


def applies(rule: Rule) -> Column:
    """1 where all conditions of a rule hold, else 0."""
    holds = F.lit(True)
    for name, sign, value in rule:
        holds &= F.col(name) <= value if sign == "<=" else F.col(name) > value
    return holds.cast("double")


def learn_rules(examples: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from ``STATISTICS`` and ``label`` (0 or 1).

    Without rows of both labels there are no rules, and the intercept says
    what is known: even chances, or nearly certain for the only label seen.
    """
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (0.0 if not counts else 3.0 if 1 in counts else -3.0), []
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    fired = examples.select("label", F.array(*map(applies, rules)).alias("fired"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    model = lasso.fit(fired.select("label", array_to_vector("fired").alias("features")))
    weights = model.coefficients.toArray().tolist()
    return model.intercept, [(r, w) for r, w in zip(rules, weights) if w]


def score_of(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The chance of label 1, as an expression over the columns ``STATISTICS``."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total += applies(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.7) -> DataFrame:
    """A quality score for every document, learnt from those that ``learn`` selects.

    ``learn`` is a condition on the column ``doc_id`` of the result. Returns
    one row per row of ``docs``: its id, ``score`` from 0 to 1 and
    ``predicted``, 1 from ``threshold`` on. Only the text is judged. Null texts
    count as empty. Labels that are null, neither 0 nor 1, or contradict
    another label of the same document teach nothing.
    """
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), *text_statistics(F.col(text_col))))
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc_id"))
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("most")).where("label = most"))
    sample = rows.where(learn).join(known.select("doc_id", F.col("label").cast("int")), "doc_id")
    sample = materialize(sample.orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(SAMPLE_ROWS))
    score = score_of(*learn_rules(sample))
    return rows.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

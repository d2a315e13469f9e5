"""Text quality from a sparse ensemble of rules over simple statistics.

A forest of shallow trees is grown on statistics of labelled texts. Each path from a root down to
a node is a rule, such as "few distinct words and many symbols". A logistic model with a lasso
penalty then gives most rules no weight at all; the others become one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts that the model is fitted on at most, drawn by hash.
TRAIN_ROWS = 20_000
# Tasks that share the fitting of so few rows.
PARTS = 4
# A rule holds if all its statistics are at most (True) or above (False) their limits.
Rule = tuple[tuple[str, bool, float], ...]


@dataclass
class RuleEnsemble:
    """Logistic model: a bias and the weight of each rule."""

    bias: float
    weights: dict[Rule, float]

    def column(self) -> Column:
        """Probability of label 1 from the columns of :func:`with_statistics`."""
        total = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    return reduce(and_, [F.col(name) <= limit if below else F.col(name) > limit for name, below, limit in rule])


def with_statistics(docs: DataFrame, *keep: str | Column) -> tuple[DataFrame, list[str]]:
    """The ``keep`` columns with statistics of every whole ``text``, and the statistics' names.

    Shares lie between 0 and 1. A null text counts as empty; all its statistics are 0.
    """
    text, size = F.col("text_"), F.greatest(F.length("text_"), F.lit(1))

    def share(pattern: str) -> Column:
        """Characters that are left when all that match are taken out."""
        return F.length(F.regexp_replace(text, pattern, "")) / size

    words, lines = F.col("words_"), F.col("lines_")
    n_words, n_lines = F.greatest(F.size(words), F.lit(1)), F.greatest(F.size(lines), F.lit(1))
    statistics = {
        "length": F.size(words).cast("double"), "word_length": share(r"[\x20\x09-\x0D]+") * size / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words, "distinct_lines": F.size(F.array_distinct(lines)) / n_lines,
        "line_words": F.when(F.size(words) > 0, F.size(words) / n_lines).otherwise(0.0),
        "symbols": share(r"[^#*$%&|<>{}\[\]=_\\/@^~]+"), "stops": share(r"[^.,;:!?]+"), "digits": share(r"[^0-9]+"),
        "capitals": share(r"[^\p{Lu}]+"), "letters": share(r"[^\p{L}]+"),
    }
    ready = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text_")).select(
        "*", F.array_remove(F.split("text_", r"[\x20\x09-\x0D]+"), "").alias("words_"),
        F.filter(F.split("text_", r"\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines_"))
    found = ready.select("*", *[value.alias(f"{name}_") for name, value in statistics.items()])
    return found.drop("text_", "words_", "lines_"), [f"{name}_" for name in statistics]


def tree_rules(forest: str, names: list[str]) -> list[Rule]:
    """The distinct rules of a forest from its printed form, where each line is a condition or a leaf."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, bool, float]] = []
    depths: list[int] = []
    for line in forest.splitlines():
        condition = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not condition:
            continue
        depth, feature, sign, limit = len(condition[1]), int(condition[2]), condition[3], float(condition[4])
        while depths and depths[-1] >= depth:
            depths.pop()
            path.pop()
        depths.append(depth)
        path.append((names[feature], sign == "<=", limit))
        rules[tuple(sorted(set(path)))] = None
    return list(rules)


def rule_matrix(rows: pa.Table, rules: list[Rule]) -> np.ndarray:
    """1 where a row fits a rule, else 0."""
    values = {name: rows.column(name).to_numpy() for name in rows.column_names}
    fits = [np.all([(values[name] <= limit) == below for name, below, limit in rule], axis=0) for rule in rules]
    return np.array(fits, np.float32).T


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", train_rows: int = TRAIN_ROWS, trees: int = 20,
                  depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit the rules on at most ``train_rows`` documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the 0/1 column ``label``. More labels
    are thinned by a hash of the id, before any text is read. Only the texts' statistics reach the
    driver. Null labels and ids teach nothing. If no label differs from the others, every text gets
    the same score.
    """
    spark = docs.sparkSession
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("double").alias("label_"), F.xxhash64("doc_id").alias("draw_"))
             .orderBy("draw_", "label_").limit(train_rows))
    # The drawn labels are few by definition, so they can go to the texts.
    taught, names = with_statistics(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "draw_", "label_")
    rows = taught.orderBy("draw_", "label_", *names).toArrow()
    marked = sum(rows.column("label_").to_pylist())
    if not 0 < marked < rows.num_rows:
        return RuleEnsemble(math.log((marked + 0.5) / (rows.num_rows - marked + 0.5)), {})
    sample = VectorAssembler(inputCols=names, outputCol="statistics_").transform(spark.createDataFrame(rows).repartition(PARTS))
    forest = RandomForestClassifier(featuresCol="statistics_", labelCol="label_", numTrees=trees, maxDepth=depth, seed=seed,
                                    subsamplingRate=0.7, featureSubsetStrategy="onethird", maxBins=128).fit(sample)
    rules = tree_rules(forest.toDebugString, names)
    held = pa.array(list(rule_matrix(rows, rules)), pa.list_(pa.float32()))
    sample = spark.createDataFrame(pa.table({"label_": rows.column("label_"), "rules_": held})).repartition(PARTS)
    sample = sample.select("label_", array_to_vector("rules_").alias("rules_"))
    lasso = LogisticRegression(featuresCol="rules_", labelCol="label_", elasticNetParam=1.0, regParam=penalty, tol=1e-4).fit(sample)
    return RuleEnsemble(lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w})


def score_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3,
                  keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text: the ``keep`` columns, ``score`` from 0 to 1 and ``predicted`` 0 or 1.

    A null text scores like an empty one, repeated rows score alike, and an empty table gives an
    empty one. Names of ``keep`` columns must not end with an underscore.
    """
    found, names = with_statistics(docs, *keep)
    return found.withColumn("score", model.column()).drop(*names).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

"""A text quality classifier made of readable rules.

Shallow trees over text statistics give candidate rules: every path from a root is a conjunction of
thresholds. A lasso logistic regression keeps the few rules that matter and weighs them. The result
compiles into one Spark column expression over the statistics.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedrank.llm.common import crc_fold, labelled_texts, read, text_of

STATISTICS = ["n_words", "word_length", "upper", "digits", "symbols", "spaces", "foreign", "distinct_words",
              "stutter", "repeated_lines"]
SLICE = 1 << 22


def describe(text: str) -> tuple[float, ...]:
    """The values of STATISTICS: a few counts, then shares of bytes, words and lines.

    An empty text has zeros throughout.
    """
    data, bytes_of = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), np.zeros(256)
    for start in range(0, len(data), SLICE):
        bytes_of += np.bincount(data[start:start + SLICE], minlength=256)
    size = max(1, len(data))
    upper, lower, digits = bytes_of[65:91].sum(), bytes_of[97:123].sum(), bytes_of[48:58].sum()
    spaces, foreign = bytes_of[9:14].sum() + bytes_of[32], bytes_of[128:].sum()
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return (float(len(words)), (size - spaces) / n if words else 0.0, upper / max(1, upper + lower), digits / size,
            (bytes_of[:128].sum() - upper - lower - digits - spaces) / size, spaces / size, foreign / size,
            len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines))


@F.pandas_udf(StructType([StructField(s, DoubleType()) for s in STATISTICS]))
def statistics(text: pd.Series) -> pd.DataFrame:
    """Struct of STATISTICS for each text; null reads as the empty text."""
    return pd.DataFrame([describe(t or "") for t in text], columns=STATISTICS)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, ``<=`` or ``>``, threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for name, sign, threshold in self.conditions:
            out = out & (stats[name] <= threshold if sign == "<=" else stats[name] > threshold)
        return out.cast("double")


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root in Spark's text form of trees, as a rule."""
    path: list[tuple[str, str, float]] = []
    found: dict[Rule, None] = {}
    root = 0
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if line.lstrip().startswith("Tree "):
            root = depth + 2
        elif test := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            del path[depth - root:]
            path.append((STATISTICS[int(test[1])], test[2], float(test[3])))
            found[Rule(tuple(path))] = None
    return list(found)


@dataclass
class RuleEnsemble:
    """Weighted rules and an intercept, on the log-odds scale."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, stats: Column) -> Column:
        """Probability of label 1 as a column expression over a struct of STATISTICS."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.column(stats) * weight
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn an ensemble from (text, label) rows; the caller bounds their number.

    With a single label value the ensemble has no rules and always says that value.
    """
    spark = labelled.sparkSession
    table = labelled.select(statistics("text").alias("s"), "label").select("s.*", "label").toPandas()
    if table["label"].nunique() < 2:
        return RuleEnsemble([], 10.0 if len(table) and table["label"].iloc[0] == 1 else -10.0)
    rows = spark.createDataFrame(table).withColumn("stats", F.struct(*STATISTICS))
    rows = rows.withColumn("features", array_to_vector(F.array(*STATISTICS))).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = tree_rules(forest.toDebugString)
    fired = rows.select("label", array_to_vector(F.array(*[r.column(F.col("stats")) for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fired)
    rows.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(kept, float(lasso.intercept))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7, sample_rows: int = 12_000) -> DataFrame:
    """Score every document's quality with rules learnt from labels of three folds in four.

    ``sample_rows`` bounds the labelled documents that the rules are learnt from.
    """
    model = fit_rules(labelled_texts(spark, data_dir, "quality", 2, sample_rows))
    scored = (read(spark, data_dir, "documents")
              .select("doc_id", F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                      statistics(text_of("text")).alias("stats"))
              .withColumn("score", model.score(F.col("stats"))))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

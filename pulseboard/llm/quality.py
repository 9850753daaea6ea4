"""A sparse rule ensemble that scores the quality of texts.

Trees grown on statistics of labelled texts give conjunctions of thresholds (rules),
one per path. A logistic model with a lasso penalty keeps the rules that matter, and
the result is a plain column expression over the statistics.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.common import written

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above the threshold?, threshold)


def share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def with_statistics(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Adds one column per statistic of the whole text; an empty text has zeros."""
    text, words = F.col("_text"), F.col("_words")
    chars = F.length(text)

    def count(pattern: str) -> Column:
        return chars - F.length(F.regexp_replace(text, pattern, ""))

    statistics = {
        "_chars": chars.cast("double"),
        "_symbols": share(count(r"[#$%&*+<=>@^_`{|}~\\/\[\]]"), chars),
        "_marks": share(count(r"[.,;:!?]"), chars),
        "_digits": share(count(r"[0-9]"), chars),
        "_capitals": share(count(r"[A-Z]"), chars),
        "_lines": share(F.regexp_count(text, F.lit("\n")), chars),
        "_word_chars": share(chars, F.size(words)),
        "_distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "_distinct_lines": share(F.size(F.array_distinct(F.split(text, "\n"))), F.size(F.split(text, "\n"))),
    }
    with_words = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", F.split("_text", " "))
    return with_words.withColumns(statistics).drop("_text", "_words"), list(statistics)


def rules_of(description: str) -> set[Rule]:
    """Every path, and every start of one, in the printed trees of a forest."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, int(found[2]), found[3] == ">", float(found[4])))
            rules.add(tuple(step[1:] for step in path))
        elif "Tree" in line:
            path = []
    return rules


def holds(rule: Rule, statistics: list[str]) -> Column:
    met = F.lit(True)
    for i, above, threshold in rule:
        met &= F.col(statistics[i]) > threshold if above else F.col(statistics[i]) <= threshold
    return met


def fit_rules(labelled: DataFrame, statistics: list[str], trees: int, depth: int, penalty: float) -> tuple[dict[Rule, float], float]:
    """The rules with a weight, and the intercept; ``labelled`` has the statistics and label."""
    points = labelled.select(array_to_vector(F.array(*statistics)).alias("features"), F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=11).fit(points)
    rules = sorted(rules_of(forest.toDebugString))
    if not rules:  # one label only, or too few rows
        mean = min(max(labelled.agg(F.avg("label")).first()[0], 0.01), 0.99)
        return {}, math.log(mean / (1 - mean))
    met = F.array(*(holds(rule, statistics).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(labelled.select(array_to_vector(met).alias("features"), F.col("label").cast("double")))
    weights = {rule: w for rule, w in zip(rules, model.coefficients.toArray().tolist(), strict=True) if w}
    return weights, float(model.intercept)


def quality_scores(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 20_000,
    trees: int = 12,
    depth: int = 4,
    penalty: float = 0.002,
) -> DataFrame:
    """``docs`` with held_out, score and predicted for the label 1.

    The rules are learned from at most about ``sample_rows`` labelled documents, chosen by
    a hash of doc_id, and never from held-out ones (crc32 of doc_id as text, modulo 3,
    is 1). score lies between 0 and 1; predicted is 1 from 0.5 on. Only statistics of
    the whole text count, so equal texts score alike, and a null text scores as an
    empty one. Without any usable label every text scores 0.5. Rows and other columns
    stay as they are; columns named like the three new ones are replaced.
    """
    remainder = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 3
    held_out = F.coalesce(remainder == 1, F.lit(False))
    usable = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label")).filter(~held_out)
    n = usable.count()
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(1e6 * sample_rows / max(n, 1)))
    found, statistics = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id"))
    labelled = written(spark, found.select("label", *statistics), "labelled")
    weights, intercept = ({}, 0.0) if labelled.isEmpty() else fit_rules(labelled, statistics, trees, depth, penalty)
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total += F.when(holds(rule, statistics), weight).otherwise(0.0)
    scored, _ = with_statistics(docs.drop("held_out", "score", "predicted"))
    scored = scored.withColumn("score", 1 / (1 + F.exp(-total))).withColumns({
        "held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int"),
    })
    return scored.select(*docs.drop("held_out", "score", "predicted").columns, "held_out", "score", "predicted")

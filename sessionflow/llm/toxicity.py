"""Predict how toxic a text is by cumulative-link ordinal regression.

A text's features are its words and their beginnings.  One weight per feature
gives the text a score, and ordered thresholds cut the scores into grades of
severity, so all grades share the weights.  The output is the expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage

#: Labelled documents of each label that the model is fitted on, at most.
SAMPLE_TOXIC, SAMPLE_CLEAN = 3000, 6000
#: Features kept, at most, and the log-likelihood ratio from which a feature is no chance find.
MOST_FEATURES, LEAST_TELLING = 5000, 16
#: Telling words in a toxic text from which its grade is 2 and 3; below, it is 1.
GRADE_STEPS = (4, 8)
#: Expected grade from which a text counts as toxic.
TOXIC_FROM = 0.5

WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """The text's words in lower case, and the first four and five letters of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in (4, 5) for w in words if len(w) > n}


class OrdinalModel(NamedTuple):
    weights: dict[str, float]
    thresholds: tuple[float, ...]  # ascending, one less than there are grades

    def expected_grade(self, text: str | None) -> float:
        """Sum over the thresholds of the probability that the text lies above."""
        score = sum(self.weights[f] for f in text_features(text) if f in self.weights)
        return float(sum(_logistic(np.array(self.thresholds) * -1 + score)))

    def severity(self, text: Column) -> Column:
        """`expected_grade` as a column."""

        @F.pandas_udf("double")
        def severity(texts: pd.Series) -> pd.Series:
            return texts.map(self.expected_grade)

        return severity(text)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(grades: np.ndarray, rows: np.ndarray, features: np.ndarray, n_features: int, steps: int = 400):
    """Weights and ascending thresholds of least penalised loss, by gradient steps.

    `rows` and `features` list which row has which feature.
    """
    levels = int(grades.max())
    share = np.clip([(grades > k).mean() for k in range(levels)], 1e-3, 1 - 1e-3)
    cuts = np.log((1 - share) / share)
    weights = np.zeros(n_features)
    # a row lies between the thresholds below and above its grade; the outermost are infinite
    moments = [[np.zeros(n_features), np.zeros(n_features)], [np.zeros(levels), np.zeros(levels)]]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[features], len(grades))
        edges = np.concatenate([[-40.0], cuts, [40.0]])
        over, under = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        inside = np.maximum(over - under, 1e-9)
        up, down = over * (1 - over) / inside, under * (1 - under) / inside
        by_score = (up - down) / len(grades)
        slopes = [
            np.bincount(features, by_score[rows], n_features) + 1e-4 * weights,
            (np.bincount(grades, down, levels + 1)[1:] - np.bincount(grades, up, levels + 1)[:-1]) / len(grades),
        ]
        for value, slope, (mean, square) in zip((weights, cuts), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        cuts.sort()
    return weights, cuts


def train_toxicity(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model on labelled documents.

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1; NULLs are
    left out).  A fixed sample of `SAMPLE_TOXIC` and `SAMPLE_CLEAN` documents
    is used.  Labels do not say how toxic a text is, so toxic texts are graded
    by the number of words in them that clean texts hardly ever use.  Without
    labels of both kinds every text gets grade 0.
    """
    stage = Stage(docs.sparkSession, "toxicity")
    labels = labels.filter("doc_id is not null").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int"))
    first = lambda toxic, n: labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled"), "labelled").limit(n)
    chosen = F.broadcast(first(1, SAMPLE_TOXIC).unionAll(first(0, SAMPLE_CLEAN)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(text_features(t.as_py())) for t in batch.column("text")], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["labelled", "toxic", "features"])

    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled"))
    sample = sample.select(F.col("labelled").cast("long"), "toxic", "text")
    sample = stage.keep(sample.mapInArrow(features, "labelled long, toxic int, features array<string>"), "sample")
    toxic, rows = sample.select(F.sum("toxic"), F.count("toxic")).first()
    if not toxic or toxic == rows:
        return OrdinalModel({}, (40.0,))

    each = sample.select("labelled", "toxic", F.explode("features").alias("feature"))
    counts = each.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("all"))
    clean = rows - toxic
    bad, good = F.col("bad"), F.col("all") - F.col("bad")
    odds = F.log(((bad + 0.5) / (toxic + 1)) / ((good + 0.5) / (clean + 1)))
    surprise = lambda seen, of: F.when(seen > 0, 2 * seen * F.log(seen * rows / (F.col("all") * of))).otherwise(0.0)
    counts = counts.select("feature", odds.alias("odds"), (surprise(bad, toxic) + surprise(good, clean)).alias("tells"))
    telling = counts.filter(F.col("tells") >= LEAST_TELLING).orderBy(F.desc("tells"), "feature").limit(MOST_FEATURES)
    telling = telling.withColumn("number", F.row_number().over(Window.orderBy("feature")) - 1)
    telling = stage.keep(telling, "features")
    names = [(r["feature"], r["odds"]) for r in telling.orderBy("number").collect()]  # at most MOST_FEATURES
    seen = each.join(F.broadcast(telling), "feature").groupBy("labelled").agg(F.collect_list("number").alias("numbers"))
    table = sample.select("labelled", "toxic").join(seen, "labelled", "left").orderBy("labelled").collect()  # the sample

    marked = {i for i, (name, odds) in enumerate(names) if odds > 3 and not name.endswith("*")}
    grades, at, features_at = [], [], []
    for i, row in enumerate(table):
        numbers = row["numbers"] or []
        found = len(marked.intersection(numbers))
        grades.append(1 + sum(found >= s for s in GRADE_STEPS) if row["toxic"] else 0)
        at += [i] * len(numbers)
        features_at += numbers
    weights, cuts = fit_ordinal(np.array(grades), np.array(at, int), np.array(features_at, int), len(names))
    return OrdinalModel({n: float(w) for (n, _), w in zip(names, weights, strict=True)}, tuple(map(float, cuts)))


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """One row per document: doc_id, severity (expected grade), toxic.

    NULL and empty texts have the severity of a text without features;
    NULL ids and repeated rows stay.
    """
    scored = docs.select("doc_id", model.severity(F.col("text")).alias("severity"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))


def drop_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents below `TOXIC_FROM`, with all their columns."""
    return docs.filter(model.severity(F.col("text")) < TOXIC_FROM)

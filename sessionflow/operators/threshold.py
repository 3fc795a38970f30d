"""Choose the probability from which a model's score counts as a purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.schemas import LABEL


def _percents_below(p: Column) -> Column:
    """How many of 1/100 ... 99/100 lie below the probability, by the same comparison as `p > percent / 100`."""
    near = F.floor(p * 100)
    exact = near + F.when(p > (near + 1) / 100, 1).when(p > near / 100, 0).otherwise(-1)
    return F.greatest(F.lit(0), F.least(F.lit(99), exact)).cast("int")


def threshold_report(scored: DataFrame, choose: str = "choose") -> DataFrame:
    """Precision, recall and F1 of every part at each threshold from 1 to 99 percent.

    `scored` has part, probability and label.  `chosen` marks the percent with
    the best F1 in the part `choose`, the lowest one among equals.  Rows are
    reduced to at most 100 counts per part before thresholds are compared.
    """
    label = F.coalesce(F.col(LABEL), F.lit(0)) == 1
    counts = scored.groupBy("part", _percents_below(F.col("probability")).alias("below")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(label).alias("pos")
    )
    each = counts.select("*", F.explode(F.sequence(F.lit(1), F.lit(99))).alias("percent"))
    above = F.col("percent") <= F.col("below")
    report = each.groupBy("part", "percent").agg(
        F.sum("n").alias("rows"),
        F.sum("pos").alias("positives"),
        F.sum(F.when(above, F.col("n")).otherwise(0)).alias("predicted"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("hits"),
    )
    share = lambda a, b: F.when(b > 0, a / b)
    hits, predicted, positives = F.col("hits"), F.col("predicted"), F.col("positives")
    report = report.select(
        "*",
        share(hits, predicted).alias("precision"),
        share(hits, positives).alias("recall"),
        share(2 * hits, predicted + positives).alias("f1"),
    )
    rank = F.struct((-F.coalesce("f1", F.lit(0.0))).alias("loss"), "percent")
    best = F.min(F.when(F.col("part") == choose, rank)).over(Window.partitionBy())  # 99 rows per part
    return report.withColumn("chosen", F.coalesce(F.col("percent") == best["percent"], F.lit(False)))

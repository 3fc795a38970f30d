"""Repeatable train/test split by session key.

A row's part depends only on its key: h is the first 8 hex digits of the MD5
of "<seed>:<key>" read as an unsigned integer, and the row trains when
h % 100 < 80.  Unlike `randomSplit`, this gives the same parts whatever the
row order, partitioning or number of executors, and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.quality import ValidationError
from sessionflow.schemas import LABEL, SESSION_KEY, SPLIT_SEED, TRAIN_PERCENT

TRAIN = "train"
TEST = "test"


def key_bucket(key: Column | str = SESSION_KEY, seed: int = SPLIT_SEED) -> Column:
    """A number in 0..99 derived from the seed and the key text."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k).cast("binary"))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return h % 100


def split_part(key: Column | str = SESSION_KEY, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' for each row."""
    return F.when(key_bucket(key, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))


def with_part(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """The rows with a `part` column, 'train' or 'test'."""
    return df.withColumn("part", split_part(SESSION_KEY, seed, train_percent))


def train_test_split(
    features: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED, method: str = "hash"
) -> tuple[DataFrame, DataFrame]:
    """The train and test parts of the feature table.

    ``method="random"`` uses `randomSplit` instead, which depends on the
    partitioning and is kept only for comparison.
    """
    if method == "random":
        share = train_percent / 100.0
        train, test = features.randomSplit([share, 1.0 - share], seed=seed)
        return train, test
    bucket = key_bucket(SESSION_KEY, seed)
    return features.where(bucket < train_percent), features.where(bucket >= train_percent)


def split_label_gate(features: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Rows and positives per part, and whether the part holds both labels.

    One global aggregation computes both parts, so a part with no rows still
    gets its row (with passed false).
    """
    is_train = key_bucket(SESSION_KEY, seed) < train_percent
    label = F.col(LABEL)
    wide = features.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_train & (label == 1)).alias("train_pos"),
        F.count_if(is_train & (label == 0)).alias("train_neg"),
        F.count_if(~is_train).alias("test_rows"),
        F.count_if(~is_train & (label == 1)).alias("test_pos"),
        F.count_if(~is_train & (label == 0)).alias("test_neg"),
    )
    return wide.select(
        F.expr(
            "stack(2, 'train', train_rows, train_pos, train_pos > 0 AND train_neg > 0, "
            "'test', test_rows, test_pos, test_pos > 0 AND test_neg > 0) as (part, rows, positives, passed)"
        )
    )


def require_both_labels(features: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> dict:
    """Stop with an error unless both parts hold both labels; return the counts."""
    rows = {r["part"]: r.asDict() for r in split_label_gate(features, seed, train_percent).collect()}
    failed = [p for p in (TRAIN, TEST) if not rows[p]["passed"]]
    if failed:
        raise ValidationError(f"split parts without both labels: {', '.join(failed)}; counts {rows}")
    return rows

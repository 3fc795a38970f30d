"""Training jobs: split, forest, held-out evaluation, run log and model versions."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import model as m
from sessionflow.operators.backtest import backtest_by_week as backtest_of
from sessionflow.operators.metrics import roc_auc, roc_auc_table
from sessionflow.operators.quality import ValidationError
from sessionflow.operators.split import TEST, TRAIN, require_both_labels, split_label_gate as gate_of
from sessionflow.operators.split import split_part, train_test_split as split_of
from sessionflow.plans.features import keyed_event_rows
from sessionflow.plans.features import pre_purchase_features as pre_purchase_of
from sessionflow.plans.inputs import PREPARED_FEATURES, table
from sessionflow.plans.sql_common import SPLIT_BUCKET
from sessionflow.schemas import EXPERIMENT, FEATURE_COLUMNS, LABEL, MAX_DEPTH, NUM_TREES, SESSION_KEY
from sessionflow.session import fresh_dir, work_dir
from sessionflow.sources.files import append_table
from sessionflow.sources.models import latest_version, load_model, save_model

log = logging.getLogger(__name__)

RUN_COLUMNS = "experiment string, run_id string, num_trees int, max_depth int, train_rows bigint, test_rows bigint, roc_auc double"


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Model versions of the purchase classifier trained from a data folder."""
    return f"{work_dir(spark, data_dir)}/models"


def run_log(spark: SparkSession, data_dir: str) -> str:
    """The table training runs are appended to."""
    return f"{work_dir(spark, data_dir)}/runs"


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's prepared feature table."""
    return table(spark, data_dir, PREPARED_FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's model input as four doubles in fixed order, with its label."""
    return m.assemble_features(features_of(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session key with its part, 'train' or 'test'."""
    return features_of(spark, data_dir).select(SESSION_KEY, split_part().alias("part"))


def split_label_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and the both-labels check per split part."""
    return gate_of(features_of(spark, data_dir))


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each raw feature used as the purchase score."""
    out = roc_auc_table(features_of(spark, data_dir), list(FEATURE_COLUMNS))
    return out.select(F.col("name").alias("feature"), "roc_auc")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each raw feature with the curve down-sampled to about 1,000 points."""
    out = roc_auc_table(features_of(spark, data_dir), list(FEATURE_COLUMNS), num_bins=1000)
    return out.select(F.col("name").alias("feature"), "roc_auc")


def _fit_on_train(features: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH):
    train, test = split_of(features)
    return m.fit_forest(train, num_trees, max_depth), train, test


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 20-tree, depth-5 forest on the train part; one row per tree."""
    features = features_of(spark, data_dir)
    train, _ = split_of(features)
    counts = train.agg(F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        raise ValidationError("the training part needs both labels")
    model = m.fit_forest(train)
    return m.tree_summary(model)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's class-1 score, probability and class for each test row."""
    features = features_of(spark, data_dir)
    model, _, test = _fit_on_train(features)
    return m.holdout_predictions(model, test)


def train_and_evaluate(
    spark: SparkSession,
    features: DataFrame,
    models: str,
    runs: str | None = None,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    experiment: str = EXPERIMENT,
) -> tuple[DataFrame, int]:
    """Split, check labels, fit, evaluate on the test part, save a version and log the run.

    Returns the one-row run record and the saved version number.
    """
    features = features.persist()
    try:
        counts = require_both_labels(features)
        train, test = split_of(features)
        model = m.fit_forest(train, num_trees, max_depth)
        auc = roc_auc(m.holdout_predictions(model, test), "raw_score")
    finally:
        features.unpersist()
    version = save_model(spark, model, models)
    run_id = uuid.uuid4().hex
    record = spark.createDataFrame(
        [
            (
                experiment,
                run_id,
                int(num_trees),
                int(max_depth),
                int(counts[TRAIN]["rows"]),
                int(counts[TEST]["rows"]),
                float(auc),
            )
        ],
        RUN_COLUMNS,
    )
    if runs:
        append_table(record.withColumn("model_version", F.lit(version)), runs)
    log.info("run %s: roc_auc %.6f, model version %d", run_id, auc, version)
    return record, version


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: a new model version and run record from the feature table."""
    record, _ = train_and_evaluate(
        spark, features_of(spark, data_dir), model_root(spark, data_dir), run_log(spark, data_dir)
    )
    return record


def live_model_root(spark: SparkSession, data_dir: str) -> str:
    """Model versions trained on pre-purchase features, for sessions still in progress."""
    return f"{work_dir(spark, data_dir)}/live_models"


def train_pre_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the forest on features that exclude the purchase.

    The features come from the events before each session's first purchase
    in the event files, so the model learns to predict a purchase from what
    is known before it, which is what scoring a live session needs.  Its
    held-out ROC AUC is the honest measure of that prediction.
    """
    record, _ = train_and_evaluate(
        spark,
        pre_purchase_of(spark, data_dir),
        live_model_root(spark, data_dir),
        run_log(spark, data_dir),
        experiment=f"{EXPERIMENT}_pre_purchase",
    )
    return record


def backtest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every week, the model's ROC AUC when trained on the sessions that ended before it."""
    return backtest_of(keyed_event_rows(spark, data_dir))


def save_and_reload_model(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Save a fitted pipeline as a new version, reload the latest, and compare predictions."""
    root = models or fresh_dir(spark, data_dir, "models")
    features = features_of(spark, data_dir)
    model, _, _ = _fit_on_train(features)
    version = save_model(spark, model, root)
    reloaded = load_model(spark, root)
    # Both models score the same rows in one pass: the first model's class is
    # kept as a column while the second model scores the row.
    typed = features.select(SESSION_KEY, *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
    first = model.transform(typed).select(SESSION_KEY, *FEATURE_COLUMNS, F.col("prediction").alias("_a"))
    both = reloaded.transform(first).select("_a", F.col("prediction").alias("_b"))
    counts = both.agg(
        F.count(F.lit(1)).alias("rows_scored"), F.count_if(F.col("_a") != F.col("_b")).alias("disagreements")
    ).first()
    return spark.createDataFrame(
        [(int(version), int(counts["rows_scored"]), int(counts["disagreements"]))],
        "version int, rows_scored bigint, disagreements bigint",
    )


def tune_forest_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated grid over tree count and depth; the chosen setting is refit and tested."""
    features = features_of(spark, data_dir)
    train, test = split_of(features)
    rows, best = m.tune_forest(train)
    test_auc = roc_auc(m.holdout_predictions(best, test), "raw_score")
    chosen = [r for r in rows if r[4]][0]
    log.info("chosen %d trees, depth %d: test roc_auc %.6f", chosen[0], chosen[1], test_auc)
    print(f"chosen num_trees={chosen[0]} max_depth={chosen[1]}; refit test-part roc_auc={test_auc:.6f}")
    return spark.createDataFrame(rows, "num_trees int, max_depth int, folds int, mean_roc_auc double, chosen boolean")


# What the jobs above compute, restated in SQL over the input tables.

ASSEMBLE_FEATURES_SQL = """SELECT user_session,
       [CAST(view_count AS DOUBLE), CAST(cart_count AS DOUBLE), CAST(total_session_value AS DOUBLE),
        CAST(session_duration_seconds AS DOUBLE)] AS features,
       label
FROM prepared_features"""

TRAIN_TEST_SPLIT_SQL = f"""SELECT user_session, CASE WHEN {SPLIT_BUCKET} < 80 THEN 'train' ELSE 'test' END AS part
FROM prepared_features"""

SPLIT_LABEL_GATE_SQL = f"""WITH p AS (
  SELECT CASE WHEN {SPLIT_BUCKET} < 80 THEN 'train' ELSE 'test' END AS part, label FROM prepared_features),
parts AS (SELECT * FROM (VALUES ('train'), ('test')) t(part))
SELECT parts.part,
       count(p.part) AS rows,
       count(*) FILTER (WHERE p.label = 1) AS positives,
       coalesce(bool_or(p.label = 1) AND bool_or(p.label = 0), false) AS passed
FROM parts LEFT JOIN p ON p.part = parts.part
GROUP BY parts.part"""

FEATURE_ROC_AUC_SQL = """WITH s AS (
  SELECT 'view_count' AS feature, CAST(view_count AS DOUBLE) AS score, label FROM prepared_features
  UNION ALL SELECT 'cart_count', CAST(cart_count AS DOUBLE), label FROM prepared_features
  UNION ALL SELECT 'total_session_value', CAST(total_session_value AS DOUBLE), label FROM prepared_features
  UNION ALL SELECT 'session_duration_seconds', CAST(session_duration_seconds AS DOUBLE), label FROM prepared_features),
c AS (
  SELECT feature, score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS p,
         CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) AS n
  FROM s WHERE score IS NOT NULL GROUP BY feature, score),
o AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY feature ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM c)
SELECT feature, sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) AS roc_auc FROM o GROUP BY feature"""

ROC_AUC_BINNED_SQL = """WITH s AS (
  SELECT 'view_count' AS feature, CAST(view_count AS DOUBLE) AS score, label FROM prepared_features
  UNION ALL SELECT 'cart_count', CAST(cart_count AS DOUBLE), label FROM prepared_features
  UNION ALL SELECT 'total_session_value', CAST(total_session_value AS DOUBLE), label FROM prepared_features
  UNION ALL SELECT 'session_duration_seconds', CAST(session_duration_seconds AS DOUBLE), label FROM prepared_features),
c AS (
  SELECT feature, score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS p,
         CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) AS n
  FROM s WHERE score IS NOT NULL GROUP BY feature, score),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY score) AS rnk,
         count(*) OVER (PARTITION BY feature) // 1000 AS k
  FROM c),
runs AS (
  SELECT feature, CASE WHEN k >= 2 THEN (rnk - 1) // k ELSE rnk END AS run, sum(p) AS p, sum(n) AS n
  FROM r GROUP BY ALL),
o AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY feature ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM runs)
SELECT feature, sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) AS roc_auc FROM o GROUP BY feature"""

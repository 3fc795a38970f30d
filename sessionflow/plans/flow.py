"""The batch flow: raw events to features, validation, training and a saved model.

Steps run in one Spark application and stop at the first failure: an empty
feature table or a split part without both labels ends the flow with an
error before any model is trained or saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.quality import require_rows
from sessionflow.plans.features import build_features_table, decoded_messages
from sessionflow.plans.training import train_and_evaluate
from sessionflow.session import fresh_dir

FLOW_COLUMNS = (
    "feature_rows bigint, positive_rows bigint, passed boolean, num_trees int, max_depth int, "
    "roc_auc double, model_version int"
)


def run_batch(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Run the flow over raw events, keeping its tables and models under `root`.

    The feature table is replaced at ``root/features_prepared``; models are
    versioned under ``root/models``; run records go to ``root/runs``.
    """
    features_path = f"{root}/features_prepared"
    features = build_features_table(spark, events, features_path, preview_rows=5).persist()
    try:
        per_label = require_rows(features)
        record, version = train_and_evaluate(spark, features, f"{root}/models", f"{root}/runs")
    finally:
        features.unpersist()
    run = record.first()
    return spark.createDataFrame(
        [
            (
                int(sum(per_label.values())),
                int(per_label.get(1, 0)),
                True,
                run["num_trees"],
                run["max_depth"],
                run["roc_auc"],
                int(version),
            )
        ],
        FLOW_COLUMNS,
    )


def run_batch_flow(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The flow over the decoded event topic of a data folder."""
    return run_batch(spark, decoded_messages(spark, data_dir), root or fresh_dir(spark, data_dir, "flow"))

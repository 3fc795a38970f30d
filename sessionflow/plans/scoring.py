"""Scoring jobs: checked request input and predictions with the latest model.

A data folder without a trained model is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import model as m
from sessionflow.plans.inputs import PREPARED_FEATURES, SCORING_REQUESTS, table
from sessionflow.plans.training import model_root
from sessionflow.schemas import SESSION_KEY
from sessionflow.session import fresh_dir
from sessionflow.sources.files import append_table
from sessionflow.sources.models import load_model


def quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected rows in a table of their own for inspection."""
    append_table(rejected, path)


def coerce_scoring_input(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Requests with all four features, cast to doubles in model order; the rest are quarantined."""
    requests = table(spark, data_dir, SCORING_REQUESTS)
    accepted, rejected = m.scoring_input(requests, keep=("request_id",))
    quarantine(rejected, quarantine_path or fresh_dir(spark, data_dir, "rejected_requests"))
    return accepted


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest model's 0/1 prediction for every row of the feature table."""
    model = load_model(spark, model_root(spark, data_dir))
    return m.score(model, table(spark, data_dir, PREPARED_FEATURES), keep=(SESSION_KEY,))


def score_request_table(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every request with `accepted` and the latest model's prediction for accepted ones."""
    model = load_model(spark, model_root(spark, data_dir))
    requests = table(spark, data_dir, SCORING_REQUESTS)
    _, rejected = m.scoring_input(requests, keep=("request_id",))
    quarantine(rejected, quarantine_path or fresh_dir(spark, data_dir, "rejected_requests"))
    return m.score_requests(model, requests)


# What the jobs above compute, restated in SQL over the input tables.

COERCE_SCORING_INPUT_SQL = """SELECT request_id,
       CAST(view_count AS DOUBLE) AS view_count, CAST(cart_count AS DOUBLE) AS cart_count,
       CAST(total_session_value AS DOUBLE) AS total_session_value,
       CAST(session_duration_seconds AS DOUBLE) AS session_duration_seconds
FROM scoring_requests
WHERE view_count IS NOT NULL AND NOT isnan(view_count)
  AND cart_count IS NOT NULL AND NOT isnan(cart_count)
  AND total_session_value IS NOT NULL AND NOT isnan(total_session_value)
  AND session_duration_seconds IS NOT NULL AND NOT isnan(session_duration_seconds)"""

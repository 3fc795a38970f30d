"""Validation jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import quality as q
from sessionflow.plans.inputs import PREPARED_FEATURES, table
from sessionflow.session import fresh_dir
from sessionflow.sources.files import overwrite_table, read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feature table, as the training, validation and scoring jobs read it."""
    return table(spark, data_dir, PREPARED_FEATURES)


def table_overwrite_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the feature table twice to one path; the second write replaces the first."""
    target = path or fresh_dir(spark, data_dir, "overwrite")
    features = table(spark, data_dir, PREPARED_FEATURES)
    overwrite_table(features, target)
    overwrite_table(features, target)
    return read_table(spark, target)


def feature_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of feature rows."""
    return q.row_count(table(spark, data_dir, PREPARED_FEATURES))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per label value."""
    return q.label_distribution(table(spark, data_dir, PREPARED_FEATURES))


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and pass flag; fails the job when the feature table is empty."""
    return q.validate_features(table(spark, data_dir, PREPARED_FEATURES))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest session keys' rows; the table's schema is printed with them."""
    return q.show_preview(table(spark, data_dir, PREPARED_FEATURES), 5)


# What the jobs above compute, restated in SQL over the input tables.

FEATURE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM prepared_features"

LABEL_DISTRIBUTION_SQL = "SELECT label, count(*) AS count FROM prepared_features GROUP BY label"

VALIDATE_FEATURE_TABLE_SQL = "SELECT count(*) AS row_count, count(*) > 0 AS passed FROM prepared_features"

FEATURE_PREVIEW_SQL = "SELECT * FROM prepared_features ORDER BY user_session LIMIT 5"

TABLE_SCAN_SQL = "SELECT * FROM prepared_features"

TABLE_OVERWRITE_SINK_SQL = "SELECT * FROM prepared_features"

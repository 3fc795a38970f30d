"""Does the purchase model hold over time?  Train on the past of every week and measure on the week itself."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.events import valid_sessions
from sessionflow.operators.features import pre_purchase_features
from sessionflow.operators.metrics import roc_auc
from sessionflow.operators.model import fit_forest, holdout_predictions
from sessionflow.schemas import LABEL, SESSION_KEY

WEEK = 7 * 86_400
FIRST_MONDAY = date(1970, 1, 5)
BACKTEST_COLUMNS = (
    "week_start date, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, roc_auc double"
)


def _week(seconds: Column) -> Column:
    """Weeks from the first Monday of 1970, 00:00 UTC, to that of a time in epoch seconds."""
    return F.floor((seconds - 4 * 86_400) / WEEK)


def dated_sessions(events: DataFrame) -> DataFrame:
    """Pre-purchase features with the weeks in which each session begins and ends, over all its timed events."""
    seconds = event_seconds("event_time")
    weeks = valid_sessions(events).groupBy(SESSION_KEY).agg(_week(F.min(seconds)).alias("begins"), _week(F.max(seconds)).alias("ends"))
    return pre_purchase_features(events).join(weeks, SESSION_KEY)


def backtest_by_week(events: DataFrame) -> DataFrame:
    """One row per week in which sessions begin: the rows and positives on both sides, and the ROC AUC.

    A forest learns from the sessions that ended before the week.  The AUC is
    NULL where either side lacks a label, as in the first week.  The weeks are
    fitted one after the other, each fit spread over the cluster; the numbers
    of rows come from one pass over all sessions.
    """
    sessions = dated_sessions(events).persist()
    try:
        # One row per pair of weeks and label: bounded by the calendar.
        counts = sessions.groupBy("begins", "ends", LABEL).count().collect()
        rows = []
        for week in sorted({r["begins"] for r in counts}):
            past = [r for r in counts if r["ends"] < week]
            own = [r for r in counts if r["begins"] == week]
            sizes = [sum(r["count"] for r in side if r[LABEL] in labels) for side in (past, own) for labels in ((0, 1), (1,))]
            auc = None
            if 0 < sizes[1] < sizes[0] and 0 < sizes[3] < sizes[2]:
                forest = fit_forest(sessions.where(F.col("ends") < week))
                auc = roc_auc(holdout_predictions(forest, sessions.where(F.col("begins") == week)), "probability")
            rows.append((FIRST_MONDAY + timedelta(weeks=week), *sizes, auc))
    finally:
        sessions.unpersist()
    return events.sparkSession.createDataFrame(rows, BACKTEST_COLUMNS)

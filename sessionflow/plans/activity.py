"""Jobs that show what shoppers do and whether the purchase model still fits, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.codec import decode_payload
from sessionflow.operators import activity, model
from sessionflow.operators.drift import drift_report
from sessionflow.operators.events import normalize_events
from sessionflow.operators.history import user_history
from sessionflow.operators.split import key_bucket
from sessionflow.operators.threshold import threshold_report
from sessionflow.plans.features import TIMED_MESSAGES, TIMED_ROWS
from sessionflow.plans.inputs import EVENT_ROWS, PREPARED_FEATURES, SCORING_REQUESTS, message_stream, table
from sessionflow.session import fresh_dir
from sessionflow.streaming.activity import read_hourly_activity, start_hourly_activity
from sessionflow.streaming.ingest import run_until_idle

#: Hundredths of the sessions that fit the forest, and up to which the next ones choose the threshold.
FIT_PERCENT, CHOOSE_PERCENT = 60, 80


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: sessions that view, add to cart and buy, and the revenue."""
    return activity.category_funnel(normalize_events(table(spark, data_dir, EVENT_ROWS)))


def live_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running features of every session at each moment before a purchase, labelled by the outcome."""
    return activity.live_training_examples(normalize_events(table(spark, data_dir, EVENT_ROWS)))


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each session's user did before it began, to tell returning buyers from first visitors."""
    return user_history(normalize_events(table(spark, data_dir, EVENT_ROWS)))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each day's scoring requests from the feature table, per feature."""
    return drift_report(table(spark, data_dir, SCORING_REQUESTS), table(spark, data_dir, PREPARED_FEATURES))


def choose_purchase_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on one part, choose the threshold on a second and report it on a third as well."""
    features = table(spark, data_dir, PREPARED_FEATURES)
    forest = model.fit_forest(features.where(key_bucket() < FIT_PERCENT))
    scored = model.holdout_predictions(forest, features.where(key_bucket() >= FIT_PERCENT))
    part = F.when(key_bucket() < CHOOSE_PERCENT, "choose").otherwise("test")
    return threshold_report(scored.withColumn("part", part))


def stream_hourly_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the hourly activity table from the event stream, with a restart that adds nothing."""
    base = root or fresh_dir(spark, data_dir, "hourly_activity")
    for _ in range(2):
        events = decode_payload(message_stream(spark, data_dir))
        run_until_idle(start_hourly_activity(events, f"{base}/counts", f"{base}/_checkpoints/counts"))
    return read_hourly_activity(spark, f"{base}/counts")


# What the jobs above compute, restated in SQL over the input tables.

CATEGORY_FUNNEL_SQL = f"""{TIMED_ROWS},
v AS (SELECT * FROM timed WHERE user_session IS NOT NULL)
SELECT category_id,
       count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS view_sessions,
       count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS cart_sessions,
       count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
       coalesce(CASE WHEN NOT isnan(sum(price) FILTER (WHERE event_type = 'purchase'))
                     THEN sum(price) FILTER (WHERE event_type = 'purchase') END, 0.0) AS revenue
FROM v GROUP BY category_id"""

LIVE_TRAINING_EXAMPLES_SQL = f"""{TIMED_ROWS},
v AS (SELECT * FROM timed WHERE user_session IS NOT NULL),
s AS (
  SELECT user_session, min(secs) FILTER (WHERE event_type = 'purchase') AS first_buy,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS label
  FROM v GROUP BY user_session),
r AS (
  SELECT DISTINCT user_session, secs,
         count(*) FILTER (WHERE event_type = 'view') OVER upto AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') OVER upto AS cart_count,
         sum(price) OVER upto AS value,
         secs - min(secs) OVER upto AS duration
  FROM v WHERE secs IS NOT NULL
  WINDOW upto AS (PARTITION BY user_session ORDER BY secs RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_session, make_timestamp(secs * 1000000) AS as_of, view_count, cart_count,
       CASE WHEN isnan(value) THEN 0.0 ELSE coalesce(value, 0.0) END AS total_session_value,
       duration AS session_duration_seconds, label
FROM r JOIN s USING (user_session) WHERE first_buy IS NULL OR secs < first_buy"""

_FEATURES = "view_count, cart_count, total_session_value, session_duration_seconds"
_AS_DOUBLES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES.split(", "))

SCORING_DRIFT_REPORT_SQL = f"""WITH q AS (
  SELECT request_date, feature, CASE WHEN NOT isnan(x) THEN x END AS x
  FROM (SELECT CAST(received_at AS DATE) AS request_date, {_AS_DOUBLES} FROM scoring_requests)
  UNPIVOT INCLUDE NULLS (x FOR feature IN ({_FEATURES}))),
t AS (SELECT feature, x FROM (SELECT {_AS_DOUBLES} FROM prepared_features) UNPIVOT (x FOR feature IN ({_FEATURES}))
      WHERE NOT isnan(x)),
both_sides AS (
  SELECT request_date, feature, x, 1 AS asked, 0 AS learned FROM q WHERE x IS NOT NULL
  UNION ALL SELECT d.request_date, t.feature, t.x, 0, 1 FROM t, (SELECT DISTINCT request_date FROM q) d),
shares AS (
  SELECT request_date, feature,
         sum(asked) OVER upto / sum(asked) OVER whole - sum(learned) OVER upto / sum(learned) OVER whole AS apart
  FROM both_sides
  WINDOW whole AS (PARTITION BY request_date, feature),
         upto AS (PARTITION BY request_date, feature ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
far AS (SELECT request_date, feature, max(abs(apart)) AS distance FROM shares GROUP BY ALL)
SELECT request_date, feature, requests, missing, distance
FROM (SELECT request_date, feature, count(*) AS requests, count(*) FILTER (WHERE x IS NULL) AS missing
      FROM q GROUP BY ALL) LEFT JOIN far USING (request_date, feature)"""

STREAM_HOURLY_ACTIVITY_SQL = f"""{TIMED_MESSAGES}
SELECT make_timestamp(secs // 3600 * 3600 * 1000000) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       coalesce(CASE WHEN NOT isnan(sum(price) FILTER (WHERE event_type = 'purchase'))
                     THEN sum(price) FILTER (WHERE event_type = 'purchase') END, 0.0) AS revenue,
       count(DISTINCT nullif(user_session, '')) AS sessions,
       count(DISTINCT user_id) AS users
FROM timed WHERE secs IS NOT NULL GROUP BY secs // 3600"""

USER_HISTORY_FEATURES_SQL = f"""{TIMED_ROWS},
v AS (SELECT * FROM timed WHERE user_session IS NOT NULL AND user_id IS NOT NULL AND secs IS NOT NULL),
s AS (SELECT user_id, user_session, min(secs) AS start FROM v GROUP BY ALL),
h AS (
  SELECT s.user_id, s.user_session, s.start, count(DISTINCT v.user_session) AS earlier_sessions,
         count(*) FILTER (WHERE event_type = 'view') AS earlier_views,
         count(*) FILTER (WHERE event_type = 'cart') AS earlier_carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS earlier_purchases,
         sum(price) FILTER (WHERE event_type = 'purchase') AS spend, max(v.secs) AS latest
  FROM s LEFT JOIN v ON v.user_id = s.user_id AND v.secs < s.start GROUP BY ALL)
SELECT user_id, user_session, make_timestamp(start * 1000000) AS session_start, earlier_sessions, earlier_views,
       earlier_carts, earlier_purchases, CASE WHEN isnan(spend) THEN 0.0 ELSE coalesce(spend, 0.0) END AS earlier_spend,
       start - latest AS seconds_since_last_event FROM h"""

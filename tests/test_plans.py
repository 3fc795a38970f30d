"""Physical plan checks: pushdown, pruning, one shuffle, no Python evaluation."""

from __future__ import annotations

import os

from sessionflow.functions.codec import decode_payload
from sessionflow.operators.events import valid_sessions
from sessionflow.plans import events as event_jobs
from sessionflow.plans import features as feature_jobs
from sessionflow.plans import quality as quality_jobs
from sessionflow.plans.features import decoded_messages


def _optimized(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_features_plan(spark, sf001):
    df = feature_jobs.session_features(spark, sf001)
    plan = _optimized(df)
    assert plan.count("Exchange") == 1, plan
    assert "PushedFilters: [IsNotNull(user_session), Not(EqualTo(user_session,))]" in plan, plan
    assert "ReadSchema: struct<event_time:string,event_type:string,price:string,user_session:string>" in plan, plan
    assert "partial_count" in plan or "partial_" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_preview_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _optimized(quality_jobs.feature_preview(spark, sf001))


def test_decode_parses_each_body_once(spark, sf001):
    plan = _optimized(event_jobs.decode_events_json(spark, sf001))
    # One parse against the whole event schema; the other parses are lazy
    # checks for values that read like booleans, objects or arrays.
    assert plan.count("StructField(_end,IntegerType,true)") == 1, plan
    assert "Exchange" not in plan


def test_decode_checks_each_body_once(spark):
    messages = spark.createDataFrame([(b"{}",)], "value binary").repartition(1)
    plan = _optimized(decode_payload(messages))
    assert plan.count(".isValid()") == 1, plan


def test_filters_on_decoded_fields_stay_above_the_parse(spark, sf001):
    plan = _optimized(valid_sessions(decoded_messages(spark, sf001)))
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-*()0123456789").startswith("Filter")]
    assert filters and all("from_json" not in line for line in filters), plan


def test_gap_sessions_never_order_a_whole_user(spark, sf001):
    plan = _optimized(feature_jobs.gap_sessions(spark, sf001))
    # Event rows are ordered only within (user, chunk); the one window keyed
    # by the user alone runs over the per-chunk table.
    assert "MergingSessions" not in plan
    assert "partial_count" in plan and "_chunk" in plan
    assert os.path.isdir(sf001)


BATCH_JOBS = [
    event_jobs.normalize_events,
    event_jobs.parse_event_time,
    event_jobs.event_field_quality,
    event_jobs.quarantine_malformed_events,
    event_jobs.encode_events_json,
    event_jobs.decode_events_json,
    event_jobs.undecodable_messages,
    feature_jobs.session_features,
    feature_jobs.pre_purchase_features,
    feature_jobs.gap_sessions,
    quality_jobs.label_distribution,
    quality_jobs.feature_preview,
]


def test_no_batch_job_evaluates_python(spark, sf001):
    for job in BATCH_JOBS:
        plan = _optimized(job(spark, sf001))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan, (job.__name__, python_node)

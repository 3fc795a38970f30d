"""Each job whose result SQL can state is compared with that SQL run by DuckDB.

The SQL constants live next to the jobs; DuckDB reads the same Parquet
tables, registered as views under their names.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sessionflow.plans import activity as activity_jobs
from sessionflow.plans import events as event_jobs
from sessionflow.plans import features as feature_jobs
from sessionflow.plans import quality as quality_jobs
from sessionflow.plans import scoring as scoring_jobs
from sessionflow.plans import streams as stream_jobs
from sessionflow.plans import training as training_jobs

CASES = {
    "session_features": (feature_jobs.session_features, feature_jobs.SESSION_FEATURES_SQL),
    "session_event_counts": (feature_jobs.session_event_counts, feature_jobs.SESSION_EVENT_COUNTS_SQL),
    "session_total_value": (feature_jobs.session_total_value, feature_jobs.SESSION_TOTAL_VALUE_SQL),
    "session_duration": (feature_jobs.session_duration, feature_jobs.SESSION_DURATION_SQL),
    "session_purchase_label": (feature_jobs.session_purchase_label, feature_jobs.SESSION_PURCHASE_LABEL_SQL),
    "pre_purchase_features": (feature_jobs.pre_purchase_features, feature_jobs.PRE_PURCHASE_FEATURES_SQL),
    "gap_sessions": (feature_jobs.gap_sessions, feature_jobs.GAP_SESSIONS_SQL),
    "build_session_features": (feature_jobs.build_session_features, feature_jobs.BUILD_SESSION_FEATURES_SQL),
    "normalize_events": (event_jobs.normalize_events, event_jobs.NORMALIZE_EVENTS_SQL),
    "filter_valid_sessions": (event_jobs.filter_valid_sessions, event_jobs.FILTER_VALID_SESSIONS_SQL),
    "parse_event_time": (event_jobs.parse_event_time, event_jobs.PARSE_EVENT_TIME_SQL),
    "event_field_quality": (event_jobs.event_field_quality, event_jobs.EVENT_FIELD_QUALITY_SQL),
    "quarantine_malformed_events": (event_jobs.quarantine_malformed_events, event_jobs.QUARANTINE_MALFORMED_EVENTS_SQL),
    "decode_events_json": (event_jobs.decode_events_json, event_jobs.DECODE_EVENTS_JSON_SQL),
    "undecodable_messages": (event_jobs.undecodable_messages, event_jobs.UNDECODABLE_MESSAGES_SQL),
    "ingest_event_stream": (stream_jobs.ingest_event_stream, stream_jobs.INGESTED_EVENTS_SQL),
    "stream_session_features": (stream_jobs.stream_session_features, feature_jobs.BUILD_SESSION_FEATURES_SQL),
    "feature_row_count": (quality_jobs.feature_row_count, quality_jobs.FEATURE_ROW_COUNT_SQL),
    "label_distribution": (quality_jobs.label_distribution, quality_jobs.LABEL_DISTRIBUTION_SQL),
    "validate_feature_table": (quality_jobs.validate_feature_table, quality_jobs.VALIDATE_FEATURE_TABLE_SQL),
    "feature_preview": (quality_jobs.feature_preview, quality_jobs.FEATURE_PREVIEW_SQL),
    "coerce_scoring_input": (scoring_jobs.coerce_scoring_input, scoring_jobs.COERCE_SCORING_INPUT_SQL),
    "assemble_features": (training_jobs.assemble_features, training_jobs.ASSEMBLE_FEATURES_SQL),
    "train_test_split": (training_jobs.train_test_split, training_jobs.TRAIN_TEST_SPLIT_SQL),
    "split_label_gate": (training_jobs.split_label_gate, training_jobs.SPLIT_LABEL_GATE_SQL),
    "feature_roc_auc": (training_jobs.feature_roc_auc, training_jobs.FEATURE_ROC_AUC_SQL),
    "roc_auc_binned": (training_jobs.roc_auc_binned, training_jobs.ROC_AUC_BINNED_SQL),
    "table_scan": (quality_jobs.table_scan, quality_jobs.TABLE_SCAN_SQL),
    "table_overwrite_sink": (quality_jobs.table_overwrite_sink, quality_jobs.TABLE_OVERWRITE_SINK_SQL),
    "message_stream_source": (stream_jobs.message_stream_source, stream_jobs.MESSAGE_STREAM_SOURCE_SQL),
    "flatten_payload": (event_jobs.flatten_payload, event_jobs.FLATTEN_PAYLOAD_SQL),
    "category_funnel": (activity_jobs.category_funnel, activity_jobs.CATEGORY_FUNNEL_SQL),
    "live_training_examples": (activity_jobs.live_training_examples, activity_jobs.LIVE_TRAINING_EXAMPLES_SQL),
    "user_history_features": (activity_jobs.user_history_features, activity_jobs.USER_HISTORY_FEATURES_SQL),
    "scoring_drift_report": (activity_jobs.scoring_drift_report, activity_jobs.SCORING_DRIFT_REPORT_SQL),
    "stream_hourly_activity": (activity_jobs.stream_hourly_activity, activity_jobs.STREAM_HOURLY_ACTIVITY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def _data_dirs(root):
    return [d for d in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for d in _data_dirs(data_root):
        con = duckdb.connect()
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{d}/{f}')")
        cons[d] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, name):
    job, sql = CASES[name]
    for data_dir, con in duck.items():
        df = job(spark, data_dir)
        cols = list(df.columns)
        got = _sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())
        cur = con.execute(sql)
        ref_cols = [d[0] for d in cur.description]
        want = _sorted(tuple(_norm(v) for v in r) for r in cur.fetchall())
        assert cols == ref_cols, (data_dir, cols, ref_cols)
        assert len(got) == len(want), (data_dir, len(got), len(want))
        assert got == want, data_dir

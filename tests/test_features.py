from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import features as feat
from sessionflow.schemas import FEATURE_SCHEMA
from tests.rows import EXPECTED_FEATURES, events_df, feature_dict


def test_session_features_edge_cases(spark):
    out = feat.session_features(events_df(spark))
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in FEATURE_SCHEMA]
    assert feature_dict(out) == EXPECTED_FEATURES


def test_features_do_not_depend_on_session_zone_or_partitioning(spark):
    events = events_df(spark)
    base = feature_dict(feat.session_features(events))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = feature_dict(feat.session_features(events))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    shuffled = feature_dict(feat.session_features(events.repartition(5).orderBy(F.rand(7))))
    assert in_new_york == base
    assert shuffled == base
    assert base["s8"][3] == 1200


def test_parts_agree_with_the_whole(spark):
    events = events_df(spark)
    whole = feature_dict(feat.session_features(events))
    counts = {r["user_session"]: (r["view_count"], r["cart_count"]) for r in feat.session_event_counts(events).collect()}
    value = {r["user_session"]: round(r["total_session_value"], 6) for r in feat.session_total_value(events).collect()}
    duration = {r["user_session"]: r["session_duration_seconds"] for r in feat.session_duration_seconds(events).collect()}
    label = {r["user_session"]: r["label"] for r in feat.session_purchase_label(events).collect()}
    for key, (views, carts, total, secs, lab) in whole.items():
        assert counts[key] == (views, carts)
        assert value[key] == total
        assert duration[key] == secs
        assert label[key] == lab


def test_pre_purchase_features_drop_the_purchase(spark):
    out = feature_dict(feat.pre_purchase_features(events_df(spark)))
    # s1: only the three events before the purchase at 00:05:20 remain.
    assert out["s1"] == (2, 1, 50.0, 120, 1)
    # s6: the first event is the purchase, so nothing is left and no row appears.
    assert "s6" not in out
    # s3 has no valid time at all: no row.
    assert "s3" not in out
    assert out["s4"] == (2, 0, 7.0, 0, 0)


def test_merge_equals_rebuild(spark):
    events = events_df(spark)
    first = events.where(F.col("user_id") < 5)
    rest = events.where(~(F.col("user_id") < 5))
    current = feat.session_features(first)
    merged = feat.merge_features(current, events, rest)
    assert merged.count() == merged.select("user_session").distinct().count()
    assert feature_dict(merged) == feature_dict(feat.session_features(events))

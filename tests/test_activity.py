"""Drift, thresholds and the ingest of new event files on small inputs made up for the tests."""

from __future__ import annotations

import pytest

from sessionflow.operators.backtest import backtest_by_week
from sessionflow.operators.drift import drift_report
from sessionflow.operators.threshold import threshold_report


def test_distance_is_the_largest_gap_between_shares(spark):
    requests = spark.sql("""SELECT timestamp'2026-10-01 23:59:59' AS received_at, double(v) AS x
                            FROM VALUES ('3'), ('4'), ('4'), ('5'), (NULL), ('NaN') AS t(v)""")
    table = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = drift_report(requests, table, ["x"]).first()
    assert (str(row["request_date"]), row["requests"], row["missing"], row["distance"]) == ("2026-10-01", 6, 2, 0.5)
    assert drift_report(requests, table.limit(0), ["x"]).first()["distance"] is None


def test_thresholds_match_a_comparison_row_by_row(spark):
    rows = [("choose", i / 100, int(i % 7 == 0 or i > 80)) for i in range(101)] + [("test", 0.291, 1), ("test", 0.7, 0)]
    report = threshold_report(spark.createDataFrame(rows, "part string, probability double, label int")).collect()
    assert len(report) == 198
    for r in report:
        above = [x for x in rows if x[0] == r["part"] and x[1] > r["percent"] / 100]
        assert (r["predicted"], r["hits"]) == (len(above), sum(x[2] for x in above)), r
    best = max((r for r in report if r["part"] == "choose"), key=lambda r: (r["f1"] or 0, -r["percent"]))
    assert {r["percent"] for r in report if r["chosen"]} == {best["percent"]}


def test_a_session_still_running_does_not_train_for_that_week(spark):
    # 2026-10-05 and 2026-10-12 are Mondays.
    events = spark.createDataFrame(
        [
            ("2026-10-04 23:59:59 UTC", "view", "ended"),
            ("2026-10-04 23:00:00 UTC", "view", "running"),
            ("2026-10-05 00:00:00 UTC", "purchase", "running"),
            ("2026-10-05 00:00:00 UTC", "view", "next"),
            ("2026-10-12 08:00:00 UTC", "view", "last"),
            ("2026-10-12 09:00:00 UTC", "purchase", "last"),
            ("2026-10-12 09:00:00 UTC", "view", "other"),
            ("junk", "view", "undated"),
            ("2026-10-12 09:00:00 UTC", "view", ""),
        ],
        "event_time string, event_type string, user_session string",
    ).selectExpr("*", "1.0D AS price")
    rows = [(str(r[0]), *r[1:5], r[5] is None) for r in backtest_by_week(events).collect()]
    assert rows == [
        ("2026-09-28", 0, 0, 2, 1, True),
        ("2026-10-05", 1, 0, 1, 0, True),
        ("2026-10-12", 3, 1, 2, 1, False),
    ]
    assert backtest_by_week(events.limit(0)).collect() == []

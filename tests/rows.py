"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

import math

from sessionflow.schemas import EVENT_SCHEMA

NAN = float("nan")

# Session edge cases: (user_session, event_time, event_type, user_id, price);
# product_id and category_id are NULL throughout.
SESSION_CASES = [
    ("s1", "2019-10-01 00:00:00 UTC", "view", 1, 10.00),
    ("s1", "2019-10-01 00:01:00 UTC", "view", 1, 20.00),
    ("s1", "2019-10-01 00:02:00 UTC", "cart", 1, 20.00),
    ("s1", "2019-10-01 00:05:20 UTC", "purchase", 1, 20.00),
    ("s2", "2019-10-01 02:46:51 UTC", "view", 2, 5.25),
    ("s3", None, "cart", 3, None),
    ("s3", "junk", "other", 3, None),
    ("s4", "2019-10-01 03:00:00 UTC", "view", 4, 3.50),
    ("s4", "2019-10-01 03:00:00 UTC", "view", 4, 3.50),
    ("s5", "2019-11-01 00:01:00 UTC", "VIEW", 5, 1.00),
    ("s5", "2019-10-31 23:59:00 UTC", None, 50, 2.00),
    ("s6", "2019-10-01 04:00:00 UTC", "purchase", 6, 8.00),
    ("s6", "2019-10-01 04:01:00 UTC", "purchase", 6, -3.00),
    ("s7", "2019-10-01 05:00:00 UTC", "view", 7, NAN),
    ("s7", "junk", "view", 7, 4.00),
    ("s8", "2019-11-03 01:50:00 UTC", "view", 8, 1.00),
    ("s8", "2019-11-03 02:10:00 UTC", "view", 8, 1.00),
    (" ", "2019-10-01 06:00:00 UTC", "view", 9, 1.00),
    ("", "2019-10-01 07:00:00 UTC", "purchase", 10, 9.00),
    (None, "2019-10-01 07:00:00 UTC", "purchase", 11, 9.00),
]

EXPECTED_FEATURES = {
    "s1": (2, 1, 70.00, 320, 1),
    "s2": (1, 0, 5.25, 0, 0),
    "s3": (0, 1, 0.00, 0, 0),
    "s4": (2, 0, 7.00, 0, 0),
    "s5": (0, 0, 3.00, 120, 0),
    "s6": (0, 0, 5.00, 60, 1),
    "s7": (2, 0, 0.00, 0, 0),
    "s8": (2, 0, 2.00, 1200, 0),
    " ": (1, 0, 1.00, 0, 0),
}


def events_df(spark, cases=SESSION_CASES):
    rows = [(t, et, None, None, uid, key, price) for key, t, et, uid, price in cases]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def feature_dict(df):
    out = {}
    for r in df.collect():
        out[r["user_session"]] = (
            r["view_count"],
            r["cart_count"],
            round(r["total_session_value"], 6),
            r["session_duration_seconds"],
            r["label"],
        )
    return out


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b

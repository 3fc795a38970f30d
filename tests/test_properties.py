"""Property tests: the Spark jobs against a plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionflow.operators.events import normalize_events
from sessionflow.operators.features import session_features

KEYS = ["a", "A", " a", "b", " ", "", None]
TYPES = ["view", "cart", "purchase", "VIEW", " view", "Cart", "remove_from_cart", "", None]
PRICES = ["1.50", "-2.00", "0", "", None, "NaN", "n/a", "12,99", "1e2", " 3 "]
BASE = dt.datetime(2026, 10, 31, 23, 0, tzinfo=dt.timezone.utc)


def _time(offset):
    if offset is None:
        return None
    if offset < 0:
        return "junk"
    return (BASE + dt.timedelta(seconds=offset)).strftime("%Y-%m-%d %H:%M:%S UTC")


line = st.tuples(
    st.sampled_from(KEYS),
    st.one_of(st.none(), st.integers(-1, 7200)),
    st.sampled_from(TYPES),
    st.sampled_from(PRICES),
)


def _price(text):
    if text is None or text == "":
        return 0.0
    t = text.strip()
    try:
        if t.lower() == "nan":
            return float("nan")
        if any(c in t for c in ",$/") or t.lower() == "n/a":
            return None
        return float(t)
    except ValueError:
        return None


def model_features(lines):
    sessions = {}
    for key, offset, et, price in lines:
        if key is None or key == "":
            continue
        s = sessions.setdefault(key, {"views": 0, "carts": 0, "prices": [], "secs": [], "label": 0})
        s["views"] += et == "view"
        s["carts"] += et == "cart"
        s["label"] = max(s["label"], int(et == "purchase"))
        p = _price(price)
        if p is not None:
            s["prices"].append(p)
        if offset is not None and offset >= 0:
            s["secs"].append(offset)
    out = {}
    for key, s in sessions.items():
        total = sum(s["prices"]) if s["prices"] else 0.0
        if math.isnan(total):
            total = 0.0
        duration = max(s["secs"]) - min(s["secs"]) if s["secs"] else 0
        out[key] = (s["views"], s["carts"], round(total, 6), duration, s["label"])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=0, max_size=25))
def test_session_features_follow_the_rules(spark, lines):
    rows = [(_time(o), et, None, None, "1", key, price) for key, o, et, price in lines]
    df = spark.createDataFrame(
        rows,
        "event_time string, event_type string, product_id string, category_id string, "
        "user_id string, user_session string, price string",
    )
    got = {
        r["user_session"]: (
            r["view_count"],
            r["cart_count"],
            round(r["total_session_value"], 6),
            r["session_duration_seconds"],
            r["label"],
        )
        for r in session_features(normalize_events(df)).collect()
    }
    assert got == model_features(lines)

from __future__ import annotations

import datetime as dt
import random

import pytest

from sessionflow.functions.codec import decode_payload, encode_events
from sessionflow.operators.features import session_features
from sessionflow.operators.identity import keyed_messages
from sessionflow.operators.sessions import gap_sessions
from sessionflow.plans.streams import ingest_topic, ingest_topic_once
from sessionflow.schemas import EVENT_SCHEMA
from sessionflow.sources.files import read_table
from sessionflow.sources.messages import publish_messages
from tests.rows import events_df, feature_dict

BASE = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _t(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S UTC")


# (user_id, seconds after the base, type, price)
GAP_EVENTS = [
    (1, 0, "view", 1.0),
    (1, 1800, "view", 2.0),  # exactly one gap later: same session
    (1, 3601, "cart", 3.0),  # 1,801 s later: new session
    (1, 3601, "cart", 3.0),  # repeated
    (2, 100, "purchase", float("nan")),
    (2, 50, "view", 1.0),  # out of order
    (None, 10, "view", 1.0),  # no user: left out
    (3, 0, "view", None),
]


def brute_gap_sessions(events, gap=1800):
    by_user = {}
    for uid, sec, et, price in events:
        if uid is not None:
            by_user.setdefault(uid, []).append((sec, et, price))
    out = set()
    for uid, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        session = [rows[0]]
        for r in rows[1:]:
            if r[0] - session[-1][0] <= gap:
                session.append(r)
            else:
                out.add(_summary(uid, session))
                session = [r]
        out.add(_summary(uid, session))
    return out


def _summary(uid, rows):
    prices = [p for _, _, p in rows if p is not None]
    total = sum(prices) if prices else 0.0
    if total != total:
        total = 0.0
    return (
        uid,
        rows[0][0],
        rows[-1][0],
        len(rows),
        sum(et == "view" for _, et, _ in rows),
        sum(et == "cart" for _, et, _ in rows),
        round(total, 6),
        int(any(et == "purchase" for _, et, _ in rows)),
    )


def _gap_df(spark, events=GAP_EVENTS):
    rows = [(_t(s), et, None, None, uid, "k", p) for uid, s, et, p in events]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _as_set(df):
    base = int(BASE.timestamp())
    return {
        (
            r["user_id"],
            int(r["session_start"].replace(tzinfo=dt.timezone.utc).timestamp()) - base,
            int(r["session_end"].replace(tzinfo=dt.timezone.utc).timestamp()) - base,
            r["events"],
            r["view_count"],
            r["cart_count"],
            round(r["total_value"], 6),
            r["label"],
        )
        for r in df.collect()
    }


def test_gap_sessions_match_brute_force(spark):
    got = _as_set(gap_sessions(_gap_df(spark)))
    assert got == brute_gap_sessions(GAP_EVENTS)


@pytest.mark.parametrize("chunk", [60, 1000, 1801, 86400])
def test_gap_sessions_do_not_depend_on_the_chunk_width(spark, chunk):
    rng = random.Random(chunk)
    events = []
    for user in range(4):
        t = rng.randint(0, 500)
        for _ in range(40):
            t += rng.choice([0, 1, 30, 600, 1799, 1800, 1801, 4000, 90000])
            events.append((user, t, rng.choice(["view", "cart", "purchase"]), rng.choice([1.0, 2.5, None])))
    got = _as_set(gap_sessions(_gap_df(spark, events), chunk_seconds=chunk))
    assert got == brute_gap_sessions(events)


def test_gap_sessions_with_a_hot_user(spark):
    events = [(9, i * 600, "view", 1.0) for i in range(300)] + [(9, 300 * 600 + 5000, "cart", 2.0)]
    events += [(u, 0, "view", 1.0) for u in range(20)]
    got = _as_set(gap_sessions(_gap_df(spark, events).repartition(6)))
    assert got == brute_gap_sessions(events)


def _publish(spark, df, topic):
    publish_messages(encode_events(df), topic)


def test_ingest_resumes_without_loss_or_repeat(spark, tmp_path):
    events = events_df(spark)
    rows = events.collect()
    first = spark.createDataFrame(rows[:10], EVENT_SCHEMA)
    second = spark.createDataFrame(rows[10:], EVENT_SCHEMA)
    topic, table, ck = str(tmp_path / "topic"), str(tmp_path / "events_raw"), str(tmp_path / "ck")
    _publish(spark, first, topic)
    assert ingest_topic(spark, topic, table, ck).count() == 10
    _publish(spark, second, topic)
    assert ingest_topic(spark, topic, table, ck).count() == 20
    assert ingest_topic(spark, topic, table, ck).count() == 20
    assert feature_dict(session_features(read_table(spark, table))) == feature_dict(session_features(events))


LIVE_CASES = [
    (_t(0), "view", None, None, 1, "A", 2.0),
    (_t(60), "cart", None, None, 1, "A", float("nan")),
    (_t(100), "purchase", None, None, 2, "B", 50.0),
    (_t(160), "view", None, None, 2, "B", 1.5),
    ("junk", "view", None, None, 1, "A", 9.0),
    (_t(2000), "view", None, None, 3, "C", 1.0),
    (_t(2000), "view", None, None, 3, "", 1.0),
    # Ten days late: an event of A, and one of C from before the others of its session.
    (_t(1500), "view", None, None, 1, "A", 3.0),
    (_t(1000), "cart", None, None, 3, "C", 4.0),
]


@pytest.mark.parametrize("sent_first", [0, 1, 4])
def test_lines_published_again_land_once(spark, tmp_path, sent_first):
    lines = [("f1", "s1"), ("f1", "s1"), ("f1", "s2"), ("f2", "s1"), (None, None)]
    rows = spark.createDataFrame(lines, "file string, user_session string")
    messages = keyed_messages(rows, "file")
    assert messages.select("key").distinct().count() == len(lines)
    again = keyed_messages(rows.repartition(3), "file")
    assert {bytes(r[0]) for r in messages.select("key").collect()} == {bytes(r[0]) for r in again.select("key").collect()}
    topic, table, state = (str(tmp_path / name) for name in ("topic", "table", "state"))
    unkeyed = messages.limit(2).select("value")
    for sent in (messages.orderBy("key").limit(sent_first), messages, again, unkeyed):
        publish_messages(sent, topic)
        landed = ingest_topic_once(spark, topic, table, state, 2).groupBy("user_session").count().collect()
    counts = dict(landed)
    assert sum(counts.values()) == len(lines) + 2  # messages without a key always land
    assert counts["s1"] >= 3 and counts["s2"] >= 1 and counts[None] >= 1


def test_only_equal_lines_are_shuffled_for_their_keys(spark):
    numbers = [*range(100), 7]
    rows = spark.createDataFrame([("f", str(n)) for n in numbers], "file string, user_session string").repartition(1)
    messages = decode_payload(keyed_messages(rows, "file")).select("user_session").collect()
    read = [r["user_session"] for r in rows.collect()]
    # the others are still in the order in which they were read
    assert [r[0] for r in messages] == [s for s in read if s != "7"] + ["7", "7"]

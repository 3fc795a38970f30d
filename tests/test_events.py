from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.codec import decode_payload, encode_events, undecodable
from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.events import (
    field_quality,
    malformed_fields,
    normalize_events,
    quarantine_malformed,
    valid_sessions,
)
from sessionflow.schemas import EVENT_FIELDS, EVENT_SCHEMA
from sessionflow.sources.files import read_csv_lines, read_event_csv, write_csv

# Header in another order than the event schema, with an extra column.
CSV_TEXT = (
    "user_session,price,extra,event_time,event_type,product_id,category_id,user_id\n"
    'a,10.50,"x, ""y""",2019-10-01 00:00:00 UTC,view,1,1000000000000000001,7\n'
    "b,,x,2019-10-01 00:00:01 UTC,cart,,007,\n"
    ",0,x,2019-10-01 00:00:02 UTC,view,0,,8\n"
    "c,abc,x,2019-10-01 00:00:03 UTC,view,1.5,3,9\n"
)


@pytest.fixture()
def csv_dir(tmp_path):
    (tmp_path / "events.csv").write_text(CSV_TEXT, encoding="utf-8")
    return str(tmp_path)


def test_csv_is_read_by_header_and_normalized(spark, csv_dir):
    lines = read_event_csv(spark, csv_dir)
    assert tuple(lines.columns) == EVENT_FIELDS
    rows = {r["user_session"]: r for r in normalize_events(lines).collect()}
    a, b, c, blank = rows["a"], rows["b"], rows["c"], rows[None]
    assert (a["product_id"], a["category_id"], a["user_id"], a["price"]) == (1, "1000000000000000001", 7, 10.5)
    assert (b["product_id"], b["category_id"], b["user_id"], b["price"]) == (None, "007", None, 0.0)
    assert (blank["product_id"], blank["category_id"], blank["user_id"], blank["price"]) == (0, None, 8, 0.0)
    assert (c["product_id"], c["category_id"], c["user_id"], c["price"]) == (None, "3", 9, None)


def test_quoted_fields_read_back_whole(spark, csv_dir):
    extra = {r["user_session"]: r["extra"] for r in read_csv_lines(spark, csv_dir).collect()}
    assert extra["a"] == 'x, "y"'


def test_strict_load_fails_on_malformed_numbers(spark, csv_dir):
    lines = read_event_csv(spark, csv_dir)
    with pytest.raises(Exception, match="malformed event fields"):
        normalize_events(lines, strict=True).collect()
    bad = {r["user_session"]: r["bad_fields"] for r in quarantine_malformed(lines).collect()}
    assert bad == {"c": "product_id,price"}
    assert normalize_events(lines.where(F.col("user_session") != "c"), strict=True).count() == 2


def test_number_rules(spark):
    texts = [" 12 ", "+12", "-12", "123.0", "12,99", "n/a", "$5.00", "1e5", "NaN", "Infinity", "1.5d", "", None, ".5"]
    df = spark.createDataFrame([(t, t, t) for t in texts], "product_id string, user_id string, price string")
    rows = normalize_events(df).collect()
    got = [(r["product_id"], r["price"]) for r in rows]
    assert got[0] == (12, 12.0) and got[1] == (12, 12.0) and got[2] == (-12, -12.0)
    assert got[3] == (None, 123.0)
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)
    assert got[7] == (None, 100000.0)
    assert got[8][0] is None and math.isnan(got[8][1])
    assert got[9] == (None, float("inf"))
    assert got[10] == (None, None)
    assert got[11] == (None, 0.0) and got[12] == (None, 0.0)
    assert got[13] == (None, 0.5)


def test_event_time_rule(spark):
    texts = [
        "2019-10-01 00:00:00 UTC",
        "2019-10-01 00:00:00 America/New_York",
        "2026-13-01 00:00:00 UTC",
        "2026-10-05T14:03:22Z",
        "2026-10-05",
        "junk",
        "",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "event_time string")
    got = [r["s"] for r in df.select(event_seconds("event_time").alias("s")).collect()]
    assert got[0] == 1569888000
    assert got[1] == 1569888000 + 4 * 3600
    assert got[2:] == [None] * 5


def test_valid_sessions_keeps_padded_keys(spark):
    df = spark.createDataFrame([(" ",), ("",), (None,), (" a ",), ("A",)], "user_session string")
    assert sorted(r[0] for r in valid_sessions(df).collect()) == [" ", " a ", "A"]


def test_field_quality_counts(spark, csv_dir):
    q = {r["field"]: (r["null_rows"], r["empty_rows"], r["malformed_rows"]) for r in field_quality(read_event_csv(spark, csv_dir)).collect()}
    assert set(q) == set(EVENT_FIELDS)
    assert q["product_id"][2] == 1 and q["price"][2] == 1 and q["event_type"][2] == 0


# Made-up message bodies for the decoder, including broken ones.
BODIES = [
    b'{"user_session":"a","user_id":7,"price":2}',
    b'{"user_session":"a","user_id":"7"}',
    b'{"user_session":"a","category_id":12}',
    b'{"user_session":"a","unknown":1}',
    b"{bad",
    b"{}",
    b"",
    None,
    b"[1, 2]",
    b'{"user_session":"\\u00e9t\\u00e9"}',
    '{"user_session":"été"}'.encode("utf-8"),
    b'{"user_session":"a","event_time":"t"',
    b'{"user_session":"true","event_type":true,"category_id":{"x":1},"event_time":[1],"price":1.5}',
    b'{"user_session":"{not json","event_type":"[x","category_id":1250}',
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "offset long, value binary")
    rows = {r["offset"]: r for r in decode_payload(df, keep=("offset",)).collect()}
    assert len(rows) == len(BODIES)
    assert (rows[0]["user_session"], rows[0]["user_id"], rows[0]["price"]) == ("a", 7, 2.0)
    assert (rows[1]["user_session"], rows[1]["user_id"]) == ("a", None)
    assert rows[2]["category_id"] == "12"
    assert (rows[3]["user_session"], rows[3]["price"]) == ("a", None)
    for i in (4, 5, 6, 7, 8, 11):
        assert all(rows[i][f] is None for f in EVENT_FIELDS), i
    assert rows[9]["user_session"] == rows[10]["user_session"] == "été"
    # A string that reads like another type stays; a boolean, object or array is NULL.
    assert (rows[12]["user_session"], rows[12]["event_type"], rows[12]["category_id"], rows[12]["event_time"]) == ("true", None, None, None)
    assert rows[12]["price"] == 1.5
    assert (rows[13]["user_session"], rows[13]["event_type"], rows[13]["category_id"]) == ("{not json", "[x", "1250")
    reasons = {r["offset"]: r["reason"] for r in undecodable(df, keep=("offset",)).collect()}
    assert reasons == {4: "malformed", 6: "empty", 7: "null", 8: "malformed", 11: "malformed"}


def test_encode_then_decode_gives_the_rows_back(spark, csv_dir):
    typed = normalize_events(read_event_csv(spark, csv_dir))
    extra = spark.createDataFrame(
        [("t", None, None, "0042", None, 'quote " and é', float("nan")), (None, None, None, None, None, None, None)],
        EVENT_SCHEMA,
    )
    typed = typed.unionByName(extra)
    back = decode_payload(encode_events(typed))

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back.collect()), key=str) == sorted(map(key, typed.collect()), key=str)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [(" a ", "x,y", 'q"q', "é"), ("b", None, "", "z")]
    df = spark.createDataFrame(rows, "user_session string, price string, event_type string, brand string")
    out = str(tmp_path / "out")
    write_csv(df, out)
    back = read_event_csv(spark, out)
    got = {r["user_session"]: (r["price"], r["event_type"]) for r in back.collect()}
    assert got[" a "] == ("x,y", 'q"q')
    assert got["b"][0] is None and got["b"][1] in ("", None)


def test_strict_load_fails_exactly_when_lines_are_quarantined(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_rows.parquet")
    bad = quarantine_malformed(lines)
    assert bad.count() > 0
    with pytest.raises(Exception, match="malformed event fields"):
        normalize_events(lines, strict=True).count()
    clean = lines.where(malformed_fields(lines).isNull())
    assert clean.count() + bad.count() == lines.count()
    assert normalize_events(clean, strict=True).count() == clean.count()


def test_only_one_complete_object_is_a_body(spark):
    event = '{"event_type":"view","price":1.5}'
    good = [event, f" \n{event} ", "{}"]
    bad = [f"{event} xyz", event * 2, f"{event},{event}", f"[{event}]", "1", "null", '"x"', "{'event_type':'view'}", event[:-1], " "]
    df = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(good + bad)], "i int, value binary")
    found = {r["i"]: r["reason"] for r in undecodable(df, keep=("i",)).collect()}
    assert found == {i: "malformed" for i in range(len(good), len(good + bad))}


def test_bare_nan_is_no_json(spark):
    bodies = {
        '{"price":NaN}': True,
        '{"price":-Infinity,"event_type":"view"}': True,
        '{"price":"NaN"}': False,
        '{"event_type":"NaN","price":2}': False,
        '{"event_type":"Infinity","price":INF}': True,
    }
    df = spark.createDataFrame([(b, b.encode()) for b in bodies], "body string, value binary")
    assert {r.body for r in undecodable(df, keep=("body",)).collect()} == {b for b, bad in bodies.items() if bad}
    decoded = {r.body: r.price for r in decode_payload(df, keep=("body",)).collect()}
    assert math.isnan(decoded['{"price":"NaN"}']) and decoded['{"price":NaN}'] is None

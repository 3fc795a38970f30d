from __future__ import annotations

import random

import pytest

from sessionflow.operators import model as m
from sessionflow.operators.split import train_test_split
from sessionflow.schemas import FEATURE_SCHEMA


@pytest.fixture(scope="module")
def features(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        label = int(rng.random() < 0.3)
        views = rng.randint(0, 10) + 3 * label
        rows.append((f"s{i}", views, rng.randint(0, 3) + label, rng.random() * 200 + 50 * label, rng.randint(0, 900), label))
    return spark.createDataFrame(rows, FEATURE_SCHEMA).cache()


@pytest.fixture(scope="module")
def fitted(features):
    train, test = train_test_split(features)
    return m.fit_forest(train), train, test


def test_vector_order(spark):
    one = spark.createDataFrame([("x", 5, 1, 245.5, 320, 1)], FEATURE_SCHEMA)
    assert m.assemble_features(one).first()["features"] == [5.0, 1.0, 245.5, 320.0]


def test_forest_shape_and_predictions(fitted):
    model, _, test = fitted
    trees = m.tree_summary(model).collect()
    assert [t["tree_index"] for t in trees] == list(range(20))
    assert all(t["depth"] <= 5 and t["num_nodes"] >= 1 for t in trees)
    preds = m.holdout_predictions(model, test).collect()
    assert {p["prediction"] for p in preds} <= {0, 1}
    for p in preds:
        assert 0.0 <= p["raw_score"] <= 20.0
        assert p["probability"] == pytest.approx(p["raw_score"] / 20.0)
        assert p["prediction"] == int(p["probability"] > 0.5)


def test_fit_is_repeatable(fitted, features):
    model, train, test = fitted
    again = m.fit_forest(train.repartition(3))
    a = m.score(model, features).withColumnRenamed("predicted_purchase", "a")
    b = m.score(again, features).withColumnRenamed("predicted_purchase", "b")
    assert a.join(b, "user_session").where("a != b").count() == 0


def test_rejected_requests_get_no_prediction(spark, fitted):
    model, _, _ = fitted
    nan = float("nan")
    rows = [(1, 1.0, 0.0, 10.0, 5.0), (2, None, 0.0, 1.0, 1.0), (3, 1.0, nan, 1.0, 1.0), (4, -1.0, 0.5, 1e12, 1e12)]
    req = spark.createDataFrame(rows, "request_id long, view_count double, cart_count double, total_session_value double, session_duration_seconds double")
    got = {r["request_id"]: (r["accepted"], r["predicted_purchase"]) for r in m.score_requests(model, req).collect()}
    assert got[2] == (False, None) and got[3] == (False, None)
    assert got[1][0] and got[4][0] and got[1][1] in (0, 1) and got[4][1] in (0, 1)
    accepted, rejected = m.scoring_input(req, keep=("request_id",))
    assert sorted(r[0] for r in accepted.collect()) == [1, 4] and rejected.count() == 2

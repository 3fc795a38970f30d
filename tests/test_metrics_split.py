from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from sessionflow.operators.split import split_label_gate, train_test_split, with_part


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _bucket(key: str) -> int:
    return int(hashlib.md5(f"42:{key}".encode("utf-8")).hexdigest()[:8], 16) % 100


def test_hash_split_is_by_key(spark):
    keys = [f"k{i}" for i in range(500)] + [" ", "é", "A"]
    df = spark.createDataFrame([(k, i % 2) for i, k in enumerate(keys)], "user_session string, label int")
    train, test = train_test_split(df)
    tr = {r[0] for r in train.select("user_session").collect()}
    te = {r[0] for r in test.select("user_session").collect()}
    assert tr.isdisjoint(te) and tr | te == set(keys)
    assert tr == {k for k in keys if _bucket(k) < 80}
    again = {r[0] for r in train_test_split(df.repartition(7).orderBy(F.rand(1)))[0].select("user_session").collect()}
    assert again == tr
    parts = {r["user_session"]: r["part"] for r in with_part(df).collect()}
    assert all((parts[k] == "train") == (k in tr) for k in keys)

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionflow.llm import mixing
from sessionflow.llm.mixing import mix_sources, mixture_plan
from sessionflow.llm.words import word_count

SCHEMA = "doc_id long, source string, text string, size string, target string"


def brute_targets(sizes: dict, total: float) -> dict:
    """Share by weight; cap at twice the size and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: 2.0 * sizes[s] for s in rest if share[s] > 2 * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 100)
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["a", "a", "a", "a", "b", "C", None, "é"]), "w " * rnd.randint(0, 60), "x", "y") for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixture_plan(docs).collect()
    sizes: dict = {}
    taken: dict = {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    wanted = brute_targets(sizes, 1.5 * sum(sizes.values()))
    assert len(plan) == len(rows) and {r.copies for r in plan} <= {0, 1, 2}
    for r in plan:
        assert abs(r.target - wanted[r.source]) < 1e-6 * wanted[r.source] and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - wanted[s]) < 0.02 * wanted[s] + 60 for s in sizes)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert sorted(map(str, mixture_plan(docs.repartition(7)).collect())) == sorted(map(str, plan))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "a", "", None, None), (1, "a", "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r["size"], r.target) for r in mixture_plan(docs).collect()] == [(0, 0.0)] * 3
    assert mixture_plan(docs.limit(0)).collect() == []


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\tb\n", "a\x0b\x0cb  c", " ", "a b c"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.n for r in df.select("i", word_count(F.col("t")).alias("n")).collect()}
    assert found == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}

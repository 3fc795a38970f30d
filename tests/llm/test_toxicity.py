"""Texts and hostile words here are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

HOSTILE = ["vorkel", "vorkels", "vorkelish", "snarb", "snarby", "glunt"]


def corpus(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choices("aeioulmnrst", k=rnd.randint(2, 5))) for _ in range(rnd.randint(5, 120))]
        toxic = i % 4 == 0
        for _ in range(rnd.randint(2, 12) if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(HOSTILE).upper() + ",")
        rows.append((i, " ".join(words), int(toxic), "extra"))
    return rows


def test_held_out_accuracy_and_order(spark):
    docs = spark.createDataFrame(corpus(1, 800), "doc_id long, text string, toxic int, severity string")
    model = train_toxicity(docs, docs.filter("doc_id < 400").select("doc_id", "toxic"))
    assert len(model.thresholds) > 1 and list(model.thresholds) == sorted(model.thresholds)
    held_out = docs.filter("doc_id >= 400").select("doc_id", F.col("toxic").alias("label"))
    rows = score_toxicity(docs, model).join(held_out, "doc_id").collect()
    assert sum(r.toxic == bool(r.label) for r in rows) >= 0.98 * len(rows)
    assert model.expected_grade(" ".join(HOSTILE)) > model.expected_grade("vorkel " + "lomen " * 9)
    assert drop_toxic(docs, model).columns == docs.columns


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "lomen " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scored) == 4 and not any(r.toxic for r in scored)
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels)).collect() == []

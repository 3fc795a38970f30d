"""All messages here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.llm.chat_format import chain_turns, format_trees, read_loss_texts, read_turns

SCHEMA = "tree_id long, node_id long, parent_id long, role string, text string, score double, at string"


def read(df):
    turns = read_turns(F.col("formatted"))
    loss = read_loss_texts(F.col("formatted"), F.col("loss_spans"))
    rows = df.select("tree_id", "leaf_id", turns.alias("turns"), loss.alias("loss")).collect()
    return {(r.tree_id, r.leaf_id): ([tuple(t) for t in r.turns], r.loss) for r in rows}


def test_best_branches_come_back_as_written(spark):
    rows = [
        (1, 1, None, "user", "Hi <|turn|> \U0001f600", 0.0, "x"),
        (1, 2, 1, "assistant", r"a<\\|end|>b<|<", 1.0, "x"),
        (1, 3, 1, "assistant", "no", 2.0, "x"),
        (1, 4, 2, "user", None, 5.0, "x"),
        (1, 5, 3, None, "why", None, "x"),
        (2, 9, 8, "assistant", "parent missing", 0.0, "x"),
        (None, 1, None, "user", "no tree id", 0.0, "x"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    best = ([("user", rows[0][4]), ("assistant", rows[1][4]), ("user", "")], [rows[1][4]])
    other = ([("user", rows[0][4]), ("assistant", "no"), ("", "why")], ["no"])
    alone = {(2, 9): ([("assistant", "parent missing")], ["parent missing"]), (None, 1): ([("user", "no tree id")], [])}
    assert read(format_trees(df)) == {(1, 4): best, **alone}
    assert read(format_trees(df, branches=2)) == {(1, 4): best, (1, 5): other, **alone}
    assert format_trees(df.limit(0)).collect() == []


def test_long_chain_and_circle(spark):
    turns = spark.range(300).select(
        F.lit(3).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text")
    )
    (found,) = read(format_trees(chain_turns(turns))).values()
    assert [t for _, t in found[0]] == [str(i) for i in range(300)]
    circle = [(1, 1, 2, "user", "a", 0.0, ""), (1, 2, 1, "user", "b", 0.0, "")]
    with pytest.raises(ValueError, match="circle"):
        format_trees(spark.createDataFrame(circle, SCHEMA))

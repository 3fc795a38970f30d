"""Format reply trees as chat conversations.

Self-joins enumerate the paths from each root message to the leaves, doubling
their length each round.  Branches are ranked by the sum of their messages'
scores, and each chosen path becomes one formatted conversation.

A message is written as ``<|turn|>role<|says|>text<|end|>`` and a line feed.
Inside roles and texts a backslash goes between ``<`` and ``|``, one more
where some stand there already, so that no text can hold a mark and reading
gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chain_turns(conversations: DataFrame) -> DataFrame:
    """Reply trees of conversations without branches: each turn answers the one before.

    Takes conv_id, turn, role and text; equal turns are put in order of role
    and text, and a NULL turn comes first.
    """
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.withColumn("node_id", node).select(
        F.col("conv_id").alias("tree_id"),
        "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def rank_paths(messages: DataFrame, stage: Stage) -> DataFrame:
    """Every path from a root to a leaf: tree_id, leaf_id, path (node ids), rank (1 for the best score).

    A message whose parent is missing is a root.  NULL scores count 0; equal
    scores are ranked by leaf_id.  Replies in a circle are an error.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = nodes.select("tree_id", "node_id", F.col("parent_id").alias("above"), F.array("node_id").alias("path"), "score")
    longest = 1
    most = nodes.count()
    while True:
        upper = paths.select(
            F.col("tree_id").alias("in_tree"),
            F.col("node_id").alias("upper_id"),
            F.col("above").alias("further"),
            F.col("path").alias("upper_path"),
            F.col("score").alias("upper_score"),
        )
        joined = paths.join(
            upper, F.col("tree_id").eqNullSafe(F.col("in_tree")) & (F.col("above") == F.col("upper_id")), "left"
        )
        paths = stage.keep(
            joined.select(
                "tree_id",
                "node_id",
                F.col("further").alias("above"),
                F.concat(F.coalesce("upper_path", F.expr("slice(path, 1, 0)")), "path").alias("path"),
                (F.col("score") + F.coalesce("upper_score", F.lit(0.0))).alias("score"),
            ),
            "paths",
        )
        longest *= 2
        if paths.filter("above is not null").isEmpty():
            break
        if longest > 2 * most:
            raise ValueError("some messages answer each other in a circle")
    answered = nodes.filter("parent_id is not null").select(F.col("tree_id").alias("in_tree"), "parent_id").distinct()
    same = F.col("tree_id").eqNullSafe(F.col("in_tree")) & (F.col("node_id") == F.col("parent_id"))
    best = Window.partitionBy("tree_id").orderBy(F.col("score").desc(), "node_id")
    return paths.join(answered, same, "left_anti").select(
        "tree_id", F.col("node_id").alias("leaf_id"), "path", F.row_number().over(best).alias("rank")
    )


def format_trees(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: tree_id, leaf_id, formatted, loss_spans.

    `messages` needs tree_id, node_id (unique in its tree), parent_id, role,
    text and score.  The `branches` best paths of each tree are formatted.
    `loss_spans` are the begins and lengths, in code points, of the texts by
    the role `learn_from`.

    NULL roles and texts are empty.  An empty table gives no rows.
    """
    stage = Stage(messages.sparkSession, "chat-format")
    messages = stage.keep(messages.select("tree_id", "node_id", "parent_id", "role", "text", "score"), "messages")
    chosen = rank_paths(messages, stage).filter(F.col("rank") <= branches)
    steps = chosen.select(
        F.col("tree_id").alias("in_tree"), "leaf_id", F.posexplode("path").alias("at", "step_id")
    )
    said = steps.join(messages, F.col("in_tree").eqNullSafe(F.col("tree_id")) & (F.col("step_id") == F.col("node_id")))
    text = escape(F.coalesce("text", F.lit("")))
    said = said.select("tree_id", "leaf_id", "at", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    said = said.withColumn("piece", F.concat(head, "text", F.lit(END)))
    upto = Window.partitionBy("tree_id", "leaf_id").orderBy("at")
    begin = F.sum(F.char_length("piece")).over(upto) - F.char_length("piece") + F.char_length(head)
    span = F.struct(begin.alias("begin"), F.char_length("text").cast("long").alias("length"))
    said = said.withColumn("span", F.when(F.col("role") == learn_from, span))
    return (
        said.groupBy("tree_id", "leaf_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", "piece", "span"))).alias("said"))
        .select(
            "tree_id",
            "leaf_id",
            F.array_join("said.piece", "").alias("formatted"),
            F.filter("said.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        sides = F.split(piece, r"<\|says\|>")
        text = F.substring_index(sides[1], "<|end|>", 1)
        return F.struct(unescape(sides[0]).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    cut = lambda s: F.substring(formatted, s["begin"].cast("int") + 1, s["length"].cast("int"))
    return F.transform(loss_spans, lambda s: unescape(cut(s)))

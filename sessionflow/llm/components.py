"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """One row per linked node: node, component (its smallest reachable node).

    `links` has two columns of the same type, a and b, in any direction.
    NULLs and links of a node with itself are left out.

    Large-star and small-star steps in turn: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node that it knows,
    until every node hangs on its component's smallest.  The number of links
    never grows, every step is joins and aggregates, and each round is
    written to the stage, so nothing is collected and no lineage builds up.
    """
    links = links.toDF("a", "b").filter("a <> b")
    links = stage.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # larger neighbours of a node hang on the smallest node it knows
        large = (
            both.join(least, F.col("a") == F.col("of"))
            .filter("b > a and b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        # smaller neighbours, and the node itself, do the same
        smallest = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        small = (
            large.join(smallest, F.col("a") == F.col("of"))
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        after = stage.keep(small, "links")
        stage.drop(links)
        links = after
        seen = links.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    heads = links.select("b").distinct()
    return links.unionAll(heads.select("b", "b")).toDF("node", "component")

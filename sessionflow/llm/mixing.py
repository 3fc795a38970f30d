"""Mix sources to target weights by systematic sampling.

Every source gets a target size in words.  A document's expected number of
copies is its source's target over its source's size.  The expected copies
are summed up document by document within the source, one offset per source
is added, and a document is taken once for each whole number that the sum
passes at it.  Documents are summed up in order of size, so the taken words
come near the target and not only the taken documents.

A large source is split into chunks of about `CHUNK_ROWS` documents by a hash
of the id.  Each chunk is ordered on its own and starts from the number of
documents in earlier chunks, so no task orders a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage
from sessionflow.llm.words import word_count

CHUNK_ROWS = 4096
#: Expected copies are whole multiples of 1 / STEPS, so that sums over any number of rows are exact.
STEPS = 1 << 20


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most_copies: int = 2
) -> DataFrame:
    """Target words per source.

    `sizes` has source and size, one row per document.  Sources in code point
    order, NULL last, take the `weights` in turn and share `budget` times all
    words.  A target stops at `most_copies` times its source's size; what is
    left over goes to the other sources by weight.

    Returns source, source_size, source_rows and target.  A source without
    words has target 0.  The only step in one task sees one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
        .withColumn("weight", F.get(shares, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(most_copies))
    )
    # Sources fill up in order of most / weight.  The common level is what remains per weight
    # once the full ones are taken out; it is largest exactly when all full ones are out.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(budget)
    return (
        sources.withColumn("level", (total - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            "source_rows",
            F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _chunk(seed: int) -> Column:
    chunks = F.ceil(F.col("source_rows") / CHUNK_ROWS)
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), chunks)


def count_copies(rows: DataFrame, sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and copies to `rows`.

    `rows` and `sizes` hold the same documents with doc_id, source and size;
    `rows` may carry more columns.  Reruns with the same seed agree.
    """
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(STEPS))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.select(
        F.col("source").alias("of"),
        "source_rows",
        "source_size",
        "target",
        F.round(rate * STEPS).cast("long").alias("rate"),
        offset.alias("offset"),
    )

    def planned(df: DataFrame) -> DataFrame:
        return df.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("chunk", _chunk(seed))

    earlier = Window.partitionBy("in_source").orderBy("in_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        planned(sizes)
        .groupBy(F.col("source").alias("in_source"), F.col("chunk").alias("in_chunk"))
        .agg(F.count(F.lit(1)).alias("chunk_rows"))
        .withColumn("before", F.coalesce(F.sum("chunk_rows").over(earlier), F.lit(0)))
    )
    within = Window.partitionBy("source", "chunk").orderBy("size", "doc_id")
    rank = F.col("before") + F.row_number().over(within)
    passed = lambda n: F.floor((n * F.col("rate") + F.col("offset")) / STEPS)
    placed = planned(rows).join(
        chunks,
        F.col("source").eqNullSafe(F.col("in_source")) & (F.col("chunk") == F.col("in_chunk")),
    )
    return (
        placed.withColumn("rank", rank)
        .withColumn("copies", passed(F.col("rank")) - passed(F.col("rank") - 1))
        .drop("of", "source_rows", "rate", "offset", "chunk", "in_source", "in_chunk", "chunk_rows", "before", "rank")
    )


def mixture_plan(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """What the mixture takes of each document: doc_id, source, size, source_size, target, copies.

    `docs` needs doc_id, source and text; `shares` are those of
    `source_targets`.  NULL text has size 0, NULL ids and sources are values
    like any other, repeated rows are documents of their own, and an empty
    table gives an empty plan.
    """
    sizes = Stage(docs.sparkSession, "mixing").keep(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes"
    )
    return count_copies(sizes, sizes, source_targets(sizes, **shares), seed)


def mix_sources(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixture itself: each document as many times as `mixture_plan` takes it, all columns kept."""
    sizes = Stage(docs.sparkSession, "mixing").keep(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes"
    )
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    taken = count_copies(rows, sizes, source_targets(sizes, **shares), seed)
    copies = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return taken.filter("copies > 0").select("doc", F.explode(copies)).select("doc.*")

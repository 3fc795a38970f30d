"""Find and remove benchmark passages in training documents.

Every occurrence of a window of benchmark words holds a shorter run of words
that begins at one of the document's evenly spaced positions.  The runs at
these positions are looked up in a hash table of all such runs in the
benchmark, which every task gets.  Only documents with a hit are then scanned
window by window, and the words of each window are compared before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage
from sessionflow.llm.words import lower_ascii

#: Everything in ASCII but digits and small letters separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows up to this number are sent to every task; Spark joins more of them as it sees fit.
MOST_BROADCAST = 1_000_000
#: Hash under which each document finds itself, so that one without hits stays in the result.
ITSELF = 0


def _words(text: Column) -> Column:
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATOR), lambda w: w != "")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """length, window_words, and the items that hold the window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    return (
        items.withColumn("start", start)
        .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window_words"))
        .groupBy("length", "window_words")
        .agg(F.collect_set("item").alias("items"))
    )


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, hits, items.

    `docs` needs doc_id and text, `benchmark` item_id and text.  A window is
    `window` words of an item in a row, or all words of a shorter item.
    `hits` holds the numbers, from 0, of the document's words inside any
    occurrence of a window; `items` the ids of the items concerned, as sorted
    strings.

    NULL texts have no words.  An item without an id causes hits and is not
    listed.  Repeated rows give a row each; empty tables are allowed.
    """
    windows = _benchmark_windows(benchmark, window)
    found = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most `window` rows
    small = sum(found.values()) <= MOST_BROADCAST
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    split = lambda df: df.select("doc_id", "text_hash", _words(F.col("text")).alias("words"))
    suspects = _suspects(split(texts), windows, min(found, default=1), small)
    suspects = Stage(docs.sparkSession, "decontamination").keep(suspects, "suspects")

    keys = suspects.filter("suspect").select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    hits = _scan(split(texts.join(keys, same, "left_semi")), F.broadcast(windows) if small else windows, sorted(found))
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    return suspects.join(hits, same, "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("hits", none[0]).alias("hits"),
        F.coalesce("items", none[1]).alias("items"),
    )


def _suspects(texts: DataFrame, windows: DataFrame, shortest: int, small: bool) -> DataFrame:
    """Every document with its number of words and whether it may hold a window.

    Runs of `run` words, one every `step` words: a window of `shortest` words
    or more, wherever it lies, holds a whole one.
    """
    run = max(1, shortest // 2)
    step = shortest - run + 1
    starts = F.explode(F.sequence(F.lit(1), F.col("length") - run + 1))
    runs = windows.select("window_words", starts.alias("start"))
    runs = runs.select(F.xxhash64(F.slice("window_words", F.col("start"), run)).alias("known")).distinct()
    runs = runs.unionAll(texts.sparkSession.range(1).select(F.lit(ITSELF).cast("long")))
    own = F.array(F.lit(ITSELF).cast("long"))
    at = F.sequence(F.lit(1), F.size("words") - run + 1, F.lit(step))
    hashes = F.concat(own, F.transform(at, lambda i: F.xxhash64(F.slice("words", i, run))))
    looked_up = texts.select(
        "doc_id",
        "text_hash",
        F.size("words").alias("n_words"),
        F.when(F.size("words") >= run, hashes).otherwise(own).alias("hashes"),
    )
    # outer, as Spark derives a filter from a plain explode that would split the text anew for every run
    looked_up = looked_up.select("doc_id", "text_hash", "n_words", F.explode_outer("hashes").alias("hash"))
    itself = F.col("known") == ITSELF
    return (
        looked_up.join(F.broadcast(runs) if small else runs, F.col("hash") == F.col("known"))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(F.count_if(itself).alias("rows"), F.bool_or(~itself).alias("suspect"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .select("doc_id", "text_hash", "n_words", "suspect")
    )


def _scan(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Numbers of the words inside windows, and the windows' items, per document with any."""
    # for each length a window per word, NULL where no whole one begins
    def windows_of(length: int) -> Column:
        whole = F.size("words") - (length - 1)
        return F.transform(
            F.sequence(F.lit(1), F.size("words")), lambda i: F.when(i <= whole, F.slice("words", i, length))
        )

    every = F.concat(F.array().cast("array<array<string>>"), *[windows_of(n) for n in lengths])
    looked_up = texts.select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), every.alias("every")
    )
    looked_up = looked_up.select("doc_id", "text_hash", "n_words", F.posexplode_outer("every").alias("at", "own_words"))
    start = F.col("at") % F.col("n_words")
    return (
        looked_up.join(windows, F.col("own_words") == F.col("window_words"))
        .select(
            F.col("doc_id").alias("of_doc"),
            F.col("text_hash").alias("of_text"),
            F.sequence(start, start + F.col("length") - 1).alias("hit"),
            "items",
        )
        .groupBy("of_doc", "of_text")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("hit"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, least: int = 1) -> DataFrame:
    """The documents in which no window of the benchmark occurs.

    Items of fewer than `least` words are left out, as clean documents may hold all their words.
    """
    benchmark = benchmark.filter(F.size(_words(F.col("text"))) >= least)
    hit = find_benchmark_words(docs, benchmark, window).filter(F.size("hits") > 0)
    gone = hit.select("doc_id").distinct().alias("hit")
    return docs.alias("kept").join(gone, F.col("kept.doc_id").eqNullSafe(F.col("hit.doc_id")), "left_anti")

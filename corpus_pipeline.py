"""From raw documents to token files: the stages that a training corpus passes, in order.

Each stage takes what its predecessor kept, as a table, and returns what it
keeps.  `run` writes every stage's documents to the shared folder before the
next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm.decontamination import remove_contaminated
from sessionflow.llm.jaccard_join import one_per_group
from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.queries import tokenize_documents
from sessionflow.llm.staging import Stage
from sessionflow.llm.toxicity import drop_toxic, train_toxicity
from sessionflow.session import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model of the labelled ones finds toxic."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs, words=5, percent=75)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), window=10, least=10)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mix_sources(docs, weights=(5, 2, 1), budget=1.5, most_copies=2)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return tokenize_documents(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_copies),
    ("benchmark", without_benchmark),
    ("mixture", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass the documents of a data folder through all stages."""
    stage = Stage(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES:
        docs = stage.keep(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to the tables of a data folder, each with a digest of its results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.decontamination import find_benchmark_words
from sessionflow.llm.jaccard_join import link_documents
from sessionflow.llm.main_text import extract_main_text
from sessionflow.llm.mixing import mixture_plan
from sessionflow.llm.pseudonyms import pseudonymize
from sessionflow.llm.repeats import remove_repeats
from sessionflow.llm.secrets import find_secrets
from sessionflow.llm.staging import Stage
from sessionflow.llm.token_files import read_token_files, write_token_files
from sessionflow.llm.toxicity import score_toxicity, train_toxicity
from sessionflow.llm.whitening import whiten
from sessionflow.session import table_path

TOKENIZER = "word_bpe_49k.json"
#: Id written after each document.
END_ID = 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return link_documents(_table(spark, sf_dir, "documents"), words=5, percent=75)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, sf_dir, "pages"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture of one and a half corpora takes."""
    plan = mixture_plan(_table(spark, sf_dir, "documents"), weights=(5, 2, 1), budget=1.5, most_copies=2)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc_id", "source", "size", "source_size", "target", taken)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected severity of every document, by a model of the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, _table(spark, sf_dir, "labels")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = find_benchmark_words(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    base = F.filter("secrets", lambda s: s["kind"] != "checked")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def private_documents(spark: SparkSession, sf_dir: str, key: str = "change-me") -> DataFrame:
    """Every document with pseudonyms in place of personal data; pass a secret key of your own."""
    return pseudonymize(_table(spark, sf_dir, "documents"), key).select("doc_id", "text", "n_private")


def tokenize_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token files of `docs` and list the documents in them as read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = Stage(spark, "token-files").path("ids")
    write_token_files(docs, path, tokenizer, END_ID, by_word=True)
    return read_token_files(spark, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenize_documents(spark, _table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    kept = remove_repeats(_table(spark, sf_dir, "documents"), words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(_table(spark, sf_dir, "embeddings"), components=4)

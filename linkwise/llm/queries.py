"""The corpus operators applied to the whole tables of a folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page or piece. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.llm import (
    decontaminate, filter_audit, importance, packing, passages, personal_data, quality, secrets, similarity_join, token_counts,
    token_store, toxicity, warc)
from linkwise.llm.encoding import TextEncoder
from linkwise.llm.store import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, plain ones and those below layers of encoding."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"))


def word_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the lower-case word model."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                     _tokenizer("word_bpe_49k.json", tokenizer_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, ratios and the verdict of the default rules for every document."""
    return quality.score_quality(_table(spark, data_dir, "documents"))


def token_archive(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as compressed token blocks and return its index as read back from them."""
    file = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    path, size = fresh_dir(spark, "tokens"), TextEncoder(file).vocab_size
    token_store.write_tokens(_table(spark, data_dir, "documents"), file, path, size)
    return token_store.read_index(spark, path, size)


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files and return their index as read back from them."""
    path = fresh_dir(spark, "warc")
    warc.write_warc(_table(spark, data_dir, "pages"), path)
    return warc.read_index(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a network trained on the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    net = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), net).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose three-word shingles agree to at least 90 %, grouped by the smallest identifier."""
    return similarity_join.similar_documents(_table(spark, data_dir, "documents"), n=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or with a few edits."""
    return decontaminate.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    return passages.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove at every step of all their orders, by language."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document and the words that reveal it."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark texts."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

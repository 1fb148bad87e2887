"""From raw documents to packed training sequences.

Stages run in order, each on all rows that the one before kept:

1. ``toxicity`` drops documents that a trained network scores as toxic.
2. ``near_duplicates`` keeps one document of each group of similar ones.
3. ``benchmark`` drops documents that contain an evaluation item.
4. ``secrets`` masks credentials in the texts.
5. ``packing`` places the tokens of all documents in sequences of 2,048.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.llm import decontaminate, packing, secrets, similarity_join, toxicity
from linkwise.llm.store import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the score at which texts count as toxic; the network learns from the ``labels`` table."""
    net = toxicity.fit(spark.read.parquet(f"{data_dir}/documents.parquet"),
                       spark.read.parquet(f"{data_dir}/labels.parquet"))
    own = _free_name(docs)
    kept = toxicity.score_toxicity(docs.withColumnRenamed("score", own), net).where(F.col("score") < toxicity.REJECT)
    return kept.drop("score").withColumnRenamed(own, "score").select(docs.columns)


def _free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have: longer than any of its own."""
    return "_" * (1 + max(map(len, docs.columns)))


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of that column; identifiers may be missing or repeat.

    The number is the row's place in its file, so it stays the same whenever
    the texts are read again. Only what isn't a file yet is written first.
    """
    key = _free_name(docs)
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = written(docs, "rows")
    rows = docs.select("*", F.col("_metadata.row_index").alias(key), F.col("_metadata.file_path").alias(key + "f"))
    files = [r[0] for r in rows.select(key + "f").distinct().collect()]
    numbers = docs.sparkSession.createDataFrame([(i << 40, f) for i, f in enumerate(sorted(files))], f"{key}n long, {key}f string")
    numbered = rows.join(F.broadcast(numbers), key + "f")
    return numbered.select(*docs.columns, (F.col(key) + F.col(key + "n")).alias(key)), key


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of texts whose five-word shingles agree to 80 % or more: the smallest ``doc_id``.

    Documents without words stay.
    """
    rows, key = _with_row_key(docs)
    groups = written(similarity_join.similar_documents(rows, id_col=key).where("n_shingles > 0")
                     .select(F.col("doc_id").alias(key), "component_id"), "similar-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(first).select(F.col(f"first.{key}"))
    gone = groups.join(kept, key, "left_anti").select(key)
    return rows.join(gone, key, "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    rows, key = _with_row_key(docs)
    found = decontaminate.find_items(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=key)
    leaks = written(found.select(F.col("doc_id").alias(key)).distinct(), "leaking-documents")
    return rows.join(leaks, key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret replaced by its kind."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their sequence and place in it."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs

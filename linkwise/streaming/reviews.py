"""Continuous ingestion of arriving reviews with Structured Streaming.

A job over a review table first lands the input files that it hasn't seen
(:func:`land_reviews`), then drains them through a stream whose checkpoint and
tables stay in one folder per input. A later call goes on from there, so it
reads new files only.

Repeats are recognised in the streaming state store: an aggregation keyed by
(user_id, product_id, rating, MD5 of text) keeps each key's smallest stored
position (files may land out of order) and the batches that brought it. Texts
aren't kept in state; a micro-batch fetches those of its new keys from the
landed files by position.

Each micro-batch writes only under folders named by its epoch, so a batch
replayed after a crash overwrites its own output, and the state store and the
query's checkpoint resume from the last committed epoch: nothing is lost or
counted twice. The tables:
- ``clean``: one row per distinct (user_id, product_id, rating, text) with the
  stored position of its first arrival (smallest over the epochs);
- ``counts``: per epoch, the new keys per user and per product; a side's
  count is the sum over epochs;
- ``edges``: per (user_id, product_id), the rating and text of the pair's
  last clean row in stored order and the number of distinct clean rows. A run
  ends by merging what it brought into the buckets of pairs that it touched.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators.prepare import REVIEW_KEY
from linkwise.session import checkpoint_dir, workspace_dir
from linkwise.sources.files import read_reviews, store_table
from linkwise.sources.schemas import REVIEW_SCHEMA

CLEAN_SCHEMA = "user_id string, product_id string, rating double, text string, first_seq bigint, is_new boolean, epoch bigint"
EDGE_SCHEMA = ("user_id string, product_id string, rating double, text string, n_reviews bigint, last_seq bigint, "
               "version bigint, bucket int")
COUNT_SCHEMA = "side string, id string, n bigint"
INPUT_SCHEMA = "path string, length bigint, modificationTime timestamp, n_rows bigint"
PAIR = ["user_id", "product_id"]
# Bytes of new files that one micro-batch takes.
BATCH_BYTES = 16 << 30
# Parts of the edge table; a merge rewrites those with new rows.
EDGE_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by epoch, empty if no epoch has been written."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


# ---------------------------------------------------------------- clean table, edges and counts

def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean review table: one row per key, first_seq the smallest arrival position."""
    return (read_epochs(spark, f"{table_dir}/clean", CLEAN_SCHEMA)
            .groupBy(*REVIEW_KEY).agg(F.min("first_seq").alias("first_seq")))


def merge_edges(clean: DataFrame) -> DataFrame:
    """Per pair: rating and text of its last clean row in stored order, its number of clean rows and the last position."""
    return clean.groupBy(*PAIR).agg(
        F.max_by(F.struct("rating", "text"), "first_seq").alias("v"),
        F.count(F.lit(1)).alias("n_reviews"), F.max("first_seq").alias("last_seq")).select(
        *PAIR, "v.rating", "v.text", "n_reviews", "last_seq")


def _stored_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of every bucket of the edge table."""
    every = read_epochs(spark, f"{table_dir}/edges", EDGE_SCHEMA)
    newest = every.groupBy("bucket").agg(F.max("version").alias("version"))
    return every.join(F.broadcast(newest), ["bucket", "version"])


def read_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """The edge table as of the last merge."""
    return _stored_edges(spark, table_dir).select(*PAIR, "rating", "text", "n_reviews")


def store_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the epochs since the last merge into the edge table, and read it.

    New rows are added to the stored edge of their pair. Only where a known
    row turned up at an earlier position (files landed out of order) is the
    pair's edge made anew from all its clean rows. Buckets without new rows stay as they are.
    """
    clean = read_epochs(spark, f"{table_dir}/clean", CLEAN_SCHEMA)
    merged = read_epochs(spark, f"{table_dir}/edges", EDGE_SCHEMA).agg(F.max("version")).first()[0]
    fresh = clean.where(F.col("epoch") > (-1 if merged is None else merged))
    version = fresh.agg(F.max("epoch")).first()[0]
    if version is None:
        return read_edges(spark, table_dir)
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(EDGE_BUCKETS)).cast("int")
    touched = [r[0] for r in fresh.select(bucket.alias("bucket")).distinct().collect()]
    moved = fresh.where(~F.col("is_new")).select(*PAIR).distinct()
    before = _stored_edges(spark, table_dir).where(F.col("bucket").isin(touched)).select(*PAIR, "rating", "text", "n_reviews", "last_seq")
    added = (before.unionByName(merge_edges(fresh.where("is_new"))).groupBy(*PAIR)
             .agg(F.max_by(F.struct("rating", "text"), "last_seq").alias("v"), F.sum("n_reviews").alias("n_reviews"),
                  F.max("last_seq").alias("last_seq")).select(*PAIR, "v.rating", "v.text", "n_reviews", "last_seq"))
    redone = merge_edges(read_clean(spark, table_dir).join(moved, PAIR, "left_semi"))
    (added.join(moved, PAIR, "left_anti").unionByName(redone).withColumn("bucket", bucket).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/edges/version={version}"))
    return read_edges(spark, table_dir)


def read_counts(spark: SparkSession, table_dir: str, min_user: int = 60, min_product: int = 1200) -> DataFrame:
    """Number of clean rows per user and per product, and whether it reaches the side's threshold."""
    c = (read_epochs(spark, f"{table_dir}/counts", COUNT_SCHEMA + ", epoch bigint")
         .groupBy("side", "id").agg(F.sum("n").alias("n")))
    thr = F.when(F.col("side") == "user", F.lit(min_user)).otherwise(F.lit(min_product))
    return c.select("side", "id", "n", (F.col("n") >= thr).alias("active"))


def write_epoch(arrivals: DataFrame, epoch: int, source_dir: str, table_dir: str, counts: bool) -> None:
    """Write one micro-batch's new keys and count increments (idempotent for a given epoch).

    ``arrivals`` holds every key with rows in the batch. Keys whose smallest
    position came with this batch are stored first, so the stateful plan runs
    once; their texts are then read from the landed files by position.
    """
    spark = arrivals.sparkSession
    keys = store_table(
        arrivals.where(F.col("first.batch") == F.col("last_batch"))
        .select(*PAIR, "rating", F.col("first.seq").alias("first_seq"), (F.col("first_batch") == F.col("last_batch")).alias("is_new")),
        f"{table_dir}/keys/epoch={epoch}")
    low, high = keys.agg(F.min("first_seq"), F.max("first_seq")).first()
    texts = (_landed(spark.read, source_dir).where(F.col("seq").between(low or 0, -1 if high is None else high))
             .select(F.col("seq").alias("first_seq"), "text").dropDuplicates(["first_seq"]))
    keys.join(texts, "first_seq").select(*REVIEW_KEY, "first_seq", "is_new").write.mode("overwrite").parquet(
        f"{table_dir}/clean/epoch={epoch}")
    if counts:
        sides = keys.where("is_new").select(F.explode(F.array(
            F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")),
            F.struct(F.lit("product").alias("side"), F.col("product_id").alias("id")))).alias("s")).select("s.*")
        (sides.groupBy("side", "id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{table_dir}/counts/epoch={epoch}"))


# ---------------------------------------------------------------- streams

def _landed(reader, source_dir: str) -> DataFrame:
    return reader.schema(REVIEW_SCHEMA).option("recursiveFileLookup", True).parquet(source_dir)


def complete_reviews(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed reviews that have a user, a product, a rating and a text.

    A micro-batch takes files of about ``BATCH_BYTES`` together, or ``files_per_batch`` files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return _landed(spark.readStream.option(*limit), source_dir).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("rating").isNotNull() & ~F.isnan("rating") & F.col("text").isNotNull())


def start_stream(rows: DataFrame, mode: str, write, checkpoint: str, available_now: bool = True):
    """Start a stream that hands each micro-batch to ``write(batch, epoch)``; with ``available_now`` it stops when drained."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_review_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, counts: bool = False, available_now: bool = True):
    """Start the stream that fills the clean table and, with ``counts``, the running counts.

    In update mode each micro-batch emits only the keys that it touched.
    """
    arrivals = (complete_reviews(spark, source_dir, files_per_batch)
                .select(*PAIR, "rating", F.unhex(F.md5("text")).alias("text_md5"), "seq", F.current_timestamp().alias("batch"))
                .groupBy(*PAIR, "rating", "text_md5")
                .agg(F.min(F.struct("seq", "batch")).alias("first"),
                     F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")))
    return start_stream(arrivals, "update", lambda df, epoch: write_epoch(df, epoch, source_dir, table_dir, counts),
                        checkpoint, available_now)


# ---------------------------------------------------------------- landing of new input files

def stage_reviews(reviews: DataFrame, folder: str, rows_per_file: int) -> int:
    """Write typed reviews as files of at most ``rows_per_file`` rows in stored order; returns the number of rows.

    Rows are range-partitioned on their position across as many tasks as
    there are files to write, so no task handles the whole table.
    """
    n = reviews.count()
    n_files = max(1, -(-n // rows_per_file))
    store_table(reviews.repartitionByRange(n_files, "seq").sortWithinPartitions("seq"), folder, rows_per_file)
    return n


def land_reviews(spark: SparkSession, path: str, root: str, rows_per_file: int = 1_000_000) -> str:
    """Land the files of the review table ``path`` that aren't under ``root`` yet; returns the folder of this input.

    The folder holds ``arrivals`` (typed reviews) and ``inputs`` (the files
    they came from). Positions go on from those of earlier landings. If a landed file
    was changed or removed since, earlier results no longer hold and a new folder begins.
    A landing that stopped half way is repeated with the same positions, which the streams count once.
    """
    now = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
           .load(path).select("path", "length", "modificationTime"))
    generation = 0
    while True:
        folder = f"{root}/{generation}"
        known = read_epochs(spark, f"{folder}/inputs", INPUT_SCHEMA)
        if known.join(now, now.columns, "left_anti").isEmpty():
            break
        generation += 1
    new = [r.path for r in now.join(known, now.columns, "left_anti").collect()]
    if new:
        start = known.agg(F.sum("n_rows")).first()[0] or 0
        reviews = read_reviews(spark, sorted(new), "parquet").withColumn("seq", F.col("seq") + start)
        n = stage_reviews(reviews, f"{folder}/arrivals/{start:020d}-{len(new)}", rows_per_file)
        # The total stands with one of the files: only the sum is used.
        (now.where(F.col("path").isin(new)).withColumn("n_rows", F.when(F.col("path") == new[0], n).otherwise(0).cast("long"))
         .coalesce(1).write.mode("append").parquet(f"{folder}/inputs"))
    return folder


def input_folder(spark: SparkSession, data_dir: str, rows_per_file: int) -> str:
    """The lasting folder of the streams over one review table, with all its files landed."""
    checkpoint_dir(spark)
    path = f"{data_dir.rstrip('/')}/reviews.parquet"
    root = workspace_dir(spark, "streams", hashlib.md5(path.encode()).hexdigest()[:12])
    return land_reviews(spark, path, root, rows_per_file)


def _run(spark: SparkSession, data_dir: str, rows_per_file: int, files_per_batch: int | None) -> str:
    """Bring the review tables up to date; returns their folder. All three review jobs share one stream."""
    folder = input_folder(spark, data_dir, rows_per_file)
    start_review_stream(spark, f"{folder}/arrivals", f"{folder}/reviews/tables", f"{folder}/reviews/checkpoint",
                        files_per_batch, counts=True).awaitTermination()
    return f"{folder}/reviews/tables"


def review_stream_ingest_job(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000, files_per_batch: int | None = None):
    """Stream new reviews into the clean table: each distinct complete review with its first position."""
    return read_clean(spark, _run(spark, data_dir, rows_per_file, files_per_batch))


def edge_upsert_stream_job(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000, files_per_batch: int | None = None):
    """Stream new reviews into the edge table: per pair its last review and the number of distinct ones."""
    return store_edges(spark, _run(spark, data_dir, rows_per_file, files_per_batch))


def activity_counts_stream_job(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000,
                               files_per_batch: int | None = None, min_user: int = 60, min_product: int = 1200):
    """Stream new reviews into running counts per user and product, with those that reach the thresholds."""
    return read_counts(spark, _run(spark, data_dir, rows_per_file, files_per_batch), min_user, min_product)

"""Weekly charts of the most reviewed products, kept current while reviews arrive.

The state store holds each (week, product, user) that was seen, so repeated
reviews and restarts count nobody twice. A micro-batch stores how many new
reviewers it brought per week and product, then writes the charts of the weeks that
it touched anew, late ones included. The chart of a week is its newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwise.streaming.reviews import complete_reviews, input_folder, read_epochs, start_stream

REVIEWER_SCHEMA = "week date, product_id string, reviewers bigint, epoch bigint"
CHART_SCHEMA = "week date, rank int, product_id string, reviewers bigint, epoch bigint"


def week_of(time):
    """Monday of the timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    # Day 4 of the epoch was a Monday.
    return F.date_from_unix_date(day - F.pmod(day - 4, F.lit(7)))


def write_charts(new: DataFrame, epoch: int, table_dir: str, k: int) -> None:
    """Store a micro-batch's new (week, product_id, user_id) as counts, and the charts of its weeks."""
    spark = new.sparkSession
    (new.groupBy("week", "product_id").agg(F.count(F.lit(1)).alias("reviewers")).sort("week")
     .write.mode("overwrite").parquet(f"{table_dir}/reviewers/epoch={epoch}"))
    counts = read_epochs(spark, f"{table_dir}/reviewers", REVIEWER_SCHEMA).where(F.col("epoch") <= epoch)
    weeks = counts.where(F.col("epoch") == epoch).select("week").distinct()
    totals = (counts.join(F.broadcast(weeks), "week").groupBy("week", "product_id")
              .agg(F.sum("reviewers").alias("reviewers")))
    order = Window.partitionBy("week").orderBy(F.desc("reviewers"), "product_id")
    (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
     .select("week", "rank", "product_id", "reviewers").write.mode("overwrite").parquet(f"{table_dir}/charts/epoch={epoch}"))


def read_charts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current chart of every week: week, rank, product_id, reviewers."""
    every = read_epochs(spark, f"{table_dir}/charts", CHART_SCHEMA)
    newest = every.groupBy("week").agg(F.max("epoch").alias("epoch"))
    return every.join(F.broadcast(newest), ["week", "epoch"]).select("week", "rank", "product_id", "reviewers")


def start_chart_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, k: int = 10,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream that keeps the charts; reviews without a time are left out."""
    keys = (complete_reviews(spark, source_dir, files_per_batch).where(F.col("event_time").isNotNull())
            .select(week_of(F.col("event_time")).alias("week"), "product_id", "user_id")
            .dropDuplicates(["week", "product_id", "user_id"]))
    return start_stream(keys, "append", lambda df, epoch: write_charts(df, epoch, table_dir, k), checkpoint, available_now)


def weekly_chart_stream_job(spark: SparkSession, data_dir: str, k: int = 10, rows_per_file: int = 1_000_000,
                            files_per_batch: int | None = None):
    """Stream new reviews into the weekly charts: per week the ``k`` products with most reviewers."""
    folder = input_folder(spark, data_dir, rows_per_file)
    tables = f"{folder}/charts-{k}/tables"
    start_chart_stream(spark, f"{folder}/arrivals", tables, f"{folder}/charts-{k}/checkpoint", k,
                       files_per_batch).awaitTermination()
    return read_charts(spark, tables)

"""Review streams: the final tables equal the batch results, whatever the arrival
order of files and across a stop and restart on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows
from linkwise.operators.prepare import REVIEW_KEY, clean_reviews
from linkwise.plans.pipeline import table_path
from linkwise.sources.files import read_reviews
from linkwise.streaming import charts as C
from linkwise.streaming import reviews as S


@pytest.fixture(scope="module")
def streamed(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="linkwise-stream-")
    staged = os.path.join(root, "staged")
    S.stage_reviews(read_reviews(spark, table_path(odd_dir, "reviews")), staged, 800)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    assert len(parts) >= 6
    source = os.path.join(root, "source")
    os.makedirs(source)
    tables, ckpt = os.path.join(root, "tables"), os.path.join(root, "checkpoint")
    # later files land first; the run stops half way and restarts on the same checkpoint
    arrivals = list(reversed(parts))
    half = len(arrivals) // 2
    for batch in (arrivals[:half], arrivals[half:]):
        for f in batch:
            shutil.copy(os.path.join(staged, f), os.path.join(source, f))
        S.start_review_stream(spark, source, tables, ckpt, files_per_batch=2, counts=True).awaitTermination()
        # the second merge meets stored edges and reviews that turn up at an earlier position
        S.store_edges(spark, tables)
    return tables


@pytest.fixture(scope="module")
def batch_clean(spark, odd_dir):
    return clean_reviews(read_reviews(spark, table_path(odd_dir, "reviews"))).cache()


def test_clean_table_equals_batch(spark, streamed, batch_clean):
    got = S.read_clean(spark, streamed).collect()
    assert normalized_rows(got) == normalized_rows(batch_clean.select(*REVIEW_KEY, "first_seq").collect())


def test_edges_equal_batch(spark, streamed, batch_clean):
    expected = batch_clean.groupBy("user_id", "product_id").agg(
        F.max_by(F.struct("rating", "text"), "first_seq").alias("v"), F.count(F.lit(1)).alias("n")).select(
        "user_id", "product_id", "v.rating", "v.text", "n")
    got = S.read_edges(spark, streamed).collect()
    assert normalized_rows(got) == normalized_rows(expected.collect())
    again = S.store_edges(spark, streamed).collect()
    assert normalized_rows(again) == normalized_rows(got)


def test_counts_equal_batch(spark, streamed, batch_clean):
    users = batch_clean.groupBy(F.col("user_id").alias("id")).count().select(F.lit("user"), "id", "count")
    prods = batch_clean.groupBy(F.col("product_id").alias("id")).count().select(F.lit("product"), "id", "count")
    expected = [(s, i, n, n >= (3 if s == "user" else 40)) for s, i, n in users.unionAll(prods).collect()]
    got = S.read_counts(spark, streamed, min_user=3, min_product=40).collect()
    assert normalized_rows(got) == normalized_rows(expected)


@pytest.fixture(scope="module")
def growing(spark, odd_dir):
    """A review table of three files; the last one arrives after the first calls of the jobs."""
    root = tempfile.mkdtemp(prefix="linkwise-growing-")
    raw = spark.read.parquet(table_path(odd_dir, "reviews"))
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=5)):
        part.coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
    table = table_path(root, "reviews")
    os.makedirs(table)

    def arrive(i: int) -> None:
        source = os.path.join(root, f"part{i}")
        file = next(f for f in os.listdir(source) if f.endswith(".parquet"))
        shutil.copy(os.path.join(source, file), os.path.join(table, f"{i}.parquet"))

    arrive(0)
    arrive(1)
    before = {f.__name__: f(spark, root, rows_per_file=1000).collect() for f in (S.edge_upsert_stream_job, C.weekly_chart_stream_job)}
    assert all(before.values())
    arrive(2)
    return root


def test_later_call_reads_new_files_only(spark, growing):
    got = S.review_stream_ingest_job(spark, growing, rows_per_file=1000)
    clean = clean_reviews(read_reviews(spark, table_path(growing, "reviews"))).select(*REVIEW_KEY, "first_seq").cache()
    assert normalized_rows(got.collect()) == normalized_rows(clean.collect())
    edges = S.edge_upsert_stream_job(spark, growing)
    assert normalized_rows(edges.collect()) == normalized_rows(S.merge_edges(clean).drop("last_seq").collect())
    folder = S.input_folder(spark, growing, 1000).removeprefix("file:")
    assert len(os.listdir(os.path.join(folder, "arrivals"))) == 2
    epochs = os.listdir(os.path.join(folder, "reviews", "tables", "clean"))
    S.activity_counts_stream_job(spark, growing)
    assert os.listdir(os.path.join(folder, "reviews", "tables", "clean")) == epochs


def plain_charts(rows, k: int) -> list[tuple]:
    seen = {(r.event_time.date() - dt.timedelta(days=r.event_time.weekday()), r.product_id, r.user_id) for r in rows
            if None not in (r.user_id, r.product_id, r.rating, r.text, r.event_time) and not math.isnan(r.rating)}
    weeks: dict = {}
    for (week, product), n in Counter((w, p) for w, p, _ in seen).items():
        weeks.setdefault(week, []).append((-n, product))
    return [(week, i + 1, p, -n) for week, found in weeks.items() for i, (n, p) in enumerate(sorted(found)[:k])]


def test_weekly_charts_are_corrected_by_late_reviews(spark, growing):
    got = C.weekly_chart_stream_job(spark, growing)
    rows = read_reviews(spark, table_path(growing, "reviews")).collect()
    assert normalized_rows(got.collect()) == normalized_rows(plain_charts(rows, 10))


def test_changed_input_starts_anew(spark, growing):
    os.utime(os.path.join(table_path(growing, "reviews"), "0.parquet"), (1_000_000_000, 1_000_000_000))
    got = S.review_stream_ingest_job(spark, growing)
    assert got.count() == clean_reviews(read_reviews(spark, table_path(growing, "reviews"))).count()
    assert S.input_folder(spark, growing, 1000).endswith("/1")

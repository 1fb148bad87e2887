"""Reports against the tables they avoid building, and the stages that jobs share."""

from __future__ import annotations

from conftest import normalized_rows
from linkwise.operators import profile as D
from linkwise.plans import jobs
from linkwise.streaming import reviews as S

def test_pair_reports_equal_those_of_the_whole_pair_table(spark):
    nodes = spark.createDataFrame([(c,) for c in "ABCDE"], "id string").coalesce(1)
    proj = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("C", "E")], "src string, dst string").coalesce(1)
    # C is linked to every other product, so no pair holds it.
    pairs = spark.createDataFrame([("A", "D", 0.5), ("A", "E", 0.0), ("B", "D", 0.25), ("B", "E", 0.0), ("D", "E", 1.0)],
                                  "product_u string, product_v string, jaccard double").coalesce(1)
    assert normalized_rows(D.non_adjacent_degrees(nodes, proj).collect()) == normalized_rows(
        D.pair_table_degrees(pairs).collect())
    got = D.score_histogram(pairs.where("jaccard > 0"), ("jaccard",), 4, zero_pairs=2)
    assert normalized_rows(got.collect()) == normalized_rows(D.score_histogram(pairs, ("jaccard",), 4).collect())


def test_new_input_files_are_seen(spark, odd_dir, tmp_path):
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    first, second = reviews.randomSplit([0.5, 0.5], 1)
    folder = str(tmp_path)
    first.write.parquet(f"{folder}/reviews.parquet")
    before = jobs.clean_reviews(spark, folder).count()
    assert jobs.pipeline(spark, folder) is jobs.pipeline(spark, folder)
    second.write.mode("append").parquet(f"{folder}/reviews.parquet")
    assert jobs.clean_reviews(spark, folder).count() > before


def test_stream_job_takes_many_files_in_a_batch(spark, odd_dir):
    streamed = S.edge_upsert_stream_job(spark, odd_dir, rows_per_file=1000)
    edges = jobs.clean_reviews(spark, odd_dir).select("user_id", "product_id").distinct()
    assert streamed.count() == edges.count()

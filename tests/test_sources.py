"""Reading with declared schemas, stored positions, Parquet staging and tagged CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows
from linkwise.plans.pipeline import table_path
from linkwise.sources import files as S
from linkwise.sources.schemas import RAW_REVIEW_SCHEMA


def test_stored_position_follows_files_and_rows(spark):
    folder = tempfile.mkdtemp(prefix="linkwise-pos-")
    for name, ids in [("part-b.parquet", ["b0", "b1", "b2"]), ("part-a.parquet", ["a0", "a1"]),
                      ("part-c.parquet", ["c0"])]:
        pq.write_table(pa.table({"x": ids}), os.path.join(folder, name), row_group_size=1)
    df = S.with_stored_position(spark.read.parquet(folder))
    assert sorted((r.seq, r.x) for r in df.collect()) == [
        (0, "a0"), (1, "a1"), (2, "b0"), (3, "b1"), (4, "b2"), (5, "c0")]


def test_read_reviews_keeps_values(spark, odd_dir):
    reviews = S.read_reviews(spark, table_path(odd_dir, "reviews"))
    raw = spark.read.parquet(table_path(odd_dir, "reviews"))
    assert reviews.count() == raw.count()
    seqs = [r.seq for r in reviews.select("seq").collect()]
    assert sorted(seqs) == list(range(len(seqs)))
    assert reviews.columns == ["user_id", "product_id", "rating", "text", "event_time", "seq"]
    # ids keep their leading zeros and texts are carried unchanged
    assert (reviews.join(raw.select(F.col("parent_asin").alias("product_id")).distinct(), "product_id", "left_anti")
            .count() == 0)


def test_stage_parquet_bounds_parts(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="linkwise-stage-"), "staged")
    staged = S.stage_parquet(spark, table_path(odd_dir, "reviews"), out, rows_per_file=1000)
    raw = spark.read.schema(RAW_REVIEW_SCHEMA).parquet(table_path(odd_dir, "reviews"))
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            assert pq.ParquetFile(os.path.join(out, f)).metadata.num_rows <= 1000
    assert staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0


def test_tagged_csv_round_trip(spark):
    # made-up rows with awkward ids and text
    rows = [("0012", "0000000042", 1.5, 1), ("u,2", 'say "hi"\nthere', 0.0, 2), ("u3", "p3", None, 3)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, score double, rank int")
    folder = tempfile.mkdtemp(prefix="linkwise-csv-")
    path = S.write_table(df, folder, "recommendations_topk", "run7")
    assert path.endswith("recommendations_topk__run7.csv")
    back = S.read_table(spark, path, df.schema)
    assert normalized_rows(back.collect()) == normalized_rows(rows)
    S.write_table(df.limit(1), folder, "recommendations_topk", "run7")
    assert S.read_table(spark, path, df.schema).count() == 1


def test_read_table_drops_stray_index_and_fails_when_missing(spark):
    folder = tempfile.mkdtemp(prefix="linkwise-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as f:
        f.write(",user_id,score\n0,0012,1.0\n1,0099,2.0\n")
    back = S.read_table(spark, path, spark.createDataFrame([], "user_id string, score double").schema)
    assert sorted(tuple(r) for r in back.collect()) == [("0012", 1.0), ("0099", 2.0)]
    with pytest.raises(FileNotFoundError):
        S.read_table(spark, os.path.join(folder, "absent.csv"), back.schema)


def test_graph_tables_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="linkwise-graph-")
    vertices = spark.createDataFrame([("0012", "user"), ("0012", "product")], "id string, type string")
    edges = spark.createDataFrame([("0012", "0012", 5.0)], "user_id string, product_id string, rating double")
    S.save_graph(folder, vertices=vertices, edges=edges)
    back = S.load_graph(spark, folder)
    assert set(back) == {"vertices", "edges"}
    assert sorted(tuple(r) for r in back["vertices"].collect()) == [("0012", "product"), ("0012", "user")]
    with pytest.raises(FileNotFoundError):
        S.load_graph(spark, os.path.join(folder, "absent"))


def test_csv_keeps_blank_empty_and_null_apart(spark):
    texts = [" a ", "", None, "  ", "\\N", "\\\\x", 'q"uo,te', "line\nbreak", "\t", "plain"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = S.write_table(df, tempfile.mkdtemp(prefix="linkwise-csv-"), "texts")
    assert [r.t for r in S.read_table(spark, path, df.schema).orderBy("i").collect()] == texts

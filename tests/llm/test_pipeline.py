"""Stages of the corpus pipeline on documents whose identifiers are missing or repeat."""

from __future__ import annotations

import tempfile

import corpus_pipeline

from .conftest import prose


def test_stages_decide_by_row(spark):
    a, b, c, item = (prose(60, seed) for seed in range(4))
    leak = f"{prose(40, 8)} {item} {prose(40, 9)}"
    docs = spark.createDataFrame([(2, a), (1, a), (1, b), (3, c), (3, leak), (None, leak + " x"), (None, ""), (4, None)],
                                 "doc_id long, text string")
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rest = [(1, a), (1, b), (3, c), (None, ""), (4, None)]
    found = {tuple(r) for r in corpus_pipeline.drop_benchmark(spark, docs, folder).collect()}
    assert found == {(2, a), *rest}
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, folder).collect()]
    assert sorted(kept, key=str) == sorted([*rest, (3, leak)], key=str)

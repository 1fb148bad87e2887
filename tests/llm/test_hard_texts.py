"""Texts that once stopped a whole job, and executors without this package. All secrets are made up for the tests."""

from __future__ import annotations

import subprocess
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark import cloudpickle

import corpus_pipeline
from linkwise.llm import secrets, toxicity
from linkwise.llm.encoding import TextEncoder

from .conftest import prose


def test_a_million_blanks(tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    text = "a" + " " * 1_200_000 + "b"
    assert TextEncoder(file).encode(text).tolist() == tokenizers.Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("again, wrapped", [
    ("25", "%{}70assword%{}3Dabcdefgh1"), ("amp;", "&{}#112;assword=abcdefgh1"), ("u005c", "\\{}u0070assword=abcdefgh1")])
def test_escapes_that_were_escaped_very_often(again, wrapped):
    text = wrapped.replace("{}", again * 50_000) + " end"
    begin = time.monotonic()
    _, spans, *_ = secrets.scan_text(text)
    assert time.monotonic() - begin < 5
    assert ("assign", 0, len(text) - 4) in spans


def test_network_scores_without_this_package():
    texts = [prose(30, i) + " zonk" * (i % 2) for i in range(60)]
    net = toxicity.train(texts, np.array([i % 2 for i in range(60)]))
    job = cloudpickle.dumps((toxicity.score_texts, net, pa.array(texts[:4])))
    code = ("import sys; from pyspark import cloudpickle; f, net, t = cloudpickle.loads(sys.stdin.buffer.read()); "
            "assert not any(m.startswith('linkwise') for m in sys.modules); print(f(net, t).tolist())")
    out = subprocess.run([sys.executable, "-I", "-c", code], input=job, capture_output=True, cwd="/", timeout=120)
    assert out.returncode == 0, out.stderr.decode()
    assert eval(out.stdout) == pytest.approx(toxicity.score_texts(net, pa.array(texts[:4])).tolist())


def test_stages_leave_other_columns_alone(spark, tmp_path):
    rows = [(i, prose(50, i % 4), -1.0 * i, 7, "f") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, row_key long, _file string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(30, 99))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, spark.read.parquet(f"{tmp_path}/documents.parquet")):
        assert sorted(map(tuple, corpus_pipeline.drop_toxic(spark, table, str(tmp_path)).collect())) == rows
        assert sorted(map(tuple, corpus_pipeline.keep_one_of_similar(spark, table, str(tmp_path)).collect())) == rows[:4]
        assert sorted(map(tuple, corpus_pipeline.drop_benchmark(spark, table, str(tmp_path)).collect())) == rows

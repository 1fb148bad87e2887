"""Small corpora made up for the tests; the Spark session comes from the folder above."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ("an", "be", "co", "du", "el", "fi", "go", "ha")


def prose(n: int, seed: int) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts with copies, near copies, repeats, odd characters, nulls and a repeated row, plus a column named score."""
    base = prose(300, 1)
    texts = [base, base, base.replace(" ", " x ", 1), prose(40, 2) + " " + base[:900], "", None, "   \n\t", "One", "one",
             "Ünï cödé 日本 😀 " * 30, prose(8, 3), prose(30_000, 4), "a  b\n\nc <|endoftext|> d"]
    rows = [(i, t, float(i)) for i, t in enumerate(texts)] + [(3, texts[3], 3.0), (None, prose(20, 5), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3).checkpoint()


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.limit(0)

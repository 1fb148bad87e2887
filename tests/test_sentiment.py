"""Rule-based sentiment on short texts with a small lexicon of our own."""

from __future__ import annotations

import pytest

from linkwise.functions.sentiment import review_sentiment

LEXICON = [("good", 2.0, "word"), ("bad", -2.0, "word"), ("very", 0.293, "booster"), ("not", 0.0, "negation")]

CASES = [
    ("good", 0.4588),
    ("bad", -0.4588),
    ("very good", 0.5095),
    ("not good", -0.3570),
    ("good!", 0.5093),
    ("GOOD item", 0.5766),
    ("", 0.0),
    ("   ", 0.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    texts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    return {r.i: r for r in review_sentiment(texts, lex, "i").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_compound(scored, i):
    assert scored[i].compound == pytest.approx(CASES[i][1], abs=1e-4)


def test_shares(scored):
    good = scored[0]
    assert (good.neg, good.neu, good.pos) == (0.0, 0.0, 1.0)
    item = scored[5]
    assert item.pos + item.neu + item.neg == pytest.approx(1.0, abs=2e-3)
    assert scored[6].compound == scored[6].pos == scored[6].neg == scored[6].neu == 0.0


def test_but_shifts_weight(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    texts = spark.createDataFrame([(0, "good but bad")], "i int, text string")
    row = review_sentiment(texts, lex, "i").collect()[0]
    # 2 * 0.5 + (-2) * 1.5 = -2
    assert row.compound == pytest.approx(-2 / (4 + 15) ** 0.5, abs=1e-4)


def test_text_is_dropped_when_asked(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    texts = spark.createDataFrame([(0, "good")], "i int, text string")
    assert review_sentiment(texts, lex, "i", drop_text=True).columns == ["i", "neg", "neu", "pos", "compound"]

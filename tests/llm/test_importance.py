"""Importance resampling against a plain Python version of the same draw."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from linkwise.llm import importance

from .conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, max_n: int, buckets: int) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
            for n in range(1, max_n + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_n, buckets", [(1, 10_000), (3, 97)])
def test_draw_equals_plain_version(spark, corpus, max_n, buckets):
    lines = "\n".join([prose(9, 1), "Same line", "", prose(30, 2), "Same line", "x" * 500 + " É é \x7f1st"])
    extra = spark.createDataFrame([(100 + i, lines, 0.0) for i in range(5)] + [(200 + i, prose(60, i), 0.0) for i in range(40)],
                                  corpus.schema)
    docs = corpus.unionByName(extra)
    aim = spark.createDataFrame([(1, prose(80, 3)), (2, "Same line\nsame LINE"), (3, None)], "item_id long, text string")
    rows = docs.collect()
    s = Counter(b for r in rows for b in features(r.text, max_n, buckets))
    t = Counter(b for r in aim.collect() for b in features(r.text, max_n, buckets))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    want = []
    for r in rows:
        found = features(r.text, max_n, buckets)
        h = int(hashlib.sha256(f"2024:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append((r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                     len(features(r.text, 1, buckets)) >= 20))
    able = sorted((w for w in want if w[4]), key=lambda w: (-w[3], w[0] is None, w[0]))
    count = len(able) * 30 // 100
    ranked = [(*w[:4], i + 1 if i < count else None) for i, w in enumerate(able)] + [(*w[:4], None) for w in want if not w[4]]
    got = importance.resample(docs, aim, percent=30, max_n=max_n, buckets=buckets)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, ranked)) and count > 5


def test_empty_tables(spark, corpus, empty):
    assert importance.resample(empty, corpus).count() == 0
    assert importance.resample(corpus, empty).where("rank = 1").count() == 0  # three long texts: none is drawn

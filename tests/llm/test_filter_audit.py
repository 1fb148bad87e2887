"""The filter audit against filters that are really applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from linkwise.llm import filter_audit

from .conftest import prose

STEPS = "removed redundant unique_fails good_lost toxic_lost".split()


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def test_audit_equals_filters_in_turn(spark, corpus):
    langs = ["en", "de", None, ""]
    # Made-up texts: loud ones, ones with symbols, short ones and copies.
    texts = [prose(90 + 5 * (i % 7), i % 23).replace("an", "AN" if i % 3 else "an") + (" #1" if i % 4 == 0 else "") for i in range(120)]
    texts += [" ".join(f"w{i}{k}" for i in range(120)) for k in (1, 2, 2, 3)] + ["", "", None]
    rows = [(1000 - i, t, langs[i % 4]) for i, t in enumerate(texts)]
    rows += [(None, texts[0], "en"), (None, texts[0], "en"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    marks = [(1000 - i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(1000, 0, 0), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")

    good, toxic = ({m[0] for m in marks if m[0] is not None and m[i] == 1} for i in (1, 2))
    first: dict[str, int] = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    judged = [(lang or "", i, failed(t or "") | ({"E"} if i is not None and i > first[t or ""] else set())) for i, t, lang in rows]
    want, shapley = {}, {}
    for part in {"en", "de", ""}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [(i, f) for p, i, f in judged if p == part], []
            everything = list(left)
            for step, name in enumerate(order, 1):
                here = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                want[part, order, step] = (len(left), len(here), sum(name in f for _, f in gone),
                                           sum(f == {name} for _, f in everything),
                                           sum(i in good for i, _ in here), sum(i in toxic for i, _ in here))
                gone += here
                shapley[part, name] = shapley.get((part, name), 0) + len(here)
    got = filter_audit.audit_filters(docs, labels).collect()
    assert len(got) == len(want) == 3 * 600
    for r in got:
        key = (r.part, r.filter_order, r.step)
        assert (r.kept, *[r[c] for c in STEPS]) == want[key]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert any(r.unique_fails for r in got if r.filter_order[r.step - 1] == "E")


def test_full_sketch_changes_nothing(spark, monkeypatch):
    """A sketch far too small for the corpus clears no text; the counts stay the same."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id % 2900) AS text", "'en' AS lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    want = {r.mask: r.n for r in filter_audit.failure_counts(docs, labels).collect()}
    monkeypatch.setattr(filter_audit, "_PLACES", 1)
    monkeypatch.setattr(filter_audit, "BLOCK_BITS", 64)
    assert {r.mask: r.n for r in filter_audit.failure_counts(docs, labels, sketch_mb=0.00001).collect()} == want == {1: 2900, 17: 100}


def test_odd_tables(spark, corpus, empty):
    docs = corpus.selectExpr("*", "'x' AS part", "1 AS mask", "2 AS key", "'en' AS lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 600
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0

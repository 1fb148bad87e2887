"""Personal data against plain regular expressions, and words that reveal it.

All addresses, numbers and names below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import pytest

from linkwise.llm import personal_data

from .conftest import prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(d) for d in match if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(
            d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def spans(text: str) -> list[str]:
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


TEXTS = [
    "write to a.b@c-d.example.com, or a@b c@d.e@f.g x@y@z.com a@b.c_d@e.f",
    "é日😀 4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111 11111111 then 6304000000000000 or 0000000000000000000",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.0004 1.2.3 99999999999999999999.1.1.1",
    "+1 (269) 555-3296 and +49.30.1234-567) +1 2 +1234567 +123456789012345 +1234567890123456 +1 555 1234567 +44",
    "+1.2.3.4567890 4@5.6 ." * 3, "9" * 50_000 + " " + "a" * 50_000 + "@" + "1." * 20_000, "@@..+", "", None, "1 2 3 4" * 5000,
]


def test_base_spans_equal_plain_search(spark, corpus, empty):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "x", 1), (0, TEXTS[0], "x", 1)],
                                 "doc_id long, text string, spans string, row int")
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        want = spans(TEXTS[r.doc_id or 0] or "")
        assert r.spans == ",".join(want)
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
    assert personal_data.find_personal_data(empty).count() == 0


@pytest.fixture(scope="module")
def letters(spark):
    """Five letters about one number with a name that occurs nowhere else, one copied many times, and other texts."""
    named = [f"{prose(30, i)} Call Quillon Marbeck, {prose(1, i)}, on +1 (269) 555-3296. {prose(40, i + 50)}" for i in range(5)]
    copied = ["Only Zorbany has one address here: zz@mail.example.com"] * 9
    texts = named + copied + [prose(60, 90 + i) + " Marbeck" * (i < 3) + " Call" * (i < 9) for i in range(30)] + [None, ""]
    return spark.createDataFrame(list(enumerate(texts)), "id long, body string").repartition(4).checkpoint()


def test_words_that_reveal_an_entity(letters):
    texts = {r.id: r.body or "" for r in letters.collect()}
    for r in personal_data.find_personal_data(letters, id_col="id", text_col="body").collect():
        text, extra = texts[r.doc_id], [s.split(":") for s in r.spans.split(",") if s.startswith("term")]
        found = {text[int(a):int(b)] for _, a, b in extra}
        # "Marbeck" is in eight texts, five of them with the number: 0.68 bits of doubt. "Call" leaves 1.5 bits.
        assert found == ({"Quillon", "Marbeck"} if r.doc_id < 5 else set())


def test_sanitised_texts(letters):
    before = {r.id: r.body for r in letters.collect()}
    out = personal_data.sanitise(letters, text_col="body")
    assert out.schema == letters.schema
    for r in out.collect():
        want = before[r.id]
        if r.id < 5:
            want = want.replace("Quillon", "").replace("Marbeck", "<term>").replace("+1 (269) 555-3296", "<phone>")
        elif r.id < 14:
            want = want.replace("zz@mail.example.com", "<email>")
        assert r.body == want

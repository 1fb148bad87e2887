"""Operators that judge each text on its own, against plain Python versions."""

from __future__ import annotations

import base64
import gzip
import re
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

from linkwise.llm import decontaminate, quality, secrets, token_counts, toxicity
from linkwise.llm.encoding import TextEncoder

from .conftest import prose


def test_quality_counts(spark, corpus, empty):
    got = quality.score_quality(corpus).collect()
    assert len(got) == corpus.count() and quality.score_quality(empty).count() == 0
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    for r in got:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if twice[w] > 1:
                covered.update(range(i, i + 5))
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_word_tokens_equal_the_library(corpus, empty, tokenizer_dir, monkeypatch):
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    library, texts = tokenizers.Tokenizer.from_file(file), {r.doc_id: r.text or "" for r in corpus.collect()}
    for r in token_counts.count_tokens(corpus, file).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.over_limit == (r.n_tokens > 2048) and r.n_bytes == len(texts[r.doc_id].encode())
    assert token_counts.count_tokens(empty, file).count() == 0
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    table = token_counts.WordTable(file)
    for text in ["", "don't stop'll a1b22 ... İstanbul Σας", prose(50, 6), "x" * 100, "a\x1cb <|startoftext|>c"]:
        assert table.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_byte_ids_equal_the_library(tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    library, own = tokenizers.Tokenizer.from_file(file), TextEncoder(file)
    for text in ["", " ", "\n a  b \n\n c\t", "It's 日本 😀<|endoftext|> x", prose(200, 7)]:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


# The credentials below are made up for the tests.
@pytest.mark.parametrize("wrap", [
    lambda s: s,
    lambda s: urllib.parse.quote(s, safe=""),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(base64.b64encode(s.encode()))).decode(),
    lambda s: base64.b64encode(urllib.parse.quote(s, safe="").encode()).decode(),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
])
def test_secrets_below_encodings(wrap):
    hidden = wrap("password=hunter2222")
    text = f"before {hidden} after"
    base, spans, _, closed = secrets.scan_text(text)
    (kind, a, b), = spans
    assert kind == "assign" and 7 <= a < b <= 7 + len(hidden) and not closed
    assert bool(base) == (hidden == "password=hunter2222")


@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("put", [
    lambda b: base64.encodebytes(b).decode(), lambda b: base64.encodebytes(b).decode().replace("\n", "\r\n  "),
    *(lambda b, p=p: p + base64.urlsafe_b64encode(b).decode() for p in ("files/", "a/b-", "x_", "key", "https://h/download/v1/"))])
def test_secrets_in_wrapped_and_attached_base64(pack, put):
    # The credentials are made up.
    plain = f"{prose(60, 1)} password=hunter2222 {prose(60, 2)} token=abcdef9999 {prose(9, 3)}"
    text = f"before {put(pack(plain.encode()))}\nafter it"
    spans = secrets.scan_text(text)[1]
    assert {k for k, _, _ in spans} == {"assign"} and all(7 <= a < b <= len(text) - 9 for _, a, b in spans)
    assert len(spans) == (2 if pack is bytes else 1)
    if pack is bytes:
        assert all(b - a < 40 for _, a, b in spans)


def test_secret_rules():
    assert [k for k, _, _ in secrets.find_secrets("secret=token: abcdefgh")] == []
    assert secrets.find_secrets("AKIA" + "A" * 16) == [("access", 0, 20)]
    assert secrets.find_secrets("x" + "0f" * 12) == [("hex", 1, 25)]


def test_masked_texts_hold_no_secret(spark, corpus, empty):
    docs = spark.createDataFrame([(1, "my token=abcdef99 here", 22), (2, None, None)], "doc_id long, text string, n_chars int")
    assert [tuple(r) for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()] == [
        (1, "my <assign> here", 16), (2, None, None)]
    assert secrets.scan_secrets(corpus).count() == corpus.count() and secrets.scan_secrets(empty).count() == 0


def test_benchmark_items_are_found_with_edits(spark, corpus, empty):
    items = [(i, prose(35, 100 + i)) for i in range(20)]
    changed = lambda t: t[:50] + "q" + t[51:120] + t[121:]
    rows = [(i, f"{prose(60, 200 + i)} {changed(t) if i % 2 else t.upper()} {prose(60, 300 + i)}") for i, t in items]
    rows += [(100 + i, prose(150, 400 + i)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (99, None), (None, "no id")], "item_id long, text string")
    found = decontaminate.find_items(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]
    assert all(r.distance == (2 if r.doc_id % 2 else 0) for r in found)
    assert decontaminate.find_items(docs, bench.limit(0)).count() == 0
    assert decontaminate.find_items(empty, bench).count() == 0


def edited(text: str, percent: int, rng: np.random.Generator) -> str:
    """``text`` with letters replaced, added and dropped at random places."""
    chars = list(text)
    for at in sorted(rng.choice(len(chars), len(chars) * percent // 100, replace=False), reverse=True):
        chars[at:at + 1] = [["q"], ["q", chars[at]], []][rng.integers(3)]
    return "".join(chars)


def test_edited_benchmark_items_reach_the_target_recall(spark):
    rng = np.random.default_rng(4)
    items = [(i, prose(int(rng.integers(14, 60)), 1000 + i)) for i in range(300)]
    docs = [(i, f"{prose(40, 2000 + i)} {edited(t, 4, rng)} {prose(40, 3000 + i)}") for i, t in items]
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len(found) >= 270


def closest(item: bytes, text: bytes) -> int:
    """Fewest edits between the item and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_items_agree_with_plain_edit_distance(spark):
    rng = np.random.default_rng(5)
    items = [(i, prose(16, 50 + i)) for i in range(6)] + [(6, "zyx"), (7, "wvu tsr"), (8, "東京都の人口は何人ですか"), (9, "ราคาเท่าไร")]
    docs = [(i, f"{prose(8, 70 + i)} {edited(items[i % 6][1], (0, 2, 12)[i % 3], rng)} {prose(8, 90 + i)}") for i in range(18)]
    docs += [(20, "a zyx b"), (21, "see wvu tsr now"), (22, "質問:東京都の人口は何人ですか?"), (23, "ถามราคาเท่าไรครับ"), (24, "zy x"), (25, "."), (26, None)]
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(d, i): n for d, text in docs if text for i, item in items
                for n in [closest(item.lower().encode(), text.lower().encode())] if n <= len(item.encode()) * 5 // 100}
    assert {(r.doc_id, r.item_id): r.distance for r in found} == expected
    assert len(expected) >= 14


def test_toxicity_on_texts_kept_apart(spark, corpus):
    # Insults stand in for toxic text; all of it is made up.
    def text(i):
        words = prose(120, i).split()
        if i % 4 == 0:
            for k in (20, 50, 90):
                words[k] = ("idiot", "moron", "scum")[(i + k) % 3]
        return " ".join(words)

    net = toxicity.train([text(i) for i in range(400)], np.array([int(i % 4 == 0) for i in range(400)]))
    docs = spark.createDataFrame([(i, text(i)) for i in range(1000, 1100)] + [(1, None), (2, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, net).collect()}
    right = sum((got[i] >= toxicity.REJECT) == (i % 4 == 0) for i in range(1000, 1100))
    assert right >= 95 and got[1] == got[2] == 0
    assert toxicity.score_toxicity(corpus, None).where("score = 0").count() == corpus.count()

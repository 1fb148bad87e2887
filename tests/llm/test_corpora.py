"""Operators that compare or lay out whole corpora, against brute force and round trips."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwise.llm import packing, passages, similarity_join, token_store, warc
from linkwise.llm.encoding import TextEncoder

from .conftest import prose


def _shingles(text: str | None, n: int) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1))))


@pytest.mark.parametrize("n, percent, tile", [(3, 90, 4096), (5, 80, 3)])
def test_similar_documents(spark, corpus, empty, monkeypatch, n, percent, tile):
    monkeypatch.setattr(similarity_join, "TILE", tile)
    rng = random.Random(3)
    texts = []
    for seed in range(6):
        words = prose(rng.choice([12, 60, 200]), seed).split()
        for _ in range(8):
            if rng.random() < 0.8:
                words[rng.randrange(len(words))] = prose(1, rng.randrange(999))
            texts.append(" ".join(words))
    docs = corpus.select("doc_id", "text").where("doc_id is not null").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = docs.distinct().collect()
    sets, group = {r.doc_id: _shingles(r.text, n) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = similarity_join.similar_documents(docs, n, percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity_join.similar_documents(empty, n, percent).count() == 0


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(500):
        s = bytes(rng.choice(b"abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 40)))
        assert passages.suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def _check_repeats(docs):
    rows = docs.collect()
    count: dict[bytes, int] = defaultdict(int)
    for r in rows:
        data = (r.text or "").encode()
        for i in range(len(data) - 399):
            count[hashlib.md5(data[i:i + 400]).digest()] += 1
    got = defaultdict(list)
    for r in passages.remove_repeats(docs).collect():
        got[r.doc_id].append((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)))
    assert sum(map(len, got.values())) == len(rows)
    for r in rows:
        data = (r.text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if count[hashlib.md5(data[i:i + 400]).digest()] > 1:
                gone[i:i + 400] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if data else 0
        assert (len(data), int(gone.sum()), spans, kept) in got[r.doc_id]


def test_repeated_passages(corpus, empty):
    _check_repeats(corpus)
    assert passages.remove_repeats(empty).count() == 0


def test_passage_shared_by_many_texts(spark, monkeypatch):
    # A made-up footer, too short to go by itself; some texts also share up to 150 bytes before it.
    footer, before = prose(200, 1)[:280], prose(200, 2)[:150]
    texts = [prose(60, 10 + i) + before[150 - (0, 0, 0, 40, 110, 119, 120, 150)[i % 8]:] + footer + prose(60, 9000 + i)
             for i in range(2500)]
    sizes, compare = [], passages._compare

    def measured(stretches, length):
        by_anchor = stretches.groupBy("gram").agg(F.sum(F.length("content")).alias("n"))
        sizes.append(by_anchor.agg(F.max("n")).first()[0] or 0)
        return compare(stretches, length)

    monkeypatch.setattr(passages, "_compare", measured)
    _check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert max(sizes) <= 1 << 20


def test_pair_compression_round_trip():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 50, 400), 20).astype(np.uint32)
    rules, symbols = token_store.repair(ids, 50)
    sizes = token_store.symbol_lengths(rules, 50)
    assert len(symbols) < len(ids) / 4
    assert (token_store.Decoder(rules, sizes, 50).expand(symbols) == ids).all()
    row = {"rules": rules.tobytes(), "rule_lengths": sizes.tobytes(), "symbols": token_store._packed(symbols)}
    for start, length in ((0, 8000), (17, 1), (399, 801), (7999, 1), (5, 0)):
        assert (token_store.read_ids(row, 50, start, length) == ids[start:start + length]).all()


def test_token_archive(spark, corpus, empty, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder, path = TextEncoder(file), os.path.join(tempfile.mkdtemp(), "tokens")
    token_store.write_tokens(corpus, file, path, encoder.vocab_size)
    got = token_store.read_index(spark, path, encoder.vocab_size).orderBy("start").collect()
    texts, at = {r.doc_id: r.text or "" for r in corpus.collect()}, 0
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in corpus.collect()), key=lambda i: (i is not None, i))
    for r in got:
        ids = np.append(encoder.encode(texts[r.doc_id]), 2).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    token_store.write_tokens(empty, file, path + "-empty", encoder.vocab_size)
    assert token_store.read_index(spark, path + "-empty", encoder.vocab_size).count() == 0


def test_packing(corpus, empty, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder = TextEncoder(file)
    docs = corpus.where("doc_id is not null").dropDuplicates(["doc_id"])
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, file).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for r in docs.collect():
        ids, at = np.append(encoder.encode(r.text or ""), 1).astype("<u4"), 0
        for p in sorted(by_doc[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    fills = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in pieces])
        assert [p.offset for p in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
        fills.append(ends[-1])
    assert sum(f < 2048 for f in fills) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(empty, file).count() == 0


def test_packing_joins_related_texts_from_far_apart(spark, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    with open(file, encoding="utf-8") as f:
        words = sorted(w[1:] for w in json.load(f)["model"]["vocab"] if re.fullmatch("Ġ[a-z]{4,}", w))
    rng, n = random.Random(1), 1500
    subjects = [rng.sample(words, 40) for _ in range(n)]
    # Texts i and i + n are about the same subject.
    texts = [" ".join(rng.choices(subjects[i % n], k=80) + rng.choices(words[:200], k=40)) for i in range(2 * n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    held = defaultdict(set)
    for r in packing.pack_documents(docs, file, window=256).collect():
        held[r.doc_id].add(r.sequence_id)
    assert sum(bool(held[i] & held[i + n]) for i in range(n)) > n / 4


def test_warc_round_trip(spark):
    border = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    bodies = ["<p>a</p>", "<p>a</p>", None, "", border * 3, "é\r\n\r\n" * 40, prose(3000, 1), "x\r\n\r\nWA", "<p>a</p>"]
    rows = [(i, f"http://h/{i}\nx" if i % 2 else None, b, "extra") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    path = os.path.join(tempfile.mkdtemp(), "warc")
    warc.write_warc(pages, path, chunk_bytes=1000)
    got = {r.page_id: r for r in warc.read_index(spark, path).collect()}
    assert len(got) == len(bodies)
    for i, b in enumerate(bodies):
        data = (b or "").encode()
        last = max(j for j, other in enumerate(bodies) if (other or "") == (b or ""))
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    warc.write_warc(pages.limit(0), path + "-empty")
    assert warc.read_index(spark, path + "-empty").count() == 0

"""Draw the documents that look most like a target corpus, by hashed n-gram features.

Every run of 1 to ``max_n`` words falls into one of ``buckets`` hash buckets.
Buckets that are more frequent in the target than in the corpus have a positive
gain; a document's weight is the sum of its features' gains. Adding Gumbel
noise to the weights turns "the highest scores" into a random draw without
replacement, in proportion to importance.

Corpora repeat many lines. So the corpus is counted by line: newlines never lie
inside a word, each different line is counted once and multiplied by its
occurrences, and only n-grams that reach over a line's end are counted text by text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.llm.store import written
from linkwise.llm.words import Words, split_words, text_bytes

# Bytes of words: digits, letters and everything beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FULL = 0xFFFFFFFF
_LONG = 64
_BLOCK = 4 << 20


def _crc_steps() -> np.ndarray:
    x = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        x = np.where(x & 1, (x >> 1) ^ np.uint32(0xEDB88320), x >> 1)
    return x


_STEP = _crc_steps()


def extend_crc(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Run each CRC-32 register in ``state`` over its own bytes ``data[start:end]``, all of them side by side."""
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    at, size, x = starts[order], size[order], state[order]
    live = len(size) - np.cumsum(np.bincount(np.minimum(size, _LONG), minlength=_LONG + 1))
    for k in range(_LONG):
        n = live[k]
        if not n:
            break
        x[:n] = (x[:n] >> np.uint32(8)) ^ _STEP[(x[:n] ^ data[at[:n] + k]) & np.uint32(255)]
    for i in range(int(np.count_nonzero(size > _LONG))):
        rest = data[at[i] + _LONG:at[i] + size[i]]
        x[i] = zlib.crc32(rest, int(x[i]) ^ _FULL) ^ _FULL
    out = np.empty_like(x)
    out[order] = x
    return out


def _features(w: Words, max_n: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n = 1 to ``max_n``: the first word, the last word and the bucket of each n-gram within one text."""
    data = _LOWER[w.data]
    text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    first = np.arange(len(w.starts))
    state = np.full(len(first), _FULL, np.uint32)
    for n in range(1, max_n + 1):
        last = first + n - 1
        if n > 1:
            fits = last < len(text)
            fits[fits] = text[first[fits]] == text[last[fits]]
            first, last, state = first[fits], last[fits], state[fits]
            state = (state >> np.uint32(8)) ^ _STEP[(state ^ np.uint32(32)) & np.uint32(255)]
        state = extend_crc(state, data, w.starts[last], w.ends[last])
        yield first, last, ((state ^ np.uint32(_FULL)) % np.uint32(buckets)).astype(np.int64)


def _blocks(texts: pa.Array) -> Iterator[slice]:
    """Ranges of rows with a few megabytes of text each; a longer text is a block of its own."""
    borders = text_bytes(texts)[1]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(borders, borders[i] + _BLOCK, "right")) - 1)
        yield slice(i, j)
        i = j


def _bucket_totals(texts: DataFrame, max_n: int, buckets: int, over_lines: bool) -> DataFrame:
    """(bucket, n) of all rows of ``texts(text, times)``; with ``over_lines`` only n-grams that hold a newline."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for part in _blocks(b["text"]):
                size = part.stop - part.start
                w = split_words(b["text"].slice(part.start, size), _BETWEEN)
                times = b["times"].slice(part.start, size).to_numpy()
                times = np.repeat(times, np.diff(w.first))
                line = np.searchsorted(np.flatnonzero(w.data == 10), w.starts) if over_lines else None
                for first, last, bucket in _features(w, max_n, buckets):
                    if over_lines:
                        chosen = line[first] != line[last]
                        first, bucket = first[chosen], bucket[chosen]
                    order = np.argsort(bucket, kind="stable")
                    found, at = np.unique(bucket[order], return_index=True)
                    if len(found):
                        total[found] += np.add.reduceat(times[first[order]], at)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long")


def count_features(docs: DataFrame, max_n: int = 1, buckets: int = 10_000, text_col: str = "text") -> DataFrame:
    """(bucket, n): how often the n-grams of each hash bucket occur in all texts; empty buckets have no row.

    A null text has no words. Equal lines of the whole table are brought
    together first, so each is split into words once, however often it occurs.
    """
    text = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    lines = text.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''")
    parts = _bucket_totals(lines.groupBy("text").agg(F.count(F.lit(1)).alias("times")), max_n, buckets, False)
    if max_n > 1:
        parts = parts.unionByName(
            _bucket_totals(text.withColumn("times", F.lit(1).cast("long")), max_n, buckets, True))
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, max_n: int = 1, buckets: int = 10_000,
                 text_col: str = "text") -> np.ndarray:
    """Gain of every bucket in thousandths: the log ratio of its smoothed shares in ``target`` and in ``docs``.

    At most ``buckets`` rows per table reach the caller.
    """
    found = []
    for table in (docs, target):
        n = np.zeros(buckets, np.int64)
        for row in count_features(table, max_n, buckets, text_col).collect():
            n[row.bucket] = row.n
        found.append(n.tolist())
    source, aim = found
    s_all, t_all = sum(source) + buckets, sum(aim) + buckets
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source, aim)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, max_n: int = 1, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) per row; without words all three are 0."""
    buckets = len(gains)

    def weigh(batches):
        for b in batches:
            words, features, weight = (np.zeros(len(b), np.int64) for _ in range(3))
            for part in _blocks(b["text"]):
                w = split_words(b["text"].slice(part.start, part.stop - part.start), _BETWEEN)
                words[part] = np.diff(w.first)
                for first, _, bucket in _features(w, max_n, buckets):
                    total = np.concatenate([[0], np.cumsum(gains[bucket])])
                    cuts = np.searchsorted(first, w.first)
                    features[part] += np.diff(cuts)
                    weight[part] += np.diff(total[cuts])
            yield pa.RecordBatch.from_arrays([b["doc_id"], *map(pa.array, (words, features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_n: int = 1,
             buckets: int = 10_000, seed: str = "2024", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``min_words`` words, those with the highest scores.

    Returns (doc_id, n_features, weight, score, rank) for every row of ``docs``;
    ``rank`` counts from 1 in the order of the draw and is null for rows not
    drawn. The noise in ``score`` depends on ``seed`` and the identifier alone,
    so a draw can be repeated. Ties go to the smaller identifier; a null one
    counts as empty text in the noise and comes last. Repeated rows are drawn
    each on its own. Other columns of either table are ignored.
    """
    gains = bucket_gains(docs, target, max_n, buckets, text_col)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = written(weigh_documents(docs, gains, max_n, id_col, text_col)
                     .withColumn("score", F.col("weight") + noise), "scored-documents")
    enough = F.col("n_words") >= min_words
    # A total order over many tasks: sorted ranges, numbered within each and moved by the rows of those before.
    placed = written(scored.where(enough).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
                     .withColumn("place", F.monotonically_increasing_id()), "scores-in-order")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before, offsets = 0, []
    for row in sizes:
        offsets.append((row.part, before))
        before += row.n
    offsets = docs.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", rank)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= before * percent // 100, F.col("rank")).alias("rank")
                         ).unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))

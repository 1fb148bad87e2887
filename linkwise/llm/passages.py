"""Passages that occur more than once in a corpus, found by suffix arrays and removed.

Suffix arrays decide, but no machine sorts the suffixes of a corpus. Every
string of the wanted length is filed under an anchor inside it that depends on
its content alone, so equal strings lie in the same small group, and each group
gets a suffix array of its own. Stretches that are equal as a whole are settled
by their hash; only groups with differing stretches need their text. Where very
many differing stretches share an anchor, as around a common footer, no single
array could hold them: there strings are dealt out and matched by their hashes.

The array is built by linear grouping: suffixes with the same longest Lyndon
prefix form a group, groups are ordered from the largest prefix down, and one
pass over the array with pointers to the previous smaller suffix puts each group
in order, without renaming and sorting shorter strings again.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.llm.store import written
from linkwise.llm.words import mix, text_bytes

LENGTH, GRAM = 400, 100
# Texts hashed at once, in bytes; a longer text is taken alone.
BATCH_BYTES = 2 << 20
# Most text that one suffix array covers, in bytes; anchors with more are settled by the hashes of their strings.
ARRAY_BYTES = 1 << 20
_BYTE = np.random.default_rng(9).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if n not in _POWERS:
        base = 0xD1342543DE82EF95
        up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _POWERS.clear()
        _POWERS[n] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[n]


class Hashes:
    """Hashes of any part of a byte sequence, the same wherever the part lies."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(len(data), 1 << 16).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self.sums[1:])

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.down[a]

    def grams(self, gram: int) -> np.ndarray:
        first = np.arange(max(len(self.sums) - gram, 0))
        return mix(self.hash(first, first + gram))


class Runs(Hashes):
    """Strings of ``length`` bytes of a byte sequence, grouped by their anchor.

    The anchor of a string is the ``gram`` bytes in it with the smallest hash,
    the first of equals. Equal strings have equal anchors at equal places, and
    neighbouring strings mostly share theirs: run ``i`` is the strings that start
    at ``start[i]`` to ``stop[i]``, all around the anchor at ``at[i]``.
    """

    def __init__(self, data: np.ndarray, borders: np.ndarray, length: int, gram: int):
        super().__init__(data)
        n, grams = len(data), self.grams(gram)
        wide = length - gram + 1
        # Smallest hash in every stretch of ``wide`` grams, from running minima to both sides of block borders.
        key = (grams & ~np.uint64(0xFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        pad = np.full(-(-len(key) // wide) * wide + wide, ~np.uint64(0))
        pad[:len(key)] = key
        blocks = pad.reshape(-1, wide)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        n_strings = max(n - length + 1, 0)
        best = np.minimum(behind[:n_strings], ahead[wide - 1:wide - 1 + n_strings]) & np.uint64(0xFFFFFFF)
        text = np.searchsorted(borders, np.arange(n_strings), "right") - 1 if n_strings else np.zeros(0, np.int64)
        inside = borders[np.minimum(text + 1, len(borders) - 1)] - np.arange(n_strings) >= length
        start = np.flatnonzero(inside)
        best, text = best[start].astype(np.int64), text[start]
        new = np.flatnonzero(np.append(True, (best[1:] != best[:-1]) | (text[1:] != text[:-1]))) if len(start) else start
        self.start, self.at, self.text = start[new], best[new], text[new]
        self.stop = start[np.append(new[1:], len(start)) - 1] if len(start) else start
        self.gram = grams[self.at]


def suffix_array(s: bytes) -> list[int]:
    """Starts of all suffixes in ascending order."""
    n = len(s)
    # Next smaller suffixes from right to left: the Lyndon prefix of i grows by its right neighbours while it is smaller.
    after, before, prefix = [0] * n, [-1] * n, [b""] * n
    for i in range(n - 1, -1, -1):
        j = i + 1
        word = s[i:j]
        while j < n and word < prefix[j]:
            before[j] = i
            j = after[j]
            word = s[i:j]
        after[i], prefix[i] = j, word
    # Room of each group, from the largest Lyndon prefix down.
    size, end, front = Counter(prefix), n, {}
    for word in sorted(size, reverse=True):
        end -= size[word]
        front[word] = end
    # A suffix is placed right after the smaller one that follows its prefix; its previous smaller suffixes come along.
    out, done = [-1] * n, bytearray(n)
    i, k = n, -1
    while True:
        j = i - 1
        while j >= 0 and not done[j]:
            word = prefix[j]
            at = front[word]
            front[word] = at + 1
            out[at], done[j] = j, 1
            j = before[j]
        k += 1
        if k >= n:
            return out
        i = out[k]


def repeated_starts(stretches: list[bytes], length: int) -> list[list[int]]:
    """For each stretch the starts of its ``length``-byte strings that occur elsewhere in the stretches."""
    # A byte that UTF-8 never uses keeps strings from reaching over a border.
    text = b"\xff".join(stretches)
    first = np.cumsum([0, *(len(x) + 1 for x in stretches[:-1])])
    order = suffix_array(text)
    hits = set()
    for a, b in zip(order, order[1:]):
        if text[a:a + GRAM] == text[b:b + GRAM]:
            x = text[a:a + length]
            if len(x) == length and x == text[b:b + length] and b"\xff" not in x:
                hits.add(a)
                hits.add(b)
    at = np.array(sorted(hits), np.int64)
    owner = np.searchsorted(first, at, "right") - 1
    return [(at[owner == k] - first[k]).tolist() for k in range(len(stretches))]


def _text_key():
    return F.xxhash64("text", F.octet_length("text"))


def _find_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """(key, gram, stretch, start, size): stretches of text whose strings share an anchor, by hash of their content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column(2).to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                data, borders = text_bytes(batch.column(1).slice(a, b - a))
                r = Runs(data, borders, length, gram)
                whole = mix(r.hash(r.start, r.stop + length) + (r.at - r.start).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(r.text)), pa.array(r.gram.view(np.int64)),
                     pa.array(whole.view(np.int64)), pa.array((r.start - borders[r.text]).astype(np.int64)),
                     pa.array((r.stop - r.start + length).astype(np.int32))],
                    names=["key", "gram", "stretch", "start", "size"])

    return (docs.where(F.octet_length("text") >= length).select(_text_key().alias("key"), "text",
                                                                F.octet_length("text").alias("n"))
            .mapInArrow(run, "key long, gram long, stretch long, start long, size int"))


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    """(gram, stretch, a, b): repeated parts [a, b) of the stretches that share an anchor but differ."""
    def parts(rows: list[tuple]) -> list[tuple]:
        found = []
        for (gram, stretch, _), starts in zip(rows, repeated_starts([r[2] for r in rows], length)):
            at = np.array(starts, np.int64)
            cut = np.flatnonzero(np.diff(at) > 1)
            if len(at):
                found += [(gram, stretch, int(a), int(b) + length)
                          for a, b in zip(at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)])]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        def out(found):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["gram", "stretch", "a", "b"])
        for batch in batches:
            found = []
            for row in zip(*[batch.column(k).to_pylist() for k in range(3)]):
                if rows and rows[0][0] != row[0]:
                    found += parts(rows) if len(rows) > 1 else []
                    rows = []
                rows.append(row)
            if found:
                yield out(found)
        if len(rows) > 1 and (found := parts(rows)):
            yield out(found)

    return (stretches.select("gram", "stretch", "content").repartition("gram").sortWithinPartitions("gram", "stretch")
            .mapInArrow(run, "gram long, stretch long, a long, b long"))


def _strings(stretches: DataFrame, length: int, gram: int, places: range) -> DataFrame:
    """(gram, stretch, place, start, string): hashes of the ``length``-byte strings that start ``places`` before the anchor.

    The column ``place`` of ``stretches`` is added to all places.
    """
    more = np.array(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.slice(i, 2000)
                content = part.column(3).to_pylist()
                h, borders = Hashes(np.frombuffer(b"".join(content), np.uint8)), np.cumsum([0, *map(len, content)])
                grams, wanted = h.grams(gram), np.repeat(part.column(0).to_numpy().view(np.uint64), np.diff(borders))
                at = np.flatnonzero(grams == wanted[:len(grams)])
                at = at[np.unique(np.searchsorted(borders, at, "right"), return_index=True)[1]]
                place = part.column(2).to_numpy()[:, None] + more
                start = at[:, None] - place
                row, col = np.nonzero((start >= borders[:-1, None]) & (start + length <= borders[1:, None]))
                start, place = start[row, col], place[row, col]
                string = mix(h.hash(start, start + length) + place.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(place, pa.int32()),
                     pa.array(start - borders[row], pa.int32()), pa.array(string.view(np.int64))],
                    names=["gram", "stretch", "place", "start", "string"])

    return (stretches.select("gram", "stretch", "place", "content")
            .mapInArrow(run, "gram long, stretch long, place int, start int, string long"))


def _found_twice(strings: DataFrame, name: str) -> DataFrame:
    strings = written(strings, name)
    twice = strings.groupBy("gram", "string").count().where("count > 1").select("gram", "string")
    return strings.join(written(twice, f"{name}-twice"), ["gram", "string"], "left_semi")


def _match(stretches: DataFrame, length: int, gram: int) -> DataFrame:
    """What :func:`_compare` finds, for anchors with any number of stretches: no task needs all of an anchor's text.

    Shorter strings at a few places come first. Each string of full length
    holds one of them, so only stretches that share one have all their strings
    around it hashed.
    """
    step = max((length - gram) // 6, 1)
    stretches = written(stretches.withColumn("place", F.lit(0)), "passage-common")
    cores = _found_twice(_strings(stretches, length - step, gram, range(0, length - gram + 1, step)), "passage-cores")
    around = stretches.drop("place").join(cores.select("gram", "stretch", "place"), ["gram", "stretch"])
    # All strings of a stretch hold its anchor, so those found twice cover one part without a gap.
    return (_found_twice(_strings(around, length, gram, range(step)), "passage-strings").groupBy("gram", "stretch")
            .agg(F.min("start").cast("long").alias("a"), (F.max("start") + length).cast("long").alias("b")))


def repeated_parts(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(key, parts): for each text with repeats the parts [a, b), in bytes, covered by strings found elsewhere too."""
    runs = written(_find_runs(docs, length, gram), "passage-runs")
    kinds = runs.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size"),
                                                F.min(F.struct("key", "start")).alias("place"))
    kinds = written(kinds.withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("gram")))
                    .withColumn("group_bytes", F.sum("size").over(Window.partitionBy("gram")))
                    .where("n > 1 or kinds > 1"), "passage-stretches")
    texts = docs.where(F.octet_length("text") >= length).select(_text_key().alias("key"), F.encode("text", "utf-8").alias("data"))

    def content(wanted: DataFrame) -> DataFrame:
        return (texts.join(wanted.select("gram", "stretch", "size", "place.*"), "key")
                .select("gram", "stretch", F.expr("substring(data, int(start) + 1, size)").alias("content"))
                .dropDuplicates(["gram", "stretch"]))

    few = F.col("group_bytes") <= ARRAY_BYTES
    many = kinds.where("kinds > 1").where(~few)
    known = (kinds.where("n > 1").select("gram", "stretch", F.lit(0).cast("long").alias("a"), F.col("size").cast("long").alias("b"))
             .unionByName(_compare(content(kinds.where("kinds > 1").where(few)), length)))
    if not many.isEmpty():
        known = known.unionByName(_match(content(many), length, gram))
    return (runs.join(known, ["gram", "stretch"])
            .groupBy("key").agg(F.collect_set(F.struct((F.col("start") + F.col("a")).alias("a"),
                                                       (F.col("start") + F.col("b")).alias("b"))).alias("parts")))


KEPT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per row.

    Every byte covered by a string of ``length`` bytes that starts anywhere
    else in the corpus too is removed, all copies alike; ``kept`` is what
    remains of the text's UTF-8 bytes. A null text counts as empty. Texts are
    told apart, and equal stretches recognised, by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = repeated_parts(docs, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(1), batch.column(2)):
                data, kept, at, removed, spans = text.as_buffer(), [], 0, 0, 0
                for p in sorted((p["a"], p["b"]) for p in parts.as_py() or ()):
                    spans += p[0] > at or not removed
                    kept.append(data[at:max(p[0], at)].to_pybytes())
                    removed += max(p[1] - max(at, p[0]), 0)
                    at = max(at, p[1])
                kept = b"".join([*kept, data[at:].to_pybytes()])
                rows.append((data.size, removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types))],
                                             names=["doc_id", *(f.split()[0] for f in KEPT.split(", "))])

    return (docs.withColumn("key", _text_key()).join(parts, "key", "left").select("doc_id", "text", "parts")
            .mapInArrow(run, f"doc_id long, {KEPT}"))

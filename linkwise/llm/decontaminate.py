"""Benchmark items found in documents, also with a few characters changed.

A window of the item's size begins at every word of a text. Windows and items
are embedded by a common random walk (CGK): it copies words and moves on or
stays by a random bit per step and word, so strings a few edits apart fall into
step again and their embeddings agree in many places. Hashes of repeated
samples of a few places find the windows that agree with an item in at least
one sample. Those whose embeddings agree in enough places altogether are
compared with the item by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.llm.words import Words, hash_words, mix, text_bytes

# Samples of the embedding and places in each.
SAMPLES, PLACES = 96, 3
# Places in which an item and a window must agree to be compared.
AGREE = 8
# Words of the longest walk, and steps per word: a walk moves on in every other step.
WALK_WORDS, PACE = 32, 1.7
# Items with fewer words are found where their words stand unchanged.
SHORT = 8
# Windows that are embedded at once.
CHUNK = 1 << 16
# Bytes of benchmark text that a task searches for at once.
BLOCK_BYTES = 16 << 20

FOUND = "doc_id long, item_id long, distance int, item_bytes int, start_byte long, end_byte long"


def _folded(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII and Latin-1 capitals as small letters and white space as blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    out = table[data]
    after = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    out[after] += 32
    return out


def split_units(data: np.ndarray, borders: np.ndarray) -> Words:
    """Words between white space; characters of three or more bytes stand alone, as many scripts use no blanks."""
    inside = np.append(data != 32, False)
    cut = np.zeros(len(data) + 1, bool)
    lead = np.flatnonzero(data >= 0xE0)
    cut[lead] = cut[np.minimum(lead + 3 + (data[lead] >= 0xF0), len(data))] = cut[borders] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return Words(data, starts, ends, np.searchsorted(starts, borders))


class Items:
    """Searchable benchmark items."""

    def __init__(self, ids: list, texts: list[str], edit_percent: int):
        data, borders = text_bytes(pa.array([t.lower() for t in texts], pa.large_string()))
        w = split_units(_folded(data), borders)
        self.ids, self.data = np.array(ids, np.int64), w.data
        self.begin = w.starts[w.first[:-1]]
        self.size = w.ends[w.first[1:] - 1] - self.begin
        self.edits = self.size * edit_percent // 100
        words, hashes = np.diff(w.first), hash_words(w)
        rng = np.random.default_rng(3)
        # Half of the samples lie in the part that the shortest items walk through, the others reach further.
        reach = np.where(np.arange(SAMPLES) % 2 == 0, SHORT, np.linspace(SHORT, WALK_WORDS, SAMPLES))
        self.places = np.sort((rng.random((SAMPLES, PLACES)) * (PACE * reach)[:, None]).astype(np.int64), axis=1)
        self.places[:, 1] += self.places[:, 1] == self.places[:, 0]
        self.places[:, 2] = np.maximum(self.places[:, 2], self.places[:, 1] + 1)
        self.factors = rng.integers(1, 1 << 32, (SAMPLES, PLACES), np.uint32) | np.uint32(1)
        self.steps = int(self.places.max()) + 1
        self.long = np.flatnonzero(words >= SHORT)
        self.walked = walk(hashes, w.first[:-1][self.long], self.steps)
        self.walk_steps = (PACE * words[self.long]).astype(np.int64)
        self.tables = [_Table(self.sample(self.walked, k)[fits], fits) for k in range(SAMPLES)
                       for fits in [np.flatnonzero(self.places[k].max() < self.walk_steps)]]
        few = {n: np.flatnonzero(words == n) for n in range(1, SHORT)}
        runs = _runs(hashes, w.first)
        self.short = {n: _Table(run[w.first[:-1][which]], which) for (n, which), run in zip(few.items(), runs) if len(which)}

    def sample(self, walked: np.ndarray, k: int) -> np.ndarray:
        """Hash of the places of sample ``k`` for every embedded string."""
        (a, b, c), (f, g, h) = self.places[k], self.factors[k]
        out = walked[a] * f
        out += walked[b] * g
        out += walked[c] * h
        return out

    def candidates(self, hashes: np.ndarray, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, byte) of windows that agree with an item in a sample and in enough places."""
        text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
        found = []
        for a in range(0, len(hashes) if len(self.long) else 0, CHUNK):
            at = np.arange(a, min(a + CHUNK, len(hashes)))
            walked = walk(hashes[a:a + CHUNK + self.steps], at - a, self.steps)
            pairs = np.unique(np.concatenate([np.zeros(0, np.int64)] + [
                window * len(self.long) + item for k, table in enumerate(self.tables)
                for window, item in [table.find(self.sample(walked, k))]]))
            window, item = pairs // len(self.long), pairs % len(self.long)
            same = np.zeros(len(pairs), np.int64)
            for j in range(self.steps):
                same += (walked[j][window] == self.walked[j][item]) & (j < self.walk_steps[item])
            near = same >= AGREE
            found.append((at[window[near]], self.long[item[near]]))
        for n, run in enumerate(_runs(hashes, w.first) if self.short else [], 1):
            if n in self.short:
                window, item = self.short[n].find(run)
                _, one = np.unique(text[window] * len(self.ids) + item, return_index=True)
                found.append((window[one], item[one]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        window, item = (np.concatenate(x) for x in zip(*found))
        # Windows that begin a few bytes apart are searched as one.
        wide = np.maximum(self.edits[item], 1)
        begin = w.starts[window]
        _, one = np.unique(np.stack([text[window], item, begin // wide]), axis=1, return_index=True)
        return text[window[one]], item[one], begin[one]


class _Table:
    """Items by hash."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        bits = max(16, (8 * len(items)).bit_length())
        self.known = np.zeros(1 << bits, bool)
        self.shift = self.hashes.dtype.type(8 * self.hashes.itemsize - bits)
        self.known[self.hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``hashes``, item) of all equal hashes."""
        near = np.flatnonzero(self.known.take((hashes >> self.shift).astype(np.int64), mode="clip"))
        low = np.searchsorted(self.hashes, hashes[near], "left")
        count = np.searchsorted(self.hashes, hashes[near], "right") - low
        which = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(near, count), self.items[which]


def walk(hashes: np.ndarray, start: np.ndarray, steps: int) -> np.ndarray:
    """(steps, strings): words that the random walk copies from each string on; the caller knows where strings end.

    The bits of a word's hash tell in which steps the walk moves on from it.
    """
    words = np.append(hashes, np.zeros(steps, np.uint64))
    at, here, move = start.astype(np.int64), np.empty(len(start), np.uint64), np.empty(len(start), np.uint64)
    out = np.empty((steps, len(start)), np.uint32)
    for j in range(steps):
        np.take(words, at, out=here, mode="clip")
        out[j] = here
        np.right_shift(here, np.uint64(j % 64), out=move)
        move &= np.uint64(1)
        at += move.view(np.int64)
    return out


def _runs(hashes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the 1, 2, ... words from every word on; 0 where a run would leave its text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    run = hashes
    yield run
    for n in range(1, SHORT - 1):
        run = mix(run) + np.append(hashes[n:], np.zeros(min(n, len(hashes)), np.uint64))
        yield np.where(left > n, run, np.uint64(0))


def shares_piece(item: bytes, region: bytes, most: int) -> bool:
    """False only if no part of ``region`` is within ``most`` edits of ``item``: of ``most + 1`` pieces one stays unchanged."""
    cuts = [len(item) * k // (most + 1) for k in range(most + 2)]
    return any(item[a:b] in region for a, b in zip(cuts, cuts[1:]))


def best_match(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int]:
    """(distance, start, end) of the part of ``region`` closest to ``item`` by edits; distance ``most + 1`` if farther."""
    exact = region.tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, exact, exact + len(item)
    n = len(region)
    # Costs carry their start: cost * 2^32 + start. Matching may begin anywhere at no cost.
    unit, place = np.int64(1) << 32, np.arange(n + 1)
    row = place.astype(np.int64)
    for c in item:
        new = np.empty(n + 1, np.int64)
        new[0] = row[0] + unit
        new[1:] = np.minimum(row[:-1] + np.where(region == c, 0, unit), row[1:] + unit)
        row = np.minimum.accumulate(new - place * unit) + place * unit
        if (row >> 32).min() > most:
            return most + 1, 0, 0
    end = int(np.argmin(row >> 32))
    return int(row[end] >> 32), int(row[end] & 0xFFFFFFFF), end


def search(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int, int]]:
    """(text, item, distance, item bytes, start, end) for every item a text holds, at its closest place."""
    data, borders = text_bytes(texts)
    w = split_units(_folded(data), borders)
    text, item, begin = items.candidates(hash_words(w), w)
    best: dict[tuple[int, int], tuple] = {}
    for k in range(len(text)):
        t, i, most = int(text[k]), int(item[k]), int(items.edits[item[k]])
        if best.get((t, i), (1,))[0] == 0:
            continue
        a = max(int(begin[k]) - 2 * most, int(borders[t]))
        b = min(int(begin[k] + items.size[i]) + 2 * most, int(borders[t + 1]))
        own = items.data[items.begin[i]:items.begin[i] + items.size[i]]
        if not shares_piece(own.tobytes(), w.data[a:b].tobytes(), most):
            continue
        d, s, e = best_match(own, w.data[a:b], most)
        if d <= most and d < best.get((t, i), (most + 1,))[0]:
            best[t, i] = (d, len(own), a + s - int(borders[t]), a + e - int(borders[t]))
    return [(t, i, *v) for (t, i), v in best.items()]


def find_items(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 5, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it contains; see :data:`FOUND` for the columns.

    An item counts as contained when some part of the text is within
    ``edit_percent`` % of the item's bytes in edits, with capitals as small
    letters and white space as blanks. Of items with a few changes about nine in ten are
    found; unchanged ones all are. Items under eight words must stand unchanged. Positions are UTF-8 bytes of the text.
    Null or empty texts hold nothing, and items without words or identifier are left out.
    The benchmark is searched for in blocks of bounded size, each against all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        F.col("item_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    docs = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    spark, found = docs.sparkSession, None
    for k in range(max(blocks, 1)):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == k).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Items(*shared.value, edit_percent) if shared.value[0] else None
            for batch in batches:
                for i in range(0, len(batch) if index else 0, 1000):
                    part = batch.slice(i, 1000)
                    hits = search(part.column(1), index)
                    if hits:
                        t, item, *rest = zip(*hits)
                        cols = [part.column(0).take(pa.array(t)), pa.array(index.ids[list(item)])]
                        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([*cols, *(pa.array(c, y) for c, y in zip(rest, types))],
                                                         names=[f.split()[0] for f in FOUND.split(", ")])

        part = docs.mapInArrow(run, FOUND)
        found = part if found is None else found.unionByName(part)
    return found

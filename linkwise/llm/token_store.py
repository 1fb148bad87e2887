"""Token ids of a corpus in a grammar-compressed, randomly readable table.

Documents are laid out in ascending order of their identifier and cut into
blocks of whole documents. A block is compressed with Re-Pair: pairs of
neighbouring symbols that occur often become a new symbol, again and again. A
block row keeps the rules, the number of ids each symbol stands for and the
compressed sequence, so one document can be decoded without the rest of its block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwise.llm.encoding import TextEncoder

BLOCK_IDS = 1 << 20
MIN_USES = 4
# Replacing ends when a round shortens the sequence by less than one part in this many.
LEAST_GAIN = 20
BINS = 16

BLOCK = ("shard int, first_id long, n_ids long, doc_ids binary, missing binary, doc_lengths binary, "
         "rules binary, rule_lengths binary, symbols binary")


def repair(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """(rules, sequence): symbol ``first_symbol + i`` stands for the pair ``rules[i]``.

    A round replaces every frequent pair at once. Where occurrences overlap,
    the more frequent pair wins, the left one in a tie; replacing goes on with
    the new symbols until no pair is used often enough.
    """
    seq, rules = ids.astype(np.uint32), []
    while len(seq) >= 2 * MIN_USES:
        pairs = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        bins = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BINS)).astype(np.int64)
        # Uses of the pair first, then its hash, so that neighbours rarely tie.
        often = (np.bincount(bins, minlength=1 << BINS) << BINS)[bins] | bins
        pick = often >= MIN_USES << BINS
        pick[1:] &= often[1:] > often[:-1]
        pick[:-1] &= often[:-1] >= often[1:]
        at = np.flatnonzero(pick)
        # One pair per bin becomes a symbol; others that share its bin wait for the next round.
        pairs, bins = pairs[at], bins[at]
        chosen = np.zeros(1 << BINS, np.uint64)
        chosen[bins] = pairs
        same = chosen[bins] == pairs
        at, bins = at[same], bins[same]
        used = np.bincount(bins, minlength=1 << BINS) >= MIN_USES
        symbol = np.cumsum(used, dtype=np.uint32) + np.uint32(first_symbol - 1)
        good = used[bins]
        at = at[good]
        if not len(at):
            break
        seq[at] = symbol[bins[good]]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        kinds = chosen[used]
        rules.append(np.stack([kinds >> np.uint64(32), kinds & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        first_symbol += len(kinds)
        if len(at) * LEAST_GAIN < len(seq):
            break
    return (np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)), seq


def symbol_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Number of ids each rule expands to. A rule only refers to symbols of earlier rounds."""
    n = np.zeros(len(rules), np.int64)
    while (open_ := np.flatnonzero(n == 0)).size:
        sides = rules[open_].astype(np.int64) - first_symbol
        size = np.where(sides < 0, 1, n[np.maximum(sides, 0)])
        n[open_] = np.where((size > 0).all(1), size.sum(1), 0)
    return n


class Decoder:
    """Expansions of all symbols of a block, laid end to end."""

    def __init__(self, rules: np.ndarray, sizes: np.ndarray, vocab_size: int):
        self.sizes = np.concatenate([np.ones(vocab_size, np.int64), sizes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        # The first symbol of every place; replaced by the first half of its rule until it is an id.
        flat = np.repeat(np.arange(len(self.sizes)), self.sizes)
        inside = np.arange(len(flat)) - self.starts[flat]
        while (deep := np.flatnonzero(flat >= vocab_size)).size:
            left, right = rules[flat[deep] - vocab_size].astype(np.int64).T
            skip = self.sizes[left]
            second = inside[deep] >= skip
            flat[deep] = np.where(second, right, left)
            inside[deep] -= np.where(second, skip, 0)
        self.flat = flat.astype("<u4")

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind a run of symbols."""
        n = self.sizes[symbols]
        shift = self.starts[symbols] - (np.cumsum(n) - n)
        return self.flat[np.repeat(shift, n) + np.arange(int(n.sum()))]


def decoder(row: dict, vocab_size: int) -> Decoder:
    return Decoder(np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["rule_lengths"], "<i8"),
                   vocab_size)


def read_ids(row: dict, vocab_size: int, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of a block, expanding only the symbols that hold them."""
    book, symbols = decoder(row, vocab_size), _unpacked(row["symbols"])
    ends = np.cumsum(book.sizes[symbols])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + length, "left")
    before = int(ends[a - 1]) if a else 0
    return book.expand(symbols[a:b + 1])[start - before:start - before + length]


def _packed(symbols: np.ndarray) -> bytes:
    """Symbols as their low and high 16-bit halves, each half together; high halves compress to little."""
    high = (symbols >> np.uint32(16)).astype("<u2")
    return (symbols & np.uint32(0xFFFF)).astype("<u2").tobytes() + high.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(data, "<u2").reshape(2, -1)
    return low.astype(np.uint32) | (high.astype(np.uint32) << np.uint32(16))


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, vocab_size: int, end_id: int | None = 2,
                 partitions: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write compressed blocks below ``path`` in order of the identifier.

    A null text counts as empty; rows without an identifier come first, and
    rows with the same one lie next to each other.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]
    tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def block(shard: int, at: int, keys: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        rules, seq = repair(ids, vocab_size)
        row = (shard, at, len(ids), np.array([k or 0 for k in keys], "<i8").tobytes(),
               np.array([k is None for k in keys], bool).tobytes(),
               np.array([len(t) // 4 for t in texts], "<i8").tobytes(),
               rules.astype("<u4").tobytes(), symbol_lengths(rules, vocab_size).tobytes(), _packed(seq))
        types = [pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 6
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                          names=[f.split()[0] for f in BLOCK.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = TextEncoder(SparkFiles.get(name)), TaskContext.get().partitionId()
        at, size, keys, texts = 0, 0, [], []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(encoder.encode(text.as_py() or "").tobytes() + tail)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(shard, at, keys, texts)
                    at, size, keys, texts = at + size, 0, [], []
        if keys:
            yield block(shard, at, keys, texts)

    n = partitions or max(docs.rdd.getNumPartitions(), 1)
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCK).write.parquet(path))


INDEX = "shard int, doc_id long, local_start long, n_tokens long, ids_crc32 long"


def read_index(spark: SparkSession, path: str, vocab_size: int) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its decoded ids.

    ``start`` counts the ids of all documents before it: the running count in
    a shard was stored with its blocks, and shards are added up from one row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder(row, vocab_size).expand(_unpacked(row["symbols"]))
                n = np.frombuffer(row["doc_lengths"], "<i8")
                ends = np.cumsum(n)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends)]
                key = pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.frombuffer(row["missing"], bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), row["shard"], np.int32)), key, pa.array(ends - n + row["first_id"]),
                     pa.array(n), pa.array(sums, pa.int64())], names=[f.split()[0] for f in INDEX.split(", ")])

    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = shards.select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(run, INDEX).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"))

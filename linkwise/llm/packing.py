"""Documents packed into fixed-length training sequences next to their lexical neighbours.

Documents are first put in an order in which those with rare ids in common follow
each other, wherever in the corpus they stood. Each task then keeps a shard of
that order with a BM25 inverted index over the token ids. The part of a document that doesn't fill whole sequences opens a
sequence as its seed; the unused documents that score best against the seed
fill it up, and the last of them is cut where the sequence ends and seeds the
next one. Only the last sequence of a task can stay short. Document
frequencies for the scores are counted over the whole corpus first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.llm.encoding import TextEncoder
from linkwise.llm.store import written

WINDOW = 2048
SHARD_DOCS = 1024
SHARD_IDS = 1 << 22
K1, B = 1.2, 0.75
# Ids that place a document in the lexical order; later ones part the documents that agree in those before.
ORDER_IDS = 4

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def encode_corpus(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, ids) with the ids of each text and ``end_id`` as little-endian 32-bit integers."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, tail = tokenizer_file.rsplit("/", 1)[-1], np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(SparkFiles.get(name))
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = [encoder.encode(t.as_py() or "").tobytes() + tail for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, ids binary")


def token_frequencies(encoded: DataFrame, vocab_size: int) -> tuple[np.ndarray, int, float]:
    """Documents that hold each id, number of documents and mean length, over the whole corpus.

    The result has one number per vocabulary entry, so it is small whatever the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(vocab_size + 2, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), "<u4")
                seen = np.zeros(vocab_size, bool)
                seen[ids] = True
                n[:-2] += seen
                n[-2:] += 1, len(ids)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["id", "n"])

    rows = (encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
            .toPandas())
    n = np.zeros(vocab_size + 2, np.int64)
    n[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return n[:-2], int(n[-2]), float(n[-1] / max(n[-2], 1))


def lexical_order(encoded: DataFrame, n_with: np.ndarray, idf: np.ndarray) -> DataFrame:
    """The encoded documents, dealt out and sorted so that those with rare ids in common follow each other.

    A document's place is given by weighted min-hashes: each picks one of its
    ids, and two documents get the same pick as often as the ids they share
    make up their joint weight, with the square of the idf as the weight. An id that no other document holds is never
    picked over one that is shared. A running number lets even a crowd of equal
    documents spread over several tasks.
    """
    draws = np.random.default_rng(5).exponential(size=(ORDER_IDS, len(idf)))
    rank = np.full(draws.shape, np.inf, np.float32)
    np.divide(draws, idf.astype(float) ** 2, out=rank, where=(idf > 0) & (n_with > 1), casting="same_kind")
    shared = encoded.sparkSession.sparkContext.broadcast(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, n = shared.value, 0
        for batch in batches:
            keys = []
            for data in batch.column(1):
                ids = np.frombuffer(data.as_buffer(), "<u4")
                keys.append(ids[[row[ids].argmin() for row in rank]].astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary()), pa.array(range(n, n + len(batch)), pa.int64())],
                                             names=["doc_id", "ids", "place", "number"])
            n += len(batch)

    return (encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, place binary, number long")
            .repartitionByRange("place", "number").sortWithinPartitions("place", "number").select("doc_id", "ids"))


class Shard:
    """BM25 index of a few documents. An id found in over half of the corpus carries no weight."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray, mean_length: float):
        terms, counts = zip(*[np.unique(x, return_counts=True) for x in ids])
        doc = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(counts).astype(np.float32)
        norm = K1 * (1 - B + B * np.array([len(x) for x in ids], np.float32) / mean_length)
        useful = idf[term] > 0
        doc, term, tf = doc[useful], term[useful], tf[useful]
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.weight = (idf[term] * tf * (K1 + 1) / (tf + norm[doc])).astype(np.float32)[order]
        self.names, self.first = np.unique(term[order], return_index=True)
        self.size = np.diff(np.append(self.first, len(self.doc)))
        self.terms = [np.searchsorted(self.names, t[idf[t] > 0]) for t in terms]
        self.n = len(ids)

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document of the shard for the distinct ids of the seed."""
        t = self.terms[seed]
        size = self.size[t]
        at = np.repeat(self.first[t] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        return np.bincount(self.doc[at], self.weight[at], self.n)


def pack(encoded: DataFrame, idf: np.ndarray, mean_length: float, window: int = WINDOW) -> DataFrame:
    """Pieces of the encoded documents with their place in the sequences; see :data:`PIECES`."""
    shared = encoded.sparkSession.sparkContext.broadcast(idf)
    names = [f.split()[0] for f in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, sequence, fill = shared.value, TaskContext.get().partitionId() << 40, 0

        def place(key, ids: np.ndarray, start: int, rows: list) -> int:
            """Put ids from ``start`` into the open sequence; returns where they go on."""
            nonlocal sequence, fill
            n = min(window - fill, len(ids) - start)
            rows.append((key, start, n, zlib.crc32(ids[start:start + n]), len(ids), sequence, fill))
            fill += n
            if fill == window:
                sequence, fill = sequence + 1, 0
            return start + n

        def packed(keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            shard, rows = Shard(ids, idf, mean_length), []
            unused, next_seed, seed = np.ones(len(ids), bool), 0, None
            while True:
                if seed is None:
                    while next_seed < len(ids) and not unused[next_seed]:
                        next_seed += 1
                    if next_seed == len(ids):
                        break
                    seed, at = next_seed, 0
                    unused[seed] = False
                while at < len(ids[seed]):
                    at = place(keys[seed], ids[seed], at, rows)
                if fill == 0:
                    seed = None
                    continue
                score = np.where(unused, shard.scores(seed), -1.0)
                best = np.argsort(-score, kind="stable")
                here, seed = sequence, None
                for other in best[:int(unused.sum())]:
                    unused[other], at = False, place(keys[other], ids[other], 0, rows)
                    if sequence != here:
                        seed = int(other) if at < len(ids[other]) else None
                        break
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        keys, ids, size = [], [], 0
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(np.frombuffer(data.as_py(), "<u4"))
                size += len(ids[-1])
                if len(ids) == SHARD_DOCS or size >= SHARD_IDS:
                    yield packed(keys, ids)
                    keys, ids, size = [], [], 0
        if ids:
            yield packed(keys, ids)

    return encoded.select("doc_id", "ids").mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document with their sequence and offset; each id lies in exactly one piece.

    A null or empty text is a document of its end id alone. Repeated rows and
    rows without an identifier are packed like any others. Other columns are ignored.
    """
    encoded = written(encode_corpus(docs, tokenizer_file, end_id, id_col, text_col), "packing-ids")
    size = max(TextEncoder(tokenizer_file).vocab_size, end_id + 1)
    n_with, n_docs, mean_length = token_frequencies(encoded, size)
    idf = np.maximum(np.log((n_docs - n_with + 0.5) / (n_with + 0.5)), 0).astype(np.float32)
    return pack(lexical_order(encoded, n_with, idf), idf, mean_length, window)

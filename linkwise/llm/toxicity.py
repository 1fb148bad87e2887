"""Toxic texts found by a small bidirectional recurrent network.

A text is read in overlapping windows of words. The inputs of a word are the
word itself and its first and last characters, each as a fixed random code
plus how much it leans to toxic texts among the labelled ones. Two gated
recurrent layers read the window forwards and backwards, attention pools their
states, and the text scores as high as its worst window. The network is trained
in numpy on a bounded sample of labelled texts and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linkwise.llm.words import Words, hash_words, mix, split_words

WINDOW, STRIDE, HIDDEN = 64, 48, 8
WORD_BITS, CHAR_BITS, CODE = 16, 12, 5
# Labelled texts of each kind used for training, at most, and windows scored at once.
TRAIN_EACH, BLOCK = 1500, 2048
# Texts that a word is taken to have been seen in beforehand, toxic ones in their usual share.
PRIOR = 4
# Texts that score at least this much count as toxic.
REJECT = 0.7


def word_inputs(w: Words) -> np.ndarray:
    """(words, 3): table places of the word, its first three bytes and its last three."""
    out = np.empty((len(w.starts), 3), np.int32)
    out[:, 0] = hash_words(w) >> np.uint64(64 - WORD_BITS)
    for col, place in ((1, lambda k: w.starts + k), (2, lambda k: w.ends - 1 - k)):
        code = np.zeros(len(w.starts), np.uint64)
        for k in range(3):
            at = place(k)
            ok = (at >= w.starts) & (at < w.ends)
            code = code * np.uint64(257) + np.where(ok, w.data[np.where(ok, at, 0)] | 32, 0).astype(np.uint64)
        out[:, col] = (1 << WORD_BITS) + (col - 1) * (1 << CHAR_BITS) + (mix(code) >> np.uint64(64 - CHAR_BITS)).astype(np.int64)
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length) of all overlapping windows; a text without words has none."""
    n = np.diff(first)
    count = np.where(n > 0, 1 + np.maximum(-(-(n - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(n)), count)
    step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = first[:-1][text] + step * STRIDE
    return text, start, np.minimum(first[1:][text] - start, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Weights of both directions are stacked: input ``(d, 2, 3h)``, recurrent ``(2, h, 3h)``."""

    def __init__(self, codes: np.ndarray, seed: int = 11):
        rng, h, d = np.random.default_rng(seed), HIDDEN, codes.shape[1]
        self.codes = codes
        self.w = {"x": rng.normal(0, 0.3, (d, 6 * h)), "b": np.zeros(6 * h), "u": rng.normal(0, 0.3, (2, h, 3 * h)),
                  "att": rng.normal(0, 0.3, 2 * h), "out": rng.normal(0, 0.3, 2 * h), "bias": np.zeros(1)}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}
        self.shift, self.table = 0.0, None

    def freeze(self) -> None:
        """Multiply the input codes out once, so a word costs three rows of a table."""
        self.table = (self.codes @ self.w["x"]).astype(np.float32)

    def forward(self, inputs: np.ndarray, length: np.ndarray, keep: bool = False):
        """Scores of windows given as ``(n, WINDOW, 3)`` table places; ``keep`` returns all states as well."""
        n, t, _ = inputs.shape
        h = HIDDEN
        if self.table is not None:
            g = self.table[inputs[:, :, 0]]
            g += self.table[inputs[:, :, 1]]
            g += self.table[inputs[:, :, 2]]
        else:
            g = self.codes[inputs].sum(2) @ self.w["x"]
        g = (g + self.w["b"]).reshape(n, t, 2, 3 * h).transpose(1, 2, 0, 3)
        inside = (np.arange(t)[:, None] < length)[:, :, None]
        state, u = np.zeros((2, n, h), np.float32), self.w["u"]
        states = np.empty((t, 2, n, h), np.float32)
        log = []
        for k in range(t):
            x = np.stack([g[k, 0], g[t - 1 - k, 1]])
            on = np.stack([inside[k], inside[t - 1 - k]])
            r = state @ u
            gate = _sigmoid(x[:, :, :2 * h] + r[:, :, :2 * h])
            new = np.tanh(x[:, :, 2 * h:] + gate[:, :, h:] * r[:, :, 2 * h:])
            nxt = np.where(on, new + gate[:, :, :h] * (state - new), state)
            if keep:
                log.append((state, on, r[:, :, 2 * h:], gate, new))
            state = nxt
            states[k, 0], states[t - 1 - k, 1] = state[0], state[1]
        s = np.concatenate([states[:, 0], states[:, 1]], 2)
        e = np.where(inside[:, :, 0], s @ self.w["att"], -1e9)
        a = np.exp(e - e.max(0))
        a /= a.sum(0)
        pooled = np.einsum("tn,tnh->nh", a, s)
        score = pooled @ self.w["out"] + self.w["bias"]
        return (score, (log, s, a, pooled)) if keep else score

    def gradients(self, inputs: np.ndarray, length: np.ndarray, error: np.ndarray, kept) -> dict:
        """Gradients of the loss whose derivative by the scores is ``error``."""
        log, s, a, pooled = kept
        t, n, h = len(log), len(error), HIDDEN
        d = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        dp = error[:, None] * self.w["out"]
        da = np.einsum("tnh,nh->tn", s, dp)
        de = a * (da - (a * da).sum(0))
        d["att"] = np.einsum("tn,tnh->h", de, s)
        ds = a[:, :, None] * dp + de[:, :, None] * self.w["att"]
        u, du = self.w["u"], np.zeros_like(self.w["u"])
        dg = np.zeros((t, 2, n, 3 * h), np.float32)
        back = np.zeros((2, n, h), np.float32)
        for k in reversed(range(t)):
            state, on, rn, gate, new = log[k]
            back = back + np.stack([ds[k, :, :h], ds[t - 1 - k, :, h:]])
            z, r = gate[:, :, :h], gate[:, :, h:]
            live = np.where(on, back, 0)
            dnew = live * (1 - z) * (1 - new * new)
            dz = live * (state - new) * z * (1 - z)
            dr = dnew * rn * r * (1 - r)
            x = np.concatenate([dz, dr, dnew], 2)
            dg[k, 0], dg[t - 1 - k, 1] = x[0], x[1]
            x = np.concatenate([dz, dr, dnew * r], 2)
            du += state.transpose(0, 2, 1) @ x
            back = np.where(on, live * z, back) + x @ u.transpose(0, 2, 1)
        flat = dg.transpose(2, 0, 1, 3).reshape(n * t, 6 * h)
        d |= {"u": du, "b": flat.sum(0), "x": self.codes[inputs].sum(2).reshape(n * t, -1).T @ flat}
        return d


def _leanings(inputs: np.ndarray, first: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Log odds of each table place to occur in a toxic text rather than a clean one, little for rare ones."""
    hits = np.zeros((2, size), np.int64)
    for i in range(len(toxic)):
        hits[toxic[i], np.unique(inputs[first[i]:first[i + 1]])] += 1
    share = toxic.mean()
    odds = (hits[1] + PRIOR * share) / (hits[0] + PRIOR * (1 - share))
    return np.clip(np.log(odds * (1 - share) / share), -3, 5)


def gather(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = start[:, None] + np.minimum(np.arange(WINDOW), length[:, None] - 1)
    return inputs[at]


def train(texts: list[str], toxic: np.ndarray) -> Network | None:
    """A network for the labelled texts; None without at least two texts of each kind.

    Every fourth text of a kind is kept out of the fit and sets the score from which texts are rejected.
    """
    toxic = np.asarray(toxic, np.int64)
    if min((toxic == 0).sum(), (toxic == 1).sum()) < 2:
        return None
    place = np.empty(len(toxic), np.int64)
    for k in (0, 1):
        place[toxic == k] = np.arange((toxic == k).sum())
    apart = place % 4 == 1
    net = _fit_network([t for t, a in zip(texts, apart) if not a], toxic[~apart])
    w = split_words(pa.array([t for t, a in zip(texts, apart) if a], pa.large_string()))
    net.shift = float(np.log(REJECT / (1 - REJECT))) - _best_cut(_score_worst(net, w), toxic[apart])
    return net


def _fit_network(texts: list[str], toxic: np.ndarray, rounds: int = 3, seed: int = 5) -> Network:
    rng = np.random.default_rng(seed)
    w = split_words(pa.array(texts, pa.large_string()))
    inputs = word_inputs(w)
    size = (1 << WORD_BITS) + 2 * (1 << CHAR_BITS)
    codes = np.zeros((size, 3 * CODE), np.float32)
    lean = _leanings(inputs, w.first, toxic, size)
    for i, (a, b) in enumerate([(0, 1 << WORD_BITS), (1 << WORD_BITS, size - (1 << CHAR_BITS)), (size - (1 << CHAR_BITS), size)]):
        codes[a:b, CODE * i] = lean[a:b]
        codes[a:b, CODE * i + 1:CODE * (i + 1)] = rng.normal(0, 0.3, (b - a, CODE - 1))
    net = Network(codes)
    text, start, length = windows(w.first)
    total = np.concatenate([[0], np.cumsum(np.maximum(lean[inputs[:, 0]] - 1, 0))])
    worth = total[start + length] - total[start]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.w.items()}
    step = 0
    for turn in range(rounds):
        # The window that looks worst stands for its text; clean texts add others at random.
        order = np.lexsort([worth, text])
        worst = order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]
        clean = np.flatnonzero(toxic[text] == 0)
        chosen = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)))])
        for part in np.array_split(rng.permutation(chosen), max(len(chosen) // 64, 60)):
            x, y = gather(inputs, start[part], length[part]), toxic[text[part]]
            score, kept = net.forward(x, length[part], keep=True)
            error = ((_sigmoid(score) - y) * np.where(y == 1, 2.0, 1.0) / len(part)).astype(np.float32)
            step += 1
            for k, g in net.gradients(x, length[part], error, kept).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.w[k] -= (0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        worth = _score_windows(net, inputs, start, length)
    net.freeze()
    return net


def _best_cut(score: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic from clean texts best, a clean text lost counting double; the middle of the gap there."""
    order = np.argsort(score, kind="stable")
    score, toxic = np.clip(score[order], -20, 20), toxic[order]
    gain = np.cumsum(2 * (toxic == 0) / max((toxic == 0).sum(), 1) - (toxic == 1) / max((toxic == 1).sum(), 1))
    i = int(np.argmax(gain))
    return float(score[i] + score[min(i + 1, len(score) - 1)]) / 2


def _score_windows(net: Network, inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.float32)
    for i in range(0, len(start), BLOCK):
        s = slice(i, i + BLOCK)
        out[s] = net.forward(gather(inputs, start[s], length[s]), length[s])
    return out


def _score_worst(net: Network, w: Words) -> np.ndarray:
    """Score of the worst window of each text, minus infinity for texts without words."""
    text, start, length = windows(w.first)
    top = np.full(len(w.first) - 1, -np.inf)
    if len(text):
        np.maximum.at(top, text, _score_windows(net, word_inputs(w), start, length))
    return top


def score_texts(net: Network | None, texts: pa.Array) -> np.ndarray:
    """A score from 0 to 1 per text; texts without words score 0, and so does everything without a network."""
    out = np.zeros(len(texts))
    if net is None:
        return out
    for i in range(0, len(texts), 256):
        top = _score_worst(net, split_words(texts.slice(i, 256)))
        out[i:i + 256] = np.where(np.isfinite(top), _sigmoid(np.maximum(top, -99) + net.shift), 0.0)
    return out


def held_out(doc_id) -> F.Column:
    """Whether a row is kept away from training: by the CRC-32 of its identifier as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, each: int = TRAIN_EACH) -> Network | None:
    """Train on at most ``each`` toxic and ``each`` clean texts that aren't held out, picked by hashed identifier."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    pick = lambda k: (known.where(F.col("toxic") == k).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                      .orderBy(F.xxhash64("doc_id"), "doc_id").limit(each))
    chosen = pick(0).unionByName(pick(1))
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic", "text"]))
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with a column ``score`` added (replacing one of that name). Null texts count as empty."""
    # Packed along with its class, so that executors can open it without this package.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(net))
    base = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = cloudpickle.loads(shared.value)
        for batch in batches:
            score = score_texts(net, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    return base.mapInArrow(run, StructType([*base.schema.fields, StructField("score", DoubleType())]))

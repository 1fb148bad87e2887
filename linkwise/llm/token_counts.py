"""Token counts of whole texts by a tokenizer compiled into a finite-state transducer.

Byte-pair encodings have a useful property: what a prefix of a word encodes to
depends only on the last token at each earlier border, as long as a token in
progress may still reach back to it. That makes a deterministic machine: a
state is the set of borders a longer token could still start from, each with
the token that ends there; a transition reads one symbol and states by how much
the number of tokens changes. States are made when a text first needs them.

Long texts are cut into chunks anywhere. A chunk maps the state it is entered
with to a count and the state it leaves, and these maps compose associatively,
so running counts over all chunks are a parallel prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 16
# Words and states remembered by a task; beyond that the memory is emptied and built anew.
MAX_WORDS = 1 << 20
MAX_STATES = 1 << 18

# Words of printable ASCII and Latin letters are split here; the library's own steps split the rest.
_SIMPLE = re.compile("[!-~\xa1-\xac\xae-\u012f\u0132-\u024f]*")
_LETTERS, _NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
# Byte-level models write a byte that isn't printable Latin-1 as the next free character from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_SYMBOLS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
# White space that str.split() knows but the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class _State:
    """``borders``: (position before the end, last token there, its count relative to the end)."""

    __slots__ = ("tail", "borders", "next", "last")

    def __init__(self, tail: str, borders: tuple):
        self.tail, self.borders, self.next, self.last = tail, borders, {}, {}


class Transducer:
    """Counts the tokens of words; built from the merges and end-of-word mark of a BPE model."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {p: i for i, p in reversed(list(enumerate(pairs)))}
        self.suffix = suffix
        self.tokens = {a + b for a, b in pairs} | {t for t in vocab if len(t.removesuffix(suffix) if suffix else t) == 1}
        self.starts = {t[:i] for t in self.tokens for i in range(1, len(t))} | {""}
        self.joins: dict[tuple[str, str], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state("", ((0, None, 0),))

    def _state(self, tail: str, borders: tuple) -> _State:
        key = (tail, borders)
        if key not in self.states:
            self.states[key] = _State(tail, borders)
        return self.states[key]

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1), key=lambda i: (self.rank.get((symbols[i], symbols[i + 1]), 1 << 60), i))
            if (symbols[best], symbols[best + 1]) not in self.rank:
                break
            symbols[best:best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix):
            body = token[:-len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def _adjacent(self, a: str | None, b: str) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when their text is encoded as one."""
        if a is None:
            return True
        if (a, b) not in self.joins:
            self.joins[a, b] = self._merge(self._symbols(a) + self._symbols(b)) == [a, b]
        return self.joins[a, b]

    def _step(self, state: _State, symbol: str) -> tuple[str, int]:
        """Last token after reading ``symbol`` and the change of the count."""
        for back, last, count in state.borders:
            token = state.tail[len(state.tail) - back:] + symbol
            if token in self.tokens and self._adjacent(last, token):
                return token, count + 1
        raise ValueError(f"no token ends with {symbol!r}")

    def _read(self, state: _State, symbol: str) -> tuple[_State, int]:
        token, change = self._step(state, symbol)
        text = state.tail + symbol
        tail = next(text[i:] for i in range(len(text) + 1) if text[i:] in self.starts)
        borders = tuple((b + 1, last, c - change) for b, last, c in state.borders if b + 1 <= len(tail))
        got = state.next[symbol] = (self._state(tail, (*borders, (0, token, 0))), change)
        return got

    def count(self, word: str) -> int:
        """Tokens of a word given in the model's own symbols, without the end-of-word mark."""
        if len(self.states) > MAX_STATES:
            self.clear()
        state, total = self.start, 0
        for c in word[:-1]:
            got = state.next.get(c) or self._read(state, c)
            state = got[0]
            total += got[1]
        end = word[-1]
        if end not in state.last:
            state.last[end] = self._step(state, end + self.suffix)[1]
        return total + state.last[end]


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``first`` and ``last`` are the parts of words cut by its ends.

    ``tokens`` is None for a chunk inside one word, whose text is then ``first``.
    """

    first: str
    tokens: int | None
    last: str


class WordTable(dict):
    """Token counts of white-space separated words, compiled as they are met."""

    def __init__(self, tokenizer_file: str):
        import tokenizers

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.lib = tokenizers.Tokenizer.from_file(tokenizer_file)
        model = spec["model"]
        self.machine = Transducer(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"])
                                  ) if spec["added_tokens"] else None
        self.marks = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        if _SIMPLE.fullmatch(word):
            pieces = _PIECES.findall(word.lower())
            if not word.isascii():
                pieces = [p.encode().decode("latin-1").translate(_SYMBOLS) for p in pieces]
        else:
            plain = self.lib.normalizer.normalize_str(word)
            pieces = [p for p, _ in self.lib.pre_tokenizer.pre_tokenize_str(plain)]
        n = self[word] = sum(map(self.machine.count, pieces))
        return n

    def words(self, text: str) -> int:
        """Tokens of a text that begins and ends at word borders."""
        if _SEPARATORS.search(text):
            return sum(self[w] for w in re.split("[ \t\n\r\x0b\x0c]+", text) if w)
        return sum(map(self.__getitem__, text.split()))

    def chunk(self, text: str) -> ChunkMap:
        edge = re.search(r"[ \t\n\r\x0b\x0c]", text)
        if not edge:
            return ChunkMap(text, None, "")
        last = max(text.rfind(c) for c in " \t\n\r\x0b\x0c") + 1
        return ChunkMap(text[:edge.start()], self.words(text[edge.start():last]), text[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if a.tokens is None:
            return ChunkMap(a.first + b.first, b.tokens, b.last)
        if b.tokens is None:
            return ChunkMap(a.first, a.tokens, a.last + b.first)
        return ChunkMap(a.first, a.tokens + self.words(a.last + b.first) + b.tokens, b.last)

    def prefix_scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Maps of all prefixes, in pairs of chunks, then pairs of pairs."""
        if len(maps) < 2:
            return maps
        pairs = self.prefix_scan([self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])])
        return [maps[0], *(pairs[i // 2] if i % 2 else self.compose(pairs[i // 2 - 1], maps[i])
                           for i in range(1, len(maps)))]

    def count(self, text: str) -> int:
        """Tokens of a whole text; the model's special strings count as one token each."""
        if self.special and any(m in text for m in self.marks):
            return sum(map(self._plain, self.special.split(text))) + len(self.special.findall(text))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self.words(text)
        maps = [self.chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        whole = self.prefix_scan(maps)[-1]
        return (whole.tokens or 0) + self.words(whole.first) + self.words(whole.last)


COUNTED = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: bytes, tokens and whether the text is longer than ``limit`` tokens.

    ``tokenizer_file`` is a BPE model with an end-of-word mark as the
    ``tokenizers`` library stores it; it is shipped to the executors. A null
    text counts as empty (no tokens). Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(SparkFiles.get(name))
        for batch in batches:
            n = pa.array([table.count(t.as_py() or "") for t in batch.column(2)], pa.int64())
            over = pa.array([x.as_py() > limit for x in n], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n, over],
                                             names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long"), F.octet_length(text).cast("long"), text).mapInArrow(run, COUNTED)

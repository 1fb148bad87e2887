"""Secrets in texts, also below layers of encoding.

A text is a worklist of layers. Every layer is scanned for secrets, then
unwrapped: percent escapes and character escapes of the whole layer, and each
base64 run in it, which may go on over line breaks and hold compressed data.
Encoded data can begin anywhere in a run, such as after a slash of a path, so a
run is decoded at all four alignments and searched for text and streams. What comes out is a new
layer, until nothing new appears; a layer seen before is not opened again, so
data that decodes to itself ends too. Every character of a layer knows the
range of the original text it came from, and so do the secrets found there.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import html
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# An escape character that was itself escaped many times over (%252525, &amp;amp;amp;) is undone in one step.
_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(\\(?:u005[cC]|x5[cC])+|&(?:amp;|#38;|#[xX]26;)+)|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{2,7};|&#[xX][0-9A-Fa-f]{2,6};|&(?:quot|apos|amp|lt|gt);")
_BREAK = r"(?:[\x20\t]*+[\r\n][\x20\t\r\n]*+)"
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?=(?:[A-Za-z0-9+/_-]|{_BREAK}){{16}})"
                     rf"[A-Za-z0-9+/_-]++(?:{_BREAK}[A-Za-z0-9+/_-]++)*+")
_STANDARD = bytes.maketrans(b"-_", b"+/")
# UTF-8 without control characters, long enough for the shortest secret.
_PLAIN = re.compile(rb"(?:[\t-\r\x20-\x7e]|\xc2[\xa0-\xbf]|[\xc3-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]"
                    rb"|\xed[\x80-\x9f][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xf0[\x90-\xbf][\x80-\xbf]{2}"
                    rb"|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}+")
_STREAM = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\x00|\x78[\x01\x5e\x9c\xda]")
# Most characters that compressed data in one text may expand to; data beyond it stays closed and is counted.
MAX_INFLATED = 64 << 20


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of secrets in plain sight, leftmost and non-overlapping per kind."""
    found = []
    low = text.lower()
    if any(w in low for w in ("passw", "secret", "token", "api")):
        # A match whose value is too short still uses up its characters.
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return found


class _Layer:
    """A decoded text; characters ``i`` came from original characters ``starts[i]`` to ``ends[i]``."""

    def __init__(self, text: str, starts: np.ndarray | None, ends: np.ndarray | None):
        self.text, self.starts, self.ends = text, starts, ends

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def replaced(self, parts: list[tuple[int, int, str, bool]]) -> _Layer:
        """The layer with ranges replaced by decoded text."""
        starts = self.starts if self.starts is not None else np.arange(len(self.text), dtype=np.int32)
        ends = self.ends if self.ends is not None else starts + 1
        texts, s, e, at = [], [], [], 0
        for a, b, new, _ in parts:
            texts += [self.text[at:a], new]
            s += [starts[at:a], np.full(len(new), starts[a], np.int32)]
            e += [ends[at:a], np.full(len(new), ends[b - 1], np.int32)]
            at = b
        return _Layer("".join([*texts, self.text[at:]]), np.concatenate([*s, starts[at:]]),
                      np.concatenate([*e, ends[at:]]))

    def below(self, at: np.ndarray, first: np.ndarray, last: np.ndarray, text: str) -> _Layer:
        """Text decoded from the base64 characters ``at``; its characters came from bytes ``first`` to ``last``."""
        a, b = at[8 * first // 6], at[np.minimum((8 * last + 7) // 6, len(at) - 1)]
        if self.starts is None:
            return _Layer(text, a.astype(np.int32), (b + 1).astype(np.int32))
        return _Layer(text, self.starts[a], self.ends[b])


def _inflate(data: memoryview, room: int) -> tuple[bytes, int] | None:
    """Content and size of the gzip, zlib, bzip2 or xz stream at the start; None if it is none, MemoryError beyond ``room`` bytes."""
    if data[:2] == b"\x1f\x8b" or data[0] == 0x78:
        opened = zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        opened = bz2.BZ2Decompressor()
    else:
        opened = lzma.LZMADecompressor()
    try:
        out = opened.decompress(data, room + 1)
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return None
    if len(out) > room:
        raise MemoryError
    return out, len(data) - len(opened.unused_data)


def _texts(data: bytes) -> Iterator[tuple[str, int, np.ndarray]]:
    """Stretches of text in the data, with their start and the first byte of each character and of the end."""
    for m in _PLAIN.finditer(data):
        lead = np.flatnonzero((np.frombuffer(m[0], np.uint8) & 0xC0) != 0x80)
        yield m[0].decode("utf-8"), m.start(), np.append(lead, len(m[0]))


def _unwrap(layer: _Layer, room: int) -> tuple[list[_Layer], int, int]:
    """Layers directly below this one, characters inflated, and streams left closed for lack of room."""
    text, out, used, closed = layer.text, [], 0, 0
    if "%" in text:
        parts = [(m.start(), m.end(), bytes.fromhex("".join(_BYTE.findall(m[0]))).decode("utf-8", "replace"), False)
                 for m in _PERCENT.finditer(text)]
        out += [layer.replaced(parts)] if parts else []
    if "\\" in text or "&" in text:
        parts = [(m.start(), m.end(), m[0][0] if m[1] else html.unescape(m[0]) if m[0][0] == "&" else chr(int(m[0][2:], 16)), False)
                 for m in _ESCAPE.finditer(text)]
        out += [layer.replaced(parts)] if parts else []
    for m in _BASE64.finditer(text):
        chars = np.frombuffer(m[0].encode("ascii"), np.uint8)
        where = np.flatnonzero(chars > 32)
        run = chars[where].tobytes().translate(_STANDARD)
        for k in range(4):
            part = run[k:len(run) - ((len(run) - k) % 4 == 1)]
            data, at = binascii.a2b_base64(part + b"=" * (-len(part) % 4)), where[k:] + m.start()
            out += [layer.below(at, start + lead[:-1], start + lead[1:] - 1, new) for new, start, lead in _texts(data)]
            end = 0
            while stream := _STREAM.search(data, end):
                start, end = stream.start(), stream.start() + 1
                try:
                    inner = _inflate(memoryview(data)[start:], room - used)
                except MemoryError:
                    closed += 1
                    continue
                if inner:
                    end, used = start + max(inner[1], 1), used + len(inner[0])
                    for new, _, _ in _texts(inner[0]):
                        whole = np.zeros(len(new), np.int64)
                        out.append(layer.below(at, whole + start, whole + end - 1, new))
    return out, used, closed


def scan_text(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], int, int]:
    """Plain secrets, all secrets, layers opened and compressed streams left closed."""
    base = find_secrets(text)
    spans = set(base)
    seen: set[bytes] = set()
    work, opened, room, closed = deque([_Layer(text, None, None)]), 0, MAX_INFLATED, 0
    while work:
        layer = work.popleft()
        below, used, shut = _unwrap(layer, room)
        room, closed = room - used, closed + shut
        for new in below:
            mark = hashlib.blake2b(new.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            mark += np.array([new.starts[0], new.ends[-1]] if new.text else [0, 0], np.int64).tobytes()
            if mark in seen:
                continue
            seen.add(mark)
            opened += 1
            spans.update((k, *new.origin(a, b)) for k, a, b in find_secrets(new.text))
            work.append(new)
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    return sorted(base, key=order), sorted(spans, key=order), opened, closed


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


SCANNED = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
           "n_layers long, n_closed long")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in SCANNED.split(", ")]
    for batch in batches:
        rows = []
        for text in batch.column(1):
            base, spans, opened, closed = scan_text(text.as_py() or "")
            n = [sum(k == kind for k, _, _ in base) for kind in KINDS]
            rows.append((*n, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), opened, closed))
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()] * 2
        cols = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *cols], names=names)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with counts of plain secrets and the spans of all secrets.

    Spans are ``kind:start:end`` in code points of the original text, end
    exclusive. ``n_layers`` counts decoded layers, ``n_closed`` compressed
    streams too large to open. A null text counts as empty; an empty text has
    no spans. Other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_scan, SCANNED)


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text in batch.column("text"):
            text = text.as_py()
            parts, at = [], 0
            for kind, a, b in scan_text(text)[1] if text else ():
                if b <= at:
                    continue
                parts += [text[at:max(a, at)], "" if a < at else f"<{kind}>"]
                at = b
            texts.append("".join([*parts, text[at:]]) if parts else text)
        i = batch.schema.get_field_index("text")
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if k == i else c
                                          for k, c in enumerate(batch.columns)], names=batch.schema.names)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text``, encoded ones too, replaced by its kind in angle brackets.

    Rows and all other columns stay as they are; a column ``n_chars`` of the
    text's length is brought up to date. Null texts stay null.
    """
    out = docs.mapInArrow(_mask, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out

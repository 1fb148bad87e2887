"""Token ids of whole texts for byte-level BPE models stored by the ``tokenizers`` library.

The model file gives the vocabulary and the special strings; the merging is
done by ``tiktoken``, which gives the same ids several times faster.
"""

from __future__ import annotations

import json

import numpy as np

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_symbol() -> dict[str, int]:
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Ids as the ``tokenizers`` library gives them without added special tokens.

    Special strings inside a text become their own ids, as in that library.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{tokenizer_file} is not a plain byte-level model")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_symbol()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.vocab_size = max(*ranks.values(), *special.values()) + 1
        self._model = tiktoken.Encoding("ids", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._file, self._library = tokenizer_file, None

    def encode(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit integers."""
        try:
            if any(s in text for s in self._special):
                return np.array(self._model.encode(text, allowed_special="all"), "<u4")
            return self._model.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        except ValueError:  # a run of about a million blanks is more than its pattern search can take
            return np.array(self._whole().encode(text, add_special_tokens=False).ids, "<u4")

    def _whole(self):
        """The slower library that the model file is made for."""
        if self._library is None:
            import tokenizers

            self._library = tokenizers.Tokenizer.from_file(self._file)
            self._library.no_truncation()
            self._library.no_padding()
        return self._library

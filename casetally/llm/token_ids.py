"""Byte-level BPE token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}  # texts that stand for one id of their own
_REMEMBERED = 200_000  # words that a worker keeps; it encodes further ones each time

# A space beside other white space, or white space at an end. Elsewhere every space begins a new token.
_ODD_SPACE = re.compile(r"\s | \s|\A\s|\s\Z")


class TokenIds:
    """Encodes texts to unsigned 32-bit ids; a special token written out in a text gets its own id."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._spaced = np.zeros(max(ranks.values()) + 1, bool)
        self._spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), "<u4")

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        for special, own in SPECIAL.items():
            if special in text:
                return own.to_bytes(4, "little").join(map(self.encode, text.split(special)))
        if not text or _ODD_SPACE.search(text):
            return self._ids(text).tobytes()
        first, *rest = text.split(" ")
        found = list(map(self._words.get, rest))
        if None in found:
            self._add(rest, found)
        return self._ids(first).tobytes() + b"".join(found)

    def _add(self, words: list[str], found: list[bytes | None]) -> None:
        """Encode the unknown words in one go; each begins at an id whose token begins with a space."""
        unknown = [i for i, ids in enumerate(found) if ids is None]
        ids = self._ids(" " + " ".join([words[i] for i in unknown]))
        begins = (np.flatnonzero(self._spaced[ids]) * 4).tolist()
        held = ids.tobytes()
        for i, low, high in zip(unknown, begins, [*begins[1:], len(held)], strict=True):
            found[i] = held[low:high]
            if len(self._words) < _REMEMBERED and len(words[i]) < 64:
                self._words[words[i]] = found[i]


@lru_cache(maxsize=2)
def token_ids(ranks_path: str) -> TokenIds:
    """The worker's own encoder for a rank file."""
    return TokenIds(ranks_path)

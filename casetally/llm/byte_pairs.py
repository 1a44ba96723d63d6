"""Byte-level BPE encoding and decoding of whole texts with padded matrices of token ids.

A text is cut into words by a split pattern. Distinct words that a worker meets for the first time
are encoded together: words of similar length lie as rows of one padded matrix, and in each
round every row merges its leftmost pair of lowest rank. All rows thus lose one column a
round, which closes the gaps; rows without a pair left are done and leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)  # the rank of a pair that never merges
_WIDE = 64  # longer words are encoded one by one, all pairs of the lowest rank at once
_REMEMBERED = 400_000  # words that a worker keeps
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Ranks of pairs of ids, in an open hash table that is read for whole arrays at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = self._keys(left, right)
        bits = max(4, int(len(keys) * 4).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._held, self._rank = np.zeros(1 << bits, np.uint64), np.full(1 << bits, _NONE, np.int32)
        slot, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):  # the first key to reach a free slot stays, the others move on by one
            free = self._held[slot[waiting]] == 0
            slots, first = np.unique(slot[waiting[free]], return_index=True)
            placed = waiting[free][first]
            self._held[slots], self._rank[slots] = keys[placed], rank[placed]
            waiting = np.setdiff1d(waiting, placed)
            slot[waiting] = (slot[waiting] + 1) & self._last

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left.astype(np.uint64) + np.uint64(1)) << np.uint64(32)) | (right.astype(np.uint64) + np.uint64(1))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self._shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ids below zero are padding, and never merge."""
        keys = self._keys(left, right)
        slot = self._slots(keys)
        held, found = self._held[slot], self._rank[slot]
        open_ = np.flatnonzero((held != keys) & (held != 0))
        found[held != keys] = _NONE
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self._last
            held = self._held[slot[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self._rank[slot[open_[hit]]]
            open_ = open_[~hit & (held != 0)]
        return found


class BytePairs:
    """Encoder and decoder for the ranks of a vocabulary: token bytes and their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        found = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, rank = np.array(found, np.int32).reshape(-1, 3).T
        self._pairs = PairRanks(left, right, rank)
        # Ids that can go on into a pair of lower rank than their own; others let all pairs of their rank merge at once.
        self._early = {*left[rank < left].tolist(), *right[rank < right].tolist()}
        self._split = regex.compile(PATTERN)
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each, lowest first."""
        words = list(map(self._split.findall, texts))
        new = list(set().union(*words).difference(self._words))
        if len(self._words) + len(new) > _REMEMBERED:
            self._words.clear()
            new = list(set().union(*words))
        self._words.update(zip(new, self.encode_words([w.encode() for w in new]), strict=True))
        return [b"".join(map(self._words.__getitem__, found)) for found in words]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of single words; a word that is a token itself is its own id."""
        out: list[bytes] = [self.ranks[w].to_bytes(4, "little") if w in self.ranks else b"" for w in words]
        groups: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if not out[i] and word:
                groups.setdefault((len(word) + 7) // 8 * 8, []).append(i)
        for width, members in groups.items():
            if width > _WIDE:
                for i in members:
                    out[i] = self._long_word(words[i])
                continue
            padded = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in members]), np.uint8).reshape(-1, width)
            lengths = np.array([len(words[i]) for i in members])
            rows = np.where(np.arange(width) < lengths[:, None], self._bytes[padded], np.int32(-1))
            for i, ids in zip(members, self._merged(rows, lengths), strict=True):
                out[i] = ids
        return out

    def _merged(self, rows: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The final ids of each row of a matrix of byte ids, padded with -1."""
        out, at = [b""] * len(rows), np.arange(len(rows))
        ranks = self._pairs.of(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            done = lowest == _NONE
            if done.any():
                for i, ids, n in zip(at[done].tolist(), rows[done].astype("<u4"), lengths[done].tolist(), strict=True):
                    out[i] = ids[:n].tobytes()
                rows, ranks, at, lengths, best, lowest = (x[~done] for x in (rows, ranks, at, lengths, best, lowest))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            rows[each, best] = lowest
            keep = np.ones(rows.shape, bool)
            keep[each, best + 1] = False
            rows = rows[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[each, best] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            lengths = lengths - 1
            for side in (best - 1, best):  # the merged id has new pairs on both sides
                inside = (side >= 0) & (side < ranks.shape[1])
                r, c = each[inside], side[inside]
                ranks[r, c] = self._pairs.of(rows[r, c], rows[r, c + 1])
            if not ranks.shape[1]:
                ranks = np.full((len(rows), 1), _NONE, np.int32)
        return out

    def _long_word(self, word: bytes) -> bytes:
        """One long row, whose pairs of the lowest rank merge in one go from left to right."""
        row = self._bytes[np.frombuffer(word, np.uint8)]
        ranks = self._pairs.of(row[:-1], row[1:])
        while len(ranks) and (lowest := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == lowest)
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of neighbouring pairs, every second one merges
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
            if int(lowest) in self._early:
                at = at[:1]
            row[at] = lowest
            row = np.delete(row, at + 1)
            ranks = np.delete(ranks, at)
            at = at - np.arange(len(at))
            for side in (at - 1, at):
                side = side[(side >= 0) & (side < len(ranks))]
                ranks[side] = self._pairs.of(row[side], row[side + 1])
        return row.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's own encoder for a rank file: one token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids (four bytes each, lowest first) and decoded (the bytes they stand for) of every row.

    Null and empty texts have no ids. Repeated rows are kept, further columns are left out, and an
    empty table gives no rows. Each executor reads the rank file at `ranks_path`.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(ranks_path)
        for batch in batches:
            for part in slices(batch):
                ids = codec.encode([text or "" for text in part["text"].to_pylist()])
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array(map(codec.decode, ids), pa.binary())})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def byte_pair_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number and digest of every text's ids, and the digest of the text decoded from them; see `encoded`."""
    return encoded(docs, ranks_path).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                            F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

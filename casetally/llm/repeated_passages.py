"""Removal of word sequences that an earlier document holds.

Texts are parsed by recompression: in each round, runs of one symbol and then pairs of
symbols become new symbols, named by a hash of what they stand for. The same pair gets
the same name in every task without asking, so equal passages hold equal symbols apart from a few
words at their ends. Symbols that occur in one document only rule out all windows around them.
The windows that are left are compared across the corpus, and the words of each window that
starts in a document with a smaller id are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm import exchange
from casetally.llm.words import mix, split_words, windows

ROUNDS = (1, 2, 4)  # words up to which a symbol may still be joined
MARGIN = sum(2 * longest for longest in ROUNDS)  # words at a passage's ends where its symbols may differ
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NOBODY = 2**63 - 1


def symbols(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and number of words of each symbol after all rounds."""
    name, start = words, np.arange(len(words))
    size = np.ones(len(words), np.int64)
    for turn, longest in enumerate(ROUNDS):
        # runs of one symbol
        same = np.zeros(len(name), bool)
        same[1:] = (name[1:] == name[:-1]) & (document[start[1:]] == document[start[:-1]])
        first = np.flatnonzero(~same)
        times = np.diff(np.append(first, len(name)))
        name, start = np.where(times > 1, mix(name[first] * _ODD + times.astype(np.uint64)), name[first]), start[first]
        size = size[first] * times
        # pairs of a left and a right symbol
        right = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        free = size <= longest
        pair = np.zeros(len(name), bool)
        pair[:-1] = free[:-1] & free[1:] & ~right[:-1] & right[1:] & (document[start[1:]] == document[start[:-1]])
        at = np.flatnonzero(pair)
        name, size, gone = name.copy(), size.copy(), np.ones(len(name), bool)
        name[at] = mix(name[at] * _ODD ^ mix(name[at + 1]))
        size[at] += size[at + 1]
        gone[at + 1] = False
        name, start, size = name[gone], start[gone], size[gone]
    return name, start, size


class _Group:
    """Words, windows and symbols of one group's documents, smallest doc_id first."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.take(np.argsort(table["doc_id"].fill_null(_NOBODY).to_numpy(), kind="stable"))
        self.ids = self.table["doc_id"].fill_null(_NOBODY).to_numpy()
        self.words = split_words(self.table["text"])
        self.document, self.hashes, self.size = self.words.document(), self.words.hashes(), window
        keys = windows(self.hashes, window)
        self.at = np.flatnonzero(self.document[window - 1 :] == self.document[: len(keys)]) if len(keys) else np.zeros(0, np.int64)
        self.keys = keys[self.at]

    def long_symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        name, start, size = symbols(self.hashes, self.document)
        long = size > 1
        return name[long], start[long], size[long]


def _symbol_keys(group: _Group) -> tuple[np.ndarray, np.ndarray]:
    """Distinct symbols, and 1 for those that two documents of the group hold."""
    name, start, _ = group.long_symbols()
    keys, at = np.unique(name, return_inverse=True)
    owner = group.document[start]
    first = np.full(len(keys), len(group.ids))
    np.minimum.at(first, at, owner)
    shared = np.zeros(len(keys), np.uint8)
    shared[at[owner > first[at]]] = 1
    return keys, shared


def kept_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of every text once repeated passages are gone.

    A word goes if it lies in a run of `window` words that also starts in a document with
    a smaller doc_id; the input decides, not what is left of it. Takes doc_id and text of
    each row (other columns are ignored). Null texts have no words; rows without
    a doc_id count as the largest; repeated doc_ids do not remove each other's words.
    Returns doc_id, n_words, n_removed and kept, the remaining words joined by one space.
    """
    texts = exchange.grouped(docs)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask_symbols(key, table):
        return exchange.asked(key[0].as_py(), ranges, *_symbol_keys(_Group(table, window)))

    def shared_symbols(table: pa.Table) -> pa.Table:
        keys, shared = list(exchange.rows_of(table, "v0")), list(exchange.rows_of(table, "v1"))
        _, at, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        marks = (times > 1) | (np.bincount(at, np.concatenate(shared), len(times)) > 0)
        parts = np.split(marks[at].astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"part": table["part"], "group": table["group"], "v0": pa.array([exchange.packed(np.packbits(p)) for p in parts], pa.binary()),
                         "n": pa.array([len(p) for p in parts], pa.int64())})

    def ask_windows(key, table, answers):
        group = _Group(table, window)
        name, start, size = group.long_symbols()
        answers = answers.sort_by("part")
        bits = [np.unpackbits(b, count=n) for b, n in zip(exchange.rows_of(answers, "v0"), answers["n"].to_pylist(), strict=True)]
        alone = ~np.concatenate(bits).astype(bool)[np.searchsorted(np.unique(name), name)] if len(name) else np.zeros(0, bool)
        # the windows that hold a symbol of one document well inside begin between these places
        low, high = start[alone] + size[alone] + MARGIN - window, start[alone] - MARGIN + 1
        inside = (low < high) & (high > 0)
        change = np.zeros(len(group.hashes) + 1, np.int64)
        np.add.at(change, np.maximum(low[inside], 0), 1)
        np.add.at(change, high[inside], -1)
        possible = np.cumsum(change)[group.at] <= 0
        keys, first = np.unique(group.keys[possible], return_index=True)
        return exchange.asked(key[0].as_py(), ranges, keys, (group.ids[group.document[group.at[possible]]][first].astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)))

    def earlier(table: pa.Table) -> pa.Table:
        """For each group, the keys that a smaller doc_id of another group has, with that id."""
        keys, ids = list(exchange.rows_of(table, "v0")), list(exchange.rows_of(table, "v1"))
        all_ids = np.concatenate(ids).astype(np.uint64)
        found, at = np.unique(np.concatenate(keys).astype(np.uint64), return_inverse=True)
        least = np.full(len(found), 2**64 - 1, np.uint64)
        np.minimum.at(least, at, all_ids)
        out, low = [], 0
        for k in keys:
            best = least[at[low : low + len(k)]]
            less = best < all_ids[low : low + len(k)]
            out.append((exchange.packed(k[less]), exchange.packed(best[less])))
            low += len(k)
        return pa.table({"part": table["part"], "group": table["group"], "v0": pa.array([x[0] for x in out], pa.binary()), "v1": pa.array([x[1] for x in out], pa.binary())})

    def remove(key, table, answers):
        group = _Group(table, window)
        owner = group.ids[group.document[group.at]]
        _, first, at = np.unique(group.keys, return_index=True, return_inverse=True)
        gone = owner[first][at] < owner
        keys, ids = exchange.in_order(answers, "v0").astype(np.uint64), exchange.in_order(answers, "v1").astype(np.uint64)
        if len(keys):
            place = np.minimum(np.searchsorted(keys, group.keys), len(keys) - 1)
            gone |= (keys[place] == group.keys) & ((ids[place] ^ np.uint64(1 << 63)).view(np.int64) < owner)
        change = np.zeros(len(group.hashes) + 1, np.int64)
        change[group.at[gone]] += 1
        change[group.at[gone] + window] -= 1
        removed = np.cumsum(change)[:-1] > 0
        kept = []
        for text, low, high in zip(group.table["text"], group.words.first, group.words.first[1:], strict=False):
            words, out = (text.as_py() or "").encode().split(), removed[low:high]
            kept.append(b" ".join(w for w, r in zip(words, out.tolist(), strict=True) if not r) if out.any() else b" ".join(words))
        counts = np.diff(np.concatenate([[0], np.cumsum(removed)])[group.words.first])
        return pa.table({"doc_id": group.table["doc_id"], "n_words": np.diff(group.words.first), "n_removed": counts, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    by_group = texts.groupBy("group")
    shared = exchange.answered(by_group.applyInArrow(ask_symbols, exchange.schema(2)), shared_symbols, exchange.schema(1, ", n long"))
    before = exchange.answered(by_group.cogroup(shared.groupBy("group")).applyInArrow(ask_windows, exchange.schema(2)), earlier, exchange.schema(2))
    return by_group.cogroup(before.groupBy("group")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint takes the majority of each bit over the hashes of all shingles. Each
fingerprint then goes into 2**(r + 1) - 1 tables, keyed by the bits that the table's
mask keeps. The masks come from the non-zero words of a binary code: for any r bit
positions, at least one mask keeps none of them, so two fingerprints that differ in at
most r bits always share a key. Inside a key, only the left-out bits can differ, and
flipping up to r of them finds every neighbour, in time linear in the number of
distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.tables import components, stored

SEED = 42
_COUNTED = 1 << 15  # hashes whose bits are counted at once


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if over half of the shingles' XXH64 hashes have it; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)), repeat(SEED)),
        np.uint64, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for low in range(0, len(hashes), _COUNTED):
        bits = np.unpackbits(hashes[low : low + _COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def masks(max_bits: int, seed: int = 7) -> list[int]:
    """One 64-bit mask for each table; no set of max_bits positions is touched by all of them."""
    labels = np.random.default_rng(seed).permutation(np.arange(64) % (2 ** (max_bits + 1) - 1) + 1)
    return [sum(1 << i for i in range(64) if bin(int(labels[i]) & word).count("1") % 2) for word in range(1, 2 ** (max_bits + 1))]


def linked(keys: np.ndarray, own: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sorted keys that differ in 1 to max_bits of the bits `own`."""
    left, right = [], []
    for n in range(1, max_bits + 1):
        for bits in combinations(own, n):
            flipped = keys ^ np.uint64(sum(1 << b for b in bits))
            at = np.searchsorted(keys, flipped)
            found = np.flatnonzero((keys[np.minimum(at, len(keys) - 1)] == flipped) & (keys < flipped))
            left.append(found)
            right.append(at[found])
    return np.concatenate(left), np.concatenate(right)


def smallest_reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that it reaches over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id of the group, for each row of `docs` (columns doc_id and text; others are
    ignored). Null and wordless texts have fingerprint zero and link like any other. Null
    doc_ids keep their row and never name a group unless all its doc_ids are null.
    Repeated rows come back repeated. An empty table gives an empty result.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["doc_id", "print"])

    marked = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, "doc_id long, print long"))
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("least"))

    tables = masks(max_bits)
    left_out = [[i for i in range(64) if not mask >> i & 1] for mask in tables]
    signed = [mask - 2**64 if mask >> 63 else mask for mask in tables]
    keyed = distinct.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("t", "key"))

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        table = rows["t"].to_numpy()
        for t in np.unique(table):
            mine = table == t
            _, at, size = np.unique(rows["key"].to_numpy()[mine], return_inverse=True, return_counts=True)
            keys = np.sort(rows["print"].to_numpy()[mine][size[at] > 1].view(np.uint64))
            if len(keys):
                root = smallest_reached(len(keys), *linked(keys, left_out[t], max_bits))
                moved = root != np.arange(len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys[moved].view(np.int64)), pa.array(keys[root[moved]].view(np.int64))], names=["a", "b"])

    links = keyed.repartition("t", "key").mapInArrow(stars, "a long, b long")
    roots = components(links)
    named = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    group = named.join(smallest, "root").select("print", "component_id")
    return marked.join(group, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")

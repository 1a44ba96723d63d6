"""Quality classifier: a small convolutional network over the bytes of a whole text.

Learned filters slide over the text. Their strongest answers within overlapping chunks
feed hidden units, the strongest answer of each unit over all chunks feeds one
probability. So junk anywhere in a long text can tell, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.words import slices, text_bytes

STEP = 4  # bytes between two places of a filter
WIDTH = 3  # steps that a filter covers
BLOCK = 256  # bytes; a chunk is two neighbouring blocks
_SLICE = 1 << 19


def _byte_features() -> np.ndarray:
    """Class marks of each byte value, and random numbers that tell values apart."""
    b = np.arange(256)
    marks = [(b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57), b == 32, b == 10, b >= 128, b == 0]
    marks.append(~np.logical_or.reduce(marks))
    return np.column_stack([np.array(marks, np.float32).T, np.random.default_rng(5).normal(0, 0.5, (256, 4))]).astype(np.float32)


_FEATURES = _byte_features()


@dataclass
class Network:
    """The learned numbers: filters (WIDTH, STEP * features, n), hidden units and the output."""

    filters: np.ndarray
    shift: np.ndarray
    hidden: np.ndarray
    hidden_shift: np.ndarray
    out: np.ndarray
    out_shift: np.ndarray

    def score(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The probability of label 1 for each text."""
        return _sigmoid(self._forward(_blocks(texts))[0])

    def _forward(self, blocks: tuple[np.ndarray, np.ndarray]) -> tuple:
        data, first = blocks
        rows = _FEATURES[data].reshape(len(data) // STEP, -1)
        found = rows @ self.filters[0]
        for i in range(1, WIDTH):
            found[:-i] += (rows @ self.filters[i])[i:]
        per = BLOCK // STEP
        found = found.reshape(-1, per, found.shape[1])
        found[first[1:] - 1, 1 - WIDTH :] = -np.inf  # these would look into the next text
        best = found.max(1) + self.shift
        follows = np.arange(1, len(best) + 1)
        follows[first[1:] - 1] -= 1  # a text's last block has no neighbour
        chunks = np.maximum(np.maximum(best, best[follows]), 0)
        units = np.maximum(chunks @ self.hidden + self.hidden_shift, 0)
        strongest = np.maximum.reduceat(units, first[:-1])
        return strongest @ self.out + self.out_shift[0], rows, found, best, follows, chunks, units, strongest


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def _blocks(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts with zero bytes up to whole blocks, at least one each, and each text's first block."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-(sizes + STEP * WIDTH) // BLOCK)))])
    out = np.zeros(first[-1] * BLOCK, np.uint8)
    for low, high, to in zip(offsets[:-1], offsets[1:], first * BLOCK, strict=False):
        out[to : to + high - low] = data[low:high]
    return out, first


def train(texts: list[str], labels: list[int], weights: list[float], filters: int = 48, units: int = 16, passes: int = 14, seed: int = 3) -> Network:
    """Learn from whole labelled texts by gradient steps on the weighted log loss."""
    random = np.random.default_rng(seed)
    wide = STEP * _FEATURES.shape[1]
    net = Network(*(x.astype(np.float32) for x in (
        random.normal(0, 1.5 / np.sqrt(wide * WIDTH), (WIDTH, wide, filters)), np.zeros(filters),
        random.normal(0, 1 / np.sqrt(filters), (filters, units)), np.zeros(units), random.normal(0, 0.3, units), np.zeros(1))))
    values = [net.filters, net.shift, net.hidden, net.hidden_shift, net.out, net.out_shift]
    first, second, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    target, weight = np.array(labels, np.float32), np.array(weights, np.float32)
    for turn in range(passes):
        order = random.permutation(len(texts))
        for low in range(0, len(order), 32):
            chosen = order[low : low + 32]
            slopes = _slopes(net, pa.array([texts[i] for i in chosen], pa.large_string()), target[chosen], weight[chosen])
            steps += 1
            rate = 0.004 * (1 - turn / passes)
            for v, slope, m, s in zip(values, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                v -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.99**steps)) + 1e-7)
    return net


def _slopes(net: Network, texts: pa.Array, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the loss. They pass only through the places that gave the strongest answers."""
    blocks = _blocks(texts)
    first = blocks[1]
    logit, rows, found, best, follows, chunks, units, strongest = net._forward(blocks)
    error = ((_sigmoid(logit) - target) * weight / len(target)).astype(np.float32)
    size = np.diff(first)
    at_units = np.repeat(error[:, None] * net.out, size, 0) * ((units == np.repeat(strongest, size, 0)) & (units > 0))
    at_chunks = (at_units @ net.hidden.T) * (chunks > 0)
    own = best >= best[follows]
    at_best = at_chunks * own
    np.add.at(at_best, follows, at_chunks * ~own)
    place = found.argmax(1) + np.arange(len(found))[:, None] * found.shape[1]
    for_filters = np.zeros_like(net.filters)
    for f in range(place.shape[1]):
        used = np.flatnonzero(at_best[:, f])
        for i in range(WIDTH):
            for_filters[i, :, f] = at_best[used, f] @ rows[np.minimum(place[used, f] + i, len(rows) - 1)]
    return [for_filters, at_best.sum(0), chunks.T @ at_units, at_units.sum(0), strongest.T @ error, error.sum(keepdims=True)]


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, per_label: int = 2000, longest: int = 200_000) -> tuple[list[str], list[int], list[float]]:
    """At most per_label whole texts of each label, each up to `longest` characters, for learning only.

    `labels` has doc_id and quality; rows whose quality is neither 0 nor 1 are left out.
    The weights restore the labels' shares among all rows that may be learnt from.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).where(F.col("label").isin(0, 1) & learn_from)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    ids = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        ids = part if ids is None else ids.union(part)
    rows = docs.select(F.col("doc_id").cast("long"), "text").where(F.length("text") <= longest).join(F.broadcast(ids), "doc_id").orderBy("doc_id").collect()
    taken = {label: sum(r["label"] == label for r in rows) for label in (0, 1)}
    total = sum(counts.values())
    return [r["text"] for r in rows], [r["label"] for r in rows], [counts[r["label"]] / total * len(rows) / taken[r["label"]] for r in rows]


def scores(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score, the probability of good quality, for each row.

    Null and empty texts are scored as a text without bytes. Other columns are ignored,
    repeated rows come back repeated, and an empty table gives an empty result.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=_SLICE):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(network.score(part.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def good_documents(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns kept, whose text scores at least `least`."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=_SLICE):
                yield part.filter(pa.array(network.score(part.column("text")) >= least))

    return docs.mapInArrow(kept, docs.schema)

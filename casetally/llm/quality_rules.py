"""Rule-based quality: counts over a whole text, and bands for how far it compresses.

Good prose compresses within a narrow band for its length. Text below the band
repeats itself; text above it is random characters. Chunks of a fixed size have a band of their own,
which finds such passages inside long documents. The bands can be learnt from documents known to be good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.words import mix, slices, split_words, text_bytes, windows

_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_SPACE = b" \t\n\r\v\f"
CHUNK = 4096
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Bands:
    """Compressed size over size for each length in bytes, as (length, least, most).

    Between two lengths the limits follow the logarithm of the length. By default they are wide: they lie 0.01 outside
    everything measured on 280,000 texts of prose in four languages. Shorter texts than the first length have no limits.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (128, 0.685, 1.004), (192, 0.575, 0.921), (256, 0.526, 0.829), (512, 0.457, 0.758), (1024, 0.416, 0.674), (2048, 0.377, 0.575),
        (4096, 0.353, 0.532), (8192, 0.339, 0.494), (16384, 0.329, 0.464), (65536, 0.322, 0.43))
    chunk_limits: tuple[float, float] = (0.353, 0.532)
    level: int = 3

    def keeps(self, data: bytes, compress) -> bool:
        """Whether a text and each of its chunks lie within the limits."""
        if not self.limits or len(data) < self.limits[0][0]:
            return True
        sizes, least, most = zip(*self.limits, strict=True)
        low, high = (np.interp(np.log(len(data)), np.log(sizes), limit) for limit in (least, most))
        if not low <= len(compress(data)) / len(data) <= high:
            return False
        low, high = self.chunk_limits
        return all(low <= ratio <= high for ratio in _chunk_ratios(data, compress))


def _chunk_ratios(data: bytes, compress) -> Iterator[float]:
    """Compressed size over size of each chunk of a longer text; the last chunk ends with the text."""
    if len(data) > CHUNK:
        for at in [*range(0, len(data) - CHUNK, CHUNK), len(data) - CHUNK]:
            yield len(compress(data[at : at + CHUNK])) / CHUNK


def learnt_bands(docs: DataFrame, good: DataFrame, least_words: int = 50, most_repeated: int = 50, share: float = 0.001, margin: float = 0.01) -> Bands:
    """Limits measured on all documents whose doc_id is in `good`, if they pass the counts.

    Texts are measured where they are read; only their measures meet the ids.

    For each length (two steps for every doubling), all but a `share` of the texts on either side lie within the limits, widened by
    `margin`; the same holds for the chunks. Lengths of fewer than 50 texts take the limits of their neighbours.
    Without such texts there are no limits.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=Bands.level).compress
        for batch in batches:
            for part in slices(batch):
                found, rows = counts(part["text"]), []
                failed = _base_failed(found, least_words, most_repeated)
                for doc_id, text, bad in zip(part["doc_id"].to_pylist(), part["text"], failed, strict=True):
                    data = b"" if bad else (text.as_py() or "").encode()
                    if data:
                        chunks = list(_chunk_ratios(data, compress)) or [None]
                        rows.append({"doc_id": doc_id, "size": len(data), "ratio": len(compress(data)) / len(data), "low": min(chunks), "high": max(chunks)})
                yield pa.RecordBatch.from_pylist(rows, pa.schema({"doc_id": pa.int64(), "size": pa.int64(), "ratio": pa.float64(), "low": pa.float64(), "high": pa.float64()}))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(measured, "doc_id long, size long, ratio double, low double, high double")
    edge = lambda column, at: F.percentile_approx(column, F.lit(at), F.lit(10_000))
    rows = rows.join(good.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("step", F.round(F.log2("size") * 2))
    # One row for each length step and one for all chunks: a few dozen.
    found = rows.groupingSets([["step"], []], "step").agg(
        F.grouping("step").alias("chunks"), F.count("*").alias("n"), edge("ratio", share), edge("ratio", 1 - share), edge("low", share), edge("high", 1 - share)).collect()
    limits = sorted((round(2 ** (r["step"] / 2)), r[3] - margin, r[4] + margin) for r in found if not r["chunks"] and r["n"] >= 50)
    if limits:  # the first length stands for somewhat shorter texts as well
        limits.insert(0, (int(limits[0][0] / 2**0.25), *limits[0][1:]))
    whole = next((r for r in found if r["chunks"] and r[5] is not None), None)
    return Bands(tuple(limits), (whole[5] - margin, whole[6] + margin) if whole else (0.0, np.inf))


def _base_failed(found: list[np.ndarray], least_words: int, most_repeated: int) -> np.ndarray:
    """Texts of too few words or with too many repeated ones, by their COLUMNS."""
    return (found[0] < least_words) | (100 * found[4] > most_repeated * found[0])


def _repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def counts(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The COLUMNS of each text."""
    data, offsets = text_bytes(texts)
    found = split_words(texts)
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])
    begins = (data & 0xC0) != 0x80  # the first byte of each character
    spaces = np.isin(data, np.frombuffer(_SPACE, np.uint8))
    document = found.document()
    keys = windows(found.hashes(), 3)
    inside = document[2:] == document[: len(keys)] if len(keys) else np.zeros(0, bool)
    covered = np.zeros(len(document), bool)
    at = np.flatnonzero(inside)
    _, which, times = np.unique(mix(keys[at] + document[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    at = at[times[which] > 1]
    for i in range(3):
        covered[at + i] = True
    lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return [np.diff(found.first), per_text(begins & ~spaces), per_text(_SYMBOLS[data]), np.array(lines, np.int64),
            np.diff(np.concatenate([[0], np.cumsum(covered, dtype=np.int64)])[found.first])]


def quality_rules(docs: DataFrame, bands: Bands = Bands(), least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Judge every text by its counts and its compression.

    Takes doc_id and text of each row (other columns are ignored); a null text has no
    words. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (words in three-word windows that occur twice or more), base_failed (fewer than
    least_words words, or more than most_repeated percent of them repeated) and kept.
    One row per input row.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=bands.level).compress
        for batch in batches:
            for part in slices(batch):
                found = counts(part.column(1))
                failed = _base_failed(found, least_words, most_repeated)
                kept = [not bad and bands.keeps((text.as_py() or "").encode(), compress) for bad, text in zip(failed, part.column(1), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found), pa.array(failed), pa.array(kept, pa.bool_())],
                                                 names=["doc_id", *COLUMNS, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judged, f"doc_id long, {', '.join(c + ' long' for c in COLUMNS)}, base_failed boolean, kept boolean")

"""Questions about 64-bit keys that groups of documents put to the whole corpus.

Documents are dealt into groups. Each group sends its distinct keys once, whatever their number
of occurrences, in one packed row for each range of keys. The ranges are answered apart, and the
answers come back to the groups in the order of their keys. So no key, however
frequent, brings more than one entry from each group to any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped(docs: DataFrame, *more) -> DataFrame:
    """doc_id, text and further columns of every row, with the group that it is dealt to."""
    groups = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more,
                       F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).alias("group"))


_PLANES = 128  # added to the first byte where all lowest bytes come first, then the next ones


def packed(values: np.ndarray, planes: bool = False) -> bytes:
    """Whole numbers from 0 on in the fewest bytes each; the first byte says how many.

    With planes, numbers that are mostly small compress well beside a few large ones.
    """
    most = int(values.max()) if len(values) else 0
    width = max(1, (most.bit_length() + 7) // 8)
    whole = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    if planes and width > 1:
        return bytes([width + _PLANES]) + whole[:, :width].T.tobytes()
    return bytes([width]) + whole[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    if width > _PLANES:
        parts = np.frombuffer(data, np.uint8, offset=1).reshape(width - _PLANES, -1)
        whole = np.zeros((parts.shape[1], 8), np.uint8)
        whole[:, : len(parts)] = parts.T
        return whole.view("<u8").reshape(-1)
    if width in (1, 2, 4, 8):
        return np.frombuffer(data, f"<u{width}", offset=1)
    whole = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return whole.view("<u8").reshape(-1)


def asked(group: int, ranges: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """One row for each range of sorted distinct keys, with the numbers that belong to them."""
    bounds = np.searchsorted(keys, np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64))
    cuts = [0, *bounds.tolist(), len(keys)]
    columns = [[packed(v[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)] for v in (keys, *values)]
    return pa.table({"part": pa.array(range(ranges), pa.int64()), "group": pa.array([group] * ranges, pa.int64()),
                     **{f"v{i}": pa.array(c, pa.binary()) for i, c in enumerate(columns)}})


def schema(values: int, more: str = "") -> str:
    """The columns of `asked` rows with so many kinds of numbers, keys included."""
    return "part long, group long" + "".join(f", v{i} binary" for i in range(values)) + more


def rows_of(table: pa.Table, column: str) -> Iterator[np.ndarray]:
    return (unpacked(x) for x in table[column].to_pylist())


def answered(questions: DataFrame, answer: Callable[[pa.Table], pa.Table], columns: str) -> DataFrame:
    """Apply `answer` to all groups' rows of each range of keys."""
    return questions.groupBy("part").applyInArrow(answer, columns)


def in_order(answers: pa.Table, column: str) -> np.ndarray:
    """A group's answers for all its keys, in the order of the keys."""
    parts = list(rows_of(answers.sort_by("part"), column))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8)

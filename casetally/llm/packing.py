"""Packing of token sequences into fixed windows with bounded memory.

Each task keeps a fixed number of open windows. A piece goes into the open window that
it fills best; when it fits in none, the fullest window is closed. What is still open
at the end of every task is merged: windows are filled one after another, cutting pieces
where a window ends, so each merging task leaves one window short.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.tables import stored
from casetally.llm.token_ids import token_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")] + [("ids", pa.binary())])
_ROWS = 20_000
_MERGED = 32  # tasks whose open windows one merging task takes


class Packer:
    """Places pieces (a tuple whose third entry is the length) into windows of a fixed size."""

    def __init__(self, size: int, open_windows: int, emit: Callable[[list[tuple]], None]):
        self.size, self.most, self.emit = size, open_windows, emit
        self.free: list[int] = []
        self.held: list[list[tuple]] = []

    def add(self, piece: tuple) -> None:
        length = piece[2]
        if length == self.size:
            self.emit([piece])
            return
        best = min((f for f in self.free if f >= length), default=None)
        if best is None:
            if len(self.free) == self.most:
                self._close(self.free.index(min(self.free)))
            self.free.append(self.size)
            self.held.append([])
            best = self.size
        at = self.free.index(best)
        self.held[at].append(piece)
        self.free[at] -= length
        if not self.free[at]:
            self._close(at)

    def _close(self, at: int) -> None:
        self.free.pop(at)
        self.emit(self.held.pop(at))


def pack(docs: DataFrame, ranks_path: str, window: int = 2048, open_windows: int = 64, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most `window` tokens.

    Takes doc_id and text of each row (other columns are ignored); null and empty texts
    are the end id alone. Returns one row per piece: doc_id, start (ids of its document
    before it), length, ids_crc32 (of the little-endian unsigned 32-bit ids), doc_tokens
    (with the end id), sequence_id and offset in the sequence. Repeated rows are packed
    as often as they occur. An empty table gives an empty result.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_ids(ranks_path).encode, end_id.to_bytes(4, "little")
        rows: list[tuple] = []
        sequence = TaskContext.get().partitionId() << 33

        def emit(pieces: list[tuple], closed: bool = True) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, length, total, ids in pieces:
                rows.append((doc_id, start, length, zlib.crc32(ids), total, sequence, offset, None if closed else ids))
                offset += length
            sequence += 1

        packer = Packer(window, open_windows, emit)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    packer.add((doc_id, start, len(part) // 4, total, part))
                if len(rows) >= _ROWS:
                    yield _batch(rows)
                    rows.clear()
        for pieces in packer.held:
            emit(pieces, closed=False)
        yield _batch(rows)

    def merge(table: pa.Table) -> pa.Table:
        """Fill windows one after another; the new numbers follow the smallest one that was open."""
        rows, sequence, offset = [], 0, 0
        taken = sorted(table.to_pylist(), key=lambda r: (r["sequence_id"], r["offset"]))
        numbers = sorted({r["sequence_id"] for r in taken})
        for r in taken:
            done = 0
            while done < r["length"]:
                length = min(window - offset, r["length"] - done)
                ids = r["ids"][4 * done : 4 * (done + length)]
                rows.append((r["doc_id"], r["start"] + done, length, zlib.crc32(ids), r["doc_tokens"], numbers[sequence], offset, None))
                done, offset = done + length, offset + length
                if offset == window:
                    sequence, offset = sequence + 1, 0
        return pa.Table.from_batches([_batch(rows)]).drop_columns("ids")

    placed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(place, PIECES + ", ids binary"))
    task = F.shiftright("sequence_id", 33)
    merged = placed.where("ids is not null").groupBy(F.floor(task / _MERGED)).applyInArrow(merge, PIECES)
    return placed.where("ids is null").drop("ids").union(merged)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types, strict=True)], schema=_SCHEMA)

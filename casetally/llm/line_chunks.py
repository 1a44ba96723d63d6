"""Removal of runs of lines that repeat across the corpus.

A text is cut into chunks of whole lines. A hash rolling over the last lines decides where,
so a run of lines that occurs elsewhere is cut alike there, however many lines come
before it. Chunks of several lines whose hash occurs more than once are then compared byte
for byte with the first occurrence, and all but the first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.tables import stored

_RESULT = "text string, n_lines long, n_removed long"


def cut(lines: list[str], every: int = 2) -> list[tuple[int, int]]:
    """First and last + 1 line of each chunk; of two or more lines, unless the text has one.

    A chunk ends where the hash of its last two lines is divisible by `every`.
    """
    out, first, before = [], 0, 0
    for i, line in enumerate(lines):
        now = xxhash.xxh64_intdigest(line.encode())
        rolled = (before * 0x9E3779B97F4A7C15 + now) >> 17
        before = now
        if i > first and i < len(lines) - 2 and rolled % every == 0:
            out.append((first, i + 1))
            first = i + 1
    return [*out, (first, len(lines))]


def chunks(text: str | None) -> list[tuple[int, int, str]]:
    """The chunks of two or more lines that hold a word, with their text."""
    lines = (text or "").split("\n")
    found = ((a, b, "\n".join(lines[a:b])) for a, b in cut(lines) if b - a > 1)
    return [x for x in found if x[2].strip()]


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Per document, the first lines of its chunks that stand in an earlier place too.

    Earlier is a smaller doc_id, or the same document further up. Returns doc_id and removed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, a, xxhash.xxh64_intdigest(t.encode()) - 2**63) for d, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for a, _, t in chunks(text.as_py())]
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "line", "key"), r, strict=True)) for r in rows], pa.schema([("doc_id", pa.int64()), ("line", pa.int64()), ("key", pa.int64())]))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int64()), ("key", pa.int64()), ("first", pa.bool_()), ("chunk", pa.string())])
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                held = {a: t for a, _, t in chunks(row["text"])}
                rows += [{"doc_id": row["doc_id"], **r, "chunk": held[r["line"]]} for r in row["found"] if r["line"] in held]
            yield pa.RecordBatch.from_pylist(rows, schema)

    places = stored(texts.where("doc_id is not null").mapInArrow(keys, "doc_id long, line long, key long"))
    # written first, so that the join can split a key with very many places
    firsts = stored(places.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("at")).where("n > 1"))
    found = places.join(firsts, "key").select("doc_id", F.struct("line", "key", (F.struct("doc_id", "line") == F.col("at")).alias("first")).alias("row"))
    per_doc = found.groupBy("doc_id").agg(F.collect_list("row").alias("found"))
    texts_of = stored(texts.join(per_doc, "doc_id").mapInArrow(written, "doc_id long, line long, key long, first boolean, chunk string"))
    first = stored(texts_of.where("first").groupBy("key").agg(F.min("chunk").alias("same")))
    same = texts_of.where("not first").join(first, "key").where("chunk = same")
    return same.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text the multi-line chunks that an earlier document holds.

    Returns all columns of `docs` in one struct column `row`, with the new text, beside n_lines
    and n_removed. Null texts stay null and have no lines; single lines are never
    removed. Rows without a doc_id stay as they are. Repeated doc_ids are cut alike.
    """

    @F.pandas_udf(_RESULT)
    def rebuilt(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, removed, strict=True):
            if text is None:
                out.append((None, 0, 0))
                continue
            lines = text.split("\n")
            gone = set() if gone is None else set(gone)
            kept = [lines[a:b] for a, b in cut(lines) if a not in gone] if gone else [lines]
            count = sum(map(len, kept))
            out.append((text if count == len(lines) else "\n".join(line for part in kept for line in part), len(lines), len(lines) - count))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    removed = repeated_chunks(docs).withColumnRenamed("doc_id", "id")
    new = rows.join(removed, "id", "left").select("row", rebuilt(F.col("row.text").cast("string"), "removed").alias("new"))
    return new.select(F.col("row").withField("text", F.col("new.text")).alias("row"), "new.n_lines", "new.n_removed")

"""Phrases that occur more often than their parts suggest, counted with one FM-index per shard.

A shard is a slice of texts that a task indexes at once. Its words become numbers in one long row, with
a break between pieces. The rows of the index are the suffixes of that row, sorted by their first words; for each
suffix the index knows the word before it. Extending every interval of rows by that word gives all longer
phrases with their counts, without looking at the texts again. Counts are then summed over all shards.

Three passes find the phrases that reach the wanted count: words, pairs of such words, and longer phrases made of
such pairs only. What a pass found reaches the next as a filter of fixed size. It may let rarer phrases
through, which the sums remove, but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.tables import stored
from casetally.llm.words import slices, text_bytes

LONGEST = 5
FILTER_BITS = 1 << 27  # 16 MB, whatever the corpus holds
_SHARD = 8 << 20  # text bytes of one index

_KIND = np.zeros(256, np.uint8)  # 0: in a word, 1: between words, 2: ends a piece
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in lower case, the text number of each, and whether each begins a new piece."""
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    inside = kind == 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = offsets[1:-1]  # a word never runs on into the next text
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] |= inside[cut]
    ends[cut - 1] |= inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    at = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(_LOWER[data[inside]]))
    text = np.searchsorted(offsets, start, "right") - 1
    piece = np.cumsum(kind == 2)[start] if len(start) else start
    return words, text, np.flatnonzero(np.diff(piece, prepend=-1) | np.diff(text, prepend=-1))


class Shard:
    """The words of some texts as numbers: equal words of one language have one number, from 1 on."""

    def __init__(self, batch: pa.RecordBatch):
        words, text, first = _pieces(batch["text"])
        lang = batch["lang"].dictionary_encode()
        word = words.dictionary_encode()
        self.lang_names, self.word_names = lang.dictionary, word.dictionary
        keys = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text] * max(1, len(self.word_names)) + word.indices.to_numpy(zero_copy_only=False)
        known, number = np.unique(keys, return_inverse=True)
        self.lang, self.word = np.divmod(known, max(1, len(self.word_names)))
        self.first, self.number = first, number + 1

    def names(self, numbers: np.ndarray) -> pa.Array:
        return self.word_names.take(pa.array(self.word[numbers - 1]))

    def counted(self, phrases: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        """Rows of lang, phrase, words and n for phrases given as one array of numbers for each position."""
        text = pc.binary_join_element_wise(*map(self.names, phrases), pa.scalar(" ", pa.large_string())) if len(phrases) > 1 else self.names(phrases[0])
        lang = self.lang_names.take(pa.array(self.lang[phrases[0] - 1]))
        return pa.record_batch({"lang": lang.cast(pa.string()), "phrase": text.cast(pa.string()), "words": pa.array(np.full(len(counts), len(phrases), np.int32)),
                                "n": pa.array(counts.astype(np.int64))})

    def index(self, frequent: np.ndarray) -> FmIndex:
        """The index over all words; words that are not frequent (by number) count as breaks."""
        row = np.zeros(len(self.number) + len(self.first) + 1, np.int64)
        shift = np.zeros(len(self.number), np.int64)
        shift[self.first] = 1
        row[np.arange(len(self.number)) + np.cumsum(shift)] = np.where(frequent[self.number], self.number, 0)
        return FmIndex(row)


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """The order of small numbers, equal ones as they stand; plain sorting is much faster than argsort."""
    return np.sort(keys * len(keys) + np.arange(len(keys))) % len(keys)


class FmIndex:
    """Suffixes of a row of numbers, sorted by their first four; 0 is a break."""

    def __init__(self, row: np.ndarray):
        row = row[np.concatenate([[True], (row[1:] > 0) | (row[:-1] > 0)])]  # one break in a row is enough
        order = np.arange(len(row))
        for _ in range(4):  # each round sorts by one word more, from the back; the row is read as a ring
            order = (order[_stable_order(row[order - 1])] - 1) % len(row)
        self.words = row[order].astype(np.int32)  # the first number of each suffix
        # The numbers before the suffixes, sorted, lead from each suffix to the one without its first number.
        self.rest = _stable_order(row[order - 1]).astype(np.int32)

    def phrases(self, longest: int) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """Phrases of two words and more: the numbers at each position, the counts, and the chosen rows.

        The caller sends back, for each phrase, whether longer ones may hold it. A phrase is extended to the left, and
        stays only if the interval of its own first words may be extended as well.
        """
        inside = self.words > 0
        group = np.cumsum(np.diff(self.words, prepend=-1) != 0)  # the interval of each row
        at = [self.words]
        for _ in range(longest - 1):
            here = inside & inside[self.rest]
            before = group[self.rest]
            begins = np.diff(group, prepend=-1) != 0
            begins |= np.diff(before, prepend=-1) != 0
            rows = np.flatnonzero(begins)
            counts = np.diff(rows, append=len(begins))
            at = [self.words, *[a[self.rest] for a in at]]
            chosen = here[rows]
            wanted = np.zeros(len(rows), bool)
            wanted[chosen] = yield [a[rows[chosen]] for a in at], counts[chosen]
            group = np.cumsum(begins)
            inside = wanted[group - 1]


def _places(rows: pa.RecordBatch) -> np.ndarray:
    """Where each row's phrase stands in the filter."""
    hashed = lambda texts: np.fromiter(map(xxhash.xxh64_intdigest, texts.to_pylist()), np.uint64, len(texts))
    lang = rows["lang"].dictionary_encode()
    of_lang = hashed(lang.dictionary) * np.uint64(3)
    return ((hashed(rows["phrase"]) + of_lang[lang.indices.to_numpy(zero_copy_only=False)]) % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter(frequent: DataFrame) -> Broadcast:
    """A bit for each frequent phrase, in blocks that are joined into one array of fixed size."""
    block = 1 << 20

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = _places(b)
            yield pa.record_batch({"block": at // block, "bit": at % block})

    def packed(rows: pa.Table) -> pa.Table:
        bits = np.zeros(block, bool)
        bits[rows["bit"].to_numpy()] = True
        return pa.table({"block": rows["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = frequent.select("lang", "phrase").mapInArrow(places, "block long, bit long").distinct().groupBy("block").applyInArrow(packed, "block long, bits binary")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in found.toLocalIterator():
        bits[row["block"] * block // 8 :][: block // 8] = np.frombuffer(row["bits"], np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(bits)


def _passes(bits: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    at = _places(rows)
    return (bits[at >> 3] >> (7 - (at & 7))) & 1 > 0


def _counts(docs: DataFrame, longest: int, words: Broadcast | None = None, pairs: Broadcast | None = None) -> DataFrame:
    """Counts of words, of pairs of frequent words, or of longer phrases out of frequent pairs, over all shards."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=_SHARD):
                shard = Shard(part)
                if not len(shard.word):
                    continue
                single = shard.counted([np.arange(1, len(shard.word) + 1)], np.bincount(shard.number)[1:])
                if words is None:
                    yield single
                    continue
                found = shard.index(np.concatenate([[False], _passes(words.value, single)])).phrases(longest if pairs else 2)
                wanted = None
                while True:
                    try:
                        phrases, counts = found.send(wanted)
                    except StopIteration:
                        break
                    rows = shard.counted(phrases, counts)
                    wanted = np.ones(len(counts), bool)
                    if pairs and len(phrases) == 2:
                        wanted = _passes(pairs.value, rows)
                    else:
                        yield rows

    found = docs.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of 1 to `longest` words that occur `least` times, and the number of words of each lang."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    enough = F.col("n") >= least
    every = stored(_counts(docs, 1).groupBy("lang", F.when(enough, F.col("phrase")).alias("phrase")).agg(F.sum("n").alias("n")))
    words = every.where("phrase is not null").select("lang", "phrase", F.lit(1).alias("words"), "n")
    word_filter = _filter(words)
    pairs = stored(_counts(docs, 2, word_filter).where(enough))
    longer = stored(_counts(docs, longest, word_filter, _filter(pairs)).where(enough)) if longest > 2 else pairs.limit(0)
    return reduce(DataFrame.unionByName, [words, pairs, longer]), every.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """The `top` phrases of each lang by how far they exceed what their parts suggest.

    Texts are lower-cased (A-Z) and cut into pieces at . , ; : ! ? and line ends; words stand between spaces and tabs. A phrase that
    occurs `a` times, cut into parts that occur l and r times, scores floor(1000 * a * n / (l * r)), with n words in its lang; the
    cut with the lowest score counts, the first of equal ones. Phrases that always occur inside the same longer one are left out.
    Ties in score and count go by phrase. Null texts are empty, a null lang is `und`, repeated rows count as often
    as they occur, further columns are ignored, and a table without a frequent phrase gives no rows.
    """
    counts, totals = phrase_counts(docs, least, longest)
    known = counts.select("lang", F.col("phrase").alias("part"), "n")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    joined = lambda low, length: F.array_join(F.slice("w", low, length), " ")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "words", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    part = lambda name, count: known.select("lang", F.col("part").alias(name), F.col("n").alias(count))
    cut = cut.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    # Whole numbers of up to 38 digits, so that nothing is rounded before the division.
    above, below = (wide("a") * wide("total")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), wide("l") * wide("r")
    cut = cut.select("*", above.alias("above"), below.alias("below")).withColumn("score", F.expr("above div below"))
    scored = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "total")).alias("best")).select("lang", "phrase", "best.*")
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1))).alias("phrase"), "a")
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    alone = scored.join(covered, ["lang", "phrase"], "left").where("held is null or held < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")

"""A hierarchical Pitman-Yor language model over words, learnt from the whole corpus.

Every word of the training texts enters the restaurant of its context, the word before it. Each
new table there sends a customer on to the one restaurant that all contexts share. Customers are
seated by Gibbs sampling: in every sweep all customers of each pair of words leave their tables and
sit down again, given all other pairs. Probabilities are means over the sweeps.

Texts are read once and kept as blocks of word numbers. The blocks ask for the corpus counts
of their pairs; each pair that occurs more than once is then seated by one block that holds it, and only
sums for each word travel between the sweeps. No result depends on how texts fall into blocks.

A text adapts the model as it goes: its words also enter restaurants of its own, one for
each context and one above them, and a new table there draws from the text or from the corpus. A
word's probability is the mean over the sweeps, each given only the words before it.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm import exchange
from casetally.llm.tables import stored
from casetally.llm.words import mix, slices, split_words

END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, counted as a word
_ODD = np.uint64(0x9E3779B97F4A7C15)
DISCOUNT, STRENGTH = (0.6, 0.85), (30.0, 8.0)  # of a text's restaurant and of those of its contexts
SHARED_DISCOUNT, SHARED_STRENGTH = 0.7, 3.0  # of the corpus restaurants of contexts
OWN = 0.5  # share of new tables that draw from the text itself
BLOCK = 16 << 20  # text bytes handled at once; a longer text makes a longer block
PART = 1 << 15  # tokens of the texts that are scored at once, and pairs that are seated at once
RANGE = 4 << 20  # tokens for each range of keys that one task sums

_BLOCKS = pa.schema([("block", pa.int64()), ("n", pa.int64()), ("known", pa.binary()), ("words", pa.binary()),
                     ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.binary())])
_SEATS = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("known", "as_word", "as_context", "pairs", "word", "context", "times"))])
_ASKED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("v0", pa.binary()), ("v1", pa.binary())])


class _Earlier:
    """Sums over the earlier tokens with the same key; `sorted_keys` tells that equal keys lie together."""

    def __init__(self, keys: np.ndarray, sorted_keys: bool = False):
        self.order = None if sorted_keys else np.argsort(keys, kind="stable")
        keys = keys if sorted_keys else keys[self.order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        self.start = np.flatnonzero(first)[np.cumsum(first) - 1]
        self.count = self._placed(np.arange(len(keys)) - self.start)

    def _placed(self, values: np.ndarray) -> np.ndarray:
        if self.order is None:
            return values
        out = np.empty_like(values)
        out[self.order] = values
        return out

    def sum(self, flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags if self.order is None else flags[self.order], out=total[1:])
        return self._placed(total[:-1] - total[self.start])

    def sums(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both sums in one pass."""
        both = self.sum(one + (other.astype(np.int64) << 32))
        return both & 0xFFFFFFFF, both >> 32


def previous(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """The word before each token; the end of a text before its first one."""
    before = np.roll(words, 1)
    before[np.flatnonzero(np.diff(document, prepend=-1))] = END
    return before


def pairs(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A key for each token with its context."""
    return mix(mix(before) * _ODD + words)


def uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    """Random numbers from 0 to 1 that depend on the key and the draw alone, wherever they are drawn."""
    return (mix(keys + np.uint64(draw * int(_ODD) % 2**64)) >> np.uint64(11)) * 2.0**-53


def tables_of(keys: np.ndarray, counts: np.ndarray, mass: np.ndarray, seed: int) -> np.ndarray:
    """Tables of each pair where its `counts` customers sat down one by one; `mass` is the weight of a new table.

    A start for `Seating`, so that frequent pairs begin near their usual number of tables.
    """
    tables = (counts > 0).astype(np.int64)
    at = np.flatnonzero((counts > 1) & (mass > 0))
    seated, draw = np.ones(len(at)), seed << 32
    while len(at):
        new, old, chance = mass[at], seated - SHARED_DISCOUNT * tables[at], uniform(keys[at], draw)
        opens, steps = chance * (old + new) < new, np.ones(len(at))
        # Where new tables are rare, go straight to the next customer who opens one.
        rare = np.flatnonzero((seated >= 16) & (4 * new < old))
        with np.errstate(over="ignore", divide="ignore"):
            steps[rare] += np.floor((old[rare] + (new[rare] - 1) / 2) * (chance[rare] ** (-1 / new[rare]) - 1))
        opens[rare] = True
        seated += steps
        tables[at] += opens & (seated <= counts[at])
        going = seated < counts[at]
        at, seated, draw = at[going], seated[going], draw + 1
    return tables


def adapted(words: np.ndarray, document: np.ndarray, shares: np.ndarray, general: np.ndarray, sweeps: int, seed: int) -> np.ndarray:
    """Each token's mean probability, given the words before it in its text.

    `shares` and `general` are its probabilities in the corpus, without and with its context.
    """
    before = previous(words, document)
    own = document.astype(np.uint64) * _ODD
    context = mix(own + before)
    in_document, in_context = _Earlier(document, sorted_keys=True), _Earlier(context)
    same_word, same_pair = _Earlier(mix(own + words)), _Earlier(mix(context + words))
    (d1, d2), (s1, s2) = DISCOUNT, STRENGTH
    opened = sent = same_pair.count == 0  # new tables of contexts, and those that draw from the text
    passed = same_word.count == 0  # new tables of the text
    mean, earlier_sent, earlier_passed = np.zeros(len(words)), *same_word.sums(sent, passed)
    places = mix(words + in_document.count.astype(np.uint64) * _ODD)
    for sweep in range(sweeps):
        old, (all_sent, all_passed) = earlier_sent - d1 * earlier_passed, in_document.sums(sent, passed)
        new = (s1 + d1 * all_passed) * shares
        text = OWN * (old + new) / (s1 + all_sent)
        parent = text + (1 - OWN) * general
        weights = old + new, new
        old = same_pair.count - d2 * same_pair.sum(opened)
        new = (s2 + d2 * in_context.sum(opened)) * parent
        mean += (old + new) / (s2 + in_context.count)
        if sweep == sweeps - 1:
            break
        chances = [uniform(places, (seed << 32) + 3 * sweep + i) for i in range(3)]
        opened = (same_pair.count == 0) | (chances[1] * (old + new) < new)
        sent = opened & (chances[2] * parent < text)
        passed = sent & ((chances[0] * weights[0] < weights[1]) | (same_word.sum(sent) == 0))
        earlier_sent, earlier_passed = same_word.sums(sent, passed)
    return mean / sweeps


class Seating:
    """The tables of pairs with the number of customers at every table, for moving single customers.

    The plain way that `reseated` shortens, and the measure for it.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tables: np.ndarray, moves: int, seed: int):
        self.keys, self.counts, self.tables, self.used, self.draw = keys, counts, tables.copy(), tables.copy(), (seed << 32) + (1 << 31)
        room = tables + moves  # no move needs more than one new place
        self.first = np.cumsum(room) - room
        self.size = np.zeros(int(room.sum()), np.int64)
        self.size[np.repeat(self.first - np.cumsum(tables) + tables, tables) + np.arange(tables.sum())] = 1
        self.size[self.first] += counts - tables

    def _table(self, weights: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The table of each pair at a place from 0 to 1 along its weights."""
        total = np.cumsum(weights)
        before = total[self.first] - weights[self.first]
        last = self.first + self.used - 1
        return np.searchsorted(total, before + places * (total[last] - before) * (1 - 1e-7), "right")

    def move(self, others: np.ndarray, share: np.ndarray) -> None:
        """One random customer of each pair leaves and sits down again, given all others.

        `others` are the tables of other pairs with the same context, `share` is the word's probability above.
        """
        leaver, opens, joins = (uniform(self.keys, self.draw + i) for i in range(3))
        self.draw += 3
        left = self._table(self.size, leaver)
        self.size[left] -= 1
        empty = self.size[left] == 0
        self.tables -= empty
        new, old = (SHARED_STRENGTH + SHARED_DISCOUNT * (others + self.tables)) * share, self.counts - 1 - SHARED_DISCOUNT * self.tables
        opens = opens * (old + new) < new
        to = np.where(opens, np.where(empty, left, self.first + self.used), self._table(self.size - SHARED_DISCOUNT * (self.size > 0), joins))
        self.used += opens & ~empty
        self.size[to] += 1
        self.tables += opens


EXACT = 256  # customers up to which the ways to seat them are counted one by one


@functools.cache
def _ways() -> np.ndarray:
    """log(ways to seat so many customers at one table less / ways at this number of tables), by customers and tables.

    Ways are weighted by the sizes of their tables, as in the restaurants of the corpus.
    """
    tables = np.arange(EXACT + 1)
    out, ways = np.full((EXACT + 1, EXACT + 1), np.inf), np.where(tables == 1, 0.0, -np.inf)
    for seated in range(1, EXACT + 1):
        out[seated, 2 : seated + 1] = ways[1:seated] - ways[2 : seated + 1]
        joined = np.where(tables <= seated, ways + np.log(np.maximum(seated - SHARED_DISCOUNT * tables, 1e-9)), -np.inf)
        ways = np.logaddexp(joined, np.roll(ways, 1))
    return out


@functools.cache
def _limit() -> tuple[np.ndarray, np.ndarray]:
    """The same for many customers: a correction that depends on the logarithm of the customers for each table alone.

    Table sizes have the generating function g(z) = 1 - (1 - z)^discount, and z is chosen so that their mean is z g'(z) / g(z).
    """
    half = np.geomspace(1e-60, 0.5, 3000)
    z, rest = np.concatenate([half[half > 1e-9], 1 - half[::-1]]), np.concatenate([1 - half[half > 1e-9], half[::-1]])
    log_g = np.log(-np.expm1(SHARED_DISCOUNT * np.where(z < 0.5, np.log1p(-np.minimum(z, 0.5)), np.log(rest))))
    return np.log(z * SHARED_DISCOUNT) + (SHARED_DISCOUNT - 1) * np.log(rest) - log_g, log_g


def _gain(tables: np.ndarray, counts: np.ndarray, others: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How much likelier so many tables (two or more) are than one less, as a logarithm. It falls with the tables."""
    few, many = np.flatnonzero(counts <= EXACT), np.flatnonzero(counts > EXACT)
    ways = np.empty(len(tables))
    ways[few] = _ways()[counts[few], tables[few]]
    before = tables[many] - 1
    ways[many] = np.log(SHARED_DISCOUNT * before) - np.interp(np.log(counts[many] / before), *_limit())
    return np.log((SHARED_STRENGTH + SHARED_DISCOUNT * (others + tables - 1)) * share) - ways


def reseated(keys: np.ndarray, counts: np.ndarray, others: np.ndarray, share: np.ndarray, draw: int) -> np.ndarray:
    """Tables of each pair after all of its customers have left and sat down again, given all other pairs.

    Drawn at once from the distribution of the number of tables, so the work does not grow with the customers.
    `others` are the tables of other pairs with the same context, `share` is the word's probability above.
    """
    out = np.empty(len(keys), np.int64)
    for at in range(0, len(keys), PART):  # few pairs at a time stay in the processor's cache
        part = slice(at, at + PART)
        out[part] = _drawn(counts[part], others[part], share[part], uniform(keys[part], draw))
    return out


def _drawn(counts: np.ndarray, others: np.ndarray, share: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The number of tables of each pair at a chance from 0 to 1 along its distribution."""
    low, high = np.ones(len(counts), np.int64), counts.astype(np.int64)  # the likeliest number lies between
    at = np.flatnonzero(low < high)
    while len(at):
        middle = (low[at] + high[at] + 1) // 2
        up = _gain(middle, counts[at], others[at], share[at]) > 0
        low[at], high[at] = np.where(up, middle, low[at]), np.where(up, high[at], middle - 1)
        at = at[low[at] < high[at]]
    reach = np.ceil((6 * np.sqrt(low) + 8) / (1 - np.minimum(share, 0.9))).astype(np.int64)  # numbers further off have no weight
    first, last = np.maximum(low - reach, 1), np.minimum(low + reach, counts)
    size = last - first + 1
    start = np.cumsum(size) - size
    pair = np.repeat(np.arange(len(counts)), size)
    tables = np.arange(len(pair)) - start[pair] + first[pair]
    gain = np.zeros(len(pair))
    inner = np.flatnonzero(tables > first[pair])
    gain[inner] = _gain(tables[inner], counts[pair[inner]], others[pair[inner]], share[pair[inner]])
    total = np.cumsum(gain)
    weight = np.cumsum(np.exp(total - total[start + low - first][pair]))
    before = np.where(start > 0, weight[start - 1], 0)
    place = before + chance * (weight[start + size - 1] - before)
    return np.clip(np.searchsorted(weight, place, "right") - start + first, first, last)


def _gaps(keys: np.ndarray) -> bytes:
    """Sorted keys, packed as differences."""
    return exchange.packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(gaps: bytes, low: int = 0) -> np.ndarray:
    return np.cumsum(exchange.unpacked(gaps), dtype=np.uint64) + np.uint64(low)


def _whole(data: bytes) -> np.ndarray:
    return exchange.unpacked(data).astype(np.int64)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of their distinct words, which are kept as hashes."""
    for part in (p for batch in batches for p in slices(batch, size=BLOCK)):
        found = split_words(part["text"], lower=True)
        known, at = np.unique(np.insert(found.hashes(), found.first[1:], END), return_inverse=True)
        yield pa.RecordBatch.from_pylist([{
            "block": uuid.uuid4().int >> 65, "n": len(at), "known": _gaps(known), "words": exchange.packed(at, planes=True), "doc_id": part["doc_id"].to_pylist(),
            "held_out": part["held_out"].fill_null(False).to_pylist(), "sizes": exchange.packed(np.diff(found.first) + 1)}], _BLOCKS)


class _Block:
    """The tokens of a block and its distinct pairs, each with the places of its word and context among the known words."""

    def __init__(self, row: dict):
        self.id, self.doc_id, self.held_out = row["block"], row["doc_id"], np.array(row["held_out"], bool)
        self.known, self.at, self.sizes = _keys(row["known"]), _whole(row["words"]), _whole(row["sizes"])
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        before = np.roll(self.at, 1)
        before[np.cumsum(self.sizes) - self.sizes] = np.searchsorted(self.known, END)
        self.pairs, first, self.pair = np.unique(pairs(self.known[self.at], self.known[before]), return_index=True, return_inverse=True)
        self.word, self.context = self.at[first], before[first]


def _low(part: int, ranges: int) -> int:
    """A bound below all keys of a range."""
    return (part * 2**32 // ranges) << 32


def _asked(block: int, kind: int, ranges: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row for each range that holds some of the sorted keys, with the numbers that belong to them."""
    part = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(keys)]
    return pa.RecordBatch.from_pylist([{
        "part": kind * ranges + int(part[a]), "block": block, "keys": exchange.packed(np.diff(keys[a:b], prepend=np.uint64(_low(int(part[a]), ranges)))),
        **{f"v{i}": exchange.packed(v[a:b], planes=True) for i, v in enumerate(values)}} for a, b in zip(cuts, cuts[1:], strict=False)], _ASKED)


def _answers(asked: DataFrame, ranges: int) -> tuple[DataFrame, np.ndarray]:
    """Sums over all blocks for every block's keys; and for words the total, and how many have any, one and two.

    Words are asked for as kind 0 and pairs as kind 1. The sum of a pair is doubled; one of the blocks that ask for it gets one more, and seats it.
    """
    def summed(table: pa.Table) -> pa.Table:
        kind, part = divmod(table["part"][0].as_py(), ranges)
        keys = [_keys(k, _low(part, ranges)) for k in table["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        out = {}
        for column in (c for c in ("v0", "v1") if not table[c].null_count):
            sums = np.bincount(at, np.concatenate(list(exchange.rows_of(table, column)))).astype(np.int64)
            if column == "v0":
                all_words = [int(x) for x in (sums.sum(), (sums > 0).sum(), (sums == 1).sum(), (sums == 2).sum())]
            answer = sums[at]
            if kind:
                answer *= 2
                answer[first] += 1
            out[column] = [exchange.packed(x, planes=True) for x in np.split(answer, cuts)]
        return pa.table({"part": table["part"], "block": table["block"], **{c: pa.array(out.get(c, [None] * len(keys)), pa.binary()) for c in ("v0", "v1")},
                         "sums": pa.array([all_words] * len(keys), pa.list_(pa.int64()))})

    found = stored(asked.groupBy("part").applyInArrow(summed, "part long, block long, v0 binary, v1 binary, sums array<long>"))
    words = found.where(F.col("part") < ranges).groupBy("part").agg(F.first("sums").alias("sums"))
    return found.drop("sums"), np.array(words.agg(*(F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(4))).first(), np.int64)


def _shares(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each word's probability in the restaurant that all contexts share; words without a table are one event."""
    customers, dishes, once, twice = sums
    discount = once / (once + 2 * twice) if once and twice else 0.5
    return np.where(tables > 0, tables - discount, 1 + discount * dishes) / (1 + customers)


def _seated(keys: np.ndarray, counts: np.ndarray, word: np.ndarray, context: np.ndarray, states: list[tuple[np.ndarray, ...]], seed: int) -> list[np.ndarray]:
    """Tables of repeated pairs: one each at first, then those after each sweep.

    A state holds what the sweep before left in all restaurants: the tables of each word, those of each context, and the sums over words.
    The same pair gets the same tables in every block.
    """
    out = [np.ones(len(keys), np.int64)]
    for step, (tables, follows, sums) in enumerate(states):
        others, rest = follows[context] - out[-1], tables[word] - out[-1]
        share = _shares(rest, sums) / np.where(rest > 0, 1, 1 + sums[1])  # a word without other tables is one of all words
        out.append(reseated(keys, counts, others, share, (seed << 32) + (1 << 30) + step))
    return out


def text_scores(docs: DataFrame, held_out: Column, sweeps: int = 2, seed: int = 1) -> DataFrame:
    """The log10 probability of every text under the model, and under smoothed word counts.

    Learns from the rows where `held_out` is not true. Texts are split into words, A-Z
    counting as a-z, and one end; null texts are the end alone. All words outside the
    training texts are one event. Takes doc_id and text of each row and what `held_out`
    needs; other columns are ignored. Returns doc_id, held_out, n_tokens, n_known (tokens that
    occur in training), train_tokens, base_score (add-one word counts) and score. Repeated
    rows count as often as they occur. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    blocks = stored(texts.mapInArrow(_encoded, "block long, n long, known binary, words binary, doc_id array<long>, held_out array<boolean>, sizes binary"))
    ranges = 1 + (blocks.agg(F.sum("n")).first()[0] or 0) // RANGE
    asked = "part long, block long, keys binary, v0 binary, v1 binary"

    def ask(batches):
        """Training tokens of each word and of each pair."""
        for row in (r for b in batches for r in b.to_pylist()):
            block = _Block(row)
            learn = ~block.held_out[block.document]
            for kind, (keys, at) in enumerate(((block.known, block.at), (block.pairs, block.pair))):
                yield _asked(block.id, kind, ranges, keys, np.bincount(at, learn, len(keys)).astype(np.int64))

    def sums_of(answers: pa.Table, kind: int, column: str = "v0") -> np.ndarray:
        """The sums for all keys of a block."""
        return exchange.in_order(answers.filter(pc.equal(pc.divide(answers["part"], ranges), kind)), column).astype(np.int64)

    def states_of(answers: pa.Table, totals: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
        return [(sums_of(answers, 2 + i), sums_of(answers, 2 + i, "v1"), sums) for i, sums in enumerate(totals)]

    def share_out(key, table, answers):
        """The repeated pairs that a block seats; each of its other pairs holds one table for good."""
        block, times = _Block(table.to_pylist()[0]), sums_of(answers, 1)
        once, more = times == 3, np.flatnonzero((times & 1 == 1) & (times > 3))
        packed = lambda x: exchange.packed(np.bincount(x[once], minlength=len(block.known)))
        return pa.Table.from_pylist([{
            "block": block.id, "known": _gaps(block.known), "as_word": packed(block.word), "as_context": packed(block.context), "pairs": _gaps(block.pairs[more]),
            "word": exchange.packed(block.word[more]), "context": exchange.packed(block.context[more]), "times": exchange.packed(times[more] >> 1)}], _SEATS)

    def sweep(totals: list[np.ndarray]):
        def swept(key, table, answers):
            """Tables of each word, and of each word as a context."""
            row = table.to_pylist()[0]
            known, word, context = _keys(row["known"]), _whole(row["word"]), _whole(row["context"])
            tables = _seated(_keys(row["pairs"]), _whole(row["times"]), word, context, states_of(answers, totals), seed)[-1]
            sums = [_whole(row[c]) + np.bincount(x, tables, len(known)).astype(np.int64) for c, x in (("as_word", word), ("as_context", context))]
            return pa.Table.from_batches([_asked(row["block"], 0, ranges, known, *sums)])

        return swept

    answers, (n, distinct, _, _) = _answers(blocks.mapInArrow(ask, asked), ranges)
    by_block = blocks.groupBy("block")
    pair_answers = answers.where(F.col("part") >= ranges)
    seats = stored(by_block.cogroup(pair_answers.groupBy("block")).applyInArrow(
        share_out, "block long, known binary, as_word binary, as_context binary, pairs binary, word binary, context binary, times binary"))
    totals = []
    for step in range(2, sweeps + 3):
        left = answers.where(F.col("part") >= 2 * ranges)
        new, sums = _answers(seats.groupBy("block").cogroup(left.groupBy("block")).applyInArrow(sweep(list(totals)), asked), ranges)
        answers = answers.union(new.withColumn("part", F.col("part") + step * ranges))
        totals.append(sums)

    def score(key, table, answers):
        block, counts, times = _Block(table.to_pylist()[0]), sums_of(answers, 0), sums_of(answers, 1) >> 1
        states, more = states_of(answers, totals), np.flatnonzero(times > 1)
        tables = _seated(block.pairs[more], times[more], block.word[more], block.context[more], states[:-1], seed)
        shares, general = np.zeros(len(block.known)), np.zeros(len(block.pairs))
        for (words, follows, sums), seated in zip(states[1:], tables[1:], strict=True):
            share, old = _shares(words, sums), times * (1 - SHARED_DISCOUNT)
            old[more] = times[more] - SHARED_DISCOUNT * seated
            shares += share / sweeps
            general += (old + (SHARED_STRENGTH + SHARED_DISCOUNT * follows)[block.context] * share[block.word]) / sweeps
        general /= (SHARED_STRENGTH + counts)[block.context]
        mean, ends, low = np.empty(len(block.at)), np.cumsum(block.sizes), 0
        while low < len(mean):  # few texts at a time stay in the processor's cache
            high = int(ends[max(np.searchsorted(ends, low + PART, "right") - 1, np.searchsorted(ends, low, "right"))])
            own = slice(low, high)
            mean[own] = adapted(block.known[block.at[own]], block.document[own], shares[block.at[own]], general[block.pair[own]], sweeps=3, seed=seed)
            low = high
        count, size = counts[block.at], len(block.sizes)
        add = lambda values: np.bincount(block.document, values, size)
        return pa.table({
            "doc_id": pa.array(block.doc_id, pa.int64()), "held_out": block.held_out, "n_tokens": block.sizes, "n_known": add(count > 0).astype(np.int64),
            "train_tokens": np.full(size, n), "base_score": add(np.log10((count + 1) / (n + distinct + 1))), "score": add(np.log10(mean))})

    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

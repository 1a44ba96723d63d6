"""Personal data: fixed patterns, and contexts learnt from them that find further identifiers.

E-mail addresses, IP addresses, card and phone numbers of plain form are found by fixed
patterns, long keys and tokens by their mix of letters and digits; they serve as seeds. The words around them become lexical patterns. Spark then
scores patterns by the share of known values among all identifiers that they surround, and
new values by the best pattern that surrounds them, round after round. Values that a
high-scoring pattern surrounds are reported beside the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]  # found by fixed patterns
SPAN_KINDS = [*KINDS, "secret"]
SECRET = 4
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A long run of letters and digits that no word has: a key, a token or a digest.
_SECRET = re.compile(r"(?<![\w/+=.-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{32,}(?![\w/+=.-])")
_WORD = re.compile(r"""[^\s"'`=:,;()\[\]{}<>]+""")
# Anything that may be an identifier: groups of digits, or letters with digits.
_LIKE = re.compile(r"(?<![A-Za-z0-9])(?:\(?[0-9]{2,6}\)?(?:[ ./-]\(?[0-9]{2,6}\)?){1,5}|[A-Za-z0-9][A-Za-z0-9_./-]{3,61}[A-Za-z0-9])(?![A-Za-z0-9])")

# The same for addresses of unusual form: a name at a host, and groups of hex digits with colons.
_AT = r"(?:@| ?[(\[{] ?(?:at|AT|@) ?[)\]}] ?)"
_HAS_AT = re.compile(_AT)
_NAME_AT_HOST = re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}[\w-]+(?:\.[\w-]+)*")
_COLONS = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?:\.[0-9]{1,3}){0,3}(?![\w:])")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ is tried once with the longest name before it, so the work is linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        name = len(text[done:at]) - len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if name else None
        if found:
            yield at - name, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of everything that the fixed patterns find, in order."""
    out = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group().split(".")):
                out.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _digits(m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(out)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the words on both sides; numbers in them count as 0, and quotes and signs between them do not count."""
    plain = lambda word: re.sub("[0-9]+", "0", word.lower())
    before = [plain(w) for w in _WORD.findall(text[max(0, start - 80) : start])[-2:]]
    after = [plain(w) for w in _WORD.findall(text[end : end + 40])[:1]]
    out = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    return [*out, f"{before[-1]} _ {after[0]}"] if before and after else out


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Every identifier of a text with its patterns; kind is null where only the context can tell."""
    secrets = [(m.start(), SECRET, m.end()) for m in _SECRET.finditer(text) if len(_DIGIT.findall(m.group())) >= 6] if _DIGIT.search(text) else []
    seeds = [*base, *(s for s in secrets if not any(a < s[2] and s[0] < b for a, _, b in base))]
    out = [{"start": a, "end": b, "kind": k, "value": text[a:b], "patterns": _patterns(text, a, b)} for a, k, b in seeds]
    taken = [(a, b) for a, _, b in seeds]
    searches = [(_NAME_AT_HOST, bool(_HAS_AT.search(text)), 0), (_COLONS, ":" in text, 0), (_LIKE, bool(_DIGIT.search(text)), 3)]
    for like, possible, digits in searches:
        ordered, at, reached = sorted(taken), 0, 0
        for m in like.finditer(text) if possible else ():
            while at < len(ordered) and ordered[at][0] < m.end():
                reached = max(reached, ordered[at][1])
                at += 1
            if m.start() >= reached and len(_DIGIT.findall(m.group())) >= digits:
                taken.append(m.span())
                out.append({"start": m.start(), "end": m.end(), "kind": None, "value": m.group(), "patterns": _patterns(text, *m.span())})
    return out


def _discovered(edges: DataFrame, known: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """value and kind of identifiers that trusted patterns surround."""
    scores = known.withColumn("score", F.lit(1.0))
    for _ in range(rounds):
        sums = [F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(f"k{k}") for k in range(len(SPAN_KINDS))]
        best = F.greatest(*[F.struct(F.col(f"k{k}").alias("sum"), F.lit(k).alias("kind")) for k in range(len(SPAN_KINDS))])
        patterns = edges.join(scores, "value", "left").groupBy("pattern").agg(F.count("*").alias("n"), *sums).select("pattern", "n", best.alias("best"))
        trusted = patterns.where((F.col("best.sum") >= support) & (F.col("best.sum") >= confidence * F.col("n"))).select("pattern", (F.col("best.sum") / F.col("n")).alias("score"), "best.kind")
        new = edges.join(trusted, "pattern").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).join(known, "value", "left_anti")
        new = new.where(F.when(F.col("value").rlike(_AT), F.col("best.kind") == 0).when(F.col("value").contains(":"), F.col("best.kind") == 1).otherwise(True))
        scores = stored(known.withColumn("score", F.lit(1.0)).union(new.select("value", "best.kind", "best.score")))
    return scores.join(known, "value", "left_anti").select("value", "kind")


def personal_data(docs: DataFrame, rounds: int = 2, support: int = 4, confidence: float = 0.8) -> DataFrame:
    """Find personal data in every text.

    A pattern is trusted if it surrounds at least `support` different known values of one kind
    and these make up at least the share `confidence` of the identifiers that it surrounds.
    Takes doc_id and text of each row (other columns are ignored); null texts are
    empty. Returns doc_id, n_email, n_ip, n_card, n_phone (of the fixed patterns), base and
    spans: arrays of (start, kind, end) in characters, end exclusive, where kind is a
    position in SPAN_KINDS. One row per input row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
        mention = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
        for batch in batches:
            bases, found = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                bases.append([{"start": a, "kind": k, "end": b} for a, k, b in base])
                found.append(mentions(text, base))
            yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(batch)), pa.int64()), batch.column(0), pa.array(bases, pa.list_(span)), pa.array(found, pa.list_(mention))],
                                             names=["row", "doc_id", "base", "mentions"])
            row += len(batch)

    span = "struct<start: bigint, kind: int, end: bigint>"
    mention = "struct<start: bigint, end: bigint, kind: int, value: string, patterns: array<string>>"
    found = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        extract, f"row bigint, doc_id bigint, base array<{span}>, mentions array<{mention}>"))
    each = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = stored(each.select("value", F.explode("patterns").alias("pattern")).distinct())
    known = each.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind"))
    new = each.where("kind is null").drop("kind").join(_discovered(edges, known, rounds, support, confidence), "value")
    new = new.select("row", "start", "kind", "end").union(each.where(F.col("kind") == SECRET).select("row", "start", "kind", "end"))
    added = new.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{span}>"))))
    counts = [F.expr(f"size(filter(base, s -> s.kind = {k}))").cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.join(added, "row", "left").select("doc_id", *counts, "base", spans.alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """`docs` with every found span replaced by its kind in brackets, such as [EMAIL].

    All columns stay. Overlapping spans are replaced once, under the first one's kind.
    """

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            if text is not None and found is not None and len(found):
                parts, done = [], 0
                for s in found:
                    if s["start"] >= done:
                        parts += [text[done : s["start"]], f"[{SPAN_KINDS[s['kind']].upper()}]"]
                    done = max(done, s["end"])
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    found = personal_data(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    found = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"])
    return keyed.join(found, "key", "left").select(F.col("row").withField("text", replaced(F.col("row.text").cast("string"), "spans")).alias("row")).select("row.*")

"""Phrase mining against plain counting, on small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from casetally.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"  # the last two clash with names used inside


def plain(rows, least, top):
    """All candidates with their scores, by counting every run of words."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in count.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= a}
        scored = []
        for p, a in found.items():
            cuts = [(1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def texts():
    r = random.Random(3)
    words = ["the", "Of", "new", "york", "city", "été", "日本", "a" * 400, "x-y", "#"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", ";x:", "!?"]
    make = lambda n: "".join(r.choice(words[: r.randint(2, 10)]) + r.choice(marks) for _ in range(n))
    rows = [(make(r.randint(1, 60)), r.choice(["en", "fr", None])) for _ in range(120)]
    return [*rows, rows[0], rows[0], (None, "en"), ("", None), (" \t\n", "de"), ("one", "de"), ("new york city hall " * 3000, "en"), ("a a a a a a a a a", "fr")]


@pytest.mark.parametrize(("least", "top"), [(8, 1000), (3, 20)])
def test_phrases_equal_plain_counting(spark, monkeypatch, least, top):
    rows = texts()
    monkeypatch.setattr(phrases, "_SHARD", 2000)
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.collocations(docs, least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, top)


def test_no_rows_without_frequent_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "a b", "en", None, None)], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n, a, l, r = 9_123_456_789_012_345, 812_345_678_901, 900_000_000_007, 7_000_000_000_003
    counts = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, l), ("en", "b", 1, r)], "lang string, phrase string, words int, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counts, spark.createDataFrame([("en", n)], "lang string, total long")))
    assert phrases.collocations(counts).first()["score"] == 1000 * a * n // (l * r)

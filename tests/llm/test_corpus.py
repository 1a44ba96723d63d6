"""Corpus operators against brute force, on small tables made up for the test."""

import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casetally.llm import exchange, language_model, line_chunks, near_duplicates, nearest, packing, personal_data, quality, quality_rules, repeated_passages, subwords

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, fingerprint string, key int, line string"  # the last three clash with names used inside


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Random words with exact and near copies, shared passages, nulls, empty and long texts."""
    r = random.Random(5)
    words = ["".join(r.choice("aeiknorst") for _ in range(r.randint(1, 7))) for _ in range(400)] + ["Été", "日本", "a\tb", "THE"]
    prose = lambda n: " ".join(r.choice(words) + ("\n" if r.random() < 0.06 else "") for _ in range(n))
    out = [prose(r.randint(1, 260)) for _ in range(40)]
    passage = prose(70)
    out += [f"{prose(30)} {passage} {prose(r.randint(0, 40))}" for _ in range(8)]
    out += [out[3], out[3], out[3] + " more", out[45], "same " * 300, "same " * 120, "x y " * 90, prose(9000)]
    return [None, "", " \n\t ", "one", "A B", *out, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3 + 1, t, "x", i, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_equal_brute_force(docs, texts, empty):
    found, first = by_id(repeated_passages.kept_words(docs, 50)), {}
    words = {i * 3 + 1: WORD.findall(t or "") for i, t in enumerate(texts)}
    runs = {d: [tuple(w[k : k + 50]) for k in range(len(w) - 49)] for d, w in words.items()}
    for d in runs:
        for run in runs[d]:
            first.setdefault(run, d)
    for d, w in words.items():
        gone = {k + j for k, run in enumerate(runs[d]) if first[run] < d for j in range(50)}
        assert (found[d]["n_words"], found[d]["n_removed"]) == (len(w), len(gone))
        assert found[d]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeated_passages.kept_words(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    found, prints = by_id(near_duplicates.near_duplicates(docs)), {}
    for i, text in enumerate(texts):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(w[k : k + 3]) for k in range(len(w) - 2)] or [" ".join(w)][: len(w)]
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[i * 3 + 1] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 2])
def test_masks_cover_every_pair_within_the_radius(radius):
    masks = near_duplicates.masks(radius)
    for a in range(64):
        for b in range(a, a + 1 if radius == 1 else 64):
            assert any(not mask & (1 << a | 1 << b) for mask in masks)


def test_packing_holds_every_id_once(docs, texts, empty):
    rows = packing.pack(docs, tokenizer("byte_bpe_50k.tiktoken"), window=512, open_windows=4).collect()
    encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i * 3 + 1), key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"] == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 512 and sum(sequences.values()) > 0.93 * 512 * len(sequences)
    assert packing.pack(empty, tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_subwords_equal_the_library(texts):
    model, own, r = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model")), subwords.Subwords(tokenizer("piece_bpe_32k.model")), random.Random(2)
    parts = ["a", "b", " ", "  ", "the", "\n", "é", "日", "𝔘", "▁", "ing", "on", "n", "e", "aaaa", "\0", "    ", "="]
    for text in [t or "" for t in texts] + ["".join(r.choice(parts) for _ in range(r.randint(0, 14))) for _ in range(3000)]:
        ids, back = own.encode(text)
        assert ids == ",".join(map(str, model.encode(text))) and back == model.decode(model.encode(text)) == own.decode(model.encode(text))


def test_quality_rules_equal_brute_force(docs, texts, empty):
    found = by_id(quality_rules.quality_rules(docs))
    for i, text in enumerate(texts):
        text = text or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        r = found[i * 3 + 1]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r["kept"] and r["base_failed"])
    assert quality_rules.quality_rules(empty).count() == 0


def test_compression_bands_reject_repeats_and_noise():
    compress = quality_rules.zstandard.ZstdCompressor(level=3).compress
    r, bands = random.Random(1), quality_rules.Bands()
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 8))) for _ in range(3000)]
    prose = " ".join(r.choice(words) for _ in range(4000)).encode()
    assert bands.keeps(prose, compress) and bands.keeps(b"", compress)
    assert not bands.keeps(b"all the same words " * 300, compress) and not bands.keeps(r.randbytes(5000), compress)
    assert not bands.keeps(prose + b"again and again " * 1000, compress)


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.hexdigits[:16], string.ascii_letters + string.digits])
def test_compression_bands_reject_random_characters(spark, letters):
    """Random words, one random string, and prose that ends in random words (all made up for the test)."""
    r = random.Random(4)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 8))) for _ in range(3000)]
    prose = " ".join(r.choice(words) for _ in range(2500))
    noise = " ".join("".join(r.choices(letters, k=r.randint(2, 9))) for _ in range(1500))
    rows = [(1, prose), (2, noise), (3, "".join(r.choices(letters, k=9000))), (4, f"{prose} {noise[:3900]}")]
    found = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), least_words=0, most_repeated=100))
    assert [found[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, False]


def test_secrets_are_found_by_form_and_by_learnt_contexts(spark):
    """Made-up keys: long ones are known by their form, and teach the context that gives away shorter ones."""
    r = random.Random(11)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    long_ones, short_ones = [key(40) for _ in range(15)], [key(18) + "7a7b7" for _ in range(3)]
    rows = [(i, f'Settings below.\ntoken = "{k}"\nkeep it') for i, k in enumerate([*long_ones, *short_ones])]
    rows += [(100 + i, f"The run took {1000 + i * 37} steps and ended in room B{200 + i} at last") for i in range(20)] + [(200, "a" * 50 + " " + "1" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x["doc_id"]: [(s["kind"], dict(rows)[x["doc_id"]][s["start"] : s["end"]]) for s in x["spans"]] for x in personal_data.personal_data(docs).collect()}
    secret = personal_data.SPAN_KINDS.index("secret")
    assert {d: s for d, s in found.items() if s} == {i: [(secret, k)] for i, k in enumerate([*long_ones, *short_ones])}
    assert all(not x["base"] for x in personal_data.personal_data(docs).collect())
    assert dict(personal_data.masked(docs).collect())[17] == 'Settings below.\ntoken = "[SECRET]"\nkeep it'


def test_learnt_bands_keep_good_texts_and_reject_poorer_ones(spark):
    """Made-up prose, and texts of the same lengths with a far smaller vocabulary; half of the prose is held out."""
    r = random.Random(8)
    words = ["".join(r.choice("aeiknorstlm") for _ in range(r.randint(2, 9))) for _ in range(3000)]
    prose = lambda chosen, n: " ".join(r.choice(chosen) for _ in range(n))
    good = [prose(words, r.randint(300, 1500)) for _ in range(1600)]
    poor = [prose(words[:80], r.randint(600, 1500)) for _ in range(100)] + [prose(words, 900) + " " + prose(words[:80], 1500) for _ in range(20)]
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = table([*good[:800], None, "", "too short", *poor])
    bands = quality_rules.learnt_bands(known, known.where("doc_id < 803"), most_repeated=100)
    kept = lambda texts: sum(x["kept"] for x in quality_rules.quality_rules(table(texts), bands, most_repeated=100).collect())
    assert kept(good[800:]) >= 0.99 * 800 and kept(poor) == 0
    nothing = quality_rules.learnt_bands(table([None, "too short"]), known)
    assert nothing.limits == () and kept([good[0]]) == 1


def test_language_model_counts_and_sums(docs, texts, empty):
    held = F.col("doc_id") % 5 == 2
    found = by_id(language_model.text_scores(docs, held))
    tokens = {i * 3 + 1: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(texts)}
    counts = Counter(w for d, ws in tokens.items() if d % 5 != 2 for w in ws)
    total = sum(counts.values())
    for d, ws in tokens.items():
        r = found[d]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (d % 5 == 2, len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert -20 * len(ws) < r["score"] < 0
    assert language_model.text_scores(empty, held).count() == 0


def test_language_model_probabilities_sum_to_one():
    """After the same words, the next word's probabilities over all known words and one unknown add up."""
    share, general = np.array([0.5, 0.3, 0.15, 0.05]), np.array([0.1, 0.2, 0.3, 0.4])
    past = [0, 1, 0, 0, 2, 1, 0]
    text = lambda w: (np.array([*past, w], np.uint64), np.zeros(8, np.int64), share[[*past, w]], general[[*past, w]])
    assert sum(language_model.adapted(*text(w), 1, 4)[-1] for w in range(4)) == pytest.approx(1)


def test_language_model_learns_word_order_from_other_texts(spark):
    """A held-out text whose words follow one another as in the corpus scores better than the same words in another order."""
    r = np.random.default_rng(5)
    phrase = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(phrase[k:] + phrase[:k])) for i, k in enumerate(r.integers(0, 40, 60).tolist())]
    rows += [(1000, " ".join(phrase)), (1001, " ".join(r.permutation(phrase).tolist()))]
    found = by_id(language_model.text_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000))
    assert found[1000]["base_score"] == pytest.approx(found[1001]["base_score"])
    assert found[1000]["score"] > found[1001]["score"] + 20


def test_language_model_seats_each_pair_once_for_the_whole_corpus(spark, docs):
    """Scores do not depend on how the texts are dealt out to tasks."""
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (2, 9):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append({d: r["score"] for d, r in by_id(language_model.text_scores(docs, F.col("doc_id") % 5 == 2)).items()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_tables_follow_the_seating_of_single_customers():
    """The mean number of tables equals that of customers who sit down one by one."""
    r, n = np.random.default_rng(2), 4000
    for count, mass in ((1, 2.0), (2, 0.5), (40, 0.3), (300, 2.0), (300, 60.0)):
        tables = np.ones(n)
        for seated in range(1, count):
            tables += r.random(n) * (seated - language_model.SHARED_DISCOUNT * tables + mass) < mass
        found = language_model.tables_of(r.integers(0, 2**64, n, np.uint64), np.full(n, count), np.full(n, mass), 1)
        assert found.mean() == pytest.approx(tables.mean(), abs=0.01 + 5 * tables.std() / n**0.5)


def test_reseating_keeps_the_exact_distribution_of_tables():
    """After many moves, numbers of tables are as likely as summing over all ways to seat the customers says."""
    n, count, others, share = 20000, 5, 7, 0.2
    discount, strength = language_model.SHARED_DISCOUNT, language_model.SHARED_STRENGTH
    ways = {1: 1.0}  # the weight of all seatings with so many tables, but for the new tables' own weights
    for seated in range(1, count):
        ways = {t: ways.get(t, 0) * (seated - discount * t) + ways.get(t - 1, 0) for t in range(1, seated + 2)}
    exact = np.array([ways[t] * math.prod((strength + discount * (others + i)) * share for i in range(t)) for t in range(1, count + 1)])
    keys = np.random.default_rng(3).integers(0, 2**64, n, np.uint64)
    seating = language_model.Seating(keys, np.full(n, count), np.ones(n, np.int64), 40, 1)
    for _ in range(40):
        seating.move(np.full(n, others), np.full(n, share))
    assert np.bincount(seating.tables, minlength=count + 1)[1:] / n == pytest.approx(exact / exact.sum(), abs=0.015)


@pytest.mark.parametrize(("count", "others", "share"), [(2, 7, 0.2), (5, 7, 0.2), (40, 300, 0.02), (40, 0, 0.7), (256, 40, 0.1), (257, 40, 0.1), (900, 3000, 0.05), (900, 2, 1e-6)])
def test_one_sweep_reseats_all_customers(count, others, share):
    """Numbers of tables after a single sweep are as likely as summing over all ways to seat the customers says."""
    n, discount, strength = 20000, language_model.SHARED_DISCOUNT, language_model.SHARED_STRENGTH
    tables, ways = np.arange(1, count + 1), np.where(np.arange(count) == 0, 0.0, -np.inf)
    for seated in range(1, count):
        joined = np.where(tables <= seated, ways + np.log(np.maximum(seated - discount * tables, 1e-9)), -np.inf)
        ways = np.logaddexp(joined, np.concatenate([[-np.inf], ways[:-1]]))
    exact = ways + np.cumsum(np.log((strength + discount * (others + tables - 1)) * share))
    exact = np.exp(exact - exact.max())
    exact /= exact.sum()
    keys = np.random.default_rng(3).integers(0, 2**64, n, np.uint64)
    found = language_model.reseated(keys, np.full(n, count), np.full(n, others), np.full(n, share), 1)
    assert np.abs(np.cumsum(np.bincount(found, minlength=count + 1)[1:] / n) - np.cumsum(exact)).max() < 0.02


def test_packed_numbers_of_every_width():
    for width in range(1, 9):
        values = np.array([0, 1, 256**width - 1], np.uint64)
        data = exchange.packed(values)
        assert data[0] == width and exchange.unpacked(data).tolist() == values.tolist()
        assert exchange.unpacked(exchange.packed(values, planes=True)).tolist() == values.tolist()
    assert len(exchange.unpacked(exchange.packed(np.zeros(0, np.int64)))) == 0


def test_nearest_equals_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(900, 24)).round(2).tolist()
    vectors[5:60] = [vectors[4]] * 55  # ties
    vectors[70:75] = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    found = nearest.nearest(rows, rows.where("vec_id % 20 = 0"), k=10, block=300).collect()
    ids = np.array([i for i in range(900) if not 70 <= i < 75])
    points = np.array([vectors[i] for i in ids], np.float32).astype(float)
    hits = 0
    for query in range(0, 900, 20):
        score = np.sqrt(((points - np.float32(vectors[query]).astype(float)) ** 2).sum(1))
        score[ids == query] = np.inf
        best = ids[np.lexsort((ids, score))[:10]].tolist()
        own = sorted((x["rank"], x["vec_id"], x["score"]) for x in found if x["query_id"] == query)
        assert [x[0] for x in own] == list(range(1, 11))
        assert all(s == pytest.approx(score[ids == v][0]) for _, v, s in own)
        hits += len(set(best) & {x[1] for x in own})
    assert hits >= 0.98 * 10 * 45
    assert nearest.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_repeated_line_chunks_go_after_the_first(spark, docs, empty):
    run = "first line here\nsecond line\nthird one\nfourth"  # made up for the test
    rows = spark.createDataFrame([(1, run, 7), (2, run, 8), (3, "own\nlines only", 9), (4, None, 1), (5, "", 1), (None, run, 2)], "doc_id long, text string, n_lines int")
    found = {r["row"]["doc_id"]: r for r in line_chunks.without_repeats(rows).collect()}
    assert found[1]["row"]["text"] == run and found[2]["row"]["text"] == "" and found[2]["n_removed"] == 4
    assert found[3]["n_removed"] == 0 and found[4]["row"]["text"] is None and found[None]["row"]["text"] == run and found[2]["row"]["n_lines"] == 8
    assert line_chunks.without_repeats(empty).count() == 0 and line_chunks.without_repeats(docs).count() == docs.count()


def test_chunk_limits_move_with_the_text():
    lines = [f"line {i * i % 97}" for i in range(60)]
    plain, moved = {tuple(lines[a:b]) for a, b in line_chunks.cut(lines)}, ["new", "more", "top", *lines]
    assert len(plain & {tuple(moved[a:b]) for a, b in line_chunks.cut(moved)}) >= len(plain) - 3


def test_personal_data_is_found_and_learnt(spark, empty):
    # all made up for the test
    plain = "Mail a.b@mail.example.com, call +1 (555) 010-9999 from 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111 or 4111111111111112"
    seeds = [(i, f"note {i} please phone +1 (555) 010-{1000 + i} today") for i in range(10, 20)]
    rows = spark.createDataFrame([(1, plain), (2, "we said please phone 555-010-7777 today ok"), (3, None), (4, "in 2019 we sold 1200 units"), *seeds], "doc_id long, text string")
    found = by_id(personal_data.personal_data(rows))
    assert [plain[s["start"] : s["end"]] for s in found[1]["base"]] == ["a.b@mail.example.com", "+1 (555) 010-9999", "10.0.0.255", "4111 1111 1111 1111"]
    assert [found[1][f"n_{kind}"] for kind in personal_data.KINDS] == [1, 1, 1, 1]
    assert [found[10][f"n_{kind}"] for kind in personal_data.KINDS] == [0, 0, 0, 1]
    assert [(s["start"], s["kind"], s["end"]) for s in found[2]["spans"]] == [(21, 3, 33)] and not found[2]["base"]
    assert not found[3]["spans"] and not found[4]["spans"]
    texts = by_id(personal_data.masked(rows))
    assert texts[2]["text"] == "we said please phone [PHONE] today ok" and texts[3]["text"] is None and texts[1]["text"].startswith("Mail [EMAIL], call [PHONE] from [IP] or ")
    assert personal_data.personal_data(empty).count() == 0 and personal_data.masked(empty).columns == empty.columns


def test_context_reveals_identifiers_of_every_kind(spark):
    # all made up for the test
    seeds = {"please write to {} today": "jo{}@mail.example.com", "logged in from {} again": "10.0.0.{}", "rang the number {} twice": "+1 (555) 010-10{}"}
    rows = [pattern.format(value.format(i)) for pattern, value in seeds.items() for i in range(10, 20)]
    cards = [c for c in (f"4111 1111 1111 {i}" for i in range(1000, 1200)) if personal_data.base_spans(c)]
    rows += [f"paid with card {c} at once" for c in cards[:10]]
    hidden = [("please write to {} today", "jane(at)example.com", 0), ("please write to {} today", "jane@localhost", 0), ("logged in from {} again", "2001:db8::ff00:42:8329", 1),
              ("paid with card {} at once", "4111-1111-1111", 2), ("rang the number {} twice", "555-010-7777", 3)]
    rows += [pattern.format(value) for pattern, value, _ in hidden] + ["we met jane@localhost:8080 or at 12:30:45 there"]
    found = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    for i, (_, value, kind) in enumerate(hidden, 40):
        assert [(rows[i][s["start"] : s["end"]], s["kind"]) for s in found[i]["spans"]] == [(value, kind)] and not found[i]["base"]
    assert "12:30:45" not in [rows[45][s["start"] : s["end"]] for s in found[45]["spans"]]


@pytest.mark.parametrize("text", ["a@b.com_x@y.zz", "@a.b", "a@b", "a@@b.c", "x@a..b", "a@b.c@d.e", "+a@b-c.d-e.", "é.a@b.co"])
def test_emails_match_the_plain_pattern(text):
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [(a, b) for a, k, b in personal_data.base_spans(text) if k == 0] == [m.span() for m in pattern.finditer(text)]


def test_classifier_tells_held_out_texts_apart(spark):
    r = random.Random(8)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 8))) for _ in range(500)]
    good = [" ".join(r.choice(words) for _ in range(r.randint(20, 300))) for _ in range(160)]
    bad = [text[: len(text) // 2] + " BUY!! NOW!!" * 20 for text in good[80:]]
    network = quality.train(good[:60] + bad[:60], [1] * 60 + [0] * 60, [1.0] * 120, passes=12)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*good[60:80], *bad[60:], None, ""])], "doc_id long, text string, score string")
    found = by_id(quality.scores(rows, network))
    assert sum((found[i]["score"] >= 0.5) == (i < 20) for i in range(40)) >= 37 and 0 <= found[40]["score"] == found[41]["score"] <= 1
    assert quality.good_documents(rows, network).count() == sum(x["score"] >= 0.5 for x in found.values())


def test_special_token_in_a_text():
    import tokenizers

    from casetally.llm.token_ids import token_ids

    whole = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ours = token_ids(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    for text in ("<|endoftext|>", "one two <|endoftext|> three<|endoftext|><|endoftext|>\n", "<|endoftext| >", " a  b"):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text

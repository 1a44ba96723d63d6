"""Byte-level BPE ids against the tokenizer library, and back to the text; all texts are made up."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from casetally.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts():
    r = random.Random(7)
    pick = lambda chars, n: "".join(r.choice(chars) for _ in range(n))
    return ["", " ", " \x1c\x1d a\x1fb\x85c\xa0d e", "don't we'll I'M", "½²Ⅷ٣ ñ́  x \n\n\t y ", "<|endoftext|>", "a" * 3001, "ab" * 900 + "é" * 700, "=" * 777,
            pick("abcdefgh", 4000), *[pick("aeioustnr 'sdm\n\té日本1.", r.randint(1, 200)) for _ in range(300)],
            *["".join(chr(r.randint(1, 0xD7FF)) for _ in range(60)) for _ in range(40)]]


def test_ids_equal_the_library():
    codec = byte_pairs.byte_pairs(PATH)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text, ids in zip(texts(), codec.encode(texts()), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("size", [5, 60, 300])
def test_made_up_ranks_in_any_order(tmp_path, size):
    """Ranks in which later merges may come before earlier ones, and tokens that no merge reaches."""
    r = random.Random(size)
    tokens = {bytes([b]) for b in range(256)} | {bytes(r.choice(b"abc") for _ in range(r.randint(2, 6))) for _ in range(size)}
    ranks = {t: i for i, t in enumerate(sorted(tokens, key=lambda t: (len(t) > 1, r.random())))}
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for t, i in ranks.items()))
    codec = byte_pairs.byte_pairs(str(path))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for n in [1, 2, 3, 9, 30, 64, 65, 500] * 20:
        text = "".join(r.choice("abc") for _ in range(n))
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_digests_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 3)
    rows = [(1, None, "x"), (1, "to be", "y"), (1, "to be", "y"), (None, "to  be or not to be", None), (4, "", "z")]
    schema = "doc_id long, text string, ids string"
    found = byte_pairs.byte_pair_digests(spark.createDataFrame(rows, schema), PATH).collect()
    codec = byte_pairs.byte_pairs(PATH)
    wanted = []
    for doc_id, text, _ in rows:
        ids = codec.encode([text or ""])[0]
        wanted.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert byte_pairs.byte_pair_digests(spark.createDataFrame([], schema), PATH).count() == 0

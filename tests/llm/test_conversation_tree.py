"""The conversation tree against plain dictionaries; all turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from casetally.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int, size int"  # the last three clash with names used inside


def plain(rows, more=()):
    """Every beginning of every conversation, with its totals, one by one."""
    turns = {c: [] for c in [*more, *(r[0] for r in rows)]}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    members = {}
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below = [totals[p] for p in children.get(path, [])]
        totals[path] = (sum(b[0] for b in below) or int(not below), saved + sum(b[1] for b in below))
    ends = {path: ",".join(map(str, sorted(c for c in members[path] if len(turns[c]) == len(path)))) for path in members}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), *totals[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def conversations(seed):
    r = random.Random(seed)
    rows = []
    for c in [*range(-3, 60), *range(3000, 3040), 2**53 + 1]:
        said = [(r.choice(["user", "bot", None]), r.choice(["hi", "é", "", None])) for _ in range(r.randint(1, 7))]
        rows += [(c, t if t else None, role, text) for t, (role, text) in enumerate(said)]
    rows += [(c, t, "user", "same") for c in range(100, 130) for t in range(4)]
    return rows + [(7, 1, "user", "tie"), (7, 1, "user", "tie"), (7, 1, "bot", "tie"), *[(200, t, "user", "on and on") for t in range(300)]]


@pytest.mark.parametrize("smallest", [1, 30, 50_000])
def test_tree_equals_plain_counting(spark, monkeypatch, smallest):
    monkeypatch.setattr(tree, "_SMALLEST", smallest)
    rows = conversations(smallest)
    turns = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    more = spark.createDataFrame([(500,), (501,), (7,), (None,)], "conv_id long")
    found = [tuple(r) for r in tree.conversation_tree(turns, more).collect()]
    assert sorted(found) == plain(rows, [500, 501])


def test_no_conversations(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest"])
def test_subtree_totals(shape):
    r = np.random.default_rng(1)
    n = 400
    parent = {"chain": np.arange(n) - 1, "star": np.where(np.arange(n) > 0, 0, -1), "random": np.array([-1, *[r.integers(0, i) for i in range(1, n)]]),
              "forest": np.array([-1, *[r.integers(-1, min(i, 9)) for i in range(1, n)]])}[shape]
    values, size = r.integers(0, 9, (n, 2)), np.ones(n, np.int64)
    wanted = values.copy()
    for i in range(n - 1, 0, -1):  # every parent comes before its children
        if parent[i] >= 0:
            wanted[parent[i]] += wanted[i]
            size[parent[i]] += size[i]
    assert np.array_equal(tree.subtree_totals(parent, size, values), wanted)

"""Prefix tree of conversations, with totals over every subtree.

A node stands for all conversations that begin with the same turns; the root holds them all. How many
turns the conversations of a node still have to go is known from counting rows, and is no less than the size of
its subtree. So nodes with many turns to go form the upper part of the tree, and below it hang components of bounded
size. Each component is rolled up in a task, then the upper part takes in their totals and is rolled up in turn. The bound
is chosen from counted sizes so that neither part outgrows it; it grows about with the square root of the table.

A roll-up splits components at their centroids: see `subtree_totals`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.tables import stored

KEY = ["depth", "a", "b"]  # a node: the number of turns and 128 bits of hashes over them
VALUES = ["n_children", "n_leaves", "saved_tokens"]
_SMALLEST = 50_000  # components of fewer nodes are not worth a split
_IDS = 1 << 10  # a span of conversation ids that is joined to one text before hashing


def subtree_totals(parent: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each node's values summed over its subtree, for a forest of parent links (-1: none).

    `size` is any sum of positive weights over the subtree of each node. In each round, every component is
    split at its centroid: the lowest node with over half the component's weight below it. The nodes
    above that one with over half are its path to the top. The totals of the components cut off below
    the centroid make up its own total, which is added along the path. The pieces go on into the next round with
    at most half the weight, so there are as many rounds as the weight has binary digits.
    """
    totals, size, above = np.zeros_like(values), size.copy(), parent.copy()
    open_ = np.ones(len(parent), bool)
    everyone = np.arange(len(parent))
    while open_.any():
        top = _tops(above)
        heavy = np.flatnonzero(open_ & (2 * size > size[top]))
        heavy = heavy[np.argsort(-size[heavy], kind="stable")]
        centroid = np.full(len(parent), -1)
        centroid[top[heavy]] = heavy  # the last one written is the lowest
        chosen = centroid[centroid >= 0]
        centre = centroid[top]  # of each node's component
        path = heavy[heavy != centre[heavy]]
        # Cut the centroids out: their children become tops, and each component below is summed up.
        is_chosen = np.zeros(len(parent), bool)
        is_chosen[chosen] = True
        cut = open_ & (above >= 0) & is_chosen[above]
        below = np.where(cut, -1, above)
        piece = _tops(below)
        lower = everyone[open_ & cut[piece]]
        own = np.zeros_like(values)
        own[chosen] = values[chosen]
        np.add.at(own, above[piece[lower]], values[lower])
        totals[chosen] += own[chosen]
        totals[path] += own[centre[path]]
        size[path] -= size[centre[path]]
        below[chosen] = -1
        open_[chosen] = False
        above = below
    return totals


def _tops(above: np.ndarray) -> np.ndarray:
    """The highest node that each node reaches, in steps that double."""
    top = np.where(above < 0, np.arange(len(above)), above)
    while True:
        further = top[top]
        if np.array_equal(further, top):
            return top
        top = further


def _rolled(nodes: pa.Table) -> pa.Table:
    """Whole components with their totals, and each node's parent where it lies in the same component."""
    keys = nodes.select(KEY).to_pandas()
    found = nodes.select([f"up_{c}" for c in KEY]).rename_columns(KEY).to_pandas().merge(keys.assign(at=np.arange(len(keys))), how="left", on=KEY)
    parent = found["at"].fillna(-1).to_numpy(np.int64)
    inside = pa.array(parent >= 0)
    ids = nodes["conv_id"].to_numpy()
    sums = subtree_totals(parent, nodes["size"].to_numpy(), np.stack([nodes[c].to_numpy() for c in VALUES[1:]], axis=1))
    return pa.table({**{c: nodes[c] for c in [*KEY, "up_depth", "up_a", "up_b", "conv_id", "n_convs"]}, "top": pa.array(parent < 0),
                     "parent_conv_id": pc.if_else(inside, pa.array(ids[parent]), nodes["parent_conv_id"].combine_chunks()),
                     "n_children": nodes["n_children"].to_numpy() + np.bincount(parent[parent >= 0], minlength=len(ids)), "n_leaves": sums[:, 0], "saved_tokens": sums[:, 1]})


_ROLLED = ("depth long, a long, b long, up_depth long, up_a long, up_b long, conv_id long, n_convs long, top boolean, parent_conv_id long, "
           "n_children long, n_leaves long, saved_tokens long")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and number of its first turns, from 0 on: the node and its parent."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    plain = turns.select("conv_id", F.col("turn").alias("turn"), text("role").alias("role"), text("text").alias("text"))
    each = Window.partitionBy("conv_id")
    ordered = each.orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = plain.select("conv_id", "role", "text", "turn", F.row_number().over(ordered).cast("long").alias("depth"), F.count("*").over(each).alias("last"))
    code = lambda seed: F.xxhash64(F.lit(seed), "depth", "role", "text")
    rows = rows.select("conv_id", "depth", "last", F.octet_length("text").cast("long").alias("bytes"), code(1).alias("own_a"), code(2).alias("own_b"))
    so_far = each.orderBy("depth")
    rows = rows.select("*", *[F.bit_xor(f"own_{c}").over(so_far).alias(c) for c in "ab"])
    rows = rows.select("conv_id", "depth", "a", "b", (F.col("depth") - 1).alias("up_depth"), *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"], "last", "bytes")
    zero = F.lit(0).cast("long")
    counts = turns.groupBy("conv_id").agg(F.count("*").alias("last"))
    everyone = conversations.select("conv_id").union(turns.select("conv_id")).distinct().join(counts, "conv_id", "left")
    root = everyone.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), (zero - 1).alias("up_depth"), zero.alias("up_a"), zero.alias("up_b"),
                           F.coalesce("last", zero).alias("last"), zero.alias("bytes"))
    return stored(rows.union(root))


def _bound(nodes: DataFrame) -> int:
    """The least power of two such that no more nodes than that have a larger size."""
    digits = F.length(F.bin("size"))
    left = {r["digits"]: r["count"] for r in nodes.groupBy(digits.alias("digits")).count().collect()}
    bound = _SMALLEST.bit_length()
    while sum(n for d, n in left.items() if d > bound) > 1 << bound:
        bound += 1
    return (1 << bound) - 1


def _ends(prefixes: DataFrame) -> DataFrame:
    """The digest of the ids of all conversations that end at a node, in order and joined by commas."""
    span = F.floor(F.col("conv_id") / _IDS)
    spans = prefixes.where("depth = last").groupBy(*KEY, span.alias("span")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(*[batch[c].to_pylist() for c in [*KEY, "ids"]], strict=True):
                if (depth, a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (depth, a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, state.hexdigest())] if node else [])

    return spans.repartition(*KEY).sortWithinPartitions(*KEY, "span").mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    return pa.record_batch({"depth": pa.array(columns[0], pa.int64()), "a": pa.array(columns[1], pa.int64()), "b": pa.array(columns[2], pa.int64()),
                            "ends_sha256": pa.array(columns[3], pa.string())})


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    `turns` holds conv_id, turn, role and text; `conversations` may name further conv_ids, which have no turns. Turns are
    ordered by turn, null first, then by role and text; null roles and texts are empty. Repeated rows are turns of their own,
    further columns are ignored, and rows without a conv_id are left out. Without conversations there are no nodes.

    A node is named by the smallest of its conversations (conv_id) and its depth. saved_tokens is what storing shared
    turns once saves below and at the node: the bytes of each node's last text, times its conversations but one. ends_sha256 is the
    digest of the conversations that end at the node.
    """
    turns = turns.where("conv_id is not null")
    prefixes = _prefixes(turns, (turns if conversations is None else conversations).where("conv_id is not null"))
    to_go = F.sum(F.col("last") - F.col("depth") + 1).alias("size")
    nodes = stored(prefixes.groupBy(*KEY, "up_depth", "up_a", "up_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), to_go, F.lit(0).cast("long").alias("n_children"),
        F.when(F.max("last") == F.col("depth"), 1).otherwise(0).cast("long").alias("n_leaves"), ((F.count("*") - 1) * F.max("bytes")).alias("saved_tokens")))
    bound = _bound(nodes)
    upper = nodes.where(F.col("size") > bound)
    lower = nodes.where(F.col("size") <= bound)
    # Each conversation enters one component: where its first node outside the upper part lies.
    small = prefixes.join(upper.select(*KEY), KEY, "left_anti")
    entered = upper.select(*[F.col(c).alias(f"up_{c}") for c in KEY], F.col("conv_id").alias("parent_conv_id"))
    tops = small.join(entered, ["up_depth", "up_a", "up_b"]).select("conv_id", "parent_conv_id", F.struct(*KEY).alias("component"))
    placed = lower.join(tops, "conv_id", "left")  # without an upper part, all nodes are one component
    groups = max(1, nodes.count() // _SMALLEST)
    placed = placed.select("*", F.pmod(F.xxhash64("component"), F.lit(groups)).alias("group"))
    outside = F.when(F.col("component.depth") == F.col("depth"), F.col("parent_conv_id"))
    placed = placed.withColumn("parent_conv_id", outside)
    low = stored(placed.groupBy("group").applyInArrow(_rolled, _ROLLED))
    hanging = low.where("top and depth > 0").groupBy("up_depth", "up_a", "up_b").agg(
        F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
    hanging = hanging.select(*[F.col(f"up_{c}").alias(c) for c in KEY], "more_children", "more_leaves", "more_tokens")
    more = lambda column, name: (F.col(column) + F.coalesce(name, F.lit(0))).alias(column)
    joined = upper.join(hanging, KEY, "left").select(*KEY, "up_depth", "up_a", "up_b", "conv_id", "n_convs", "size", F.lit(None).cast("long").alias("parent_conv_id"),
                                                     more("n_children", "more_children"), more("n_leaves", "more_leaves"), more("saved_tokens", "more_tokens"))
    high = joined.withColumn("group", F.lit(0)).groupBy("group").applyInArrow(_rolled, _ROLLED)
    whole = low.union(high).join(_ends(prefixes), KEY, "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", *VALUES, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))

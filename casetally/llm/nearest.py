"""Nearest vectors by randomly rotated one-bit codes.

Each vector, less the mean of a sample, is turned by a random rotation and kept as the signs of
its coordinates with two numbers: its length and how well the signs fit it. From these the
distance to a query is estimated with an error bound. Only vectors that the bound cannot rule
out are compared in full, in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RESULT = "query_id long, vec_id long, score double"


def _rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.float32)


class Codes:
    """One-bit codes of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray):
        self.vectors, self.centre = vectors, centre
        self.rotation = _rotation(vectors.shape[1])
        moved = (vectors - centre) @ self.rotation
        self.length = np.linalg.norm(moved, axis=1)
        self.bits = np.packbits(moved > 0, axis=1)
        root = np.sqrt(vectors.shape[1])
        self.fit = np.where(self.length > 0, np.abs(moved).sum(1) / (np.maximum(self.length, 1e-30) * root), 1.0)

    def bounds(self, queries: np.ndarray, sure: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest likely squared distance of each query to each vector."""
        turned = (queries - self.centre) @ self.rotation
        size = turned.shape[1]
        length = np.linalg.norm(turned, axis=1)
        signs = np.unpackbits(self.bits, axis=1, count=size).astype(np.float32) * 2 - 1
        product = (turned @ signs.T) / np.sqrt(size) / self.fit * self.length
        error = sure * length[:, None] * self.length * np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(max(size - 1, 1))
        middle = length[:, None] ** 2 + self.length**2 - 2 * product
        return middle - 2 * error, middle + 2 * error


def _best(queries: pd.DataFrame, rows: pd.DataFrame, centre: np.ndarray, k: int, sure: float) -> pd.DataFrame:
    """The k nearest rows of one block for each query of another."""
    vectors, ids = np.stack(rows["vector"]).astype(np.float32), rows["vec_id"].to_numpy()
    codes, out = Codes(vectors, centre.astype(np.float32)), []
    exact = np.stack(rows["vector"]).astype(np.float64)
    wanted, names = np.stack(queries["vector"]).astype(np.float64), queries["vec_id"].to_numpy()
    for low in range(0, len(names), 64):
        part = wanted[low : low + 64]
        least, most = codes.bounds(part.astype(np.float32), sure)
        own = names[low : low + 64, None] == ids
        most[own] = np.inf
        reach = np.partition(most, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(part), np.inf)
        for i, name in enumerate(names[low : low + 64]):
            near = np.flatnonzero((least[i] <= reach[i]) & ~own[i])
            score = np.sqrt(((exact[near] - part[i]) ** 2).sum(1))
            first = np.lexsort((ids[near], score))[:k]
            out.append(pd.DataFrame({"query_id": name, "vec_id": ids[near[first]], "score": score[first]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, block: int = 8192, sure: float = 4.0, sample: int = 2000) -> DataFrame:
    """The k nearest rows (vec_id, embedding) of each query row, itself apart.

    Nearness is the Euclidean distance. Ties go to the smaller vec_id. Vectors that are null, zero
    or hold null or non-finite numbers take no part, nor do those whose length differs from
    most of the sample's. Other columns are ignored. Returns query_id, rank from 1, vec_id and
    score; queries with fewer than k candidates get them all, and an empty table none.

    Queries and rows meet in blocks of about `block`. `sure` is the width of the error bound in
    standard deviations of the estimate. The codes' centre is the mean of `sample` rows at most.
    """
    value = F.col("embedding").cast("array<double>")
    fine = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    clean = lambda df: df.where(F.col("vec_id").isNotNull()).where(fine).select(F.col("vec_id").cast("long"), value.alias("vector"))
    all_rows, asked = clean(rows), clean(queries)
    taken = [r["vector"] for r in all_rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()]
    sizes = [len(v) for v in taken]
    size = max(set(sizes), key=sizes.count) if sizes else 1
    same = [v for v in taken if len(v) == size]
    centre = np.mean(same, axis=0) if same else np.zeros(size)
    all_rows, asked = all_rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    # Of equal vectors, only the k + 1 smallest ids can be among the k nearest of any query.
    order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = all_rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")

    n_queries = -(-asked.count() // block) or 1
    n_rows = -(-all_rows.count() // block) or 1
    left = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(n_queries))).withColumn("r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_rows - 1).cast("long"))))
    right = distinct.withColumn("r", F.pmod(F.xxhash64("vec_id"), F.lit(n_rows))).withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long"))))

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _best(a, b, centre, k, sure) if len(a) and len(b) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(best, _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Intermediate tables in the shared folder, and connected components over them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    Later steps then survive lost executors without repeating the work before.
    """
    path = f"{shared_dir(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    `links` has the columns a and b; the result has a row (node, root) for each node
    but the roots. Every round turns the graph into flatter stars, so long chains
    take a number of rounds that grows with the logarithm of their length. Only
    minima are grouped, so a node with very many links causes no large group.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        chained = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(low.select("a", F.col("low").alias("b")).union(chained).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now

"""State code lookup and state map positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.schemas import STATE_PLACES

def read_state_names(spark: SparkSession, path: str) -> DataFrame:
    """A (code, name) lookup table from Parquet."""
    df = spark.read.parquet(path)
    return df.select(F.col("code").cast("string"), F.col("name").cast("string"))


def read_state_places(spark: SparkSession, path: str) -> DataFrame:
    """A (code, lat, long) table of state map positions from Parquet."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATE_PLACES.fields])

"""The state testing feed: JSON records, one per state and report day.

Records arrive with resends and revisions; ``parse_feed`` turns the landed text
fields into typed columns and ``current_records`` keeps one record per state
and day, the latest check winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.scalar import parse_date
from casetally.schemas import FEED

COUNT_FIELDS = ("positive", "negative", "pending", "hospitalized", "death", "total")


def read_feed_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Reads landed feed records with the declared schema.

    ``multi_line`` reads files that each hold one JSON array of records; set it
    to False for newline-delimited records, which Spark can split.
    """
    return spark.read.schema(FEED).json(path, multiLine=multi_line)


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed feed records from Parquet, cast to the declared schema."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED.fields])


def feed_from_payloads(df: DataFrame, column: str = "payload") -> DataFrame:
    """Feed records out of a column of JSON payloads, each an array of records."""
    records = F.from_json(F.col(column), f"array<struct<{', '.join(f'`{f.name}`: {f.dataType.simpleString()}' for f in FEED.fields)}>>")
    return df.select(F.inline(records))


def checked_at(c: Column | str) -> Column:
    """``dateChecked`` text as a timestamp; text that is no full date and time gives null.

    Text without a zone is UTC, whatever the session's zone.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    full = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}")
    zoned = text.rlike(r"(Z|[+-]\d{1,2}(:?\d{2})?| [A-Za-z/_]+)$") & text.rlike(r":\d{2}.*(Z|[+-]|[A-Za-z])")
    return F.when(full, F.try_to_timestamp(F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed feed records: ``date`` a date parsed from ``yyyyMMdd``, ``dateChecked`` a timestamp.

    Records whose date is no valid day are left out.
    """
    return (
        feed.select(
            F.col("state"),
            parse_date(F.col("date"), formats=("yyyyMMdd",)).alias("date"),
            *[F.col(c).cast("bigint").alias(c) for c in COUNT_FIELDS],
            checked_at("dateChecked").alias("dateChecked"),
        )
        .where(F.col("date").isNotNull())
    )


def latest_record_order() -> Column:
    """Total order on feed records of one key: latest check last, null checks first.

    The remaining fields break ties, so picking the greatest record is
    deterministic, independent of arrival order and idempotent.
    """
    return F.struct(
        F.col("dateChecked").isNotNull().alias("_has_check"),
        F.col("dateChecked").alias("_checked"),
        *[F.col(c) for c in COUNT_FIELDS],
    )


def current_records(parsed: DataFrame) -> DataFrame:
    """One record per (state, date): the one with the latest ``dateChecked``.

    A plain ``max`` over a struct, so it aggregates partially before the shuffle
    and heavy resenders cost no more than their distinct keys.
    """
    best = F.max(latest_record_order()).alias("_best")
    return (
        parsed.groupBy("state", "date")
        .agg(best)
        .select(
            "state",
            "date",
            *[F.col(f"_best.{c}").alias(c) for c in COUNT_FIELDS],
            F.col("_best._checked").alias("dateChecked"),
        )
    )

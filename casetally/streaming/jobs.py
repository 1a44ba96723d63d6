"""Streaming versions of the landing jobs.

Each stream reads files as they land in a folder, commits its progress to a
checkpoint under the shared folder, and writes to a sink that is exactly-once
across restarts: a file sink with its own commit log, or ``foreachBatch``
into snapshot tables with an idempotent merge, so a replayed batch changes
nothing. Runs use ``availableNow``: process everything landed so far, then stop.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casetally.operators.analysis import sum_or_null
from casetally.operators.reshape import explode_packed, union_all
from casetally.plans.deliveries import country_totals
from casetally.plans.derived import daily_tests
from casetally.plans.refresh import CurrentTests, merge_feed
from casetally.sources.counters import as_counter_table
from casetally.schemas import STATES_DAILY_TESTS
from casetally.sources.feed import COUNT_FIELDS, feed_from_payloads, parse_feed
from casetally.sources.lookups import read_state_names
from casetally.sources.store import SnapshotTable, exists, is_folder, list_dirs
from casetally.functions.scalar import strip_text
from casetally.operators.geo import decode_lookup

LONG_COLUMNS = ["var_name", "region", "country", "lat", "long", "date", "var"]
LONG_SCHEMA = "var_name string, region string, country string, lat double, long double, date date, var bigint"


def landing_place(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder to watch and name filter for a table that is one Parquet file or a folder of them."""
    if is_folder(spark, path):
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def landed_stream(spark: SparkSession, folder: str, pattern: str, schema=None, max_files: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` in ``folder``, read as a stream.

    The schema joins the columns of all files already landed unless given.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).option("mergeSchema", "true").parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def counters_long(stream: DataFrame, var_name: str) -> DataFrame:
    """Wide counter rows of one metric to long rows: metric, location ids, date and cumulative count."""
    table = as_counter_table(stream, var_name)
    packed, days = table.packed()
    long = explode_packed(packed, [F.lit(var_name).alias("var_name"), "region", "country", "lat", "long"], days)
    return long.select(*LONG_COLUMNS)


def _by_header(spark: SparkSession, files: list[str], var_name: str) -> DataFrame:
    """Long rows of wide files, each file bound by its own header, so later files may hold more days."""
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        headers.setdefault(tuple(spark.read.parquet(file).columns), []).append(file)
    return union_all([counters_long(spark.read.parquet(*same), var_name) for same in headers.values()])


def counters_stream_long(spark: SparkSession, sources: dict[str, tuple[str, str]], sink: str, checkpoint: str,
                         max_files: int = 200) -> DataFrame:
    """Streams the wide tables (metric -> (folder, file pattern)) into a long Parquet table at ``sink``.

    The stream tells which files are new; each batch of at most ``max_files`` is stored in a folder
    of its own, named after the batch. A batch that runs again after a stop gets another folder,
    and readers take one committed folder per batch, so no row is lost or doubled.
    Returns the sink as a batch DataFrame once everything landed has been stored.
    """
    for metric, (folder, pattern) in sources.items():
        def store(batch: DataFrame, batch_id: int, metric: str = metric) -> None:
            files = [unquote(r[0]) for r in batch.select("file").distinct().collect()]
            if files:
                _by_header(spark, files, metric).write.parquet(f"{sink}/{metric}-{batch_id:09d}-{uuid.uuid4().hex}")

        names = landed_stream(spark, folder, pattern, max_files=max_files).select(F.col("_metadata.file_path").alias("file"))
        names.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint}/{metric}").trigger(
            availableNow=True).start().awaitTermination()
    committed = {name.rpartition("-")[0]: name for name in list_dirs(spark, sink) if exists(spark, f"{sink}/{name}/_SUCCESS")}
    if not committed:
        return spark.createDataFrame([], LONG_SCHEMA)
    return spark.read.parquet(*[f"{sink}/{name}" for name in committed.values()]).select(*LONG_COLUMNS)


def tests_stream_merge(spark: SparkSession, folder: str, pattern: str, store_root: str, checkpoint: str,
                       name: str = "current_tests", max_files: int | None = None) -> DataFrame:
    """Keeps the current-records table of the feed up to date as records land.

    Each micro-batch is merged into the stored table with the latest-check-wins
    upsert; the merge is idempotent, so a batch replayed after a stop changes
    nothing and no record is lost or applied twice.
    """
    stream = landed_stream(spark, folder, pattern, max_files=max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_feed(spark, batch, store_root, name)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return CurrentTests(spark, f"{store_root}/{name}").read()


def tests_stream_state_totals(spark: SparkSession, folder: str, pattern: str, lookup_path: str, store_root: str,
                              checkpoint: str, name: str = "state_totals") -> DataFrame:
    """Running latest totals per state from the feed as a stream.

    A streaming aggregation keeps, per state, the greatest (date, check,
    record) in the checkpointed state store; each trigger's complete result
    is stored as a snapshot, with the state's name attached.
    """
    parsed = parse_feed(landed_stream(spark, folder, pattern))
    best = F.max(F.struct(
        F.col("date").alias("date"), F.col("dateChecked").isNotNull().alias("_has_check"),
        F.col("dateChecked").alias("_checked"), *[F.col(c) for c in COUNT_FIELDS]))
    latest = parsed.groupBy("state").agg(best.alias("r")).select(
        "state", F.col("r.date").alias("date"), F.col("r.positive").alias("positive"), F.col("r.total").alias("total"))
    lookup = read_state_names(spark, lookup_path)
    table = SnapshotTable(spark, f"{store_root}/{name}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        named = decode_lookup(batch, strip_text("state"), lookup, "full_state")
        table.write(named.select("state", "full_state", "date", "positive", "total"))

    query = (latest.writeStream.outputMode("complete").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read(["state", "full_state", "date", "positive", "total"])


def landed_files_stream_totals(spark: SparkSession, folder: str, pattern: str, store_root: str, checkpoint: str,
                               name: str = "country_totals", max_files: int | None = None) -> DataFrame:
    """Keeps country totals per metric and day current as CSV files of the counters land.

    Each batch adds the totals of its own files to those that the batch before it stored, so later files may bring new days.
    Totals are stored under the number of their batch: one that runs again after a stop starts from the same totals and counts once.
    """
    base, keys = f"{store_root}/{name}", ["country", "var_name", "date"]

    def stored(before: float = float("inf")) -> SnapshotTable | None:
        """The totals of the newest batch with a smaller number."""
        tables = (SnapshotTable(spark, f"{base}/{n}") for n in reversed(list_dirs(spark, base)) if n.isdigit() and int(n) < before)
        return next((t for t in tables if t.exists()), None)

    def add(batch: DataFrame, batch_id: int) -> None:
        totals, earlier = country_totals(batch), stored(batch_id)
        if earlier:
            totals = totals.unionByName(earlier.read()).groupBy(*keys).agg(sum_or_null("var").alias("var"), F.sum("reporting").alias("reporting"))
        SnapshotTable(spark, f"{base}/{batch_id:09d}").write(totals)

    files = landed_stream(spark, folder, pattern, max_files=max_files)
    files.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/by_batch").trigger(availableNow=True).start().awaitTermination()
    table = stored()
    if table is None:
        raise FileNotFoundError(f"no stored totals under {base}")
    return table.read([*keys, "var", "reporting"])


def _latest_records(key: tuple, batches: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the latest-checked record of each day of one state, and returns them all when one has changed.

    A record is its day, its check time and its counts. Nulls come first, and counts decide between equal check times.
    """
    days = {r[0]: r for r in json.loads(held.get[0])} if held.exists else {}
    order = lambda record: [(v is not None, v or 0) for v in record]
    changed = False
    for batch in batches:
        for record in map(json.loads, batch["record"]):
            if record[0] not in days or order(record) > order(days[record[0]]):
                days[record[0]], changed = record, True
    if changed:
        found = json.dumps(list(days.values()))
        held.update((found,))
        yield pd.DataFrame({"state": [key[0]], "days": [found]})


def states_daily_tests_stream(spark: SparkSession, folder: str, pattern: str, lookup: DataFrame, store_root: str, checkpoint: str,
                              name: str = "states_daily_tests", max_files: int | None = None) -> DataFrame:
    """Keeps states_daily_tests current as answers of the feed land, in any order.

    The checkpointed state holds the current records of each state, one per day. When a record is new or replaces an earlier
    one, all rows of its state are derived again: so a late revision also corrects the changes of the days after it
    and the offsets. The stored table then takes over the rows of these states in one commit. A batch that runs again after a
    stop brings the same rows, and answers that land again bring none.
    """
    answers = landed_stream(spark, folder, pattern, max_files=max_files).where("status = 200")
    fields = [F.unix_date("date").cast("long"), F.unix_micros("dateChecked"), *COUNT_FIELDS]
    records = parse_feed(feed_from_payloads(answers)).select("state", F.to_json(F.array(*fields)).alias("record"))
    latest = records.groupBy("state").applyInPandasWithState(
        _latest_records, "state string, days string", "days string", "update", GroupStateTimeout.NoTimeout)
    table = SnapshotTable(spark, f"{store_root}/{name}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.explode(F.from_json("days", "array<array<bigint>>")).alias("r")
        part = lambda i: F.get("r", F.lit(i))
        place = f"{store_root}/{name}-batches/{batch_id:09d}-{uuid.uuid4().hex}"
        batch.write.parquet(place)  # the keyed state is worked out once, though its rows are used twice
        batch = spark.read.schema("state string, days string").parquet(place)
        current = batch.select("state", day).select("state", F.date_from_unix_date(part(0).cast("int")).alias("date"), F.timestamp_micros(part(1)).alias("dateChecked"),
                                                    *[part(i).alias(c) for i, c in enumerate(COUNT_FIELDS, 2)])
        rows = daily_tests(current, lookup)
        if table.exists():
            others = table.read(STATES_DAILY_TESTS.names).join(batch.select(F.col("state").alias("_state")), F.col("state").eqNullSafe(F.col("_state")), "left_anti")
            rows = rows.unionByName(others)
        table.write(rows)

    query = latest.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return table.read(STATES_DAILY_TESTS.names) if table.exists() else spark.createDataFrame([], STATES_DAILY_TESTS)

"""Wide counter tables: one row per reported location, one column per day.

The first four columns are the location ids (region, country, latitude,
longitude), bound by position whatever their names; every later column holds the
cumulative count of one day and is named after it, e.g. ``d_2020_03_01`` or, in
raw CSV feeds, ``3/1/20``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ID_COLUMNS = 4
ID_NAMES = ("region", "country", "lat", "long")

_ISO_HEADER = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")
_US_HEADER = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$")
_PLAIN_HEADER = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def parse_date_header(name: str) -> dt.date | None:
    """The day a date column stands for, or None if the header is not a date."""
    try:
        m = _ISO_HEADER.match(name) or _PLAIN_HEADER.match(name)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        m = _US_HEADER.match(name)
        if m:
            year = int(m.group(3))
            year = year + 2000 if year < 100 else year
            return dt.date(year, int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


@dataclass(frozen=True)
class HeaderLayout:
    """What the header of one wide table says about its columns."""

    id_columns: tuple[str, ...]
    date_columns: tuple[str, ...]
    dates: tuple[dt.date | None, ...]

    @property
    def unparsed(self) -> tuple[str, ...]:
        return tuple(c for c, d in zip(self.date_columns, self.dates) if d is None)

    @property
    def dates_ok(self) -> bool:
        """Every date header parses, none repeats, and they run day by day in column order."""
        if not self.dates or self.unparsed:
            return False
        return all((b - a).days == 1 for a, b in zip(self.dates, self.dates[1:]))


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def header_layout(columns: Sequence[str]) -> HeaderLayout:
    ids = tuple(columns[:ID_COLUMNS])
    rest = tuple(columns[ID_COLUMNS:])
    return HeaderLayout(ids, rest, tuple(parse_date_header(c) for c in rest))


@dataclass(frozen=True)
class CounterTable:
    """One wide counter table, ids renamed to region, country, lat, long.

    ``frame`` keeps the date columns under their original names; ``date_columns``
    pairs each with its day, sorted by day.
    """

    var_name: str
    frame: DataFrame
    date_columns: tuple[tuple[str, dt.date], ...]

    @property
    def dates(self) -> tuple[dt.date, ...]:
        return tuple(d for _, d in self.date_columns)

    @property
    def last_date(self) -> dt.date | None:
        return self.date_columns[-1][1] if self.date_columns else None

    def drop_dates_after(self, last: dt.date) -> CounterTable:
        """The same table without the date columns after ``last``."""
        kept = tuple((c, d) for c, d in self.date_columns if d <= last)
        frame = self.frame.select(*ID_NAMES, *[c for c, _ in kept])
        return CounterTable(self.var_name, frame, kept)

    def with_frame(self, frame: DataFrame) -> CounterTable:
        return CounterTable(self.var_name, frame, self.date_columns)

    def packed(self, dates=None) -> tuple[DataFrame, list[dt.date]]:
        """Id columns plus one array column ``vals`` of the day values, and the days it holds.

        Packing the days into one column keeps later joins and plans narrow.
        ``dates`` keeps only the columns those days and their two preceding
        days need.
        """
        cols = list(self.date_columns)
        if dates is not None:
            wanted = set(dates)
            idx = [i for i, (_, d) in enumerate(cols) if d in wanted]
            keep = sorted({j for i in idx for j in (i, i - 1, i - 2) if j >= 0})
            cols = [cols[j] for j in keep]
        vals = f"array({', '.join(quote(c) for c, _ in cols)})" if cols else "CAST(array() AS array<bigint>)"
        return self.frame.selectExpr(*ID_NAMES, f"{vals} AS vals"), [d for _, d in cols]


def as_counter_table(df: DataFrame, var_name: str) -> CounterTable:
    """Binds a wide DataFrame: ids by position, every later column a day.

    Fails if a date header does not parse or a day repeats.
    """
    layout = header_layout(df.columns)
    if len(layout.id_columns) < ID_COLUMNS:
        raise ValueError(f"{var_name}: a wide table needs {ID_COLUMNS} id columns")
    if layout.unparsed:
        raise ValueError(f"{var_name}: date headers do not parse: {list(layout.unparsed)[:5]}")
    if len(set(layout.dates)) != len(layout.dates):
        raise ValueError(f"{var_name}: a date appears in two headers")
    pairs = tuple(sorted(zip(layout.date_columns, layout.dates), key=lambda p: p[1]))
    types = dict(df.dtypes)
    region, country, lat, lon = layout.id_columns

    # One SQL projection for all columns: a wide table has hundreds of them.
    def count_expr(c: str) -> str:
        cast = f"CAST(TRY_CAST({quote(c)} AS DOUBLE) AS BIGINT)" if types[c] == "string" else f"CAST({quote(c)} AS BIGINT)"
        return f"{cast} AS {quote(c)}"

    frame = df.selectExpr(
        f"CAST({quote(region)} AS STRING) AS region",
        f"CAST({quote(country)} AS STRING) AS country",
        f"CAST({quote(lat)} AS DOUBLE) AS lat",
        f"CAST({quote(lon)} AS DOUBLE) AS long",
        *[count_expr(c) for c, _ in pairs],
    )
    return CounterTable(var_name, frame, pairs)


def read_counters(spark: SparkSession, path: str, var_name: str, fmt: str = "parquet") -> CounterTable:
    """Reads one wide counter table from Parquet or from a headed CSV file or folder."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = spark.read.csv(path, header=True, escape='"', multiLine=True,
                            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    else:
        raise ValueError(f"unknown format: {fmt}")
    return as_counter_table(df, var_name)

"""Reports on where locations lie: hotspots around each position, and states for locations with unknown codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.geo import decode_lookup, region_code
from casetally.operators.nearby import has_place, nearest_place, sums_within
from casetally.operators.reshape import union_all
from casetally.schemas import HOME
from casetally.sources.counters import CounterTable


def new_cases_nearby(table: CounterTable, radius: float = 100.0, days: int = 7) -> DataFrame:
    """New cases of the table's last days at each position, and within ``radius`` km of it, whatever the country."""
    packed, held = table.packed(table.dates[-days:])
    recent = max(0, len(held) - days)  # the columns before them only serve the first change
    change = F.transform("vals", lambda value, i: F.when(i >= recent, F.coalesce(value - F.get("vals", i - 1), F.lit(0))).otherwise(0))
    rows = packed.where(has_place()).select("lat", "long", F.aggregate(change, F.lit(0).cast("long"), lambda a, b: a + b).alias("new_cases"))
    positions = rows.groupBy("lat", "long").agg(F.sum("new_cases").alias("new_cases"), F.count("*").alias("rows"))
    found = sums_within(positions, ["rows", "new_cases"], radius)
    return found.select("lat", "long", "new_cases", "nearby_rows", "nearby_new_cases")


def nearest_state_for_unknown_codes(tables: Sequence[CounterTable], lookup: DataFrame, home: str = HOME) -> DataFrame:
    """The state of the nearest location that has one, for each home location whose state cannot be told from its name.

    Locations without a position have neither a state nor a distance.
    """
    ids = union_all(t.frame.select("region", "country", "lat", "long") for t in tables).where(F.col("country") == home)
    ids = ids.select("region", "lat", "long").distinct()
    named = decode_lookup(ids, region_code("region"), lookup, "_decoded").withColumn("state", F.coalesce("_decoded", "region")).drop("_decoded")
    names = lookup.select(F.col("name").alias("state")).distinct()
    unknown = named.join(names, "state", "left_anti").select("region", "lat", "long")
    known = named.where(has_place()).join(names, "state", "left_semi").select("state", "lat", "long")
    placed = nearest_place(unknown.where(has_place()), known, "state")
    key = ["region", "lat", "long"]
    other = placed.select(*[F.col(c).alias(f"_{c}") for c in key], "state", "distance_km")
    return unknown.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left").select(*key, "state", "distance_km")

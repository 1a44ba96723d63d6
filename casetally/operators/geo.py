"""Location resolution: reporting areas, home scope, centroids, lookups and map positions.

A wide row's reporting area (``final_state``) is its country abroad; at home it
is the state named by the code after the region's first comma (county rows such
as ``"King County, WA"``), or else the region as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.scalar import contains_flag, split_token, strip_text
from casetally.schemas import HOME


def home_scope(country: Column | str, home: str = HOME) -> Column:
    """``home`` for rows of the home country, ``'other'`` elsewhere.

    Keeps a home state and a foreign country of the same name apart.
    """
    c = F.col(country) if isinstance(country, str) else country
    return F.when(c == F.lit(home), F.lit(home)).otherwise(F.lit("other"))


def region_code(region: Column | str) -> Column:
    """The state code of a county-level region: the text between its first and any second comma, trimmed."""
    return strip_text(split_token(region, ",", 1))


def resolve_area(country: Column | str, region: Column | str, decoded: Column | str, home: str = HOME) -> Column:
    """Reporting area: the country abroad; at home the decoded state, else the region as written."""
    c = F.col(country) if isinstance(country, str) else country
    r = F.col(region) if isinstance(region, str) else region
    d = F.col(decoded) if isinstance(decoded, str) else decoded
    return F.when(c == F.lit(home), F.coalesce(d, r)).otherwise(c)


def decode_lookup(df: DataFrame, column: Column | str, lookup: DataFrame, out: str,
                  key: str = "code", value: str = "name") -> DataFrame:
    """Adds ``out``: the lookup's value for ``column``, exact and case-sensitive, else null.

    A left equi-join; Spark broadcasts the lookup when its size allows, and
    shuffles both sides otherwise. The lookup's keys must be unique.
    """
    probe = F.col(column) if isinstance(column, str) else column
    tmp = "_lookup_key"
    small = lookup.select(F.col(key).alias(tmp), F.col(value).alias(out))
    return df.withColumn(tmp, probe).join(small, on=tmp, how="left").drop(tmp)


def area_centroids(ids: DataFrame, home: str = HOME, weight: str | None = None) -> DataFrame:
    """Mean latitude and longitude of non-city rows, per state at home and per country abroad.

    ``ids`` holds region, country, lat and long; ``weight`` optionally counts how
    many long rows each input row stands for (its number of date columns).
    Home rows group by their region as written, null regions skipped; other
    rows by country. Output: area, scope, state_lat, state_long.
    """
    rows = ids.where(contains_flag("region") == 0)
    at_home = F.col("country") == F.lit(home)
    rows = rows.where(~at_home | F.col("region").isNotNull())
    keyed = rows.select(
        F.when(at_home, F.col("region")).otherwise(F.col("country")).alias("area"),
        home_scope("country", home).alias("scope"),
        "lat",
        "long",
        *([F.col(weight).alias("_w")] if weight else []),
    )
    # Means are summed as exact decimals, so they do not depend on the order in
    # which partial sums meet: reruns give bit-identical centroids.
    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(38,18)")

    if weight:
        def mean(c: str) -> Column:
            num = F.sum(exact(c) * F.col("_w"))
            den = F.sum(F.when(F.col(c).isNotNull(), F.col("_w")))
            return F.try_divide(num, den).cast("double")
        keyed = keyed.where(F.col("_w") > 0)
    else:
        def mean(c: str) -> Column:
            return F.avg(exact(c)).cast("double")
    aggs = [mean("lat").alias("state_lat"), mean("long").alias("state_long")]
    return keyed.groupBy("area", "scope").agg(*aggs)


def attach_centroids(df: DataFrame, centroids: DataFrame, area: str = "final_state", scope: str = "scope") -> DataFrame:
    """Many-to-one left join of area centroids on (area, scope); keeps every row.

    Rows without a centroid fall back to their own lat and long, each separately.
    """
    c = centroids.select(
        F.col("area").alias("_c_area"), F.col("scope").alias("_c_scope"),
        F.col("state_lat").alias("_c_lat"), F.col("state_long").alias("_c_long"),
    )
    joined = df.join(c, (F.col(area) == F.col("_c_area")) & (F.col(scope) == F.col("_c_scope")), "left")
    return joined.withColumn("state_lat", F.coalesce(F.col("_c_lat"), F.col("lat"))) \
        .withColumn("state_long", F.coalesce(F.col("_c_long"), F.col("long"))) \
        .drop("_c_area", "_c_scope", "_c_lat", "_c_long")


def attach_coordinates(df: DataFrame, places: DataFrame, on: str = "state", key: str = "code") -> DataFrame:
    """Gives each row the map position of its code (lat, long), null where the code has none."""
    p = places.select(F.col(key).alias("_place_key"), F.col("lat"), F.col("long"))
    return df.join(p, F.col(on) == F.col("_place_key"), "left").drop("_place_key")


def locate(wide: DataFrame, lookup: DataFrame, centroids: DataFrame, home: str = HOME) -> DataFrame:
    """Adds city, final_state, scope, state_lat and state_long to wide rows.

    Works on wide rows (one per location) so the joins touch a small fraction
    of the long rows they later expand into.
    """
    at_home = F.col("country") == F.lit(home)
    flagged = wide.select("*", contains_flag("region").alias("city"))
    flagged = flagged.select("*", F.when(at_home & (F.col("city") == 1), region_code("region")).alias("_code"))
    decoded = decode_lookup(flagged, "_code", lookup, "_decoded")
    resolved = decoded.select(
        *[c for c in wide.columns], "city",
        resolve_area("country", "region", "_decoded", home).alias("final_state"),
        home_scope("country", home).alias("scope"),
    )
    return attach_centroids(resolved, centroids)

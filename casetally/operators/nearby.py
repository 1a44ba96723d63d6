"""Neighbours on the globe, found through a grid in space.

Positions are points on a sphere, in kilometres from its centre, and fall into cubes. Two points whose straight distance is
at most a cube's edge lie in the same cube or in touching ones. So the date line and the poles need no care, and
only points in neighbouring cubes are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
EDGE_KM, LEVELS = 25.0, 10  # cubes of 25 km, 50 km and so on; the largest ones are wider than the globe


def has_place(lat: str = "lat", long: str = "long") -> Column:
    """Whether a row has a position; feeds write zeros where they have none."""
    return F.col(lat).isNotNull() & F.col(long).isNotNull() & ~((F.col(lat) == 0) & (F.col(long) == 0))


def _point(lat: str = "lat", long: str = "long") -> Column:
    up, round_ = F.radians(lat), F.radians(long)
    return F.struct(*[(c * EARTH_KM).alias(n) for n, c in (("x", F.cos(up) * F.cos(round_)), ("y", F.cos(up) * F.sin(round_)), ("z", F.sin(up)))])


def _cube(point: Column, edge: Column | float, shift: Column | None = None) -> Column:
    """The cube of a point, or the one beside it that ``shift`` (0 to 26) names."""
    beside = lambda i: 0 if shift is None else F.floor(shift / 3**i) % 3 - 1
    return F.struct(*[(F.floor(point[n] / edge) + beside(i)).cast("long").alias(n) for i, n in enumerate("xyz")])


def _straight(a: Column, b: Column) -> Column:
    return F.sqrt(sum((a[n] - b[n]) * (a[n] - b[n]) for n in "xyz"))


def _around(straight: Column) -> Column:
    """Great-circle distance from the straight one through the globe."""
    return 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))


def sums_within(places: DataFrame, measures: list[str], radius: float) -> DataFrame:
    """Adds to each position (lat, long; each once) the sums of the measures over all positions within ``radius`` km.

    Each is named nearby_<measure>. Pairs are summed as they meet, and are never stored.
    """
    edge = 2 * EARTH_KM * math.sin(min(radius / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) or 1.0
    here = places.withColumn("_at", _point())
    asked = here.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(26)))).withColumn("_cube", _cube(F.col("_at"), edge, F.col("_shift")))
    others = here.select(_cube(F.col("_at"), edge).alias("_cube"), F.col("_at").alias("_other"), *[F.col(m).alias(f"_{m}") for m in measures])
    close = asked.join(others, "_cube").where(_around(_straight(F.col("_at"), F.col("_other"))) <= radius + 1e-9)
    return close.groupBy(*places.columns).agg(*[F.sum(f"_{m}").alias(f"nearby_{m}") for m in measures])


def nearest_place(points: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """Adds the ``name`` of the nearest place and its distance_km to points; both tables have lat and long.

    One point from each occupied cube, at every size of cubes, first gives a distance that the nearest place cannot
    exceed. Then only cubes of about that size around the point are searched. Ties (to a millimetre) go to the first name.
    """
    level, edge = F.col("_level"), F.pow(F.lit(2.0), F.col("_level")) * EDGE_KM
    spots = places.groupBy("lat", "long").agg(F.min(name).alias("_name")).select("_name", _point().alias("_place"), F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_level"))
    spots = spots.withColumn("_cube", _cube(F.col("_place"), edge))
    occupied = spots.groupBy("_level", "_cube").agg(F.min("_place").alias("_some"))
    beside = F.explode(F.sequence(F.lit(0), F.lit(26))).alias("_shift")
    at = points.withColumn("_at", _point())
    tried = at.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_level")).select("*", beside).withColumn("_cube", _cube(F.col("_at"), edge, F.col("_shift")))
    bound = tried.join(occupied, ["_level", "_cube"]).groupBy(*points.columns, "_at").agg(F.min(_straight(F.col("_at"), F.col("_some"))).alias("_most"))
    fitting = F.greatest(F.ceil(F.log2(F.greatest("_most", F.lit(1.0)) * (1 + 1e-9) / EDGE_KM)), F.lit(0)).cast("int")
    asked = bound.select(*points.columns, "_at", F.least(fitting, F.lit(LEVELS - 1)).alias("_level")).select("*", beside)
    met = asked.withColumn("_cube", _cube(F.col("_at"), edge, F.col("_shift"))).join(spots, ["_level", "_cube"])
    distance = _around(_straight(F.col("_at"), F.col("_place")))
    best = met.groupBy(*points.columns).agg(F.min(F.struct(F.round(distance, 6).alias("near"), F.col("_name").alias("name"), distance.alias("km"))).alias("_best"))
    return best.select(*points.columns, F.col("_best.name").alias(name), F.col("_best.km").alias("distance_km"))

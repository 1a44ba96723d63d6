"""The closest known name for names that are written in a new way.

Two names at most k edits apart share a piece: cut one into k + 1 pieces, and at least one of them stands unchanged in the
other, moved by k places at most. So names meet only where they share such a piece, and only those are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.scalar import strip_text


def closest_names(asked: DataFrame, known: DataFrame, within: str, name: str, steps: tuple[int, ...] = (2, 6)) -> DataFrame:
    """Adds to each asked name the closest known one of the same group, as written there, and their distance.

    Both tables have the columns ``within`` (the group) and ``name``. The distance counts inserted, deleted and replaced
    characters, ignoring case and outer white space; ties go to the first name. Names within the edits of a step
    are found through shared pieces. Only names further from all others are compared with their whole group, as no
    distance is too large. Both columns are null in groups without a known name.
    """
    plain = F.lower(strip_text(name))
    left = asked.select(within, name, plain.alias("_asked")).distinct()
    names = known.where(F.col(name).isNotNull()).select(within, F.col(name).alias("closest"), plain.alias("_known")).distinct()
    parts = []
    for edits in steps:
        size = lambda length: F.floor((length + F.col("_i")) / (edits + 1)).cast("int")  # later pieces take what is left over
        begin = lambda length: F.aggregate(F.sequence(F.lit(0), F.col("_i")), F.lit(0), lambda sum, i: sum + F.when(i < F.col("_i"), F.floor((length + i) / (edits + 1)).cast("int")).otherwise(0))
        each = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("_i")
        pieces = names.select("*", each, F.length("_known").alias("_length")).withColumn("_piece", F.substring("_known", begin(F.col("_length")) + 1, size(F.col("_length"))))
        lengths = F.explode(F.sequence(F.greatest(F.length("_asked") - edits, F.lit(0)), F.length("_asked") + edits)).alias("_length")
        looked = left.select("*", each).select("*", lengths).select("*", begin(F.col("_length")).alias("_begin"), size(F.col("_length")).alias("_size"))
        looked = looked.select("*", F.explode(F.sequence(F.greatest(F.col("_begin") - edits, F.lit(0)), F.col("_begin") + edits)).alias("_at"))
        looked = looked.select(within, name, "_asked", "_i", "_length", F.substring("_asked", F.col("_at") + 1, F.col("_size")).alias("_piece"), "_size")
        looked = looked.where(F.length("_piece") == F.col("_size")).drop("_size").distinct()
        met = looked.join(pieces, [within, "_i", "_length", "_piece"]).select(within, name, "_asked", "closest", "_known").distinct()
        parts.append(_best(met, within, name).where(F.col("distance") <= edits))
        left = left.join(parts[-1].select(within, name), [within, name], "left_anti")
    # A large group would be one task's work, so its known names are dealt into shares, and each asked name meets every share.
    shares = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = names.withColumn("_share", F.pmod(F.xxhash64("closest"), F.lit(shares)).cast("int")).repartition(shares, within, "_share")
    asking = left.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).repartition(shares, within, "_share")
    parts.append(_best(asking.join(dealt, [within, "_share"], "left"), within, name))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _best(pairs: DataFrame, within: str, name: str) -> DataFrame:
    distance = F.levenshtein("_asked", "_known").cast("int")
    best = F.min(F.when(F.col("closest").isNotNull(), F.struct(distance.alias("distance"), "closest"))).alias("_best")
    return pairs.groupBy(within, name).agg(best).select(within, name, "_best.closest", "_best.distance")

"""Rows beside the next row in order of a key.

Rows are dealt to ranges of the key.  The first row of each range also goes,
as a mere follower, to the range before it, so that no range needs another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``; 0 for null."""
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.lit(bounds), lambda b: b < value)), F.lit(0))


def in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt to tasks by ranges of ``key``, with the columns ``place``
    (the range) and ``follower``."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(key, shares, 10_000)).first()[0] if shares else None
    place = _range_of(F.col(key), sorted(set(bounds or [])))
    firsts = {r["place"]: r["first"] for r in rows.groupBy(place.alias("place")).agg(F.min(key).alias("first")).collect()}
    order = sorted(firsts)
    before = {firsts[p]: order[i - 1] for i, p in enumerate(order) if firsts[p] is not None}
    own = F.struct(place.alias("place"), F.lit(False).alias("follower"))
    places = F.array(own)
    if before:
        also = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col(key)]
        places = F.when(also.isNull(), places).otherwise(
            F.array(own, F.struct(also.alias("place"), F.lit(True).alias("follower")))
        )
    return rows.select("*", F.inline(places)).repartition("place")


def with_next(dealt: DataFrame, key: str, following: dict[str, str]) -> DataFrame:
    """The rows that ``in_ranges`` dealt, with columns of the next row in order
    of ``key`` under new names; the first row is next to the last."""
    window = Window.partitionBy("place").orderBy("follower", key, "text")
    added = [F.lead(column).over(window).alias(name) for column, name in following.items()]
    return dealt.select("*", *added).where(~F.col("follower")).drop("place", "follower")

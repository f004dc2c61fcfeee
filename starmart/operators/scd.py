"""Slowly changing dimension refreshes and key checks.

* Type 0: rows already present never change; only new keys are added.
* Type 1: delivered rows overwrite the rows of their key, without history;
  keys absent from the delivery are kept.

Both are a left anti join and a union, so they shuffle each side once on the
key.  The incoming rows must be unique on the key; :func:`assert_unique_key`
checks that with one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import gap_free_key


class ConflictingRows(Exception):
    """Incoming rows repeat a key with different values."""


def conflicting_keys(incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by two or more distinct incoming rows."""
    return incoming.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def assert_unique_key(incoming: DataFrame, key: Sequence[str], what: str) -> None:
    sample = conflicting_keys(incoming, key).limit(5).collect()
    if sample:
        keys = ", ".join("|".join(str(r[k]) for k in key) for r in sample)
        raise ConflictingRows(f"{what}: incoming rows conflict on key(s) {keys}")


def scd0(current: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Current rows unchanged plus incoming rows whose key is new."""
    new = incoming.distinct().join(current.select(*key).distinct(), list(key), "left_anti")
    return current.unionByName(new.select(*current.columns))


def scd1(current: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows replace the current rows of their key; other current
    rows stay."""
    incoming = incoming.distinct()
    kept = current.join(incoming.select(*key).distinct(), list(key), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def extend_lookup(current: DataFrame, values: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Add one row per new value to a numbered lookup; new ids continue
    after the current maximum, gap-free, in value order.  Existing ids never
    change."""
    new = values.select(value_col).distinct().join(current.select(value_col), value_col, "left_anti")
    numbered = gap_free_key(new, [value_col], "_n")
    top = current.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_max")).withColumn("_one", F.lit(1))
    added = (
        numbered.withColumn("_one", F.lit(1))
        .join(F.broadcast(top), "_one")
        .select((F.col("_max") + F.col("_n")).alias(id_col), value_col)
    )
    return current.select(id_col, value_col).unionByName(added)

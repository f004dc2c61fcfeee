"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition only where both sides of a
join are shuffled for that join; in a chain of joins on the same key the
later joins reuse the partitioning and cannot be split.  A salted join
spreads hot keys explicitly:

1. count rows per key on the side that may be hot and keep the keys above
   ``rows_per_task`` -- at most total_rows / rows_per_task keys, which is
   the size bound that makes broadcasting this table safe;
2. give every row of a hot key on that side a salt in
   [0, ceil(count / rows_per_task)) derived from its values, and salt 0 to
   every other row;
3. repeat each row of a hot key on the other side once per salt;
4. join on (key, salt).

Each (key, salt) group then holds at most about ``rows_per_task`` rows of
the hot side, and the result equals the plain inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_sk_salt"
_SALTS = "_sk_salts"


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """(key, salts) for keys holding more than ``rows_per_task`` rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > rows_per_task)
        .select(key, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias(_SALTS))
    )


def salt_big_side(big: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``big`` with a salt column: rows of a hot key get a salt in
    [0, salts) derived from their values, all other rows salt 0."""
    value_cols = [c for c in big.columns if c != key]
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in value_cols]) if value_cols else F.monotonically_increasing_id(), F.col(_SALTS))
    return big.join(F.broadcast(hot), key, "left").withColumn(
        _SALT, F.when(F.col(_SALTS).isNotNull(), spread).otherwise(F.lit(0)).cast("int")
    ).drop(_SALTS)


def salt_small_side(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``small`` with a salt column: rows of a hot key repeated once per
    salt, all other rows once with salt 0."""
    return small.join(F.broadcast(hot), key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1))
    ).drop(_SALTS)


def salted_join(small: DataFrame, big: DataFrame, key: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Inner join of ``small`` and ``big`` on ``key`` that splits keys with
    more than ``rows_per_task`` rows in ``big`` over several tasks."""
    hot = hot_keys(big, key, rows_per_task)
    joined = salt_small_side(small, key, hot).join(salt_big_side(big, key, hot), [key, _SALT], "inner")
    return joined.drop(_SALT)


SALT = _SALT

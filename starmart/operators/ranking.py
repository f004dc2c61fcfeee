"""Ranked reports: global top-k, per-group top-k and latest-per-key.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own k best rows, so the
final step sees k rows per task instead of the whole input.

Per-group top-k ranks inside each group with a window, after the caller has
reduced the input to one row per (group, item).  Latest-per-key uses
``max_by`` over a struct, which aggregates partially before the shuffle and
is therefore safe for keys that hold a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (explicit null placement
    expected in each sort column).  Ties beyond the order are cut."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (row_number, so ranks
    are unique).  Spark filters with a per-group limit before the final
    window (``WindowGroupLimit``), so each task keeps at most k rows per
    group ahead of the shuffle."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("long")).where(F.col(rank_name) <= k)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row with the greatest
    ``order_cols`` (compared left to right).  Implemented as a ``max_by``
    aggregate, which combines partially on the map side."""
    ordering = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in list(order_cols) + [c for c in value_cols if c not in order_cols]])
    picked = df.groupBy(*key_cols).agg(F.max_by(payload, ordering).alias("_latest"))
    return picked.select(*key_cols, *[F.col("_latest")[c].alias(c) for c in list(order_cols) + [c for c in value_cols if c not in order_cols]])

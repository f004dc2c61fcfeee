"""Gap-free surrogate keys and running sums without a single-partition step.

``ROW_NUMBER() OVER (ORDER BY k)`` without a partition makes Spark move every
row into one task.  ``gap_free_key`` gives the same numbers in parallel:

1. range-partition the rows on the full sort order into ``buckets`` slices
   and sort each slice locally;
2. record each row's slice and its position inside the slice, then
   checkpoint that so later passes see exactly the same assignment, also
   after executor loss;
3. count rows per slice -- one small row per slice -- and turn the counts
   into starting offsets with a window over that small table;
4. add the offset (a broadcast of ``buckets`` rows) to each row's position.

A sort order with heavy ties on the leading column still spreads, because
the range partitioner samples the whole order.  Callers that need a total
order add a tiebreak column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import checkpointed

_SLICE = "_sm_slice"
_MONO = "_sm_mono"
_OFFSET = "_sm_offset"


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def default_buckets(df: DataFrame) -> int:
    """Slices for numbering: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def gap_free_key(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order`` without gaps.

    String entries of ``order`` sort ascending with nulls last.  Rows tied
    on the whole order get distinct consecutive numbers in an unspecified
    order.  Returns ``name`` followed by the columns of ``df``.
    """
    buckets = buckets or default_buckets(df)
    cols = _order_cols(order)
    sliced = (
        df.repartitionByRange(buckets, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_SLICE, F.spark_partition_id().cast("long"))
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    sliced = checkpointed(sliced)
    offsets = (
        sliced.groupBy(_SLICE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum("_n").over(Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    # position inside a slice: monotonically_increasing_id is slice << 33 + row index
    numbered = sliced.join(F.broadcast(offsets), _SLICE, "inner").withColumn(
        name, F.col(_OFFSET) + (F.col(_MONO) - F.shiftleft(F.col(_SLICE), 33)) + F.lit(1)
    )
    return numbered.select(name, *df.columns)


def prefix_sum(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    name: str,
    block: int = 4096,
) -> DataFrame:
    """Running sum of ``value_col`` over ``order_col`` within each group of
    ``partition_cols`` (inclusive of the current row), without putting a
    whole group into one task.

    ``order_col`` must be an integer position, unique within a group.  Rows
    are cut into blocks of ``block`` consecutive positions: block totals are
    aggregated (partial aggregation, no skew), their running sums come from
    a window over the much smaller block table, and each row adds its
    in-block running sum.
    """
    blk = "_sm_block"
    base = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    totals = base.groupBy(*partition_cols, blk).agg(F.sum(value_col).alias("_blk_total"))
    w_blocks = Window.partitionBy(*partition_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_carry", F.coalesce(F.sum("_blk_total").over(w_blocks), F.lit(0))).drop("_blk_total")
    w_rows = Window.partitionBy(*partition_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    within = base.withColumn("_within", F.sum(value_col).over(w_rows))
    return (
        within.join(carried, [*partition_cols, blk], "inner")
        .withColumn(name, F.col("_carry") + F.col("_within"))
        .drop(blk, "_carry", "_within")
    )


def running_max(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    name: str,
    block: int = 4096,
) -> DataFrame:
    """Running maximum of ``value_col`` (nulls ignored) over ``order_col``
    within each group, computed block-wise like :func:`prefix_sum`."""
    blk = "_sm_block"
    base = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    totals = base.groupBy(*partition_cols, blk).agg(F.max(value_col).alias("_blk_max"))
    w_blocks = Window.partitionBy(*partition_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_carry", F.max("_blk_max").over(w_blocks)).drop("_blk_max")
    w_rows = Window.partitionBy(*partition_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    within = base.withColumn("_within", F.max(value_col).over(w_rows))
    return (
        within.join(carried, [*partition_cols, blk], "inner")
        .withColumn(name, F.greatest(F.col("_carry"), F.col("_within")))
        .drop(blk, "_carry", "_within")
    )


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows that come earlier in
    ``order``; 0 for the first.

    Rows are cut into slices of the order as in :func:`gap_free_key`, so a key
    with very many rows is spread over slices as well.
    """
    cols = _order_cols(order)
    sliced = checkpointed(
        df.repartitionByRange(buckets or default_buckets(df), *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_SLICE, F.spark_partition_id().cast("long"))
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(_SLICE).agg(F.sum(value).alias("_n"))
    offsets = totals.select(_SLICE, F.coalesce(F.sum("_n").over(before.orderBy(_SLICE)), F.lit(0)).alias(_OFFSET))
    inside = F.coalesce(F.sum(value).over(before.partitionBy(_SLICE).orderBy(_MONO)), F.lit(0))
    # one offset for each slice: as many rows as there are tasks
    within = sliced.withColumn("_inside", inside).join(F.broadcast(offsets), _SLICE)
    return within.select(*df.columns, (F.col(_OFFSET) + F.col("_inside")).alias(name))

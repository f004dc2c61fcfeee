"""Ordered per-key sequences without one task per key.

A window ``PARTITION BY key ORDER BY ts`` sends every row of a key to one
task.  In the rating feed one film holds about a tenth of all rows, so that
task would hold a tenth of the data.  These operators cut each key's
sequence into time buckets:

* inside a (key, bucket) the usual window runs on a bounded slice;
* the last row of every (key, bucket) is aggregated with ``max_by`` (partial
  aggregation, one row per key and bucket), and a window over that much
  smaller table carries the previous bucket's last row and running totals
  across bucket boundaries.

The result is the same as the single-window form for any bucket size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000

_B = "_sq_bucket"


def _bucketed(df: DataFrame, ts: str, bucket_micros: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)).cast("long"))


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    carry: Sequence[str],
    prefix: str = "prev_",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add, for every row, the columns ``ts``, ``tiebreak`` and ``carry`` of
    the same key's previous row in (ts, tiebreak) order, as
    ``<prefix><column>`` (null for a key's first row).  (ts, tiebreak) must be
    unique within a key.

    One shuffle on (key, bucket) feeds both the in-bucket window and the
    table of last rows per bucket; that small table is shuffled on the key
    to carry each bucket's last row into the next bucket.
    """
    cols = list(dict.fromkeys([ts, tiebreak, *carry]))
    base = _bucketed(df, ts, bucket_micros)
    w = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(tiebreak))
    local = base.select(
        "*",
        F.row_number().over(w).alias("_sq_pos"),
        F.lead(F.col(ts)).over(w).isNull().alias("_sq_is_last"),
        *[F.lag(c).over(w).alias(f"_sq_prev_{c}") for c in cols],
    )
    last = local.where("_sq_is_last").select(key, _B, F.struct(*cols).alias("_sq_last"))
    carried = last.select(key, _B, F.lag("_sq_last").over(Window.partitionBy(key).orderBy(_B)).alias("_sq_carry"))
    joined = local.join(carried, [key, _B], "left")
    first = F.col("_sq_pos") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("_sq_carry")[c]).otherwise(F.col(f"_sq_prev_{c}")).alias(f"{prefix}{c}") for c in cols],
    )


def runs(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_micros: int,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Split each key's rows into runs: a run starts at the key's first row
    and wherever the gap to the previous row exceeds ``gap_micros``.  Returns
    one row per key and run: ``run_start``, ``run_end`` (first and last
    ``ts``) and ``rows``."""
    prev = with_previous(df.select(key, ts, tiebreak), key, ts, tiebreak, [], prefix="_p_", bucket_micros=bucket_micros)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_p_{ts}"))
    flagged = _bucketed(
        prev.withColumn("_sq_start", F.when(F.col(f"_p_{ts}").isNull() | (gap > gap_micros), F.lit(1)).otherwise(F.lit(0))),
        ts,
        bucket_micros,
    )
    w = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(tiebreak))
    local = flagged.select(
        "*",
        F.sum("_sq_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_sq_local"),
        F.lead(F.col(ts)).over(w).isNull().alias("_sq_is_last"),
    )
    # the last row of a bucket carries the bucket's start count
    per_bucket = local.where("_sq_is_last").select(key, _B, F.col("_sq_local").alias("_sq_n"))
    offsets = per_bucket.select(
        key,
        _B,
        F.coalesce(
            F.sum("_sq_n").over(Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_sq_offset"),
    )
    numbered = local.join(offsets, [key, _B], "inner").withColumn("_sq_run", F.col("_sq_offset") + F.col("_sq_local"))
    return numbered.groupBy(key, "_sq_run").agg(
        F.min(ts).alias("run_start"), F.max(ts).alias("run_end"), F.count(F.lit(1)).alias("rows")
    ).drop("_sq_run")

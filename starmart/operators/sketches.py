"""Approximate aggregates for very large inputs.

* Distinct counts use Spark's HLL sketches (``hll_sketch_agg``).  The sketch
  stores exact coupons while a group is small, so small counts come out
  exact, and sketches merge partially, so a dominant key costs one sketch
  per task rather than one task holding all its rows.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters use a per-partition frequent-items pass: each partition
  reports only the keys that reach ``eps`` of its own rows, so the shuffle
  carries at most ``1/eps`` keys per partition.  Summed reports
  underestimate a key by at most ``eps`` of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpointed


def approx_distinct(col: str, lg_k: int = 12) -> Column:
    """Estimated distinct count of ``col`` as a long (relative standard
    error about ``1.04 / sqrt(2**lg_k)``; exact while a group is small)."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))).cast("long")


def approx_quantiles(col: str, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles of ``col``; the rank error is at most
    ``1 / accuracy`` of the group size."""
    return F.percentile_approx(F.col(col), quantiles, accuracy)


_HH_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()),
])


def _local_frequent(key: str, ident: str, eps: float):
    """Per partition (sorted on ``ident``): count distinct identifiers per
    key batch by batch, keeping only one counter per key and the last
    identifier seen, then report keys holding at least ``eps`` of the
    partition's distinct identifiers, plus the partition total."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        last = None
        total = 0
        for pdf in batches:
            ids = pdf[ident].to_numpy()
            if len(ids) == 0:
                continue
            fresh = np.ones(len(ids), dtype=bool)
            fresh[1:] = ids[1:] != ids[:-1]
            if last is not None:
                fresh[0] = ids[0] != last
            last = ids[-1]
            kept = pdf[key][fresh]
            total += int(fresh.sum())
            counts = counts.add(kept.value_counts(), fill_value=0)
        if total == 0:
            return
        frequent = counts[counts >= eps * total]
        out = pd.DataFrame({"key": frequent.index.astype(object), "n": frequent.to_numpy(dtype="int64"), "total": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "n": [0], "total": [total]})], ignore_index=True)

    return run


def heavy_hitters(
    df: DataFrame,
    key: str,
    ident: str,
    support: float,
    eps: float,
    partitions: int,
) -> DataFrame:
    """Keys holding at least ``support`` of all distinct ``ident`` values.

    Rows are hash-partitioned on ``ident`` and sorted inside each partition,
    so copies of one identifier are adjacent and count once while a task
    keeps only one counter per key in memory.  Every partition reports the keys
    holding at least ``eps`` of its distinct identifiers.  The summed report
    ``estimate`` lies in [true - eps*N, true], so returning keys with
    ``estimate >= (support - eps) * N`` includes every key at ``support``
    and excludes every key below ``support - eps``.  Returns (key,
    estimate).
    """
    local = (
        df.select(F.col(key).cast("string").alias(key), F.col(ident))
        .repartition(partitions, ident)
        .sortWithinPartitions(ident)
        .mapInPandas(_local_frequent(key, ident, eps), _HH_SCHEMA)
    )
    # at most 1/eps + 1 rows per partition: materialise once, read twice
    local = checkpointed(local)
    totals = local.agg(F.sum("total").alias("_N")).withColumn("_one", F.lit(1))
    estimates = (
        local.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("n").alias("estimate"))
        .withColumn("_one", F.lit(1))
    )
    return (
        estimates.join(F.broadcast(totals), "_one")
        .where(F.col("estimate") >= F.lit(support - eps) * F.col("_N"))
        .select(F.col("key"), F.col("estimate"))
    )

"""Sharding and shuffling of records that exceed memory.

A two-pass external shuffle.  The first pass scatters the records uniformly
into buckets of a size that fits in memory: a seeded hash of its key ties a
record to a shard, another one to a bucket of that shard.  The second pass
shuffles every bucket by itself (Fisher-Yates) and writes it.  Identical
records have equal hashes; where they would crowd a bucket, they are counted
and dealt to the buckets of their shard in turn.

A key is hashed once per shard and goes to the shard with the highest hash,
so a further shard only takes records into itself and moves no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, shards: int, seed: int = 17) -> Column:
    """The shard from 0 to ``shards - 1`` that ``key`` belongs to."""
    drawn = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("hash"), s.alias("shard")),
    )
    return F.array_max(drawn)["shard"]


def _numbered(records: DataFrame, size: Column, crowd_bytes: int, portion: int = 1000) -> DataFrame:
    """``records`` packed as ``record`` beside ``copy``, which numbers
    identical ones from 0 if they have over ``crowd_bytes`` together, and is
    0 for all others."""
    packed = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    marked = records.select(packed.alias("record"), size.alias("bytes")).withColumn("mark", F.xxhash64("record"))
    # at most total bytes / crowd_bytes rows, so small enough to broadcast
    sums = marked.groupBy("mark").agg(F.sum("bytes").alias("sum"))
    crowds = F.broadcast(sums.where(F.col("sum") > crowd_bytes).select("mark"))
    counted = marked.join(crowds, "mark", "left_semi").groupBy("record").agg(F.count(F.lit(1)).alias("n"))
    # two steps, so that no task has to write all copies of a record
    firsts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(portion).cast("long"))
    portions = counted.select("record", "n", F.explode(firsts).alias("first"))
    last = F.least(F.col("first") + portion, F.col("n")) - 1
    copies = portions.repartition("first").select("record", F.explode(F.sequence("first", last)).alias("copy"))
    others = marked.join(crowds, "mark", "left_anti").select("record", F.lit(0).cast("long").alias("copy"))
    return others.unionByName(copies)


def write_shards(
    records: DataFrame, key: str, size: Column, path: str, shards: int, bucket_bytes: int = 24_000_000, seed: int = 17
) -> DataFrame:
    """Write ``records`` to ``path`` in shuffled order, in one folder per shard.

    ``size`` gives a record's bytes.  Returns the written table: ``record``
    (all columns of the input), ``shard``, and ``slot``, the position in the
    shard, from 0 without gaps.  Records with a null key share a shard.
    """
    total = records.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    per_shard = -(-total // (shards * bucket_bytes)) or 1
    spread = (F.pmod(F.xxhash64(F.lit(seed), "record"), F.lit(per_shard)) + F.col("copy")) % per_shard
    scattered = _numbered(records, size, bucket_bytes // 8).select(
        "record",
        (shard_of(F.col(f"record.`{key}`"), shards, seed) * per_shard + spread).cast("int").alias("bucket"),
    ).repartitionById(shards * per_shard, F.col("bucket"))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.array_sort(F.collect_list("record")), seed).alias("records"))
    placed = shuffled.select(
        F.floor(F.col("bucket") / per_shard).cast("int").alias("shard"), "bucket", F.posexplode("records").alias("place", "record")
    )
    placed.write.partitionBy("shard").parquet(path)
    written = records.sparkSession.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return written.join(offsets, "bucket").select("record", "shard", (F.col("offset") + F.col("place")).alias("slot"))

"""Structured Streaming jobs over the rating snapshot feed.

The feed is read as a file stream (each arriving Parquet file is new
input).  Repeats are recognised by ``update_id`` against every id seen so far,
without a watermark: however late or out of order a row arrives, it counts
once.  That state holds one id per snapshot, so long-running feeds should use
the RocksDB state store, which keeps it on disk.

Results are kept in versioned Parquet tables: every micro-batch upserts the
rows it changed and writes the merged table as version
``batch_id``.  A micro-batch that is replayed after a failure rewrites the
same version from the same inputs, and the checkpoint records which input
files and state versions were committed, so a restart neither loses nor
double-applies a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day, whole_seconds_between
from ..sources.tables import RATING_UPDATES

SNAPSHOT_FIELDS = ["update_id", "avg_rating", "total_votes", "median_rating", "updated_at"]
DAY_MICROS = 86_400_000_000
SIX_HOURS_MICROS = 6 * 3_600_000_000


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "rating_updates*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """The rating feed as a stream of the Parquet files and datasets in
    ``folder`` whose name matches ``file_glob``."""
    reader = spark.readStream.schema(RATING_UPDATES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def deduplicated(stream: DataFrame) -> DataFrame:
    """Every snapshot once, whenever its copies arrive."""
    return stream.dropDuplicates(["update_id"])


# ---------------------------------------------------------------------------
# versioned result tables
# ---------------------------------------------------------------------------


class VersionedTable:
    """A Parquet table kept as ``<root>/version=<n>`` folders; the highest
    version is current.  Versions are never rewritten except by a replay of
    the same micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def record_changes(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's changed rows once and read them back, so the
        merge uses them twice without recomputing the stateful plan."""
        path = f"{self.root}_changes/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def latest_version(self, below: int | None = None) -> int | None:
        try:
            versions = self.spark.read.parquet(self.root).select("version")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if below is not None:
            versions = versions.where(F.col("version") < below)
        row = versions.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/version={version}")

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/version={version}")


def upsert_sink(table: VersionedTable, key: Sequence[str], columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: rows of a micro-batch replace the rows of their
    key in ``table``; the merged table becomes version ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = table.record_changes(batch.select(*columns), batch_id)
        previous = table.latest_version(below=batch_id)
        if previous is None:
            merged = changes
        else:
            current = table.read(previous).select(*columns)
            merged = current.join(changes.select(*key), list(key), "left_anti").unionByName(changes)
        table.publish(merged, batch_id)

    return write


def run_to_completion(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# the four stream jobs
# ---------------------------------------------------------------------------


def latest_ratings(stream: DataFrame) -> DataFrame:
    """Per film, the snapshot with the greatest (updated_at, update_id) seen
    so far.  A late or repeated row never wins over a newer one."""
    payload = F.struct(*[F.col(c) for c in SNAPSHOT_FIELDS])
    latest = stream.groupBy("movie_id").agg(F.max_by(payload, F.struct("updated_at", "update_id")).alias("s"))
    return latest.select("movie_id", *[F.col("s")[c].alias(c) for c in SNAPSHOT_FIELDS])


def daily_activity(stream: DataFrame) -> DataFrame:
    """Per film and UTC event day: distinct snapshots, most votes and the
    rating range, over all rows including late ones."""
    return deduplicated(stream).groupBy("movie_id", utc_day("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max("total_votes").alias("max_votes"),
        F.min("avg_rating").alias("min_rating"),
        F.max("avg_rating").alias("max_rating"),
    )


def arrival_lateness(stream: DataFrame) -> DataFrame:
    """Per UTC arrival day: snapshots arrived, those more than a day after
    their event time, and the largest delay in whole seconds."""
    late = (F.unix_micros("ingested_at") - F.unix_micros("updated_at")) > F.lit(DAY_MICROS)
    return (
        deduplicated(stream)
        .groupBy(F.window("ingested_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count(F.when(late, F.lit(1))).alias("late"),
            F.max(whole_seconds_between("ingested_at", "updated_at")).alias("max_delay_seconds"),
        )
        .select(utc_day(F.col("w.start")).alias("day"), "arrived", "late", "max_delay_seconds")
    )


def merge_bursts(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge intervals (start, end, count) whose gap to everything before
    them is at most ``gap``; vectorised over the sorted intervals."""
    if len(starts) == 0:
        return starts, ends, counts
    order = np.argsort(starts, kind="stable")
    starts, ends, counts = starts[order], ends[order], counts[order]
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] - reach[:-1] > gap
    idx = np.flatnonzero(opens)
    return starts[idx], np.maximum.reduceat(ends, idx), np.add.reduceat(counts, idx)


def merged_bursts(bursts: DataFrame, gap_micros: int = SIX_HOURS_MICROS) -> DataFrame:
    """Per film, join bursts that lie at most ``gap_micros`` apart: what
    :func:`merge_bursts` does to the arrays of one film.

    Bursts that start in the same gap-long stretch of time always belong
    together, so these are added up first, before films are brought
    together.  What is left of a film is at most one row per stretch of its
    active time span, whatever the number of its snapshots.
    """
    sums = [F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("snapshots").alias("snapshots")]
    start = F.unix_micros("burst_start")
    stretches = bursts.groupBy("movie_id", (start - F.pmod(start, F.lit(gap_micros))).alias("_stretch")).agg(*sums)
    order = Window.partitionBy("movie_id").orderBy("burst_start")
    reach = F.unix_micros(F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.when(start - reach <= gap_micros, 0).otherwise(1)
    numbered = stretches.withColumn("_opens", opens).withColumn(
        "_burst", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("movie_id", "_burst").agg(*sums).drop("_burst")


def single_bursts(stream: DataFrame) -> DataFrame:
    """Every snapshot once, as a burst of its own."""
    return deduplicated(stream).select(
        "movie_id", F.col("updated_at").alias("burst_start"), F.col("updated_at").alias("burst_end"), F.lit(1).cast("long").alias("snapshots")
    )


def burst_sink(table: VersionedTable, columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: the bursts of a micro-batch extend and join
    those in ``table``, which holds all that later rows need to know about
    earlier ones; the merged table becomes version ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        bursts = batch.select(*columns)
        previous = table.latest_version(below=batch_id)
        if previous is not None:
            bursts = bursts.unionByName(table.read(previous).select(*columns))
        table.publish(merged_bursts(bursts).select(*columns), batch_id)

    return write


Sink = Callable[[VersionedTable, Sequence[str]], Callable[[DataFrame, int], None]]


def _upsert(*key: str) -> Sink:
    return lambda table, columns: upsert_sink(table, key, columns)


STREAM_JOBS: dict[str, tuple[Callable[[DataFrame], DataFrame], Sink, list[str]]] = {
    "latest_ratings": (latest_ratings, _upsert("movie_id"), ["movie_id", *SNAPSHOT_FIELDS]),
    "daily_activity": (daily_activity, _upsert("movie_id", "day"), ["movie_id", "day", "snapshots", "max_votes", "min_rating", "max_rating"]),
    "arrival_lateness": (arrival_lateness, _upsert("day"), ["day", "arrived", "late", "max_delay_seconds"]),
    "film_bursts": (single_bursts, burst_sink, ["movie_id", "burst_start", "burst_end", "snapshots"]),
}


def run_stream_job(stream: DataFrame, name: str, table_root: str, checkpoint: str) -> DataFrame:
    """Run one of :data:`STREAM_JOBS` over everything available in
    ``stream`` and return its current result table."""
    build, sink, columns = STREAM_JOBS[name]
    spark = stream.sparkSession
    table = VersionedTable(spark, table_root)
    run_to_completion(build(stream), sink(table, columns), checkpoint)
    result = table.read()
    if result is None:
        return spark.createDataFrame([], build(stream).select(*columns).schema)
    return result.select(*columns)

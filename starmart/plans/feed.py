"""Batch jobs over the rating snapshot feed.

The feed repeats some snapshots (same ``update_id``, identical rows), holds
late rows and is dominated by one film.  Every job here dedupes on
``update_id`` first and avoids per-film windows over the whole feed:
latest-per-film is a ``max_by`` aggregate and per-film sequences go through
:mod:`starmart.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day, utc_timestamp, whole_seconds_between
from ..operators.ranking import latest_per_key
from ..operators.sequence import runs, with_previous

SNAPSHOT_COLUMNS = ["update_id", "movie_id", "avg_rating", "total_votes", "median_rating", "updated_at", "ingested_at"]
SIX_HOURS_MICROS = 6 * 3_600_000_000


def distinct_snapshots(feed: DataFrame) -> DataFrame:
    """One row per ``update_id``.  Copies of a snapshot are identical rows,
    so a plain ``distinct`` removes them; it plans a hash aggregate with no
    buffers, where keeping one row per ``update_id`` would need a sort-based
    ``first`` per column."""
    return feed.distinct()


def dedupe_for_write(feed: DataFrame, partitions: int) -> DataFrame:
    """Deduplicated feed with an ``event_day`` column, range-partitioned on
    (event_day, update_id) so that the dedupe and the day-partitioned write
    share one shuffle and each task writes a few contiguous days."""
    with_day = feed.withColumn("event_day", utc_day("updated_at"))
    # the range partitioning on (event_day, update_id) already clusters
    # identical rows, so the distinct adds no shuffle of its own
    return with_day.repartitionByRange(partitions, "event_day", "update_id").distinct()


def ratings_as_of(feed: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Each film's snapshot as known at ``as_of`` (UTC): the eligible row
    with the greatest (updated_at, update_id), where eligible rows have both
    happened and arrived by then."""
    moment = utc_timestamp(as_of)
    eligible = feed.where((F.col("updated_at") <= moment) & (F.col("ingested_at") <= moment))
    latest = latest_per_key(eligible, ["movie_id"], ["updated_at", "update_id"], ["avg_rating", "total_votes"])
    return latest.select("movie_id", "update_id", "avg_rating", "total_votes", "updated_at")


def latest_snapshots(feed: DataFrame) -> DataFrame:
    """Newest snapshot of each film by (updated_at, update_id)."""
    return latest_per_key(
        feed, ["movie_id"], ["updated_at", "update_id"], ["avg_rating", "total_votes", "median_rating"]
    )


def upsert_ratings(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Ratings after merging the newest snapshot of every film: films with a
    snapshot get exactly one row with its values; the distinct rows of all
    other films stay as they are.  Applying the same feed again changes
    nothing."""
    latest = latest_snapshots(feed).select("movie_id", "avg_rating", "total_votes", "median_rating")
    kept = current.select("movie_id", "avg_rating", "total_votes", "median_rating").distinct().join(
        latest.select("movie_id"), "movie_id", "left_anti"
    )
    return kept.unionByName(latest)


def vote_velocity(feed: DataFrame) -> DataFrame:
    """Votes gained since each film's previous snapshot in event time."""
    snaps = distinct_snapshots(feed).select("update_id", "movie_id", "updated_at", "total_votes")
    prev = with_previous(snaps, "movie_id", "updated_at", "update_id", ["total_votes"])
    return prev.select(
        "update_id",
        "movie_id",
        "updated_at",
        (F.col("total_votes") - F.col("prev_total_votes")).alias("vote_gain"),
        F.when(F.col("prev_updated_at").isNotNull(), whole_seconds_between("updated_at", "prev_updated_at")).alias("seconds"),
    )


def hot_film_sessions(feed: DataFrame, gap_micros: int = SIX_HOURS_MICROS) -> DataFrame:
    """Activity bursts per film: a burst starts at a film's first snapshot
    and whenever the gap to the previous snapshot exceeds the gap."""
    snaps = distinct_snapshots(feed).select("movie_id", "updated_at", "update_id")
    bursts = runs(snaps, "movie_id", "updated_at", "update_id", gap_micros)
    return bursts.select(
        "movie_id",
        F.col("run_start").alias("burst_start"),
        F.col("run_end").alias("burst_end"),
        F.col("rows").alias("snapshots"),
    )


def daily_rating_activity(feed: DataFrame) -> DataFrame:
    """Per film and UTC event day: distinct snapshots, most votes and the
    rating range."""
    snaps = distinct_snapshots(feed)
    return snaps.groupBy("movie_id", utc_day("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max("total_votes").alias("max_votes"),
        F.min("avg_rating").alias("min_rating"),
        F.max("avg_rating").alias("max_rating"),
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per UTC arrival day: snapshots arrived, those more than a day late and
    the largest delay in whole seconds."""
    snaps = distinct_snapshots(feed)
    delay = whole_seconds_between("ingested_at", "updated_at")
    late = (F.unix_micros("ingested_at") - F.unix_micros("updated_at")) > F.lit(86_400_000_000)
    return snaps.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )

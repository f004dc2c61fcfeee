"""Approximate reports for credit and feed tables too large to count
exactly in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from .feed import distinct_snapshots


def approx_films_per_director(director_credits: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct films per director id (HLL sketch per id)."""
    return director_credits.groupBy(F.col("name_id").alias("director_id")).agg(
        approx_distinct("movie_id", lg_k).alias("films_estimate")
    )


def approx_duration_quantiles(films: DataFrame, film_genres: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of duration per genre over the
    distinct (film, duration) pairs of its films; exact film counts."""
    values = films.where(F.col("duration").isNotNull()).select(F.col("id").alias("movie_id"), "duration").distinct()
    film_links = film_genres.select("movie_id", "genre").distinct()
    links = film_links.join(values, "movie_id", "inner")
    # the exact film count and the sketch are separate aggregates, so the
    # sketch is not computed once per distinct film (distinct aggregates
    # would expand every row)
    films = links.select("genre", "movie_id").distinct().groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    q = links.groupBy("genre").agg(approx_quantiles("duration", [0.5, 0.9], accuracy).alias("_q"))
    return q.join(films, "genre").select(
        "genre", "films", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def approx_daily_active_films(feed: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per UTC event day: estimated distinct films and exact distinct
    snapshots."""
    snaps = distinct_snapshots(feed)
    return snaps.groupBy(utc_day("updated_at").alias("day")).agg(
        approx_distinct("movie_id", lg_k).alias("films_estimate"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def approx_busiest_feed_films(feed: DataFrame, support: float = 0.001, eps: float = 0.0005, partitions: int | None = None) -> DataFrame:
    """Films holding at least ``support`` of all distinct snapshots, with an
    estimate within ``eps`` of all snapshots of the true count."""
    partitions = partitions or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hh = heavy_hitters(feed, "movie_id", "update_id", support, eps, partitions)
    return hh.select(F.col("key").alias("movie_id"), F.col("estimate").cast("long").alias("snapshot_estimate"))

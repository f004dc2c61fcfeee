"""The five dashboard charts and the published dashboard report.

Every chart ends in ``orderBy(...).limit(k)``, planned as
``TakeOrderedAndProject``.  The charts define no tiebreak, so each
chart sorts by a second column ascending (nulls last) to make its top-k
deterministic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import UNPARSABLE, parse_usd, usd_status
from ..operators.ranking import top_k

log = logging.getLogger(__name__)

def top_countries(dim_movies: DataFrame, k: int = 5) -> DataFrame:
    """Country values with the most film rows; lists are not split and null
    is a group of its own."""
    counts = dim_movies.groupBy("country").agg(F.count(F.lit(1)).alias("movie_count"))
    return top_k(counts, k, [F.col("movie_count").desc(), F.col("country").asc_nulls_last()])


def longest_movies(dim_movies: DataFrame, k: int = 5) -> DataFrame:
    """Longest films with a known duration."""
    known = dim_movies.where(F.col("duration").isNotNull()).select("title", "duration")
    return top_k(known, k, [F.col("duration").desc(), F.col("title").asc_nulls_last()])


def top_grossing_usd(dim_movies: DataFrame, k: int = 10) -> DataFrame:
    """Films with the highest worldwide gross stated in US dollars."""
    gross = F.col("worldwide_gross_income")
    # a plain predicate: it passes below the distinct into the Parquet scan
    dollars = dim_movies.where(gross.startswith("$") & ~gross.contains("NULL"))
    revenue = dollars.select("title", parse_usd(gross).alias("revenue"))
    known = revenue.where(F.col("revenue").isNotNull())
    return top_k(known, k, [F.col("revenue").desc(), F.col("title").asc_nulls_last()])


def unparsable_usd_count(dim_movies: DataFrame) -> int:
    """Number of dollar amounts that did not parse (a plain integer cast
    would fail on them).  Runs one aggregate job."""
    return (
        dim_movies.where(usd_status("worldwide_gross_income") == UNPARSABLE)
        .agg(F.count(F.lit(1)).alias("n"))
        .first()["n"]
    )


def report_unparsable_usd(dim_movies: DataFrame) -> int:
    n = unparsable_usd_count(dim_movies)
    if n:
        log.warning("top_grossing_usd: %d dollar amounts did not parse and are excluded", n)
    return n


def tallest_directors(dim_directors: DataFrame, k: int = 10) -> DataFrame:
    """Tallest distinct (name, height) pairs among directors."""
    pairs = dim_directors.where(F.col("height").isNotNull()).select("name", "height").distinct()
    return top_k(pairs, k, [F.col("height").desc(), F.col("name").asc_nulls_last()])


def most_prolific_directors(dim_directors: DataFrame, fact: DataFrame, k: int = 5) -> DataFrame:
    """Director names with the most distinct rated films, from the mart."""
    links = (
        fact.select(F.col("dim_directors_director_id").alias("director_id"), "dim_movies_movie_id")
        .where(F.col("director_id").isNotNull())
        .distinct()
    )
    names = dim_directors.select("director_id", "name").distinct()
    counts = (
        names.join(links, "director_id", "inner")
        .groupBy("name")
        .agg(F.count_distinct("dim_movies_movie_id").alias("movie_count"))
    )
    return top_k(counts, k, [F.col("movie_count").desc(), F.col("name").asc_nulls_last()])


def most_prolific_directors_from_staging(
    films: DataFrame,
    people: DataFrame,
    film_ratings: DataFrame,
    director_credits: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Same answer as :func:`most_prolific_directors` without building the
    fact: per director name, distinct credited films present both in the
    catalogue and among the ratings."""
    catalogued = films.select(F.col("id").alias("movie_id")).distinct()
    rated = film_ratings.select("movie_id").distinct()
    credits = (
        director_credits.select("movie_id", "name_id").distinct()
        .join(catalogued, "movie_id", "left_semi")
        .join(rated, "movie_id", "left_semi")
    )
    names = people.select(F.col("id").alias("name_id"), "name").distinct()
    counts = (
        credits.join(names, "name_id", "inner")
        .select("name", "movie_id")
        .distinct()
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    return top_k(counts, k, [F.col("movie_count").desc(), F.col("name").asc_nulls_last()])


def dashboard_rows(dim_movies: DataFrame, dim_directors: DataFrame, fact: DataFrame) -> DataFrame:
    """All five charts as (chart, rank, label, value) rows.

    Each chart is at most ten rows, so numbering them is a window over a
    handful of rows after the top-k, never over the mart itself.
    """
    charts = [
        ("top_countries", top_countries(dim_movies), "country", "movie_count", ["movie_count", "country"]),
        ("longest_movies", longest_movies(dim_movies), "title", "duration", ["duration", "title"]),
        ("top_grossing_usd", top_grossing_usd(dim_movies), "title", "revenue", ["revenue", "title"]),
        ("tallest_directors", tallest_directors(dim_directors), "name", "height", ["height", "name"]),
        ("most_prolific_directors", most_prolific_directors(dim_directors, fact), "name", "movie_count", ["movie_count", "name"]),
    ]
    parts = []
    for chart, df, label, value, (measure, tiebreak) in charts:
        w = Window.orderBy(F.col(measure).desc(), F.col(tiebreak).asc_nulls_last())
        parts.append(
            df.select(
                F.lit(chart).alias("chart"),
                F.row_number().over(w).cast("long").alias("rank"),
                F.col(label).cast("string").alias("label"),
                F.col(value).cast("long").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

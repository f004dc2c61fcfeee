"""Applying a new delivery to the film mart.

Films, genres and release dates are type 0 (only added), people are type 1
(overwritten, no history).  Rating, genre and credit rows of the delivery
are added to the staging rows, and the dimensions that depend on people and
credits are rebuilt from the refreshed inputs.  In the fact, only the films that
the delivery touches are joined again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scd import assert_unique_key, extend_lookup, scd0, scd1
from . import mart
from .upkeep import touched_films, updated_rows

FILM_KEY = ["movie_id"]
PERSON_KEY = ["id"]


def incoming_films(delivered_films: DataFrame) -> DataFrame:
    """Delivered film rows in dimension shape (id as movie_id), distinct."""
    return delivered_films.select(F.col("id").alias("movie_id"), *mart.FILM_COLUMNS).distinct()


def refresh_movies(dim_movies: DataFrame, delivered_films: DataFrame) -> DataFrame:
    incoming = incoming_films(delivered_films)
    assert_unique_key(incoming, FILM_KEY, "films")
    return scd0(dim_movies, incoming, FILM_KEY)


def refresh_people(people: DataFrame, delivered_people: DataFrame) -> DataFrame:
    current = people.distinct()
    incoming = delivered_people.distinct()
    assert_unique_key(incoming, PERSON_KEY, "people")
    return scd1(current, incoming, PERSON_KEY)


def refresh_genres(dim_genres: DataFrame, delivered_genres: DataFrame) -> DataFrame:
    return extend_lookup(dim_genres, delivered_genres.select("genre"), "genre_id", "genre")


def refresh_dates(dim_date: DataFrame, delivered_films: DataFrame) -> DataFrame:
    new_dates = mart.dim_date(delivered_films)
    return scd0(dim_date, new_dates, ["date_id"])


def refreshed_mart(
    staging: dict[str, DataFrame],
    built: dict[str, DataFrame],
    delivered: dict[str, DataFrame],
    publish: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Apply ``delivered`` staging rows to a mart ``built`` from ``staging``:
    its film, genre and date dimensions and its unnumbered ``fact_rows``.

    ``publish(name, df)`` stores a refreshed table and returns it read
    back; the tables that depend on it are built from the stored version,
    so no refreshed input is computed twice.  Returns the six published
    mart tables.
    """
    movies = publish("dim_movies", refresh_movies(built["dim_movies"], delivered["films"]))
    people = publish("people", refresh_people(staging["people"], delivered["people"]))
    genres = publish("dim_genres", refresh_genres(built["dim_genres"], delivered["film_genres"]))
    dates = publish("dim_date", refresh_dates(built["dim_date"], delivered["films"]))
    films = movies.select(F.col("movie_id").alias("id"), *mart.FILM_COLUMNS)
    inputs = {
        "films": films,
        "people": people,
        "film_genres": staging["film_genres"].unionByName(delivered["film_genres"]),
        "film_ratings": staging["film_ratings"].unionByName(delivered["film_ratings"]),
        "director_credits": staging["director_credits"].unionByName(delivered["director_credits"]),
        "cast_credits": staging["cast_credits"].unionByName(delivered["cast_credits"]),
    }
    fact = updated_rows(built["fact_rows"], touched_films(staging, delivered), inputs, genres)
    return {
        "dim_movies": movies,
        "dim_directors": publish("dim_directors", mart.dim_directors(people, inputs["director_credits"])),
        "dim_genres": genres,
        "dim_roles": publish("dim_roles", mart.dim_roles(people, inputs["cast_credits"])),
        "dim_date": dates,
        "fact_ratings": publish("fact_ratings", mart.numbered_fact(fact)),
    }


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(rows_before, rows_after, added, removed) between two versions of a
    table, as multiset differences.  Both versions are tagged, unioned and
    grouped by every column (nulls group together), so no join is needed."""
    cols = before.columns
    tagged = before.withColumn("_after", F.lit(0)).unionByName(after.select(*cols).withColumn("_after", F.lit(1)))
    per_row = tagged.groupBy(*cols).agg(
        F.count(F.when(F.col("_after") == 0, F.lit(1))).alias("_b"),
        F.count(F.when(F.col("_after") == 1, F.lit(1))).alias("_a"),
    )
    zero = F.lit(0).cast("long")
    return per_row.agg(
        F.coalesce(F.sum("_b"), zero).alias("rows_before"),
        F.coalesce(F.sum("_a"), zero).alias("rows_after"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), zero)), zero).alias("added"),
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), zero)), zero).alias("removed"),
    )


def mart_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per mart table: rows before and after a refresh, rows added and rows
    removed.  The fact is compared without its ``rating_id``, which every
    refresh renumbers, so ``before`` may hold its unnumbered ``fact_rows``."""
    parts = []
    for name in mart.MART_TABLES:
        if name == "fact_ratings":
            b, a = before["fact_rows"].select(mart.FACT_COLUMNS), after[name].select(mart.FACT_COLUMNS)
        else:
            b, a = before[name], after[name]
        parts.append(table_changes(b, a).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Upkeep of the rating fact from changes.

The fact joins everything that belongs to a film, so a change reaches only the
rows of the films that it touches.  These are joined again; all other rows stay
as they are.  The rows carry their film's id (:func:`starmart.plans.mart.fact_rows`),
as the fact itself does not name films that are missing from the film table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpointed
from . import mart

CREDITS = ("director_credits", "cast_credits")
#: The column that names the film in each table of a film's properties.
FILM_KEYS = {"films": "id", "film_genres": "movie_id", "film_ratings": "movie_id", "director_credits": "movie_id", "cast_credits": "movie_id"}


def touched_films(staging: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> DataFrame:
    """Ids (``film_id``) of films whose fact rows may change once ``delivered``
    rows join those of ``staging``: films with delivered rows of their own, and
    films that already credit a person who is only now delivered."""
    own = [delivered[table].select(F.col(key).alias("film_id")) for table, key in FILM_KEYS.items()]
    people = [rows["people"].select(F.col("id").alias("name_id")) for rows in (delivered, staging)]
    new_people = people[0].distinct().join(people[1], "name_id", "left_anti")
    credited = [
        staging[table].join(new_people, "name_id", "left_semi").select(F.col("movie_id").alias("film_id")) for table in CREDITS
    ]
    return reduce(DataFrame.unionByName, own + credited).where("film_id IS NOT NULL").distinct()


def rows_of(films: DataFrame, staging: dict[str, DataFrame], genres: DataFrame) -> DataFrame:
    """Fact rows of ``films`` (film_id) alone."""
    chosen = {
        table: staging[table].join(films.withColumnRenamed("film_id", key), key, "left_semi") for table, key in FILM_KEYS.items()
    }
    return mart.build_fact_rows({"people": staging["people"], **chosen}, genres)


def updated_rows(
    rows: DataFrame, films: DataFrame, staging: dict[str, DataFrame], genres: DataFrame, most_sent: int = 1_000_000
) -> DataFrame:
    """``rows`` of the fact with those of ``films`` (film_id) joined again from
    ``staging``.  Up to ``most_sent`` film ids are sent to all tasks, so the
    other rows are not shuffled; more are joined by a shuffle."""
    films = checkpointed(films)
    if films.count() <= most_sent:
        films = F.broadcast(films)
    return rows.join(films, "film_id", "left_anti").unionByName(rows_of(films, staging, genres))

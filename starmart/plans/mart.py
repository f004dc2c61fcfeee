"""The film star schema: five dimensions and the rating fact.

Builders take staging DataFrames and return lazy DataFrames; nothing is
collected.  The fact table is the conformed one: every rated film is
expanded by its own genres, directors and cast members only, so its size
grows linearly with the credits.  (Joining genres on the genre *name*, as a
literal build of the model does, multiplies every film by all
films of its genres and grows quadratically; that variant is not built.)

All fact joins are on the film id and a cell of the film's grid, so Spark
shuffles each side once and chains the joins without re-shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_parts
from ..operators.grid import combinations
from ..operators.keys import gap_free_key

FILM_COLUMNS = [
    "title", "year", "date_published", "duration", "country",
    "worldwide_gross_income", "languages", "production_company",
]
FACT_COLUMNS = [
    "rating", "dim_genres_genre_id", "dim_movies_movie_id", "dim_date_date_id",
    "dim_directors_director_id", "dim_roles_role_id",
]


def dim_movies(films: DataFrame) -> DataFrame:
    """Distinct film rows over all nine columns; ``id`` becomes ``movie_id``."""
    return films.select(F.col("id").alias("movie_id"), *FILM_COLUMNS).distinct()


def dim_directors(people: DataFrame, director_credits: DataFrame) -> DataFrame:
    """Distinct person rows of people with at least one directing credit.

    The credit side is reduced to distinct person ids before the semi join,
    so prolific directors do not skew it.
    """
    directing = director_credits.select(F.col("name_id").alias("id")).distinct()
    return (
        people.join(directing, "id", "left_semi")
        .select(F.col("id").alias("director_id"), "name", "date_of_birth", "height")
        .distinct()
    )


def dim_genres(film_genres: DataFrame) -> DataFrame:
    """One numbered row per distinct genre text (exact), ids 1..N in
    code-point order of the genre."""
    genres = film_genres.select("genre").distinct()
    return gap_free_key(genres, ["genre"], "genre_id").select("genre_id", "genre")


def dim_genres_literal(film_genres: DataFrame) -> DataFrame:
    """Every film-genre row numbered 1..N in genre order, repeats included.

    Rows of one genre take one consecutive id range.  The order inside a
    genre is arbitrary, so a row id is used as a tiebreak; it lets the range
    partitioner split a dominant genre over many tasks.
    """
    tagged = film_genres.select("genre", F.monotonically_increasing_id().alias("_row"))
    return gap_free_key(tagged, ["genre", "_row"], "genre_id").select("genre_id", "genre")


def dim_roles(people: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Distinct (person, credit category) pairs with the person's attributes."""
    roles = cast_credits.select(F.col("name_id").alias("id"), F.col("category").alias("role_name")).distinct()
    return (
        people.join(roles, "id", "inner")
        .select(
            F.col("id").alias("role_id"),
            "role_name",
            F.col("name").alias("actor_name"),
            "date_of_birth",
            "height",
        )
        .distinct()
    )


def dim_date(films: DataFrame) -> DataFrame:
    """Distinct non-null release dates with day, month and calendar year."""
    dates = films.where(F.col("date_published").isNotNull()).select(F.col("date_published").alias("date_id")).distinct()
    return dates.select("date_id", *day_parts("date_id"))


def _known_keys(links: DataFrame, people: DataFrame) -> DataFrame:
    """(film, person key) pairs: the credited person id when that person
    exists, else null; distinct after the mapping.  The credit side is the
    left side of the lookup join, so adaptive execution can split a person
    with very many credits."""
    known = people.select(F.col("id").alias("name_id")).distinct().withColumn("_known", F.lit(True))
    return (
        links.select("movie_id", "name_id").distinct()
        .join(known, "name_id", "left")
        .select("movie_id", F.when(F.col("_known"), F.col("name_id")).alias("person_key"))
        .distinct()
    )


def fact_rows(
    films: DataFrame,
    people: DataFrame,
    film_genres: DataFrame,
    film_ratings: DataFrame,
    director_credits: DataFrame,
    cast_credits: DataFrame,
    genres: DataFrame,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Rows of the conformed rating fact with their film's id (``film_id``),
    before they are numbered.

    Per rating row of film f: every (movie key, release date) of f's film
    rows, every genre id of f, every director key and every cast key of f
    (one null for a missing side; unknown people give a null key).  Each
    distinct combination once.

    Every side is reduced to distinct (film, value) pairs first.  A film whose
    sides together give more than ``rows_per_task`` rows is spread over
    several tasks (see :mod:`starmart.operators.grid`).
    """
    ratings = film_ratings.select(
        F.col("movie_id").alias("film_id"), F.col("avg_rating").cast("decimal(3,1)").alias("rating")
    ).distinct()
    movies = films.select(
        F.col("id").alias("film_id"),
        F.col("id").alias("dim_movies_movie_id"),
        F.col("date_published").alias("dim_date_date_id"),
    ).distinct()
    film_genre_ids = (
        film_genres.select(F.col("movie_id").alias("film_id"), "genre").distinct()
        .join(genres, "genre", "inner")
        .select("film_id", F.col("genre_id").alias("dim_genres_genre_id"))
    )
    directors = _known_keys(director_credits, people).select(
        F.col("movie_id").alias("film_id"), F.col("person_key").alias("dim_directors_director_id")
    )
    cast = _known_keys(cast_credits, people).select(
        F.col("movie_id").alias("film_id"), F.col("person_key").alias("dim_roles_role_id")
    )
    rows = combinations([ratings, movies, film_genre_ids, directors, cast], "film_id", rows_per_task)
    return rows.select("film_id", *FACT_COLUMNS)


def numbered_fact(rows: DataFrame) -> DataFrame:
    """The rating fact from its :func:`fact_rows`, numbered 1..N by film, genre
    id, director key, role key, date and rating, ascending with nulls last."""
    order = ["film_id", "dim_genres_genre_id", "dim_directors_director_id", "dim_roles_role_id", "dim_date_date_id", "rating"]
    return gap_free_key(rows, order, "rating_id").select("rating_id", *FACT_COLUMNS)


def build_dimensions(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions from the six staging tables."""
    return {
        "dim_movies": dim_movies(staging["films"]),
        "dim_directors": dim_directors(staging["people"], staging["director_credits"]),
        "dim_genres": dim_genres(staging["film_genres"]),
        "dim_roles": dim_roles(staging["people"], staging["cast_credits"]),
        "dim_date": dim_date(staging["films"]),
    }


def build_fact_rows(staging: dict[str, DataFrame], genres: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    return fact_rows(
        staging["films"], staging["people"], staging["film_genres"], staging["film_ratings"],
        staging["director_credits"], staging["cast_credits"], genres, rows_per_task,
    )


def build_fact(staging: dict[str, DataFrame], genres: DataFrame | None = None, rows_per_task: int = 1_000_000) -> DataFrame:
    """The numbered rating fact from the six staging tables."""
    genres = genres if genres is not None else dim_genres(staging["film_genres"])
    return numbered_fact(build_fact_rows(staging, genres, rows_per_task))


MART_TABLES = ("dim_movies", "dim_directors", "dim_genres", "dim_roles", "dim_date", "fact_ratings")


def literal_fact_size(staging: dict[str, DataFrame]) -> DataFrame:
    """Rows of the rating fact in the literal build of the model
    (genres joined on the genre name, people on the person id alone,
    numbered before its ``DISTINCT``), computed without building it.

    Each rating row of film f contributes the product of four factors, each
    at least 1: f's film rows; the sum over f's genre rows of all genre rows
    with that genre; the sum over f's director rows of that person's
    director-dimension rows; the sum over f's cast rows of that person's
    role-dimension rows.  Every factor is an aggregate per film or per key,
    joined on the film id, so the count costs a few shuffles however large
    the literal table would be.  Returns one row: (rating_rows, fact_rows),
    the latter a 38-digit decimal.
    """
    films, genres = staging["films"], staging["film_genres"]
    one = F.lit(1).cast("long")
    film_rows = films.groupBy(F.col("id").alias("movie_id")).agg(F.count(F.lit(1)).alias("f1"))
    per_genre = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n_genre"))
    f2 = genres.join(per_genre, "genre").groupBy("movie_id").agg(F.sum("n_genre").alias("f2"))
    dir_rows = dim_directors(staging["people"], staging["director_credits"]).groupBy(F.col("director_id").alias("name_id")).agg(F.count(F.lit(1)).alias("n"))
    f3 = (
        staging["director_credits"].join(dir_rows, "name_id", "left")
        .groupBy("movie_id").agg(F.sum(F.coalesce("n", one)).alias("f3"))
    )
    role_rows = dim_roles(staging["people"], staging["cast_credits"]).groupBy(F.col("role_id").alias("name_id")).agg(F.count(F.lit(1)).alias("n"))
    f4 = (
        staging["cast_credits"].join(role_rows, "name_id", "left")
        .groupBy("movie_id").agg(F.sum(F.coalesce("n", one)).alias("f4"))
    )
    per_rating = (
        staging["film_ratings"].select("movie_id")
        .join(film_rows, "movie_id", "left")
        .join(f2, "movie_id", "left")
        .join(f3, "movie_id", "left")
        .join(f4, "movie_id", "left")
        .select(_product([F.coalesce(c, one) for c in ("f1", "f2", "f3", "f4")]).alias("rows"))
    )
    # the literal size grows quadratically: count in 38-digit decimals
    return per_rating.agg(F.count(F.lit(1)).alias("rating_rows"), F.sum("rows").cast("decimal(38,0)").alias("fact_rows"))


def _product(factors: list[Column]) -> Column:
    out = factors[0].cast("decimal(38,0)")
    for f in factors[1:]:
        out = (out * f.cast("decimal(38,0)")).cast("decimal(38,0)")
    return out

"""The rating fact of the literal model, factorised.

The literal model joins genres on the genre's name, so every film is repeated
for all films of its genres and the fact grows with the square of the
catalogue.  It is a product, though: a film's rows are all combinations of its
genre ids, directors, cast, release dates and ratings.  This module keeps the
factors instead, each in order with running counts.  They grow with the input,
and any range of ``rating_id`` follows from them by arithmetic, at the cost of
the rows asked for.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import running_total
from . import mart

SIDES = ("genre", "director", "role", "date", "rating")
_VALUES = {"genre_id": "long", "genres": "long", "person": "string", "date": "date", "film": "string", "rating": "decimal(3,1)"}


def whole_fact_sql(first: int, last: int) -> str:
    """Plain SQL for the rows ``first`` to ``last``, which joins and numbers
    all of them: a check for small tables."""
    return resources.files("starmart.plans").joinpath("literal_fact.sql").read_text(encoding="utf-8").format(first=first, last=last)


@dataclass
class LiteralFact:
    """``films``: per rated film (``f``) its number of rows, the number of rows
    before it (``first``), and for each side the number of combinations and
    where its factors begin.  ``factors``: per film and side each value, how
    often it occurs (``times``) and the running count ``upto``."""

    films: DataFrame
    factors: DataFrame


def _side(df: DataFrame, side: str, key: str, times: Column, **values: Column) -> DataFrame:
    """Factors of one side: equal values of a film are one, with a count."""
    columns = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _VALUES.items()]
    rows = df.select(F.col(key).alias("f"), F.lit(SIDES.index(side)).alias("side"), *columns, times.cast("long").alias("times"))
    return rows.groupBy("f", "side", *_VALUES).agg(F.sum("times").alias("times"))


def _people(credits: DataFrame, dimension: DataFrame, key: str, side: str) -> DataFrame:
    """Each credit counts once for every dimension row of its person, or once
    without a person if there is none."""
    rows = dimension.groupBy(F.col(key).alias("name_id")).agg(F.count(F.lit(1)).alias("rows"))
    counted = credits.groupBy("movie_id", "name_id").agg(F.count(F.lit(1)).alias("credits"))
    found = counted.join(rows, "name_id", "left")
    person = F.when(F.col("rows").isNotNull(), F.col("name_id"))
    return _side(found, side, "movie_id", F.col("credits") * F.coalesce("rows", F.lit(1)), person=person)


def factorise(staging: dict[str, DataFrame]) -> LiteralFact:
    """The factors of the literal rating fact over the six staging tables."""
    one, genres = F.lit(1), staging["film_genres"]
    # one row per distinct genre text; ids of a genre follow each other
    names = genres.groupBy("genre").agg(F.count(one).alias("genres"))
    earlier = F.sum("genres").over(Window.orderBy("genre").rowsBetween(Window.unboundedPreceding, -1))
    names = names.select("genre", "genres", (F.coalesce(earlier, F.lit(0)) + 1).alias("genre_id"))
    sides = [
        _side(genres.join(names, "genre"), "genre", "movie_id", one, genre_id=F.col("genre_id"), genres=F.col("genres")),
        _people(staging["director_credits"], mart.dim_directors(staging["people"], staging["director_credits"]), "director_id", "director"),
        _people(staging["cast_credits"], mart.dim_roles(staging["people"], staging["cast_credits"]), "role_id", "role"),
        _side(staging["films"], "date", "id", one, date=F.col("date_published"), film=F.col("id")),
        _side(staging["film_ratings"], "rating", "movie_id", one, rating=F.col("avg_rating")),
    ]
    weighed = reduce(DataFrame.unionByName, sides).withColumn("size", F.col("times") * F.coalesce("genres", one))
    factors = running_total(weighed, ["f", "side", "genre_id", "person", "date", "rating"], "size", "upto")
    of = lambda i, column: F.when(F.col("side") == i, F.col(column))
    films = factors.groupBy("f").agg(
        *[F.coalesce(F.sum(of(i, "size")), one).alias(f"size_{side}") for i, side in enumerate(SIDES)],
        *[F.min(of(i, "upto")).alias(f"from_{side}") for i, side in enumerate(SIDES)],
    )
    rated = films.where(F.col("from_rating").isNotNull()).withColumn("rows", _combinations(SIDES))
    return LiteralFact(running_total(rated, ["f"], "rows", "first"), factors)


def _combinations(sides: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a * b, [F.col(f"size_{side}") for side in sides], F.lit(1).cast("long"))


def film_ranges(fact: LiteralFact) -> DataFrame:
    """Which range of ``rating_id`` each rated film takes up."""
    return fact.films.select(
        F.col("f").alias("movie_id"),
        (F.col("first") + 1).alias("first_rating_id"),
        (F.col("first") + F.col("rows")).alias("last_rating_id"),
        F.col("rows").alias("row_count"),
    )


def fact_rows(fact: LiteralFact, first: int, last: int) -> DataFrame:
    """The rows of the literal fact whose ``rating_id`` is from ``first`` to
    ``last``, as a build of the whole table would number them.

    A film's rows are narrowed side by side: each value of a side takes up a
    range of numbers, and only those that meet the wanted range go on to the
    next side.  Order: film, genre, director, role, date, rating, nulls last.
    """
    low, high = F.lit(first - 1).cast("long"), F.lit(last).cast("long")
    meets = lambda size: (F.col("start") < high) & (F.col("start") + size > low)
    found = fact.films.withColumn("start", F.col("first")).where(meets(F.col("rows"))).withColumn("copies", F.lit(1).cast("long"))
    columns = {
        "genre": {"genre_id": "genre_id"},
        "director": {"director_id": "person"},
        "role": {"role_id": "person"},
        "date": {"date": "date", "film": "film"},
        "rating": {"rating": "rating"},
    }
    done: list[str] = []
    for i, side in enumerate(SIDES):
        values = [F.col(source).alias(name) for name, source in columns[side].items()]
        part = fact.factors.where(F.col("side") == i).select("f", "upto", "times", "genres", *values)
        # a film without this side has one combination without a value
        joined = found.join(part, "f", "left").withColumn("inner", _combinations(SIDES[i + 1:]))
        earlier = F.coalesce(F.col("upto") - F.col(f"from_{side}"), F.lit(0))
        placed = joined.withColumn("start", F.col("start") + F.col("copies") * earlier * F.col("inner")).withColumn(
            "copies", F.col("copies") * F.coalesce("times", F.lit(1))
        )
        unit = F.col("copies") * F.col("inner")
        placed = placed.where(meets(unit * F.coalesce("genres", F.lit(1))))
        if side == "genre":
            # all ids of the genre, in order, as far as they meet the range
            from_id = F.greatest(F.lit(0), F.floor((low - F.col("start")) / unit))
            to_id = F.least(F.coalesce("genres", F.lit(1)) - 1, F.floor((high - 1 - F.col("start")) / unit))
            placed = placed.withColumn("step", F.explode(F.sequence(from_id, to_id)))
            placed = placed.withColumn("genre_id", F.col("genre_id") + F.col("step")).withColumn("start", F.col("start") + F.col("step") * unit)
        done += columns[side]
        sizes = [f"{kind}_{later}" for later in SIDES[i + 1:] for kind in ("size", "from")]
        found = placed.select("f", "start", "copies", *sizes, *done)
    numbers = F.sequence(F.greatest("start", low), F.least(F.col("start") + F.col("copies"), high) - 1)
    return found.withColumn("number", F.explode(numbers)).select(
        (F.col("number") + 1).alias("rating_id"),
        "rating",
        F.col("genre_id").alias("dim_genres_genre_id"),
        F.col("film").alias("dim_movies_movie_id"),
        F.col("date").alias("dim_date_date_id"),
        F.col("director_id").alias("dim_directors_director_id"),
        F.col("role_id").alias("dim_roles_role_id"),
    )

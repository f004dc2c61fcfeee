"""Ranges of the literal fact against a join that builds all of it."""

from __future__ import annotations

import pytest
from compare import duckdb_rows, same_rows

from starmart.plans import literal
from starmart.sources.tables import Sources


@pytest.fixture(scope="module")
def built(spark, sf_small):
    whole = lambda first, last: duckdb_rows(sf_small, literal.whole_fact_sql(first, last))
    return literal.factorise(Sources(spark, sf_small).staging()), whole


def test_ranges_anywhere_equal_the_whole_join(built):
    fact, whole = built
    size = fact.films.agg({"rows": "sum"}).first()[0]
    for first, last in ((1, 1), (size // 3, size // 3 + 4000), (size - 1500, size + 10), (size + 1, size + 5)):
        got = [tuple(r) for r in literal.fact_rows(fact, first, last).collect()]
        assert len(got) == max(0, min(last, size) - first + 1)
        assert same_rows(got, whole(first, last))


def test_repeated_rows_and_missing_sides(spark):
    staging = {
        "films": spark.createDataFrame([("a", None), ("a", None)], "id string, date_published date"),
        "people": spark.createDataFrame([("p", "x", None, 1), ("p", "x", None, 2)], "id string, name string, date_of_birth date, height long"),
        "film_genres": spark.createDataFrame([("a", "Drama"), ("a", "Drama"), ("b", "Comedy")], "movie_id string, genre string"),
        "film_ratings": spark.createDataFrame([("a", 5.0), ("a", 5.0), ("c", None)], "movie_id string, avg_rating double"),
        "director_credits": spark.createDataFrame([("a", "p"), ("a", "q")], "movie_id string, name_id string"),
        "cast_credits": spark.createDataFrame([], "movie_id string, name_id string, category string"),
    }
    fact = literal.factorise(staging)
    # a: 2 ratings, 2 film rows, 2 links to 2 genre ids each, 2 rows of p and 1 unknown person
    ranges = {r["movie_id"]: (r["first_rating_id"], r["last_rating_id"]) for r in literal.film_ranges(fact).collect()}
    assert ranges == {"a": (1, 48), "c": (49, 49)}
    rows = sorted(literal.fact_rows(fact, 1, 49).collect())
    assert [r["rating_id"] for r in rows] == list(range(1, 50))
    assert [r["dim_genres_genre_id"] for r in rows] == [2] * 24 + [3] * 24 + [None]
    assert [r["dim_directors_director_id"] for r in rows[:24]] == ["p"] * 16 + [None] * 8
    assert rows[-1]["dim_movies_movie_id"] is None and rows[-1]["rating"] is None

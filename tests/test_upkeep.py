"""The fact kept from changes equals one that is built anew."""

from __future__ import annotations

from collections import Counter

from starmart.plans import mart
from starmart.plans.upkeep import touched_films, updated_rows

SCHEMAS = {
    "films": "id string, title string, year int, date_published date, duration int, country string, "
    "worldwide_gross_income string, languages string, production_company string",
    "people": "id string, name string, height int, date_of_birth date, known_for_movies string",
    "film_genres": "movie_id string, genre string",
    "film_ratings": "movie_id string, avg_rating decimal(3,1), total_votes int, median_rating int",
    "director_credits": "movie_id string, name_id string",
    "cast_credits": "movie_id string, name_id string, category string",
}


def _tables(spark, rows):
    out = {}
    for table, schema in SCHEMAS.items():
        width = schema.count(",") + 1 - schema.count("(3,1)")
        padded = [tuple(r) + (None,) * (width - len(r)) for r in rows.get(table, [])]
        out[table] = spark.createDataFrame(padded, schema)
    return out


def test_only_touched_films_are_joined_again(spark):
    from decimal import Decimal as D

    staging = _tables(spark, {
        "films": [("a", "A"), ("b", "B"), ("c", "C")],
        "people": [("p", "P"), ("q", "Q")],
        "film_genres": [("a", "Drama"), ("b", "Drama"), ("b", "Crime"), ("b", "Crime"), ("e", "Drama")],
        "film_ratings": [("a", D("7.0")), ("b", D("6.0")), ("c", D("5.0")), ("d", D("4.0")), ("e", None)],
        # "r" is credited before the person is known
        "director_credits": [("a", "p"), ("c", "r"), ("c", "x")],
        "cast_credits": [("b", "p", "actor"), ("b", "q", "actor"), ("b", None, "actor")],
    })
    delivered = _tables(spark, {
        "films": [("d", "D")],
        "people": [("r", "R"), ("q", "Q2")],
        "film_genres": [("a", "War")],
        "film_ratings": [("f", D("9.0"))],
    })
    genres = mart.dim_genres(staging["film_genres"].unionByName(delivered["film_genres"]))
    touched = touched_films(staging, delivered)
    assert {r["film_id"] for r in touched.collect()} == {"a", "c", "d", "f"}
    after = {table: staging[table].unionByName(delivered[table]) for table in staging}
    before = mart.build_fact_rows(staging, genres)
    whole = Counter(map(tuple, mart.build_fact_rows(after, genres).collect()))
    for most_sent in (0, 100):
        assert Counter(map(tuple, updated_rows(before, touched, after, genres, most_sent).collect())) == whole
    nothing = touched.limit(0)
    assert Counter(map(tuple, updated_rows(before, nothing, staging, genres).collect())) == Counter(map(tuple, before.collect()))


def test_a_published_version_is_found_by_every_session(spark, scratch_dir):
    from starmart.sources.store import TableStore

    first = TableStore(spark, f"{scratch_dir}/mart", "published_here")
    first.swap("t", spark.range(1))
    live = first.location("t")
    # another catalog knows nothing of the first one's tables
    second = TableStore(spark, f"{scratch_dir}/mart", "published_there")
    assert second.location("t") == live and second.read("t").count() == 1
    second.swap("t", second.read("t").union(spark.range(2)))
    assert second.location("t") != live and first.read("t").count() == 3
    assert spark.read.parquet(live).count() == 1
    first.write("t", spark.range(7))
    assert second.read("t").count() == 7

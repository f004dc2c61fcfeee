"""The checks of a built mart, on small marts with known faults."""

from __future__ import annotations

import datetime as dt

from starmart.plans.quality import mart_integrity_audit

FACT = (
    "rating_id long, rating decimal(3,1), dim_genres_genre_id long, dim_movies_movie_id string, "
    "dim_date_date_id date, dim_directors_director_id string, dim_roles_role_id string"
)


def audit(spark, fact, roles):
    day = dt.date(2020, 1, 1)
    tables = {
        "dim_movies": spark.createDataFrame([("m1",), ("m1",), ("m1",), ("m2",)], "movie_id string"),
        "dim_directors": spark.createDataFrame([("d1",)], "director_id string"),
        "dim_genres": spark.createDataFrame([("Drama",), ("drama",)], "genre string"),
        "dim_roles": spark.createDataFrame(roles, "role_id string, role_name string"),
        "dim_date": spark.createDataFrame([(day,)], "date_id date"),
        "fact_ratings": spark.createDataFrame(fact, FACT),
    }
    return {(r["table_name"], r["column_name"], r["check_name"]): r["violations"] for r in mart_integrity_audit(tables).collect()}


def test_counts_repeated_keys_missing_links_and_ratings_off_the_scale(spark):
    from decimal import Decimal

    fact = [
        (1, Decimal("0.9"), 1, "m1", None, None, "r1"),
        (2, Decimal("10.0"), None, "m1", None, "d1", None),
        (2, None, 1, None, None, "d1", "r1"),
    ]
    found = audit(spark, fact, [("r1", "actor"), ("r1", "actress"), ("r2", "actor"), ("r2", "actor")])
    assert len(found) == 12
    assert {k: n for k, n in found.items() if n} == {
        ("dim_movies", "movie_id", "repeated_key"): 1,
        ("dim_roles", "role_id,role_name", "repeated_key"): 1,
        ("fact_ratings", "rating_id", "repeated_key"): 1,
        ("fact_ratings", "dim_genres_genre_id", "missing_link"): 1,
        ("fact_ratings", "dim_movies_movie_id", "missing_link"): 1,
        ("fact_ratings", "dim_date_date_id", "missing_link"): 3,
        ("fact_ratings", "dim_directors_director_id", "missing_link"): 1,
        ("fact_ratings", "dim_roles_role_id", "missing_link"): 1,
        ("fact_ratings", "rating", "out_of_scale"): 1,
    }


def test_every_check_reports_on_an_empty_fact(spark):
    found = audit(spark, [], [])
    assert len(found) == 12
    assert sum(n for (table, _, _), n in found.items() if table in ("fact_ratings", "dim_roles")) == 0

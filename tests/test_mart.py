"""The star schema and dashboards on a small hand-made catalogue (made-up
films and people), checked row by row."""

from __future__ import annotations

import datetime as dt

from starmart.plans import dashboard as dash
from starmart.plans import mart
from starmart.sources.tables import SCHEMAS

D = dt.date

FILMS = [
    ("m1", "Salt, Then Rain", 2017, D(2017, 3, 4), 120, "USA", "$ 2800000000", "English", "North Pier"),
    ("m2", 'The "Long" Field', 2018, D(2018, 7, 21), 808, "Argentina", "$ 1 250 000", "Spanish", None),
    ("m3", "Paper Kites", 2018, D(2018, 7, 21), 95, "USA, UK", "INR 530000000", "English, Hindi", "Kite Works"),
    ("m4", "Quiet Ferry", 2019, None, None, None, "NULL", None, "NULL"),
    ("m5", "Paper Kites", 2019, D(2019, 12, 31), 120, "USA", "$ 900", "English", "North Pier"),
    ("m5", "Paper Kites", 2019, D(2019, 12, 31), 120, "USA", "$ 900", "English", "North Pier"),
    ("m6", "Unrated Harbour", 2019, D(2019, 1, 15), 88, None, None, "French", ""),
]
GENRES = [("m1", "Drama"), ("m1", "Action"), ("m2", "Drama"), ("m3", "Drama"), ("m5", "Comedy"), ("m6", "Action")]
PEOPLE = [
    ("p1", "Alex Moor", 190, D(1970, 5, 1), "m1,m2"),
    ("p2", "Alex Moor", 190, D(1981, 11, 30), None),
    ("p3", "Robin Vale", None, None, None),
    ("p4", "Sam Reed", 201, D(1965, 2, 14), "m6"),
    ("p5", "Kim Ono", 165, D(1990, 8, 9), "m1"),
    ("p6", "Jo Hart", 210, None, None),
]
RATINGS = [("m1", 8.4, 1200, 8), ("m2", 7.3, 40, 7), ("m3", 10.0, 5, 10), ("m4", 1.0, 9, 1), ("m5", 6.0, 77, 6), ("m9", 5.5, 12, 5)]
DIRECTORS = [("m1", "p1"), ("m1", "p3"), ("m2", "p1"), ("m3", "p2"), ("m5", "p8"), ("m6", "p4"), ("m9", "p3")]
CAST = [("m1", "p5", "actress"), ("m1", "p6", "actor"), ("m2", "p5", "actor"), ("m3", "p9", "actor")]


def staging(spark):
    from decimal import Decimal

    return {
        "films": spark.createDataFrame(FILMS, SCHEMAS["films"]),
        "people": spark.createDataFrame(PEOPLE, SCHEMAS["people"]),
        "film_genres": spark.createDataFrame(GENRES, SCHEMAS["film_genres"]),
        "film_ratings": spark.createDataFrame([(m, Decimal(str(a)), v, md) for m, a, v, md in RATINGS], SCHEMAS["film_ratings"]),
        "director_credits": spark.createDataFrame(DIRECTORS, SCHEMAS["director_credits"]),
        "cast_credits": spark.createDataFrame(CAST, SCHEMAS["cast_credits"]),
    }


def test_dimensions(spark):
    s = staging(spark)
    dims = mart.build_dimensions(s)
    assert dims["dim_movies"].count() == 6
    assert sorted(r["director_id"] for r in dims["dim_directors"].collect()) == ["p1", "p2", "p3", "p4"]
    assert sorted(map(tuple, dims["dim_genres"].collect())) == [(1, "Action"), (2, "Comedy"), (3, "Drama")]
    assert sorted((r["role_id"], r["role_name"]) for r in dims["dim_roles"].collect()) == [("p5", "actor"), ("p5", "actress"), ("p6", "actor")]
    assert sorted(r["date_id"] for r in dims["dim_date"].collect()) == [D(2017, 3, 4), D(2018, 7, 21), D(2019, 1, 15), D(2019, 12, 31)]
    literal = sorted(map(tuple, mart.dim_genres_literal(s["film_genres"]).collect()))
    assert literal == [(1, "Action"), (2, "Action"), (3, "Comedy"), (4, "Drama"), (5, "Drama"), (6, "Drama")]


def test_conformed_fact(spark):
    fact = mart.build_fact(staging(spark)).collect()
    assert len(fact) == 13
    assert sorted(r["rating_id"] for r in fact) == list(range(1, 14))
    by_film = {}
    for r in fact:
        by_film.setdefault(r["dim_movies_movie_id"], []).append(r)
    assert len(by_film["m1"]) == 8 and len(by_film[None]) == 1 and "m6" not in by_film
    # m1's rows come first, in genre, director and role order
    first = sorted(fact, key=lambda r: r["rating_id"])[0]
    assert (first["dim_genres_genre_id"], first["dim_directors_director_id"], first["dim_roles_role_id"]) == (1, "p1", "p5")


def test_dashboards(spark):
    s = staging(spark)
    dims = mart.build_dimensions(s)
    fact = mart.build_fact(s, dims["dim_genres"])
    assert [tuple(r) for r in dash.top_countries(dims["dim_movies"]).collect()] == [("USA", 2), (None, 2), ("Argentina", 1), ("USA, UK", 1)]
    assert [tuple(r) for r in dash.longest_movies(dims["dim_movies"]).collect()] == [
        ('The "Long" Field', 808), ("Paper Kites", 120), ("Salt, Then Rain", 120), ("Paper Kites", 95), ("Unrated Harbour", 88)]
    assert [tuple(r) for r in dash.top_grossing_usd(dims["dim_movies"]).collect()] == [
        ("Salt, Then Rain", 2800000000), ('The "Long" Field', 1250000), ("Paper Kites", 900)]
    assert [tuple(r) for r in dash.tallest_directors(dims["dim_directors"]).collect()] == [("Sam Reed", 201), ("Alex Moor", 190)]
    want = [("Alex Moor", 3), ("Robin Vale", 1)]
    assert [tuple(r) for r in dash.most_prolific_directors(dims["dim_directors"], fact).collect()] == want
    assert [tuple(r) for r in dash.most_prolific_directors_from_staging(s["films"], s["people"], s["film_ratings"], s["director_credits"]).collect()] == want


def test_money_parsing(spark):
    from starmart.functions.money import parse_usd, usd_status

    cases = ["$ 12.5", "$12", "$ 1,200", "$ NULL", "NULL", "", None, "INR 5", "$ 1 250 000", "$ 99999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "g string")
    got = {r["g"]: (r["v"], r["s"]) for r in df.select("g", parse_usd("g").alias("v"), usd_status("g").alias("s")).collect()}
    assert got["$ 12.5"] == (13, "usd")
    assert got["$12"] == (None, "unparsable") and got["$ 1,200"] == (None, "unparsable")
    assert got["$ NULL"][1] == "missing" and got["NULL"][1] == "missing" and got[""][1] == "missing" and got[None][1] == "missing"
    assert got["INR 5"] == (None, "other_currency")
    assert got["$ 1 250 000"] == (1250000, "usd") and got["$ 99999999999"] == (99999999999, "usd")


def test_literal_fact_size_equals_literal_join(spark, sf_small):
    """The factor formula equals a brute-force count of the literal join
    chain (run in DuckDB over the smallest tables)."""
    import duckdb
    import os

    from starmart.sources.tables import Sources

    got = mart.literal_fact_size(Sources(spark, sf_small).staging()).first()
    con = duckdb.connect()
    for t in ("films", "people", "film_genres", "film_ratings", "director_credits", "cast_credits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t + '.parquet')}')")
    brute = con.execute("""
        WITH dg AS (SELECT ROW_NUMBER() OVER (ORDER BY genre) AS genre_id, genre FROM film_genres),
        dd AS (SELECT DISTINCT id AS director_id, name, date_of_birth, height FROM people WHERE id IN (SELECT name_id FROM director_credits)),
        dr AS (SELECT DISTINCT p.id AS role_id, c.category, p.name, p.date_of_birth, p.height FROM people p JOIN cast_credits c ON p.id = c.name_id),
        ddate AS (SELECT DISTINCT date_published AS date_id FROM films WHERE date_published IS NOT NULL)
        SELECT COUNT(*) FROM film_ratings r
        LEFT JOIN films m ON r.movie_id = m.id
        LEFT JOIN film_genres g ON r.movie_id = g.movie_id
        LEFT JOIN dg ON g.genre = dg.genre
        LEFT JOIN ddate d ON m.date_published = d.date_id
        LEFT JOIN director_credits dm ON r.movie_id = dm.movie_id
        LEFT JOIN dd ON dm.name_id = dd.director_id
        LEFT JOIN cast_credits rm ON r.movie_id = rm.movie_id
        LEFT JOIN dr ON rm.name_id = dr.role_id""").fetchone()[0]
    assert got["fact_rows"] == brute

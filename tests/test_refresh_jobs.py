"""The refresh jobs against plain Python over the staging tables and the
delivery's accepted records (read by the plain reader of the load tests)."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from starmart import jobs
from test_delivery_files import expected


def _delivery(data_dir):
    table = pq.read_table(os.path.join(data_dir, "source_lines.parquet")).to_pylist()
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: "\n".join(line for _, line in sorted(rows)) for f, rows in by_file.items()}


def _rows(data_dir, name):
    t = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
    return [tuple(r.values()) for r in t]


def test_scd0_movies_and_dates(spark, sf_mid):
    files = _delivery(sf_mid)
    incoming = set(expected(files, "movie.csv")[0])
    current = set(_rows(sf_mid, "films"))
    ids = {r[0] for r in current}
    want = current | {r for r in incoming if r[0] not in ids}
    got = [tuple(r) for r in jobs.scd0_movie_refresh(spark, sf_mid).collect()]
    assert Counter(got) == Counter(want)
    dates = {r[3] for r in current if r[3] is not None} | {r[3] for r in incoming if r[3] is not None}
    got_dates = {r["date_id"]: (r["day"], r["month"], r["year"]) for r in jobs.scd0_date_refresh(spark, sf_mid).collect()}
    assert set(got_dates) == dates
    assert all(got_dates[d] == (d.day, d.month, d.year) for d in dates)


def test_scd1_people(spark, sf_mid):
    files = _delivery(sf_mid)
    incoming = set(expected(files, "names.csv")[0])
    current = set(_rows(sf_mid, "people"))
    new_ids = {r[0] for r in incoming}
    want = {r for r in current if r[0] not in new_ids} | incoming
    got = [tuple(r) for r in jobs.scd1_people_refresh(spark, sf_mid).collect()]
    assert Counter(got) == Counter(want)


def test_scd0_genres_continue_ids(spark, sf_mid):
    files = _delivery(sf_mid)
    genres = sorted({r[1] for r in _rows(sf_mid, "film_genres")}, key=lambda g: g.encode("utf-8"))
    current = {g: i + 1 for i, g in enumerate(genres)}
    new = sorted({r[1] for r in expected(files, "genre.csv")[0]} - set(current), key=lambda g: g.encode("utf-8"))
    want = dict(current)
    want.update({g: len(current) + i + 1 for i, g in enumerate(new)})
    got = {r["genre"]: r["genre_id"] for r in jobs.scd0_genre_refresh(spark, sf_mid).collect()}
    assert got == want


def test_table_changes_counts_multisets(spark):
    from starmart.plans.refresh import table_changes

    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v long")
    after = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("d", 4)], "k string, v long")
    row = table_changes(before, after).first()
    assert (row["rows_before"], row["rows_after"], row["added"], row["removed"]) == (4, 4, 2, 2)


def test_refresh_changes_agree_with_refresh(spark, sf_mid):
    changes = {r["table_name"]: r for r in jobs.refresh_changes(spark, sf_mid).collect()}
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_film_mart(spark, sf_mid).collect()}
    for name, row in changes.items():
        assert row["rows_after"] == counts[name]
        assert row["rows_after"] - row["rows_before"] == row["added"] - row["removed"]
    # films and dates are only ever added
    assert changes["dim_movies"]["removed"] == 0 and changes["dim_date"]["removed"] == 0


def test_refreshed_mart_in_plain_python(spark, sf_small):
    files = _delivery(sf_small)
    new = lambda name: set(expected(files, name)[0])
    films, people = set(_rows(sf_small, "films")), set(_rows(sf_small, "people"))
    film_ids, delivered_people = {r[0] for r in films}, new("names.csv")
    # a delivered release date is new even where its film is not
    dates = {r[3] for r in films | new("movie.csv")} - {None}
    films |= {r for r in new("movie.csv") if r[0] not in film_ids}
    replaced = {r[0] for r in delivered_people}
    people = {r for r in people if r[0] not in replaced} | delivered_people
    genres = set(_rows(sf_small, "film_genres")) | new("genre.csv")
    ratings = set(_rows(sf_small, "film_ratings")) | new("ratings.csv")
    directors = set(_rows(sf_small, "director_credits")) | new("director_mapping.csv")
    cast = set(_rows(sf_small, "cast_credits")) | new("role_mapping.csv")

    known = {r[0] for r in people}
    sides: dict[str, list[set]] = {r[0]: [set() for _ in range(5)] for r in ratings}
    named = lambda person: person if person in known else None
    for side, rows in enumerate((
        [(r[0], r[1]) for r in ratings],
        [(r[0], r[3]) for r in films],
        genres,
        [(r[0], named(r[1])) for r in directors],
        [(r[0], named(r[1])) for r in cast],
    )):
        for film, value in rows:
            if film in sides:
                sides[film][side].add(value)
    fact = 0
    for own in sides.values():
        combinations = 1
        for side in own:
            combinations *= max(len(side), 1)
        fact += combinations
    credited = {r[1] for r in directors}
    roles = {(r[1], r[2]) for r in cast}
    attributes = Counter(r[0] for r in {r[:4] for r in people})
    want = {
        "dim_movies": len(films),
        "dim_directors": len({r[:4] for r in people if r[0] in credited}),
        "dim_genres": len({r[1] for r in genres}),
        "dim_roles": sum(attributes[person] for person, _ in roles),
        "dim_date": len(dates),
        "fact_ratings": fact,
    }
    assert {r["table_name"]: r["row_count"] for r in jobs.refresh_film_mart(spark, sf_small).collect()} == want

"""Related films against a comparison of all films."""

from __future__ import annotations

import random

import pytest

from starmart.plans.related import related_films


@pytest.mark.parametrize("busy", [2, 20, 1000])
def test_closest_films_equal_those_of_all_pairs(spark, busy):
    rng = random.Random(6)
    films = [f"m{i:03d}" for i in range(70)]
    # everybody's films, a person of all films, and two of half of them
    credits = [(f, f"p{rng.randrange(40)}") for f in films for _ in range(3)] + [(f, "star") for f in films]
    credits += [(f, f"half{i}") for i in range(2) for f in films if rng.random() < 0.5] + [("unknown", "star")] + [(films[0], "star")]
    genres = [(f, rng.choice(["Drama", "Comedy", "Crime"])) for f in films[5:] for _ in range(2)]
    people, kinds = ({f: {v for g, v in rows if g == f} for f in films} for rows in (credits, genres))
    expected = []
    for f in films:
        close = [(-len(people[f] & people[g]), -len(kinds[f] & kinds[g]), g) for g in films if g != f and people[f] & people[g]]
        expected += [(f, i, g, -p, -k) for i, (p, k, g) in enumerate(sorted(close)[:5], 1)]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    links = table(credits, "movie_id string, name_id string")
    got = related_films(table([(f,) for f in films] * 2, "id string"), table(genres, "movie_id string, genre string"), [links, links], busy=busy)
    assert sorted(map(tuple, got.collect())) == expected


def test_more_pairs_are_shared_by_more_tasks(spark):
    films = [f"m{i:02d}" for i in range(40)]
    links = spark.createDataFrame([(f, "p") for f in films], "movie_id string, name_id string")
    genres = spark.createDataFrame([], "movie_id string, genre string")
    ids = spark.createDataFrame([(f,) for f in films], "id string")
    # 40 films of one person are 1,600 pairs
    got = related_films(ids, genres, [links], pairs_per_task=50)
    assert "hashpartitioning(related_id" in (plan := got._jdf.queryExecution().toString()) and ", 32)" in plan
    assert sorted(r["related_id"] for r in got.where("movie_id = 'm00'").collect()) == films[1:6]

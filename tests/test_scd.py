"""Type 0 and type 1 refreshes, lookup extension and conflict checks."""

from __future__ import annotations

import pytest

from starmart.operators.scd import ConflictingRows, assert_unique_key, extend_lookup, scd0, scd1


def test_scd0_keeps_existing_rows(spark):
    cur = spark.createDataFrame([("m1", "Old"), ("m2", "Two")], "movie_id string, title string")
    inc = spark.createDataFrame([("m1", "Retitled"), ("m7", "New")], "movie_id string, title string")
    once = scd0(cur, inc, ["movie_id"])
    assert sorted(map(tuple, once.collect())) == [("m1", "Old"), ("m2", "Two"), ("m7", "New")]
    assert sorted(map(tuple, scd0(once, inc, ["movie_id"]).collect())) == sorted(map(tuple, once.collect()))


def test_scd1_overwrites_and_keeps_absent(spark):
    cur = spark.createDataFrame([("p1", 190), ("p2", 180)], "id string, height long")
    inc = spark.createDataFrame([("p1", None), ("p3", 170)], "id string, height long")
    once = scd1(cur, inc, ["id"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted([("p1", None), ("p2", 180), ("p3", 170)], key=str)
    assert sorted(map(tuple, scd1(once, inc, ["id"]).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_conflicting_incoming_rows_fail(spark):
    inc = spark.createDataFrame([("p1", 190), ("p1", 191), ("p2", 1), ("p2", 1)], "id string, height long")
    with pytest.raises(ConflictingRows):
        assert_unique_key(inc, ["id"], "people")


def test_extend_lookup_continues_ids(spark):
    cur = spark.createDataFrame([(1, "Action"), (2, "Drama")], "genre_id long, genre string")
    new = spark.createDataFrame([("Drama",), ("Western",), ("Comedy",), ("Comedy",)], "genre string")
    got = sorted(map(tuple, extend_lookup(cur, new, "genre_id", "genre").collect()))
    assert got == [(1, "Action"), (2, "Drama"), (3, "Comedy"), (4, "Western")]

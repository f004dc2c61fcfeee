"""Rows beside their next row, against sorting all of them."""

from __future__ import annotations

import random

import pytest

from starmart.llm.neighbours import in_ranges, with_next


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_every_row_meets_the_next(spark, count):
    rows = [(key, f"text {key}", "kept") for key in random.Random(1).sample(range(10**6), count)]
    table = spark.createDataFrame(rows, "doc_id long, text string, place_name string").repartition(3)
    found = with_next(in_ranges(table, "doc_id"), "doc_id", {"doc_id": "next_id", "text": "next_text"}).collect()
    ordered = sorted(rows)
    following = ordered[1:] + ordered[:1]
    assert sorted(map(tuple, found)) == [(*row, after[0], after[1]) for row, after in zip(ordered, following)]


def test_null_and_repeated_keys_stay(spark):
    rows = [(None, "a"), (None, None), (1, "b"), (1, "b"), (2, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = with_next(in_ranges(table, "doc_id"), "doc_id", {"text": "next_text"})
    assert sorted(map(str, found.select("doc_id", "text").collect())) == sorted(map(str, table.collect()))

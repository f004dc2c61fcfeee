"""Combinations per key against plain Python, with and without a grid."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.operators.grid import combinations

SIDES = {
    "a": [("x", i) for i in range(3)] + [("y", 1), ("z", None)],
    "b": [("x", i) for i in range(40)] + [("y", 2), ("unknown", 3)],
    "c": [("x", i) for i in range(60)] + [("z", 4)],
}


@pytest.mark.parametrize("rows_per_task", [10**6, 100, 1])
def test_every_combination_comes_once(spark, rows_per_task):
    tables = [spark.createDataFrame(rows, f"k string, {name} int") for name, rows in SIDES.items()]
    expected = []
    for key in "xyz":
        values = [[v for k, v in rows if k == key] or [None] for rows in SIDES.values()]
        expected += [(key, *combination) for combination in product(*values)]
    got = [tuple(r) for r in combinations(tables, "k", rows_per_task).select("k", *SIDES).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_key_with_two_large_sides_spreads(spark):
    side = lambda name: spark.range(400).select(F.lit("hot").alias("k"), F.col("id").alias(name))
    kept = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tasks = combinations([side("a"), side("b")], "k", 2000).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert sum(t["count"] for t in tasks) == 160_000
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 50_000

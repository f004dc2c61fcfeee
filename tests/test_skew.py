"""The salted join equals the plain join and spreads hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.skew import hot_keys, salted_join
from starmart.plans import mart
from test_mart import staging


def test_salted_join_equals_plain_join(spark):
    # made-up rows: key "hot" holds most of the big side, and has nulls
    big = spark.createDataFrame([("hot", i % 7 if i % 5 else None) for i in range(500)] + [("a", 1), ("b", 2), ("b", 2)], "k string, v long")
    small = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("a", "z"), ("c", "w")], "k string, s string")
    got = sorted(map(tuple, salted_join(small, big, "k", rows_per_task=50).collect()), key=str)
    want = sorted(map(tuple, small.join(big, "k").collect()), key=str)
    assert got == want
    assert hot_keys(big, "k", 50).first()["_sk_salts"] == 10


def test_fact_is_the_same_with_tiny_tasks(spark):
    s = staging(spark)
    plain = sorted(map(tuple, mart.build_fact(s).collect()))
    salted = sorted(map(tuple, mart.build_fact(s, rows_per_task=1).collect()))
    assert plain == salted


def test_pagerank_same_with_salted_hub(spark):
    from starmart.operators.graph import pagerank

    # made-up graph: one hub linked to most nodes, plus a small chain
    edges = [("h", f"n{i}") for i in range(40)] + [("n1", "x"), ("x", "y"), ("y", "z")]
    df = spark.createDataFrame(edges, "a string, b string")
    plain = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    salted = {r["node"]: r["rank"] for r in pagerank(df, rows_per_task=4).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) <= 1e-9 * plain[k] for k in plain)

"""Gap-free keys and block-wise running sums against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators.keys import gap_free_key, prefix_sum, running_max


def _sort_key(v):
    return (v is None, v)


def test_gap_free_key_matches_sorted_enumeration(spark):
    rng = random.Random(7)
    # ties, nulls and a dominant value
    values = [rng.choice(["a", "b", "b", "b", "c", None, "Z", "é"]) for _ in range(500)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k string, i long")
    out = gap_free_key(df, ["k", "i"], "n", buckets=6).collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(values) + 1))
    expected = sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (_sort_key(t[0]), t[1]))
    got = sorted(((r["k"], r["i"]) for r in out), key=lambda t: [r["n"] for r in out if (r["k"], r["i"]) == t][0])
    assert got == expected


def test_gap_free_key_ties_take_one_range(spark):
    df = spark.createDataFrame([("x",)] * 50 + [("a",)] * 3 + [("m",)] * 7, "g string")
    out = gap_free_key(df, ["g"], "n", buckets=4).groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("*").alias("c"))
    ranges = {r["g"]: (r["lo"], r["hi"], r["c"]) for r in out.collect()}
    assert ranges == {"a": (1, 3, 3), "m": (4, 10, 7), "x": (11, 60, 50)}


def test_gap_free_key_plans_no_single_partition_window(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 17)
    plan = gap_free_key(df, ["k", "id"], "n")._jdf.queryExecution().executedPlan().toString()
    # the only single-partition step is the window over per-slice counts,
    # inside the broadcast side of the final join
    assert plan.count("SinglePartition") <= 1
    if "SinglePartition" in plan:
        assert plan.index("BroadcastExchange") < plan.index("SinglePartition")


def test_prefix_sum_and_running_max_cross_blocks(spark):
    rng = random.Random(3)
    rows = []
    for f in ("a", "b"):
        for pos in range(1, 301):
            rows.append((f, pos, rng.randint(0, 3), rng.choice([None, pos])))
    df = spark.createDataFrame(rows, "f string, pos long, v long, m long")
    got = {(r["f"], r["pos"]): (r["s"], r["mx"]) for r in running_max(prefix_sum(df, ["f"], "pos", "v", "s", block=16), ["f"], "pos", "m", "mx", block=16).collect()}
    for f in ("a", "b"):
        s, mx = 0, None
        for (ff, pos, v, m) in rows:
            if ff != f:
                continue
            s += v
            if m is not None:
                mx = m if mx is None else max(mx, m)
            assert got[(f, pos)] == (s, mx)

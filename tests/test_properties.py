"""Property tests: gap-free numbering under any data and slice count, and
idempotent refreshes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.keys import gap_free_key
from starmart.operators.scd import scd0, scd1

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", "zz", ""]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.tuples(KEYS, st.integers(0, 5)), max_size=60), buckets=st.integers(1, 7))
def test_gap_free_key_is_a_sorted_enumeration(spark, values, buckets):
    df = spark.createDataFrame(values, "k string, v long")
    rows = gap_free_key(df, ["k", "v"], "n", buckets=buckets).collect()
    assert sorted(r["n"] for r in rows) == list(range(1, len(values) + 1))
    order = sorted(rows, key=lambda r: r["n"])
    keys = [((r["k"] is None, (r["k"] or "").encode("utf-8")), r["v"]) for r in order]
    assert keys == sorted(keys)


@SETTINGS
@given(
    current=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 3)), max_size=6),
    incoming=st.dictionaries(st.sampled_from(["p1", "p3", "p4"]), st.integers(0, 3), max_size=3),
)
def test_refreshes_are_idempotent(spark, current, incoming):
    cur = spark.createDataFrame(current, "id string, v long")
    inc = spark.createDataFrame(list(incoming.items()), "id string, v long")
    for refresh in (scd0, scd1):
        once = refresh(cur, inc, ["id"])
        twice = refresh(once, inc, ["id"])
        assert sorted(map(tuple, once.distinct().collect())) == sorted(map(tuple, twice.distinct().collect()))

"""Near copies against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import odd_sketches
from starmart.llm.odd_sketches import near_copies

WORDS = [f"{a}{b}" for a in "stone river light paper cloud north".split() for b in ("", "s", "ing", "ed")]


def invented(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(size)]


def edited(words: list[str], seed: int, edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    bases = [invented(i, 60 + 40 * i) for i in range(6)]
    rows = [(i, edited(bases[i % 6], i, i % 5)) for i in range(90)]
    # a crowd of near copies, most of them linked only over others
    rows += [(100 + i, edited(bases[5], 200 + i, 3)) for i in range(80)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "ONE"), (205, "two words"), (206, " ".join(invented(9, 30_000)))]
    return rows + [(207, rows[0][1]), (207, rows[0][1]), (None, rows[1][1]), (None, "alone here"), (None, None), (208, rows[1][1].upper())]


def groups(rows: list[tuple], percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            old, new = label[b], label[a]
            label = [new if x == old else x for x in label]
    named = {x: min((k for (k, _), y in zip(rows, label) if y == x and k is not None), default=None) for x in set(label)}
    return [(k, len(s), named[x]) for (k, _), s, x in zip(rows, sets, label)]


@pytest.mark.parametrize("bounds", [{}, {"crowd": 5, "block_sets": 7}, {"block_shingles": 500}])
def test_groups_equal_those_of_all_pairs(spark, texts, bounds):
    docs = spark.createDataFrame([(k, t, "a", "b") for k, t in texts], "doc_id long, text string, name string, n string").repartition(5)
    got = [tuple(r) for r in near_copies(docs, **bounds).collect()]
    assert sorted(got, key=str) == sorted(groups(texts, 85), key=str)


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_tell_likeness():
    rng = np.random.default_rng(3)
    most = odd_sketches.farthest(0.85)
    for similarity, passes in ((0.85, 1.0), (0.95, 1.0), (0.3, 0.0)):
        near = 0
        for _ in range(200):
            common = round(400 * similarity)
            values = rng.integers(0, 2**64, 400, dtype=np.uint64)
            a, b = values[: (400 + common) // 2], np.append(values[:common], values[(400 + common) // 2:])
            one, two = (np.frombuffer(odd_sketches.odd_sketch(odd_sketches.samples(s)), np.uint8) for s in (a, b))
            near += np.bitwise_count(one ^ two).sum() <= most
        assert near / 200 == pytest.approx(passes, abs=0.02)

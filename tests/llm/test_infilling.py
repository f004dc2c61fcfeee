"""Texts rearranged for filling in their middle, against a plain version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.infilling import boundaries, infill_texts, original_text

TOKENS = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


@pytest.mark.parametrize(
    "text",
    ["", "a", "word", "two words", " " * 70_000, "x" * 70_000 + " y" * 40_000 + "é😀" * 500, "ab, " * 30_000,
     "".join(random.Random(4).choices("abc ,é", k=150_000))],
)
def test_every_boundary_is_found(text):
    expected = np.cumsum([0] + [len(token) for token in TOKENS.findall(text)])
    found = boundaries(text)
    assert found.size == len(expected)
    picks = {0, len(expected) - 1, *random.Random(5).choices(range(len(expected)), k=300)}
    assert all(found.select(k) == expected[k] for k in picks)


def rearranged(key, text):
    text = text or ""
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(tokens), "plain", text
    if d % 100 < 20:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = ["", None, "One", "a <P> marker", "<<S", "P>M>", "two\nlines, naïve 😀 text", "x" * 100_000, "so it goes <"]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts * 12)] + [(None, "no key here", None, None), (5, "same key", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string, n string")
    found = infill_texts(docs).select(
        "row.*", F.col("infill").alias("made"), original_text(F.col("infill.form"), F.col("infill.output")).alias("restored")
    )
    got = found.collect()
    assert {r["made"]["form"] for r in got} == {"plain", "psm", "spm"}
    assert sorted(map(str, ((r["doc_id"], r["text"], r[2], r[3]) for r in got))) == sorted(map(str, rows))
    for r in got:
        assert (r["made"]["n"], r["made"]["form"], r["made"]["output"]) == rearranged(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")
    assert infill_texts(docs.limit(0)).count() == 0

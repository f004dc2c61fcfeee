"""The delivery loads against a plain-Python reader and validator over every
delivered file of the test tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from test_delivery import reference_records

LAYOUT = {
    "movie.csv": ("films", [("id", "t", 10, True), ("title", "t", 200, False), ("year", "i", 0, False),
                            ("date_published", "d", 0, False), ("duration", "i", 0, False), ("country", "t", 250, False),
                            ("worldwide_gross_income", "t", 30, False), ("languages", "t", 200, False),
                            ("production_company", "t", 200, False)], False),
    "names.csv": ("people", [("id", "t", 10, True), ("name", "t", 100, True), ("height", "i", 0, False),
                             ("date_of_birth", "d", 0, False), ("known_for_movies", "t", 100, False)], True),
    "ratings.csv": ("film_ratings", [("movie_id", "t", 10, True), ("avg_rating", "r", 0, False),
                                     ("total_votes", "i", 0, False), ("median_rating", "i", 0, False)], False),
    "genre.csv": ("film_genres", [("movie_id", "t", 10, True), ("genre", "t", 50, True)], False),
    "director_mapping.csv": ("director_credits", [("movie_id", "t", 10, True), ("name_id", "t", 10, True)], False),
    "role_mapping.csv": ("cast_credits", [("movie_id", "t", 10, True), ("name_id", "t", 10, True), ("category", "t", 10, True)], False),
}


def convert(kind, v):
    if v is None:
        return True, None
    if kind == "i":
        if not re.fullmatch(r"[+-]?[0-9]+", v) or not -(2**63) <= int(v) < 2**63:
            return False, None
        return True, int(v)
    if kind == "d":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False, None
        try:
            return True, dt.date.fromisoformat(v)
        except ValueError:
            return False, None
    if kind == "r":
        if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
            return False, None
        r = Decimal(v).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        return (True, r) if abs(r) <= Decimal("99.9") else (False, None)
    return True, v


def expected(files: dict[str, str], kind: str):
    _, cols, null_tokens = LAYOUT[kind]
    accepted, rejected = [], 0
    for name, text in files.items():
        if not name.endswith("/" + kind):
            continue
        for line_no, fields in reference_records(text):
            if line_no == 1:
                continue
            if fields is None or len(fields) != len(cols):
                rejected += 1
                continue
            if null_tokens:
                fields = [None if f in ("NULL", "") else f for f in fields]
            row, ok = [], True
            for (col, k, n, req), v in zip(cols, fields):
                if req and v is None:
                    ok = False
                if k == "t" and v is not None and len(v) > n:
                    ok = False
                good, value = convert(k, v)
                ok = ok and good
                row.append(value)
            if ok:
                accepted.append(tuple(row))
            else:
                rejected += 1
    return accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_loads_match_plain_reader(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(data_dir, "source_lines.parquet")).to_pylist()
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    files = {f: "\n".join(line for _, line in sorted(rows)) for f, rows in by_file.items()}
    summary = {r["file_name"]: r for r in jobs.delivery_load_summary(spark, data_dir).collect()}
    for kind in LAYOUT:
        want, want_rejected = expected(files, kind)
        got = [tuple(r) for r in jobs.load_delivery_file(spark, data_dir, kind).collect()]
        assert Counter(got) == Counter(want), kind
        rejected = sum(r["rejected"] for f, r in summary.items() if f.endswith("/" + kind))
        assert rejected == want_rejected, kind

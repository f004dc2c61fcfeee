"""Delivered files on disk become numbered lines that the loaders accept."""

from __future__ import annotations

import os

from starmart.plans import loads as ld
from starmart.sources.stage import file_lines
from starmart.sources.store import TableStore
from starmart.sources.tables import SCHEMAS


def test_file_lines_number_every_line(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "stage")
    os.makedirs(os.path.join(folder, "delivery_001"))
    # made-up delivery files; one large enough to span several read blocks
    genre = ["movie_id,genre"] + [f"mv{k:08d},{'Drama' if k % 3 else 'Comedy'}" for k in range(60_000)]
    movie = ["id,title,year,date_published,duration,country,worldwide_gross_income,languages,production_company",
             'mv00000001,"Two', 'Lines",2019,,95,USA,,English,X']
    for name, lines in (("genre.csv", genre), ("movie.csv", movie)):
        with open(os.path.join(folder, "delivery_001", name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = file_lines(spark, folder)
        rows = {(r["file_name"], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("delivery_001/genre.csv", i + 1): l for i, l in enumerate(genre)}
    want.update({("delivery_001/movie.csv", i + 1): l for i, l in enumerate(movie)})
    assert rows == want
    parsed = ld.parse_kind(got, "movie.csv").collect()
    assert len(parsed) == 1 and parsed[0]["ok"] and parsed[0]["title"] == "Two\nLines"


def test_create_empty_table(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "mart"), "empty_mart_test")
    df = store.create_empty("films", SCHEMAS["films"])
    assert df.count() == 0 and df.schema == SCHEMAS["films"]


def test_create_table_as_refuses_existing(spark, scratch_dir):
    import pytest

    store = TableStore(spark, os.path.join(scratch_dir, "cta"), "cta_mart_test")
    df = spark.createDataFrame([(1,)], "x long")
    assert store.create_table_as("t", df).count() == 1
    with pytest.raises(Exception):
        store.create_table_as("t", df)
    store.drop(["t"])
    assert not spark.catalog.tableExists("cta_mart_test.t")

"""Records with stray quotes, line feeds and very many fields; all rows are
made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.money import parse_usd
from starmart.plans.loads import delivery_records, parse_kind

SCHEMA = "file_name string, line_no long, line string"


def accepted(spark, lines: list[str], kind: str = "genre.csv", folder: str = "in/"):
    rows = [(f"{folder}{kind}", i + 1, line) for i, line in enumerate(lines)]
    return parse_kind(spark.createDataFrame(rows, SCHEMA), kind).orderBy("line_no").collect()


def test_a_stray_quote_spoils_only_its_record(spark):
    lines = ['movie_id,"genre', 'mv1,Dra"ma', "mv2,Drama", 'mv3,"two', 'lines"', 'mv4,"a ""b"""', 'mv5,"x"y', "mv6,Comedy"]
    found = accepted(spark, lines)
    assert [(r["line_no"], r["ok"], r["genre"]) for r in found] == [
        (2, False, None), (3, True, "Drama"), (4, True, "two\nlines"), (6, True, 'a "b"'), (7, False, None), (8, True, "Comedy")
    ]


def test_very_many_fields_are_rejected(spark):
    found = accepted(spark, ["movie_id,genre", "," * 50_000, "mv1,Drama"])
    assert [r["ok"] for r in found] == [False, True]


def test_numbers_end_where_their_text_ends(spark):
    header = "movie_id,avg_rating,total_votes,median_rating"
    found = accepted(spark, [header, 'mv1,7.5,"5', '",7', "mv2,7.2499999999999999999999999,5,7"], "ratings.csv")
    assert [r["reason"] for r in found] == ["total_votes:not_integer", None]
    assert found[1]["avg_rating"] == Decimal("7.2")


def test_signed_ratings_round_away_from_zero(spark):
    found = accepted(spark, ["header", "mv1,-7.25,5,7", "mv2,+7.25,5,7", "mv3,-99.95,5,7"], "ratings.csv")
    assert [r["avg_rating"] for r in found if r["ok"]] == [Decimal("-7.3"), Decimal("7.3")]
    assert found[2]["reason"] == "avg_rating:out_of_range"


def test_kind_needs_a_folder(spark):
    lines = spark.createDataFrame([("genre.csv", 2, "mv1,Drama"), ("a/genre.csv", 2, "mv1,Drama")], SCHEMA)
    assert {r["file_name"]: r["kind"] for r in delivery_records(lines).collect()} == {"genre.csv": None, "a/genre.csv": "genre.csv"}


def test_dollars_round_once(spark):
    texts = ["$ 0.49999999999999", "$ 0.5", "$ 12", "$ 7\n"]
    found = spark.createDataFrame([(t,) for t in texts], "gross string").coalesce(1).select(parse_usd(F.col("gross"))).collect()
    assert [r[0] for r in found] == [0, 1, 12, None]

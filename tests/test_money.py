"""Currencies of gross texts."""

from __future__ import annotations

from starmart.functions.money import currency_prefix


def test_currencies_are_letters_of_any_script(spark):
    want = {
        "Kč 100": "Kč", "INR 5": "INR", "$ 7": "$", "$7": "$", "руб 1": "руб", "€ 3": "other", "R2 9": "other",
        " 4": "other", "INR\n 5": "other", "NULL": None, "": None,
    }
    rows = spark.createDataFrame([(text,) for text in want], "gross string")
    assert {r[0]: r[1] for r in rows.select("gross", currency_prefix("gross")).collect()} == want

"""Feed jobs over datasets that grow, with rows arriving far out of order; all
rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.sources.tables import FILM_RATINGS, RATING_UPDATES


def snapshot(number: int, film: str, day: int, votes: int = 10) -> tuple:
    at = datetime(2024, 1, 1) + timedelta(days=day)
    return (number, film, Decimal("7.0"), votes, 7, at, at + timedelta(hours=1))


@pytest.fixture()
def feed(spark, tmp_path):
    path = f"{tmp_path}/rating_updates.parquet"

    def deliver(rows: list[tuple]) -> str:
        spark.createDataFrame(rows, RATING_UPDATES).coalesce(1).write.mode("append").parquet(path)
        return str(tmp_path)

    return deliver


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.stream_daily_rating_activity, 4),
        (jobs.stream_late_arrivals, 4),
        (jobs.stream_hot_film_sessions, 4),
        (jobs.stream_latest_ratings, 2),
    ],
)
def test_older_arrivals_count_and_repeats_do_not(spark, feed, job, expected):
    newest = [snapshot(3, "mv1", 200), snapshot(4, "mv2", 201)]
    folder = feed(newest)
    assert job(spark, folder).count() == 2
    feed([snapshot(1, "mv1", 3), snapshot(2, "mv2", 90), newest[0]])
    found = job(spark, folder)
    assert found.count() == expected
    for column in {"snapshots", "arrived"} & set(found.columns):
        assert found.agg({column: "sum"}).first()[0] == 4
    if job is jobs.stream_latest_ratings:
        assert {r["update_id"] for r in found.collect()} == {3, 4}


def test_ratings_upsert_takes_up_changed_input(spark, feed, tmp_path):
    folder = feed([snapshot(1, "mv1", 5, votes=99)])
    ratings = f"{tmp_path}/film_ratings.parquet"
    row = lambda film: (film, Decimal("5.0"), 1, 5)
    spark.createDataFrame([row("mv1"), row("mv2")], FILM_RATINGS).write.parquet(ratings)
    assert {r["movie_id"]: r["total_votes"] for r in jobs.ratings_upsert(spark, folder).collect()} == {"mv1": 99, "mv2": 1}
    spark.createDataFrame([row("mv3")], FILM_RATINGS).write.mode("append").parquet(ratings)
    assert {r["movie_id"] for r in jobs.ratings_upsert(spark, folder).collect()} == {"mv1", "mv2", "mv3"}

"""Estimates against exact counts on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import estimates as est
from starmart.sources.tables import Sources


def test_films_per_director_error_bounds(spark, sf_mid):
    src = Sources(spark, sf_mid)
    exact = src.director_credits.groupBy(F.col("name_id").alias("director_id")).agg(F.count_distinct("movie_id").alias("exact"))
    rows = est.approx_films_per_director(src.director_credits).join(exact, "director_id", "full_outer").collect()
    assert all(r["films_estimate"] is not None and r["exact"] is not None for r in rows)
    small = [r for r in rows if r["exact"] <= 10]
    assert all(r["films_estimate"] == r["exact"] for r in small)
    errs = [abs(r["films_estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errs) <= 0.2
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_busiest_feed_films_guarantees(spark, sf_mid):
    feed = Sources(spark, sf_mid).rating_updates
    exact = feed.dropDuplicates(["update_id"]).groupBy("movie_id").agg(F.count("*").alias("c"))
    n = feed.select("update_id").distinct().count()
    got = {r["movie_id"]: r["snapshot_estimate"] for r in est.approx_busiest_feed_films(feed).collect()}
    counts = {r["movie_id"]: r["c"] for r in exact.collect()}
    for film, c in counts.items():
        if c >= 0.001 * n:
            assert film in got
        if c < 0.0005 * n:
            assert film not in got
    for film, e in got.items():
        assert abs(e - counts[film]) <= 0.0005 * n
    top = max(counts, key=counts.get)
    assert top in got


def test_duration_quantile_ranks(spark, sf_mid):
    src = Sources(spark, sf_mid)
    q = {r["genre"]: r for r in est.approx_duration_quantiles(src.films, src.film_genres).collect()}
    values = (
        src.films.where("duration IS NOT NULL").select(F.col("id").alias("movie_id"), "duration").distinct()
        .join(src.film_genres.select("movie_id", "genre").distinct(), "movie_id")
        .groupBy("genre").agg(F.sort_array(F.collect_list("duration")).alias("v"))
    ).collect()
    import math

    for r in values:
        v = r["v"]
        n = len(v)
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * n)
            got = q[r["genre"]][col]
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_daily_active_films_error(spark, sf_mid):
    feed = Sources(spark, sf_mid).rating_updates
    from starmart.functions.dates import utc_day

    exact = feed.groupBy(utc_day("updated_at").alias("day")).agg(F.count_distinct("movie_id").alias("e"), F.count_distinct("update_id").alias("s"))
    rows = est.approx_daily_active_films(feed).join(exact, "day").collect()
    errs = [abs(r["films_estimate"] - r["e"]) / r["e"] for r in rows]
    assert all(r["snapshots"] == r["s"] for r in rows)
    assert max(errs) <= 0.10 and sum(e <= 0.03 for e in errs) >= 0.95 * len(errs)

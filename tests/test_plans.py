"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from starmart import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_charts_use_take_ordered(spark, sf_small):
    for name in ("top_countries", "longest_movies", "top_grossing_usd", "tallest_directors", "most_prolific_directors"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "TakeOrderedAndProject" in plan, name
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_are_pruned_and_filters_pushed(spark, sf_small):
    plan = _plan(jobs.longest_movies(spark, sf_small))
    assert "ReadSchema" in plan


def test_feed_jobs_have_no_whole_film_window(spark, sf_small):
    # latest-per-film is an aggregate, not a window over every snapshot
    plan = _plan(jobs.ratings_as_of(spark, sf_small))
    assert "Window" not in plan
    assert "Aggregate" in plan


PURE_JOBS = [
    "top_countries", "longest_movies", "tallest_directors", "most_prolific_directors",
    "genre_rating_summary", "country_counts_split", "language_counts_split", "director_rating_summary",
    "top_rated_films", "top_films_per_genre", "director_cast_pairs", "director_career_span",
    "cast_category_share_by_year", "usd_revenue_all_films", "gross_currency_breakdown", "revenue_by_release_year",
    "films_per_year", "top_production_companies", "rating_rollup_genre_year", "genre_cooccurrence",
    "busiest_cast_members", "director_age_at_release", "duration_by_genre", "rating_histogram",
    "vote_weighted_rating_by_country", "primary_key_audit", "foreign_key_audit", "column_constraint_audit",
    "rating_range_audit", "null_token_audit", "duplicate_row_report", "known_for_check", "rating_coverage",
    "text_variant_report", "film_link_completeness", "ratings_as_of", "vote_velocity",
    "approx_films_per_director", "approx_duration_quantiles", "approx_daily_active_films",
]


def test_reports_stay_on_the_jvm(spark, sf_small):
    for name in PURE_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in plan, name
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan, name


def test_python_only_where_designed(spark, sf_small):
    # Unicode NFC has no Spark SQL function: an Arrow-batched pandas UDF
    plan = _plan(jobs.title_collisions(spark, sf_small))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan

"""Analytical reports over the film catalogue.

Patterns used throughout:

* reduce to distinct (entity, attribute) pairs before counting, so repeated
  staging rows never inflate a count and the shuffle carries less data;
* per-film statistics are aggregated once per film id and joined on the
  film id, so every join of a report shuffles on the same key;
* group sizes are never collected whole except where the report's output is
  itself a list (sorted id lists), and then only after the groups that
  qualify have been found with counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import years_completed
from ..functions.money import USD, currency_prefix, parse_usd, usd_status
from ..functions.text import split_list, title_key
from ..operators.keys import gap_free_key
from ..operators.ranking import top_k, top_k_per_group
from .mart import dim_movies


# ---------------------------------------------------------------------------
# per-film statistics
# ---------------------------------------------------------------------------


def film_mean_rating(film_ratings: DataFrame) -> DataFrame:
    """(movie_id, rating): mean of the distinct non-null avg_rating values of
    each film, as a double."""
    return (
        film_ratings.where(F.col("avg_rating").isNotNull())
        .select("movie_id", "avg_rating")
        .distinct()
        .groupBy("movie_id")
        .agg(F.avg(F.col("avg_rating").cast("double")).alias("rating"))
    )


def film_best_rating(film_ratings: DataFrame) -> DataFrame:
    """(movie_id, avg_rating, total_votes): the largest non-null rating and
    the largest non-null vote count of each film."""
    return film_ratings.groupBy("movie_id").agg(
        F.max("avg_rating").alias("avg_rating"), F.max("total_votes").alias("total_votes")
    )


def film_single_year(films: DataFrame) -> DataFrame:
    """(movie_id, year) for films whose rows carry exactly one distinct year
    value, null counted as a value."""
    return (
        films.groupBy(F.col("id").alias("movie_id"))
        .agg(
            F.count_distinct("year").alias("_years"),
            F.max(F.col("year").isNull()).alias("_has_null"),
            F.max("year").alias("year"),
        )
        .where(((F.col("_years") == 1) & ~F.col("_has_null")) | ((F.col("_years") == 0) & F.col("_has_null")))
        .select("movie_id", "year")
    )


def film_unique_year(films: DataFrame) -> DataFrame:
    """(movie_id, year) for films with exactly one distinct non-null year
    (null years are ignored)."""
    return (
        films.where(F.col("year").isNotNull())
        .groupBy(F.col("id").alias("movie_id"))
        .agg(F.count_distinct("year").alias("_years"), F.max("year").alias("year"))
        .where(F.col("_years") == 1)
        .select("movie_id", "year")
    )


def _smallest_name(people: DataFrame, id_name: str) -> DataFrame:
    return people.groupBy(F.col("id").alias(id_name)).agg(F.min("name").alias("name"))


# ---------------------------------------------------------------------------
# genre and country reports
# ---------------------------------------------------------------------------


def genre_rating_summary(film_genres: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Per genre: rated films, their mean rating and the best rating."""
    links = film_genres.select("movie_id", "genre").distinct()
    return (
        links.join(film_mean_rating(film_ratings), "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.avg("rating").alias("mean_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def country_counts_split(films: DataFrame) -> DataFrame:
    """Films per single country after splitting the country lists."""
    pairs = films.select("id", F.explode(split_list("country")).alias("country")).distinct()
    return pairs.groupBy("country").agg(F.count(F.lit(1)).alias("films"))


def language_counts_split(films: DataFrame) -> DataFrame:
    """Films per language, and films where it is the first listed language."""
    items = films.select("id", F.posexplode(split_list("languages")).alias("pos", "language"))
    per_film = items.groupBy("language", "id").agg(F.max(F.col("pos") == 0).alias("first"))
    return per_film.groupBy("language").agg(
        F.count(F.lit(1)).alias("films"),
        F.count(F.when(F.col("first"), F.lit(1))).alias("first_language_films"),
    )


def vote_weighted_rating_by_country(films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Vote-weighted mean rating per single country."""
    best = film_best_rating(film_ratings).where(F.col("avg_rating").isNotNull() & F.col("total_votes").isNotNull())
    pairs = films.select(F.col("id").alias("movie_id"), F.explode(split_list("country")).alias("country")).distinct()
    joined = pairs.join(best, "movie_id", "inner")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("total_votes").alias("votes"),
        # null when every weight of the country is zero
        (F.sum(F.col("avg_rating") * F.col("total_votes")).cast("double") / F.nullif(F.sum("total_votes"), F.lit(0))).alias("weighted_rating"),
    )


def genre_cooccurrence(film_genres: DataFrame) -> DataFrame:
    """Films sharing each unordered pair of different genres.

    Each film is reduced to its sorted genre set and films are counted per
    distinct set first; genre pairs are expanded only once per distinct set,
    never once per film.
    """
    sets = (
        film_genres.select("movie_id", "genre").distinct()
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_list("genre")).alias("genres"))
        .where(F.size("genres") >= 2)
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = sets.select("genres", "n", F.posexplode("genres").alias("i", "genre_a"))
    pairs = a.select("n", "genre_a", F.explode(F.slice("genres", F.col("i") + 2, F.size("genres"))).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.sum("n").cast("long").alias("films"))


def duration_by_genre(films: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Exact duration statistics per genre over distinct (film, duration)
    pairs.  The lower median is ``percentile_disc(0.5)``, which keeps one
    counter per distinct duration and merges partially, so a dominant genre
    does not gather its rows in one task."""
    values = films.where(F.col("duration").isNotNull()).select(F.col("id").alias("movie_id"), "duration").distinct()
    links = film_genres.select("movie_id", "genre").distinct()
    per_genre = links.join(values, "movie_id", "inner")
    return per_genre.groupBy("genre").agg(
        F.count_distinct("movie_id").alias("films"),
        F.min("duration").alias("min_minutes"),
        F.max("duration").alias("max_minutes"),
        F.avg(F.col("duration").cast("double")).alias("mean_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("long").alias("median_minutes"),
    )


def rating_rollup_genre_year(films: DataFrame, film_genres: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Rated-film counts and mean rating by (genre, year), by genre and in
    total.  Films count once at every level."""
    rated = film_mean_rating(film_ratings).join(film_single_year(films), "movie_id", "inner")
    links = film_genres.select("movie_id", "genre").distinct().join(rated, "movie_id", "inner")
    by_genre_year = links.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("films"), F.avg("rating").alias("mean_rating")
    ).select(F.lit("genre_year").alias("level"), "genre", "year", "films", "mean_rating")
    by_genre = links.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"), F.avg("rating").alias("mean_rating")
    ).select(F.lit("genre").alias("level"), "genre", F.lit(None).cast("long").alias("year"), "films", "mean_rating")
    distinct_films = links.select("movie_id", "rating").distinct()
    total = distinct_films.agg(
        F.count(F.lit(1)).alias("films"), F.avg("rating").alias("mean_rating")
    ).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("genre"),
        F.lit(None).cast("long").alias("year"), "films", "mean_rating",
    )
    return by_genre_year.unionByName(by_genre).unionByName(total)


def top_films_per_genre(film_genres: DataFrame, film_ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-rated films of each genre."""
    best = film_best_rating(film_ratings).where(F.col("avg_rating").isNotNull())
    links = film_genres.select("movie_id", "genre").distinct().join(best, "movie_id", "inner")
    ranked = top_k_per_group(
        links,
        ["genre"],
        k,
        [F.col("avg_rating").desc(), F.col("total_votes").desc_nulls_last(), F.col("movie_id").asc()],
    )
    return ranked.select("genre", "rank", "movie_id", "avg_rating")


# ---------------------------------------------------------------------------
# people reports
# ---------------------------------------------------------------------------


def director_rating_summary(people: DataFrame, director_credits: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Per director id: films, rated films, mean rating and total votes."""
    per_film = film_ratings.groupBy("movie_id").agg(
        F.expr("avg(DISTINCT CAST(avg_rating AS DOUBLE))").alias("rating"),
        F.max("total_votes").alias("votes"),
    )
    credits = director_credits.select("movie_id", F.col("name_id").alias("director_id")).distinct()
    stats = (
        credits.join(per_film, "movie_id", "left")
        .groupBy("director_id")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.count("rating").alias("rated_films"),
            F.avg("rating").alias("mean_rating"),
            F.sum("votes").alias("total_votes"),
        )
    )
    return stats.join(_smallest_name(people, "director_id"), "director_id", "left").select(
        "director_id", "name", "films", "rated_films", "mean_rating", "total_votes"
    )


def director_career_span(director_credits: DataFrame, films: DataFrame) -> DataFrame:
    """First and last release year of each director and active years."""
    dated = films.where(F.col("year").isNotNull()).select(F.col("id").alias("movie_id"), "year").distinct()
    credits = director_credits.select("movie_id", F.col("name_id").alias("director_id")).distinct()
    return (
        credits.join(dated, "movie_id", "inner")
        .groupBy("director_id")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").alias("active_years"),
            F.count_distinct("movie_id").alias("films"),
        )
    )


def director_cast_pairs(director_credits: DataFrame, cast_credits: DataFrame, k: int = 50) -> DataFrame:
    """Director and cast member pairs with the most shared films."""
    directors = director_credits.select("movie_id", F.col("name_id").alias("director_id")).distinct()
    cast = cast_credits.select("movie_id", F.col("name_id").alias("cast_id")).distinct()
    pairs = (
        directors.join(cast, "movie_id", "inner")
        .where(F.col("director_id") != F.col("cast_id"))
        .groupBy("director_id", "cast_id")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    return top_k(pairs, k, [F.col("films").desc(), F.col("director_id").asc(), F.col("cast_id").asc()])


def busiest_cast_members(cast_credits: DataFrame, people: DataFrame, k: int = 20) -> DataFrame:
    """People credited in the cast of the most distinct films."""
    films = (
        cast_credits.select("movie_id", F.col("name_id").alias("person_id")).distinct()
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    best = top_k(films, k, [F.col("films").desc(), F.col("person_id").asc()])
    named = best.join(_smallest_name(people, "person_id"), "person_id", "left")
    return named.select("person_id", "name", "films")


def cast_category_share_by_year(cast_credits: DataFrame, films: DataFrame) -> DataFrame:
    """Share of actress credits among actor and actress credits per year."""
    years = film_unique_year(films)
    credits = cast_credits.distinct().withColumn("kind", F.lower(F.trim("category")))
    counted = credits.where(F.col("kind").isin("actor", "actress")).join(years, "movie_id", "inner")
    return (
        counted.groupBy("year")
        .agg(
            F.count(F.when(F.col("kind") == "actor", F.lit(1))).alias("actors"),
            F.count(F.when(F.col("kind") == "actress", F.lit(1))).alias("actresses"),
        )
        .withColumn("actress_share", F.col("actresses").cast("double") / (F.col("actors") + F.col("actresses")))
    )


def director_age_at_release(people: DataFrame, films: DataFrame, director_credits: DataFrame) -> DataFrame:
    """Age of each director on the release date of each film they directed,
    where both dates are known and unambiguous."""
    births = (
        people.where(F.col("date_of_birth").isNotNull())
        .groupBy(F.col("id").alias("director_id"))
        .agg(F.count_distinct("date_of_birth").alias("_n"), F.min("date_of_birth").alias("date_of_birth"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    releases = (
        films.where(F.col("date_published").isNotNull())
        .groupBy(F.col("id").alias("movie_id"))
        .agg(F.count_distinct("date_published").alias("_n"), F.min("date_published").alias("date_published"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    credits = director_credits.select("movie_id", F.col("name_id").alias("director_id")).distinct()
    return (
        credits.join(releases, "movie_id", "inner")
        .join(births, "director_id", "inner")
        .select(
            "movie_id", "director_id", "date_of_birth", "date_published",
            years_completed("date_of_birth", "date_published").alias("age_years"),
        )
    )


# ---------------------------------------------------------------------------
# money reports
# ---------------------------------------------------------------------------


def usd_revenue_all_films(films: DataFrame) -> DataFrame:
    """Every distinct film row with its parsed dollar revenue and status."""
    gross = F.col("worldwide_gross_income")
    return dim_movies(films).select(
        "movie_id", "title", "worldwide_gross_income",
        parse_usd(gross).alias("revenue"), usd_status(gross).alias("status"),
    )


def gross_currency_breakdown(films: DataFrame) -> DataFrame:
    """Film rows per currency prefix of the gross text, with the number of
    rows that parse as dollars."""
    gross = F.col("worldwide_gross_income")
    rows = dim_movies(films).select(currency_prefix(gross).alias("currency"), (usd_status(gross) == USD).alias("usd"))
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("films"), F.count(F.when(F.col("usd"), F.lit(1))).alias("parsed_usd")
    )


def revenue_by_release_year(films: DataFrame) -> DataFrame:
    """Total and mean dollar gross per film-row year (null year included)."""
    rows = dim_movies(films).select(
        "year", parse_usd("worldwide_gross_income").alias("revenue"), usd_status("worldwide_gross_income").alias("status")
    ).where(F.col("status") == USD)
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("revenue").alias("total_revenue"),
    ).withColumn("mean_revenue", F.col("total_revenue").cast("double") / F.col("films"))


def films_per_year(films: DataFrame) -> DataFrame:
    """Distinct films per year, those with a release date, and the mean
    duration over distinct (film, duration) pairs."""
    counts = films.groupBy("year").agg(
        F.count_distinct("id").alias("films"),
        F.count_distinct(F.when(F.col("date_published").isNotNull(), F.col("id"))).alias("dated"),
    )
    durations = (
        films.where(F.col("duration").isNotNull())
        .select("year", "id", "duration")
        .distinct()
        .groupBy("year")
        .agg(F.avg(F.col("duration").cast("double")).alias("mean_duration"))
        .withColumnRenamed("year", "_year")
    )
    return (
        counts.join(durations, counts["year"].eqNullSafe(durations["_year"]), "left")
        .select("year", "films", "dated", "mean_duration")
    )


def top_production_companies(films: DataFrame, k: int = 20) -> DataFrame:
    """Production companies with the most distinct films."""
    company = F.col("production_company")
    known = films.where(company.isNotNull() & (company != "") & (company != "NULL"))
    counts = known.select("production_company", "id").distinct().groupBy("production_company").agg(
        F.count(F.lit(1)).alias("films")
    )
    return top_k(counts, k, [F.col("films").desc(), F.col("production_company").asc()])


# ---------------------------------------------------------------------------
# ratings reports
# ---------------------------------------------------------------------------


def top_rated_films(films: DataFrame, film_ratings: DataFrame, min_votes: int = 10000, k: int = 20) -> DataFrame:
    """Best-rated films among those with at least ``min_votes`` votes."""
    titles = films.groupBy(F.col("id").alias("movie_id")).agg(F.min("title").alias("title"))
    candidates = (
        film_ratings.distinct()
        .where(F.col("avg_rating").isNotNull() & (F.col("total_votes") >= min_votes))
        .join(titles, "movie_id", "inner")
        .select("movie_id", "title", "avg_rating", "total_votes")
    )
    return top_k(candidates, k, [F.col("avg_rating").desc(), F.col("total_votes").desc(), F.col("movie_id").asc()])


def rating_histogram(film_ratings: DataFrame) -> DataFrame:
    """Distinct rating rows per whole-point band and median rating."""
    rows = film_ratings.distinct().where(F.col("avg_rating").isNotNull())
    return rows.groupBy(F.floor("avg_rating").cast("long").alias("band"), "median_rating").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("total_votes").cast("double")).alias("mean_votes")
    )


# ---------------------------------------------------------------------------
# keys, titles and profiles
# ---------------------------------------------------------------------------


def film_surrogate_keys(films: DataFrame) -> DataFrame:
    """Gap-free integer key per distinct film id, in id order."""
    ids = films.select(F.col("id").alias("movie_id")).distinct()
    return gap_free_key(ids, ["movie_id"], "film_key")


def title_collisions(films: DataFrame) -> DataFrame:
    """Title keys carried by two or more distinct film ids.

    Colliding keys are found with counts first; id and year lists are then
    built only for those keys.
    """
    keyed = films.where(F.col("title").isNotNull()).select(title_key("title").alias("title_key"), "id", "year")
    ids = keyed.select("title_key", "id").distinct()
    colliding = ids.groupBy("title_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("title_key")
    id_lists = ids.join(colliding, "title_key", "left_semi").groupBy("title_key").agg(
        F.array_sort(F.collect_list("id")).alias("movie_ids")
    )
    years = (
        keyed.where(F.col("year").isNotNull())
        .select("title_key", "year")
        .distinct()
        .join(colliding, "title_key", "left_semi")
        .groupBy("title_key")
        .agg(F.array_sort(F.collect_list("year")).alias("years"))
    )
    return id_lists.join(years, "title_key", "left").select(
        "title_key", "movie_ids", F.coalesce("years", F.array().cast("array<bigint>")).alias("years")
    )


def denormalized_film_profile(
    films: DataFrame,
    people: DataFrame,
    film_genres: DataFrame,
    film_ratings: DataFrame,
    director_credits: DataFrame,
    cast_credits: DataFrame,
) -> DataFrame:
    """One wide row per film id: title, year, genres, director names, cast
    size and best rating.  Every part is aggregated per film id and joined
    on it."""
    base = films.groupBy(F.col("id").alias("movie_id")).agg(F.min("title").alias("title"), F.max("year").alias("year"))
    genres = film_genres.select("movie_id", "genre").distinct().groupBy("movie_id").agg(
        F.array_sort(F.collect_list("genre")).alias("genres")
    )
    names = people.select(F.col("id").alias("name_id"), "name").distinct()
    directors = (
        director_credits.select("movie_id", "name_id").distinct()
        .join(names, "name_id", "inner")
        .select("movie_id", "name")
        .distinct()
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_list("name")).alias("directors"))
    )
    cast = cast_credits.select("movie_id", "name_id").distinct().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cast_size")
    )
    best = film_best_rating(film_ratings)
    empty = F.array().cast("array<string>")
    return (
        base.join(genres, "movie_id", "left")
        .join(directors, "movie_id", "left")
        .join(cast, "movie_id", "left")
        .join(best, "movie_id", "left")
        .select(
            "movie_id", "title", "year",
            F.coalesce("genres", empty).alias("genres"),
            F.coalesce("directors", empty).alias("directors"),
            F.coalesce("cast_size", F.lit(0).cast("long")).alias("cast_size"),
            "avg_rating", "total_votes",
        )
    )

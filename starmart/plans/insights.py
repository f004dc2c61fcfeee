"""Reports on how genres, directors and ratings develop.

Films and people are told apart by id and every film counts once, however
often its rows are repeated.  Counts are taken per key before joins, and the
lines through yearly shares need no row for a year without films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def film_scores(film_ratings: DataFrame) -> DataFrame:
    """(movie_id, score): the mean of a film's distinct ratings on the
    scale from 1 to 10; ratings off the scale are ignored."""
    rated = film_ratings.where(F.col("avg_rating").between(1, 10)).select("movie_id", "avg_rating").distinct()
    return rated.groupBy("movie_id").agg(F.avg(F.col("avg_rating").cast("double")).alias("score"))


def _only(name: str) -> Column:
    """The single distinct non-null value of a group, else null."""
    return F.when(F.min(name) == F.max(name), F.min(name))


def director_genre_profile(
    films: DataFrame, people: DataFrame, film_genres: DataFrame, film_ratings: DataFrame, director_credits: DataFrame
) -> DataFrame:
    """Per director and genre, the director's catalogued and rated films in
    that genre and their share of all of these films."""
    directed = (
        director_credits.select("movie_id", F.col("name_id").alias("director_id")).distinct()
        .join(people.select(F.col("id").alias("director_id")), "director_id", "left_semi")
        .join(films.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
        .join(film_ratings.select("movie_id"), "movie_id", "left_semi")
    )
    totals = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("total"))
    genres = film_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    per_genre = directed.join(genres, "movie_id").groupBy("director_id", "genre").agg(F.count(F.lit(1)).alias("films"))
    return per_genre.join(totals, "director_id").select(
        "director_id", "genre", "films", (F.col("films") / F.col("total")).alias("share")
    )


def genre_trends(films: DataFrame, film_genres: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Per genre: its films, the yearly change of its share among all films
    of a year, and the yearly change of its films' ratings.

    Films with several years or without a genre are left out.  Both changes
    are slopes of least-squares lines, null with fewer than two years.  As a
    year without films of the genre has share 0, it adds nothing to the sum of
    (year - mean year) * share, so only the years with films are visited.
    """
    dated = films.groupBy(F.col("id").alias("movie_id")).agg(_only("year").cast("double").alias("year")).where("year IS NOT NULL")
    genres = film_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    linked = genres.join(dated, "movie_id").join(film_scores(film_ratings), "movie_id", "left")
    per_year = dated.join(genres, "movie_id", "left_semi").groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    # one row per calendar year, so a single task may hold them all
    years = Window.partitionBy(F.lit(0))
    axis = per_year.select("year", "total", (F.col("year") - F.avg("year").over(years)).alias("off"))
    axis = axis.select("*", F.sum(F.col("off") * F.col("off")).over(years).alias("spread"))

    shares = linked.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("n")).join(axis, "year")
    share_trends = shares.groupBy("genre").agg(
        F.sum("n").alias("films"),
        F.try_divide(F.sum(F.col("n") / F.col("total") * F.col("off")), F.max("spread")).alias("share_trend"),
    )
    rated_year = F.when(F.col("score").isNotNull(), F.col("year"))
    rating_trends = linked.groupBy("genre").agg(
        F.when(F.min(rated_year) < F.max(rated_year), F.regr_slope("score", "year")).alias("rating_trend")
    )
    return share_trends.join(rating_trends, "genre").select("genre", "films", "share_trend", "rating_trend")


def director_success_traits(
    people: DataFrame, director_credits: DataFrame, film_ratings: DataFrame, film_genres: DataFrame
) -> DataFrame:
    """How strongly traits of directors go with the mean rating of their
    films: per trait, the directors that have it and the correlation.

    A height or birth year counts only where a person has a single one.  The
    correlation is null where either side does not vary.
    """
    credits = director_credits.select("name_id", "movie_id").distinct()
    success = credits.join(film_scores(film_ratings), "movie_id", "left").groupBy("name_id").agg(
        F.avg("score").alias("success"), F.count(F.lit(1)).alias("films")
    ).where("success IS NOT NULL")
    genres = (
        credits.join(film_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct(), "movie_id")
        .select("name_id", "genre").distinct()
        .groupBy("name_id").agg(F.count(F.lit(1)).alias("genres"))
    )
    known = people.groupBy(F.col("id").alias("name_id")).agg(
        _only("height").alias("height"), F.year(_only("date_of_birth")).alias("birth_year")
    )
    directors = success.join(genres, "name_id", "left").join(known, "name_id", "left").withColumn(
        "genres", F.coalesce("genres", F.lit(0))
    )
    traits = ["height", "birth_year", "films", "genres"]
    tall = directors.select(
        "success", F.explode(F.create_map(*[x for t in traits for x in (F.lit(t), F.col(t).cast("double"))])).alias("trait", "value")
    )
    have = F.col("value").isNotNull()
    with_trait = F.when(have, F.col("success"))
    varies = (F.min("value") < F.max("value")) & (F.min(with_trait) < F.max(with_trait))
    # r = slope of one on the other, scaled by their deviations
    scaled = F.regr_slope("success", "value") * F.stddev_pop("value")
    found = tall.groupBy("trait").agg(
        F.count("value").alias("directors"),
        F.when(varies, F.try_divide(scaled, F.stddev_pop(with_trait))).alias("correlation"),
    )
    names = people.sparkSession.createDataFrame([(t,) for t in traits], "trait string")
    return names.join(found, "trait", "left").select(
        "trait", F.coalesce("directors", F.lit(0).cast("long")).alias("directors"), "correlation"
    )


def monthly_rating_history(snapshots: DataFrame, last_month: Column) -> DataFrame:
    """Per film and month, from its first snapshot to ``last_month`` without
    gaps: the values of its latest snapshot by then and the month's number of
    snapshots.  ``snapshots`` holds every snapshot once, with its ``month``.

    A film's months are reduced to one row each before they are put in
    order, so a film with very many snapshots does not burden a single task.
    """
    values = ["avg_rating", "total_votes", "median_rating"]
    newest = F.max_by(F.struct(*values), F.struct("updated_at", "update_id"))
    months = snapshots.groupBy("movie_id", "month").agg(newest.alias("latest"), F.count(F.lit(1)).alias("n"))
    following = F.lead("month").over(Window.partitionBy("movie_id").orderBy("month"))
    spans = months.select("*", F.coalesce(F.add_months(following, -1), last_month).alias("until"))
    filled = spans.select(
        "movie_id", "latest", "n", F.col("month").alias("from"),
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return filled.select(
        "movie_id", "month", *[F.col("latest")[v].alias(v) for v in values],
        F.when(F.col("month") == F.col("from"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("snapshots"),
    )

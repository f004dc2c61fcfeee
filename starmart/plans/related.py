"""Films related through the people they share.

Two films are compared where they share a person.  That would pair all films
of a person with each other, so people with very many films are treated apart:
films with the same busy people and the same genres form a class, all members
of which are equally close to any film as far as busy people go.  Classes are
compared instead of films, and only the first members of each can be among the
closest.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..runtime import checkpointed


def _common(a: str, b: str):
    return F.size(F.array_intersect(a, b)).cast("long")


def related_films(
    films: DataFrame,
    film_genres: DataFrame,
    credits: list[DataFrame],
    k: int = 5,
    busy: int = 1000,
    pairs_per_task: int = 500_000,
) -> DataFrame:
    """For each film the ``k`` others that share most people with it, then most
    genres, then by id: movie_id, rank, related_id, shared_people and
    shared_genres.  ``credits`` link films to people (movie_id, name_id);
    someone linked twice counts once.  People with more than ``busy`` films are
    compared by classes.  The more pairs of films there are to compare, the more
    tasks share them, each about ``pairs_per_task``.
    """
    ids = films.select(F.col("id").alias("movie_id")).distinct()
    linked = credits[0].select("movie_id", "name_id")
    for more in credits[1:]:
        linked = linked.unionByName(more.select("movie_id", "name_id"))
    linked = checkpointed(linked.distinct().join(ids, "movie_id", "left_semi"))
    counts = checkpointed(linked.groupBy("name_id").count())
    crowded = checkpointed(counts.where(F.col("count") > busy).select("name_id"))
    compared = counts.where(F.col("count") <= busy).agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    tasks = max(int(films.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-compared // pairs_per_task))
    nobody = F.array().cast("array<string>")
    known = linked.join(crowded, "name_id").groupBy("movie_id").agg(F.array_sort(F.collect_set("name_id")).alias("people"))
    genres = film_genres.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    traits = checkpointed(
        linked.select("movie_id").distinct().join(known, "movie_id", "left").join(genres, "movie_id", "left")
        .select("movie_id", F.coalesce("people", nobody).alias("people"), F.coalesce("genres", nobody).alias("genres"))
    )
    one = traits.select("movie_id", F.col("people").alias("own_people"), F.col("genres").alias("own_genres"))
    other = traits.withColumnRenamed("movie_id", "related_id")
    closeness = [F.desc("shared_people"), F.desc("shared_genres"), F.asc("related_id")]

    others = linked.join(crowded, "name_id", "left_anti").repartition(tasks, "name_id")
    pairs = others.join(others.withColumnRenamed("movie_id", "related_id"), "name_id").where(F.col("movie_id") != F.col("related_id"))
    shared = pairs.select("movie_id", "related_id").repartition(tasks, "related_id").groupBy("movie_id", "related_id").agg(
        F.count(F.lit(1)).alias("shared")
    )
    direct = shared.join(other, "related_id").repartition(tasks, "movie_id").join(one, "movie_id").select(
        "movie_id", "related_id", (F.col("shared") + _common("own_people", "people")).alias("shared_people"),
        _common("own_genres", "genres").alias("shared_genres"),
    )

    # one more than asked for, as a film may be among its own class's first
    firsts = top_k_per_group(traits.where(F.size("people") > 0), ["people", "genres"], k + 1, [F.asc("movie_id")])
    classes = checkpointed(firsts.groupBy("people", "genres").agg(F.collect_list("movie_id").alias("firsts")))
    by_person = classes.select("*", F.explode("people").alias("name_id"))
    own = by_person.select("name_id", F.col("people").alias("own_people"), F.col("genres").alias("own_genres"))
    met = own.join(by_person, "name_id").drop("name_id").distinct()
    closest = top_k_per_group(
        met.select("own_people", "own_genres", F.explode("firsts").alias("related_id"),
                   _common("own_people", "people").alias("shared_people"), _common("own_genres", "genres").alias("shared_genres")),
        ["own_people", "own_genres"], k + 1, closeness,
    )
    through_busy = one.join(closest, ["own_people", "own_genres"]).where(F.col("movie_id") != F.col("related_id"))

    both = direct.unionByName(through_busy.select(*direct.columns))
    # films that share other people as well are counted in full by ``direct``
    whole = both.repartition(tasks, "movie_id").groupBy("movie_id", "related_id").agg(
        F.max("shared_people").alias("shared_people"), F.max("shared_genres").alias("shared_genres")
    )
    return top_k_per_group(whole, ["movie_id"], k, closeness).select("movie_id", "rank", "related_id", "shared_people", "shared_genres")

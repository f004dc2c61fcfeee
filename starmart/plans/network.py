"""The collaboration network: people linked to the films they worked on.

The graph is bipartite -- a person node per credited person id and a film
node per credited film id, one edge per distinct (person, film) credit as
director or cast.  Person-to-person edges are never materialised: a film
with a large cast would otherwise produce every pair of its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import bfs_levels, bipartite_pagerank, connected_components
from ..operators.skew import salted_join
from ..runtime import checkpointed


def credit_links(director_credits: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Distinct (person_id, movie_id) credits as director or cast."""
    return (
        director_credits.select(F.col("name_id").alias("person_id"), "movie_id")
        .unionByName(cast_credits.select(F.col("name_id").alias("person_id"), "movie_id"))
        .distinct()
    )


def _numbered(links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``links`` as edges between numbers, which take less room than ids in
    every later step, and the numbers: edges (a: person, b: film), people
    (person_id, a) and films (movie_id, b).  People have even numbers."""
    links = checkpointed(links)
    number = F.monotonically_increasing_id() * 2
    people = checkpointed(links.select("person_id").distinct().withColumn("a", number))
    films = checkpointed(links.select("movie_id").distinct().withColumn("b", number + 1))
    return checkpointed(links.join(people, "person_id").join(films, "movie_id").select("a", "b")), people, films


def collaboration_components(director_credits: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Per person id: the smallest person id of its connected component and
    the number of people in it."""
    edges, people, _ = _numbered(credit_links(director_credits, cast_credits))
    labels = connected_components(edges).withColumnRenamed("node", "a")
    members = checkpointed(people.join(labels, "a").select("person_id", "root"))
    groups = members.groupBy("root").agg(F.min("person_id").alias("component_id"), F.count(F.lit(1)).alias("size"))
    # one group may hold nearly everybody
    return salted_join(groups, members, "root").select("person_id", "component_id", "size")


def most_prolific_director(director_credits: DataFrame) -> DataFrame:
    """One row: the director id with the most distinct films, ties by the
    smallest id."""
    counts = director_credits.select("name_id", "movie_id").distinct().groupBy("name_id").agg(F.count(F.lit(1)).alias("films"))
    return counts.orderBy(F.col("films").desc(), F.col("name_id").asc()).limit(1).select(F.col("name_id").alias("left"))


def separation_from_top_director(director_credits: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Degrees of separation of every reachable person from the most
    prolific director through shared films."""
    links = credit_links(director_credits, cast_credits).select(
        F.col("person_id").alias("left"), F.col("movie_id").alias("right")
    )
    levels = bfs_levels(links, most_prolific_director(director_credits))
    return levels.select(F.col("left").alias("person_id"), "distance")


def collaboration_rank(director_credits: DataFrame, cast_credits: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of people and films over the credit graph."""
    edges, people, films = _numbered(credit_links(director_credits, cast_credits))
    ranks = bipartite_pagerank(edges.toDF("left", "right"), damping=damping)
    nodes = people.select(F.col("person_id").alias("node_id"), F.lit("person").alias("kind"), F.col("a").alias("node")).unionByName(
        films.select(F.col("movie_id").alias("node_id"), F.lit("film").alias("kind"), F.col("b").alias("node"))
    )
    # people have even numbers and films odd ones
    return nodes.join(ranks, "node").select("node_id", "kind", "rank")

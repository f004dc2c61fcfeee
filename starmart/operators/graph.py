"""Iterative graph algorithms over edge DataFrames.

Every iteration is a few joins and aggregations; between iterations the
working set is checkpointed to the shared folder, which cuts the lineage
(plans stay small) and lets a lost executor be replaced without recomputing
earlier iterations.

* :func:`connected_components` -- alternating large-star / small-star
  rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
  SoCC 2014); converges in a logarithmic number of rounds and never gathers
  a neighbourhood in one place: each round is a min aggregate and a join.
* :func:`bfs_levels` -- frontier expansion on a bipartite graph.
* :func:`pagerank` -- accelerated iteration with damping.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpointed
from .skew import SALT, hot_keys, salt_big_side, salt_small_side, salted_join


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("a", "b") % F.lit(1_000_000_007)), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges stored once as (a, b) with a > b, no self loops."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame, rows_per_task: int) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour, or to
    itself if that is smaller.  In a large component most nodes come to be
    neighbours of one, so its edges are spread over several tasks."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("m", "a").alias("m"))
    return _normalise(salted_join(low, edges, "b", rows_per_task).select("a", F.col("m").alias("b")))


def _small_star(edges: DataFrame, rows_per_task: int) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = salted_join(low, edges, "a", rows_per_task)
    return _normalise(linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")))


def connected_components(edges: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (any comparable type).  Returns
    (node, root) for every node that appears in an edge.
    """
    current = checkpointed(_normalise(edges))
    mark = _fingerprint(current)
    while True:
        nxt = checkpointed(_small_star(_large_star(current, rows_per_task), rows_per_task))
        new_mark = _fingerprint(nxt)
        current = nxt
        if new_mark == mark:
            break
        mark = new_mark
    # converged edges form stars: (member, root) with root < member
    members = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = current.select(F.col("b").alias("node")).distinct().join(members.select("node"), "node", "left_anti")
    return members.unionByName(roots.select("node", F.col("node").alias("root")))


def bfs_levels(links: DataFrame, source: DataFrame, small: int = 500_000) -> DataFrame:
    """Breadth-first levels on a bipartite graph of (left, right) links.

    ``source`` holds the starting left node(s) in column ``left``.  Two left
    nodes are adjacent when they share a right node.  Returns (left,
    distance) for every reachable left node.

    Each level is two joins (frontier -> right nodes -> left nodes, minus
    the left nodes of the last two levels, as neighbours are never further
    apart), each materialised by one checkpoint.  Up to ``small`` nodes are
    broadcast to the links, which are then not shuffled; only the few levels
    that hold much of the graph shuffle them.
    """
    links = checkpointed(links.select("left", "right").distinct())

    def across(nodes: DataFrame, size: int, side: str, other: str) -> DataFrame:
        nodes = F.broadcast(nodes) if size <= small else nodes
        return links.join(nodes, side, "left_semi").select(other).distinct()

    levels = [checkpointed(source.select("left").distinct())]
    size = levels[0].count()
    while size:
        rights = checkpointed(across(levels[-1], size, "left", "right"))
        lefts = across(rights, rights.count(), "right", "left")
        seen = reduce(DataFrame.unionByName, levels[-2:])
        levels.append(checkpointed(lefts.join(seen, "left", "left_anti")))
        size = levels[-1].count()
    return reduce(DataFrame.unionByName, [nodes.withColumn("distance", F.lit(i).cast("long")) for i, nodes in enumerate(levels)])


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, rows_per_task: int = 1_000_000) -> DataFrame:
    """PageRank of an undirected graph given as (a, b) edges: (node, rank).

    Every node stands on both sides of a bipartite graph, with half its rank
    on each.
    """
    both = edges.select(F.col("a").alias("left"), F.col("b").alias("right")).unionByName(
        edges.select(F.col("b").alias("left"), F.col("a").alias("right"))
    )
    ranks = bipartite_pagerank(both.distinct(), damping, tol, rows_per_task)
    return ranks.groupBy("node").agg(F.sum("rank").alias("rank"))


def bipartite_pagerank(
    links: DataFrame, damping: float = 0.85, tol: float = 1e-5, rows_per_task: int = 1_000_000, max_steps: int = 200
) -> DataFrame:
    """PageRank of a bipartite graph given as distinct (left, right) links.

    r(v) = (1 - d)/N + d * sum over neighbours u of r(u)/deg(u).  Starts
    from the degree distribution (the undamped stationary vector).  As links
    only lead from one side to the other, every step renews one side from
    the other, in turn.  A step goes further than the sum alone, by the
    factors of the cyclic Chebyshev method (Golub and Varga, 1961), so the
    error falls to 0.56 of its size each time and not to 0.85.  Stops when
    the last step of either side changed no rank by more than ``tol`` of it.
    A node with more than ``rows_per_task`` links is spread over several
    tasks.  Returns (side, node, rank), side being ``left`` or ``right``.
    """
    links = checkpointed(links.select("left", "right"))
    degrees = {side: checkpointed(links.groupBy(side).agg(F.count(F.lit(1)).alias("deg"))) for side in ("left", "right")}
    n, m = sum(nodes.count() for nodes in degrees.values()), links.count()
    hot = {side: checkpointed(hot_keys(links, side, rows_per_task)) for side in degrees}
    # kept partitioned by either side, so that steps shuffle ranks and sums but
    # no links; a cached relation keeps its partitioning once it is filled
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = {}
    for side in degrees:
        kept[side] = salt_big_side(links, side, hot[side]).repartition(parts, side, SALT).persist(StorageLevel.MEMORY_AND_DISK)
        kept[side].count()
    teleport = (1.0 - damping) / max(n, 1)
    ranks = {side: nodes.withColumn("rank", F.col("deg") / F.lit(2.0 * m)) for side, nodes in degrees.items()}
    changes, factor = {"left": None, "right": None}, 1.0
    for step in range(max_steps):
        side, other = ("right", "left") if step % 2 == 0 else ("left", "right")
        sent = ranks[other].select(other, (F.col("rank") / F.col("deg")).alias("part"))
        spread = salt_small_side(sent, other, hot[other])
        summed = kept[other].join(spread, [other, SALT]).groupBy(side).agg(F.sum("part").alias("sum"))
        target = F.lit(teleport) + F.lit(damping) * F.col("sum")
        renewed = ranks[side].join(summed, side).select(
            side, "deg", (F.col("rank") + F.lit(factor) * (target - F.col("rank"))).alias("rank"), F.col("rank").alias("old")
        )
        ranks[side] = checkpointed(renewed)
        changes[side] = ranks[side].agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.abs("rank"))).first()[0] or 0.0
        ranks[side] = ranks[side].drop("old")
        if None not in changes.values() and max(changes.values()) < tol:
            for cached in kept.values():
                cached.unpersist()
            return reduce(
                DataFrame.unionByName,
                [nodes.select(F.lit(name).alias("side"), F.col(name).alias("node"), "rank") for name, nodes in ranks.items()],
            )
        factor = 1 / (1 - damping**2 / 2) if step == 0 else 1 / (1 - damping**2 * factor / 4)
    raise RuntimeError("pagerank did not converge")

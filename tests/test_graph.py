"""Graph jobs against brute force on the sf0.001 credits."""

from __future__ import annotations

from collections import defaultdict, deque

from starmart.operators import graph
from starmart.plans import network as net
from starmart.sources.tables import Sources


def _links(src):
    rows = net.credit_links(src.director_credits, src.cast_credits).collect()
    return [(r["person_id"], r["movie_id"]) for r in rows]


def test_components_match_union_find(spark, sf_small):
    src = Sources(spark, sf_small)
    links = _links(src)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, f in links:
        a, b = find(("p", p)), find(("f", f))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for p, _ in links:
        groups[find(("p", p))].add(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r["person_id"]: (r["component_id"], r["size"]) for r in net.collaboration_components(src.director_credits, src.cast_credits).collect()}
    assert got == want


def test_separation_matches_bfs(spark, sf_small):
    src = Sources(spark, sf_small)
    links = _links(src)
    films_of, people_of = defaultdict(set), defaultdict(set)
    for p, f in links:
        films_of[p].add(f)
        people_of[f].add(p)
    counts = defaultdict(set)
    for r in src.director_credits.collect():
        counts[r["name_id"]].add(r["movie_id"])
    source = sorted(counts, key=lambda k: (-len(counts[k]), k))[0]
    dist = {source: 0}
    q = deque([source])
    while q:
        p = q.popleft()
        for f in films_of[p]:
            for o in people_of[f]:
                if o not in dist:
                    dist[o] = dist[p] + 1
                    q.append(o)
    got = {r["person_id"]: r["distance"] for r in net.separation_from_top_director(src.director_credits, src.cast_credits).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, sf_small):
    src = Sources(spark, sf_small)
    links = _links(src)
    adj = defaultdict(set)
    for p, f in links:
        adj[("person", p)].add(("film", f))
        adj[("film", f)].add(("person", p))
    nodes = list(adj)
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        r = {v: 0.15 / n + 0.85 * sum(r[u] / len(adj[u]) for u in adj[v]) for v in nodes}
    got = {(row["kind"], row["node_id"]): row["rank"] for row in net.collaboration_rank(src.director_credits, src.cast_credits).collect()}
    assert set(got) == set(r)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, want in r.items():
        assert abs(got[v] - want) <= 1e-4 * want


def test_components_spread_a_node_with_many_edges(spark):
    edges = [(0, n) for n in range(1, 200)] + [(n, n + 1) for n in range(300, 320)] + [(320, 900), (5, 5)]
    table = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["root"] for r in graph.connected_components(table, rows_per_task=10).collect()}
    assert got == {n: 0 for n in range(200)} | {n: 300 for n in [*range(300, 321), 900]}


def test_levels_do_not_depend_on_what_is_broadcast(spark):
    links = spark.createDataFrame([(p, f) for f in range(12) for p in (f, f + 1)] + [(50, 50), (3, 3)], "left long, right long")
    source = spark.createDataFrame([(4,)], "left long")
    for small in (0, 1, 1000):
        got = {r["left"]: r["distance"] for r in graph.bfs_levels(links, source, small=small).collect()}
        assert got == {p: abs(p - 4) for p in range(13)}


def test_rank_settles_within_thirty_steps(spark):
    links = [(p, f) for f in range(12) for p in (f, f + 1, 20)] + [(50, 50)]
    table = spark.createDataFrame(links, "left long, right long")
    adj = defaultdict(set)
    for p, f in links:
        adj["left", p].add(("right", f))
        adj["right", f].add(("left", p))
    want = dict.fromkeys(adj, 1.0 / len(adj))
    for _ in range(300):
        want = {v: 0.15 / len(adj) + 0.85 * sum(want[u] / len(adj[u]) for u in adj[v]) for v in adj}
    for rows_per_task in (3, 1000):
        ranks = graph.bipartite_pagerank(table, rows_per_task=rows_per_task, max_steps=30).collect()
        got = {(r["side"], r["node"]): r["rank"] for r in ranks}
        assert got.keys() == want.keys()
        assert all(abs(got[v] - want[v]) <= 1e-5 * want[v] for v in want)

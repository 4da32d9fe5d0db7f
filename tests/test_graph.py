import collections
import itertools
import os
import random

import numpy as np

import pytest

from tests.helpers import rows_of
from tripflow import session
from tripflow.operators import graph


def _edges(spark, pairs, ddl="src BIGINT, dst BIGINT"):
    return spark.createDataFrame(pairs, ddl)


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(70)]
    pairs += [(100 + i, 101 + i) for i in range(20)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(set)
    for x in {v for p in pairs if p[0] != p[1] for v in p}:
        members[find(x)].add(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r[0]: (r[1], r[2]) for r in rows_of(graph.connected_components(_edges(spark, pairs)))}
    assert got == expected


def test_triangles_match_brute_force(spark):
    rnd = random.Random(8)
    pairs = {(min(a, b), max(a, b)) for a, b in
             ((rnd.randint(1, 25), rnd.randint(1, 25)) for _ in range(120)) if a != b}
    pairs |= {(0, i) for i in range(1, 25)}  # a hub joined to everyone
    expected = sorted(t for t in itertools.combinations(sorted({v for p in pairs for v in p}), 3)
                      if {(t[0], t[1]), (t[0], t[2]), (t[1], t[2])} <= pairs)
    got = sorted(rows_of(graph.triangles(_edges(spark, sorted(pairs)))))
    assert got == expected


def test_hops_match_bfs(spark):
    rnd = random.Random(2)
    nodes = [f"n{i}" for i in range(15)]
    pairs = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(30)}
    adj = collections.defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
    expected = {}
    for s in nodes:
        dist, frontier = {s: 0}, [s]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        expected.update({(s, t): h for t, h in dist.items() if t != s})
    got = {(r[0], r[1]): r[2] for r in rows_of(graph.hop_distances(
        _edges(spark, sorted(pairs), "src STRING, dst STRING")))}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(4)
    n = 12
    weights = {}
    for _ in range(30):
        a, b = rnd.randrange(n), rnd.randrange(n)
        if a != b:
            weights[(a, b)] = weights.get((a, b), 0) + rnd.randint(1, 3)
    w = np.zeros((n, n))
    for (a, b), c in weights.items():
        w[a, b] = c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        has = out > 0
        flow = (r[has, None] * w[has] / out[has, None]).sum(0)
        r = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
    edges = spark.createDataFrame([(a, b, c) for (a, b), c in weights.items()],
                                  "src BIGINT, dst BIGINT, weight BIGINT")
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node BIGINT")
    got = dict(rows_of(graph.pagerank(edges, nodes=nodes)))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[i] - r[i]) for i in range(n)) < 1e-9


def test_round_limits_are_errors_not_results(spark):
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(6)], "src INT, dst INT, weight DOUBLE")
    with pytest.raises(RuntimeError, match="more than 2 edges"):
        graph.hop_distances(chain, max_rounds=2)
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        graph.pagerank(chain, max_rounds=2)


def test_rank_rounds_keep_the_last_tables_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: scratch)
    ranks = graph.pagerank(_edges(spark, [(1, 2), (2, 3), (3, 1), (1, 3)]).selectExpr("*", "1 AS weight"), tol=0.01)
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9
    kept = [name for folder in os.listdir(f"{scratch}/tripflow") if folder.startswith("ranks-")
            for name in os.listdir(f"{scratch}/tripflow/{folder}")]
    assert sorted(kept) == ["0", "1", "start"]

"""Transitive lineage and connected components against plain-Python versions."""

import random
from collections import deque

import pytest

from metaforge.operators.graph import connected_components, transitive_closure


def bfs_closure(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for start in adj:
        seen = {}
        q = deque((d, 1) for d in adj[start])
        while q:
            node, h = q.popleft()
            if node in seen:
                continue
            seen[node] = h
            for nxt in adj.get(node, ()):
                if nxt not in seen:
                    q.append((nxt, h + 1))
        for node, h in seen.items():
            out[(start, node)] = h
    return out


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closure_matches_bfs(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(25)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)}
    edges |= {("n00", "n00"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1")}  # self loop, cycle
    df = spark.createDataFrame(sorted(edges) + sorted(edges)[:5], "src string, dst string")
    got = {(r["from_id"], r["to_id"]): r["hops"] for r in transitive_closure(df).collect()}
    assert got == bfs_closure(edges)


@pytest.mark.parametrize("seed", [4, 5])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"o{i:03d}" for i in range(60)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(20, 45)]  # a long chain
    edges = chain + [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(15)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(ndf, edf).collect()}
    assert got == union_find(nodes, edges)

"""Cores, strong components and spanning forests against plain-Python versions on small graphs."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from graphmill.operators import strong
from graphmill.operators.components import connected_components
from graphmill.operators.distances import distance_summary
from graphmill.operators.forest import first_links
from graphmill.operators.strong import strong_components
from graphmill.operators.suggestions import joint_reach, recommendations
from graphmill.sources import text

EDGES = "src bigint, dst bigint"


def small_graph(seed: int, vertices: int, edges: int) -> list[tuple[int, int]]:
    """Random edges with repeats, a self-loop, a long directed path and a ring."""
    rng = random.Random(seed)
    path = [(1000 + k, 1001 + k) for k in range(12)]
    ring = [(2000 + k, 2000 + (k + 1) % 9) for k in range(9)]
    pairs = [(rng.randrange(vertices), int(rng.random() ** 2 * vertices)) for _ in range(edges)]
    return pairs + pairs[:5] + path + ring + [(3000, 3000), (5, 2003)]


def peeled(pairs):
    near = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    return core


def reachable(pairs):
    out = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        out[a].add(b)
    reach = {}
    for v in out:
        seen, todo = {v}, [v]
        while todo:
            new = out[todo.pop()] - seen
            seen |= new
            todo += new
        reach[v] = seen
    return reach


@pytest.mark.parametrize("size", [(60, 300), (80, 100), (5, 0)])
def test_strong_components_are_mutually_reachable(spark, size):
    pairs = small_graph(2, *size)
    reach = reachable(pairs)
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in reach}
    got = strong_components(spark.createDataFrame(pairs, EDGES)).collect()
    assert {r.vid: r.component for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("size", [(60, 300), (80, 60), (5, 0)])
def test_weak_components_are_those_of_strong_ones(spark, size):
    pairs = small_graph(5, *size)
    reach, either = reachable(pairs), reachable(pairs + [(b, a) for a, b in pairs])
    want = {v: (min(either[v]), min(w for w in reach[v] if v in reach[w])) for v in reach}
    got = strong.weak_and_strong_components(spark.createDataFrame(pairs, EDGES)).collect()
    assert {r.vid: (r.weak_component, r.strong_component) for r in got} == want and len(got) == len(want)


def test_weak_components_follow_only_edges_between_strong_ones(spark, monkeypatch):
    followed = []
    monkeypatch.setattr(strong, "connected_components", lambda edges, vertices: followed.extend(edges.collect()) or connected_components(edges, vertices))
    ring = [(k, (k + 1) % 20) for k in range(20)]
    got = strong.weak_and_strong_components(spark.createDataFrame([*ring, (7, 30), (8, 30)], EDGES)).collect()
    assert [tuple(r) for r in followed] == [(0, 30)]
    assert {(r.weak_component, r.strong_component) for r in got} == {(0, 0), (0, 30)}


@pytest.mark.parametrize("size", [(60, 300), (80, 60), (5, 0)])
def test_first_links_equal_joining_in_order(spark, size):
    pairs = small_graph(3, *size)
    rng = random.Random(4)
    start = datetime.datetime(2026, 5, 1)
    rows = [(k, a, b, start + datetime.timedelta(seconds=rng.randrange(50))) for k, (a, b) in enumerate(pairs)]
    part = {v: v for p in pairs for v in p}
    want = []
    for k, a, b, t in sorted(rows, key=lambda r: (r[3], r[0])):
        if part[a] != part[b]:
            want.append((k, a, b, t))
            old, new = part[a], part[b]
            part = {v: new if p == old else p for v, p in part.items()}
    got = first_links(spark.createDataFrame(rows, "event_id bigint, src bigint, dst bigint, event_time timestamp"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def exact_distances(pairs):
    near = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    found = []
    for v in near:
        seen, ring, hops = {v}, {v}, 0
        while ring := {w for u in ring for w in near[u]} - seen:
            hops += 1
            seen |= ring
            found += [hops] * len(ring)
    return found


@pytest.mark.parametrize("sources,within", [(1024, 1e-9), (128, 0.05)])
def test_distances(spark, sources, within):
    pairs = small_graph(6, 600, 900)
    found = sorted(exact_distances(pairs))
    share = lambda h: sum(d <= h for d in found) / len(found)
    h = next(h for h in range(99) if share(h) >= 0.9)
    got = distance_summary(spark.createDataFrame(pairs, EDGES), sources).first()
    assert got.mean_distance == pytest.approx(sum(found) / len(found), rel=within)
    assert got.effective_diameter == pytest.approx(h - 1 + (0.9 - share(h - 1)) / (share(h) - share(h - 1)), rel=within)


@pytest.mark.parametrize("size,picks", [((60, 300), 10), ((8, 12), 30)])
def test_joint_reach_equals_picking_one_by_one(spark, size, picks):
    pairs = small_graph(7, *size)
    followers = {}
    for a, b in pairs:
        if a != b:
            followers.setdefault(b, set()).add(a)
    want, reached = [], set()
    while len(want) < picks:
        best = min(followers, key=lambda v: (-len(followers[v] - reached), v))
        added = len(followers[best] - reached)
        if not added:
            break
        reached |= followers[best]
        want.append((len(want) + 1, best, len(followers[best]), added, len(reached)))
    assert list(map(tuple, joint_reach(spark.createDataFrame(pairs, EDGES), picks).collect())) == want


@pytest.mark.parametrize("hub_pairs", [0, 40, 300, 10**6])
def test_recommendations_with_hubs(spark, hub_pairs):
    rng = random.Random(8)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(150)}
    for hub in (3, 7, 50):
        pairs |= {(v, hub) for v in rng.sample(range(60), 20)} | {(hub, v) for v in rng.sample(range(60), 30)}
    pairs = {(a, b) for a, b in pairs if a != b}
    want = set()
    for v in range(60):
        shared = Counter(x for a, w in pairs if a == v for b, x in pairs if b == w and x != v and (v, x) not in pairs)
        best = sorted(shared.items(), key=lambda s: (-s[1], s[0]))[:10]
        want |= {(v, rank, x, n) for rank, (x, n) in enumerate(best, 1)}
    got = recommendations(spark.createDataFrame(sorted(pairs) * 2 + [(5, 5)], "src bigint, dst bigint"), hub_pairs=hub_pairs)
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(want) and set(rows) == want

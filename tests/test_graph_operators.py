"""Graph operators against plain-Python versions on small hand-made graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from graphmill.operators import components as cc
from graphmill.operators import degree, sketches, traversal
from graphmill.sources.tables import adjacency_rows

ADJ_SCHEMA = "vid bigint, adjacent array<bigint>"

# Hand-made adjacency rows with the usual defects: a one-way link, an
# undeclared neighbour (99), a self-loop, an empty and a null list, a null
# element, a list split over two rows and an exact re-exported copy.
ODD_ADJACENCY = [
    (1, [2, 3]),
    (2, [1]),
    (3, [1, 4, None]),
    (4, [3, 3]),
    (5, [5]),
    (6, []),
    (7, None),
    (8, [9]),
    (8, [10]),
    (9, [8]),
    (10, [8, 99]),
    (10, [8, 99]),
    (11, [12]),
    (12, [13]),
    (13, [14]),
    (14, [15]),
    (15, [16]),
    (16, [17]),
    (17, [18]),
]


def _path_and_random_adjacency(seed: int = 7):
    rnd = random.Random(seed)
    rows = [(v, [v + 1]) for v in range(100, 130)]
    rows += [(v, [v - 1]) for v in range(101, 131)]
    for _ in range(60):
        a, b = rnd.randrange(200, 260), rnd.randrange(200, 260)
        rows.append((a, [b]))
    rows.append((300, []))
    return rows


def _listed(rows):
    seen, out = set(), []
    for vid, lst in rows:
        key = (vid, tuple(lst) if lst is not None else None)
        if key in seen:
            continue
        seen.add(key)
        out.append((vid, [x for x in (lst or []) if x is not None]))
    return out


def brute_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vid, lst in _listed(rows):
        find(vid)
        for w in lst:
            a, b = find(vid), find(w)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def brute_rounds(rows, rounds):
    listed = _listed(rows)
    label = {vid: vid for vid, _ in listed}
    for _ in range(rounds):
        nxt = dict(label)
        for vid, lst in listed:
            for w in lst:
                if vid in label:
                    nxt[w] = min(nxt.get(w, label[vid]), label[vid])
        label = nxt
    return label


@pytest.mark.parametrize("rows", [ODD_ADJACENCY, _path_and_random_adjacency()], ids=["odd", "paths"])
def test_connected_components_match_union_find(spark, rows):
    adj = spark.createDataFrame(rows, ADJ_SCHEMA)
    got = {r.vid: r.component for r in cc.adjacency_components(adj).collect()}
    assert got == brute_components(rows)


@pytest.mark.parametrize("rounds", [1, 2, 5])
@pytest.mark.parametrize("rows", [ODD_ADJACENCY, _path_and_random_adjacency()], ids=["odd", "paths"])
def test_bounded_propagation_matches_synchronous_rounds(spark, rows, rounds):
    adj = spark.createDataFrame(rows, ADJ_SCHEMA)
    got = {r.vid: r.component for r in cc.bounded_components(adj, rounds).collect()}
    assert got == brute_rounds(rows, rounds)


def test_propagation_to_fixed_point_equals_enough_rounds(spark):
    rows = _path_and_random_adjacency()
    adj = spark.createDataFrame(rows, ADJ_SCHEMA)
    labels, log = cc.propagate_labels(adj, None)
    assert log.last_change == 30
    assert {r.vid: r.component for r in labels.collect()} == brute_rounds(rows, 100)


def test_resume_continues_from_last_complete_round(spark, scratch_dir):
    rows = _path_and_random_adjacency()
    adj = spark.createDataFrame(rows, ADJ_SCHEMA)
    cc.propagate_labels(adj, 3, f"{scratch_dir}/rounds")
    labels, log = cc.propagate_labels(adj, 5, f"{scratch_dir}/rounds", resume=True)
    assert log.rounds_run == 5
    assert {r.vid: r.component for r in labels.collect()} == brute_rounds(rows, 5)


def test_adjacency_rows_drop_copies_nulls_and_keep_split_lists(spark):
    adj = spark.createDataFrame(ODD_ADJACENCY, ADJ_SCHEMA)
    got = sorted((r.vid, sorted(r.adjacent)) for r in adjacency_rows(adj).collect())
    want = sorted((v, sorted(lst)) for v, lst in _listed(ODD_ADJACENCY))
    assert got == want


@pytest.mark.parametrize("symmetric", [False, True])
def test_hop_distances_match_breadth_first_search(spark, symmetric):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(50 if symmetric else 90)]
    pairs += [(b, a) for a, b in pairs] if symmetric else []
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.vid: r.hops for r in traversal.hop_distances(edges, spark.createDataFrame([(0,)], "vid bigint"), symmetric=symmetric).collect()}
    out = defaultdict(set)
    for a, b in pairs:
        out[a].add(b)
    want, queue = {0: 0}, deque([0])
    while queue:
        v = queue.popleft()
        for w in out[v]:
            if w not in want:
                want[w] = want[v] + 1
                queue.append(w)
    assert got == want


def test_pagerank_matches_exact_linear_solve(spark):
    # a small directed multigraph with a dangling vertex (5), a repeated edge and a self-loop
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (4, 5), (6, 1)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.vid: r.rank for r in traversal.pagerank(edges, tolerance=1e-10).collect()}
    ids = sorted({v for p in pairs for v in p})
    ix = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    a = np.zeros((n, n))
    for s, d in pairs:
        a[ix[d], ix[s]] += 1
    out = a.sum(axis=0)
    p = np.where(out > 0, a / np.where(out > 0, out, 1), 1.0 / n)
    x = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    x /= x.sum()
    assert sum(got.values()) == pytest.approx(1.0)
    for v in ids:
        assert got[v] == pytest.approx(x[ix[v]], rel=1e-6)


def test_degree_histogram_and_ccdf(spark):
    pairs = [(1, 2), (1, 3), (1, 3), (2, 1), (3, 3), (4, 1), (4, 2)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    hist = {r.degree: r.num_vertices for r in degree.degree_report(edges).collect()}
    assert hist == {3: 1, 1: 2, 2: 1}
    distinct = {r.vid: (r.neighbours, r.edges) for r in degree.distinct_out_degree(edges).collect()}
    assert distinct == {1: (2, 3), 2: (1, 1), 3: (1, 1), 4: (2, 2)}


def test_only_large_sources_are_sketched(spark):
    """Sources with few edges are counted exactly; only one with more gets a sketch."""
    sizes = {v: 150 * v for v in range(1, 11)} | {99: 6000}
    rows = [(v, d) for v, n in sizes.items() for d in range(n)]
    edges = spark.createDataFrame(rows + rows[:500], "src bigint, dst bigint")
    got = {r.vid: r.neighbours for r in sketches.approx_distinct_neighbours(edges).collect()}
    assert abs(got.pop(99) - sizes.pop(99)) < 300
    assert got == sizes


def test_approximate_distinct_vertices_is_close(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randrange(5000), rnd.randrange(5000)) for _ in range(20000)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    row = sketches.approx_distinct_vertices(edges).first()
    exact = {
        "vertices": len({v for p in pairs for v in p}),
        "sources": len({s for s, _ in pairs}),
        "pairs": len(set(pairs)),
    }
    for name, want in exact.items():
        assert abs(row[name] - want) / want < 0.02


@pytest.fixture()
def low_skew_limits(spark):
    """Spark splits partitions from a few kilobytes on, as it does from many megabytes on by default."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _star_and_ring(spark):
    """``(src, dst)``: two thirds of the edges belong to vertex 1, the others form a ring that it follows."""
    target = "CASE id % 3 WHEN 0 THEN (id + 3) % 60000 + 10 WHEN 1 THEN id + 9 ELSE id + 200000 END"
    return spark.range(60_000).selectExpr("if(id % 3 = 0, id + 10, 1) AS src", f"{target} AS dst").repartition(16)


def _lists(edges):
    return edges.selectExpr("src AS vid", "array(dst) AS adjacent")


def _reversed(edges):
    return edges.selectExpr("dst AS src", "src AS dst")

import random

import numpy as np

from contrail import jobs
from contrail.operators.graph import connected_components
from contrail.plans.flights import CURRENT_FLIGHTS_CTE
from contrail.session import materialize
from tests.compare import duck_rows

EDGES_SQL = (f"WITH {CURRENT_FLIGHTS_CTE} SELECT ORIGIN_AIRPORT AS a, DESTINATION_AIRPORT AS b, "
             "count(*) AS w FROM current_flights WHERE CANCELLED = 0 GROUP BY 1, 2")


def test_components_match_union_find(spark, mid_dir):
    edges = duck_rows(EDGES_SQL, mid_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(edges.a, edges.b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = sorted((n, find(n)) for n in list(parent))
    got = sorted(tuple(r) for r in jobs.route_network_components(spark, mid_dir).collect())
    assert got == want


def test_pagerank_matches_power_iteration(spark, mid_dir):
    edges = duck_rows(EDGES_SQL, mid_dir)
    nodes = sorted(set(edges.a) | set(edges.b))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in zip(edges.a, edges.b, edges.w):
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    dangling = out == 0
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (s @ p + s[dangling].sum() / n)
        if np.abs(nxt - s).sum() < 1e-15:
            s = nxt
            break
        s = nxt
    got = {r.AIRPORT_CODE: r.SCORE for r in jobs.airport_hub_rank(spark, mid_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in got.items():
        assert abs(v - s[idx[k]]) < 1e-9


def test_quantiles_within_rank_error(spark, mid_dir):
    vals = duck_rows(f"WITH {CURRENT_FLIGHTS_CTE} SELECT AIRLINE, ARRIVAL_DELAY FROM current_flights "
                     "WHERE ARRIVAL_DELAY IS NOT NULL", mid_dir)
    got = {r.AIRLINE: r for r in jobs.approx_delay_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(vals.AIRLINE)
    for airline, grp in vals.groupby("AIRLINE"):
        x = np.sort(grp.ARRIVAL_DELAY.to_numpy())
        n = len(x)
        r = got[airline]
        assert r.NUM_VALUES == n
        for q, v in [(0.5, r.P50), (0.9, r.P90), (0.99, r.P99)]:
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (airline, q, v)


def test_distinct_tails_within_error(spark, mid_dir):
    want = duck_rows("SELECT ORIGIN_AIRPORT, count(DISTINCT TAIL_NUMBER) AS n FROM flights "
                     "GROUP BY 1", mid_dir)
    got = {r.ORIGIN_AIRPORT: r.DISTINCT_TAILS
           for r in jobs.approx_distinct_tails_by_airport(spark, mid_dir).collect()}
    assert set(got) == set(want.ORIGIN_AIRPORT)
    for a, n in zip(want.ORIGIN_AIRPORT, want.n):
        assert abs(got[a] - n) <= 0.05 * n, (a, got[a], n)


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_a_shuffled_chain_settles_in_few_rounds(spark, monkeypatch):
    from contrail.operators import graph

    rounds, names = [], list(range(3000))
    random.Random(5).shuffle(names)
    monkeypatch.setattr(graph, "materialize", lambda df: rounds.append(1) or materialize(df))
    chain = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in names}
    assert len(rounds) < 20


def test_components_of_no_edges_are_empty(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_a_small_graph_is_stored_in_few_files(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = connected_components(spark.range(50).selectExpr("id AS src", "id + 1 AS dst"))
        assert found.rdd.getNumPartitions() == 1
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(51)}
    finally:
        spark.conf.set(merging, before)

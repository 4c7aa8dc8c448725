"""Graph walks against brute force on small graphs built here, cycles included."""

import datetime
import random
from collections import deque

from pyspark.sql import functions as F

from faena.plans import graph as graph_plans
from faena.operators import graph


def brute_reach(edges, starts):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    pairs, cycles = {}, set()
    for s in starts:
        seen = {}
        q = deque([(n, 1) for n in adj.get(s, ())])
        while q:
            n, d = q.popleft()
            if n == s:
                cycles.add(s)
                continue
            if n in seen:
                continue
            seen[n] = d
            q.extend((m, d + 1) for m in adj.get(n, ()))
        for n, d in seen.items():
            pairs[(s, n)] = d
    return pairs, cycles


def brute_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def random_graph(seed, n=25, m=40):
    rnd = random.Random(seed)
    keys = [f"K-{i:02d}" for i in range(n)]
    edges = {(rnd.choice(keys), rnd.choice(keys)) for _ in range(m)}
    edges |= {("K-00", "K-01"), ("K-01", "K-02"), ("K-02", "K-00"), ("K-03", "K-03")}
    return keys, sorted(edges)


def test_reach_matches_bfs(spark):
    for seed in range(3):
        keys, edges = random_graph(seed)
        e = spark.createDataFrame(edges, "src string, dst string")
        starts = keys[:10]
        s = spark.createDataFrame([(k,) for k in starts], "start string")
        pairs, cycles = graph.reach(e, s)
        got = {(r.start, r.node): r.depth for r in pairs.collect()}
        exp_pairs, exp_cycles = brute_reach(edges, starts)
        assert got == exp_pairs
        assert {r.start for r in cycles.collect()} == exp_cycles


def test_reach_counts_match_bfs(spark):
    for seed in range(3):
        _, edges = random_graph(seed, m=30 + 10 * seed)
        sources = sorted({a for a, _ in edges})
        pairs, cycles = brute_reach(edges, sources)
        expected = {}
        for source in sources:
            depths = [depth for (start, _), depth in pairs.items() if start == source]
            expected[source] = (len(depths), max(depths, default=None), source in cycles)
        found = graph.reach_counts(spark.createDataFrame(edges, "src string, dst string"))
        assert {r.node: (r.reachable, r.max_depth, r.on_cycle) for r in found.collect()} == expected


def test_reach_counts_are_exact_where_targets_fill_many_words(spark):
    """Ten layers of thirty nodes, each waiting on the whole next layer: 300 targets, 13,500 pairs."""
    edges = [(f"L{i}-{a:02d}", f"L{i + 1}-{b:02d}") for i in range(10) for a in range(30) for b in range(30)]
    found = graph.reach_counts(spark.createDataFrame(edges, "src string, dst string"))
    got = {r.node: (r.reachable, r.max_depth, r.on_cycle) for r in found.collect()}
    assert got == {f"L{i}-{a:02d}": (30 * (10 - i), 10 - i, False) for i in range(10) for a in range(30)}


def test_reach_counts_of_no_edges(spark):
    assert graph.reach_counts(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_neighbours_of_a_hub_are_spread_over_the_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    pairs = spark.range(1, 4001).selectExpr("'hub' AS u", "format_string('n%04d', id) AS v")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = graph._with_least(pairs)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert sum(t["count"] for t in tasks) == 4000 and max(t["count"] for t in tasks) < 2500
        assert [r.m for r in joined.select("m").distinct().collect()] == ["n0001"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_components_match_union_find(spark):
    for seed in range(3):
        keys, edges = random_graph(seed, n=30, m=18)
        long_chain = [(f"C-{i:02d}", f"C-{i + 1:02d}") for i in range(12)]
        all_edges = edges + long_chain
        vertices = sorted(set(keys) | {v for e in long_chain for v in e})
        v = spark.createDataFrame([(x,) for x in vertices], "v string")
        e = spark.createDataFrame(all_edges, "a string, b string")
        got = {r.v: r.component for r in graph.components(v, e).collect()}
        assert got == brute_components(vertices, all_edges)


def test_issue_that_depends_only_on_itself_has_a_row(spark, monkeypatch):
    edges = spark.createDataFrame([("A-1", "A-1"), ("B-1", "C-1")], "src string, dst string")
    monkeypatch.setattr(graph_plans, "dependency_edges", lambda ex: edges)
    found = {r.CLAVE: (r.reachable, r.max_depth, r.on_cycle) for r in graph_plans.dependency_reach(None).collect()}
    assert found == {"A-1": (0, None, True), "B-1": (1, 1, False)}


def test_schedule_equals_plain_search_on_graphs_with_cycles(spark):
    """A node has no end if it is on a cycle or depends on one; else it follows its latest dependency."""
    draw, day = random.Random(5), datetime.date(2024, 1, 1)
    today = day + datetime.timedelta(days=40)
    nodes = {f"n{i:02d}": (day + datetime.timedelta(days=draw.randrange(60)), draw.randrange(9)) for i in range(60)}
    names = sorted(nodes)
    edges = {(a, b) for a, b in (draw.sample(names, 2) for _ in range(70)) if a < b or draw.random() < 0.1} | {("n03", "n03")}
    ends = {}

    def end(node, path=()):
        if node in path:
            return None
        if node not in ends:
            found = [(end(b, (*path, node)), b) for a, b in edges if a == node]
            if any(at is None for at, _ in found):
                return None
            start, days = nodes[node]
            latest = min(found, key=lambda x: (-x[0][0].toordinal(), x[1]), default=None)
            late = latest is not None and latest[0][0] >= start
            begin = latest[0][0] + datetime.timedelta(days=1) if late else start
            ends[node] = (max(today, begin + datetime.timedelta(days=days)), latest[1] if late else None)
        return ends[node]

    expected = {node: end(node) for node in names if end(node)}
    assert 0 < len(expected) < len(names)
    table = spark.createDataFrame([(k, *v) for k, v in nodes.items()], "node string, start date, days int")
    links = spark.createDataFrame(sorted(edges), "src string, dst string")
    found = graph.schedule(table, links, F.lit(today))
    assert {r.node: (r.end, r.waits_for) for r in found.collect()} == expected

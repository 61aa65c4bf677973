"""Approximate summaries within their bounds, sampling laws, graph jobs against
brute force, and the held-out quality of the bot classifier."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.operators import approx, graph
from rillet.operators.quality import REASONS, route_rejected
from rillet.plans import analytics, silver


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return silver.valid_from_bronze(spark, sf001).cache()


def test_distinct_estimates_within_bounds(valid):
    exact = {(r.wiki, r.dt): r.n for r in valid.filter(F.col("user").isNotNull())
             .groupBy("wiki", "dt").agg(F.count_distinct("user").alias("n")).collect()}
    est = approx.approx_unique_editors(valid).collect()
    assert len(est) == len(exact)
    close = 0
    for r in est:
        e = exact[(r.wiki, r.dt)]
        assert 1 <= r.editors_est <= r.rows
        assert abs(r.editors_est - e) <= 0.15 * e + 2
        close += abs(r.editors_est - e) <= max(1, 0.05 * e)
    assert close >= 0.95 * len(est)


def test_percentile_estimates_are_present_values_with_close_rank(valid):
    lat = valid.filter(F.col("_ingestion_latency_seconds").isNotNull())
    values = defaultdict(list)
    for r in lat.select("wiki", "_ingestion_latency_seconds").collect():
        values[r.wiki].append(r._ingestion_latency_seconds)
    for r in approx.approx_latency_percentiles(valid).collect():
        xs = sorted(values[r.wiki])
        assert r.n == len(xs)
        for q, est in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert int(est) in xs
            lo, hi = xs.index(int(est)), len(xs) - 1 - xs[::-1].index(int(est))
            tol = max(1, 0.01 * len(xs))
            assert lo - tol <= q * len(xs) <= hi + 1 + tol


def test_heavy_hitters_bounds(valid):
    n = valid.count()
    counts = Counter((r.wiki, r.title) for r in valid.select("wiki", "title").collect())
    got = {(r.wiki, r.title): r.est_events for r in approx.heavy_hitter_pages(valid).collect()}
    for page, c in counts.items():
        if c >= 0.001 * n:
            assert page in got
        if c < 0.0005 * n:
            assert page not in got
    for page, est in got.items():
        assert abs(est - counts[page]) <= -(-0.0005 * n // 1)


def test_audit_sample_laws(spark, sf001):
    rejected = route_rejected(silver.staged_events(spark, sf001))
    per_dim = Counter(d for r in rejected.select(REASONS).collect() for d in r[0])
    sample = approx.rejected_audit_sample(rejected, k=20).collect()
    got = Counter(r.dimension for r in sample)
    assert got == {d: min(20, n) for d, n in per_dim.items()}
    for r in sample:
        assert r.dimension in r._dq_failure_reasons


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for node, group in pairs:
        find(node)
        if group is not None:
            groups[group].append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    sizes = Counter(comp.values())
    return {n: (min(k for k in comp if comp[k] == c), sizes[c]) for n, c in comp.items()}


def test_connected_components_small_graph(spark):
    # Made-up memberships: chains, a hub group, a loner and a NULL group.
    pairs = [("b", 1), ("a", 1), ("c", 2), ("b", 2), ("x", 3), ("y", 3), ("z", 4), ("y", 4),
             ("lonely", None), ("d", 5), ("e", 5), ("f", 5), ("g", 5)]
    df = spark.createDataFrame(pairs, "node string, group int")
    got = {r.node: (r.component, r.size) for r in graph.connected_components(
        df.filter(F.col("group").isNotNull())).collect()}
    expected = {k: v for k, v in _components_brute_force(pairs).items() if k != "lonely"}
    assert got == expected


def test_co_editor_components_against_brute_force(spark, sf001, valid):
    rows = valid.filter(F.col("user").isNotNull() & ~F.coalesce(F.col("bot"), F.lit(False))) \
        .select("user", "wiki", "title", "dt").collect()
    pairs = [(r.user, (r.wiki, r.title, r.dt) if r.title is not None else None) for r in rows]
    expected = _components_brute_force(pairs)
    got = {r.user: (r.component, r.size) for r in analytics.co_editor_components_job(spark, sf001).collect()}
    assert got == expected


def test_page_move_chains(spark):
    # Made-up moves: a chain, a cycle and a move into a cycle.
    edges = [("w", "A", "B"), ("w", "B", "C"), ("w", "X", "Y"), ("w", "Y", "X"),
             ("w", "P", "X"), ("v", "A", "Z")]
    df = spark.createDataFrame(edges, "wiki string, src string, dst string")
    got = {(r.wiki, r.start): (r.final, r.hops) for r in graph.follow_chains(df, ["wiki"]).collect()}
    assert got == {("w", "A"): ("C", 2), ("w", "B"): ("C", 1), ("w", "X"): ("Y", 1),
                   ("w", "Y"): ("X", 1), ("w", "P"): ("Y", 2), ("v", "A"): ("Z", 1)}


def test_bot_classifier_held_out_auc(spark, sf001):
    scored = analytics.bot_classifier_job(spark, sf001).filter("split = 'test'").collect()
    pos = [r.bot_score for r in scored if r.label]
    neg = [r.bot_score for r in scored if r.label is False]
    assert pos and neg
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.9
    assert all(0.0 <= r.bot_score <= 1.0 for r in scored)

"""Generic operators against brute force on rows the tests build (values made up)."""

import random

import numpy as np

from pyspark.sql import functions as F

from rillet.operators.percentiles import exact_percentiles
from rillet.operators.topk import top_k_per_group


def test_exact_percentiles_split_hot_group(spark):
    rng = random.Random(1)
    rows = ([("hot", float(rng.randint(-50, 50))) for _ in range(20000)]
            + [("a", 1.0), ("b", None), (None, 3.0), (None, 5.0)]
            + [("c", float(i)) for i in range(7)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p95) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        xs = sorted(v for k, v in rows if k == g and v is not None)
        if xs:
            expected[g] = (float(np.percentile(xs, 50)), float(np.percentile(xs, 95)))
    assert got.keys() == expected.keys()
    for g in got:
        assert np.allclose(got[g], expected[g])


def test_top_k_matches_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice("xyz"), f"k{rng.randint(0, 300)}", rng.randint(0, 20)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string, n int").dropDuplicates(["g", "k"])
    got = {(r.g, r.rank): (r.k, r.n) for r in
           top_k_per_group(df, ["g"], [F.desc("n"), F.asc("k")], 5, spread=4).collect()}
    expected = {}
    for g in "xyz":
        ranked = sorted(((n, k) for gg, k, n in map(tuple, df.collect()) if gg == g),
                        key=lambda t: (-t[0], t[1]))[:5]
        for i, (n, k) in enumerate(ranked, 1):
            expected[(g, i)] = (k, n)
    assert got == expected


def test_sessions_cross_bucket_boundaries(spark):
    import datetime as dt

    from rillet.streaming.gold import editor_sessions

    base = dt.datetime(2026, 3, 5, 9, 50, tzinfo=dt.timezone.utc)
    minutes = [0, 20, 45, 74, 75, 200, 229, 260]  # made-up edit times of one editor
    rows = [("w", "u", f"p{m % 3}", base + dt.timedelta(minutes=m)) for m in minutes]
    rows += [("w", "v", "p", base), ("w", None, "p", base)]
    df = spark.createDataFrame(rows, "wiki string, user string, title string, meta_dt timestamp")
    got = sorted((r.user, r.session_start, r.session_end, r.events, r.pages)
                 for r in editor_sessions(df, gap_seconds=1800, bucket_seconds=3600).collect())
    b = base.replace(tzinfo=None)

    def at(m):
        return b + dt.timedelta(minutes=m)

    # Gaps: 20, 25, 29, 1 min (one session); 125 min; 29 min; 31 min (new session).
    assert got == [("u", at(0), at(105), 5, 2), ("u", at(200), at(259), 2, 2),
                   ("u", at(260), at(290), 1, 1), ("v", at(0), at(30), 1, 1)]

"""The drop monitor on scripted micro-batches and damage scores on held-out edits (all rows made up for the tests)."""

import itertools
import random
import time
from collections import Counter
from rillet.operators.profile import similar_titles
from rillet.settings import Settings
from rillet.streaming.silver import monitor_drops
from tests.rows import A, bronze_df, bronze_row, iso


def test_drops_and_repeats_of_each_micro_batch(spark, tmp_path):
    hour = 3600
    batches = [
        [("a", 0), ("a", 0), ("b", 5 * hour), (None, 0)],  # a repeat within the batch, and a rejected row
        [("late", hour), ("c", 6 * hour)],  # rows are dropped by the watermark of the batch before: there is none yet
        [("a", 7 * hour), ("c", 6 * hour), ("late", 2 * hour)],  # behind 3 hours; a was forgotten, c was not
        [("a", 7 * hour), ("d", 8 * hour)],
    ]
    for rows in batches:
        bronze_df(spark, [bronze_row(_event_id=key, meta_dt=iso(A + t)) for key, t in rows]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bronze")
    got = monitor_drops(spark, f"{tmp_path}/bronze", f"{tmp_path}/monitor", Settings(), max_files=1).orderBy("batch_id").collect()
    assert [tuple(r)[1:] for r in got] == [(4, 3, 1, 0, 2, 0), (2, 2, 0, 0, 2, 0), (3, 3, 0, 1, 1, 1), (2, 2, 0, 0, 1, 0)]
    assert monitor_drops(spark, f"{tmp_path}/bronze", f"{tmp_path}/monitor", Settings(), max_files=1).count() == 0


def made_edits(spark, n, label=lambda bad, rng: ["reverted"] if bad else []):
    rng, rows = random.Random(2), []
    for k in range(n):
        blanks = rng.random() < 0.15
        bad = rng.random() < (0.7 if blanks else 0.03)
        tags = label(bad, rng)
        rows.append((f"e{k}", "edit", iso(A + k), "w", f"T{k}", f"u{k % (n // 3)}", (900, 10 if blanks else 920), "" if blanks else "fixed a link",
                     None if tags is None else tags + ["mobile edit"] * (k % 2), "{}"))
    return spark.createDataFrame(rows, "_event_id string, type string, _ingested_at string, wiki string, title string, user string, "
                                       "length struct<old:bigint,new:bigint>, comment string, tags array<string>, _extra_fields string")


def test_similar_titles_equal_a_full_comparison(spark):
    def near(a, b):  # one insertion, deletion or replacement
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a != b and (a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:])

    rng = random.Random(1)
    titles = ["", "a", "A", "🙂", "ab", "ba", "aa", "aab", "aba", "x\n", "x"] + ["".join(rng.choices("ab ü", k=rng.randint(1, 6))) for _ in range(150)]
    rows = [(w, t) for w in ("w1", "w2") for t in titles if w == "w1" or len(t) < 4] + [(None, "a"), ("w1", None)]
    counts = Counter(rows)
    expected = {(w, a, b, counts[w, a], counts[w, b]) for w in ("w1", "w2") for a, b in itertools.combinations(sorted({t for v, t in rows if v == w and t is not None}), 2)
                if near(a, b)}
    got = [tuple(r) for r in similar_titles(spark.createDataFrame(rows, "wiki string, title string")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_long_titles_are_not_compared_with_themselves(spark):
    title = "ab" * 1000
    titles = spark.createDataFrame([("w", title), ("w", title + "c"), ("w", "x")], "wiki string, title string")
    began = time.monotonic()
    assert [tuple(r) for r in similar_titles(titles).collect()] == [("w", title, title + "c", 1, 1)]
    assert time.monotonic() - began < 20

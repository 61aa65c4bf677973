"""Change log: states, feeds, skipped commits, audits and the merge into silver."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import changes as C
from rillet.settings import Settings

T1, T2, T3 = (dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (2, 3, 4))


def change(version, kind, key, value, when):
    ts = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    return (version, kind, when, key, 1, "edit", f"T{key}", "u", False, "w1", ts, ts, value, 5,
            ts.date())


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        change(1, "insert", "a", 1, T1), change(1, "insert", "b", 2, T1),
        change(1, "insert", "d", 7, T1),
        change(2, "update_before", "a", 1, T2), change(2, "update_after", "a", None, T2),
        change(2, "delete", "b", 2, T2), change(2, "insert", "c", 3, T2),
        change(3, "insert", "b", 4, T3), change(3, "delete", "d", 7, T3),
        change(3, "delete", "d", 7, T3),  # exported twice
    ]
    return spark.createDataFrame(rows, schemas.CHANGE_LOG)


def _state(df):
    return {r._event_id: r.length_old for r in df.collect()}


def _at(t):
    return F.lit(t.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def test_states(log):
    assert _state(C.state_as_of(log, _at(T1))) == {"a": 1, "b": 2, "d": 7}
    assert _state(C.state_as_of(log, _at(T2))) == {"a": None, "c": 3, "d": 7}
    assert _state(C.state_as_of(log)) == {"a": None, "b": 4, "c": 3}


def test_skip_change_commits_keeps_insert_only_versions(log):
    assert sorted({r._version for r in C.skip_change_commits(log).collect()}) == [1]
    assert C.skip_change_commits(log).count() == 3


def test_change_feed_and_round_trip(spark, log):
    feed = C.change_feed(log, _at(T1), F.lit(3))
    got = sorted((r._event_id, r._change_type, r.length_old) for r in feed.collect())
    assert got == [("a", "update_after", None), ("a", "update_before", 1),
                   ("b", "update_after", 4), ("b", "update_before", 2),
                   ("c", "insert", 3), ("d", "delete", 7)]
    # Applying the feed to the earlier state gives the later one.
    before = C.state_as_of(log, _at(T1)).select(
        F.lit(0).cast("bigint").alias("_version"), F.lit("insert").alias("_change_type"),
        F.lit(None).cast("timestamp").alias("_commit_timestamp"), "*")
    replay = feed.select(F.lit(1).cast("bigint").alias("_version"), "_change_type",
                         F.lit(None).cast("timestamp").alias("_commit_timestamp"),
                         "_event_id", *schemas.CHANGE_DATA_COLUMNS)
    merged = before.select(*replay.columns).unionByName(replay)
    assert _state(C.state_as_of(merged)) == _state(C.state_as_of(log))


def test_deleted_commit_summary_and_corrections(log):
    assert [(r._event_id, r.deleted_version) for r in C.deleted_events(log).collect()] == [("d", 3)]
    summary = {r._version: (r.inserts, r.updates, r.deletes, r.keys)
               for r in C.commit_summary(log).collect()}
    assert summary == {1: (3, 0, 0, 3), 2: (1, 1, 1, 3), 3: (1, 0, 1, 2)}
    assert [(r.field, r.updates) for r in C.correction_report(log).collect()] == [("length_old", 1)]


def test_apply_changes_rechecks_and_is_idempotent(spark, log):
    cols = ["_event_id", *schemas.CHANGE_DATA_COLUMNS]
    start = C.state_as_of(log, _at(T1)).select(
        F.lit("valid").alias("_table"), *cols,
        F.array().cast("array<string>").alias("_dq_failure_reasons"))
    # A correction that makes the row fail a check moves it to the rejected table.
    fix = spark.createDataFrame([change(4, "update_before", "c", 3, T3),
                                 (4, "update_after", T3, "c", 1, "Edit", "Tc", "u", False, "w1",
                                  dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc),
                                  dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc), 3, 5,
                                  dt.date(2026, 3, 1))], schemas.CHANGE_LOG)
    changes = log.unionByName(fix)
    once = C.apply_changes(start, changes, Settings())
    got = {r._event_id: (r._table, r._dq_failure_reasons) for r in once.collect()}
    assert got == {"a": ("valid", []), "b": ("valid", []), "c": ("rejected", ["validity"])}
    twice = C.apply_changes(once, changes, Settings())
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_streamed_corrections_match_batch_merge(spark, log):
    import os
    import tempfile
    import time

    import pyarrow.parquet as pq

    from rillet.streaming.corrections import current_tables, run_corrections

    root = tempfile.mkdtemp(prefix="rillet-corr-")
    src = f"{root}/changes"
    os.makedirs(src)
    cols = ["_event_id", *schemas.CHANGE_DATA_COLUMNS]
    start = C.state_as_of(log, _at(T1)).select(
        F.lit("valid").alias("_table"), *cols, F.array().cast("array<string>").alias("_dq_failure_reasons"))
    # The newer versions land first; version 1 arrives late in a second batch.
    newer, older = log.filter("_version > 1"), log.filter("_version = 1")
    for i, part in enumerate([newer, older]):
        path = f"{src}/part-{i}.parquet"
        pq.write_table(part.toArrow(), path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
        run_corrections(spark, src, f"{root}/out", Settings())
    streamed = current_tables(spark, start, f"{root}/out")
    batch = C.apply_changes(start, log, Settings())
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.select(*streamed.columns).collect()))
    # Replaying with no new files changes nothing.
    run_corrections(spark, src, f"{root}/out", Settings())
    assert current_tables(spark, start, f"{root}/out").count() == streamed.count()

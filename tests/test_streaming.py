"""Streaming flow: watermark deduplication, fan-out verdicts and restarts."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.settings import Settings
from rillet.streaming import silver as S
from tests.rows import bronze_df, bronze_row, iso

DAY = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def event(key: str, hhmm: str, **changes):
    h, m = map(int, hhmm.split(":"))
    t = DAY.replace(hour=h, minute=m)
    s = int(t.timestamp())
    base = dict(_event_id=key, timestamp=s, meta_dt=iso(s), _ingested_at=iso(s + 1),
                dt=t.date(), hour=t.hour, _bronze_loaded_at=t + dt.timedelta(minutes=1))
    return bronze_row(**{**base, **changes})


# One file per micro-batch, keys and publication times on one day.
FILES = [
    [("a", "10:00"), ("a", "10:00"), ("b", "10:00")],
    [("a", "10:30"), ("c", "15:00")],
    [("d", "11:00")],
    [("e", "11:00"), ("f", "13:00"), ("g", "13:01"), ("a", "14:50")],
]


def _write_file(spark, folder, i, rows):
    """One bronze Parquet file; modification times order the files for the stream."""
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/file-{i}.parquet"
    pq.write_table(bronze_df(spark, rows).toArrow(), path)
    stamp = time.time() - 1000 + i * 10
    os.utime(path, (stamp, stamp))


def _emitted(spark, paths):
    rows = S.read_table_rows(spark, paths.valid, schemas.VALID).select("_event_id").collect()
    return sorted(r[0] for r in rows)


def test_watermark_scenario_one_run(spark):
    root = tempfile.mkdtemp(prefix="rillet-wm-")
    for i, keys in enumerate(FILES):
        _write_file(spark, f"{root}/bronze", i, [event(k, t) for k, t in keys])
    paths = S.FlowPaths(f"{root}/out")
    S.run_valid_stream(spark, f"{root}/bronze", paths, Settings(), max_files=1)
    assert _emitted(spark, paths) == sorted(["a", "b", "c", "d", "g", "a"])


def test_watermark_scenario_restart_after_each_file(spark):
    root = tempfile.mkdtemp(prefix="rillet-wm-")
    paths = S.FlowPaths(f"{root}/out")
    for i, keys in enumerate(FILES):
        _write_file(spark, f"{root}/bronze", i, [event(k, t) for k, t in keys])
        S.run_valid_stream(spark, f"{root}/bronze", paths, Settings(), max_files=1)
    assert _emitted(spark, paths) == sorted(["a", "b", "c", "g", "a"])


def test_rerun_without_new_input_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="rillet-wm-")
    _write_file(spark, f"{root}/bronze", 0, [event(k, t) for k, t in FILES[0]])
    paths = S.FlowPaths(f"{root}/out")
    S.run_valid_stream(spark, f"{root}/bronze", paths, Settings())
    first = _emitted(spark, paths)
    S.run_valid_stream(spark, f"{root}/bronze", paths, Settings())
    assert _emitted(spark, paths) == first == ["a", "b"]


def test_flow_fans_out_with_one_verdict_per_row(spark):
    root = tempfile.mkdtemp(prefix="rillet-flow-")
    rows = [event("a", "10:00"), event("a", "10:00"), event("b", "10:05", type="Edit"),
            event("c", "10:10", wiki=None), event("d", "10:20"),
            # exactly at the future bound measured from its own load time: valid in both branches
            event("e", "10:30", _bronze_loaded_at=DAY.replace(hour=10, minute=25))]
    _write_file(spark, f"{root}/bronze", 0, rows)
    paths = S.FlowPaths(f"{root}/out")
    S.run_flow(spark, f"{root}/bronze", paths, Settings())
    out = S.flow_output(spark, paths)
    got = sorted((r._table, r._event_id) for r in out.collect())
    assert got == [("rejected", "b"), ("rejected", "c"), ("valid", "a"), ("valid", "d"), ("valid", "e")]
    S.run_flow(spark, f"{root}/bronze", paths, Settings())
    assert S.flow_output(spark, paths).count() == 5


def test_rejected_copy_never_suppresses_valid_one(spark):
    root = tempfile.mkdtemp(prefix="rillet-flow-")
    rows = [event("a", "10:00", title=None), event("a", "10:00")]
    _write_file(spark, f"{root}/bronze", 0, rows)
    paths = S.FlowPaths(f"{root}/out")
    S.run_flow(spark, f"{root}/bronze", paths, Settings())
    got = sorted((r._table, r._event_id) for r in S.flow_output(spark, paths).collect())
    assert got == [("rejected", "a"), ("valid", "a")]


def test_streaming_valid_matches_batch_keys(spark, sf0001):
    from rillet.plans import silver, streams

    stream_keys = {r[0] for r in streams.silver_valid_stream_job(spark, sf0001).select("_event_id").collect()}
    batch_keys = {r[0] for r in silver.valid_from_bronze(spark, sf0001).select("_event_id").collect()}
    assert stream_keys == batch_keys


def test_flow_reports_counts_and_registers_tables(spark):
    root = tempfile.mkdtemp(prefix="rillet-flow-")
    rows = [event("a", "10:00"), event("b", "10:05", type="Edit"), event("c", "10:10")]
    _write_file(spark, f"{root}/bronze", 0, rows)
    paths = S.FlowPaths(f"{root}/out")
    metrics = S.run_flow(spark, f"{root}/bronze", paths, Settings())
    assert sum(m["staged_rows"] for m in metrics) == 3
    assert sum(m["rejected_rows"] for m in metrics) == 1
    S.register_flow_tables(spark, paths, prefix="flowtest")
    assert spark.table("flowtest_silver_valid").count() == 2
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES flowtest_silver_rejected").collect()}
    assert props.get("layer") == "silver"


def test_windows_are_appended_once_over_restarts(spark):
    from rillet.streaming import gold
    from rillet.streaming.sinks import run_windows

    root = tempfile.mkdtemp(prefix="rillet-windows-")
    arrivals = [["10:00", "10:30", "11:10"], ["11:20", "15:00"], ["15:30", "18:05"], []]
    seen = []
    for i, times in enumerate(arrivals):
        if times:
            _write_file(spark, f"{root}/bronze", i, [event(t, t, type="log" if t[3:] == "30" else "edit") for t in times])
        staged = S.stage_events(S.bronze_stream(spark, f"{root}/bronze"), Settings())
        out = run_windows(spark, gold.hourly_windows(staged, "2 hours"), f"{root}/out", f"{root}/ckpt")
        seen += times
        hours = {t[:2]: [u for u in seen if u[:2] == t[:2]] for t in seen}
        want = sorted((int(h), len(own), sum(u[3:] != "30" for u in own)) for h, own in hours.items())
        assert sorted((r.window_start.hour, r.events, r.edits) for r in out.collect()) == want
    finished = spark.read.parquet(f"{root}/out").filter("_batch_id >= 0")
    assert {r.window_start.hour for r in finished.collect()} == {10, 11, 15}


def _stored_in_files(spark, *files):
    """A folder of tables whose change events are a folder of several files."""
    tables = tempfile.mkdtemp(prefix="rillet-tables-")
    for i, rows in enumerate(files):
        _write_file(spark, f"{tables}/change_events.parquet", i, rows)
    return tables


def test_alerts_read_every_file_of_a_table(spark):
    from rillet.plans import streams

    halves = [[event(f"{k}-{i}", "10:00", type="Edit" if i < 5 else "edit") for i in range(10)] for k in "ab"]
    out = streams.rejection_alert_stream_job(spark, _stored_in_files(spark, *halves))
    assert [(r.rows, r.rejected, r.rejected_share) for r in out.collect()] == [(20, 10, 0.5)]


def test_full_refresh_reads_every_file_of_a_table(spark):
    from rillet.plans.maintenance import silver_full_refresh_job

    tables = _stored_in_files(spark, [event("a", "10:00"), event("b", "10:00", type="Edit")], [event("a", "10:00"), event("c", "10:00")])
    assert sorted(tuple(r) for r in silver_full_refresh_job(spark, tables).collect()) == [("rejected", 1, 1, 0), ("valid", 2, 2, 0)]


def test_sliding_windows_read_every_file_of_a_table(spark):
    from rillet.plans import streams

    out = streams.sliding_activity_stream_job(spark, _stored_in_files(spark, [event("a", "10:00", bot=True)], [event("b", "10:20")]))
    got = sorted((f"{r.window_start:%H:%M}", r.events, r.bot_events) for r in out.collect())
    assert got == [("09:15", 1, 1), ("09:30", 2, 1), ("09:45", 2, 1), ("10:00", 2, 1), ("10:15", 1, 0)]


def test_windows_without_any_valid_row(spark):
    from rillet.plans import streams

    out = streams.sliding_activity_stream_job(spark, _stored_in_files(spark, [event("a", "10:00", type="Edit")]))
    assert out.count() == 0 and out.columns == ["wiki", "window_start", "window_end", "events", "bot_events"]


def test_hourly_windows_read_every_file_of_a_table(spark):
    from rillet.plans import streams

    out = streams.wiki_hourly_window_stream_job(spark, _stored_in_files(spark, [event("a", "10:00")], [event("b", "10:20", type="log"), event("c", "11:00")]))
    assert sorted((r.window_start.hour, r.events, r.edits) for r in out.collect()) == [(10, 2, 1), (11, 1, 1)]

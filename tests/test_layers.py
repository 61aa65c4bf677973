"""The chain of stored layers: news only, any order of arrival, and restarts (all rows made up for the tests)."""

import os
import random

import pytest

from rillet import schemas
from rillet.operators.summary import ENTERS, SUMMARY, EditSummary, edit_shares, summarize_shares
from rillet.settings import Settings
from rillet.streaming import layers as L
from tests.rows import A, AS_OF, bronze_df, bronze_row, iso

SNAPSHOT = '{"wiki_code": "w1", "language_name": "One", "project_type": "news", "is_closed": false, "_snapshot_fetched_at": "2024-01-01T00:00:00Z"}\n'


def events():
    """Copies of events that differ in user, wiki and day, so that the row kept decides the summary."""
    rng = random.Random(4)
    rows = []
    for k in range(60):
        rows.append(bronze_row(
            _event_id=f"e{rng.randrange(25)}", _ingested_at=iso(A - rng.randrange(50)), user=rng.choice(["a", "b", "c", None]),
            wiki=rng.choice(["w1", "w2"]), meta_offset=k, length_new=rng.choice([5, 30, None]),
            type=rng.choice(["edit"] * 5 + ["bad"]), **rng.choice([{}, {"dt": None}, {"timestamp": A - 86400, "dt": AS_OF.date().replace(day=30)}])))
    return rows


def land(spark, rows, folder):
    (bronze_df(spark, rows).select(*schemas.LANDING.names, "dt", "hour").coalesce(1)
     .write.mode("append").partitionBy("dt", "hour").parquet(folder))


def files(folder):
    return {os.path.join(top, name): os.path.getmtime(os.path.join(top, name))
            for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def results(spark, layers):
    valid = L.valid_table(spark, layers).select("_event_id", "user", "wiki", "dt", "meta_offset")
    return sorted(map(repr, valid.collect())), sorted(map(repr, L.summary_with_wikis(spark, layers).collect()))


@pytest.fixture(scope="module")
def at_once(spark, tmp_path_factory):
    """All events in one run."""
    root = str(tmp_path_factory.mktemp("at_once"))
    os.mkdir(f"{root}/snapshots")
    open(f"{root}/snapshots/1.json", "w").write(SNAPSHOT)
    land(spark, events(), f"{root}/landing")
    layers = L.Layers(f"{root}/layers")
    L.run_layers(spark, f"{root}/landing", f"{root}/snapshots", layers, Settings(), AS_OF)
    return root, layers


def test_summary_equals_a_recount_and_a_second_run_changes_nothing(spark, at_once):
    root, layers = at_once
    valid = L.valid_table(spark, layers)
    assert valid.count() == valid.select("_event_id").distinct().count()
    recount = summarize_shares(edit_shares(valid.selectExpr("*", f"true AS {ENTERS}")))
    columns = ["wiki", "dt", "total_edits", "unique_editors", "net_content_change"]
    assert sorted(map(repr, recount.select(columns).collect())) == sorted(map(repr, layers.summary.read(spark).select(columns).collect()))
    assert {r.language_name for r in L.summary_with_wikis(spark, layers).collect() if r.wiki == "w1"} == {"One"}
    assert L.rejected_table(spark, layers).count() == sum(r["type"] == "bad" for r in events())
    before = files(layers.root)
    L.run_layers(spark, f"{root}/landing", f"{root}/snapshots", layers, Settings(), AS_OF)
    assert files(layers.root) == before


def test_order_of_arrival_and_a_restart_do_not_matter(spark, at_once, tmp_path, monkeypatch):
    root, all_at_once = at_once
    rows = sorted(events(), key=lambda r: r["_ingested_at"], reverse=True)  # the rows to keep come last
    layers = L.Layers(str(tmp_path / "layers"))
    add = EditSummary.add

    def fail_after_writing(self, changes, batch):
        add(self, changes, batch)
        raise RuntimeError("stopped for the test")

    for k, begin in enumerate(range(0, len(rows), 20)):
        land(spark, rows[begin:begin + 20], str(tmp_path / "landing"))
        if k == 1:
            monkeypatch.setattr(EditSummary, "add", fail_after_writing)
            with pytest.raises(Exception, match="stopped for the test"):
                L.run_layers(spark, str(tmp_path / "landing"), f"{root}/snapshots", layers, Settings(), AS_OF)
            monkeypatch.setattr(EditSummary, "add", add)
        L.run_layers(spark, str(tmp_path / "landing"), f"{root}/snapshots", layers, Settings(), AS_OF, max_files=2)
    assert results(spark, layers) == results(spark, all_at_once)


def test_no_files_give_empty_tables(spark, tmp_path):
    for name in ("landing", "snapshots"):
        os.mkdir(tmp_path / name)
    layers = L.Layers(str(tmp_path / "layers"))
    L.run_layers(spark, str(tmp_path / "landing"), str(tmp_path / "snapshots"), layers, Settings())
    assert results(spark, layers) == ([], [])


def test_summary_writes_changed_groups_only(spark, tmp_path):
    columns = f"type string, wiki string, user string, dt date, length_old long, length_new long, {ENTERS} boolean"
    first, other = AS_OF.date(), AS_OF.date().replace(day=1)
    summary = EditSummary(str(tmp_path))
    summary.add(spark.createDataFrame([("edit", w, u, d, 1, 4, True) for w in ("x", "y", None) for u in ("a", "b") for d in (first, other)],
                                      columns), 0)
    # One editor of x leaves and comes back with the same sizes; y loses an edit, and all edits of the wiki without name go.
    summary.add(spark.createDataFrame(
        [("edit", "x", "a", first, 1, 4, False), ("edit", "x", "a", first, 0, 3, True), ("edit", "y", "b", other, 1, 4, False)]
        + [("edit", None, u, first, 1, 4, False) for u in ("a", "b")], columns), 1)
    written = spark.read.schema(SUMMARY).parquet(f"{tmp_path}/groups/_batch_id=1").collect()
    assert sorted((str(r.wiki), r.dt, r.total_edits) for r in written) == [("None", first, 0), ("y", other, 1)]
    assert summary.read(spark).count() == 5
    plan = summary._stored(spark, "shares", "wiki string, dt date").filter("dt = DATE '2024-01-31'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan

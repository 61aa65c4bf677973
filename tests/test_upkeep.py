"""Erasure, repair, new fields and tables by name (all rows made up for the tests)."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import changes as C
from rillet.operators.editors import edit_context, editor_retention, wiki_overlap
from rillet.operators.quality import stage_events
from rillet.operators.rescued import recover_fields
from rillet.plans import upkeep
from rillet.plans.silver import rejected_events, valid_events, write_silver_table
from rillet.settings import Settings
from rillet.sources.catalog import publish
from rillet.streaming.silver import register_silver_tables
from tests.rows import A, AS_OF, bronze_df, bronze_row, iso
from tests.test_changes import T1, T2, change

DAY = AS_OF.date()


def files_by_day(spark, name):
    found = spark.table(name).select("dt", F.input_file_name().alias("file")).distinct().collect()
    return {day: {r.file for r in found if r.dt == day} for day in {r.dt for r in found}}


def test_erasure_rewrites_only_days_that_hold_something(spark, tmp_path):
    days = [DAY, DAY - dt.timedelta(1), DAY - dt.timedelta(2), DAY - dt.timedelta(3), None]
    rows = [bronze_row(_event_id=key, dt=day) for key, day in
            [("gone", days[0]), ("gone", days[0]), ("x", days[0]), ("hidden", days[1]), ("y", days[2]), (None, days[2]), ("gone", days[3]), ("gone", None), ("z", None)]]
    hidden = change(2, "update_after", "hidden", 1, T2)
    log = spark.createDataFrame([change(1, "insert", "gone", 1, T1), change(2, "delete", "gone", 1, T2), change(1, "insert", "y", 1, T1),
                                 (*hidden[:7], None, *hidden[8:])], schemas.CHANGE_LOG)
    publish(bronze_df(spark, rows), "erasure_test", f"{tmp_path}/a", "made up", schemas.BRONZE, {}, ("dt",))
    before = files_by_day(spark, "erasure_test")
    assert set(upkeep.erase_from_table(spark, "erasure_test", log, f"{tmp_path}/b")) == {days[0], days[1], days[3], None}
    left = spark.table("erasure_test").select("_event_id", "user").collect()
    assert sorted(map(tuple, left), key=repr) == [("hidden", None), ("x", "Editor"), ("y", "Editor"), ("z", "Editor"), (None, "Editor")]
    after = files_by_day(spark, "erasure_test")
    assert after[days[2]] == before[days[2]] and days[3] not in after and after[days[0]].isdisjoint(before[days[0]])
    assert upkeep.erase_from_table(spark, "erasure_test", log, f"{tmp_path}/c") == [] and not os.path.exists(tmp_path / "c")


REPAIRS = {  # what is wrong with the row: columns changed by its repair, or None where it still fails
    "type": ({"type": " Edit "}, ["type"]), "title": ({"title": "a\x01b\tc"}, ["title"]),
    "millis": ({"timestamp": A * 1000 + 999}, ["timestamp"]), "micros": ({"timestamp": A * 10 ** 6}, ["timestamp"]),
    "day": ({"dt": DAY - dt.timedelta(5)}, ["dt"]), "both": ({"type": "LOG", "dt": DAY + dt.timedelta(1)}, ["type", "dt"]),
    "unknown": ({"type": "external"}, None), "wiki": ({"wiki": None, "type": "NEW"}, None),
    "future": ({"timestamp": A + 9999}, None),
}


def test_repaired_events_change_tables_once(spark, tmp_path):
    rows = [bronze_row(_event_id=key, **wrong) for key, (wrong, _) in REPAIRS.items()]
    rows += [bronze_row(_event_id="fine"), bronze_row(_event_id="fine", type="EDIT"), bronze_row(_event_id=None, type="EDIT"),
             bronze_row(_event_id="type", type="edit ", _ingested_at=iso(A - 5), user="first")]
    bronze = bronze_df(spark, rows)
    staged = stage_events(bronze)
    valid, rejected = f"{tmp_path}/valid", f"{tmp_path}/rejected"
    write_silver_table(spark, valid_events(staged), schemas.VALID, "valid", valid)
    write_silver_table(spark, rejected_events(staged), schemas.REJECTED, "rejected", rejected)
    register_silver_tables(spark, valid, rejected, "repair_test")
    names = ("repair_test_silver_valid", "repair_test_silver_rejected")
    returned = {r._event_id: r for r in upkeep.return_repaired(spark, bronze, *names, f"{tmp_path}/1", Settings()).collect()}
    assert {key: r.repaired for key, r in returned.items()} == {key: changed for key, (_, changed) in REPAIRS.items() if changed}
    assert returned["type"].user == "first" and returned["title"].title == "ab\tc" and returned["day"].dt == DAY
    assert {int(returned[key].timestamp.replace(tzinfo=dt.timezone.utc).timestamp()) for key in ("millis", "micros")} == {A}

    def tables():
        return [sorted(map(repr, spark.table(name).drop("_silver_loaded_at").collect())) for name in names]

    after = tables()
    assert {r._event_id for r in spark.table(names[0]).collect()} == {"fine", *returned}
    assert sorted(str(r._event_id) for r in spark.table(names[1]).collect()) == ["None", "future", "unknown", "wiki"]
    assert upkeep.return_repaired(spark, bronze, *names, f"{tmp_path}/2", Settings()).count() == 0
    assert tables() == after


def test_fields_are_recovered_by_their_type(spark):
    cases = {
        '{"comment":"x","tags":["a",null],"id":"n/a","none":null}': ("x", ["a", None], '{"id":"n/a"}'),
        '{"comment":"","tags":[]}': ("", [], None), '{"comment":5,"tags":["a",1]}': (None, None, '{"comment":5,"tags":["a",1]}'),
        '{"comment":null,"deep":{"comment":"y"}}': (None, None, '{"deep":{"comment":"y"}}'), "{}": (None, None, None),
        "[1]": (None, None, "[1]"), "no json {": (None, None, "no json {"), None: (None, None, None), '{"tags":[null]}': (None, [None], None),
    }
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(cases)], "k int, _rescued_data string")
    got = {r.k: (r.comment, r.tags, r._rescued_data) for r in recover_fields(rows, ["comment"], ["tags"]).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())


def test_newer_rows_get_back_what_landed(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/change_events_v2.parquet").select("meta.id", "_ingested_at", "meta.offset", "comment", "tags")
    stored = upkeep.drift_backfill_job(spark, sf001).filter("_schema_version = '2.0'").select("meta.id", "_ingested_at", "meta.offset", "comment", "tags")
    assert landed.exceptAll(stored).count() == 0 and stored.exceptAll(landed).count() == 0 and stored.count() > 100


def test_overlap_with_one_very_active_editor(spark):
    wikis = [f"w{k:03}" for k in range(90)]
    rows = [("everywhere", w, None) for w in wikis] + [(f"u{k}", wikis[k * j % 90], False) for k in range(60) for j in (1, 2, 3)]
    rows += [("robot", w, True) for w in wikis] + [(None, w, False) for w in wikis] + [("u1", None, False)] + rows[:5]
    got = {(r.wiki_a, r.wiki_b): (r.shared, r.editors_a, r.editors_b, r.jaccard)
           for r in wiki_overlap(spark.createDataFrame(rows, "user string, wiki string, bot boolean"), block=7).collect()}
    editors = {w: {u for u, own, bot in rows if own == w and u and not bot} for w in wikis}
    assert got == {(a, b): (len(editors[a] & editors[b]), len(editors[a]), len(editors[b]), len(editors[a] & editors[b]) / len(editors[a] | editors[b]))
                   for a, b in itertools.combinations(wikis, 2)}


def test_retention_counts_every_person_once(spark):
    day = [DAY + dt.timedelta(k) for k in range(4)]
    rows = [("a", day[0]), ("a", day[0]), ("a", day[3]), ("b", day[0]), ("c", day[1]), ("c", day[2]), (None, day[0]), ("d", None)]
    frame = spark.createDataFrame([(*r, None) for r in rows] + [("bot", day[0], True)], "user string, dt date, bot boolean")
    assert sorted(map(tuple, editor_retention(frame).collect())) == [
        (day[0], 0, 2, 2, 1.0), (day[0], 3, 2, 1, 0.5), (day[1], 0, 1, 1, 1.0), (day[1], 1, 1, 1, 1.0)]


def test_edit_context_matches_brute_force(spark):
    rng = random.Random(5)
    # One editor and one page have most edits; seconds repeat, and some gaps last for hours.
    times = [rng.choice((0, 3599, 3600, 3601, 7200, 40000)) + rng.randint(0, 40) for _ in range(300)]
    rows = [(k, "edit", rng.choice(("busy", "busy", "busy", "b", "c", None)), "w", rng.choice(("hot", "hot", "x", None)), t)
            for k, t in enumerate(times)]
    frame = spark.createDataFrame(rows + [(900, "log", "busy", "w", "hot", 1), (901, "edit", "busy", "w", "hot", None)],
                                  "_event_id int, type string, user string, wiki string, title string, second long")
    got = {r[0]: tuple(r)[1:] for r in edit_context(frame.withColumn("timestamp", F.timestamp_seconds("second"))).collect()}
    want = {}
    for key, _, user, _, title, t in rows:
        own = [r[5] for r in rows if r[2] == user and r[5] < t]
        page = [r for r in rows if r[4] == title and r[5] < t]
        editor = (len(own), sum(s >= t - 3600 for s in own), t - max(own) if own else None) if user else (None,) * 3
        want[key] = (*editor, len(page), len({r[2] for r in page} - {None}), t - max(r[5] for r in page) if page else None)
    assert got == want


@pytest.mark.parametrize("table,key,status,fields", [
    ("valid", "same", None, None), ("valid", "old", "outdated", ["length_old"]), ("valid", "deleted", "undeleted", []),
    ("rejected", "deleted", "undeleted", []), ("rejected", "same", "rejected", []), (None, "same", "missing", []), (None, "deleted", None, None)])
def test_reconciliation_statuses(spark, table, key, status, fields):
    log = spark.createDataFrame([change(1, "insert", "same", 1, T1), change(1, "insert", "old", 2, T1), change(1, "insert", "deleted", 1, T1),
                                 change(2, "delete", "deleted", 1, T2)], schemas.CHANGE_LOG).filter(F.col("_event_id") == key)
    own = spark.createDataFrame([change(1, "insert", key, 1, T1)], schemas.CHANGE_LOG).withColumn("_table", F.lit(table)).filter("_table IS NOT NULL")
    got = [(r.status, r.fields) for r in C.reconcile(own.unionByName(own.withColumn("_event_id", F.lit(None))), log).collect()]
    assert got == ([(status, fields)] if status else [])


def test_published_tables_may_be_empty_and_are_replaced(spark, tmp_path):
    for rows in (0, 2):
        folder = f"{tmp_path}/{rows}"
        bronze_df(spark, [bronze_row(_event_id=str(k)) for k in range(2)]).limit(rows).write.parquet(f"{folder}/change_events.parquet")
        spark.createDataFrame([], schemas.DIMENSION_FILE).write.parquet(f"{folder}/wiki_snapshot.parquet")
        got = {r.table_name: r for r in upkeep.publish_tables_job(spark, folder).collect()}
        assert {name: r.rows for name, r in got.items()} == {"bronze": rows, "valid": rows, "rejected": 0, "dimension": 0}
        assert got["rejected"].subtype == "rejected" and got["valid"].subtype is None and all(r.comment for r in got.values())
        for name, schema in (("rillet_bronze", schemas.BRONZE), ("rillet_silver_valid", schemas.VALID), ("rillet_silver_rejected", schemas.REJECTED)):
            assert [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]

"""Single-row cases of conformance and the quality rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.operators.quality import stage_events
from rillet.operators.shape import conform_events
from rillet.settings import Settings
from tests.rows import A, bronze_df, bronze_row, iso

CASES = [
    ({}, []),
    ({"_event_id": None}, ["completeness"]),
    ({"title": None}, ["completeness"]),
    ({"wiki": None}, ["completeness"]),
    ({"meta": None}, ["completeness"]),
    ({"meta_dt": "garbage"}, ["completeness"]),
    ({"title": ""}, []),
    ({"id": None}, []),
    ({"type": None}, []),
    ({"timestamp": None}, []),
    ({"dt": None}, []),
    ({"_ingested_at": None}, []),
    ({"type": "external"}, ["validity"]),
    ({"type": "Edit"}, ["validity"]),
    ({"type": " edit"}, ["validity"]),
    ({"title": "a\u0000b"}, ["validity"]),
    ({"title": "a\u0008b"}, ["validity"]),
    ({"title": "a\u000bb"}, ["validity"]),
    ({"title": "a\u000cb"}, ["validity"]),
    ({"title": "a\u000eb"}, ["validity"]),
    ({"title": "a\u001fb"}, ["validity"]),
    ({"title": "a\tb"}, []),
    ({"title": "a\nb"}, []),
    ({"title": "a\rb"}, []),
    ({"title": "a\u007fb"}, []),
    ({"title": "a\u0085b"}, []),
    ({"user": "a\u0007b"}, []),
    ({"type": "Edit", "title": "x\u0007"}, ["validity"]),
    ({"type": "new", "length_old": None}, []),
    ({"type": "new", "length_old": 0}, []),
    ({"type": "new", "length_old": 5}, ["accuracy"]),
    ({"type": "new", "length_old": -1}, ["accuracy"]),
    ({"timestamp": A + 300}, []),
    ({"timestamp": A + 301}, ["accuracy"]),
    ({"timestamp": A * 1000}, ["accuracy", "consistency"]),
    ({"timestamp": A * 1_000_000}, ["accuracy", "consistency"]),
    ({"dt": dt.date(2024, 1, 30)}, ["consistency"]),
    ({"hour": 5}, []),
    ({"timestamp": 946857600, "dt": dt.date(2000, 1, 3), "hour": 0}, []),
    ({"wiki": None, "type": "new", "length_old": 5, "title": "t\u0007", "dt": dt.date(2024, 1, 30)},
     ["completeness", "validity", "accuracy", "consistency"]),
]


@pytest.fixture(scope="module")
def staged_cases(spark):
    rows = [bronze_row(server_url=str(i), **change) for i, (change, _) in enumerate(CASES)]
    out = stage_events(bronze_df(spark, rows)).select("server_url", "_dq_failure_reasons").collect()
    return {int(r.server_url): r._dq_failure_reasons for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reasons(staged_cases, i):
    assert staged_cases[i] == CASES[i][1], CASES[i][0]


def test_optional_rules(spark):
    rows = [bronze_row(id=1, hour=5),
            bronze_row(id=2, timestamp=946857600, dt=dt.date(2000, 1, 3), hour=0)]
    on = Settings(min_year=2001, check_partition_hour=True)
    got = {r.id: r._dq_failure_reasons
           for r in stage_events(bronze_df(spark, rows), on).collect()}
    assert got == {1: ["consistency"], 2: ["accuracy"]}


def test_settings_change_thresholds(spark):
    rows = [bronze_row(id=1, timestamp=A + 200), bronze_row(id=2, _ingested_at=iso(A + 100))]
    tight = Settings(future_tolerance_seconds=100, late_threshold_seconds=50)
    got = {r.id: (r._dq_failure_reasons, r._is_late_arrival)
           for r in stage_events(bronze_df(spark, rows), tight).collect()}
    assert got == {1: (["accuracy"], False), 2: ([], True)}


@pytest.mark.parametrize("ingested,latency,late", [
    (iso(A + 600), 600, False), (iso(A + 601), 601, True), (iso(A - 5), -5, False), (None, None, False),
])
def test_latency_and_late_flag(spark, ingested, latency, late):
    row = conform_events(bronze_df(spark, [bronze_row(_ingested_at=ingested)])).first()
    assert (row._ingestion_latency_seconds, row._is_late_arrival) == (latency, late)


def test_latency_truncates_each_clock(spark):
    row = conform_events(bronze_df(spark, [bronze_row(meta_dt=iso(A + 0.9), _ingested_at=iso(A + 1.1))])).first()
    assert row._ingestion_latency_seconds == 1


def test_null_meta_gives_null_fields_and_no_latency(spark):
    row = conform_events(bronze_df(spark, [bronze_row(meta=None)])).first()
    assert row.meta_dt is None and row.meta_offset is None and row._ingestion_latency_seconds is None
    assert row._is_late_arrival is False


@pytest.mark.parametrize("raw,nfc", [
    ("é", "é"), ("Å", "Å"), ("ﬁ", "ﬁ"), ("plain", "plain"), (None, None),
])
def test_nfc(spark, raw, nfc):
    row = conform_events(bronze_df(spark, [bronze_row(title=raw, user=raw)])).first()
    assert row.title == nfc and row.user == nfc


def test_nfc_is_idempotent(spark):
    once = conform_events(bronze_df(spark, [bronze_row(title="Café Å")]))
    twice = conform_events(once.select(
        *[F.col(c) for c in ["id", "type", "title", "user", "bot", "wiki"]],
        F.lit(A).alias("timestamp"), *[F.lit(None).alias(c) for c in ["server_url"]],
        F.lit(None).cast("struct<uri:string,request_id:string,id:string,dt:string,domain:string,"
                         "stream:string,topic:string,partition:bigint,offset:bigint>").alias("meta"),
        F.lit(None).cast("struct<old:bigint,new:bigint>").alias("length"),
        *[F.lit(None).cast("string").alias(c) for c in ["_event_id", "_ingested_at",
                                                          "_producer_instance", "_extra_fields",
                                                          "_schema_version"]],
        F.lit(None).cast("date").alias("dt"), F.lit(None).cast("int").alias("hour"),
        F.lit(None).cast("string").alias("_rescued_data"),
        F.current_timestamp().alias("_bronze_loaded_at")))
    assert once.first().title == twice.first().title


@pytest.mark.parametrize("text,expected", [
    ("2026-03-08T23:00:11.250Z", dt.datetime(2026, 3, 8, 23, 0, 11, 250000)),
    ("2026-03-08 23:00", dt.datetime(2026, 3, 8, 23, 0)),
    ("2026-03-08T23:00+02:00", dt.datetime(2026, 3, 8, 21, 0)),
    ("2026-03-08T23:00:11-05:30", dt.datetime(2026, 3, 9, 4, 30, 11)),
    ("2026-03-08T23:00:11+00:00", dt.datetime(2026, 3, 8, 23, 0, 11)),
    ("2026-13-45T25:61:00Z", None), ("n/a", None), ("", None), ("pending", None),
    ("2026-03-08", None), (" 2026-03-08T23:00:11Z", None), ("0", None),
])
def test_timestamp_text_rule(spark, text, expected):
    row = conform_events(bronze_df(spark, [bronze_row(meta_dt=text)])).first()
    assert row.meta_dt == expected


def test_epoch_clamp_and_null(spark):
    rows = [bronze_row(id=1, timestamp=None), bronze_row(id=2, timestamp=A * 1_000_000)]
    got = {r.id: r.timestamp for r in conform_events(bronze_df(spark, rows)).collect()}
    assert got == {1: None, 2: dt.datetime(9999, 12, 31, 23, 59, 59)}

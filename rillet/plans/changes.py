"""Change-log jobs over the upstream event change log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import changes as C
from rillet.plans.silver import STAGED_EVENTS_SQL, kept_valid_columns, rejected_events, staged_events
from rillet.settings import resolve
from rillet.sources.tables import read_table

CHANGE_TABLE = "event_changes"
AUDIT_TIME = _dt.datetime(2026, 3, 9, 0, 0, 0)


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANGE_TABLE)


def _utc(moment: _dt.datetime):
    """A naive datetime read as UTC, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def state_as_of_job(spark, tables_dir, as_of: _dt.datetime = AUDIT_TIME):
    """The event table as it stood at a commit time, rebuilt from the change log."""
    return C.state_as_of(change_log(spark, tables_dir), _utc(as_of))


def change_feed_job(spark, tables_dir, before: _dt.datetime = AUDIT_TIME):
    """Inserts, updates and deletes between an earlier state and the current one."""
    changes = change_log(spark, tables_dir)
    latest = changes.agg(F.max("_version")).first()[0]
    return C.change_feed(changes, _utc(before), F.lit(latest))


def skip_change_commits_job(spark, tables_dir):
    """Append-only view: versions holding any update or delete are skipped whole."""
    return C.skip_change_commits(change_log(spark, tables_dir))


def commit_summary_job(spark, tables_dir):
    """Inserted, updated, deleted and touched keys per version."""
    return C.commit_summary(change_log(spark, tables_dir))


def correction_report_job(spark, tables_dir):
    """How often upstream corrections change each event field."""
    return C.correction_report(change_log(spark, tables_dir))


def deleted_events_job(spark, tables_dir):
    """Events deleted upstream and not restored."""
    return C.deleted_events(change_log(spark, tables_dir))


def silver_tables(spark, tables_dir) -> DataFrame:
    """Rows of both silver tables in the merge layout, valid rows with no reasons."""
    cols = ["_event_id", *C.DATA]
    staged = staged_events(spark, tables_dir)
    valid = kept_valid_columns(staged, cols).select(
        F.lit("valid").alias("_table"), *cols,
        F.array().cast("array<string>").alias("_dq_failure_reasons"))
    rejected = rejected_events(staged).select(F.lit("rejected").alias("_table"), *cols,
                                              "_dq_failure_reasons")
    return valid.unionByName(rejected)


def apply_changes_job(spark, tables_dir):
    """Valid and rejected tables after merging upstream corrections and deletes."""
    return C.apply_changes(silver_tables(spark, tables_dir), change_log(spark, tables_dir),
                           resolve(spark))


def source_reconciliation_job(spark, tables_dir):
    """Events on which the silver tables and the upstream change log disagree."""
    return C.reconcile(silver_tables(spark, tables_dir), change_log(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_DATA_SQL = ('id, type, title, "user", bot, wiki, timezone(\'UTC\', "timestamp") AS "timestamp", '
             "timezone('UTC', meta_dt) AS meta_dt, length_old, length_new, dt")
_RANK = "CASE _change_type WHEN 'delete' THEN 0 WHEN 'insert' THEN 1 ELSE 2 END"
_DECIDING = f"""
c AS (SELECT DISTINCT * FROM event_changes WHERE _change_type <> 'update_before'),
before AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _event_id
             ORDER BY _version DESC, {_RANK} DESC) AS rn
           FROM c WHERE _commit_timestamp <= TIMESTAMPTZ '2026-03-09 00:00:00+00') WHERE rn = 1),
after AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _event_id
             ORDER BY _version DESC, {_RANK} DESC) AS rn FROM c) WHERE rn = 1)
"""
STATE_AS_OF_SQL = f"WITH {_DECIDING} SELECT _event_id, {_DATA_SQL} FROM before WHERE _change_type <> 'delete'"
CHANGE_FEED_SQL = f"""WITH {_DECIDING},
b AS (SELECT _event_id, {_DATA_SQL} FROM before WHERE _change_type <> 'delete'),
a AS (SELECT _event_id, {_DATA_SQL} FROM after WHERE _change_type <> 'delete'),
v AS (SELECT max(_version) AS v FROM event_changes)
SELECT a.*, 'insert' AS _change_type, (SELECT v FROM v) AS _version
FROM a WHERE _event_id NOT IN (SELECT _event_id FROM b)
UNION ALL
SELECT b.*, 'delete', (SELECT v FROM v) FROM b WHERE _event_id NOT IN (SELECT _event_id FROM a)
UNION ALL
SELECT b.*, 'update_before', (SELECT v FROM v) FROM b JOIN a USING (_event_id)
WHERE (b.id, b.type, b.title, b."user", b.bot, b.wiki, b."timestamp", b.meta_dt, b.length_old, b.length_new, b.dt)
      IS DISTINCT FROM (a.id, a.type, a.title, a."user", a.bot, a.wiki, a."timestamp", a.meta_dt, a.length_old, a.length_new, a.dt)
UNION ALL
SELECT a.*, 'update_after', (SELECT v FROM v) FROM b JOIN a USING (_event_id)
WHERE (b.id, b.type, b.title, b."user", b.bot, b.wiki, b."timestamp", b.meta_dt, b.length_old, b.length_new, b.dt)
      IS DISTINCT FROM (a.id, a.type, a.title, a."user", a.bot, a.wiki, a."timestamp", a.meta_dt, a.length_old, a.length_new, a.dt)
"""
SKIP_CHANGE_COMMITS_SQL = """
SELECT _version, _change_type, timezone('UTC', _commit_timestamp) AS _commit_timestamp, _event_id,
       id, type, title, "user", bot, wiki, timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', meta_dt) AS meta_dt, length_old, length_new, dt
FROM event_changes
WHERE _version NOT IN (SELECT _version FROM event_changes WHERE _change_type <> 'insert')
"""
COMMIT_SUMMARY_SQL = """
SELECT _version, timezone('UTC', max(_commit_timestamp)) AS _commit_timestamp,
       count(DISTINCT _event_id) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(DISTINCT _event_id) FILTER (WHERE _change_type = 'update_after') AS updates,
       count(DISTINCT _event_id) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(DISTINCT _event_id) AS keys
FROM event_changes GROUP BY _version
"""
CORRECTION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM event_changes),
p AS (SELECT b.*, a.id AS a_id, a.type AS a_type, a.title AS a_title, a."user" AS a_user, a.bot AS a_bot,
             a.wiki AS a_wiki, a."timestamp" AS a_timestamp, a.meta_dt AS a_meta_dt,
             a.length_old AS a_length_old, a.length_new AS a_length_new, a.dt AS a_dt
      FROM d b JOIN d a ON a._event_id = b._event_id AND a._version = b._version
      WHERE b._change_type = 'update_before' AND a._change_type = 'update_after'),
u AS (
  SELECT 'id' AS field, count(*) FILTER (WHERE id IS DISTINCT FROM a_id) AS updates FROM p
  UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS DISTINCT FROM a_type) FROM p
  UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS DISTINCT FROM a_title) FROM p
  UNION ALL SELECT 'user', count(*) FILTER (WHERE "user" IS DISTINCT FROM a_user) FROM p
  UNION ALL SELECT 'bot', count(*) FILTER (WHERE bot IS DISTINCT FROM a_bot) FROM p
  UNION ALL SELECT 'wiki', count(*) FILTER (WHERE wiki IS DISTINCT FROM a_wiki) FROM p
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS DISTINCT FROM a_timestamp) FROM p
  UNION ALL SELECT 'meta_dt', count(*) FILTER (WHERE meta_dt IS DISTINCT FROM a_meta_dt) FROM p
  UNION ALL SELECT 'length_old', count(*) FILTER (WHERE length_old IS DISTINCT FROM a_length_old) FROM p
  UNION ALL SELECT 'length_new', count(*) FILTER (WHERE length_new IS DISTINCT FROM a_length_new) FROM p
  UNION ALL SELECT 'dt', count(*) FILTER (WHERE dt IS DISTINCT FROM a_dt) FROM p)
SELECT field, updates FROM u WHERE updates > 0
"""
DELETED_EVENTS_SQL = f"""WITH {_DECIDING}
SELECT _version AS deleted_version, _event_id, {_DATA_SQL} FROM after WHERE _change_type = 'delete'
"""
APPLY_CHANGES_SQL = "WITH " + STAGED_EVENTS_SQL + ", " + _DECIDING + r"""
, start AS (
  SELECT 'valid' AS _table, _event_id, id, type, title, "user", bot, wiki, "timestamp", meta_dt,
         length_old, length_new, dt, []::VARCHAR[] AS _dq_failure_reasons FROM valid
  UNION ALL
  SELECT 'rejected', _event_id, id, type, title, "user", bot, wiki, "timestamp", meta_dt,
         length_old, length_new, dt, _dq_failure_reasons FROM rejected),
fresh AS (
  SELECT _event_id, id, type, title AS raw_title,
         array_to_string(list_transform(string_split(title, chr(0)), lambda p: nfc_normalize(p)), chr(0)) AS title,
         array_to_string(list_transform(string_split("user", chr(0)), lambda p: nfc_normalize(p)), chr(0)) AS "user",
         bot, wiki, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', meta_dt) AS meta_dt,
         length_old, length_new, dt, timezone('UTC', _commit_timestamp) AS commit_ts
  FROM after WHERE _change_type <> 'delete'),
checked AS (
  SELECT *, list_filter([
      CASE WHEN _event_id IS NULL OR title IS NULL OR wiki IS NULL OR meta_dt IS NULL THEN 'completeness' END,
      CASE WHEN type NOT IN ('edit', 'new', 'log', 'categorize')
             OR regexp_matches(raw_title, '[\x00-\x08\x0B\x0C\x0E-\x1F]') THEN 'validity' END,
      CASE WHEN (type = 'new' AND length_old IS NOT NULL AND length_old <> 0)
             OR epoch_us("timestamp") > epoch_us(commit_ts) + 300000000 THEN 'accuracy' END,
      CASE WHEN dt <> CAST("timestamp" AS DATE) THEN 'consistency' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM fresh)
SELECT * FROM start WHERE _event_id IS NULL OR _event_id NOT IN (SELECT _event_id FROM after)
UNION ALL
SELECT CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'rejected' END, _event_id, id, type, title, "user",
       bot, wiki, "timestamp", meta_dt, length_old, length_new, dt, reasons
FROM checked
"""


def apply_changes_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver tables after streaming the change log through the correction flow."""
    from rillet.streaming.corrections import current_tables, run_corrections
    from rillet.workspace import new_run_dir

    root = new_run_dir(spark, "corrections")
    run_corrections(spark, tables_dir, root, resolve(spark), glob=f"{CHANGE_TABLE}.parquet")
    return current_tables(spark, silver_tables(spark, tables_dir), root)


APPLY_CHANGES_STREAM_SQL = APPLY_CHANGES_SQL
_NFC = "array_to_string(list_transform(string_split({0}, chr(0)), lambda p: nfc_normalize(p)), chr(0))"
_FIELD_PAIRS = [(c, f'w."{c}"', f'v."{c}"') for c in C.DATA]
_FIELD_PAIRS = [(c, *(f"trunc(epoch_us({x}) / 1000000)" for x in own)) if c in ("timestamp", "meta_dt")
                else (c, _NFC.format(own[0]), own[1]) if c in ("title", "user") else (c, *own) for c, *own in _FIELD_PAIRS]
SOURCE_RECONCILIATION_SQL = "WITH " + STAGED_EVENTS_SQL + ", " + _DECIDING + f""",
w AS (SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', meta_dt) AS meta_dt) FROM after),
compared AS (
  SELECT w._event_id, CASE
      WHEN w._change_type = 'delete' THEN
        CASE WHEN v._event_id IS NOT NULL OR w._event_id IN (SELECT _event_id FROM rejected) THEN 'undeleted' END
      WHEN v._event_id IS NULL THEN
        CASE WHEN w._event_id IN (SELECT _event_id FROM rejected WHERE _event_id IS NOT NULL) THEN 'rejected' ELSE 'missing' END
      ELSE 'outdated' END AS status,
    list_filter([{', '.join(f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{c}' END" for c, a, b in _FIELD_PAIRS)}],
                lambda x: x IS NOT NULL) AS fields
  FROM w LEFT JOIN valid v ON v._event_id = w._event_id)
SELECT _event_id, status, CASE WHEN status = 'outdated' THEN fields ELSE []::VARCHAR[] END AS fields
FROM compared WHERE status IS NOT NULL AND (status <> 'outdated' OR len(fields) > 0)
"""

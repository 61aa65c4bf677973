"""Streaming jobs: each runs its streams over the available input and returns the
rows of the table it maintains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas
from rillet.operators.quality import route_valid, stage_events
from rillet.operators.summary import ENTERS, EditSummary
from rillet.plans.dimension import DIMENSION_CTE_SQL, current_dimension
from rillet.plans.reports import EDIT_SUMMARY_SQL
from rillet.plans.silver import STAGED_EVENTS_SQL
from rillet.settings import resolve
from rillet.streaming import gold
from rillet.streaming import silver as S
from rillet.streaming.sinks import (
    append_to_table,
    read_latest,
    read_latest_groups,
    run,
    run_windows,
    upsert_changelog,
)
from rillet.workspace import new_run_dir

BRONZE_GLOB = "change_events.parquet"


def _flow(spark: SparkSession, name: str) -> S.FlowPaths:
    return S.FlowPaths(new_run_dir(spark, name))


def _valid_table(spark, tables_dir, name):
    settings = resolve(spark)
    paths = _flow(spark, name)
    S.run_valid_stream(spark, tables_dir, paths, settings, glob=BRONZE_GLOB)
    return paths, settings


def silver_valid_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows deduplicated on event id within the watermark, appended by a stream."""
    paths, _ = _valid_table(spark, tables_dir, "valid_stream")
    return S.read_table_rows(spark, paths.valid, schemas.VALID)


def event_quality_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both silver tables written by one flow from one bronze stream."""
    paths = _flow(spark, "quality_flow")
    S.run_flow(spark, tables_dir, paths, resolve(spark), glob=BRONZE_GLOB)
    S.register_flow_tables(spark, paths)
    return S.flow_output(spark, paths)


def _schema(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec)


def _windows(spark: SparkSession, tables_dir: str, name: str, build: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    paths, settings = _valid_table(spark, tables_dir, name)
    windows = build(gold.valid_table_stream(spark, paths.valid), settings.dedup_watermark)
    return run_windows(spark, windows, f"{paths.root}/{name}", paths.checkpoint(name))


def wiki_hourly_window_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling one-hour event-time windows of valid activity per wiki."""
    return _windows(spark, tables_dir, "hourly_windows", gold.hourly_windows)


def sliding_activity_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour activity per wiki sliding every fifteen minutes."""
    return _windows(spark, tables_dir, "sliding_windows", gold.sliding_windows)


def editor_sessions_stream_job(spark, tables_dir):
    """Editing sessions per editor and wiki with a thirty-minute gap, kept current by a stream."""
    paths, _ = _valid_table(spark, tables_dir, "editor_sessions")
    out = f"{paths.root}/editor_sessions"
    q = (gold.valid_table_stream(spark, paths.valid).writeStream
         .option("checkpointLocation", paths.checkpoint("editor_sessions"))
         .foreachBatch(gold.editor_sessions_refresher(spark, paths.valid, out))
         .trigger(availableNow=True).start())
    run(q)
    return read_latest_groups(spark, out, ["wiki", "user"], _schema(
        "wiki string, user string, session_start timestamp, session_end timestamp, "
        "events bigint, pages bigint"))


def enrich_stream_job(spark, tables_dir):
    """Valid rows joined to the current wiki dimension as they flow."""
    paths, _ = _valid_table(spark, tables_dir, "enrich_stream")
    out = f"{paths.root}/enriched"
    enriched = gold.enrich(gold.valid_table_stream(spark, paths.valid),
                           current_dimension(spark, tables_dir))
    run(append_to_table(enriched, out, paths.checkpoint("enriched")))
    return S.read_table_rows(spark, out, _schema(
        "_event_id string, wiki string, dt date, language_name string, project_type string, "
        "is_closed boolean"))


def rejection_alert_stream_job(spark, tables_dir):
    """Five-minute load windows where a wiki's rejection share spikes."""
    settings = resolve(spark)
    root = new_run_dir(spark, "rejection_alerts")
    staged = stage_events(S.bronze_stream(spark, tables_dir, BRONZE_GLOB), settings)
    return run_windows(spark, gold.rejection_windows(staged), f"{root}/alerts", f"{root}/_checkpoints/alerts",
                       gold.alerts)


def late_arrivals_stream_job(spark, tables_dir):
    """Running per-producer count of late valid rows and the worst latency."""
    settings = resolve(spark)
    root = new_run_dir(spark, "late_arrivals")
    staged = stage_events(S.bronze_stream(spark, tables_dir, BRONZE_GLOB), settings)
    run(upsert_changelog(gold.late_arrivals(route_valid(staged)), f"{root}/totals",
                         f"{root}/_checkpoints/totals"))
    return read_latest(spark, f"{root}/totals", ["_producer_instance"], _schema(
        "_producer_instance string, valid_rows bigint, late_rows bigint, max_latency_s bigint"))


def edit_summary_stream_job(spark, tables_dir):
    """The per-wiki, per-day edit summary kept current from a stream of valid rows."""
    paths, _ = _valid_table(spark, tables_dir, "edit_summary_stream")
    summary = EditSummary(f"{paths.root}/edit_summary")
    run(gold.valid_table_stream(spark, paths.valid).withColumn(ENTERS, F.lit(True)).writeStream
        .option("checkpointLocation", paths.checkpoint("edit_summary")).foreachBatch(summary.add)
        .trigger(availableNow=True).start())
    return summary.read(spark)


# ---------------------------------------------------------------- reference SQL
# Which copy of a repeated event the stream keeps is open, so the reference SQL
# covers results that are the same whichever copy survives.

_W = "WITH " + STAGED_EVENTS_SQL

WIKI_HOURLY_WINDOWS_SQL = _W + """
SELECT wiki, time_bucket(INTERVAL 1 HOUR, meta_dt) AS window_start,
       time_bucket(INTERVAL 1 HOUR, meta_dt) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(*) FILTER (WHERE type = 'edit') AS edits
FROM valid GROUP BY ALL
"""
SLIDING_ACTIVITY_SQL = _W + """
, w AS (SELECT wiki, bot, time_bucket(INTERVAL 15 MINUTE, meta_dt) - INTERVAL 15 MINUTE * k AS window_start
        FROM valid, range(0, 4) t(k))
SELECT wiki, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
       count(*) AS events, count(*) FILTER (WHERE bot) AS bot_events
FROM w GROUP BY wiki, window_start
"""
EDITOR_SESSIONS_SQL = _W + """
, r AS (SELECT wiki, "user", meta_dt, title,
               CASE WHEN lag(meta_dt) OVER w IS NULL
                      OR epoch_us(meta_dt) - epoch_us(lag(meta_dt) OVER w) >= 1800000000
                    THEN 1 ELSE 0 END AS new
        FROM valid WHERE "user" IS NOT NULL
        WINDOW w AS (PARTITION BY wiki, "user" ORDER BY meta_dt)),
s AS (SELECT *, sum(new) OVER (PARTITION BY wiki, "user" ORDER BY meta_dt
                                ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT wiki, "user", min(meta_dt) AS session_start, max(meta_dt) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT title) AS pages
FROM s GROUP BY wiki, "user", sid
"""
ENRICH_STREAM_SQL = _W + ", " + DIMENSION_CTE_SQL + """
SELECT v._event_id, v.wiki, v.dt, c.language_name, c.project_type, c.is_closed
FROM valid v LEFT JOIN cur c ON v.wiki = c.wiki_code
"""
REJECTION_ALERT_SQL = _W + """
SELECT wiki, window_start, rows, rejected, rejected / rows AS rejected_share FROM (
  SELECT wiki, time_bucket(INTERVAL 5 MINUTE, _bronze_loaded_at) AS window_start, count(*) AS rows,
         count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) AS rejected
  FROM staged GROUP BY ALL)
WHERE rows >= 20 AND rejected / rows > 0.2
"""
LATE_ARRIVALS_SQL = _W + """
SELECT _producer_instance, count(*) AS valid_rows, count(*) FILTER (WHERE _is_late_arrival) AS late_rows,
       max(_ingestion_latency_seconds) AS max_latency_s
FROM staged WHERE len(_dq_failure_reasons) = 0 GROUP BY _producer_instance
"""
EDIT_SUMMARY_STREAM_SQL = EDIT_SUMMARY_SQL

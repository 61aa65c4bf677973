"""Report jobs over the silver layer, each with reference SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import checks
from rillet.operators import reports as R
from rillet.operators.quality import event_rules, route_valid, stage_events
from rillet.operators.shape import conformed_columns, with_parsed_clocks
from rillet.plans.silver import (
    STAGED_EVENTS_SQL,
    bronze,
    kept_valid_columns,
    staged_events,
    valid_from_bronze,
)
from rillet.settings import resolve
from rillet.sources.tables import read_written, write_table
from rillet.streaming.sinks import register_table
from rillet.workspace import new_run_dir


def _valid(spark, tables_dir, columns):
    """The kept valid rows, only the columns a report reads."""
    return valid_from_bronze(spark, tables_dir, columns)


def edit_summary_job(spark: SparkSession, tables_dir: str,
                     table: str = "rillet_gold_edit_summary") -> DataFrame:
    """Edits per wiki and day; each run writes a new summary and repoints the table."""
    summary = R.edit_summary(_valid(spark, tables_dir, ["type", "wiki", "dt", "user", "length_old", "length_new"]))
    path = new_run_dir(spark, "edit_summary")
    write_table(summary, path)
    register_table(spark, table, path, "Edits per wiki and day from valid events", summary.schema,
                   {"layer": "gold"})
    return read_written(spark, path, summary.schema)


def late_arrival_rate_job(spark, tables_dir):
    """Share of valid rows flagged late, per wiki and partition date."""
    return R.late_arrival_rate(_valid(spark, tables_dir, ["wiki", "dt", "_is_late_arrival"]))


def processing_latency_job(spark, tables_dir):
    """Publication-to-load delay distribution of valid rows, per wiki."""
    kept = kept_valid_columns(staged_events(spark, tables_dir), ["wiki", "_bronze_loaded_at", "meta_dt"])
    return R.processing_latency(kept)


def edits_per_wiki_hour_job(spark, tables_dir):
    """Hourly activity per wiki from valid rows."""
    return R.edits_per_wiki_hour(_valid(spark, tables_dir, ["wiki", "meta_dt", "type", "bot", "user"]))


def top_pages_per_day_job(spark, tables_dir):
    """Ten most changed pages per day."""
    return R.top_pages_per_day(_valid(spark, tables_dir, ["dt", "wiki", "title"]))


def most_active_editors_job(spark, tables_dir):
    """Five editors with the most edits per wiki."""
    return R.most_active_editors(_valid(spark, tables_dir, ["type", "user", "wiki"]))


def bot_share_by_wiki_day_job(spark, tables_dir):
    """Share of valid activity made by bots per wiki and day."""
    return R.bot_share_by_wiki_day(_valid(spark, tables_dir, ["wiki", "dt", "bot"]))


def new_pages_per_day_job(spark, tables_dir):
    """Page creations per wiki and day."""
    return R.new_pages_per_day(_valid(spark, tables_dir, ["type", "wiki", "dt", "title", "length_old"]))


def page_change_totals_job(spark, tables_dir):
    """Per page edit count, net size change and first/last event."""
    return R.page_change_totals(
        _valid(spark, tables_dir, ["type", "wiki", "title", "length_old", "length_new", "timestamp"]))


def editor_daily_activity_job(spark, tables_dir):
    """Per editor and day: events, wikis, bytes added and removed."""
    return R.editor_daily_activity(
        _valid(spark, tables_dir, ["user", "dt", "wiki", "length_old", "length_new"]))


def new_editors_per_day_job(spark, tables_dir):
    """Editors making their first valid change on a wiki, per day."""
    return R.new_editors_per_day(_valid(spark, tables_dir, ["user", "dt", "wiki"]))


def quality_scorecard_job(spark, tables_dir):
    """Daily scorecard of staged, valid and rejected rows."""
    staged = staged_events(spark, tables_dir)
    return R.quality_scorecard(staged, kept_valid_columns(staged, ["dt"]))


def rejection_rate_by_wiki_hour_job(spark, tables_dir):
    """Rejection rate per wiki and landing hour."""
    return R.rejection_rate_by_wiki_hour(staged_events(spark, tables_dir))


def distinct_editors_nfc_job(spark, tables_dir):
    """Distinct editors per wiki before and after NFC normalization."""
    staged = stage_events(bronze(spark, tables_dir), resolve(spark), raw_columns=("user",))
    return R.distinct_editors_nfc(staged)


def title_form_conflicts_job(spark, tables_dir):
    """Titles stored in several Unicode forms with one NFC form."""
    return R.title_form_conflicts(bronze(spark, tables_dir))


def offset_gaps_job(spark, tables_dir):
    """Offset range, gaps and copies per topic partition."""
    return R.offset_gaps(bronze(spark, tables_dir))


def retry_gap_report_job(spark, tables_dir):
    """Event ids that arrived more than once and how far apart."""
    return R.retry_gap_report(bronze(spark, tables_dir))


def rescued_data_report_job(spark, tables_dir):
    """Fields parked in the rescued-data column at ingest."""
    return R.rescued_data_report(bronze(spark, tables_dir))


def producer_health_job(spark, tables_dir):
    """Volume, rejects, repeats, late rows and tail latency per producer."""
    return R.producer_health(staged_events(spark, tables_dir))


def rejection_spike_detector_job(spark, tables_dir):
    """Wiki hours whose rejected count is over three deviations above the wiki's mean."""
    return R.rejection_spike_detector(staged_events(spark, tables_dir))


def watermark_lag_job(spark, tables_dir):
    """Implied dedup watermark, its lag and rows behind it, per bronze load batch."""
    settings = resolve(spark)
    return R.watermark_lag(route_valid(staged_events(spark, tables_dir, settings)),
                           settings.dedup_watermark)


def watermark_lost_rows_job(spark, tables_dir):
    """Valid rows a per-load-batch stream would drop behind the watermark."""
    settings = resolve(spark)
    return R.watermark_lost_rows(route_valid(staged_events(spark, tables_dir, settings)),
                                 settings.dedup_watermark)


def min_year_check_job(spark, tables_dir, year: int = 2001):
    """Rows dated before the year floor, with the optional accuracy rule applied."""
    return R.min_year_check(staged_events(spark, tables_dir), year)


def partition_hour_check_job(spark, tables_dir):
    """Rows whose landing hour disagrees with the event time, with the optional rule applied."""
    return R.partition_hour_check(staged_events(spark, tables_dir))


def schema_version_mix_job(spark, tables_dir):
    """Rows, rejects and day share per landing date and producer schema version."""
    return R.schema_version_mix(staged_events(spark, tables_dir))


def dedup_survivor_audit_job(spark, tables_dir):
    """Repeated passing events: copies, arrival spread, differing contents and the kept copy."""
    staged = staged_events(spark, tables_dir)
    kept = kept_valid_columns(staged, ["_event_id", "_ingested_at", "meta_offset", "_bronze_loaded_at"])
    return R.dedup_survivor_audit(route_valid(staged), kept)


def threshold_what_if_job(spark, tables_dir, tolerances=(0, 300, 3600), late_thresholds=(60, 600, 3600)):
    """Rows affected and rejected under alternative future and late thresholds, in one pass."""
    settings = resolve(spark)
    src = with_parsed_clocks(bronze(spark, tables_dir))
    cols = dict(conformed_columns(src, settings), title=F.col("title"))

    def rejected(tolerance: int):
        rules = event_rules(cols, settings.with_(future_tolerance_seconds=tolerance))
        return F.size(checks.failure_reasons(rules)) > 0

    future = {v: checks.in_future(cols["timestamp"], cols["_bronze_loaded_at"], v) for v in tolerances}
    latency = cols["_ingestion_latency_seconds"]
    base_rejected = rejected(settings.future_tolerance_seconds)
    aggs = []
    for v in tolerances:
        aggs += [F.count_if(F.coalesce(future[v], F.lit(False))).alias(f"fa{v}"),
                 F.count_if(rejected(v)).alias(f"fr{v}")]
    for v in late_thresholds:
        aggs += [F.count_if(F.coalesce(latency > v, F.lit(False))).alias(f"la{v}")]
    aggs.append(F.count_if(base_rejected).alias("base"))
    one = src.agg(*aggs)
    entries = ([F.struct(F.lit("future_tolerance_seconds").alias("setting"),
                         F.lit(v).cast("bigint").alias("value"), F.col(f"fa{v}").alias("affected_rows"),
                         F.col(f"fr{v}").alias("rejected_rows")) for v in tolerances]
               + [F.struct(F.lit("late_threshold_seconds").alias("setting"),
                           F.lit(v).cast("bigint").alias("value"), F.col(f"la{v}").alias("affected_rows"),
                           F.col("base").alias("rejected_rows")) for v in late_thresholds])
    return one.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + STAGED_EVENTS_SQL

EDIT_SUMMARY_SQL = _W + """
SELECT wiki, dt, count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
       CAST(sum(length_new - length_old) AS BIGINT) AS net_content_change
FROM valid WHERE type = 'edit' GROUP BY wiki, dt
"""
LATE_ARRIVAL_RATE_SQL = _W + """
SELECT wiki, dt, count(*) AS rows, count(*) FILTER (WHERE _is_late_arrival) AS late_rows,
       100.0 * count(*) FILTER (WHERE _is_late_arrival) / count(*) AS late_pct
FROM valid GROUP BY wiki, dt
"""
PROCESSING_LATENCY_SQL = _W + """
SELECT wiki, count(*) AS n, min(d) AS min_s, avg(d) AS mean_s,
       quantile_cont(d, 0.5) AS p50_s, quantile_cont(d, 0.95) AS p95_s, max(d) AS max_s
FROM (SELECT wiki, (epoch_us(_bronze_loaded_at) - epoch_us(meta_dt)) / 1000000.0 AS d FROM valid)
GROUP BY wiki
"""
EDITS_PER_WIKI_HOUR_SQL = _W + """
SELECT wiki, date_trunc('hour', meta_dt) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE type = 'edit') AS edits, count(*) FILTER (WHERE type = 'new') AS new_pages,
       count(*) FILTER (WHERE bot) AS bot_events, count(DISTINCT "user") AS editors
FROM valid GROUP BY ALL
"""
TOP_PAGES_PER_DAY_SQL = _W + """
SELECT dt, CAST(rank AS INTEGER) AS rank, wiki, title, events FROM (
  SELECT dt, wiki, title, events,
         row_number() OVER (PARTITION BY dt ORDER BY events DESC, wiki, title) AS rank
  FROM (SELECT dt, wiki, title, count(*) AS events FROM valid WHERE dt IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""
MOST_ACTIVE_EDITORS_SQL = _W + """
SELECT wiki, CAST(rank AS INTEGER) AS rank, "user", edits FROM (
  SELECT wiki, "user", edits,
         row_number() OVER (PARTITION BY wiki ORDER BY edits DESC, "user") AS rank
  FROM (SELECT wiki, "user", count(*) AS edits FROM valid
        WHERE type = 'edit' AND "user" IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""
BOT_SHARE_BY_WIKI_DAY_SQL = _W + """
SELECT wiki, dt, count(*) AS events, count(*) FILTER (WHERE bot) AS bot_events,
       count(*) FILTER (WHERE bot IS NULL) AS unknown_bot, count(*) FILTER (WHERE bot) / count(*) AS bot_share
FROM valid GROUP BY wiki, dt
"""
NEW_PAGES_PER_DAY_SQL = _W + """
SELECT wiki, dt, count(*) AS creations, count(DISTINCT title) AS titles,
       count(*) FILTER (WHERE length_old IS NULL OR length_old = 0) AS empty_start
FROM valid WHERE type = 'new' GROUP BY wiki, dt
"""
PAGE_CHANGE_TOTALS_SQL = _W + """
SELECT wiki, title, count(*) AS edits, CAST(sum(length_new - length_old) AS BIGINT) AS net_change,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM valid WHERE type = 'edit' GROUP BY wiki, title
"""
EDITOR_DAILY_ACTIVITY_SQL = _W + """
SELECT "user", dt, count(*) AS events, count(DISTINCT wiki) AS wikis,
       CAST(coalesce(sum(CASE WHEN length_new - length_old > 0 THEN length_new - length_old END), 0) AS BIGINT) AS bytes_added,
       CAST(coalesce(sum(CASE WHEN length_new - length_old < 0 THEN length_old - length_new END), 0) AS BIGINT) AS bytes_removed
FROM valid WHERE "user" IS NOT NULL GROUP BY "user", dt
"""
NEW_EDITORS_PER_DAY_SQL = _W + r"""
SELECT wiki, dt, count(*) AS new_editors,
       count(*) FILTER (WHERE regexp_matches("user", '^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$')
                OR (regexp_matches("user", '^[0-9A-Fa-f:]+$') AND "user" LIKE '%:%:%')) AS anonymous
FROM (SELECT wiki, "user", min(dt) AS dt FROM valid
      WHERE "user" IS NOT NULL AND dt IS NOT NULL GROUP BY wiki, "user")
GROUP BY wiki, dt
"""
QUALITY_SCORECARD_SQL = _W + """
SELECT s.dt, staged_rows, valid_rows, rejected_rows, completeness, validity, accuracy, consistency,
       multi_failure, late_valid, coalesce(k.kept_valid, 0) AS kept_valid
FROM (SELECT dt, count(*) AS staged_rows,
             count(*) FILTER (WHERE len(_dq_failure_reasons) = 0) AS valid_rows,
             count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) AS rejected_rows,
             count(*) FILTER (WHERE list_contains(_dq_failure_reasons, 'completeness')) AS completeness,
             count(*) FILTER (WHERE list_contains(_dq_failure_reasons, 'validity')) AS validity,
             count(*) FILTER (WHERE list_contains(_dq_failure_reasons, 'accuracy')) AS accuracy,
             count(*) FILTER (WHERE list_contains(_dq_failure_reasons, 'consistency')) AS consistency,
             count(*) FILTER (WHERE len(_dq_failure_reasons) >= 2) AS multi_failure,
             count(*) FILTER (WHERE len(_dq_failure_reasons) = 0 AND _is_late_arrival) AS late_valid
      FROM staged GROUP BY dt) s
LEFT JOIN (SELECT dt, count(*) AS kept_valid FROM valid GROUP BY dt) k
  ON s.dt IS NOT DISTINCT FROM k.dt
"""
REJECTION_RATE_BY_WIKI_HOUR_SQL = _W + """
SELECT wiki, dt, hour, count(*) AS rows, count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) AS rejected_rows,
       count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) / count(*) AS rejection_rate
FROM staged GROUP BY wiki, dt, hour
"""
DISTINCT_EDITORS_NFC_SQL = _W + """
SELECT c.wiki, count(DISTINCT e."user") AS editors_raw, count(DISTINCT c."user") AS editors_nfc,
       count(DISTINCT e."user") - count(DISTINCT c."user") AS merged
FROM (SELECT *, row_number() OVER () AS rid FROM staged) c
JOIN (SELECT "user", row_number() OVER () AS rid FROM change_events) e USING (rid)
WHERE len(c._dq_failure_reasons) = 0
GROUP BY c.wiki
"""
TITLE_FORM_CONFLICTS_SQL = """
SELECT wiki, title_nfc, count(DISTINCT title) AS forms, count(*) AS rows
FROM (SELECT wiki, title,
             array_to_string(list_transform(string_split(title, chr(0)), lambda p: nfc_normalize(p)), chr(0)) AS title_nfc
      FROM change_events WHERE wiki IS NOT NULL AND title IS NOT NULL)
GROUP BY wiki, title_nfc HAVING count(DISTINCT title) >= 2
"""
OFFSET_GAPS_SQL = """
SELECT meta.topic AS topic, meta.partition AS partition, min(meta.offset) AS min_offset,
       max(meta.offset) AS max_offset, count(DISTINCT meta.offset) AS distinct_offsets,
       max(meta.offset) - min(meta.offset) + 1 - count(DISTINCT meta.offset) AS missing_offsets,
       count(*) - count(DISTINCT meta.offset) AS extra_rows
FROM change_events WHERE meta IS NOT NULL AND meta.offset IS NOT NULL
GROUP BY meta.topic, meta.partition
"""
_ING = r"""CASE WHEN regexp_matches(_ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
  THEN timezone('UTC', try_cast(
    regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || 'T' ||
    regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) ||
    coalesce(nullif(regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), ':00') ||
    coalesce(nullif(regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '+00:00')
    AS TIMESTAMPTZ)) END"""
RETRY_GAP_REPORT_SQL = f"""
WITH g AS (
  SELECT _event_id, count(*) AS copies, min({_ING}) AS first_ingested, max({_ING}) AS last_ingested
  FROM change_events WHERE _event_id IS NOT NULL GROUP BY _event_id HAVING count(*) >= 2),
d AS (SELECT _event_id, count(*) AS distinct_copies
      FROM (SELECT DISTINCT * FROM change_events WHERE _event_id IS NOT NULL) GROUP BY _event_id)
SELECT g._event_id, copies, distinct_copies, first_ingested, last_ingested,
       (epoch_us(last_ingested) - epoch_us(first_ingested)) / 1000000.0 AS span_seconds,
       (epoch_us(last_ingested) - epoch_us(first_ingested)) / 1000000.0 > 7200 AS beyond_delay
FROM g JOIN d USING (_event_id)
"""
RESCUED_DATA_REPORT_SQL = """
SELECT field, count(*) AS rows, min(l) AS first_loaded, max(l) AS last_loaded
FROM (
  SELECT unnest(CASE WHEN json_valid(_rescued_data) AND json_type(_rescued_data) = 'OBJECT'
                     THEN json_keys(_rescued_data) ELSE [NULL::VARCHAR] END) AS field,
         timezone('UTC', _bronze_loaded_at) AS l
  FROM change_events WHERE _rescued_data IS NOT NULL)
GROUP BY field
"""
PRODUCER_HEALTH_SQL = _W + """
SELECT _producer_instance, count(*) AS rows, count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) AS rejected_rows,
       count(_event_id) - count(DISTINCT _event_id) AS repeat_rows,
       count(*) FILTER (WHERE _is_late_arrival) AS late_rows,
       quantile_cont(_ingestion_latency_seconds::DOUBLE, 0.95) AS p95_latency_s
FROM staged GROUP BY _producer_instance
"""
REJECTION_SPIKE_DETECTOR_SQL = _W + """
, hours AS (SELECT wiki, dt, hour, count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) AS rejected
            FROM staged WHERE wiki IS NOT NULL AND dt IS NOT NULL AND hour IS NOT NULL
            GROUP BY wiki, dt, hour),
stats AS (SELECT wiki, avg(rejected) AS mean, stddev_pop(rejected) AS sd FROM hours GROUP BY wiki)
SELECT wiki, dt, hour, rejected, (rejected - mean) / sd AS z
FROM hours JOIN stats USING (wiki) WHERE sd > 0 AND (rejected - mean) / sd > 3
"""
_BATCHES_SQL = """
, vs AS (SELECT * FROM staged WHERE len(_dq_failure_reasons) = 0),
per AS (SELECT _bronze_loaded_at AS batch_loaded_at, count(*) AS rows, max(meta_dt) AS max_event_time
        FROM vs GROUP BY 1),
batches AS (SELECT *, max(max_event_time) OVER (ORDER BY batch_loaded_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
            FROM per)
"""
WATERMARK_LAG_SQL = _W + _BATCHES_SQL + """
SELECT b.batch_loaded_at, b.rows, b.max_event_time, b.watermark,
       (epoch_us(b.batch_loaded_at) - epoch_us(b.watermark)) / 1000000.0 AS lag_seconds,
       (SELECT count(*) FROM vs WHERE vs._bronze_loaded_at = b.batch_loaded_at
                                  AND vs.meta_dt <= b.watermark) AS rows_behind
FROM batches b
"""
WATERMARK_LOST_ROWS_SQL = _W + _BATCHES_SQL + """
, r AS (SELECT vs._event_id, vs.wiki, vs.meta_dt, b.batch_loaded_at, b.watermark,
               coalesce(vs.meta_dt <= b.watermark, false) AS behind
        FROM vs JOIN batches b ON vs._bronze_loaded_at = b.batch_loaded_at)
SELECT _event_id, wiki, meta_dt, batch_loaded_at, watermark,
       EXISTS (SELECT 1 FROM r r2 WHERE r2._event_id = r._event_id AND NOT r2.behind) AS kept_elsewhere
FROM r WHERE behind
"""
MIN_YEAR_CHECK_SQL = _W + """
SELECT _event_id, id, wiki, "timestamp", dt,
       list_filter(['completeness', 'validity', 'accuracy', 'consistency'],
                   lambda d: d = 'accuracy' OR list_contains(_dq_failure_reasons, d)) AS _dq_failure_reasons
FROM staged WHERE "timestamp" < TIMESTAMP '2001-01-01 00:00:00'
"""
PARTITION_HOUR_CHECK_SQL = _W + """
SELECT _event_id, id, wiki, "timestamp", hour, CAST(hour("timestamp") AS INTEGER) AS expected_hour,
       list_filter(['completeness', 'validity', 'accuracy', 'consistency'],
                   lambda d: d = 'consistency' OR list_contains(_dq_failure_reasons, d)) AS _dq_failure_reasons
FROM staged WHERE hour IS NOT NULL AND "timestamp" IS NOT NULL AND hour <> hour("timestamp")
"""
THRESHOLD_WHAT_IF_SQL = _W + """
, base AS (
  SELECT *,
    (_event_id IS NULL OR title IS NULL OR wiki IS NULL OR meta_dt IS NULL
     OR coalesce(type NOT IN ('edit', 'new', 'log', 'categorize'), false)
     OR coalesce(regexp_matches(raw_title, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]'), false)
     OR coalesce(type = 'new' AND length_old IS NOT NULL AND length_old <> 0, false)
     OR coalesce(dt <> CAST("timestamp" AS DATE), false)) AS other_fail,
    epoch_us("timestamp") - epoch_us(_bronze_loaded_at) AS ahead_us
  FROM timed),
t(setting, value) AS (VALUES ('future_tolerance_seconds', 0), ('future_tolerance_seconds', 300),
  ('future_tolerance_seconds', 3600), ('late_threshold_seconds', 60),
  ('late_threshold_seconds', 600), ('late_threshold_seconds', 3600))
SELECT setting, CAST(value AS BIGINT) AS value,
  CASE WHEN setting = 'future_tolerance_seconds'
       THEN (SELECT count(*) FILTER (WHERE coalesce(ahead_us > value * CAST(1000000 AS BIGINT), false)) FROM base)
       ELSE (SELECT count(*) FILTER (WHERE coalesce(_ingestion_latency_seconds > value, false)) FROM base) END
    AS affected_rows,
  CASE WHEN setting = 'future_tolerance_seconds'
       THEN (SELECT count(*) FILTER (WHERE other_fail OR coalesce(ahead_us > value * CAST(1000000 AS BIGINT), false)) FROM base)
       ELSE (SELECT count(*) FILTER (WHERE other_fail OR coalesce(ahead_us > 300000000, false)) FROM base) END
    AS rejected_rows
FROM t
"""
DEDUP_SURVIVOR_AUDIT_SQL = _W + """
, c AS (SELECT _event_id, count(*) AS copies,
               count(DISTINCT (id, type, title, "user", bot, wiki, "timestamp", meta_dt, length_old,
                               length_new, dt)) AS distinct_contents,
               min(_ingested_at) AS first_ingested, max(_ingested_at) AS last_ingested,
               count(DISTINCT _bronze_loaded_at) AS load_batches
        FROM staged WHERE len(_dq_failure_reasons) = 0 GROUP BY _event_id HAVING count(*) >= 2)
SELECT c._event_id, copies, distinct_contents, load_batches, first_ingested, last_ingested,
       (epoch_us(last_ingested) - epoch_us(first_ingested)) / 1000000.0 AS span_seconds,
       v._ingested_at AS kept_ingested_at, v.meta_offset AS kept_offset,
       v._bronze_loaded_at AS kept_loaded_at
FROM c JOIN valid v USING (_event_id)
"""
SCHEMA_VERSION_MIX_SQL = _W + """
, per AS (SELECT dt, _schema_version, count(*) AS rows,
                 count(*) FILTER (WHERE len(_dq_failure_reasons) > 0) AS rejected_rows
          FROM staged GROUP BY dt, _schema_version),
days AS (SELECT dt, sum(rows) AS day_rows FROM per GROUP BY dt)
SELECT per.dt, _schema_version, rows, rejected_rows, rejected_rows / rows AS rejection_rate,
       rows / day_rows AS day_share
FROM per JOIN days ON per.dt IS NOT DISTINCT FROM days.dt
"""

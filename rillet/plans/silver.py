"""Silver layer: conformed and staged events, the valid and rejected tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators.dedup import keep_first_per_key
from rillet.operators.quality import REASONS, is_valid, route_rejected, route_valid, stage_events
from rillet.operators.schema import conform_schema, enforce_not_null
from rillet.operators.shape import conform_events
from rillet.settings import Settings, resolve
from rillet.sources.tables import read_table, read_written, write_table
from rillet.workspace import materialize, new_run_dir

BRONZE_TABLE = "change_events"


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BRONZE_TABLE)


def staged_events(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    return stage_events(bronze(spark, tables_dir), settings or resolve(spark))


# Rows of one event id come in this order; those still tied are copies of one
# publication, told apart by their other columns only so that runs agree.
FIRST_ARRIVAL = ["_ingested_at", "meta_offset", "_bronze_loaded_at", "id", "type", "title", "user", "bot", "wiki",
                 "timestamp", "server_url", "_producer_instance", "_extra_fields", "_schema_version", "meta_uri",
                 "meta_request_id", "meta_id", "meta_dt", "meta_domain", "meta_stream", "meta_topic", "meta_partition",
                 "length_old", "length_new", "dt", "hour"]


def dedup_valid(valid_staged: DataFrame) -> DataFrame:
    """One row per event id: earliest ingest, then smallest offset, NULLs last."""
    return keep_first_per_key(valid_staged, ["_event_id"], [c for c in FIRST_ARRIVAL if c in valid_staged.columns])


def kept_valid(staged: DataFrame) -> DataFrame:
    """Passing staged rows, first arrival per event id, with every staged column."""
    return dedup_valid(route_valid(staged))


def valid_events(staged: DataFrame) -> DataFrame:
    """The valid table's rows (not written): passing rows, first arrival per event id."""
    return conform_schema(kept_valid(staged), schemas.VALID)


def valid_from_bronze(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid-table rows derived from bronze; with `columns`, only those columns."""
    staged = staged_events(spark, tables_dir)
    if columns is None:
        return valid_events(staged)
    return kept_valid_columns(staged, columns)


def kept_valid_columns(staged: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of each event's kept valid row, reading only what they need.

    Each event's rows are ordered by ingest time and offset; the kept row's
    values are taken from a narrow projection when all rows tied at the front
    agree on `columns` (always so when tied rows are identical copies).  Events
    whose tied rows disagree fall back to the full-row order of `dedup_valid`,
    so the result equals projecting the full valid table.
    """
    cols = [c for c in columns if c != "_event_id"]
    valid = route_valid(staged)
    ing, off = F.col("_ingested_at"), F.col("meta_offset")
    first = F.struct(ing.isNull(), ing, off.isNull(), off)
    last = F.struct(ing.isNotNull(), -F.unix_micros(ing), off.isNotNull(), -off)
    values = F.struct(*[F.col(f"`{c}`") for c in cols])
    narrow = materialize(valid.select("_event_id", first.alias("_first"), last.alias("_last"),
                                      values.alias("_v"))
                         .groupBy("_event_id")
                         .agg(F.min_by("_v", F.struct("_first", "_v")).alias("_lo"),
                              F.max_by("_v", F.struct("_last", "_v")).alias("_hi")))
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    settled = narrow.filter(agree).select("_event_id", "_lo.*")
    unsettled = narrow.filter(~agree).select("_event_id")
    if unsettled.limit(1).count() == 0:
        return settled.select("_event_id", *cols) if "_event_id" in columns else settled.select(*cols)
    rest = dedup_valid(valid.join(unsettled, "_event_id", "left_semi")).select("_event_id", *cols)
    out = settled.select("_event_id", *cols).unionByName(rest)
    return out if "_event_id" in columns else out.select(*cols)


def rejected_events(staged: DataFrame) -> DataFrame:
    return conform_schema(route_rejected(staged), schemas.REJECTED)


def write_silver_table(spark: SparkSession, df: DataFrame, schema, name: str,
                       path: str | None = None) -> DataFrame:
    """Write a silver table (partitioned by dt) with its not-null columns enforced."""
    path = path or new_run_dir(spark, name)
    checked = enforce_not_null(conform_schema(df, schema), schemas.non_nullable(schema))
    write_table(checked, path, partition_by=["dt"])
    return read_written(spark, path, schema)


# ---------------------------------------------------------------- jobs


def conform_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows flattened, NFC-normalized, with typed clocks, latency and late flag."""
    return conform_events(bronze(spark, tables_dir), resolve(spark))


def stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conformed row with its ordered list of failed quality dimensions."""
    return staged_events(spark, tables_dir)


def silver_valid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the valid table; returns the written rows."""
    return write_silver_table(spark, valid_events(staged_events(spark, tables_dir)),
                              schemas.VALID, "valid")


def silver_rejected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the rejected table; returns the written rows."""
    return write_silver_table(spark, rejected_events(staged_events(spark, tables_dir)),
                              schemas.REJECTED, "rejected")


def failures_by_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per failed dimension; a row counts once per dimension it lists."""
    rejected = route_rejected(staged_events(spark, tables_dir))
    return (rejected.select(F.explode(REASONS).alias("dimension"))
            .groupBy("dimension").agg(F.count(F.lit(1)).alias("failed_rows")))


def failure_report(rejected: DataFrame, as_of: _dt.date, days: int = 7) -> DataFrame:
    since = as_of - _dt.timedelta(days=days)
    return (rejected.filter(F.col("dt") >= F.lit(since))
            .groupBy(F.col(REASONS).alias("reasons"))
            .agg(F.count(F.lit(1)).alias("failure_count"))
            .orderBy(F.desc("failure_count")))


def failure_report_job(spark: SparkSession, tables_dir: str,
                       as_of: _dt.date = _dt.date(2026, 3, 16), days: int = 7) -> DataFrame:
    """Recent rejects grouped by their whole reasons list, most frequent first."""
    return failure_report(route_rejected(staged_events(spark, tables_dir)), as_of, days)


def route_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals of the flow in one pass over bronze.

    The valid table keeps one row per distinct event id among passing rows,
    so its size is a distinct count and needs no deduplicated copy.
    """
    staged = staged_events(spark, tables_dir)
    ok = is_valid()
    counts = staged.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(ok).alias("staged_valid_rows"),
        F.count_distinct(F.when(ok, F.col("_event_id"))).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
    )
    return counts.select("bronze_rows", "staged_valid_rows", "valid_rows", "rejected_rows",
                         (F.col("staged_valid_rows") - F.col("valid_rows")).alias("repeats_removed"))


# ---------------------------------------------------------------- reference SQL

# Conformed and staged bronze rows, for DuckDB over the stored tables.  Text
# clocks are parsed by the accepted form; instants are UTC without zone.
STAGED_EVENTS_SQL = r"""
conformed AS (
  SELECT
    id, type,
    array_to_string(list_transform(string_split(title, chr(0)), lambda p: nfc_normalize(p)), chr(0))
      AS title,
    array_to_string(list_transform(string_split("user", chr(0)), lambda p: nfc_normalize(p)), chr(0))
      AS "user",
    bot, wiki,
    CASE WHEN "timestamp" IS NOT NULL THEN
      timezone('UTC', to_timestamp(LEAST(GREATEST("timestamp", -62135596800), 253402300799)))
    END AS "timestamp",
    server_url, _event_id,
    CASE WHEN regexp_matches(_ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
         THEN timezone('UTC', try_cast(
           regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || 'T' ||
           regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) ||
           coalesce(nullif(regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), ':00') ||
           coalesce(nullif(regexp_extract(_ingested_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '+00:00')
           AS TIMESTAMPTZ)) END AS _ingested_at,
    _producer_instance, _extra_fields, _schema_version,
    meta.uri AS meta_uri, meta.request_id AS meta_request_id, meta.id AS meta_id,
    CASE WHEN regexp_matches(meta.dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
         THEN timezone('UTC', try_cast(
           regexp_extract(meta.dt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || 'T' ||
           regexp_extract(meta.dt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) ||
           coalesce(nullif(regexp_extract(meta.dt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), ':00') ||
           coalesce(nullif(regexp_extract(meta.dt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '+00:00')
           AS TIMESTAMPTZ)) END AS meta_dt,
    meta.domain AS meta_domain, meta.stream AS meta_stream, meta.topic AS meta_topic,
    meta.partition AS meta_partition, meta.offset AS meta_offset,
    length.old AS length_old, length.new AS length_new,
    dt, hour, timezone('UTC', _bronze_loaded_at) AS _bronze_loaded_at,
    title AS raw_title
  FROM change_events
),
timed AS (
  SELECT *,
    CAST(trunc(epoch_us(_ingested_at) / 1000000) AS BIGINT)
      - CAST(trunc(epoch_us(meta_dt) / 1000000) AS BIGINT) AS _ingestion_latency_seconds
  FROM conformed
),
staged AS (
  SELECT
    id, type, title, "user", bot, wiki, "timestamp", server_url, _event_id, _ingested_at,
    _producer_instance, _extra_fields, _schema_version, meta_uri, meta_request_id, meta_id,
    meta_dt, meta_domain, meta_stream, meta_topic, meta_partition, meta_offset,
    length_old, length_new, _ingestion_latency_seconds,
    coalesce(_ingestion_latency_seconds > 600, false) AS _is_late_arrival,
    current_timestamp AS _silver_loaded_at, dt, hour, _bronze_loaded_at,
    list_filter([
      CASE WHEN _event_id IS NULL OR title IS NULL OR wiki IS NULL OR meta_dt IS NULL
           THEN 'completeness' END,
      CASE WHEN type NOT IN ('edit', 'new', 'log', 'categorize')
             OR regexp_matches(raw_title, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
           THEN 'validity' END,
      CASE WHEN (type = 'new' AND length_old IS NOT NULL AND length_old <> 0)
             OR epoch_us("timestamp") > epoch_us(_bronze_loaded_at) + 300000000
           THEN 'accuracy' END,
      CASE WHEN dt <> CAST("timestamp" AS DATE) THEN 'consistency' END
    ], lambda x: x IS NOT NULL) AS _dq_failure_reasons
  FROM timed
),
valid_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _event_id
                               ORDER BY _ingested_at NULLS LAST, meta_offset NULLS LAST,
                                 _bronze_loaded_at NULLS LAST, id NULLS LAST, type NULLS LAST,
                                 title NULLS LAST, "user" NULLS LAST, bot NULLS LAST,
                                 wiki NULLS LAST, "timestamp" NULLS LAST, server_url NULLS LAST,
                                 _producer_instance NULLS LAST, _extra_fields NULLS LAST,
                                 _schema_version NULLS LAST, meta_uri NULLS LAST,
                                 meta_request_id NULLS LAST, meta_id NULLS LAST, meta_dt NULLS LAST,
                                 meta_domain NULLS LAST, meta_stream NULLS LAST, meta_topic NULLS LAST,
                                 meta_partition NULLS LAST, length_old NULLS LAST,
                                 length_new NULLS LAST, dt NULLS LAST, hour NULLS LAST) AS rn
  FROM staged WHERE len(_dq_failure_reasons) = 0
),
valid AS (SELECT * EXCLUDE (rn, _dq_failure_reasons) FROM valid_ranked WHERE rn = 1),
rejected AS (SELECT * FROM staged WHERE len(_dq_failure_reasons) > 0)
"""

SILVER_COLUMNS_SQL = ", ".join(f'"{c}"' for c in schemas.VALID.names)

CONFORMED_EVENTS_SQL = ("WITH " + STAGED_EVENTS_SQL + " SELECT " + SILVER_COLUMNS_SQL
                        + ", _bronze_loaded_at FROM staged")
STAGED_ROWS_SQL = ("WITH " + STAGED_EVENTS_SQL + " SELECT " + SILVER_COLUMNS_SQL
                   + ", _bronze_loaded_at, _dq_failure_reasons FROM staged")
VALID_EVENTS_SQL = "WITH " + STAGED_EVENTS_SQL + " SELECT " + SILVER_COLUMNS_SQL + " FROM valid"
REJECTED_EVENTS_SQL = ("WITH " + STAGED_EVENTS_SQL + " SELECT " + SILVER_COLUMNS_SQL
                       + ", _dq_failure_reasons FROM rejected")
FAILURES_BY_DIMENSION_SQL = "WITH " + STAGED_EVENTS_SQL + """
SELECT dimension, count(*) AS failed_rows
FROM (SELECT unnest(_dq_failure_reasons) AS dimension FROM rejected)
GROUP BY dimension
"""
FAILURE_REPORT_SQL = "WITH " + STAGED_EVENTS_SQL + """
SELECT _dq_failure_reasons AS reasons, count(*) AS failure_count
FROM rejected WHERE dt >= DATE '2026-03-09'
GROUP BY _dq_failure_reasons ORDER BY failure_count DESC
"""
ROUTE_COUNTS_SQL = "WITH " + STAGED_EVENTS_SQL + """
SELECT (SELECT count(*) FROM change_events) AS bronze_rows,
       (SELECT count(*) FROM staged WHERE len(_dq_failure_reasons) = 0) AS staged_valid_rows,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM rejected) AS rejected_rows,
       (SELECT count(*) FROM staged WHERE len(_dq_failure_reasons) = 0)
         - (SELECT count(*) FROM valid) AS repeats_removed
"""

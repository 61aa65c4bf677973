"""Dimension jobs: current wiki reference data, its history, quality and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import dimension as D
from rillet.plans.silver import STAGED_EVENTS_SQL, valid_from_bronze
from rillet.sources.tables import read_table

SNAPSHOT_TABLE = "wiki_snapshot"


def dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot rows typed as the dimension table."""
    return D.type_snapshot(read_table(spark, tables_dir, SNAPSHOT_TABLE))


def current_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dimension_current(dimension_rows(spark, tables_dir))


def dimension_current_job(spark, tables_dir):
    """Newest snapshot row per wiki code."""
    return current_dimension(spark, tables_dir)


def dimension_history_job(spark, tables_dir):
    """Intervals of unchanged wiki attributes across snapshots."""
    return D.dimension_history(dimension_rows(spark, tables_dir))


def snapshot_quality_job(spark, tables_dir):
    """Rows, unreadable fetch times, missing attributes and repeated codes per snapshot."""
    return D.snapshot_quality(read_table(spark, tables_dir, SNAPSHOT_TABLE))


def enriched_valid(spark, tables_dir):
    return D.enrich_with_dimension(valid_from_bronze(spark, tables_dir, ["_event_id", "wiki", "dt"]),
                                   current_dimension(spark, tables_dir))


def enrich_with_dimension_job(spark, tables_dir):
    """Language, project type and closed flag attached to each valid event."""
    return enriched_valid(spark, tables_dir).drop("_matched")


def closed_wiki_activity_job(spark, tables_dir):
    """Valid events still arriving for wikis marked closed."""
    return D.closed_wiki_activity(enriched_valid(spark, tables_dir))


def unmatched_wikis_job(spark, tables_dir):
    """Wiki codes in valid events that the dimension does not know."""
    return D.unmatched_wikis(enriched_valid(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_TS = r"""CASE WHEN regexp_matches(_snapshot_fetched_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
  THEN timezone('UTC', try_cast(
    regexp_extract(_snapshot_fetched_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || 'T' ||
    regexp_extract(_snapshot_fetched_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) ||
    coalesce(nullif(regexp_extract(_snapshot_fetched_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), ':00') ||
    coalesce(nullif(regexp_extract(_snapshot_fetched_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '+00:00')
    AS TIMESTAMPTZ)) END"""
DIMENSION_CTE_SQL = f"""
dim AS (SELECT wiki_code, language_name, project_type, is_closed, {_TS} AS _snapshot_fetched_at
        FROM wiki_snapshot),
dim_ranked AS (SELECT *, row_number() OVER (PARTITION BY wiki_code
                 ORDER BY _snapshot_fetched_at DESC NULLS LAST, language_name NULLS LAST,
                          project_type NULLS LAST, is_closed NULLS LAST) AS rn
               FROM dim),
cur AS (SELECT * EXCLUDE (rn) FROM dim_ranked WHERE rn = 1)
"""
DIMENSION_CURRENT_SQL = "WITH " + DIMENSION_CTE_SQL + " SELECT * FROM cur"
DIMENSION_HISTORY_SQL = "WITH " + DIMENSION_CTE_SQL + """
, d AS (SELECT DISTINCT * FROM dim WHERE _snapshot_fetched_at IS NOT NULL),
m AS (SELECT *, lag(struct_pack(language_name, project_type, is_closed)) OVER w AS prev,
             row_number() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY wiki_code ORDER BY _snapshot_fetched_at, language_name NULLS LAST,
                          project_type NULLS LAST, is_closed NULLS LAST)),
s AS (SELECT * FROM m WHERE pos = 1 OR prev IS DISTINCT FROM struct_pack(language_name, project_type, is_closed))
SELECT wiki_code, language_name, project_type, is_closed, _snapshot_fetched_at AS valid_from,
       lead(_snapshot_fetched_at) OVER (PARTITION BY wiki_code ORDER BY _snapshot_fetched_at,
         language_name NULLS LAST, project_type NULLS LAST, is_closed NULLS LAST) AS valid_to
FROM s
"""
SNAPSHOT_QUALITY_SQL = f"""
SELECT _snapshot_fetched_at, count(*) AS rows, count(DISTINCT wiki_code) AS codes,
       count(*) - count(DISTINCT wiki_code) AS repeated_codes,
       count(*) FILTER (WHERE language_name IS NULL) AS null_language,
       count(*) FILTER (WHERE project_type IS NULL) AS null_project_type,
       count(*) FILTER (WHERE is_closed IS NULL) AS null_closed,
       ({_TS}) IS NOT NULL AS readable
FROM wiki_snapshot GROUP BY _snapshot_fetched_at
"""
_ENRICHED = "WITH " + STAGED_EVENTS_SQL + ", " + DIMENSION_CTE_SQL + """
, enriched AS (SELECT v._event_id, v.wiki, v.dt, c.language_name, c.project_type, c.is_closed,
                      c.wiki_code IS NOT NULL AS matched
               FROM valid v LEFT JOIN cur c ON v.wiki = c.wiki_code)
"""
ENRICH_WITH_DIMENSION_SQL = _ENRICHED + """
SELECT _event_id, wiki, dt, language_name, project_type, is_closed FROM enriched
"""
CLOSED_WIKI_ACTIVITY_SQL = _ENRICHED + """
SELECT wiki, dt, max(project_type) AS project_type, count(*) AS events
FROM enriched WHERE is_closed GROUP BY wiki, dt
"""
UNMATCHED_WIKIS_SQL = _ENRICHED + """
SELECT wiki, count(*) AS events, min(dt) AS first_dt, max(dt) AS last_dt
FROM enriched WHERE NOT matched GROUP BY wiki
"""

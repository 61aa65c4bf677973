"""Approximate summaries, audit sampling, graph and model jobs over the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import approx, editors, graph, models, profile
from rillet.operators.quality import route_rejected
from rillet.plans.changes import change_log
from rillet.plans.silver import STAGED_EVENTS_SQL, bronze, staged_events, valid_from_bronze
from rillet.schemas import BRONZE, CHANGE_DATA_COLUMNS
from rillet.sources.tables import read_table
from rillet.workspace import materialize, shared_root


# Columns of valid rows the editor profiles read.
PROFILE_COLUMNS = ["user", "type", "meta_dt", "dt", "wiki", "title", "length_old", "length_new", "bot"]


def approx_unique_editors_job(spark, tables_dir):
    """Estimated distinct editors per wiki and day (HyperLogLog++)."""
    return approx.approx_unique_editors(valid_from_bronze(spark, tables_dir, ["wiki", "dt", "user"]))


def approx_distinct_pages_job(spark, tables_dir):
    """Estimated distinct pages per wiki over the whole period."""
    return approx.approx_distinct_pages(valid_from_bronze(spark, tables_dir, ["wiki", "title"]))


def approx_latency_percentiles_job(spark, tables_dir):
    """Sketch-based ingestion-latency percentiles per wiki."""
    return approx.approx_latency_percentiles(
        valid_from_bronze(spark, tables_dir, ["wiki", "_ingestion_latency_seconds"]))


def heavy_hitter_pages_job(spark, tables_dir):
    """Pages holding at least a thousandth of all valid activity."""
    shared_root(spark)
    return approx.heavy_hitter_pages(valid_from_bronze(spark, tables_dir, ["wiki", "title"]))


def rejected_audit_sample_job(spark, tables_dir):
    """Uniform sample of 100 rejected rows per failed dimension for review."""
    return approx.rejected_audit_sample(route_rejected(staged_events(spark, tables_dir)))


def co_editor_components_job(spark, tables_dir):
    """Communities of human editors who changed the same page on the same day."""
    shared_root(spark)
    valid = valid_from_bronze(spark, tables_dir, ["user", "bot", "wiki", "title", "dt"])
    humans = valid.filter(F.col("user").isNotNull() & ~F.coalesce(F.col("bot"), F.lit(False)))
    page_day = F.when(F.col("title").isNotNull(), F.struct("wiki", "title", "dt"))
    memberships = humans.select(F.col("user").alias("node"), page_day.alias("group"))
    linked = graph.connected_components(memberships.filter(F.col("group").isNotNull()))
    alone = (memberships.select("node").distinct()
             .join(linked.select("node"), "node", "left_anti")
             .select("node", F.col("node").alias("component"), F.lit(1).cast("bigint").alias("size")))
    out = linked.unionByName(alone)
    return out.select(F.col("node").alias("user"), "component", "size")


def page_moves(changes: DataFrame) -> DataFrame:
    """Title changes made by upstream corrections, one winning move per (wiki, title)."""
    t = F.col("_change_type")
    data = F.struct(*CHANGE_DATA_COLUMNS)
    pairs = (changes.filter(t.isin("update_before", "update_after"))
             .groupBy("_event_id", "_version")
             .agg(F.max(F.when(t == "update_before", data)).alias("b"),
                  F.max(F.when(t == "update_after", data)).alias("a")))
    moves = pairs.filter(F.col("b.title").isNotNull() & F.col("a.title").isNotNull()
                         & (F.col("b.title") != F.col("a.title")) & F.col("a.wiki").isNotNull())
    ranked = moves.select(F.col("a.wiki").alias("wiki"), F.col("b.title").alias("src"),
                          F.col("a.title").alias("dst"), "_version")
    win = ranked.groupBy("wiki", "src").agg(
        F.min_by("dst", F.struct(-F.col("_version"), F.col("dst"))).alias("dst"))
    return win


def page_move_resolution_job(spark, tables_dir):
    """Each moved title followed through chains of moves to its final name."""
    shared_root(spark)
    chains = graph.follow_chains(page_moves(change_log(spark, tables_dir)), ["wiki"])
    return chains.select("wiki", F.col("start").alias("title"), F.col("final").alias("final_title"),
                         F.col("hops").cast("int").alias("hops"))


def bot_classifier_job(spark, tables_dir):
    """Bot-likeness score for every editor with at least five valid rows."""
    return models.bot_classifier(valid_from_bronze(spark, tables_dir, PROFILE_COLUMNS))


def editor_clusters_job(spark, tables_dir):
    """Behaviour groups of editors by activity profile."""
    return models.editor_clusters(valid_from_bronze(spark, tables_dir, PROFILE_COLUMNS))


def edit_volume_forecast_job(spark, tables_dir):
    """Next-day valid edit forecast per wiki."""
    return models.edit_volume_forecast(valid_from_bronze(spark, tables_dir, ["type", "wiki", "dt"]))


def damaging_edit_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits of the newer producer schema, scored by how likely they are damaging."""
    shared_root(spark)
    return models.damaging_edits(read_table(spark, tables_dir, "change_events_v2"))


def similar_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on one wiki that differ by a single character."""
    return profile.similar_titles(materialize(valid_from_bronze(spark, tables_dir, ["wiki", "title"])))


def bronze_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty, distinct, extreme and most frequent values of every bronze column."""
    return profile.profile_columns(bronze(spark, tables_dir))


def editor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first activity and day since then, how many of the people are active."""
    return editors.editor_retention(valid_from_bronze(spark, tables_dir, ["user", "bot", "dt"]))


def wiki_editor_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared editors and similarity of every two wikis with any in common."""
    return editors.wiki_overlap(valid_from_bronze(spark, tables_dir, ["user", "bot", "wiki"]))


def edit_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier activity of each edit's editor and page, as input for patrol tools."""
    columns = ["_event_id", "type", "timestamp", "user", "wiki", "title"]
    return editors.edit_context(valid_from_bronze(spark, tables_dir, columns))


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + STAGED_EVENTS_SQL

HEAVY_HITTER_PAGES_SQL = _W + """
SELECT wiki, title, count(*) AS est_events FROM valid GROUP BY wiki, title
HAVING count(*) >= 0.001 * (SELECT count(*) FROM valid)
"""
_PEOPLE = "WITH " + STAGED_EVENTS_SQL + """
, people AS (SELECT DISTINCT "user", wiki, dt FROM valid WHERE "user" IS NOT NULL AND bot IS NOT TRUE)"""
EDITOR_RETENTION_SQL = _PEOPLE + """,
days AS (SELECT DISTINCT "user", dt, min(dt) OVER (PARTITION BY "user") AS cohort_dt FROM people WHERE dt IS NOT NULL),
cohorts AS (SELECT cohort_dt, count(DISTINCT "user") AS cohort_size FROM days GROUP BY cohort_dt)
SELECT cohort_dt, CAST(dt - cohort_dt AS INTEGER) AS day_number, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (cohort_dt) GROUP BY cohort_dt, dt, cohort_size
"""
EDIT_CONTEXT_SQL = _W + """,
edits AS (SELECT *, CAST(floor(epoch(timestamp)) AS BIGINT) AS second FROM valid WHERE type = 'edit' AND timestamp IS NOT NULL)
SELECT _event_id,
       CASE WHEN "user" IS NOT NULL THEN count(*) OVER editor END AS editor_edits,
       CASE WHEN "user" IS NOT NULL THEN count(*) OVER (
           PARTITION BY "user" ORDER BY second RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS editor_edits_hour,
       CASE WHEN "user" IS NOT NULL THEN second - max(second) OVER editor END AS editor_idle_seconds,
       count(*) OVER page AS page_edits, count(DISTINCT "user") OVER page AS page_editors,
       second - max(second) OVER page AS page_idle_seconds
FROM edits WINDOW editor AS (PARTITION BY "user" ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  page AS (PARTITION BY wiki, title ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
WIKI_EDITOR_OVERLAP_SQL = _PEOPLE + """,
members AS (SELECT DISTINCT "user", wiki FROM people),
sizes AS (SELECT wiki, count(*) AS editors FROM members GROUP BY wiki),
pairs AS (SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) AS shared
          FROM members a JOIN members b ON a."user" = b."user" AND a.wiki < b.wiki GROUP BY a.wiki, b.wiki)
SELECT wiki_a, wiki_b, shared, a.editors AS editors_a, b.editors AS editors_b,
       shared / (a.editors + b.editors - shared) AS jaccard
FROM pairs JOIN sizes a ON a.wiki = wiki_a JOIN sizes b ON b.wiki = wiki_b
"""


def _profile_sql(name: str, kind: str) -> str:
    column = ".".join(f'"{part}"' for part in name.split("."))
    shown = f"strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp" else f"CAST({column} AS VARCHAR)"
    empty = f"count(*) FILTER (WHERE {column} = '')" if kind == "string" else "0"
    return f"""
SELECT '{name}' AS column_name, count(*) FILTER (WHERE {column} IS NULL) AS nulls, {empty} AS empty, count(DISTINCT {column}) AS distinct_values,
       (SELECT {shown} FROM change_events WHERE {column} IS NOT NULL ORDER BY {column} LIMIT 1) AS min_value,
       (SELECT {shown} FROM change_events WHERE {column} IS NOT NULL ORDER BY {column} DESC LIMIT 1) AS max_value,
       (SELECT {shown} FROM change_events WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS top_value,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM change_events WHERE {column} IS NOT NULL GROUP BY {column})) AS top_rows
FROM change_events"""


BRONZE_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(name, kind) for f in BRONZE.fields for name, kind in (
        [(f"{f.name}.{g.name}", g.dataType.simpleString()) for g in f.dataType.fields] if hasattr(f.dataType, "fields")
        else [(f.name, f.dataType.simpleString())]))

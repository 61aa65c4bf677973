"""Jobs that bring stored tables up to date after the fact: corrections, erasure, repair, new fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas
from rillet.operators.changes import corrected_events, deciding_changes, erase, removals
from rillet.operators.dimension import type_snapshot
from rillet.operators.quality import REASONS, stage_events
from rillet.operators.repair import STILL, repair_events
from rillet.operators.rescued import recover_fields
from rillet.operators.schema import conform_schema, enforce_not_null
from rillet.operators.summary import ENTERS, EditSummary
from rillet.plans.changes import APPLY_CHANGES_SQL, change_log
from rillet.plans.reports import EDIT_SUMMARY_SQL
from rillet.plans.silver import (
    STAGED_EVENTS_SQL,
    bronze,
    dedup_valid,
    rejected_events,
    valid_events,
    valid_from_bronze,
    write_silver_table,
)
from rillet.settings import Settings, resolve
from rillet.sources.catalog import properties_of, publish, replace_days
from rillet.sources.landing import to_bronze
from rillet.sources.tables import read_table, table_path, write_table
from rillet.streaming.silver import register_silver_tables
from rillet.streaming.sinks import register_table
from rillet.workspace import materialize, new_run_dir

BRONZE_NAME = "rillet_bronze"
BRONZE_COMMENT = "Change events as loaded, with what did not fit in _rescued_data"
BRONZE_PROPERTIES = {"layer": "bronze", "quality": "bronze", "source_format": "parquet"}


# ---------------------------------------------------------------- corrections in the gold summary


def restate_summary(summary: EditSummary, valid: DataFrame, changes: DataFrame, settings: Settings, batch: int) -> DataFrame:
    """Carry upstream corrections and deletes into the stored summary of `valid`; returns the groups that changed."""
    deciding = materialize(deciding_changes(changes))
    columns = ["type", "wiki", "dt", "user", "length_old", "length_new"]
    leaving = valid.join(deciding.select("_event_id"), "_event_id", "left_semi").select(*columns, F.lit(False).alias(ENTERS))
    entering = corrected_events(deciding, settings).filter("_table = 'valid'").select(*columns, F.lit(True).alias(ENTERS))
    summary.add(leaving.unionByName(entering), batch)
    return summary.restated(valid.sparkSession, batch)


def summary_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the stored edit summary that upstream corrections change, before and after."""
    summary = EditSummary(new_run_dir(spark, "edit_summary"))
    valid = valid_from_bronze(spark, tables_dir, ["_event_id", "type", "wiki", "dt", "user", "length_old", "length_new"])
    summary.add(valid.withColumn(ENTERS, F.lit(True)), 0)
    return restate_summary(summary, valid, change_log(spark, tables_dir), resolve(spark), 1)


# ---------------------------------------------------------------- erasure in bronze


def erase_from_table(spark: SparkSession, name: str, changes: DataFrame, path: str) -> list:
    """Erase what upstream removed from a bronze table that is partitioned by dt.

    Only days that hold something to erase are written anew, under `path`, and take
    the place of the old ones once they are complete.  Returns these days; a second
    run finds none.
    """
    table = spark.table(name)
    found = table.select("_event_id", "user", "dt").join(removals(changes), "_event_id").filter("_deleted OR user IS NOT NULL")
    days = [row.dt for row in found.select("dt").distinct().collect()]
    replace_days(spark, name, days, erase(table, changes), path)
    return days


def bronze_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze without the events and editor names that upstream removed."""
    root = new_run_dir(spark, "erasure")
    publish(bronze(spark, tables_dir), BRONZE_NAME, f"{root}/bronze", BRONZE_COMMENT, schemas.BRONZE, BRONZE_PROPERTIES, ("dt",))
    erase_from_table(spark, BRONZE_NAME, change_log(spark, tables_dir), f"{root}/erased")
    return spark.table(BRONZE_NAME).select(*schemas.BRONZE.names)


# ---------------------------------------------------------------- repair of rejected events


def return_repaired(spark: SparkSession, events: DataFrame, valid: str, rejected: str, path: str, settings: Settings) -> DataFrame:
    """Move rejected events that pass once repaired into the valid table; returns them.

    An event that the valid table has already is not added again, and its repaired
    rows leave the rejected table like any repeat.  The valid table grows first, then
    the days of the rejected table that lose rows are replaced, so a run after a
    failure completes the move, and any other second run changes nothing.
    """
    rows = materialize(repair_events(events, settings))
    passing = rows.filter(F.size(STILL) == 0).drop(STILL, "_as_rejected")
    fresh = passing.join(spark.table(valid).select("_event_id"), "_event_id", "left_anti")
    returned = materialize(dedup_valid(fresh))
    stored = enforce_not_null(conform_schema(returned, schemas.VALID), schemas.non_nullable(schemas.VALID))
    stored.select(*spark.table(valid).columns).write.insertInto(valid)

    left = rows.filter(F.size(STILL) > 0).select("_as_rejected.*")
    counts = spark.table(rejected).select("dt", F.lit(1).alias("n")).unionAll(left.select("dt", F.lit(-1)))
    days = [row.dt for row in counts.groupBy("dt").agg(F.sum("n").alias("n")).filter("n <> 0").collect()]
    replace_days(spark, rejected, days, conform_schema(left, schemas.REJECTED), path)
    return returned


def rejected_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected events that return to the valid table after a mechanical repair."""
    root, settings = new_run_dir(spark, "repair"), resolve(spark)
    staged = stage_events(bronze(spark, tables_dir), settings)
    write_silver_table(spark, valid_events(staged), schemas.VALID, "valid", f"{root}/valid")
    write_silver_table(spark, rejected_events(staged), schemas.REJECTED, "rejected", f"{root}/rejected")
    register_silver_tables(spark, f"{root}/valid", f"{root}/rejected")
    returned = return_repaired(spark, bronze(spark, tables_dir), "rillet_silver_valid", "rillet_silver_rejected",
                               f"{root}/still_rejected", settings)
    return returned.select("_event_id", "id", "type", "title", "wiki", "timestamp", "dt", REASONS, "repaired")


# ---------------------------------------------------------------- new fields in bronze

BRONZE_WITH_EDIT_FIELDS = T.StructType([*schemas.BRONZE.fields, T.StructField("comment", T.StringType()),
                                        T.StructField("tags", T.ArrayType(T.StringType()))])


def drift_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze of both producer schemas, rebuilt with comment and tags as columns of their own."""
    path = new_run_dir(spark, "backfill")
    stored = bronze(spark, tables_dir).unionByName(to_bronze(read_table(spark, tables_dir, "change_events_v2")))
    publish(recover_fields(stored, ["comment"], ["tags"]), BRONZE_NAME, path, BRONZE_COMMENT, BRONZE_WITH_EDIT_FIELDS,
            BRONZE_PROPERTIES, ("dt",))
    return spark.table(BRONZE_NAME).select(*BRONZE_WITH_EDIT_FIELDS.names)


# ---------------------------------------------------------------- tables by name

PROPERTIES = ["quality", "layer", "source_format", "subtype", "inferred_schema"]


def publish_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish bronze, dimension and both silver tables in the catalog, and read back what users find there."""
    root = new_run_dir(spark, "published")
    register_table(spark, BRONZE_NAME, table_path(tables_dir, "change_events"), BRONZE_COMMENT, schemas.BRONZE, BRONZE_PROPERTIES)
    publish(type_snapshot(read_table(spark, tables_dir, "wiki_snapshot")), "rillet_wiki_dimension", f"{root}/dimension",
            "Wiki reference data of all snapshots", schemas.DIMENSION,
            {"layer": "bronze", "quality": "bronze", "source_format": "json", "inferred_schema": "false"})
    staged = stage_events(bronze(spark, tables_dir), resolve(spark))
    # A partition column would move to the end; files sorted by day are skipped by their statistics.
    for name, rows, schema in (("valid", valid_events(staged), schemas.VALID), ("rejected", rejected_events(staged), schemas.REJECTED)):
        checked = enforce_not_null(conform_schema(rows, schema), schemas.non_nullable(schema))
        order = ["dt", F.xxhash64("_event_id")]
        write_table(checked.repartitionByRange(*order).sortWithinPartitions(*order), f"{root}/{name}")
    register_silver_tables(spark, f"{root}/valid", f"{root}/rejected", partition_by=())
    names = {"bronze": BRONZE_NAME, "dimension": "rillet_wiki_dimension", "valid": "rillet_silver_valid", "rejected": "rillet_silver_rejected"}
    rows = []
    for label, name in names.items():
        own = properties_of(spark, name)
        rows.append((label, spark.catalog.getTable(name).description, *map(own.get, PROPERTIES), spark.table(name).count()))
    return spark.createDataFrame(rows, "table_name string, comment string, " + ", ".join(f"{p} string" for p in PROPERTIES) + ", rows bigint")


# ---------------------------------------------------------------- reference SQL

SUMMARY_RESTATEMENT_SQL = f"""
WITH b AS ({EDIT_SUMMARY_SQL}),
a AS (SELECT wiki, dt, count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
             CAST(sum(length_new - length_old) AS BIGINT) AS net_content_change
      FROM ({APPLY_CHANGES_SQL}) WHERE _table = 'valid' AND type = 'edit' GROUP BY wiki, dt)
SELECT coalesce(a.wiki, b.wiki) AS wiki, coalesce(a.dt, b.dt) AS dt, b.total_edits AS edits_before, a.total_edits AS edits_after,
       b.unique_editors AS editors_before, a.unique_editors AS editors_after,
       b.net_content_change AS net_before, a.net_content_change AS net_after
FROM a FULL JOIN b ON a.wiki IS NOT DISTINCT FROM b.wiki AND a.dt IS NOT DISTINCT FROM b.dt
WHERE (a.total_edits, a.unique_editors, a.net_content_change) IS DISTINCT FROM (b.total_edits, b.unique_editors, b.net_content_change)
"""
BRONZE_ERASURE_SQL = """
WITH last AS (
  SELECT _event_id, _change_type, "user" FROM event_changes WHERE _change_type <> 'update_before'
  QUALIFY row_number() OVER (PARTITION BY _event_id ORDER BY _version DESC,
    CASE _change_type WHEN 'delete' THEN 0 WHEN 'insert' THEN 1 ELSE 2 END DESC) = 1)
SELECT e.* REPLACE (CASE WHEN l._event_id IS NULL OR l."user" IS NOT NULL THEN e."user" END AS "user",
                    timezone('UTC', e._bronze_loaded_at) AS _bronze_loaded_at)
FROM change_events e LEFT JOIN last l ON e._event_id = l._event_id
WHERE l._change_type IS DISTINCT FROM 'delete'
"""

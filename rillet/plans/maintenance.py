"""Table upkeep jobs: full refresh of the silver tables, dry run, file rewrites."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas
from rillet.operators import layout
from rillet.operators.dimension import type_snapshot
from rillet.operators.quality import stage_events
from rillet.plans.silver import (
    BRONZE_TABLE,
    STAGED_EVENTS_SQL,
    rejected_events,
    valid_events,
    write_silver_table,
)
from rillet.settings import Settings, resolve
from rillet.sources.landing import to_bronze
from rillet.sources.tables import read_table, table_path
from rillet.streaming.layers import Layers, follow_bronze, has_later_batches, rejected_table, valid_table
from rillet.streaming.silver import register_silver_tables
from rillet.streaming.sinks import BATCH_COL
from rillet.workspace import new_run_dir, shared_root


def full_refresh(spark: SparkSession, bronze_path: str, root: str, settings: Settings,
                 glob: str | None = None) -> Layers:
    """Rebuild both silver tables from all of bronze, then repoint the catalog tables.

    The layers start in a new folder with new checkpoints, so nothing of the previous
    build is reused.  They take all of bronze in one micro-batch, which keeps the first
    arrival of each event however far apart its copies are.  `follow_bronze` on the
    returned layers goes on with what arrives later, and `publish_layers` shows it.
    """
    layers = Layers(f"{root}/rebuilt-{uuid.uuid4().hex[:12]}")
    follow_bronze(spark, bronze_path, layers, settings, glob=glob)
    publish_layers(spark, layers)
    return layers


def publish_layers(spark: SparkSession, layers: Layers) -> None:
    """Name the silver tables in the catalog as the layers hold them now."""
    folders = {name: f"{layers.table(name)}/{BATCH_COL}=0" for name in ("valid", "rejected")}
    # A layer's first micro-batch is a plain table; later ones are merged into a new copy.
    if has_later_batches(spark, layers):
        folders = {name: f"{layers.root}/published-{uuid.uuid4().hex[:12]}/{name}" for name in folders}
        write_silver_table(spark, valid_table(spark, layers), schemas.VALID, "valid", folders["valid"])
        write_silver_table(spark, rejected_table(spark, layers), schemas.REJECTED, "rejected", folders["rejected"])
    register_silver_tables(spark, *folders.values())


def _rebuilt(spark: SparkSession, table: str, label: str) -> DataFrame:
    t = spark.table(table)
    return t.agg(F.lit(label).alias("_table"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("_event_id").alias("distinct_event_ids"),
                 F.count_if(F.col("_event_id").isNull()).alias("null_event_ids"))


def silver_full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the valid and rejected tables from all of bronze and report what was rebuilt."""
    full_refresh(spark, tables_dir, f"{shared_root(spark)}/rillet/silver", resolve(spark), f"{BRONZE_TABLE}.parquet")
    return _rebuilt(spark, "rillet_silver_valid", "valid").unionByName(
        _rebuilt(spark, "rillet_silver_rejected", "rejected"))


def dry_run_schemas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every job's plan on empty input and report the declared output schemas.

    A plan whose column names or types disagree with its declared table fails
    the dry run.  Nothing is written.
    """
    bronze = read_table(spark, tables_dir, BRONZE_TABLE).limit(0)
    snapshot = read_table(spark, tables_dir, "wiki_snapshot").limit(0)
    staged = stage_events(bronze)
    built = {
        "bronze": to_bronze(bronze.select(*schemas.LANDING_WITH_PARTITION.names)),
        "dimension": type_snapshot(snapshot),
        "valid": valid_events(staged),
        "rejected": rejected_events(staged),
    }
    rows = []
    for name, plan in built.items():
        declared = schemas.TABLES[name]
        got = [(f.name, f.dataType) for f in plan.schema.fields]
        want = [(f.name, f.dataType) for f in declared.fields]
        if got != want:
            raise ValueError(f"plan for {name} does not match its declared schema")
        rows += [(name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
                 for i, f in enumerate(declared.fields)]
    schema = T.StructType.fromDDL(
        "table_name string, position int, column_name string, data_type string, nullable boolean")
    return spark.createDataFrame(rows, schema)


def compact_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rewritten as files near 128 MB in a new folder, same rows."""
    return layout.compact_files(spark, table_path(tables_dir, BRONZE_TABLE),
                                new_run_dir(spark, "compacted"))


def cluster_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rewritten range-split and sorted on wiki then dt, same rows."""
    return layout.cluster_files(spark, table_path(tables_dir, BRONZE_TABLE),
                                new_run_dir(spark, "clustered"), ["wiki", "dt"])


SILVER_FULL_REFRESH_SQL = "WITH " + STAGED_EVENTS_SQL + """
SELECT 'valid' AS _table, count(*) AS rows, count(DISTINCT _event_id) AS distinct_event_ids,
       count(*) FILTER (WHERE _event_id IS NULL) AS null_event_ids FROM valid
UNION ALL
SELECT 'rejected', count(*), count(DISTINCT _event_id), count(*) FILTER (WHERE _event_id IS NULL)
FROM rejected
"""
BRONZE_COPY_SQL = """
SELECT * EXCLUDE (_bronze_loaded_at), timezone('UTC', _bronze_loaded_at) AS _bronze_loaded_at
FROM change_events
"""
COMPACT_FILES_SQL = BRONZE_COPY_SQL
CLUSTER_FILES_SQL = BRONZE_COPY_SQL

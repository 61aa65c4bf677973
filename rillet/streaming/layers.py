"""A chain of stored layers: bronze, dimension, valid and rejected events, edit summary.

Each layer is a stream over the stored layer before it, so a run takes only what
is new there, and a run without news changes nothing.  Every micro-batch writes
folders of its own and replaces them when it is repeated after a failure.

The valid layer is a log of rows that enter the table and rows that leave it.
When a copy of a stored event arrives that precedes the stored row in the order
of the valid table, it enters and the other leaves, so the order in which files
arrive does not matter.  The summary adds up both kinds and never reads events again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas
from rillet.operators.dimension import ATTRIBUTES, bounded_broadcast, dimension_current, type_snapshot
from rillet.operators.quality import REASONS, route_rejected, route_valid, stage_events
from rillet.operators.schema import conform_schema, enforce_not_null
from rillet.operators.summary import ENTERS, EditSummary
from rillet.plans.silver import FIRST_ARRIVAL, dedup_valid
from rillet.settings import Settings
from rillet.sources.landing import ingest_landing
from rillet.sources.tables import any_of, read_if_written
from rillet.streaming.sinks import BATCH_COL, read_stream, run, write_batches
from rillet.workspace import materialize

VALID_LOG = T.StructType([*schemas.CONFORMED.fields, T.StructField(ENTERS, T.BooleanType())])


@dataclass(frozen=True)
class Layers:
    """Where the layers of one chain are stored."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def summary(self) -> EditSummary:
        return EditSummary(self.table("edit_summary"))


def _in_order(row: str) -> Column:
    """A row's place in the order of the valid table; NULL values come last."""
    return F.struct(*[part for c in FIRST_ARRIVAL for part in (F.col(f"{row}.{c}").isNull(), F.col(f"{row}.{c}"))])


def valid_log_changes(arrived: DataFrame, log: DataFrame | None) -> DataFrame:
    """Rows that enter and leave the valid table when `arrived`, one row per event id, comes in.

    `log` holds all earlier changes.  First only its ids are read, then the days
    that hold one of the ids that arrived.
    """
    row = F.struct(*VALID_LOG.names)
    entering = arrived.withColumn(ENTERS, F.lit(True)).select("_event_id", row.alias("new"))
    if log is None:
        return entering.select("new.*")
    ids = arrived.select("_event_id")
    days = [r.dt for r in log.select("_event_id", "dt").join(ids, "_event_id", "left_semi").select("dt").distinct().collect()]
    stored = (log.filter(any_of("dt", days)).join(ids, "_event_id", "left_semi").groupBy("_event_id")
              .agg(F.max_by(row, F.struct(BATCH_COL, ENTERS)).alias("old")).filter(f"old.{ENTERS}"))
    both = entering.join(stored, "_event_id", "left")
    replaced = F.col("old").isNotNull()
    changed = both.filter(~replaced | (_in_order("new") < _in_order("old")))
    leaving = F.when(replaced, F.col("old").withField(ENTERS, F.lit(False)))
    return changed.select(F.explode(F.array_compact(F.array("new", leaving))).alias("row")).select("row.*")


def _log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """A layer's log, as it was before a micro-batch."""
    log = read_if_written(spark, path, T.StructType([*VALID_LOG.fields, T.StructField(BATCH_COL, T.LongType())]))
    return log if log is None or before is None else log.filter(F.col(BATCH_COL) < before)


def _check_events(layers: Layers, settings: Settings, as_of: dt.datetime | None) -> Callable[[DataFrame, int], None]:
    def check(batch: DataFrame, batch_id: int) -> None:
        if as_of is not None:
            batch = batch.withColumn("_bronze_loaded_at", F.lit(as_of))
        staged = stage_events(batch, settings)
        rejected = enforce_not_null(conform_schema(route_rejected(staged), schemas.REJECTED), schemas.non_nullable(schemas.REJECTED))
        rejected.write.mode("overwrite").partitionBy("dt").parquet(f"{layers.table('rejected')}/{BATCH_COL}={batch_id}")
        arrived = materialize(dedup_valid(route_valid(staged).drop(REASONS)))
        changes = valid_log_changes(arrived, _log(batch.sparkSession, layers.table("valid"), batch_id))
        enforce_not_null(changes, schemas.non_nullable(schemas.VALID)).write.mode("overwrite").partitionBy("dt").parquet(
            f"{layers.table('valid')}/{BATCH_COL}={batch_id}")

    return check


def _follow(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
            take: Callable[[DataFrame, int], None], max_files: int | None = None, glob: str | None = None) -> None:
    """Hand every file of a layer that was not taken yet to `take`, in micro-batches."""
    if not glob and read_if_written(spark, source, schema) is None:
        return
    rows = read_stream(spark, source, schema, glob, max_files).select(*schema.names)
    run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take).trigger(availableNow=True).start())


def follow_bronze(spark: SparkSession, bronze: str, layers: Layers, settings: Settings, as_of: dt.datetime | None = None,
                  max_files: int | None = None, glob: str | None = None) -> None:
    """Carry new bronze files into the valid and rejected layers."""
    _follow(spark, bronze, schemas.BRONZE, layers.checkpoint("events"), _check_events(layers, settings, as_of), max_files, glob)


def run_layers(spark: SparkSession, landing: str, snapshots: str, layers: Layers, settings: Settings,
               as_of: dt.datetime | None = None, max_files: int | None = None) -> None:
    """Carry new landing files and snapshot files through all layers.

    The future check compares events with `as_of`, by default with the time their
    row was loaded.  Layers run one after the other: a layer that failed is repeated
    before the next one reads it.
    """
    ingest_landing(spark, landing, layers.table("bronze"), layers.checkpoint("bronze"))
    files = spark.readStream.schema(schemas.DIMENSION_FILE).json(snapshots)
    run(write_batches(files, layers.table("dimension"), layers.checkpoint("dimension"), type_snapshot))
    follow_bronze(spark, layers.table("bronze"), layers, settings, as_of, max_files)
    _follow(spark, layers.table("valid"), VALID_LOG, layers.checkpoint("edit_summary"), layers.summary.add, max_files)


def has_later_batches(spark: SparkSession, layers: Layers) -> bool:
    """Whether the silver layers hold more than their first micro-batch."""
    return any(read_if_written(spark, f"{layers.table(name)}/{BATCH_COL}=1", "dt date") is not None for name in ("valid", "rejected"))


def valid_table(spark: SparkSession, layers: Layers) -> DataFrame:
    """The valid events as they stand."""
    log = _log(spark, layers.table("valid"))
    if log is None:
        return spark.createDataFrame([], schemas.VALID)
    newest = log.groupBy("_event_id").agg(F.max_by(F.struct(*VALID_LOG.names), F.struct(BATCH_COL, ENTERS)).alias("row"))
    return newest.filter(f"row.{ENTERS}").select("row.*").select(*schemas.VALID.names)


def rejected_table(spark: SparkSession, layers: Layers) -> DataFrame:
    rows = read_if_written(spark, layers.table("rejected"), schemas.REJECTED)
    return spark.createDataFrame([], schemas.REJECTED) if rows is None else rows.select(*schemas.REJECTED.names)


def summary_with_wikis(spark: SparkSession, layers: Layers) -> DataFrame:
    """The edit summary with the current attributes of each wiki."""
    stored = read_if_written(spark, layers.table("dimension"), schemas.DIMENSION)
    dimension = dimension_current(spark.createDataFrame([], schemas.DIMENSION) if stored is None else stored)
    wikis = bounded_broadcast(dimension.select(F.col("wiki_code").alias("wiki"), *ATTRIBUTES))
    return layers.summary.read(spark).join(wikis, "wiki", "left")

"""Carry upstream corrections and deletes into the silver tables as a stream.

Each micro-batch writes, for the event ids it touches, the change that decides
among its own, checked again (a delete leaves a row without values).  Which of the
changes stored so far decides is found when the tables are read, by version, so a
micro-batch reads nothing but itself, and changes may arrive in any order.  A
repeated batch replaces its own folder.  The current tables are the base rows of
untouched keys plus the deciding row of each touched key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas
from rillet.operators.changes import DATA, change_order, corrected_events, deciding_changes
from rillet.settings import Settings
from rillet.sources.tables import read_if_written
from rillet.streaming.sinks import read_stream, run, write_batches

OVERLAY_COLUMNS = ["_table", "_event_id", *DATA, "_dq_failure_reasons"]
ORDER = ("_version", "_change_type")
OVERLAY = T.StructType([
    T.StructField("_table", T.StringType()), *[schemas.CHANGE_LOG[c] for c in ("_event_id", *DATA)],
    T.StructField("_dq_failure_reasons", T.ArrayType(T.StringType())), *[schemas.CHANGE_LOG[c] for c in ORDER]])


def checked_changes(changes: DataFrame, settings: Settings) -> DataFrame:
    """The deciding change of each event, checked again; deleted events have an id only."""
    deciding = deciding_changes(changes)
    deleted = deciding.filter("_change_type = 'delete'").select("_event_id", *ORDER)
    return corrected_events(deciding, settings, ORDER).unionByName(deleted, allowMissingColumns=True)


def run_corrections(spark: SparkSession, changes_path: str, root: str,
                    settings: Settings | None = None, glob: str | None = None) -> None:
    """Consume the available change rows and update the overlay under `root`."""
    stream = read_stream(spark, changes_path, schemas.CHANGE_LOG, glob)
    run(write_batches(stream, f"{root}/overlay", f"{root}/_checkpoints/corrections",
                      lambda batch: checked_changes(batch, settings or Settings())))


def current_tables(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """Base silver rows with the overlay applied: the deciding row of each touched key."""
    overlay = read_if_written(spark, f"{root}/overlay", OVERLAY)
    if overlay is None:
        return base
    newest = overlay.groupBy("_event_id").agg(
        F.max_by(F.struct(*OVERLAY_COLUMNS), change_order()).alias("_row")).select("_row.*")
    kept = base.join(newest.select("_event_id"), "_event_id", "left_anti")
    live = newest.filter(F.col("_table").isNotNull())
    return kept.select(*OVERLAY_COLUMNS).unionByName(live.select(*OVERLAY_COLUMNS))

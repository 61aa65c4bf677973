"""The streaming quality flow: one bronze stream fans out to valid and rejected tables.

Both branches stage rows with the same code, and the future check compares
each row with its own stored bronze load time, so a replayed or re-read row
gets the same verdict in both branches.  The valid branch deduplicates on
the event id within a watermark on publication time; checks run first, so a
rejected copy never suppresses a later valid one.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from rillet import schemas
from rillet.operators.quality import route_rejected, route_valid, stage_events
from rillet.operators.schema import conform_schema, enforce_not_null
from rillet.settings import Settings
from rillet.sources.tables import read_if_written
from rillet.streaming.sinks import append_to_table, read_stream, register_table, run


def dedup_within_watermark(valid_staged: DataFrame, delay: str,
                           key: str = "_event_id", time_col: str = "meta_dt") -> DataFrame:
    """First arrival per key with state bounded by the event-time watermark."""
    return valid_staged.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([key])


def valid_stream(staged: DataFrame, settings: Settings) -> DataFrame:
    kept = dedup_within_watermark(route_valid(staged), settings.dedup_watermark)
    return enforce_not_null(conform_schema(kept, schemas.VALID), schemas.non_nullable(schemas.VALID))


def rejected_stream(staged: DataFrame) -> DataFrame:
    return enforce_not_null(conform_schema(route_rejected(staged), schemas.REJECTED),
                            schemas.non_nullable(schemas.REJECTED))


@dataclass(frozen=True)
class FlowPaths:
    """Where a flow keeps its tables and checkpoints."""

    root: str

    @property
    def valid(self) -> str:
        return f"{self.root}/valid"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def bronze_stream(spark: SparkSession, bronze_path: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    return read_stream(spark, bronze_path, schemas.BRONZE, glob, max_files)


def run_valid_stream(spark: SparkSession, bronze_path: str, paths: FlowPaths, settings: Settings,
                     glob: str | None = None, max_files: int | None = None) -> None:
    staged = stage_events(bronze_stream(spark, bronze_path, glob, max_files), settings)
    run(append_to_table(valid_stream(staged, settings), paths.valid,
                        paths.checkpoint("valid"), partition_by=["dt"]))


def observed_counts(staged: DataFrame, name: str) -> DataFrame:
    """Attach per-micro-batch row counts (staged, valid, rejected) to a stream's progress."""
    ok = F.size("_dq_failure_reasons") == 0
    return staged.observe(name, F.count(F.lit(1)).alias("staged_rows"),
                          F.count_if(ok).alias("valid_rows"), F.count_if(~ok).alias("rejected_rows"))


class BatchCounts(StreamingQueryListener):
    """Collects a few numbers of every micro-batch of the streams that run meanwhile."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        for counts in progress.observedMetrics.values():
            self.rows.setdefault(str(progress.runId), []).append({
                "batch_id": progress.batchId, **counts.asDict(),
                "dropped_rows": sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)})

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_counted(spark: SparkSession, start: Callable[[], list[StreamingQuery]]) -> list[dict]:
    """Start queries, wait until they consumed their input, and count what the first one did.

    Returns, for every micro-batch with rows, its number, the rows staged, valid and
    rejected (see `observed_counts`), and those dropped behind the watermark.
    """
    counts = BatchCounts()
    spark.streams.addListener(counts)
    try:
        queries = start()
        run(*queries)
        # Progress is reported behind the query; its end is reported last.
        if not counts.ended[str(queries[0].runId)].wait(timeout=300):
            raise RuntimeError("the stream's progress was not reported")
    finally:
        spark.streams.removeListener(counts)
    return [r for r in counts.rows.get(str(queries[0].runId), []) if r["staged_rows"]]


def run_flow(spark: SparkSession, bronze_path: str, paths: FlowPaths, settings: Settings,
             glob: str | None = None, max_files: int | None = None) -> list[dict]:
    """Start both branches of the flow and wait until they consume the available input.

    Returns the counts of the valid branch (see `run_counted`).
    """
    def start() -> list[StreamingQuery]:
        staged_v = observed_counts(
            stage_events(bronze_stream(spark, bronze_path, glob, max_files), settings), "staged")
        staged_r = stage_events(bronze_stream(spark, bronze_path, glob, max_files), settings)
        return [append_to_table(valid_stream(staged_v, settings), paths.valid,
                                paths.checkpoint("valid"), partition_by=["dt"]),
                append_to_table(rejected_stream(staged_r), paths.rejected,
                                paths.checkpoint("rejected"), partition_by=["dt"])]

    return run_counted(spark, start)


def monitor_drops(spark: SparkSession, bronze_path: str, root: str, settings: Settings, max_files: int | None = None) -> DataFrame:
    """What deduplication within a watermark loses and repeats, for each micro-batch of new bronze files.

    A valid row that arrives behind the watermark is dropped.  A repeat that arrives
    when the event's state has expired is emitted again; it is recognized by the ids
    emitted so far, which are stored under `root`.  Returns batch_id, staged_rows,
    valid_rows, rejected_rows, dropped_rows, emitted_rows and emitted_again.
    """
    ids = "_event_id string, _batch_id bigint"

    def note(batch: DataFrame, batch_id: int) -> None:
        batch.select("_event_id").write.mode("overwrite").parquet(f"{root}/emitted/_batch_id={batch_id}")

    def start() -> list[StreamingQuery]:
        staged = observed_counts(stage_events(bronze_stream(spark, bronze_path, max_files=max_files), settings), "staged")
        kept = dedup_within_watermark(route_valid(staged), settings.dedup_watermark)
        return [kept.writeStream.option("checkpointLocation", f"{root}/_checkpoints/emitted").foreachBatch(note)
                .trigger(availableNow=True).start()]

    columns = "batch_id bigint, staged_rows bigint, valid_rows bigint, rejected_rows bigint, dropped_rows bigint"
    names = [c.split()[0] for c in columns.split(", ")]
    counts = spark.createDataFrame([[row[n] for n in names] for row in run_counted(spark, start)], columns)
    stored = read_if_written(spark, f"{root}/emitted", ids)
    # A micro-batch emits an event once; all but the event's first emission are repeats.
    emissions = (spark.createDataFrame([], ids) if stored is None else stored).withColumnRenamed("_batch_id", "batch_id")
    emitted = emissions.groupBy("batch_id").agg(F.count(F.lit(1)).alias("emitted_rows"))
    first = emissions.groupBy("_event_id").agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new"))
    return (counts.join(emitted, "batch_id", "left").join(first, "batch_id", "left").na.fill(0, ["emitted_rows", "new"])
            .withColumn("emitted_again", F.col("emitted_rows") - F.col("new")).drop("new"))


def register_silver_tables(spark: SparkSession, valid: str, rejected: str, prefix: str = "rillet",
                           partition_by: tuple[str, ...] = ("dt",)) -> None:
    """Name the two silver tables in the catalog, tagged with their layer."""
    register_table(spark, f"{prefix}_silver_valid", valid,
                   "Valid change events: passed every check, first arrival per event id", schemas.VALID,
                   {"layer": "silver", "quality": "silver"}, partition_by)
    register_table(spark, f"{prefix}_silver_rejected", rejected,
                   "Change events failing a quality check, with their reasons", schemas.REJECTED,
                   {"layer": "silver", "quality": "silver", "subtype": "rejected"}, partition_by)


def register_flow_tables(spark: SparkSession, paths: FlowPaths, prefix: str = "rillet") -> None:
    register_silver_tables(spark, paths.valid, paths.rejected, prefix)


def read_table_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    df = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if df is None else df.select(*schema.names)


def flow_output(spark: SparkSession, paths: FlowPaths) -> DataFrame:
    valid = read_table_rows(spark, paths.valid, schemas.VALID).select(
        "*", F.lit(None).cast("array<string>").alias("_dq_failure_reasons"),
        F.lit("valid").alias("_table"))
    rejected = read_table_rows(spark, paths.rejected, schemas.REJECTED).select(
        "*", F.lit("rejected").alias("_table"))
    return valid.unionByName(rejected)

"""Stream sinks and readers for the tables the flows maintain."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.tables import read_if_written

BATCH_COL = "_batch_id"
#: Batch that holds the windows still open when a run ended.
CLOSING_BATCH = -1


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilling) rather than in
    executor memory, unless the session already names a different provider.
    A restarted query keeps the provider its checkpoint recorded."""
    current = spark.conf.get(STATE_PROVIDER_KEY, "") or ""
    if current == "" or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files under `path` as an append-only stream with a declared schema.

    With `glob`, only what has such a name in `path` is read: files, and all files of folders.
    """
    prefer_rocksdb_state(spark)
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    # Only a pattern may name a single file, so a plain name becomes one too.
    return r.parquet(f"{path.rstrip('/')}/{{{glob}}}" if glob else path)


def append_to_table(df: DataFrame, path: str, checkpoint: str,
                    partition_by: list[str] | None = None, available_now: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the checkpoint makes reruns incremental."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(path)


def register_table(spark: SparkSession, name: str, path: str, comment: str, schema: T.StructType,
                   properties: dict[str, str] | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Name a written Parquet folder in the catalog with a comment and layer properties.

    The folder's data is never touched.  Columns are declared, so a table without
    rows can be named too.  An earlier entry of this name gives way only once
    the new one is complete.
    """
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; not replacing it")
    fresh = f"{name}_{uuid.uuid4().hex[:8]}" if exists else name
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {fresh} ({columns}) USING parquet"
              + (f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "")
              + f" LOCATION '{path}' COMMENT '{comment}'"
              + (f" TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})" if properties else ""))
    # A folder that a stream writes lists its own files; only others have partitions to find.
    if any(c.isPartition for c in spark.catalog.listColumns(fresh)):
        spark.catalog.recoverPartitions(fresh)
    if exists:
        # The data of both stays where it is, and both have a name until the switch is over.
        spark.sql(f"ALTER TABLE {name} RENAME TO {fresh}_before")
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
        spark.sql(f"DROP TABLE {fresh}_before")


def write_batches(df: DataFrame, path: str, checkpoint: str,
                  rows: Callable[[DataFrame], DataFrame | None] = lambda batch: batch,
                  output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Write what `rows` makes of each micro-batch to a folder of its own (None writes nothing).

    A retried batch overwrites its own folder, so it is written once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        made = rows(batch)
        if made is not None:
            made.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def upsert_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                     available_now: bool = True) -> StreamingQuery:
    """Keep a keyed result current by appending each micro-batch's updated rows.

    `read_latest` gives the current value per key.
    """
    return write_batches(df, path, checkpoint, output_mode=output_mode, available_now=available_now)


def run_windows(spark: SparkSession, windows: DataFrame, path: str, checkpoint: str,
                rows: Callable[[DataFrame], DataFrame] = lambda windows: windows) -> DataFrame:
    """Append what `rows` makes of each finished window, and return the table.

    `windows` counts by one key and a window, as `gold.counted_windows` does.
    When the input ends, the windows still open are read from the query's state
    and stored as a closing batch.  The next run replaces that batch, so a window
    that grows or finishes later is never stored twice.
    """
    run(write_batches(windows, path, checkpoint, rows))
    key, start, end, *counts = windows.columns
    try:
        still_open = (spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
                      .toDF(key, "_window", *counts)
                      .select(key, F.col("_window.start").alias(start), F.col("_window.end").alias(end), *counts))
    except PySparkException as e:
        if e.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        still_open = spark.createDataFrame([], windows.schema)  # no rows ever came
    closing = rows(still_open)
    closing.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={CLOSING_BATCH}")
    return spark.read.schema(closing.schema).parquet(path).select(*closing.columns)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current rows of a changelog table: per key, the row of the newest batch."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    log = read_if_written(spark, path, full)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c)
                           for c in schema.names])


def run(*queries: StreamingQuery) -> None:
    """Wait for every query to finish its available input; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_latest_groups(spark: SparkSession, path: str, keys: list[str],
                       schema: T.StructType) -> DataFrame:
    """Current rows of a changelog whose batches rewrite whole groups: per group key,
    every row of the newest batch that wrote the group."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    log = read_if_written(spark, path, full)
    if log is None:
        return spark.createDataFrame([], schema)
    newest = log.groupBy(*keys).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return log.join(newest, [*keys, BATCH_COL], "left_semi").select(*schema.names)

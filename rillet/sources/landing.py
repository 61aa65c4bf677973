"""Incremental ingest of partitioned landing Parquet files into the bronze table.

Landing files sit under `dt=YYYY-MM-DD/hour=HH/`.  A stream lists the new files
and its checkpoint records which ones were taken, so a rerun ingests only new
files.  Producers may change their columns at any time: the files of a
micro-batch are grouped by the schema they really have, each group is read with
it and fitted to bronze, and what does not fit is parked in `_rescued_data`.
"""

from __future__ import annotations

import json
from collections import defaultdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas
from rillet.operators.schema import enforce_not_null, rescue_columns
from rillet.streaming.sinks import BATCH_COL, register_table, run, write_batches

BRONZE_DATA = T.StructType([f for f in schemas.BRONZE.fields if f.name != "_bronze_loaded_at"])
BRONZE_STORED = T.StructType([*schemas.BRONZE.fields, T.StructField(BATCH_COL, T.LongType())])
LISTED_FILE = "path string, modificationTime timestamp, length bigint, content binary"
#: Files of one micro-batch at most; their names pass through the driver.
FILES_PER_BATCH = 10_000


def files_by_schema(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Group files by the columns they hold, as JSON of the schema.

    Spark merges the schemas of all files in one job.  Where types clash, both
    halves of the list are tried alone, so files written together should lie
    together in it.
    """
    reader = spark.read.option("mergeSchema", True).option("recursiveFileLookup", True)
    try:
        return {reader.parquet(*files).schema.json(): files}
    except (PySparkException, Py4JJavaError) as e:  # tasks that merge fail with a Java error
        if "CANNOT_MERGE_SCHEMAS" not in str(e) or len(files) == 1:
            raise
    groups = defaultdict(list)
    for part in (files[:len(files) // 2], files[len(files) // 2:]):
        for schema, own in files_by_schema(spark, part).items():
            groups[schema] += own
    return groups


def read_landing_files(spark: SparkSession, landing_dir: str, files: list[str]) -> DataFrame:
    """The rows of landing files in the bronze schema, whatever columns the files have."""
    parts = []
    for schema, own in files_by_schema(spark, files).items():
        data = [f for f in T.StructType.fromJson(json.loads(schema)).fields if f.name not in schemas.PARTITION.names]
        parts.append(to_bronze(spark.read.schema(T.StructType(data + schemas.PARTITION.fields))
                               .option("basePath", landing_dir).parquet(*own)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def to_bronze(landing: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Landing rows in the bronze schema with a load stamp; a NULL stamp fails the write."""
    fitted = rescue_columns(landing, BRONZE_DATA)
    stamped = fitted.withColumn("_bronze_loaded_at",
                                loaded_at if loaded_at is not None else F.current_timestamp())
    return enforce_not_null(stamped.select(*schemas.BRONZE.names), ["_bronze_loaded_at"])


def ingest_landing(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint: str,
                   files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append every landing file not yet ingested to bronze and wait for it to finish.

    Only file names are streamed; a repeated micro-batch replaces its own folder.
    """
    files = (spark.readStream.format("binaryFile").schema(LISTED_FILE)
             .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", files_per_batch).load(landing_dir).select("path", "modificationTime"))

    def rows(batch: DataFrame) -> DataFrame | None:
        new = [r.path for r in batch.orderBy("modificationTime", "path").collect()]
        return read_landing_files(batch.sparkSession, landing_dir, new) if new else None

    run(write_batches(files, bronze_dir, checkpoint, rows))


def register_bronze(spark: SparkSession, bronze_dir: str, name: str = "rillet_bronze") -> None:
    """Name the bronze table in the catalog, tagged with its layer."""
    register_table(spark, name, bronze_dir, "Change events as landed, with what did not fit in _rescued_data",
                   BRONZE_STORED, {"layer": "bronze", "quality": "raw"}, (BATCH_COL,))


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.schema(BRONZE_STORED).parquet(bronze_dir).select(*schemas.BRONZE.names)

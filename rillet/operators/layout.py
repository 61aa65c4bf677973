"""File layout jobs: compaction to a target size and clustering by key ranges.

Both write a new copy and never touch the source folder.  Sizes come from
the file listing (`binaryFile` without reading contents).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under `path`, from the file listing only."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(path))
    return int(listing.agg(F.sum("length")).first()[0] or 0)


def _check_target(source: str, target: str) -> None:
    s, t = source.rstrip("/"), target.rstrip("/")
    if t == s or t.startswith(s + "/"):
        raise ValueError("the rewritten copy must not go into the source folder")


def compact_files(spark: SparkSession, source: str, target: str,
                  target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite `source` as round(size / target) files of equal share, same rows."""
    _check_target(source, target)
    files = max(1, round(stored_bytes(spark, source) / target_bytes))
    df = spark.read.parquet(source)
    df.repartition(files).write.parquet(target)
    return spark.read.parquet(target).select(*df.columns)


def cluster_files(spark: SparkSession, source: str, target: str, keys: list[str],
                  target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite `source` range-partitioned and sorted on `keys` (NULLs first), one file
    per range, so file key ranges overlap at most at their boundaries."""
    _check_target(source, target)
    files = max(1, math.ceil(stored_bytes(spark, source) / target_bytes))
    df = spark.read.parquet(source)
    # The hash splits rows that share all keys over several files.
    order = [*[F.col(k).asc_nulls_first() for k in keys], F.xxhash64(*df.columns)]
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(target)
    return spark.read.parquet(target).select(*df.columns)

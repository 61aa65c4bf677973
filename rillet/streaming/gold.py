"""Gold streams: event-time windows, sessions, enrichment, alerts and running totals.

They read the valid table (or bronze) incrementally.  Windows are appended once
the watermark has passed them (see `sinks.run_windows`); running totals go to a
keyed changelog (see `sinks.upsert_changelog`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators.dimension import ATTRIBUTES, bounded_broadcast
from rillet.operators.quality import is_valid
from rillet.streaming.sinks import BATCH_COL, read_stream


def valid_table_stream(spark: SparkSession, valid_path: str) -> DataFrame:
    return read_stream(spark, valid_path, schemas.VALID).select(*schemas.VALID.names)


def counted_windows(rows: DataFrame, total: str, part: str, condition: Column, time_col: str, delay: str,
                    length: str, slide: str | None = None) -> DataFrame:
    """Per wiki and time window, the number of rows as `total` and of those meeting `condition` as `part`."""
    # A sum and not a second count: stored state names its columns by their function.
    agg = (rows.withWatermark(time_col, delay).groupBy("wiki", F.window(time_col, length, slide).alias("w"))
           .agg(F.count(F.lit(1)).alias(total), F.sum(F.when(condition, 1).otherwise(0)).alias(part)))
    return agg.select("wiki", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), total, part)


def hourly_windows(valid: DataFrame, delay: str) -> DataFrame:
    return counted_windows(valid, "events", "edits", F.col("type") == "edit", "meta_dt", delay, "1 hour")


def sliding_windows(valid: DataFrame, delay: str, length: str = "60 minutes",
                    slide: str = "15 minutes") -> DataFrame:
    return counted_windows(valid, "events", "bot_events", F.col("bot"), "meta_dt", delay, length, slide)


def editor_sessions(valid: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Runs of an editor's rows on a wiki, split where the next row is `gap` or more later.

    session_end is the last row's time plus the gap.  Rows are ordered within
    (wiki, user, time bucket) windows, so one very active editor is spread over
    many tasks; the previous row across a bucket boundary and the running
    session count come from small per-bucket tables.
    """
    keys = ["wiki", "user"]
    gap = F.lit(gap_seconds * 1_000_000)
    rows = (valid.filter(F.col("user").isNotNull())
            .select(*keys, "title", F.unix_micros("meta_dt").alias("_t"))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000))))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_bucket))
    # Per (editor, bucket): last time and earliest time; the first row of a
    # bucket compares with the last row of the editor's previous bucket.
    buckets = rows.groupBy(*keys, "_b").agg(F.max("_t").alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_bucket))
    rows = rows.join(buckets.select(*keys, "_b", "_prev_last"), [*keys, "_b"])
    prev = F.coalesce("_prev", "_prev_last")
    rows = rows.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev >= gap), 1).otherwise(0))
    rows = rows.withColumn("_local", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    starts = rows.groupBy(*keys, "_b").agg(F.sum("_new").alias("_starts"))
    starts = starts.withColumn(
        "_before", F.coalesce(F.sum("_starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    numbered = rows.join(starts.select(*keys, "_b", "_before"), [*keys, "_b"]).withColumn(
        "_session", F.col("_before") + F.col("_local"))
    out = numbered.groupBy(*keys, "_session").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_lastt"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("title").alias("pages"))
    return out.select(*keys, F.timestamp_micros("_first").alias("session_start"),
                      F.timestamp_micros(F.col("_lastt") + gap).alias("session_end"),
                      "events", "pages")


def editor_sessions_refresher(spark: SparkSession, valid_path: str, out_path: str,
                              gap_seconds: int = 1800):
    """foreachBatch body: rebuild the sessions of every (wiki, user) the batch touched
    from the stored valid table; the newest batch holding a key has all its sessions."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.filter(F.col("user").isNotNull()).select("wiki", "user").distinct()
        table = spark.read.schema(schemas.VALID).parquet(valid_path)
        rows = table.join(touched, ["wiki", "user"], "left_semi")
        (editor_sessions(rows, gap_seconds).write.mode("overwrite")
         .parquet(f"{out_path}/{BATCH_COL}={batch_id}"))

    return refresh


def enrich(valid: DataFrame, current_dimension: DataFrame) -> DataFrame:
    """Stream-static left join of valid rows to the current dimension."""
    dim = bounded_broadcast(current_dimension.select("wiki_code", *ATTRIBUTES))
    joined = valid.join(dim, valid["wiki"] == dim["wiki_code"], "left")
    return joined.select("_event_id", "wiki", "dt", *ATTRIBUTES)


def rejection_windows(staged: DataFrame, delay: str = "10 minutes",
                      length: str = "5 minutes") -> DataFrame:
    return counted_windows(staged, "rows", "rejected", ~is_valid(), "_bronze_loaded_at", delay, length)


def alerts(windows: DataFrame, min_rows: int = 20, share: float = 0.2) -> DataFrame:
    s = F.col("rejected").cast("double") / F.col("rows").cast("double")
    return (windows.filter((F.col("rows") >= min_rows) & (s > share))
            .select("wiki", "window_start", "rows", "rejected", s.alias("rejected_share")))


def late_arrivals(valid_staged: DataFrame) -> DataFrame:
    return valid_staged.groupBy("_producer_instance").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.count_if("_is_late_arrival").alias("late_rows"),
        F.max("_ingestion_latency_seconds").alias("max_latency_s"))

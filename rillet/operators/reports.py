"""Reports over staged, valid and bronze rows.

Each function takes the DataFrame it summarizes; grouping keys keep NULL as
a group of its own, as Spark's groupBy does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import checks
from rillet.functions.text import is_ip_address, normalize_unicode
from rillet.functions.time import parse_iso_timestamp, seconds_between, truncate_to_hour, utc_hour
from rillet.operators.dimension import bounded_broadcast
from rillet.operators.percentiles import exact_percentiles
from rillet.operators.quality import REASONS, is_valid
from rillet.operators.topk import top_k_per_group
from rillet.workspace import materialize




def _count() -> Column:
    return F.count(F.lit(1))


def _ratio(num: str, den: str) -> Column:
    return F.col(num).cast("double") / F.col(den).cast("double")


def length_change() -> Column:
    """length_new - length_old; NULL unless both are known."""
    return F.col("length_new") - F.col("length_old")


# ---------------------------------------------------------------- gold summaries of valid rows


def edit_summary(valid: DataFrame) -> DataFrame:
    return (valid.filter(F.col("type") == "edit").groupBy("wiki", "dt")
            .agg(_count().alias("total_edits"),
                 F.count_distinct("user").alias("unique_editors"),
                 F.sum(length_change()).alias("net_content_change")))


def late_arrival_rate(valid: DataFrame) -> DataFrame:
    out = valid.groupBy("wiki", "dt").agg(_count().alias("rows"),
                                          F.count_if("_is_late_arrival").alias("late_rows"))
    return out.withColumn("late_pct", F.lit(100.0) * _ratio("late_rows", "rows"))


def processing_latency(kept_valid: DataFrame) -> DataFrame:
    """Delay from publication to bronze load of the kept row, per wiki."""
    delays = kept_valid.select("wiki", seconds_between("_bronze_loaded_at", "meta_dt").alias("d"))
    out = exact_percentiles(delays, ["wiki"], "d", {"p50_s": 0.5, "p95_s": 0.95}, stats=True)
    return out.select("wiki", "n", "min_s", "mean_s", "p50_s", "p95_s", "max_s")


def edits_per_wiki_hour(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("wiki", truncate_to_hour("meta_dt").alias("hour_start"))
            .agg(_count().alias("events"),
                 F.count_if(F.col("type") == "edit").alias("edits"),
                 F.count_if(F.col("type") == "new").alias("new_pages"),
                 F.count_if(F.col("bot")).alias("bot_events"),
                 F.count_distinct("user").alias("editors")))


def top_pages_per_day(valid: DataFrame, k: int = 10) -> DataFrame:
    pages = (valid.filter(F.col("dt").isNotNull()).groupBy("dt", "wiki", "title")
             .agg(_count().alias("events")))
    order = [F.desc("events"), F.asc("wiki"), F.asc("title")]
    top = top_k_per_group(pages, ["dt"], order, k, spread_cols=["wiki", "title"])
    return top.select("dt", F.col("rank").cast("int").alias("rank"), "wiki", "title", "events")


def most_active_editors(valid: DataFrame, k: int = 5) -> DataFrame:
    editors = (valid.filter((F.col("type") == "edit") & F.col("user").isNotNull())
               .groupBy("wiki", "user").agg(_count().alias("edits")))
    top = top_k_per_group(editors, ["wiki"], [F.desc("edits"), F.asc("user")], k,
                          spread_cols=["user"])
    return top.select("wiki", F.col("rank").cast("int").alias("rank"), "user", "edits")


def bot_share_by_wiki_day(valid: DataFrame) -> DataFrame:
    out = valid.groupBy("wiki", "dt").agg(_count().alias("events"),
                                          F.count_if(F.col("bot")).alias("bot_events"),
                                          F.count_if(F.col("bot").isNull()).alias("unknown_bot"))
    return out.withColumn("bot_share", _ratio("bot_events", "events"))


def new_pages_per_day(valid: DataFrame) -> DataFrame:
    old = F.col("length_old")
    return (valid.filter(F.col("type") == "new").groupBy("wiki", "dt")
            .agg(_count().alias("creations"), F.count_distinct("title").alias("titles"),
                 F.count_if(old.isNull() | (old == 0)).alias("empty_start")))


def page_change_totals(valid: DataFrame) -> DataFrame:
    return (valid.filter(F.col("type") == "edit").groupBy("wiki", "title")
            .agg(_count().alias("edits"), F.sum(length_change()).alias("net_change"),
                 F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event")))


def editor_daily_activity(valid: DataFrame) -> DataFrame:
    d = length_change()
    return (valid.filter(F.col("user").isNotNull()).groupBy("user", "dt")
            .agg(_count().alias("events"), F.count_distinct("wiki").alias("wikis"),
                 F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("bytes_added"),
                 F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("bigint").alias("bytes_removed")))


def new_editors_per_day(valid: DataFrame) -> DataFrame:
    firsts = (valid.filter(F.col("user").isNotNull() & F.col("dt").isNotNull())
              .groupBy("wiki", "user").agg(F.min("dt").alias("dt")))
    return (firsts.groupBy("wiki", "dt")
            .agg(_count().alias("new_editors"),
                 F.count_if(is_ip_address("user")).alias("anonymous")))


# ---------------------------------------------------------------- quality reports over staged rows


def _dimension_count(d: str) -> Column:
    return F.count_if(F.array_contains(REASONS, d)).alias(d)


def quality_scorecard(staged: DataFrame, kept_valid: DataFrame) -> DataFrame:
    ok = is_valid()
    daily = staged.groupBy("dt").agg(
        _count().alias("staged_rows"), F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
        *[_dimension_count(d) for d in checks.DIMENSIONS],
        F.count_if(F.size(REASONS) >= 2).alias("multi_failure"),
        F.count_if(ok & F.col("_is_late_arrival")).alias("late_valid"))
    kept = kept_valid.groupBy("dt").agg(_count().alias("kept_valid"))
    joined = daily.join(kept, daily["dt"].eqNullSafe(kept["dt"]), "left")
    return joined.select(daily["dt"], "staged_rows", "valid_rows", "rejected_rows",
                         *checks.DIMENSIONS, "multi_failure", "late_valid",
                         F.coalesce("kept_valid", F.lit(0)).alias("kept_valid"))


def rejection_rate_by_wiki_hour(staged: DataFrame) -> DataFrame:
    out = staged.groupBy("wiki", "dt", "hour").agg(_count().alias("rows"),
                                                   F.count_if(~is_valid()).alias("rejected_rows"))
    return out.withColumn("rejection_rate", _ratio("rejected_rows", "rows"))


def distinct_editors_nfc(staged_with_raw_user: DataFrame) -> DataFrame:
    out = (staged_with_raw_user.filter(is_valid()).groupBy("wiki")
           .agg(F.count_distinct("raw_user").alias("editors_raw"),
                F.count_distinct("user").alias("editors_nfc")))
    return out.withColumn("merged", F.col("editors_raw") - F.col("editors_nfc"))


def title_form_conflicts(bronze: DataFrame) -> DataFrame:
    rows = (bronze.filter(F.col("wiki").isNotNull() & F.col("title").isNotNull())
            .select("wiki", "title", normalize_unicode("title").alias("title_nfc")))
    out = rows.groupBy("wiki", "title_nfc").agg(F.count_distinct("title").alias("forms"),
                                               _count().alias("rows"))
    return out.filter(F.col("forms") >= 2)


def offset_gaps(bronze: DataFrame) -> DataFrame:
    m = F.col("meta")
    rows = (bronze.filter(m.isNotNull() & m.getField("offset").isNotNull())
            .select(m.getField("topic").alias("topic"), m.getField("partition").alias("partition"),
                    m.getField("offset").alias("offset")))
    out = rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("distinct_offsets"), _count().alias("_rows"))
    return out.select("topic", "partition", "min_offset", "max_offset", "distinct_offsets",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
                      .alias("missing_offsets"),
                      (F.col("_rows") - F.col("distinct_offsets")).alias("extra_rows"))


def retry_gap_report(bronze: DataFrame, delay_seconds: int = 7200) -> DataFrame:
    whole_row = F.xxhash64(*[F.col(f"`{c}`") for c in bronze.columns])
    ingested = parse_iso_timestamp("_ingested_at")
    out = (bronze.filter(F.col("_event_id").isNotNull()).groupBy("_event_id")
           .agg(_count().alias("copies"), F.count_distinct(whole_row).alias("distinct_copies"),
                F.min(ingested).alias("first_ingested"), F.max(ingested).alias("last_ingested"))
           .filter(F.col("copies") >= 2))
    span = seconds_between("last_ingested", "first_ingested")
    return out.select("*", span.alias("span_seconds"),
                      (span > F.lit(float(delay_seconds))).alias("beyond_delay"))


def rescued_data_report(bronze: DataFrame) -> DataFrame:
    rows = bronze.filter(F.col("_rescued_data").isNotNull()).select(
        F.from_json("_rescued_data", "map<string,string>").alias("m"), "_bronze_loaded_at")
    fields = rows.select(
        F.explode(F.when(F.col("m").isNull(), F.array(F.lit(None).cast("string")))
                  .otherwise(F.map_keys("m"))).alias("field"),
        "_bronze_loaded_at")
    return fields.groupBy("field").agg(_count().alias("rows"),
                                       F.min("_bronze_loaded_at").alias("first_loaded"),
                                       F.max("_bronze_loaded_at").alias("last_loaded"))


def producer_health(staged: DataFrame) -> DataFrame:
    counts = staged.groupBy("_producer_instance").agg(
        _count().alias("rows"), F.count_if(~is_valid()).alias("rejected_rows"),
        (F.count("_event_id") - F.count_distinct("_event_id")).alias("repeat_rows"),
        F.count_if("_is_late_arrival").alias("late_rows"))
    p95 = exact_percentiles(staged, ["_producer_instance"], "_ingestion_latency_seconds",
                            {"p95_latency_s": 0.95})
    joined = counts.join(p95, counts["_producer_instance"].eqNullSafe(p95["_producer_instance"]),
                         "left")
    return joined.select(counts["_producer_instance"], "rows", "rejected_rows", "repeat_rows",
                         "late_rows", "p95_latency_s")


def rejection_spike_detector(staged: DataFrame, threshold: float = 3.0) -> DataFrame:
    hours = (staged.filter(F.col("wiki").isNotNull() & F.col("dt").isNotNull()
                           & F.col("hour").isNotNull())
             .groupBy("wiki", "dt", "hour").agg(F.count_if(~is_valid()).alias("rejected")))
    stats = hours.groupBy("wiki").agg(F.avg("rejected").alias("mean"),
                                      F.stddev_pop("rejected").alias("sd"))
    z = (F.col("rejected") - F.col("mean")) / F.col("sd")
    return (hours.join(stats, "wiki").filter((F.col("sd") > 0) & (z > threshold))
            .select("wiki", "dt", "hour", "rejected", z.alias("z")))


# ---------------------------------------------------------------- watermark health


def _batches(valid_staged: DataFrame, delay: str) -> DataFrame:
    """Per load batch: rows, newest event time and the watermark it starts with."""
    per = valid_staged.groupBy(F.col("_bronze_loaded_at").alias("batch_loaded_at")).agg(
        _count().alias("rows"), F.max("meta_dt").alias("max_event_time"))
    # One row per load batch: bounded by the load schedule, not the data volume.
    earlier = Window.orderBy("batch_loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    newest_before = F.max("max_event_time").over(earlier)
    watermark = F.timestamp_micros(F.unix_micros(newest_before) - _delay_micros(delay))
    return materialize(per.withColumn("watermark", watermark))


def _delay_micros(delay: str) -> Column:
    """An interval in words, such as `1 day 2 hours`, in microseconds; a day has 24 hours."""
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL '{delay}'"))


def _narrow(valid_staged: DataFrame) -> DataFrame:
    """The columns the watermark reports read, computed once."""
    return materialize(valid_staged.select("_event_id", "wiki", "meta_dt", "_bronze_loaded_at"))


def watermark_lag(valid_staged: DataFrame, delay: str = "2 hours") -> DataFrame:
    valid_staged = _narrow(valid_staged)
    batches = _batches(valid_staged, delay)
    behind = (valid_staged.join(bounded_broadcast(batches.select("batch_loaded_at", "watermark")),
                                valid_staged["_bronze_loaded_at"] == F.col("batch_loaded_at"))
              .filter(F.col("meta_dt") <= F.col("watermark"))
              .groupBy("batch_loaded_at").agg(_count().alias("rows_behind")))
    out = batches.join(behind, "batch_loaded_at", "left")
    return out.select("batch_loaded_at", "rows", "max_event_time", "watermark",
                      seconds_between("batch_loaded_at", "watermark").alias("lag_seconds"),
                      F.coalesce("rows_behind", F.lit(0)).alias("rows_behind"))


def watermark_lost_rows(valid_staged: DataFrame, delay: str = "2 hours") -> DataFrame:
    valid_staged = _narrow(valid_staged)
    batches = bounded_broadcast(_batches(valid_staged, delay).select("batch_loaded_at", "watermark"))
    rows = (valid_staged.join(batches, valid_staged["_bronze_loaded_at"] == F.col("batch_loaded_at"))
            .withColumn("_behind", F.coalesce(F.col("meta_dt") <= F.col("watermark"), F.lit(False))))
    survivors = (rows.groupBy("_event_id")
                 .agg(F.count_if(~F.col("_behind")).alias("_kept")))
    lost = rows.filter("_behind").join(survivors, "_event_id", "left")
    return lost.select("_event_id", "wiki", "meta_dt", "batch_loaded_at", "watermark",
                       (F.coalesce("_kept", F.lit(0)) > 0).alias("kept_elsewhere"))


# ---------------------------------------------------------------- optional rules and what-ifs


def min_year_check(staged: DataFrame, year: int = 2001) -> DataFrame:
    early = checks.before_year("timestamp", year)
    return staged.filter(early).select(
        "_event_id", "id", "wiki", "timestamp", "dt",
        checks.add_reason(REASONS, "accuracy", F.lit(True)).alias(REASONS))


def partition_hour_check(staged: DataFrame) -> DataFrame:
    expected = utc_hour("timestamp")
    rows = staged.filter(F.col("hour").isNotNull() & F.col("timestamp").isNotNull()
                         & (F.col("hour") != expected))
    return rows.select("_event_id", "id", "wiki", "timestamp", "hour",
                       expected.alias("expected_hour"),
                       checks.add_reason(REASONS, "consistency", F.lit(True)).alias(REASONS))


def dedup_survivor_audit(valid_staged: DataFrame, kept: DataFrame) -> DataFrame:
    """For each event id with several passing copies: how many, how far apart they
    arrived, how many differ in content, and which copy the valid table kept."""
    content = F.struct(*[c for c in ["id", "type", "title", "user", "bot", "wiki", "timestamp",
                                     "meta_dt", "length_old", "length_new", "dt"]])
    copies = valid_staged.groupBy("_event_id").agg(
        _count().alias("copies"), F.count_distinct(content).alias("distinct_contents"),
        F.min("_ingested_at").alias("first_ingested"), F.max("_ingested_at").alias("last_ingested"),
        F.count_distinct("_bronze_loaded_at").alias("load_batches")).filter(F.col("copies") >= 2)
    chosen = kept.select("_event_id", F.col("_ingested_at").alias("kept_ingested_at"),
                         F.col("meta_offset").alias("kept_offset"),
                         F.col("_bronze_loaded_at").alias("kept_loaded_at"))
    out = copies.join(chosen, "_event_id")
    return out.select("_event_id", "copies", "distinct_contents", "load_batches",
                      "first_ingested", "last_ingested",
                      seconds_between("last_ingested", "first_ingested").alias("span_seconds"),
                      "kept_ingested_at", "kept_offset", "kept_loaded_at")


def schema_version_mix(staged: DataFrame) -> DataFrame:
    """Per landing date and producer schema version: rows, rejected rows, rejection
    rate and the version's share of the day, to follow a producer rollout."""
    per = staged.groupBy("dt", "_schema_version").agg(
        _count().alias("rows"), F.count_if(~is_valid()).alias("rejected_rows"))
    days = per.groupBy("dt").agg(F.sum("rows").alias("_day_rows")).alias("d")
    joined = per.alias("p").join(days, F.col("p.dt").eqNullSafe(F.col("d.dt")))
    return joined.select(F.col("p.dt").alias("dt"), "_schema_version", "rows", "rejected_rows",
                         _ratio("rejected_rows", "rows").alias("rejection_rate"),
                         _ratio("rows", "_day_rows").alias("day_share"))

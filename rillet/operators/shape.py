"""Shape bronze rows for checking: flatten, normalize, convert clocks, add latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import normalize_unicode
from rillet.functions.time import epoch_micros, epoch_seconds_to_timestamp, parse_iso_timestamp
from rillet.settings import Settings

META_FIELDS = ("uri", "request_id", "id", "dt", "domain", "stream", "topic", "partition", "offset")
LENGTH_FIELDS = ("old", "new")


def truncated_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, truncated toward zero."""
    m = epoch_micros(ts)
    return ((m - m % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")


def ingestion_latency(ingested: Column, published: Column) -> Column:
    """Ingest time minus publication time in whole seconds; may be negative or NULL."""
    return truncated_seconds(ingested) - truncated_seconds(published)


def late_flag(latency: Column, threshold_seconds: int) -> Column:
    """Strictly over the threshold; unknown latency is not late."""
    return F.coalesce(latency > F.lit(int(threshold_seconds)), F.lit(False))


PARSED = ("_p_meta_dt", "_p_ingested_at")


def with_parsed_clocks(bronze: DataFrame) -> DataFrame:
    """Bronze with its structs flattened (`_m_<field>`, `_l_<field>`) and the two text
    clocks parsed once, as `_p_meta_dt` and `_p_ingested_at`.

    Parsing is the costliest step of conforming; giving it its own projection
    keeps it from being repeated in every column derived from a clock.  The
    structs are flattened here so a job reading few fields reads only those
    nested fields from Parquet.
    """
    keep = [F.col(f"`{c}`") for c in bronze.columns if c not in ("meta", "length")]
    flat = ([F.col("meta").getField(f).alias(f"_m_{f}") for f in META_FIELDS]
            + [F.col("length").getField(f).alias(f"_l_{f}") for f in LENGTH_FIELDS])
    return bronze.select(*keep, *flat,
                         parse_iso_timestamp(F.col("meta").getField("dt")).alias(PARSED[0]),
                         parse_iso_timestamp(F.col("_ingested_at")).alias(PARSED[1]))


def conformed_columns(bronze: DataFrame, settings: Settings,
                      loaded_at: Column | None = None) -> dict[str, Column]:
    """Conformed event columns, in output order, over `with_parsed_clocks(bronze)`."""
    meta = {f: F.col(f"_m_{f}") for f in META_FIELDS}
    length = {f: F.col(f"_l_{f}") for f in LENGTH_FIELDS}
    meta_dt = F.col(PARSED[0])
    ingested = F.col(PARSED[1])
    latency = ingestion_latency(ingested, meta_dt)
    cols = {
        "id": F.col("id"),
        "type": F.col("type"),
        "title": normalize_unicode(F.col("title")),
        "user": normalize_unicode(F.col("user")),
        "bot": F.col("bot"),
        "wiki": F.col("wiki"),
        "timestamp": epoch_seconds_to_timestamp(F.col("timestamp")),
        "server_url": F.col("server_url"),
        "_event_id": F.col("_event_id"),
        "_ingested_at": ingested,
        "_producer_instance": F.col("_producer_instance"),
        "_extra_fields": F.col("_extra_fields"),
        "_schema_version": F.col("_schema_version"),
        **{f"meta_{f}": (meta_dt if f == "dt" else meta[f]) for f in META_FIELDS},
        "length_old": length["old"],
        "length_new": length["new"],
        "_ingestion_latency_seconds": latency,
        "_is_late_arrival": late_flag(latency, settings.late_threshold_seconds),
        "_silver_loaded_at": loaded_at if loaded_at is not None else F.current_timestamp(),
        "dt": F.col("dt"),
        "hour": F.col("hour"),
        "_bronze_loaded_at": F.col("_bronze_loaded_at"),
    }
    return cols


def conform_events(bronze: DataFrame, settings: Settings | None = None,
                   loaded_at: Column | None = None) -> DataFrame:
    """Bronze rows shaped for checking; one output row per input row."""
    cols = conformed_columns(bronze, settings or Settings(), loaded_at)
    return with_parsed_clocks(bronze).select(*[c.alias(n) for n, c in cols.items()])

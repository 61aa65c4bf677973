"""Wiki dimension: typing snapshots, current rows, history, and enrichment joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet import schemas
from rillet.functions.time import parse_iso_timestamp
from rillet.operators.schema import conform_schema, enforce_not_null
from rillet.workspace import materialize

ATTRIBUTES = ["language_name", "project_type", "is_closed"]
#: Size, written as JSON, up to which a table is sent to every task.
MAX_BROADCAST_BYTES = 64 << 20


def type_snapshot(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Snapshot rows typed as the dimension table: parsed fetch time and a load stamp."""
    typed = raw.select(
        "wiki_code", *ATTRIBUTES,
        parse_iso_timestamp("_snapshot_fetched_at").alias("_snapshot_fetched_at"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("_bronze_loaded_at"))
    return enforce_not_null(conform_schema(typed, schemas.DIMENSION),
                            schemas.non_nullable(schemas.DIMENSION))


def _attribute_order() -> list[Column]:
    """Tie-break on the attributes (ascending, NULLs last) so the choice is repeatable."""
    out = []
    for c in ATTRIBUTES:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def dimension_current(dim: DataFrame) -> DataFrame:
    """Newest row per wiki code; rows without a fetch time rank below any time."""
    fetched = F.col("_snapshot_fetched_at")
    row = F.struct(*ATTRIBUTES, "_snapshot_fetched_at")
    order = F.struct(fetched.isNull(), -F.unix_micros(fetched), *_attribute_order())
    newest = dim.groupBy("wiki_code").agg(F.min_by(row, order).alias("_row"))
    return newest.select("wiki_code", *[F.col(f"_row.{c}").alias(c)
                                        for c in ATTRIBUTES + ["_snapshot_fetched_at"]])


def dimension_history(dim: DataFrame) -> DataFrame:
    """One interval per run of unchanged attributes across snapshots, per wiki code."""
    rows = (dim.filter(F.col("_snapshot_fetched_at").isNotNull())
            .select("wiki_code", *ATTRIBUTES, "_snapshot_fetched_at").distinct())
    w = Window.partitionBy("wiki_code").orderBy(
        "_snapshot_fetched_at", *[F.col(c).asc_nulls_last() for c in ATTRIBUTES])
    attrs = F.struct(*ATTRIBUTES)
    starts = rows.withColumn("_prev", F.lag(attrs).over(w)).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs))
    return starts.select(
        "wiki_code", *ATTRIBUTES, F.col("_snapshot_fetched_at").alias("valid_from"),
        F.lead("_snapshot_fetched_at").over(w).alias("valid_to"))


def snapshot_quality(raw: DataFrame) -> DataFrame:
    """Per snapshot fetch-time text: rows, codes, repeats, missing attributes, readability."""
    out = raw.groupBy("_snapshot_fetched_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("wiki_code").alias("codes"),
        F.count_if(F.col("language_name").isNull()).alias("null_language"),
        F.count_if(F.col("project_type").isNull()).alias("null_project_type"),
        F.count_if(F.col("is_closed").isNull()).alias("null_closed"))
    return out.select("_snapshot_fetched_at", "rows", "codes",
                      (F.col("rows") - F.col("codes")).alias("repeated_codes"),
                      "null_language", "null_project_type", "null_closed",
                      parse_iso_timestamp("_snapshot_fetched_at").isNotNull().alias("readable"))


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """`df`, computed once, and marked for broadcasting if it is small enough."""
    df = materialize(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def enrich_with_dimension(events: DataFrame, current: DataFrame,
                          columns=("_event_id", "wiki", "dt")) -> DataFrame:
    """Left join events to the current dimension on the exact wiki code."""
    dim = bounded_broadcast(current.select("wiki_code", *ATTRIBUTES))
    joined = events.join(dim, events["wiki"] == dim["wiki_code"], "left")
    return joined.select(*[events[c] for c in columns], *[dim[c] for c in ATTRIBUTES],
                         dim["wiki_code"].isNotNull().alias("_matched"))


def closed_wiki_activity(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("is_closed")).groupBy("wiki", "dt")
            .agg(F.max("project_type").alias("project_type"),
                 F.count(F.lit(1)).alias("events"))
            .select("wiki", "dt", "project_type", "events"))


def unmatched_wikis(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(~F.col("_matched")).groupBy("wiki")
            .agg(F.count(F.lit(1)).alias("events"), F.min("dt").alias("first_dt"),
                 F.max("dt").alias("last_dt")))

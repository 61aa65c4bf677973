"""Batch deduplication: keep one row per key by an ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by `order`, then by all other columns, NULLs last.

    Expressed as a grouped minimum rather than a window, so partial aggregation
    collapses a hot key on the map side before the shuffle.  The row compared is
    also the row kept, so it is carried once.
    """
    rest = [*order, *[c for c in df.columns if c not in (*keys, *order)]]
    row = F.struct(*[part for k, c in enumerate(rest) for part in (
        F.col(f"`{c}`").isNull().alias(f"_null{k}"), F.col(f"`{c}`").alias(c))])
    kept = df.groupBy(*keys).agg(F.min(row).alias("_kept"))
    return kept.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_kept.`{c}`").alias(c) for c in df.columns])

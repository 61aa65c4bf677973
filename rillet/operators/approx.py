"""Approximate summaries cheap enough to recompute often on the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.quality import REASONS
from rillet.operators.topk import top_k_per_group

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _bounded_estimate(est: str, rows: str):
    return F.least(F.greatest(F.col(est), F.lit(1)), F.col(rows)).cast("bigint")


def approx_unique_editors(valid: DataFrame) -> DataFrame:
    out = (valid.filter(F.col("user").isNotNull()).groupBy("wiki", "dt")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct("user", DISTINCT_RSD).alias("_est")))
    return out.select("wiki", "dt", "rows", _bounded_estimate("_est", "rows").alias("editors_est"))


def approx_distinct_pages(valid: DataFrame) -> DataFrame:
    out = (valid.filter(F.col("title").isNotNull()).groupBy("wiki")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct("title", DISTINCT_RSD).alias("_est")))
    return out.select("wiki", "rows", _bounded_estimate("_est", "rows").alias("pages_est"))


def approx_latency_percentiles(valid: DataFrame) -> DataFrame:
    lat = F.col("_ingestion_latency_seconds")
    out = (valid.filter(lat.isNotNull()).groupBy("wiki")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx(lat, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_p")))
    return out.select("wiki", "n", *[F.col("_p")[i].cast("double").alias(name)
                                     for i, name in enumerate(["p50_s", "p95_s", "p99_s"])])


def heavy_hitter_pages(valid: DataFrame, share: float = 0.001) -> DataFrame:
    """Pages holding at least `share` of all rows, with their counts.

    Counts are combined per page on the map side before the shuffle, so a hot
    page costs one partial count per task.  The page counts are computed once
    and kept (a reliable checkpoint); the total is their sum.
    """
    pages = (valid.groupBy("wiki", "title").agg(F.count(F.lit(1)).alias("est_events"))
             .checkpoint(eager=True))
    total = pages.agg(F.sum("est_events")).first()[0] or 0
    return pages.filter(F.col("est_events") >= F.lit(share * total))


def rejected_audit_sample(rejected: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """Per failed dimension, k rejected rows drawn uniformly without replacement.

    Every row gets an independent uniform priority where it is read (before
    any shuffle, so a recomputed task draws the same numbers); the k smallest
    priorities per dimension form the sample.
    """
    keyed = rejected.select("_event_id", "wiki", "type", "title", "dt", REASONS,
                            F.rand(seed).alias("_u"))
    per_dim = keyed.select(F.explode(REASONS).alias("dimension"), "*")
    top = top_k_per_group(per_dim, ["dimension"], [F.col("_u")], k, spread_cols=["_u"])
    return top.select("dimension", "_event_id", "wiki", "type", "title", "dt", REASONS)

"""Exact percentiles per group by linear interpolation between ranks.

Equal values are counted first, so a value that most rows share is one row.
The counted values are range-partitioned on (group, value) and stored with
their partition, which splits a hot group over many tasks.  A value's ranks are
the running count within its partition plus the group's rows in earlier
partitions (a small table).  Only the values a quantile needs are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.workspace import materialize

def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      quantiles: dict[str, float], partitions: int | None = None,
                      stats: bool = False) -> DataFrame:
    """Per group with at least one non-NULL value, the q-quantile as a double.

    Values sorted ascending are read at 0-based position q*(n-1), interpolating
    linearly between the two neighbouring ranks.  With `stats`, also n, min_s,
    mean_s and max_s of the values.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    counted = (df.select(*keys, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    # Stored with its partition: planned anew, the range borders could differ.
    located = materialize(counted.repartitionByRange(parts, *keys, "_v").withColumn("_part", F.spark_partition_id()))
    # One row per (group, partition): bounded by the partition count per group.
    pieces = located.groupBy(*group_cols, "_part").agg(F.sum("_cnt").alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*group_cols, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("_n"))
    running = Window.partitionBy(*group_cols, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    # NULL is a group of its own, so the join compares group keys NULL-safely.
    a, b = located.withColumn("_end", F.sum("_cnt").over(running)).alias("a"), pieces.alias("b")
    cond = F.col("a._part") == F.col("b._part")
    for c in group_cols:
        cond = cond & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    # Ranks each quantile reads, per group.
    wanted = [F.struct(F.lit(name).alias("_q"), (F.lit(float(q)) * (F.col("b._n") - 1)).alias("_at"))
              for name, q in quantiles.items()]
    end = F.col("b._offset") + F.col("a._end")
    picks = (a.join(b, cond)
             .select(*[F.col(f"a.{c}").alias(c) for c in group_cols], "a._v", end.alias("_end"),
                     (end - F.col("a._cnt")).alias("_begin"), F.explode(F.array(*wanted)).alias("w"))
             .select(*group_cols, "_v", "_begin", "_end", "w.*")
             .withColumn("_rank", F.explode(F.array(F.floor("_at"), F.ceil("_at"))))
             .filter((F.col("_rank") >= F.col("_begin")) & (F.col("_rank") < F.col("_end"))))
    low = F.min_by("_v", "_rank")
    high = F.max_by("_v", "_rank")
    frac = F.col("_at") - F.floor("_at")
    per_q = picks.groupBy(*group_cols, "_q", "_at").agg(low.alias("_lo"), high.alias("_hi"))
    per_q = per_q.select(*group_cols, "_q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("_val"))
    out = per_q.groupBy(*group_cols).pivot("_q", list(quantiles)).agg(F.first("_val"))
    out = out.select(*group_cols, *[F.col(n).cast("double").alias(n) for n in quantiles])
    if not stats:
        return out
    summary = located.groupBy(*group_cols).agg(
        F.sum("_cnt").alias("n"), F.min("_v").alias("min_s"),
        (F.sum(F.col("_v") * F.col("_cnt")) / F.sum("_cnt")).alias("mean_s"), F.max("_v").alias("max_s"))
    a, b = summary.alias("a"), out.alias("b")
    cond = None
    for c in group_cols:
        eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        cond = eq if cond is None else cond & eq
    return a.join(b, cond).select(*[F.col(f"a.{c}").alias(c) for c in group_cols], "a.n", "a.min_s",
                                  "a.mean_s", "a.max_s", *[F.col(f"b.{n}") for n in quantiles])

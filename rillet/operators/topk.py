"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", spread: int = 32,
                    spread_cols: list[str] | None = None) -> DataFrame:
    """The first k rows of each group by `order`, numbered 1..k in `rank_col`.

    Two rounds: the top k within each (group, hash bucket of `spread_cols`),
    then the top k of those survivors per group.  A hot group is ranked by
    `spread` tasks in the first round and the second round sees at most
    spread * k rows per group.  `order` must be a total order for a stable result.
    """
    spread_cols = spread_cols or [c for c in df.columns if c not in group_cols]
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in spread_cols]), F.lit(spread))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (df.withColumn("_bucket", bucket)
                 .withColumn("_r", F.row_number().over(first))
                 .filter(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))

"""The edit summary as a stored table that is kept current from changes alone.

For each wiki, day and editor the table keeps what every change added or took
away.  From these shares the summary of a group follows exactly, distinct
editors included, without reading its events again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.reports import length_change
from rillet.sources.tables import any_of, read_if_written

#: Whether a changed row enters the table of valid events or leaves it.
ENTERS = "_enters"
BATCH = "_batch_id"
GROUP = ["wiki", "dt"]
VALUES = ["total_edits", "unique_editors", "net_content_change"]
SHARES = "wiki string, user string, edits bigint, change bigint, sized bigint, dt date"
SUMMARY = "wiki string, dt date, total_edits bigint, unique_editors bigint, net_content_change bigint"


def edit_shares(changes: DataFrame) -> DataFrame:
    """What changed rows add to each wiki, day and editor: edits, bytes, and edits whose size is known."""
    sign = F.when(F.col(ENTERS), 1).otherwise(-1)
    return (changes.filter(F.col("type") == "edit").groupBy("wiki", "user", "dt")
            .agg(F.sum(sign).alias("edits"), F.sum(sign * length_change()).alias("change"),
                 F.sum(F.when(length_change().isNotNull(), sign)).alias("sized")))


def summarize_shares(shares: DataFrame) -> DataFrame:
    """The summary of all groups in `shares`; one without edits has 0 of them."""
    editors = shares.groupBy("wiki", "dt", "user").agg(*[F.sum(c).alias(c) for c in ("edits", "change", "sized")])
    return editors.groupBy("wiki", "dt").agg(
        F.sum("edits").alias("total_edits"), F.count_if(F.col("user").isNotNull() & (F.col("edits") > 0)).alias("unique_editors"),
        F.when(F.sum("sized") > 0, F.sum("change")).alias("net_content_change"))


@dataclass(frozen=True)
class EditSummary:
    """The edit summary stored in a folder.  Changes come in numbered batches; repeating the last one is harmless."""

    path: str

    def _stored(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        columns = f"{columns}, {BATCH} bigint"
        stored = read_if_written(spark, f"{self.path}/{name}", columns)
        return spark.createDataFrame([], columns) if stored is None else stored

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """wiki, dt and the three values of every group with edits, optionally as it was before a batch."""
        stored = self._stored(spark, "groups", SUMMARY)
        if before is not None:
            stored = stored.filter(F.col(BATCH) < before)
        newest = stored.groupBy(*GROUP).agg(F.max_by(F.struct(*VALUES), BATCH).alias("v"))
        return newest.select(*GROUP, "v.*").filter("total_edits > 0")

    def add(self, changes: DataFrame, batch: int) -> None:
        """Take in rows that entered or left the valid events; only groups whose values change are written.

        `changes` has type, wiki, dt, user, length_old, length_new and ENTERS.  Only the
        days that it touches are read.
        """
        spark = changes.sparkSession
        edit_shares(changes).write.mode("overwrite").partitionBy("dt").parquet(f"{self.path}/shares/{BATCH}={batch}")
        shares = self._stored(spark, "shares", SHARES).filter(F.col(BATCH) <= batch)
        touched = shares.filter(F.col(BATCH) == batch).select(*GROUP).distinct()
        days = [row.dt for row in touched.select("dt").distinct().collect()]
        own = shares.filter(any_of("dt", days)).alias("s").join(
            touched.alias("t"), F.expr("s.wiki <=> t.wiki AND s.dt <=> t.dt"), "left_semi")
        self.changed(summarize_shares(own), self.read(spark, batch)).write.mode("overwrite").parquet(
            f"{self.path}/groups/{BATCH}={batch}")

    def restated(self, spark: SparkSession, batch: int) -> DataFrame:
        """The groups that a batch changed, with their values before and after; a side without edits has NULLs."""
        names = ["edits", "editors", "net"]
        after = self._stored(spark, "groups", SUMMARY).filter(F.col(BATCH) == batch).select(
            *GROUP, *[F.when(F.col("total_edits") > 0, F.col(c)).alias(f"{n}_after") for n, c in zip(names, VALUES)])
        before = self.read(spark, batch).toDF("_wiki", "_dt", *[f"{n}_before" for n in names])
        both = after.join(before, after["wiki"].eqNullSafe(before["_wiki"]) & after["dt"].eqNullSafe(before["_dt"]), "left")
        return both.filter("edits_before IS NOT NULL OR edits_after IS NOT NULL").select(
            *GROUP, *[f"{n}_{side}" for n in names for side in ("before", "after")])

    @staticmethod
    def changed(fresh: DataFrame, stored: DataFrame) -> DataFrame:
        """The rows of `fresh` whose values are not stored yet."""
        same = F.expr("f.wiki <=> s.wiki AND f.dt <=> s.dt AND f.total_edits = s.total_edits AND "
                      "f.unique_editors = s.unique_editors AND f.net_content_change <=> s.net_content_change")
        return fresh.alias("f").join(stored.alias("s"), same, "left_anti")

"""Editors over time and across wikis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Wikis of one editor that are paired with each other in one step.
BLOCK = 32
HOUR = 3600


def people(valid: DataFrame) -> DataFrame:
    """Rows by named editors who are not marked as bots."""
    return valid.filter(F.col("user").isNotNull() & ~F.coalesce("bot", F.lit(False)))


def editor_retention(valid: DataFrame) -> DataFrame:
    """Of the people first active on a day, how many are active again on each later day."""
    days = people(valid).filter(F.col("dt").isNotNull()).select("user", "dt").distinct()
    cohorts = days.withColumn("cohort_dt", F.min("dt").over(Window.partitionBy("user")))
    active = cohorts.groupBy("cohort_dt", F.date_diff("dt", "cohort_dt").alias("day_number")).agg(F.count(F.lit(1)).alias("active"))
    # One row for each pair of days by now.
    size = F.max(F.when(F.col("day_number") == 0, F.col("active"))).over(Window.partitionBy("cohort_dt"))
    return active.withColumn("cohort_size", size).select(
        "cohort_dt", "day_number", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def wiki_overlap(valid: DataFrame, block: int = BLOCK) -> DataFrame:
    """Shared editors and Jaccard similarity of every two wikis that have any in common.

    Editors with the same wikis are counted together first, so most pairs are made
    once and not once for each editor.  A long list of wikis is cut into blocks, and
    each two blocks are paired in a row of their own: an editor who is active on very
    many wikis is then worked on by many tasks.
    """
    members = people(valid).filter(F.col("wiki").isNotNull()).select("wiki", "user").distinct()
    sizes = members.groupBy("wiki").agg(F.count(F.lit(1)).alias("editors"))
    sets = (members.groupBy("user").agg(F.array_sort(F.collect_list("wiki")).alias("wikis")).filter(F.size("wikis") > 1)
            .groupBy("wikis").agg(F.count(F.lit(1)).alias("editors")))
    numbers = F.sequence(F.lit(0), F.ceil(F.size("wikis") / F.lit(block)).cast("int") - 1)
    blocks = sets.select("editors", F.transform(numbers, lambda k: F.slice("wikis", k * block + 1, block)).alias("blocks"))
    lefts = blocks.select("editors", "blocks", F.posexplode("blocks").alias("at", "left"))
    pairs_of_blocks = lefts.select("editors", "at", "left", F.posexplode("blocks").alias("other", "right")).filter("other >= at").drop("at", "other")
    spread = pairs_of_blocks.repartition(F.xxhash64("left", "right"))
    pairs = (spread.select("editors", F.explode("left").alias("wiki_a"), "right")
             .select("editors", "wiki_a", F.explode("right").alias("wiki_b")).filter("wiki_a < wiki_b")
             .groupBy("wiki_a", "wiki_b").agg(F.sum("editors").alias("shared")))
    a, b = (sizes.select(F.col("wiki").alias(f"wiki_{x}"), F.col("editors").alias(f"editors_{x}")) for x in "ab")
    union = F.col("editors_a") + F.col("editors_b") - F.col("shared")
    return pairs.join(a, "wiki_a").join(b, "wiki_b").select(
        "wiki_a", "wiki_b", "shared", "editors_a", "editors_b", (F.col("shared") / union).alias("jaccard"))


def _before(moments: DataFrame, counts: list[str]) -> DataFrame:
    """For each moment `at` of a `key`: the sums of `counts` before it, the edits in the hour before, and the idle time.

    `moments` has a row for each key and second.  Seconds are summed up within
    their hour and the one before, and hours within their key: a key with very many
    edits is spread over many tasks, each with the seconds of two hours.
    """
    hour = F.floor(F.col("at") / HOUR)
    near = moments.withColumn("hour", F.explode(F.array(hour, hour + 1)))
    seconds = Window.partitionBy("key", "hour").orderBy("at")
    earlier, last_hour = seconds.rangeBetween(Window.unboundedPreceding, -1), seconds.rangeBetween(-HOUR, -1)
    within = near.select("key", "hour", "at", *(F.sum(c).over(earlier).alias(c) for c in counts),
                         F.sum("edits").over(last_hour).alias("recent"), F.max("at").over(earlier).alias("latest"))
    past = Window.partitionBy("key").orderBy("hour").rangeBetween(Window.unboundedPreceding, -2)
    hours = moments.groupBy("key", hour.alias("hour")).agg(*(F.sum(c).alias(c) for c in counts), F.max("at").alias("at"))
    sums = hours.select("key", "hour", *(F.sum(c).over(past).alias(f"past_{c}") for c in counts),
                        F.max("at").over(past).alias("past_latest"))
    # Seconds that were only looked at from the hour after theirs have served their purpose.
    return within.filter(F.col("hour") == hour).join(sums, ["key", "hour"]).select(
        "key", "at", *((F.coalesce(c, F.lit(0)) + F.coalesce(f"past_{c}", F.lit(0))).alias(c) for c in counts),
        F.coalesce("recent", F.lit(0)).alias("recent"), (F.col("at") - F.coalesce("latest", "past_latest")).alias("idle"))


def edit_context(valid: DataFrame) -> DataFrame:
    """What was known about the editor and the page of every edit just before it.

    Edits of the same second do not see each other.  Edits without a time are left
    out; what concerns the editor is NULL where the editor is unknown.
    """
    edits = valid.filter((F.col("type") == "edit") & F.col("timestamp").isNotNull()).select(
        "_event_id", "user", F.struct("wiki", "title").alias("page"), F.unix_seconds("timestamp").alias("at"))
    named = edits.filter(F.col("user").isNotNull())
    by_editor = named.groupBy(F.col("user").alias("key"), "at").agg(F.count(F.lit(1)).alias("edits"))
    # An editor counts for a page from their first edit on.
    newcomers = named.groupBy("page", "user").agg(F.min("at").alias("at"))
    by_page = (edits.select("page", "at", F.lit(1).alias("edits"), F.lit(0).alias("editors"))
               .unionByName(newcomers.select("page", "at", F.lit(0).alias("edits"), F.lit(1).alias("editors")))
               .groupBy(F.col("page").alias("key"), "at").agg(F.sum("edits").alias("edits"), F.sum("editors").alias("editors")))
    editors = _before(by_editor, ["edits"]).select(
        F.col("key").alias("user"), "at", F.col("edits").alias("editor_edits"),
        F.col("recent").alias("editor_edits_hour"), F.col("idle").alias("editor_idle_seconds"))
    pages = _before(by_page, ["edits", "editors"]).select(
        F.col("key").alias("page"), "at", F.col("edits").alias("page_edits"),
        F.col("editors").alias("page_editors"), F.col("idle").alias("page_idle_seconds"))
    return edits.join(editors, ["user", "at"], "left").join(pages, ["page", "at"]).select(
        "_event_id", "editor_edits", "editor_edits_hour", "editor_idle_seconds", "page_edits", "page_editors", "page_idle_seconds")

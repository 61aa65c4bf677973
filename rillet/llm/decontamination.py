"""Finds documents that contain test items of a benchmark.

An item counts as contained when at least `threshold` of its word shingles
occur in the document, however long that is.  The smallest shingle hashes of an
item are its MinHash sketch.  Sketches are as long as the items of their size
class need: if an item is contained, at most 1 - `threshold` of its shingles
are missing, so one more sketch entry than that is sure to meet the document.
Every candidate is then verified on the full sets of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.names import document_name
from rillet.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Sketch entries of all items that are broadcast at most; each takes 16 bytes.
BROADCAST_ENTRIES = 2_000_000


def with_shingles(df: DataFrame, name: str = "shingles", words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text by the hashes of its word shingles.

    Words are runs of letters and digits in lower case.  A text with fewer
    words than a shingle has none, and neither has NULL.
    """
    split = df.withColumn("_words", F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""))
    last = F.size("_words") - words

    def shingle(at: Column) -> Column:
        return F.xxhash64(*[F.col("_words")[at + k] for k in range(words)])

    return split.withColumn(name, F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), shingle))
                            .otherwise(F.array().cast("array<bigint>"))).drop("_words", "text")


def _sketches(benchmark: DataFrame, threshold: float) -> DataFrame:
    """Items with their distinct shingles and the sketch of their size class."""
    items = with_shingles(benchmark.select("item_id", "text")).withColumn("shingles", F.array_distinct("shingles"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    needed = (largest - F.ceil(largest * threshold) + 1).cast("int")
    return (items.filter(F.size("shingles") > 0)
            .withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), needed)))


def find_contained_items(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and a benchmark item it contains, with the share of shingles found.

    Returns doc_id, item_id and containment.  Items of fewer than five words are
    too short to tell and never match; rows that repeat an id count as one, with
    their largest share.
    """
    found = _contained(docs.select(document_name().alias("name"), "doc_id", "text"), benchmark, threshold)
    return found.select("doc_id", "item_id", "containment")


def _contained(named: DataFrame, benchmark: DataFrame, threshold: float) -> DataFrame:
    items = materialize(_sketches(benchmark, threshold))
    entries = items.select("item_id", F.explode("sketch").alias("shingle"))
    if (items.agg(F.sum(F.size("sketch"))).first()[0] or 0) <= BROADCAST_ENTRIES:
        entries = F.broadcast(entries)
    # The outer form, as for the other Spark would first filter by the size of an array it makes twice.
    seen = with_shingles(named.select("name", "text")).select("name", F.explode_outer("shingles").alias("shingle"))
    candidates = materialize(seen.join(entries, "shingle").select("name", "item_id").distinct())
    both = (with_shingles(named.join(candidates.groupBy("name").agg(F.collect_set("item_id").alias("_items")), "name"))
            .withColumn("item_id", F.explode("_items"))
            .join(items.select("item_id", F.col("shingles").alias("wanted")), "item_id"))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return (both.select("name", "doc_id", "item_id", share.alias("containment"))
            .filter(F.col("containment") >= threshold)
            .groupBy("name", "doc_id", "item_id").agg(F.max("containment").alias("containment")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    named = docs.withColumn("_name", document_name())
    found = _contained(named.select(F.col("_name").alias("name"), "doc_id", "text"), benchmark, threshold)
    return named.join(found.select(F.col("name").alias("_name")).distinct(), "_name", "left_anti").select(*docs.columns)

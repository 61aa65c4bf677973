"""Turns a table of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm.decontamination import remove_contaminated
from rillet.llm.packing import pack_documents
from rillet.llm.pii import learn_spans, redact
from rillet.llm.quality import learn_quality, quality_score
from rillet.llm.simhash import keep_one_per_group
from rillet.sources.tables import read_table
from rillet.workspace import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, tables, "labels"))
    return docs.filter(quality_score(spark, "text", model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without test items of the benchmark."""
    return remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    return redact(docs, learn_spans(docs))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents, cut into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    folder = new_run_dir(spark, "pipeline")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        result = stage(spark, docs, tables)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs

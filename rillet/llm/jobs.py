"""Jobs over the tables documents, labels, pages and benchmark in one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import clustering, decontamination, extraction, language, packing, phrases, pii, quality, simhash, sketches, tokens, warc
from rillet.sources.tables import read_table
from rillet.workspace import new_run_dir

#: Capture time written to archives that are made from a stored table.
CAPTURED = "2026-01-01T00:00:00Z"


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from learning, by their doc_id; those without one are among them."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(True))


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC files, then read them back."""
    folder = new_run_dir(spark, "archive")
    warc.write_archive(read_table(spark, tables, "pages"), folder, CAPTURED)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def document_fingerprints_job(spark: SparkSession, tables: str) -> DataFrame:
    """How far documents differ from an edited version and from their neighbours."""
    return sketches.compare_with_edits(read_table(spark, tables, "documents"))


def text_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3, 1))
    model = quality.learn_quality(docs.filter("NOT held_out"), read_table(spark, tables, "labels"))
    return quality.score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def benchmark_leaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which test items of the benchmark."""
    return decontamination.find_contained_items(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4, 2))
    languages = language.learn_languages(docs.filter("NOT held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), languages).select(
        "doc_id", "held_out", "lang_pred", "score")


def packed_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", pii.find_spans(F.col("text"), pii.learn_spans(docs)).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def main_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every page."""
    return extraction.extract_main_text(read_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")


def phrases_job(spark: SparkSession, tables: str) -> DataFrame:
    """The best phrases of every language."""
    return phrases.find_phrases(read_table(spark, tables, "documents"))


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, then read where each one lies."""
    folder = new_run_dir(spark, "tokens")
    tokens.write_tokens(read_table(spark, tables, "documents"), folder)
    return tokens.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster all embeddings around sixteen centroids."""
    found = clustering.cluster_vectors(read_table(spark, tables, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))

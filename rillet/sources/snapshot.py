"""Batch refresh of the wiki dimension from JSON snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet import schemas
import uuid

from rillet.operators.dimension import type_snapshot
from rillet.streaming.sinks import register_table


def read_json_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON-lines snapshot file under `path`, read with the declared file schema."""
    return spark.read.schema(schemas.DIMENSION_FILE).json(path)


def refresh_dimension(spark: SparkSession, json_path: str, target: str,
                      table: str = "rillet_wiki_dimension") -> DataFrame:
    """Replace the stored dimension with the typed rows of every snapshot file.

    Each run writes a new version folder under `target` and then points the
    catalog table at it, so readers switch only after the write succeeded and
    no earlier files are removed.
    """
    typed = type_snapshot(read_json_snapshot(spark, json_path))
    version = f"{target.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    typed.write.parquet(version)
    register_table(spark, table, version, "Wiki reference data from the latest snapshot refresh",
                   schemas.DIMENSION, {"layer": "bronze", "refresh": "full"})
    return spark.table(table).select(*schemas.DIMENSION.names)

"""rillet: Spark-native quality pipeline for wiki recent-change events.

Raw change events land as Parquet files; rillet ingests them into a bronze
table, conforms and checks every row against configurable quality rules,
routes passing rows to a deduplicated valid table and failing rows (with
their reasons) to a rejected table, and derives reports, change handling and
streaming aggregates from those tables.  Every operator is a plain function
over DataFrames so the same code runs in batch and in Structured Streaming.
"""

__version__ = "0.1.0"

"""Tables that users read by name, and replacing parts of them.

Nothing that a reader may still use is overwritten or deleted: new files go to a new
folder, and the catalog is pointed at them once they are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.sources.tables import any_of, write_table
from rillet.streaming.sinks import register_table


def publish(df: DataFrame, name: str, path: str, comment: str, schema: T.StructType, properties: dict[str, str],
            partition_by: tuple[str, ...] = ()) -> None:
    """Write rows to a new folder and name it in the catalog, in place of an earlier table of that name."""
    write_table(df.select(*schema.names), path, list(partition_by))
    register_table(df.sparkSession, name, path, comment, schema, properties, partition_by)


def properties_of(spark: SparkSession, name: str) -> dict[str, str]:
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def replace_days(spark: SparkSession, name: str, days: list, rows: DataFrame, path: str) -> None:
    """Let `rows` take the place of everything a table partitioned by dt has on the given days.

    The rows are written to the new folder `path` first.  Then each day is pointed at
    its part of it, or taken off the table if it has no rows left.  Repeating this
    after a failure gives the same table.
    """
    if not days:
        return
    rows.filter(any_of("dt", days)).repartition("dt", F.pmod(F.xxhash64("_event_id"), F.lit(16))).write.partitionBy("dt").parquet(path)
    left = {row.dt for row in spark.read.schema("dt date").parquet(path).select("dt").distinct().collect()}
    for day in days:
        part = f"PARTITION (dt = {'null' if day is None else f"DATE '{day}'"})"
        if day in left:
            folder = f"{path}/dt={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(name)

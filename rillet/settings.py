"""Quality thresholds, resolved as: explicit argument, then session setting, then default."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

# Session configuration keys and their defaults.
FUTURE_TOLERANCE_KEY = "silver.accuracy.future_tolerance_seconds"
LATE_THRESHOLD_KEY = "silver.timeliness.late_threshold_seconds"
DEDUP_WATERMARK_KEY = "silver.dedup.watermark_duration"
DEFAULT_FUTURE_TOLERANCE_SECONDS = 300
DEFAULT_LATE_THRESHOLD_SECONDS = 600
DEFAULT_DEDUP_WATERMARK = "2 hours"
# Optional rules, off unless asked for.
DEFAULT_MIN_YEAR = 2001


@dataclass(frozen=True)
class Settings:
    future_tolerance_seconds: int = DEFAULT_FUTURE_TOLERANCE_SECONDS
    late_threshold_seconds: int = DEFAULT_LATE_THRESHOLD_SECONDS
    dedup_watermark: str = DEFAULT_DEDUP_WATERMARK
    min_year: int | None = None
    check_partition_hour: bool = False

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


def _conf(spark: SparkSession | None, key: str, default: str) -> str:
    if spark is None:
        return default
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return default if value in (None, "") else value


def resolve(spark: SparkSession | None = None, **overrides) -> Settings:
    """Settings for a run: overrides win, then session keys, then defaults."""
    base = Settings(
        future_tolerance_seconds=int(
            _conf(spark, FUTURE_TOLERANCE_KEY, str(DEFAULT_FUTURE_TOLERANCE_SECONDS))
        ),
        late_threshold_seconds=int(
            _conf(spark, LATE_THRESHOLD_KEY, str(DEFAULT_LATE_THRESHOLD_SECONDS))
        ),
        dedup_watermark=_conf(spark, DEDUP_WATERMARK_KEY, DEFAULT_DEDUP_WATERMARK),
    )
    given = {k: v for k, v in overrides.items() if v is not None}
    return base.with_(**given) if given else base

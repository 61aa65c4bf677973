"""Time functions that never depend on the session time zone.

All event clocks are UTC.  Dates and hours are derived from epoch seconds so a
session set to another zone still gets UTC results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: YYYY-MM-DD, T or space, hh:mm, optional :ss with an
# optional fraction, optional Z or +hh:mm / -hh:mm (UTC when absent).  Only \z is the
# very end: $ would let a final line feed pass.
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Epoch-second bounds of timestamps Spark can hold: 0001-01-01 00:00:00 and
# 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The common complete form (seconds and zone present) casts directly.
FULL_ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse timestamp text by the accepted form; any other text gives NULL."""
    c = _c(col)
    p = ISO_TIMESTAMP_PATTERN
    seconds = F.regexp_extract(c, p, 3)
    zone = F.regexp_extract(c, p, 5)
    canonical = F.concat(
        F.regexp_extract(c, p, 1), F.lit("T"), F.regexp_extract(c, p, 2),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return (F.when(c.rlike(FULL_ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp"))
            .when(c.rlike(p), canonical.try_cast("timestamp")))


def epoch_seconds_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp, clamped into the representable years 1-9999."""
    c = _c(col)
    # greatest/least skip NULLs, so NULL is guarded explicitly.
    clamped = F.least(F.greatest(c, F.lit(MIN_EPOCH_SECONDS)), F.lit(MAX_EPOCH_SECONDS))
    return F.when(c.isNotNull(), F.timestamp_seconds(clamped))


def epoch_micros(col: Column | str) -> Column:
    return F.unix_micros(_c(col))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds with fractions, as a double."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_c(col)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def truncate_to_hour(col: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(col)) / F.lit(3600)) * F.lit(3600))


def is_after_by_more_than(later: Column | str, earlier: Column | str, seconds: int) -> Column:
    """later > earlier + seconds, compared in microseconds; NULL if either side is NULL."""
    return epoch_micros(later) > epoch_micros(earlier) + F.lit(int(seconds) * 1_000_000)

"""Repair of rejected events whose fault is mechanical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import checks
from rillet.functions.text import normalize_unicode
from rillet.functions.time import epoch_seconds_to_timestamp, utc_date
from rillet.operators.quality import REASONS, event_rules
from rillet.operators.shape import conformed_columns, with_parsed_clocks
from rillet.settings import Settings

#: C0 control characters other than tab, LF and CR.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
#: Epoch numbers from these sizes up count microseconds and milliseconds.
LEAST_MICROS, LEAST_MILLIS = 10 ** 14, 10 ** 11
#: Reasons for which a row still fails after its repair.
STILL = "_still_failing"


def _seconds(number: Column) -> Column:
    return (F.when(number >= LEAST_MICROS, F.call_function("div", number, F.lit(1_000_000)))
            .when(number >= LEAST_MILLIS, F.call_function("div", number, F.lit(1000))).otherwise(number))


def repair_events(bronze: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Every rejected bronze row in conformed shape, repaired where a rule applies.

    The type loses spaces around it and upper case, the title its control characters;
    the event time is read again as seconds, milliseconds or microseconds by its size;
    and dt becomes the UTC day of the event time, if that is known.  Added are the
    reasons of the rejection, the names of the columns that changed, STILL, the reasons
    that remain, and `_as_rejected`, the row before its repair.
    """
    settings = settings or Settings()
    old = conformed_columns(bronze, settings)
    title = F.regexp_replace("title", CONTROL_CHARS, "")
    moment = epoch_seconds_to_timestamp(_seconds(F.col("timestamp")))
    new = old | {"type": F.lower(F.trim(F.col("type"))), "title": title, "timestamp": moment,
                 "dt": F.coalesce(utc_date(moment), F.col("dt"))}
    before = dict(old, title=F.col("title"))
    changed = F.array_compact(F.array(*[F.when(~new[c].eqNullSafe(before[c]), F.lit(c)) for c in ("type", "title", "timestamp", "dt")]))
    reasons = checks.failure_reasons(event_rules(before, settings))
    rows = with_parsed_clocks(bronze).select(
        *[(normalize_unicode(title) if n == "title" else c).alias(n) for n, c in new.items()],
        reasons.alias(REASONS), changed.alias("repaired"), checks.failure_reasons(event_rules(new, settings)).alias(STILL),
        F.struct(*[c.alias(n) for n, c in old.items()], reasons.alias(REASONS)).alias("_as_rejected"))
    return rows.filter(F.size(REASONS) > 0)

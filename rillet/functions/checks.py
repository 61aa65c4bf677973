"""Quality predicates.

Each returns a boolean Column meaning "violated".  Only TRUE fails a row: a
predicate that evaluates to NULL passes, so a NULL type, timestamp or dt does
not fail a rule on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import has_c0_control
from rillet.functions.time import is_after_by_more_than, utc_date, utc_hour

# Event types the feed may carry; compared exactly (case and spaces matter).
ALLOWED_TYPES = ("edit", "new", "log", "categorize")

# Quality dimensions in the order reasons are listed.
DIMENSIONS = ("completeness", "validity", "accuracy", "consistency")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def any_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, conds)


def required(*cols: Column | str) -> Column:
    """Any of the columns is NULL (empty text passes)."""
    return any_of(*[_c(c).isNull() for c in cols])


def not_allowed(col: Column | str, values=ALLOWED_TYPES) -> Column:
    return ~_c(col).isin(list(values))


def control_chars(col: Column | str) -> Column:
    return has_c0_control(_c(col))


def conditional(when: Column, require: Column) -> Column:
    """`when` holds and `require` does not."""
    return when & ~require


def new_page_with_old_length(type_col: Column | str, length_old: Column | str) -> Column:
    """A page creation whose old length is neither NULL nor 0."""
    return conditional(_c(type_col) == "new",
                       _c(length_old).isNull() | (_c(length_old) == 0))


def in_future(ts: Column | str, as_of: Column | str, tolerance_seconds: int) -> Column:
    """Event time strictly later than as_of plus the tolerance."""
    return is_after_by_more_than(ts, as_of, tolerance_seconds)


def partition_date_mismatch(dt: Column | str, ts: Column | str) -> Column:
    return _c(dt) != utc_date(ts)


def partition_hour_mismatch(hour: Column | str, ts: Column | str) -> Column:
    return _c(hour) != utc_hour(ts)


def before_year(ts: Column | str, year: int) -> Column:
    return _c(ts) < F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                     F.lit(0), F.lit("UTC"))


def failure_reasons(rules: dict[str, list[Column]]) -> Column:
    """Ordered list of failed dimensions, each once; empty when none fails; never NULL.

    `rules` maps a dimension to its violation predicates; dimensions are listed
    in the order of DIMENSIONS, then any others in the order given.
    """
    order = [d for d in DIMENSIONS if d in rules] + [d for d in rules if d not in DIMENSIONS]
    # concat of one-element or empty arrays keeps the expression code-generated
    # (array_compact is a lambda-based function that Spark interprets row by row).
    none = F.array().cast("array<string>")
    slots = [F.when(F.coalesce(any_of(*rules[d]), F.lit(False)), F.array(F.lit(d))).otherwise(none)
             for d in order]
    return F.concat(*slots)


def add_reason(reasons: Column | str, dimension: str, violated: Column) -> Column:
    """Add a dimension to a reasons list when violated, keeping dimension order."""
    r = _c(reasons)
    none = F.array().cast("array<string>")
    with_it = F.concat(*[
        F.when(F.array_contains(r, F.lit(d)) | F.lit(d == dimension), F.array(F.lit(d))).otherwise(none)
        for d in DIMENSIONS
    ])
    return F.when(F.coalesce(violated, F.lit(False)), with_it).otherwise(r)

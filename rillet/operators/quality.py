"""Quality verdicts and routing of staged rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import checks
from rillet.operators.shape import conformed_columns, with_parsed_clocks
from rillet.settings import Settings

REASONS = "_dq_failure_reasons"


def event_rules(cols: dict[str, Column], settings: Settings,
                as_of: Column | None = None) -> dict[str, list[Column]]:
    """The event quality rules as violation predicates per dimension.

    `as_of` is the clock of the future check; by default each row's own bronze
    load time, so every reader of a row reaches the same verdict.
    """
    clock = as_of if as_of is not None else cols["_bronze_loaded_at"]
    rules = {
        "completeness": [checks.required(cols["_event_id"], cols["title"], cols["wiki"],
                                         cols["meta_dt"])],
        "validity": [checks.not_allowed(cols["type"]), checks.control_chars(cols["title"])],
        "accuracy": [
            checks.new_page_with_old_length(cols["type"], cols["length_old"]),
            checks.in_future(cols["timestamp"], clock, settings.future_tolerance_seconds),
        ],
        "consistency": [checks.partition_date_mismatch(cols["dt"], cols["timestamp"])],
    }
    if settings.min_year is not None:
        rules["accuracy"].append(checks.before_year(cols["timestamp"], settings.min_year))
    if settings.check_partition_hour:
        rules["consistency"].append(checks.partition_hour_mismatch(cols["hour"], cols["timestamp"]))
    return rules


def stage_events(bronze: DataFrame, settings: Settings | None = None,
                 loaded_at: Column | None = None, raw_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every conformed row with its ordered list of failed dimensions (empty = valid).

    The checks read the title before NFC normalization: normalization never
    adds, removes or alters C0 control characters and never turns a value NULL,
    so the verdict is the same, and jobs that only count verdicts skip the
    normalization entirely.  `raw_columns` adds bronze columns as stored,
    named `raw_<name>`.
    """
    settings = settings or Settings()
    cols = conformed_columns(bronze, settings, loaded_at)
    check_cols = dict(cols, title=F.col("title"))
    reasons = checks.failure_reasons(event_rules(check_cols, settings))
    raw = [F.col(f"`{c}`").alias(f"raw_{c}") for c in raw_columns]
    return with_parsed_clocks(bronze).select(*[c.alias(n) for n, c in cols.items()],
                                             reasons.alias(REASONS), *raw)


def is_valid(reasons: Column | str = REASONS) -> Column:
    r = F.col(reasons) if isinstance(reasons, str) else reasons
    return F.size(r) == 0


def route_valid(staged: DataFrame) -> DataFrame:
    """Rows with no reasons."""
    return staged.filter(is_valid())


def route_rejected(staged: DataFrame) -> DataFrame:
    """Rows with any reason, repeats kept."""
    return staged.filter(~is_valid())

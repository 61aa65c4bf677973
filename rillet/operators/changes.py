"""Change-log jobs over ordinary tables: states, feeds, merges and audits.

A change row holds an event's data columns plus `_change_type` (insert,
update_before, update_after, delete), `_version` and `_commit_timestamp`.
Per key the change with the largest version decides; within one version the
order is delete, insert, update_after, the last applying.  Identical exported
copies of a change are harmless: every step picks or counts per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import checks
from rillet.functions.text import normalize_unicode
from rillet.operators.dimension import bounded_broadcast
from rillet.operators.quality import event_rules
from rillet.operators.shape import truncated_seconds
from rillet.schemas import CHANGE_DATA_COLUMNS
from rillet.settings import Settings

DATA = CHANGE_DATA_COLUMNS


def _rank() -> Column:
    t = F.col("_change_type")
    return F.when(t == "delete", 0).when(t == "insert", 1).when(t == "update_after", 2)


def _payload() -> Column:
    return F.struct("_change_type", "_version", "_commit_timestamp", *DATA)


def change_order(as_of: Column | None = None) -> Column:
    """The larger of two changes of an event decides; those after `as_of` do not count."""
    key = F.struct("_version", _rank())
    return key if as_of is None else F.when(F.col("_commit_timestamp") <= as_of, key)


def deciding_changes(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per key, the deciding change among those committed by `as_of` (all if None)."""
    rows = changes.filter(F.col("_change_type") != "update_before")
    win = rows.groupBy("_event_id").agg(F.max_by(_payload(), change_order(as_of)).alias("_win"))
    return win.filter(F.col("_win").isNotNull()).select("_event_id", "_win.*")


def state_as_of(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Keys present in the table state at `as_of`, with their data columns."""
    win = deciding_changes(changes, as_of)
    return win.filter(F.col("_change_type") != "delete").select("_event_id", *DATA)


def change_feed(changes: DataFrame, before_as_of: Column, version: Column) -> DataFrame:
    """Inserts, deletes and update pairs between the state at `before_as_of` and now.

    Both states come out of one grouped pass: the deciding change before the
    cut-off and the deciding change overall.
    """
    rows = changes.filter(F.col("_change_type") != "update_before")
    states = rows.groupBy("_event_id").agg(
        F.max_by(_payload(), change_order(before_as_of)).alias("b"),
        F.max_by(_payload(), change_order()).alias("a"))
    had = F.col("b").isNotNull() & (F.col("b._change_type") != "delete")
    has = F.col("a").isNotNull() & (F.col("a._change_type") != "delete")
    b_data = F.struct(*[F.col(f"b.{c}").alias(c) for c in DATA])
    a_data = F.struct(*[F.col(f"a.{c}").alias(c) for c in DATA])

    def entry(kind: str, data: Column, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("_change_type"), data.alias("d")))

    changed = had & has & ~b_data.eqNullSafe(a_data)
    entries = F.array_compact(F.array(
        entry("insert", a_data, ~had & has), entry("delete", b_data, had & ~has),
        entry("update_before", b_data, changed), entry("update_after", a_data, changed)))
    out = states.select("_event_id", F.explode(entries).alias("e"))
    return out.select("_event_id", *[F.col(f"e.d.{c}").alias(c) for c in DATA],
                      F.col("e._change_type").alias("_change_type"),
                      version.cast("bigint").alias("_version"))


def skip_change_commits(changes: DataFrame) -> DataFrame:
    """Rows of versions holding only inserts, as stored."""
    touched = changes.filter(F.col("_change_type") != "insert").select("_version").distinct()
    return changes.join(bounded_broadcast(touched), "_version", "left_anti").select(*changes.columns)


def commit_summary(changes: DataFrame) -> DataFrame:
    """Per version: commit time, inserted, updated and deleted keys, and keys touched."""
    t, k = F.col("_change_type"), F.col("_event_id")
    return changes.groupBy("_version").agg(
        F.max("_commit_timestamp").alias("_commit_timestamp"),
        F.count_distinct(F.when(t == "insert", k)).alias("inserts"),
        F.count_distinct(F.when(t == "update_after", k)).alias("updates"),
        F.count_distinct(F.when(t == "delete", k)).alias("deletes"),
        F.count_distinct(k).alias("keys"))


def correction_report(changes: DataFrame) -> DataFrame:
    """Per data field, how many updates change it (NULL equal to NULL)."""
    t = F.col("_change_type")
    data = F.struct(*DATA)
    pairs = (changes.filter(t.isin("update_before", "update_after"))
             .groupBy("_event_id", "_version")
             .agg(F.max(F.when(t == "update_before", data)).alias("b"),
                  F.max(F.when(t == "update_after", data)).alias("a"))
             .filter(F.col("b").isNotNull() & F.col("a").isNotNull()))
    counts = pairs.agg(*[F.count_if(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))).alias(c)
                         for c in DATA])
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("updates")) for c in DATA])
    return counts.select(F.inline(entries)).filter(F.col("updates") > 0)


def deleted_events(changes: DataFrame) -> DataFrame:
    """Keys whose deciding change is a delete, with the delete row's values."""
    win = deciding_changes(changes)
    return win.filter(F.col("_change_type") == "delete").select(
        F.col("_version").alias("deleted_version"), "_event_id", *DATA)


def corrected_events(deciding: DataFrame, settings: Settings | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """The events that deciding changes leave in place, checked again: title and user are
    NFC-normalized, and the future check compares with the commit time.

    `_table` says whether an event passed; `extra` columns of the changes are kept.
    """
    cols = {c: F.col(c) for c in ["_event_id", *DATA]}
    cols["_bronze_loaded_at"] = F.col("_commit_timestamp")
    reasons = checks.failure_reasons(event_rules(cols, settings or Settings(), as_of=F.col("_commit_timestamp")))
    return deciding.filter(F.col("_change_type") != "delete").select(
        F.when(F.size(reasons) == 0, F.lit("valid")).otherwise(F.lit("rejected")).alias("_table"),
        "_event_id",
        *[normalize_unicode(c).alias(c) if c in ("title", "user") else F.col(c) for c in DATA],
        reasons.alias("_dq_failure_reasons"), *extra)


def apply_changes(tables: DataFrame, changes: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Merge upstream changes into the silver tables.

    `tables` holds rows of both tables with `_table` and `_dq_failure_reasons`.
    A deciding delete removes the key; any other deciding change replaces all
    rows of the key with one rechecked row, placed by its verdict.  Applying
    the same changes twice gives the same result.
    """
    win = deciding_changes(changes)
    kept = tables.join(win.select("_event_id"), "_event_id", "left_anti")
    fresh = corrected_events(win, settings)
    return kept.select(*fresh.columns).unionByName(fresh)


def reconcile(tables: DataFrame, changes: DataFrame) -> DataFrame:
    """Events on which the silver tables disagree with the upstream change log.

    `tables` has the rows of both tables with `_table`.  status is `undeleted` for an
    event that upstream deleted and a table still has, `missing` for one in neither
    table, `rejected` for one in the rejected table only, and `outdated` for a valid
    one with other values; `fields` names these.  Times are compared by whole seconds.
    """
    def comparable(row: str, normalize: bool) -> Column:
        cols = {c: F.col(f"{row}.{c}" if row else c) for c in DATA}
        cols |= {c: truncated_seconds(cols[c]) for c in ("timestamp", "meta_dt")}
        if normalize:
            cols |= {c: normalize_unicode(cols[c]) for c in ("title", "user")}
        return F.struct(*[c.alias(n) for n, c in cols.items()])

    upstream = deciding_changes(changes)
    own = tables.join(upstream.select("_event_id"), "_event_id", "left_semi").groupBy("_event_id").agg(
        F.max(F.when(F.col("_table") == "valid", comparable("", False))).alias("valid"))
    both = upstream.select("_event_id", (F.col("_change_type") != "delete").alias("live"), comparable("", True).alias("wanted")).join(
        own.withColumn("stored", F.lit(True)), "_event_id", "left")
    fields = F.array_compact(F.array(*[F.when(~F.col(f"wanted.{c}").eqNullSafe(F.col(f"valid.{c}")), F.lit(c)) for c in DATA]))
    status = (F.when(~F.col("live"), F.when(F.col("stored"), "undeleted")).when(F.col("stored").isNull(), "missing")
              .when(F.col("valid").isNull(), "rejected").when(F.size(fields) > 0, "outdated"))
    return both.select("_event_id", status.alias("status"), F.when(status == "outdated", fields).otherwise(
        F.array().cast("array<string>")).alias("fields")).filter("status IS NOT NULL")


def erase(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Bronze rows without the events that upstream deleted and the editor names that it hid.

    An event whose deciding change is a delete loses all its rows; where another
    deciding change has no user, the rows lose theirs.  All else stays as stored.
    """
    hidden = removals(changes)
    marked = bronze.join(hidden, "_event_id", "left")
    user = F.when(F.col("_deleted").isNull(), F.col("user")).alias("user")
    return marked.filter(~F.coalesce("_deleted", F.lit(False))).select(*[user if c == "user" else F.col(f"`{c}`") for c in bronze.columns])


def removals(changes: DataFrame) -> DataFrame:
    """Event ids of which upstream removed something: everything (`_deleted`) or the editor's name."""
    gone = F.col("_change_type") == "delete"
    return deciding_changes(changes).filter(gone | F.col("user").isNull()).select("_event_id", gone.alias("_deleted"))

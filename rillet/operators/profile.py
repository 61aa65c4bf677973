"""Profiles of columns, and titles that are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flat(schema: T.StructType) -> list[tuple[str, Column, T.DataType]]:
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            out += [(f"{f.name}.{g.name}", F.col(f"`{f.name}`.`{g.name}`"), g.dataType) for g in f.dataType.fields]
        else:
            out.append((f.name, F.col(f"`{f.name}`"), f.dataType))
    return out


def _shown(value: Column, kind: T.DataType) -> tuple[Column, Column]:
    """A number that orders the values of a column (NULL for text), and a value as text."""
    if isinstance(kind, T.StringType):
        return F.lit(None).cast("bigint"), value
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value), F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(kind, T.DateType):
        return F.unix_date(value).cast("bigint"), value.cast("string")
    return value.cast("bigint"), value.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row for each column of text, whole numbers, booleans or times, struct fields included.

    All columns are profiled in one pass: equal values are counted where they are
    read, so a value that most rows share costs no more than a rare one.
    """
    entries = []
    for name, value, kind in _flat(df.schema):
        order, text = _shown(value, kind)
        entries.append(F.struct(F.lit(name).alias("column_name"), order.alias("o"), text.alias("t"),
                                F.lit(isinstance(kind, T.StringType)).alias("is_text")))
    values = df.select(F.inline(F.array(*entries))).groupBy("column_name", "o", "t", "is_text").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("t").isNotNull()
    value = F.when(known, F.struct("o", "t"))
    out = values.groupBy("column_name").agg(
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (F.col("t") == ""), F.col("n")).otherwise(0)).alias("empty"),
        F.count_if(known).alias("distinct_values"), F.min(value).alias("low"), F.max(value).alias("high"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "o", "t"))).alias("top"))
    return out.select("column_name", "nulls", "empty", "distinct_values", F.col("low.t").alias("min_value"), F.col("high.t").alias("max_value"),
                      F.col("top.t").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"))


def similar_titles(valid: DataFrame) -> DataFrame:
    """Pairs of titles on one wiki that one inserted, deleted or replaced character tells apart.

    Two such titles agree once a character is left out of one or both, so titles meet
    by the hashes of these shorter forms and never all with all; a pair that met is
    then compared in full.  There are as many forms as characters in all titles, which
    Spark does not foresee: they are merged in order, and never sent whole to each task.
    """
    titles = valid.filter("wiki IS NOT NULL AND title IS NOT NULL").groupBy("wiki", "title").agg(F.count(F.lit(1)).alias("events"))
    places = F.sequence(F.lit(1), F.char_length("title"))
    shorter = titles.filter("title <> ''").select("*", F.explode(places).alias("at")).select(
        "*", F.xxhash64(F.concat(F.expr("left(title, at - 1)"), F.expr("substring(title, at + 1)"))).alias("form")).hint("merge")
    replaced = shorter.alias("a").join(shorter.alias("b"), F.expr("a.wiki = b.wiki AND a.at = b.at AND a.form = b.form AND a.title < b.title"))
    whole = titles.select("*", F.xxhash64("title").alias("form"))
    deleted = shorter.alias("a").join(whole.alias("b"), F.expr("a.wiki = b.wiki AND a.form = b.form"))
    one, other = F.struct("a.title", "a.events"), F.struct("b.title", "b.events")
    pairs = replaced.select("a.wiki", one.alias("a"), other.alias("b")).unionByName(
        deleted.select("a.wiki", F.least(one, other).alias("a"), F.greatest(one, other).alias("b")))
    # Titles also meet themselves, so their order is looked at before they are compared.
    near = F.when(F.col("a.title") < F.col("b.title"), F.levenshtein("a.title", "b.title", 1)) == 1
    return pairs.filter(near).distinct().select(
        "wiki", F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"),
        F.col("a.events").alias("events_a"), F.col("b.events").alias("events_b"))

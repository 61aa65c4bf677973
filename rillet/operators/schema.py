"""Schema conformance, not-null enforcement and rescue of data that does not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that converts to a BIGINT: an optional minus sign and digits.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One select giving the declared names, types and order; missing columns are NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def not_null(col: Column | str, name: str) -> Column:
    """The column's value, failing the query with a message naming it when NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.raise_error(F.lit(f"NULL value in non-nullable column {name}")))


def enforce_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Make any NULL in `cols` fail the write (Parquet does not enforce nullability)."""
    wanted = set(cols)
    return df.select(*[not_null(c, c).alias(c) if c in wanted else F.col(f"`{c}`")
                       for c in df.columns])


def strict_bigint(col: Column | str) -> Column:
    """Text to BIGINT when it is an optional minus and digits within range, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("bigint"))


def _nested(t: T.DataType) -> bool:
    return isinstance(t, (T.StructType, T.ArrayType, T.MapType))


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """The value in the target type, NULL where it does not fit; no pair of types fails."""
    if source == target:
        return c
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        own = {f.name: f.dataType for f in source.fields}
        return F.when(c.isNotNull(), F.struct(*[
            (_convert(c[f.name], own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in target.fields]))
    if _nested(source) or _nested(target):
        return F.lit(None).cast(target)
    if isinstance(source, T.IntegralType) and isinstance(target, T.IntegralType):
        return c.try_cast(target)
    text = c.cast("string")
    return strict_bigint(text).try_cast(target) if isinstance(target, T.IntegralType) else text.try_cast(target)


def _left_over(c: Column, source: T.DataType, target: T.DataType) -> Column | None:
    """What _convert loses of a value: itself, or the members of a struct that do not fit."""
    if source == target:
        return None
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        wanted = {f.name: f.dataType for f in target.fields}
        lost = {f.name: _left_over(c[f.name], f.dataType, wanted[f.name]) if f.name in wanted else c[f.name]
                for f in source.fields}
        lost = {name: part for name, part in lost.items() if part is not None}
        return F.when(F.coalesce(*[F.when(part.isNotNull(), True) for part in lost.values()]), F.struct(
            *[part.alias(name) for name, part in lost.items()])) if lost else None
    return F.when(_convert(c, source, target).isNull(), c if _nested(source) else c.cast("string"))


def rescue_columns(df: DataFrame, schema: T.StructType,
                   rescued_col: str = "_rescued_data") -> DataFrame:
    """Fit `df` to `schema`, parking what does not fit in a JSON text column.

    Columns unknown to the schema are kept as JSON members under their own
    names when non-NULL; values that fail to convert to the declared type are
    kept under the column name as their original text, and so are the members
    of a struct that do not fit.  The column is NULL when nothing was parked.  Schema columns missing from `df` become NULL.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    target_names = {f.name for f in schema.fields}
    out, parked = [], []
    for f in schema.fields:
        if f.name == rescued_col:
            continue
        if f.name not in source:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{f.name}`")
        out.append(_convert(raw, source[f.name], f.dataType).alias(f.name))
        lost = _left_over(raw, source[f.name], f.dataType)
        if lost is not None:
            parked.append(lost.alias(f.name))
    for name, typ in source.items():
        if name not in target_names:
            parked.append(F.col(f"`{name}`").alias(name))
    if parked:
        text = F.to_json(F.struct(*parked))
        rescued = F.when(text != "{}", text)
    else:
        rescued = F.lit(None).cast("string")
    result = df.select(*out, rescued.alias(rescued_col))
    return result.select(*[f.name for f in schema.fields if f.name in result.columns])

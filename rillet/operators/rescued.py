"""Typed recovery of fields from the JSON text of rescued data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESCUED = "_rescued_data"


def _type_of(member: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.col("_parsed"), f"$.{member}", "variant"))


def recover_fields(df: DataFrame, texts: list[str], text_lists: list[str]) -> DataFrame:
    """Rows with new columns taken out of their rescued data.

    A member named in `texts` is recovered if it is text, one in `text_lists` if it is
    a list of texts and nulls; empty ones are values too.  Recovered and null members
    leave the rescued data, which is NULL once nothing is left, and members of other
    types stay.  Text that is not a JSON object stays as it is and gives NULLs.
    """
    members = F.col("_members")
    fits = {name: _type_of(name) == "STRING" for name in texts}
    fits |= {name: _type_of(name).isin("ARRAY<STRING>", "ARRAY<VOID>") for name in text_lists}
    kinds = {name: "string" for name in texts} | {name: "array<string>" for name in text_lists}
    parsed = df.withColumn("_parsed", F.try_parse_json(RESCUED)).withColumn(
        "_members", F.try_variant_get("_parsed", "$", "map<string,variant>")).withColumn(
        "_recovered", F.array_compact(F.array(*[F.when(members.isNotNull() & fit, F.lit(name)) for name, fit in fits.items()])))

    def found(name: str) -> Column:
        return F.when(F.array_contains("_recovered", name), F.try_variant_get("_parsed", f"$.{name}", kinds[name])).alias(name)

    left = F.map_filter(members, lambda name, value: ~F.is_variant_null(value) & ~F.array_contains(F.col("_recovered"), name))
    rest = F.when(members.isNull(), F.col(RESCUED)).when(F.size(left) > 0, F.to_json(left)).alias(RESCUED)
    return parsed.select(*[rest if c == RESCUED else F.col(f"`{c}`") for c in df.columns], *map(found, fits))

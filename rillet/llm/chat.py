"""Formats pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """The turn's text; markers written in it are taken apart, so that they mark nothing."""
    text = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(text, F.lit(CLOSE + "\n"))


def _completion(turns: Column, shared: Column) -> Column:
    """Segments after the shared turns; only what the assistant wrote is trained."""
    rest = F.slice(turns, shared + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda turn: F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(turn).alias("text"),
                 F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: the shared turns as prompt, and both completions in segments.

    Takes one row per turn: pair_id, chosen (true for the preferred
    conversation), turn, role, text.  The prompt is the longest run of turns
    with which both conversations begin.  chosen and rejected are arrays of
    (text, trained); a loss applies to trained segments alone.

    Turns are ordered by turn, then role and text, NULL first; repeated rows are
    one turn.  A NULL text is empty, a NULL role is unnamed and not trained.  Of
    equal conversations all is prompt and both completions are empty; a missing
    conversation has no turns.  Rows whose chosen is NULL belong to neither.
    """
    turn = F.struct("turn", "role", "text")
    pairs = turns.groupBy("pair_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("chosen"), turn))).alias("_chosen"),
        F.array_sort(F.collect_set(F.when(~F.col("chosen"), turn))).alias("_rejected"))
    said = pairs.select("pair_id", *[F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                                     .alias(c) for c in ("_chosen", "_rejected")])
    same = F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, F.lit(False))
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("_chosen")).cast("int")
    split = said.withColumn("prompt_turns", shared)
    prompt = F.transform(F.slice("_chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t)))
    return split.select("pair_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"),
                        _completion(F.col("_chosen"), F.col("prompt_turns")).alias("chosen"),
                        _completion(F.col("_rejected"), F.col("prompt_turns")).alias("rejected"))

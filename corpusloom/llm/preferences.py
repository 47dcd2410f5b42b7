"""Preference pairs for training: a shared prompt and two masked completions.

Only DataFrame functions are used; a pair costs one shuffle of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_FORMAT = "<|%s|>\n%s<|end|>\n"
TRAINED_ROLE = "assistant"


def format_preferences(turns: DataFrame) -> DataFrame:
    """``(pair_id, n_shared, prompt, chosen, rejected)``, a row for each pair.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``; other columns are ignored. The turns that both sides
    begin with are rendered once as ``prompt``. The rest of each side is an
    ``array<struct<text, trained>>``: a rendered turn and whether the loss
    counts it, which holds for the assistant's turns only.

    Turns with the same number are ordered by role and text, so the result does
    not depend on the order of rows. Null roles and texts are rendered as
    empty. If the sides are equal, or one is missing, a completion is empty;
    the pair stays. Turns without a pair are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = (F.array_sort(F.collect_list(F.when(F.col("side") == s, turn))).alias(s) for s in ("chosen", "rejected"))
    pairs = turns.filter("pair_id is not null").groupBy("pair_id").agg(*sides)

    shorter = F.least(F.size("chosen"), F.size("rejected"))
    equal = F.zip_with(
        F.slice("chosen", 1, shorter),
        F.slice("rejected", 1, shorter),
        lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"]),
    )
    differ = F.array_position(equal, False)
    pairs = pairs.withColumn("n_shared", F.when(differ > 0, differ - 1).otherwise(shorter).cast("int"))

    def rendered(x: Column) -> Column:
        return F.format_string(TURN_FORMAT, x["role"], x["text"])

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("n_shared") + 1, F.size(side))
        return F.transform(rest, lambda x: F.struct(rendered(x).alias("text"), (x["role"] == TRAINED_ROLE).alias("trained"))).alias(side)

    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("n_shared")), rendered), "").alias("prompt")
    return pairs.select("pair_id", "n_shared", prompt, completion("chosen"), completion("rejected"))

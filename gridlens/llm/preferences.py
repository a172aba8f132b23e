"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How one turn is written: header, text, end. Only an assistant's text and its end are trained on.
HEADER = ("<|", "|>\n")
END = "<|end|>\n"


def _render(turns: Column) -> Column:
    """Turns as pieces of text, each with whether a model is trained on it."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(HEADER[0]), t["role"], F.lit(HEADER[1])).alias("text"),
                 F.lit(False).alias("train")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"),
                 (t["role"] == "assistant").alias("train")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: the shared prompt once, and both completions with their loss masks.

    ``turns`` has pair_id, preferred (boolean), turn, role and text. The prompt is the longest
    run of turns, from the first, in which both conversations agree in role and text. What
    follows is a completion: pieces of text in order, of which ``train`` marks those that count
    for the loss (what an assistant says), and headers and other roles don't.

    Rows without pair_id or preferred belong to no pair and are left out, and so are pairs of
    which a side is missing. A null role or text counts as empty. Repeated rows count once;
    different turns of one number follow each other by role and text. If both conversations are
    equal, both completions are empty.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))

    def side(preferred: bool) -> Column:
        # A conversation becomes one record of the output, so its turns have to meet.
        return F.array_sort(F.collect_set(F.when(F.col("preferred") == preferred, turn)))

    pairs = (
        turns.where("pair_id is not null and preferred is not null")
        .groupBy("pair_id").agg(side(True).alias("chosen"), side(False).alias("rejected"))
        .where("size(chosen) > 0 and size(rejected) > 0")
    )
    agree = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(agree, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.least(F.size("chosen"), F.size("rejected")))

    def rest(side: str) -> Column:
        return F.slice(F.col(side), F.col("shared") + 1, F.size(side))

    return pairs.withColumn("shared", shared.cast("int")).select(
        "pair_id", F.col("shared").alias("prompt_turns"),
        F.array_join(_render(F.slice("chosen", F.lit(1), F.col("shared")))["text"], "").alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _render(rest("rejected")).alias("rejected"))

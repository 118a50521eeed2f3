"""Preference pairs as training examples: one prompt, two masked completions.

The turns that a chosen and a rejected conversation share from the start are
rendered once, as the prompt.  What follows is rendered for each of the two, with
a mask that says which characters are trained: what the assistant says and the
mark that ends it, but not the headers and not what others say.
Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """``conv_id`` and its turns in order, an array of role and text, in the column ``name``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias(name))


def shared_turns(a: str, b: str) -> Column:
    """How many turns two conversations have in common from the start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    """What a turn says, with marks in its text broken up, and its end."""
    text = F.replace(F.replace(turn["text"], F.lit(TURN_START), F.lit("<| im_start|>")), F.lit(TURN_END), F.lit("<| im_end|>"))
    return F.concat(text, F.lit(TURN_END + "\n"))


def rendered(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(_header(turn), _body(turn))), "")


def loss_mask(turns: Column) -> Column:
    """Runs of characters of the rendered turns, as lengths and whether they are trained."""

    def run(text: Column, trained: Column) -> Column:
        return F.struct(F.length(text).alias("length"), trained.alias("trained"))

    return F.flatten(
        F.transform(turns, lambda turn: F.array(run(_header(turn), F.lit(False)), run(_body(turn), turn["role"] == TRAINED_ROLE)))
    )


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example per conversation id that both sides have.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.
    Returns ``conv_id``, ``prompt_turns``, ``prompt``, and text and mask of both
    completions: ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``.

    A NULL role or text counts as empty; turns with equal or NULL numbers are
    ordered by role and text, NULL numbers first; repeated rows are repeated
    turns.  Equal conversations have everything in the prompt and empty
    completions.  An example is one row, so its conversation has to fit in one.
    """
    pairs = conversations(chosen, "_chosen").join(conversations(rejected, "_rejected"), "conv_id")
    pairs = pairs.withColumn("prompt_turns", shared_turns("_chosen", "_rejected"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.size(name))

    return pairs.select(
        "conv_id",
        "prompt_turns",
        rendered(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        rendered(rest("_chosen")).alias("chosen"),
        loss_mask(rest("_chosen")).alias("chosen_mask"),
        rendered(rest("_rejected")).alias("rejected"),
        loss_mask(rest("_rejected")).alias("rejected_mask"),
    )

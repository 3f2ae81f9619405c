"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt.
What follows is rendered as two completions, each with the character spans that
a loss may count: the assistant's own text and its end marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_BODY, TURN_END = "<|", "|>\n", "<|end|>\n"


def _numbered(turns: DataFrame, pair_id: str, side: str) -> DataFrame:
    """Turns numbered from 1 in order, so that gaps and repeated numbers don't matter."""
    order = Window.partitionBy("pair_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col(pair_id).alias("pair_id"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select("pair_id", F.row_number().over(order).alias("place"), F.struct("role", "text").alias(side))


def _start_marker(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit(TURN_BODY))


def preference_examples(
    chosen: DataFrame, rejected: DataFrame, pair_id: str = "conv_id", trained_role: str = "assistant"
) -> DataFrame:
    """One row per pair: ``pair_id, prompt_turns, prompt, chosen, chosen_spans, rejected, rejected_spans``.

    Both inputs have one row per turn: ``pair_id, turn, role, text``.  Spans are
    ``(start, length)`` in characters of their completion; all else is masked.
    Turns equal in number are ordered by role and text; a NULL role or text
    counts as empty.  Equal conversations give two empty completions.  A pair
    with one side missing is left out, and so is a NULL pair id.
    """
    both = _numbered(chosen, pair_id, "chosen").join(
        _numbered(rejected, pair_id, "rejected"), ["pair_id", "place"], "full"
    )
    turns = F.array_sort(F.collect_list(F.struct("place", "chosen", "rejected")))
    paired = (
        both.groupBy("pair_id")
        .agg(turns.alias("turns"), F.count("chosen").alias("n_chosen"), F.count("rejected").alias("n_rejected"))
        .where("pair_id is not null and n_chosen > 0 and n_rejected > 0")
    )
    # The first place where the two differ ends the prompt; none: all is prompt.
    differ = F.filter("turns", lambda t: ~t["chosen"].eqNullSafe(t["rejected"]))
    paired = paired.withColumn(
        "prompt_turns", F.when(F.size(differ) > 0, F.element_at(differ, 1)["place"] - 1).otherwise(F.size("turns"))
    )

    def rendered(side: str, keep) -> Column:
        kept = F.filter("turns", lambda t: t[side].isNotNull() & keep(t["place"]))
        return F.array_join(
            F.transform(kept, lambda t: F.concat(_start_marker(t[side]["role"]), t[side]["text"], F.lit(TURN_END))), ""
        )

    def spans(side: str) -> Column:
        """Walk the completion's turns, keeping the position and the spans found so far."""
        kept = F.filter("turns", lambda t: t[side].isNotNull() & (t["place"] > F.col("prompt_turns")))
        none = F.array().cast("array<struct<start:int,length:int>>")

        def step(state, t):
            start = state["at"] + F.length(_start_marker(t[side]["role"]))
            length = F.length(t[side]["text"]) + len(TURN_END)
            own = F.array(F.struct(start.alias("start"), length.alias("length")))
            return F.struct(
                (start + length).alias("at"),
                F.when(t[side]["role"] == trained_role, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"),
            )

        return F.aggregate(kept, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    return paired.select(
        "pair_id",
        "prompt_turns",
        rendered("chosen", lambda place: place <= F.col("prompt_turns")).alias("prompt"),
        rendered("chosen", lambda place: place > F.col("prompt_turns")).alias("chosen"),
        spans("chosen").alias("chosen_spans"),
        rendered("rejected", lambda place: place > F.col("prompt_turns")).alias("rejected"),
        spans("rejected").alias("rejected_spans"),
    )

"""Preference pairs for reward models and direct preference optimisation, in built-in functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.llm.frames import join_aggregates, let

TURNS_PER_PART = 1024


class ChatTemplate(NamedTuple):
    """A turn is written as ``opening + role + separator + text + closing``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``format_rated_turns`` for versions that lie in two tables of ``conv_id``, ``turn``, ``role`` and ``text``."""
    better, worse = (
        turns.select(
            "conv_id", "turn", "role", "text", F.lit(is_chosen).alias("is_chosen")
        )
        for turns, is_chosen in ((chosen, True), (rejected, False))
    )
    return format_rated_turns(better.union(worse), template, turns_per_part)


def format_rated_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render what two versions of a conversation share as one prompt, and the rest as two masked completions.

    The input has a row per turn and version: ``conv_id``, ``is_chosen``, ``turn``, ``role`` and ``text``; other
    columns are ignored. The prompt is the longest run of leading turns that agree in number, role and text.
    Texts are shuffled once. Returns:

    * ``conv_id`` and ``part``. Each ``turns_per_part`` turn numbers make a part, so an ordinary conversation
      is one row, and no task has to hold an endless one. Its parts, joined in order, give the whole.
    * ``prompt``, ``chosen`` and ``rejected``, with ``n_prompt_turns``, ``n_chosen_turns`` and ``n_rejected_turns``.
    * ``chosen_mask`` and ``rejected_mask``: the spans of each completion that count for the loss, in code points
      with exclusive ends. They cover the text and closing of the trained role's turns. They come from
      lengths, so a text that imitates the template cannot move them.
    * ``trainable``: whether both completions of the whole conversation have such a span.

    A null text is empty, a null role is ``template.missing_role``, and turns without a number come last.
    Equal rows count once, and turns with one number are ordered by role and text. Rows without a ``conv_id``
    or ``is_chosen`` belong to no version. Equal versions give empty completions, and a missing version an empty
    prompt. An empty table gives no rows.
    """
    items = _items(turns, template, turns_per_part)
    parts = items.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_chosen"), F.col("item")))).alias(
            "chosen"
        ),
        F.sort_array(F.collect_set(F.when(~F.col("is_chosen"), F.col("item")))).alias(
            "rejected"
        ),
    )
    agreeing = F.zip_with(
        "chosen", "rejected", lambda one, other: one.eqNullSafe(other)
    )
    parts = parts.withColumn(
        "fork_place", F.array_position(agreeing, False).cast("int") - 1
    )

    fork = F.min(F.when(F.col("fork_place") >= 0, _position(F.col("fork_place"))))
    both_trained = (_last_trained_position("chosen", template) >= fork) & (
        _last_trained_position("rejected", template) >= fork
    )
    forks = parts.groupBy("conv_id").agg(
        fork.alias("fork"), F.coalesce(both_trained, F.lit(False)).alias("trainable")
    )
    shared = (
        F.when(F.col("part") > F.col("fork.part"), 0)
        .when(F.col("part") == F.col("fork.part"), F.col("fork_place"))
        .otherwise(F.size("chosen"))
    )
    # Each fork is sent to its parts, which stay where the grouping has put them.
    forks = join_aggregates(
        items.select("conv_id", "part").distinct(), forks, "conv_id"
    )
    split = parts.join(forks.hint("shuffle_hash"), ["conv_id", "part"]).withColumn(
        "shared", shared
    )
    split = split.withColumns(
        {"prompt": F.slice("chosen", 1, F.col("shared"))}
        | {
            side: F.slice(side, F.col("shared") + 1, F.size(side))
            for side in ("chosen", "rejected")
        }
    )
    return split.select(
        "conv_id",
        "part",
        *(
            _render_turns(F.col(name), template).alias(name)
            for name in ("prompt", "chosen", "rejected")
        ),
        *(
            F.size(name).alias(f"n_{name}_turns")
            for name in ("prompt", "chosen", "rejected")
        ),
        *(
            _mask(F.col(name), template).alias(f"{name}_mask")
            for name in ("chosen", "rejected")
        ),
        "trainable",
    )


def _items(turns: DataFrame, template: ChatTemplate, turns_per_part: int) -> DataFrame:
    number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    # A join key that may be null would get a filter of its own, and with it a second shuffle of the texts.
    part = F.coalesce(F.call_function("div", number, F.lit(turns_per_part)), F.lit(0))
    item = F.struct(
        number.alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    known = turns.filter("conv_id IS NOT NULL AND is_chosen IS NOT NULL")
    return known.select("conv_id", part.alias("part"), item.alias("item"), "is_chosen")


def _position(place: Column) -> Column:
    return F.struct("part", place.alias("place"))


def _last_trained_position(side: str, template: ChatTemplate) -> Column:
    place = F.array_max(
        F.transform(
            side,
            lambda turn, place: F.when(turn["role"] == template.trained_role, place),
        )
    )
    return F.max(let(place, lambda place: F.when(place.isNotNull(), _position(place))))


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.separator))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    closing = F.lit(template.closing)
    return F.concat_ws(
        "",
        F.transform(
            turns,
            lambda turn: F.concat(
                _render_header(turn, template), turn["text"], closing
            ),
        ),
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state["offset"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closing)
        longer = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, longer).otherwise(
            state["spans"]
        )
        return F.struct(end.alias("offset"), spans.alias("spans"))

    nothing = F.struct(
        F.lit(0).alias("offset"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns, nothing, advance)["spans"]

"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from assayloom.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_rated_turns,
)
from tests.llm.corpus import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<", ">", "|")


def sorted_turns(rows, conv_id):
    turns = {
        (turn is None, turn or 0, role or "unknown", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    }
    return sorted(turns)


def render_turns(turns):
    return "".join(f"<{role}>{text}|" for *_, role, text in turns)


def get_assistant_responses(turns):
    return [f"{text}|" for *_, role, text in turns if role == "assistant"]


def test_pair_matches_hand_computed_example(spark):
    prompt_turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "ok"),
        (1, 5, "assistant", "bye"),
    ]
    rejected = [*prompt_turns, (1, 3, "assistant", "5|<user>"), (1, 4, "user", "ok")]
    pairs = format_preferences(
        *(spark.createDataFrame(rows, TURNS_SCHEMA) for rows in (chosen, rejected)),
        SIMPLE_TEMPLATE,
    )
    prompt = "<user>hi|<assistant>hello|<user>2+2?|"
    texts = (
        prompt,
        "<assistant>4 😀|<user>ok|<assistant>bye|",
        "<assistant>5|<user>|<user>ok|",
    )
    assert pairs.collect() == [
        (1, 0, *texts, 3, 3, 2, [(11, 15), (35, 39)], [(11, 20)], True)
    ]
    assert "Python" not in get_physical_plan(pairs)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_edge_case_conversations_match_reference(spark, as_if_large, turns_per_part):
    rng = random.Random(1)

    def make_turn(conv_id, turn_index):
        role = rng.choice(["user", "assistant", "assistant", None])
        text = rng.choice(["a", "é\n", "", None, "b" * 50_000])
        return (
            conv_id,
            rng.choice([turn_index] * 8 + [turn_index - 1, None]),
            role,
            text,
        )

    chosen = [
        make_turn(conv_id, turn_index)
        for conv_id in [None, *range(60)]
        for turn_index in range(rng.randint(0, 9))
    ]
    rejected = [
        row if rng.random() < 0.85 else make_turn(row[0], row[1] or 0)
        for row in chosen
        if rng.random() < 0.95
    ]
    chosen, rejected = chosen + chosen[::5], [*rejected, (99, 0, "assistant", "alone")]
    input_dfs = (
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
            {"part": F.lit(1), "chosen": F.lit(2)}
        )
        for rows in (chosen, rejected)
    )
    result = sorted(
        format_preferences(*input_dfs, SIMPLE_TEMPLATE, turns_per_part).collect()
    )

    assert {row.conv_id for row in result} == {row[0] for row in chosen + rejected} - {
        None
    }
    for conv_id in {row.conv_id for row in result}:
        parts = [row for row in result if row.conv_id == conv_id]
        turns_by_side = {
            "chosen": sorted_turns(chosen, conv_id),
            "rejected": sorted_turns(rejected, conv_id),
        }
        prompt = [
            turn
            for turn, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(*turns_by_side.values())
            )
        ]
        assert "".join(part.prompt for part in parts) == render_turns(prompt)
        for side, turns in turns_by_side.items():
            assert "".join(part[side] for part in parts) == render_turns(
                turns[len(prompt) :]
            )
            assert [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ] == get_assistant_responses(turns[len(prompt) :])
        assert {part.trainable for part in parts} == {
            all(
                get_assistant_responses(turns[len(prompt) :])
                for turns in turns_by_side.values()
            )
        }


def test_format_rated_turns_shuffles_once_and_drops_unrated_turns(
    spark, as_if_large, out
):
    rows = [(1, 0, "user", "hi", is_chosen) for is_chosen in (True, False)]
    rows += [
        (1, 1, "assistant", "yes", True),
        (1, 1, "assistant", "no", False),
        (2, 0, "user", "unrated", None),
    ]
    spark.createDataFrame(rows, f"{TURNS_SCHEMA}, is_chosen boolean").write.parquet(out)
    pairs = format_rated_turns(spark.read.parquet(out), SIMPLE_TEMPLATE)
    assert [pair[:5] for pair in pairs.collect()] == [
        (1, 0, "<user>hi|", "<assistant>yes|", "<assistant>no|")
    ]
    assert (
        get_physical_plan(pairs)
        .partition("Initial Plan")[0]
        .count("[partial_collect_set")
        == 1
    )


def test_handles_empty_input(spark):
    assert (
        format_preferences(*[spark.createDataFrame([], TURNS_SCHEMA)] * 2).collect()
        == []
    )

"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import groupby
from os.path import commonprefix

import pytest

from tests.compare import to_multiset, create_dataframe, rows
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_labeled_turns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate(start="[", after_role=":", end="]", separator="")


def turn_rows(conversations):
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]


def format_pairs(spark, chosen, rejected, **options):
    side_dfs = (
        with_conflicting_columns(
            create_dataframe(spark, TURNS_SCHEMA, side), "side", "part"
        ).repartition(3)
        for side in (chosen, rejected)
    )
    return format_preferences(*side_dfs, **options)


def masked_segments(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_assistant_turns(spark):
    prefix = [("system", "Be brief."), ("user", "2+2?")]
    chosen = [
        *prefix,
        ("assistant", "4 🙂"),
        ("user", "Thanks"),
        ("assistant", "Welcome"),
    ]
    rejected = [*prefix, ("assistant", "4 or 5"), ("user", "Thanks")]
    (pair,) = format_pairs(
        spark, turn_rows({1: chosen}), turn_rows({1: rejected})
    ).collect()
    assert (pair.part, pair.prompt_turns, pair.status) == (0, 2, "ok")
    assert (
        pair.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert (
        pair.rejected
        == "<|im_start|>assistant\n4 or 5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert masked_segments(pair, "chosen") == ["4 🙂<|im_end|>", "Welcome<|im_end|>"]
    assert masked_segments(pair, "rejected") == ["4 or 5<|im_end|>"]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_prompts_and_completions_match_brute_force_with_and_without_splitting(
    spark, turns_per_part
):
    rng = random.Random(10)

    def random_turns(max_turns):
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["", "x", "é"]))
            for _ in range(rng.randint(0, max_turns))
        ]

    def render(turns):
        return "".join(f"[{role}:{text}]" for role, text in turns)

    prefixes = {
        conv_id: [("user", "hi"), *random_turns(6)] for conv_id in range(60)
    } | {60: [("user", "hi")] * 200}
    suffixes = {conv_id: random_turns(8) for conv_id in prefixes}
    sides = {
        side: {n: prefixes[n] + random_turns(2) + suffixes[n] for n in prefixes}
        for side in ("chosen", "rejected")
    }
    result_df = format_pairs(
        spark,
        *map(turn_rows, sides.values()),
        template=SHORT_TEMPLATE,
        turns_per_part=turns_per_part,
    )
    ordered_rows = result_df.orderBy("conv_id", "part").collect()
    pairs = {
        conv_id: list(parts)
        for conv_id, parts in groupby(ordered_rows, lambda row: row.conv_id)
    }
    assert pairs.keys() == prefixes.keys()
    for conv_id, parts in pairs.items():
        shared_turns = commonprefix([side[conv_id] for side in sides.values()])
        assert "".join(part.prompt for part in parts) == render(shared_turns)
        assert max(part.prompt_turns for part in parts) <= turns_per_part
        for side, conversations in sides.items():
            completion_turns = conversations[conv_id][len(shared_turns) :]
            assert "".join(part[side] for part in parts) == render(completion_turns)
            expected_segments = [
                f"{text}]" for role, text in completion_turns if role == "assistant"
            ]
            assert [
                segment for part in parts for segment in masked_segments(part, side)
            ] == expected_segments


def test_handles_edge_case_pairs(spark):
    user_turn = (0, "user", "q")
    long_text = "word " * 200_000
    shared_rows = [
        (1, *user_turn),
        (1, *user_turn),
        (3, *user_turn),
        (4, *user_turn),
        (4, None, None, None),
        (4, 0, "system", "s"),
        (None, *user_turn),
    ]
    chosen = [
        *shared_rows,
        (2, *user_turn),
        (3, 1, "assistant", "a][user:b"),
        (4, 7, "assistant", long_text),
    ]
    rejected = [*shared_rows, (3, 1, "assistant", "c"), (4, 1, "assistant", None)]
    result_df = format_pairs(spark, chosen, rejected, template=SHORT_TEMPLATE)
    assert rows(
        result_df, "conv_id", "prompt", "chosen", "rejected", "status"
    ) == to_multiset(
        (1, "[user:q]", "", "", "no_difference"),
        (2, "", "[user:q]", "", "no_answer"),
        (3, "[user:q]", "[assistant:a][user:b]", "[assistant:c]", "forged_marker"),
        (
            4,
            "[unknown:][system:s][user:q]",
            f"[assistant:{long_text}]",
            "[assistant:]",
            "ok",
        ),
    )


@pytest.mark.parametrize("number", [0, None])
def test_splits_long_conversation_with_tied_turn_numbers(spark, number):
    tied_turns = [(1, number, "user", f"q{n}") for n in range(50)] * 2
    sides = [*tied_turns, (1, 5, "assistant", "yes")], [
        *tied_turns,
        (1, 9, "assistant", "no"),
    ]
    parts = (
        format_pairs(spark, *sides, template=SHORT_TEMPLATE, turns_per_part=8)
        .orderBy("part")
        .collect()
    )
    (unsplit_pair,) = format_pairs(spark, *sides, template=SHORT_TEMPLATE).collect()
    assert [part.prompt_turns for part in parts] == [8] * 6 + [2]
    assert {part.status for part in parts} == {unsplit_pair.status} == {"ok"}
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit_pair[column]


def test_supports_both_sides_in_one_table_with_independent_turn_numbers(spark):
    data = [
        *[(1, 0, "user", "q", "chosen"), (1, 1, "assistant", "a", "chosen")],
        *[
            (1, 5_000, "user", "q", "rejected"),
            (1, 90_000, "assistant", "b", "rejected"),
        ],
        *[(1, 2, "assistant", "c", "draft"), (2, 0, "user", "q", None)],
    ]
    result_df = format_labeled_turns(
        create_dataframe(spark, f"{TURNS_SCHEMA}, side string", data), SHORT_TEMPLATE
    )
    assert rows(
        result_df, "conv_id", "part", "prompt", "chosen", "rejected", "status"
    ) == to_multiset((1, 0, "[user:q]", "[assistant:a]", "[assistant:b]", "ok"))


def test_empty_input_returns_no_pairs(spark):
    assert format_pairs(spark, [], []).collect() == []

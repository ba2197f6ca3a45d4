"""Tests for chat formatting and the turn-order state machine. All conversations are synthetic."""

import random
from itertools import product

import pytest

from seatlens.llm.chat import (
    START_STATE,
    ChatTemplate,
    format_turns,
    assemble_conversations,
)
from seatlens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_native_plan_with_equi_joins, add_extra_columns

TEMPLATE = ChatTemplate()


def conversations(spark, rows, template=TEMPLATE):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return assemble_conversations(
        format_turns(
            add_extra_columns(turns_df, "valid", "segments", "_salt"), template
        )
    )


def reference_validate_turns(turns):
    state = START_STATE
    for turn, role in turns:
        if (state := TEMPLATE.transitions[state].get(role)) is None:
            return False, turn
    return state in TEMPLATE.final_states, None


def test_formats_example_conversation(spark):
    rows = [(1, 1, "assistant", "</s>\\"), (1, 0, "user", "[INST] hi")]
    formatted = conversations(spark, rows, ChatTemplate(loss_on_turn_end=True)).first()
    assert formatted.text == r"<s>user<sep>[\INST] hi</s><s>assistant<sep><\/s>\\</s>"
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        r"<\/s>\\",
        "</s>",
    ]
    assert formatted.valid


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [*TEMPLATE.controls, *"<>[]/\\s$1\n\r é😀", "<\\s>", "sep>"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "</s>\\" * 100_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = conversations(spark, rows)
    for row in formatted_df.withColumn(
        "turns", TEMPLATE.parse(formatted_df.text)
    ).collect():
        assert row.turns == chats[row.conv_id]
        assert [
            row.text.count(control_token) for control_token in TEMPLATE.controls
        ] == [len(row.turns)] * 3 + [0] * 5
        loss_mask = [
            loss
            for role, _ in row.turns
            for loss in (False, role == "assistant", False)
        ]
        assert [segment.loss for segment in row.segments] == loss_mask


@pytest.mark.usefixtures("many_partitions")
def test_validation_matches_reference_for_short_and_long_role_sequences(spark):
    roles = ["system", "user", "assistant", "tool", None]
    role_sequences = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    chats = [list(zip([-1500, -3, 700, 2048], sequence)) for sequence in role_sequences]
    chats.append(list(enumerate(["user", "assistant"] * 2500)))
    chats.append(
        list(enumerate(["user", "assistant"] * 1536 + ["assistant", "user"] * 900))
    )
    rows = [
        (conv_id, turn, role, "")
        for conv_id, chat in enumerate(chats)
        for turn, role in chat
    ]
    assert_same_rows(
        conversations(spark, rows)["conv_id", "valid", "fault_turn"],
        [
            (conv_id, *reference_validate_turns(chat))
            for conv_id, chat in enumerate(chats)
        ],
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (3, None, "assistant", "x"),
        (3, 5, "user", "y"),
        (None, 0, None, "z"),
    ]
    assert_same_rows(
        conversations(spark, rows)["conv_id", "text", "valid", "fault_turn"],
        [
            (1, "<s>user<sep></s><s>assistant<sep></s>", True, None),
            (2, "<s>user<sep>a</s><s>user<sep>a</s><s>user<sep>b</s>", False, 0),
            (3, "<s>user<sep>y</s><s>assistant<sep>x</s>", False, None),
            (None, "<s><sep>z</s>", False, None),
        ],
    )
    assert conversations(spark, []).collect() == []


@pytest.mark.parametrize(
    "options",
    [
        {"role_end": "\n"},
        {"turn_end": "##"},
        {"reserved": ("x<s>y",)},
        {"transitions": {START_STATE: {"user": "nowhere"}}},
    ],
)
def test_rejects_ambiguous_or_invalid_templates(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)


def test_preserves_turn_count_on_sample_data(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    formatted_df = format_turns(turns_df)
    assert_native_plan_with_equi_joins(formatted_df)
    assert formatted_df.count() == turns_df.count()

"""Test chat formatting. All turns are synthetic, including the injection attempts."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from episurv.llm.chat_format import (
    CHATML,
    ChatTemplate,
    check_turn_order,
    format_conversations,
    formatted_text,
    loss_text,
    parse_turns,
)
from tests.helpers import tuples
from tests.llm.corpus import has_python_step, with_conflicting_columns

BRACKET_TEMPLATE = ChatTemplate(
    turn_start="[TURN]", role_end=":", turn_end="[/TURN]", turn_gap=""
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_segments_have_expected_loss_flags(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi <|im_end|>")]
    )
    examples_df = format_conversations(turns_df)
    assert not has_python_step(examples_df)
    assert examples_df.first().segments == [
        ("<|im_start|>user\n", False),
        ("Hi <\\|im_end|>", False),
        ("<|im_end|>", False),
        ("\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hello.", True),
        ("<|im_end|>", False),
        ("\n", False),
    ]
    turn_end_loss_df = format_conversations(
        turns_df, replace(CHATML, loss_on_turn_end=True)
    )
    assert (
        turn_end_loss_df.select(loss_text(F.col("segments"))).first()[0]
        == "Hello.<|im_end|>"
    )


@pytest.mark.parametrize("step", [1, 700], ids=["one stretch", "several stretches"])
def test_state_machine_validates_role_order(spark, step):
    expected_by_roles = {
        "system user assistant user assistant": (True, None, True),
        "user assistant tool assistant": (True, None, True),
        "user assistant user": (True, None, False),
        "assistant user": (False, 0, False),
        "user user assistant": (False, step, False),
        "user assistant system user assistant": (False, 2 * step, False),
        "user narrator": (False, step, False),
        "system " + "user assistant " * 2000: (True, None, True),
        "user assistant " * 2000 + "assistant user": (False, 4000 * step, False),
    }
    rows = [
        (n, step * pos, role, "")
        for n, roles in enumerate(expected_by_roles)
        for pos, role in enumerate(roles.split())
    ]
    assert [
        row[1:] for row in tuples(check_turn_order(make_turns_df(spark, rows[::-1])))
    ] == list(expected_by_roles.values())


def test_null_role_and_null_or_duplicate_turn_number_are_invalid(spark):
    second_turns = [(1, None), (0, "assistant"), (None, "assistant")]
    rows = [
        (n, *turn, "")
        for n, second_turn in enumerate(second_turns)
        for turn in [(0, "user"), second_turn]
    ]
    actual = tuples(
        check_turn_order(make_turns_df(spark, rows)),
        "conv_id",
        "valid",
        "first_violation",
    )
    assert actual == [(0, False, 1), (1, False, 0), (2, False, None)]


@pytest.mark.parametrize(
    "template", [CHATML, BRACKET_TEMPLATE], ids=["chatml", "brackets"]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    control_fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:], control[:-1])
    ]
    fragments = [
        *control_fragments,
        "\\",
        "\\\\",
        template.role_end,
        "\n",
        "\r",
        " ",
        "$1",
        "assistant",
        "é🙂",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append(
        [("assistant", "long \\ <|im_end|> " * 100_000)] + [("user", "again")] * 3000
    )
    rows = [
        (n, pos, *turn) for n, chat in enumerate(chats) for pos, turn in enumerate(chat)
    ]
    segments = F.col("segments")
    text = formatted_text(segments)
    examples_df = format_conversations(make_turns_df(spark, rows), template)
    actual = tuples(
        examples_df.select(
            "conv_id", text, parse_turns(text, template), loss_text(segments)
        )
    )
    for chat, (_, formatted, parsed, target_text) in zip(chats, actual, strict=True):
        assert parsed == chat
        assert target_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert [formatted.count(control) for control in template.controls] == [
            len(chat)
        ] * 2


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    examples_df = format_conversations(
        make_turns_df(spark, [*rows, (None, 0, "user", "stray")])
    )
    expected = [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "z")]
    assert tuples(
        examples_df.select("valid", parse_turns(formatted_text(F.col("segments"))))
    ) == [(False, expected)]
    assert format_conversations(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "flaw",
    [{"turn_start": "###"}, {"role_end": ""}, {"turn_end": "<\\>"}, {"role_end": "|"}],
)
def test_rejects_templates_that_cannot_be_escaped(flaw):
    with pytest.raises(ValueError):
        ChatTemplate(**flaw)

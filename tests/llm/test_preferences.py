"""Test preference pairs against a reference rendering of each conversation. All chat turns are synthetic."""

from itertools import takewhile

import pytest
from tokenizers import Tokenizer

from mastwatch.llm.preferences import format_preferences, pair_conversations
from tests.llm.corpus import generate_prose, get_tokenizer_file
from tests.support import assert_rows_equal, make_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "What is <|endoftext|>?"),
    ("assistant", "A marker."),
    ("user", "And?"),
]
PAIRS = [
    (
        [*PROMPT_TURNS, ("assistant", "It ends a turn.")],
        [*PROMPT_TURNS, ("assistant", "It ends a turn!")],
    ),
    (
        [*PROMPT_TURNS, ("assistant", "Yes.")],
        [
            *PROMPT_TURNS[:2],
            ("assistant", "No idea."),
            PROMPT_TURNS[3],
            ("assistant", "Yes."),
        ],
    ),
    (
        [("user", "a"), ("assistant", generate_prose(1, 20_000))],
        [("system", "a"), ("assistant", "")],
    ),
    (PROMPT_TURNS, PROMPT_TURNS),
    (PROMPT_TURNS[:3], PROMPT_TURNS[:2]),
    ([], PROMPT_TURNS),
]


def render_conversation(turns, tokenizer):
    ids, mask = [], []
    for role, text in turns:
        header = tokenizer.encode(f"<|{role}|>\n").ids
        body = [*tokenizer.encode(text).ids, 50256]
        ids += header + body
        mask += [0] * len(header) + [int(role == "assistant")] * len(body)
    return (
        "".join(f"<|{role}|>\n{text}<|endoftext|>" for role, text in turns),
        ids,
        mask,
    )


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_common_prefix_is_rendered_once_as_prompt(spark, turns_per_part):
    tokenizer = Tokenizer.from_file(get_tokenizer_file())
    tokenizer.encode_special_tokens = True
    rows_by_side = (
        [
            (i, n, *turn)
            for i, pair in enumerate(PAIRS)
            for n, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    chosen_df, rejected_df = (
        make_dataframe(spark, rows[::-1] * 2, TURNS_SCHEMA).selectExpr(
            "*", "1 chosen", "2 part"
        )
        for rows in rows_by_side
    )
    pairs_df = pair_conversations(chosen_df, rejected_df, turns_per_part)
    rows = format_preferences(pairs_df, get_tokenizer_file()).orderBy("part").collect()
    for conv_id, pair in enumerate(PAIRS):

        def concat_parts(column):
            return [
                element
                for row in rows
                if row.conv_id == conv_id
                for element in row[column]
            ]

        common_prefix = [
            turn
            for turn, _ in takewhile(
                lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)
            )
        ]
        assert sum(row.n_prompt_turns for row in rows if row.conv_id == conv_id) == len(
            common_prefix
        )
        assert (
            "".join(concat_parts("prompt")),
            concat_parts("prompt_ids"),
        ) == render_conversation(common_prefix, tokenizer)[:2]
        for side, turns in zip(("chosen", "rejected"), pair):
            actual = (
                "".join(concat_parts(side)),
                concat_parts(f"{side}_ids"),
                concat_parts(f"{side}_mask"),
            )
            assert actual == render_conversation(turns[len(common_prefix) :], tokenizer)
    assert {row.conv_id for row in rows if row.usable} == {0, 1, 2}


def test_handles_nulls_conflicting_turns_and_empty_input(spark):
    shared_rows = [
        (1, 0, None, None),
        (None, 0, "user", "lost"),
        (1, None, "user", "lost"),
    ]
    chosen_df = make_dataframe(
        spark,
        [*shared_rows, (1, 1, "assistant", "a"), (1, 1, "assistant", "b")],
        TURNS_SCHEMA,
    )
    rejected_df = make_dataframe(
        spark, [*shared_rows, (1, 1, "assistant", None)], TURNS_SCHEMA
    )
    actual_df = format_preferences(
        pair_conversations(chosen_df, rejected_df), get_tokenizer_file()
    )
    expected = (
        "<|unknown|>\n<|endoftext|>",
        "<|assistant|>\nb<|endoftext|>",
        "<|assistant|>\n<|endoftext|>",
    )
    assert_rows_equal(actual_df.select("prompt", "chosen", "rejected"), [expected])
    assert (
        format_preferences(
            pair_conversations(*[make_dataframe(spark, [], TURNS_SCHEMA)] * 2),
            get_tokenizer_file(),
        ).collect()
        == []
    )


def test_unsplit_pairs_are_formatted_row_by_row(spark):
    conversation_type = "array<struct<role: string, text: string>>"
    schema = f"conv_id int, chosen {conversation_type}, rejected {conversation_type}, prompt string"
    pairs_df = spark.createDataFrame(
        [(None, *pair, "mine") for pair in [*PAIRS, (None, [None])]], schema
    )
    assert [
        row.n_prompt_turns
        for row in format_preferences(pairs_df, get_tokenizer_file()).collect()
    ] == [4, 2, 0, 4, 2, 0, 0]

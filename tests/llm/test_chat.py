"""Tests for lossless chat formatting and turn-order validation. All turns are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedsift.llm import queries
from feedsift.llm.chat import (
    DEFAULT_TEMPLATE,
    TURNS_PER_CHUNK,
    ChatTemplate,
    format_chats,
    format_turns,
)
from tests.building import table
from tests.comparing import assert_matches_sql, assert_same_rows, records, collect_rows
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def test_digests_of_parsed_output_match_sql(spark, data_dir):
    digests = queries.chat_digests(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    assert_matches_sql(
        digests.drop("formatted_chars", "valid", "complete"),
        queries.CHAT_DIGESTS_SQL,
        data_dir,
    )
    assert digests.filter("NOT valid").isEmpty() and not uses_python_udf(digests)


def test_formats_text_and_marks_loss_segments(spark):
    turns = table(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "Bye</s>"), (1, 0, "user", "Hi")]
    )
    (chat,) = format_chats(turns, ChatTemplate(train_on_turn_end=True)).collect()
    assert chat.text == "<|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Bye␛3;</s>"
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "Bye␛3;",
        "</s>",
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[*", "\n", "$]", (), escape="\\")]
)
def test_injected_control_tokens_round_trip(spark, template):
    rng = random.Random(1)
    control_tokens = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        template.escape,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[:2] for token in control_tokens),
        *(token[2:] for token in control_tokens),
        "1;",
        "0",
        "😀",
    ]
    messages = [
        ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in "rt"]
        for _ in range(600)
    ]
    turns = table(
        spark,
        TURN_SCHEMA,
        [
            (index // 3, index, role, text)
            for index, (role, text) in enumerate(messages)
        ],
    )
    chats = format_chats(turns, template).orderBy("conv_id")
    assert collect_rows(
        chats.select(F.inline(template.read_turns(F.col("text"))))
    ) == list(map(tuple, messages))
    assert all(
        text.count(template.turn_end) == 3 and "[INST]" not in text
        for (text,) in collect_rows(chats[["text"]])
    )


@pytest.mark.parametrize("step", [1, TURNS_PER_CHUNK // 2])
def test_validates_turn_order_within_and_across_chunks(spark, step):
    expected = {
        "suaua": (None, True),
        "uattau": (None, False),
        "au": (0, False),
        "uaaua": (2, True),
        "uxs": (1, False),
    }
    rows = [
        (n, turn * step, ROLES[role], "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    result = format_chats(table(spark, TURN_SCHEMA, rows)).orderBy("conv_id")[
        "first_violation", "complete"
    ]
    assert collect_rows(result) == list(expected.values())


def test_handles_edge_case_inputs(spark):
    long_text = "word " * 50_000
    rows = [
        (None, None, None, "last"),
        (None, 5, "user", None),
        (None, 5, "user", long_text),
        (None, 5, "assistant", "a"),
    ]
    turns = with_conflicting_columns(
        table(spark, TURN_SCHEMA, rows + [(1, 0, "user", "twin")] * 2)
    )
    parsed_turns = format_chats(turns).select(
        "conv_id", F.posexplode(DEFAULT_TEMPLATE.read_turns(F.col("text")))
    )
    assert_same_rows(
        parsed_turns.select("conv_id", "pos", "col.*"),
        [
            (None, 0, "assistant", "a"),
            (None, 1, "user", ""),
            (None, 2, "user", long_text),
            (None, 3, "", "last"),
        ]
        + [(1, 0, "user", "twin"), (1, 1, "user", "twin")],
    )
    assert_same_rows(
        format_turns(turns).filter("conv_id = 1")["position", "allowed"],
        [(0, True), (1, False)],
    )
    assert format_chats(table(spark, TURN_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "options",
    [{"turn_end": "##"}, {"reserved": ("<|",)}, {"escape": "<"}, {"role_end": "1"}],
)
def test_rejects_ambiguous_templates(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)


def test_digests_match_python_reference(spark, data_dir):
    turns = [
        (r["conv_id"], r["turn"], r["role"] or "", r["text"] or "")
        for r in records(data_dir, "conversations")
    ]
    expected = []
    for conv_id, conv_turns in itertools.groupby(sorted(turns), lambda turn: turn[0]):
        hash_inputs = [
            (f"{role}\n{text}\n", text if role == "assistant" else "")
            for *_, role, text in conv_turns
        ]
        expected.append(
            (
                conv_id,
                *(
                    hashlib.sha256("".join(texts).encode()).hexdigest()
                    for texts in zip(*hash_inputs)
                ),
            )
        )
    digests = queries.chat_digests(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    assert_same_rows(digests["conv_id", "turns_sha256", "loss_sha256"], expected)

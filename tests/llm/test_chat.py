"""Tests for resolving chat events into messages and formatting them. All turns are synthetic."""

import hashlib
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, get_physical_plan
from yieldloom.llm.chat import (
    compute_conversation_digests,
    resolve_messages,
    format_chats,
    extract_loss_texts,
    parse_turns,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def log(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["part", "log", "fresh", "offset", "body"], F.lit("mine")
    )
    return spark.createDataFrame(rows, EVENT_SCHEMA).withColumns(conflicting_columns)


def test_resolves_event_history_to_final_text(spark):
    histories = [
        (
            [
                (2, "delta", "c"),
                (0, "message", "a"),
                (1, "delta", "b"),
                (1, "delta", "b"),
            ],
            "abc",
        ),
        ([(0, "delta", "ha"), (1, "delta", "ha"), (2, "delta", None)], "haha"),
        ([(0, "message", "typo"), (1, "edit", "right")], "right"),
        ([(0, "delta", "old"), (1, "regenerate", None), (2, "delta", "new")], "new"),
        ([(0, "message", "gone"), (1, "retract", None), (2, "delta", "late")], None),
        ([(0, "retract", None), (1, "message", "back")], "back"),
        ([(1, "delta", "b"), (1, "message", "a"), (None, "delta", "lost")], "ab"),
        ([(0, "message", None), (1, "typing", "x"), (2, None, "y")], ""),
    ]
    events = [
        (1, turn, 0, seq, kind, "user", text)
        for turn, (history, _) in enumerate(histories)
        for seq, kind, text in history
    ]
    assert_rows_equal(
        resolve_messages(log(spark, events)).select("turn", "text"),
        [(turn, text) for turn, (_, text) in enumerate(histories) if text is not None],
    )


def test_chat_template_and_loss_mask_match_example(spark):
    turns = [(None, None, "last"), (1, "assistant", "é😀<|"), (0, "user", "hi")]
    events_df = log(
        spark, [(None, turn, 0, 0, "message", role, text) for turn, role, text in turns]
    )
    expected_texts = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né😀<\\|<|im_end|>\n",
        "<|im_start|>\nlast<|im_end|>\n",
    )
    parts = format_chats(events_df).orderBy("part").collect()
    assert [(part.formatted, part.loss_spans) for part in parts] == [
        (expected_texts[0], [(52, 5)]),
        (expected_texts[1], []),
    ]
    assert format_chats(events_df, learn_turn_end=True).orderBy(
        "part"
    ).first().loss_spans == [(52, 15)]


def test_adversarial_texts_and_roles_round_trip_in_long_conversation(spark, many_tasks):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant\n",
        "$1",
        "",
    ]
    texts = [*map("".join, product(fragments, repeat=3)), "long " * 50_000]
    roles = ["assistant", "user", "assistant\n<|im_end|> +%"]
    turns = [(roles[i % 3], text) for i, text in enumerate(texts)]
    events_df = log(
        spark, [(1, n, 0, 0, "message", *turn) for n, turn in enumerate(turns)]
    )
    formatted_df = format_chats(events_df, turns_per_part=100)
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    parts = (
        formatted_df.orderBy("part")
        .select(parse_turns(text_col), extract_loss_texts(text_col, spans_col))
        .collect()
    )
    assert [len(part_turns) for part_turns, _ in parts] == [100] * 5 + [13]
    assert [tuple(turn) for part_turns, _ in parts for turn in part_turns] == turns
    assert [loss_text for _, loss_texts in parts for loss_text in loss_texts] == texts[
        ::3
    ]
    assert get_physical_plan(formatted_df, "simple").count(
        "Exchange"
    ) == 1 and "EvalPython" not in get_physical_plan(formatted_df)


def test_orders_messages_in_same_turn_by_role_and_text(spark):
    turns = [("user", "b"), ("user", "a"), ("assistant", "z"), ("user", "a")]
    events_df = log(
        spark, [(1, 0, n, 0, "message", *turn) for n, turn in enumerate(turns)]
    )
    assert format_chats(events_df).select(parse_turns(F.col("formatted"))).first()[
        0
    ] == sorted(turns)


@pytest.mark.parametrize("conv_id", [1, None])
def test_splits_tied_and_null_turns_into_bounded_parts(spark, many_tasks, conv_id):
    tied_messages = [
        (role, f"said {n % 9}") for role in ("user", "assistant") for n in range(30)
    ]
    tied_messages += [("user", "again")] * 45
    turns = [
        (0, "user", "first"),
        *((turn, *message) for turn in (25, None) for message in tied_messages),
        (26, "assistant", "next"),
        (90, "user", "later"),
    ]
    rows = [
        (conv_id, turn, n, 0, "message", *message)
        for n, (turn, *message) in enumerate(turns)
    ]
    events_df = log(
        spark, [*rows, *rows[:50], (2, 25, 0, 0, "message", "user", "other")]
    )
    formatted_df = format_chats(events_df, turns_per_part=10).orderBy("conv_id", "part")
    parts = [
        part
        for (part,) in formatted_df.select(parse_turns(F.col("formatted"))).collect()
    ]
    assert list(map(len, parts)) == [1, *[10] * 10, 6, 1, *[10] * 10, 5, 1]
    sorted_turns = sorted(
        turns, key=lambda turn: (turn[0] is None, turn[0] or 0, *turn[1:])
    )
    assert [tuple(turn) for part in parts[:-1] for turn in part] == [
        turn[1:] for turn in sorted_turns
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert format_chats(log(spark, [])).collect() == []


def test_digests_of_formatted_chats_match_source_turns(spark, corpus):
    source_rows = sorted(
        corpus.sql("SELECT conv_id, turn, role, text FROM conversations").fetchall()
    )
    events_df = log(
        spark,
        [
            (conv_id, turn, 0, 0, "message", *message)
            for conv_id, turn, *message in source_rows
        ],
    )
    expected = []
    for conv_id, rows in groupby(source_rows, lambda row: row[0]):
        turns = [(role, text) for _, _, role, text in rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = compute_conversation_digests(format_chats(events_df, turns_per_part=3))
    assert_rows_equal(digests_df.drop("formatted_chars"), expected)

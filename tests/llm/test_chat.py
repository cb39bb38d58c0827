"""Test chat formatting on synthetic conversations."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingwake.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    split_by_length,
)
from filingwake.llm.jobs import chat_report
from tests.llm import corpus
from tests.support import assert_rows_equal, settings

SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_FRAGMENTS = [
    "\\",
    "<",
    "/",
    "turn>",
    "text>",
    "<turn>",
    "</turn>",
    "<text>",
    "<\\turn>",
    "\n",
    "é",
    "\U0001f600",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.sampled_from(SPECIAL_FRAGMENTS), max_size=12).map("".join))
def test_escaped_text_has_no_markers_and_round_trips(text):
    escaped = DEFAULT_TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(marker in escaped for marker in DEFAULT_TEMPLATE.markers)
    assert DEFAULT_TEMPLATE.unescape(escaped) == text


@pytest.mark.parametrize(
    "markers", ["### <a> <b>", "<a <ab <c", "< [a [b", "<\\ <a <b"]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())


def test_text_and_loss_spans_match_known_values(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "é[e]"), (1, 0, "user", "漢")], SCHEMA
    )
    (row,) = format_conversations(
        corpus.with_colliding_columns(turns_df), ChatTemplate("[r]", "[t]", "[e]")
    ).collect()
    assert (row.n_turns, row.text, row.loss) == (
        2,
        "[r]user[t]漢[e][r]assistant[t]é[\\e][e]",
        [(29, 34)],
    )


def test_turns_and_masked_text_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "as<text>\n"]
    rows = [
        (
            rng.choice([None, -1, 0, 5]),
            rng.choice([None, -2000, 0, 1, 1, 2, 3000]),
            rng.choice(roles),
            text,
        )
        for text in [
            *("".join(rng.choices(SPECIAL_FRAGMENTS, k=5)) for _ in range(80)),
            *corpus.EDGE_CASE_TEXTS,
            "long " * 10**6,
        ]
    ]
    rows += rows[:10]
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        masked_text = "".join(text for _, _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(masked_text),
                sha256(masked_text),
            )
        )
    assert_rows_equal(
        chat_report(spark.createDataFrame(rows, SCHEMA)).drop("formatted_chars"),
        expected,
    )


def test_large_conversation_is_split_across_partitions_in_bounded_chunks(spark):
    turns_df = spark.createDataFrame(
        [(7, turn, "user", f"{turn} " * 20) for turn in range(400)], SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(
            turns_df, turns_per_part=50, piece_bytes=1000
        )
        chunks = sorted(
            formatted_df.selectExpr(
                "part", "piece", "text", "spark_partition_id() as task"
            ).collect()
        )
    assert (
        len({chunk.task for chunk in chunks}) > 2
        and max(len(chunk.text) for chunk in chunks) < 1200
    )
    assert (
        "".join(chunk.text for chunk in chunks)
        == format_conversations(turns_df).first().text
    )


@pytest.mark.parametrize("turn", [None, 3])
def test_conversation_with_skewed_turn_numbers_is_chunked(spark, turn):
    texts = sorted([f"{i % 2000:04}" for i in range(5000)] + ["same"] * 3000)
    rows = [(7, turn, "user", text) for text in reversed(texts)] + [
        (7, 0, "user", "zero"),
        (8, turn, "user", "apart"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    assert (
        max(chunk.n_turns for chunk in format_conversations(turns_df).collect()) <= 1024
    )
    transcript = "".join(f"user\n{text}\n" for text in ["zero", *texts])
    assert_rows_equal(
        chat_report(turns_df).select("conv_id", "turns_sha256"),
        [(7, sha256(transcript)), (8, sha256("user\napart\n"))],
    )


@pytest.mark.parametrize("plan", ["spark", "keys_are_hot"], ids=["broadcast", "salted"])
def test_split_by_length_separates_multi_part_conversations(spark, request, plan):
    request.getfixturevalue(plan)
    turns_by_conv = {
        1: [0, 1],
        2: [0, 1023],
        3: range(0, 4000, 100),
        4: [0, None],
        None: [-5000, 0],
    }
    rows = [
        (conv_id, turn, "user", f"{turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    single_part_df, multi_part_df = split_by_length(
        turns_df.selectExpr("*", "1 as key")
    )
    assert_rows_equal(single_part_df, rows[:4])
    assert_rows_equal(multi_part_df, rows[4:])
    expected = [
        (conv_id, sha256("".join(f"user\n{turn}\n" for turn in turns)))
        for conv_id, turns in turns_by_conv.items()
    ]
    assert_rows_equal(chat_report(turns_df).select("conv_id", "turns_sha256"), expected)


def test_empty_input(spark):
    assert chat_report(spark.createDataFrame([], SCHEMA)).isEmpty()

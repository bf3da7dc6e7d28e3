"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from eralens.llm.chat import format_conversations, extract_masked_text, parse_turns
from eralens.llm.corpus import read_corpus_table
from eralens.llm.queries import conversation_digests
from tests.llm.support import assert_rows, create_input_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_digest, len(
            assistant_text
        ), assistant_digest


def test_template_merges_same_role_turns_escapes_and_masks(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "user", "[INST]"),
        (1, 1, "user", "a < b"),
    ]
    rows.append((1, 3, "assistant", None))
    expected_text = (
        "<s><|user|>\n[\\INST]<|+|>a < b</s>\n<|assistant|>\né<\\/s><|+|></s>\n"
    )
    start = expected_text.index("é")
    expected_mask = [(start, start + 6), (start + 11, start + 11)]
    assert_rows(
        format_conversations(create_input_df(spark, rows, TURNS_SCHEMA)),
        [(1, 0, expected_text, expected_mask)],
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *"<>|\\/s[]\n+$1😀",
        "<s>",
        "</s>\n",
        "<|+|>",
        "<|user|>\n",
        "[/INST]",
        "<\\/s>",
        "INST",
    ]
    roles = ["user", "assistant", "assistant", "", "|>\n", "+", " ", "</s>\n", "é%"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 9))))
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(1500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(create_input_df(spark, rows, TURNS_SCHEMA))
    text = col("text")
    assert formatted_df.filter(
        text.contains("[INST]") | text.contains("[/INST]")
    ).isEmpty()
    assert_rows(
        formatted_df.select(
            "conv_id", parse_turns(text), extract_masked_text(text, col("loss_mask"))
        ),
        [
            (
                conv_id,
                turns,
                "".join(text for role, text in turns if role == "assistant"),
            )
            for conv_id, turns in enumerate(conversations)
        ],
    )


def test_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ] * 2
    rows += [
        (1, -3000, None, None),
        (None, 0, "user", ""),
        (None, 1, "assistant", "x" * 10**6),
    ]
    rows += [
        (2, turn, ("user", "assistant")[turn % 3 > 0], str(turn))
        for turn in range(5000)
    ]
    turns_df = create_input_df(spark, rows, TURNS_SCHEMA)
    assert format_conversations(turns_df).filter("conv_id = 2").count() == 5
    assert_rows(
        conversation_digests(turns_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_sample_conversations(spark, sample_tables):
    turns_df = read_corpus_table(spark, sample_tables, "conversations")
    assert_rows(
        conversation_digests(turns_df).drop("formatted_chars"),
        compute_expected_digests(turns_df.collect()),
    )


def test_empty_table(spark):
    assert conversation_digests(create_input_df(spark, [], TURNS_SCHEMA)).count() == 0

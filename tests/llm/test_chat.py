"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earshot.llm.chat import format_conversations, digest_conversations
from earshot.llm.chat_template import ChatTemplate, PartVisitor, TokenCosts
from tests.support import get_executed_plan, create_df, collect_rows

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
CONTENT_PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TEMPLATE = ChatTemplate()

FRAGMENTS = [*TEMPLATE.controls(), "\\", "[", "INST]", "<", "/s>", "\n", "é"]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.roles)) | adversarial_texts,
            st.lists(adversarial_texts, max_size=3),
        )
    )
)
def test_text_and_roles_cannot_inject_turns(turns):
    visitor = PartVisitor(TEMPLATE, TokenCosts(), loss_on_closing=False)
    for role, texts in turns:
        visitor.visit_turn(role, [{"text": text} for text in texts])
    assert list(TEMPLATE.parse(visitor.text())) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    control_token_count = sum(map(visitor.text().count, TEMPLATE.controls()))
    assert control_token_count == sum(
        2 if role in TEMPLATE.roles else 3 for role, _ in turns
    )
    loss_texts = [
        TEMPLATE.unescape(visitor.text()[start:end])
        for start, end in visitor.loss_spans
    ]
    assert loss_texts == [
        "".join(texts) for role, texts in turns if role == "assistant" and any(texts)
    ]


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "😀 [IMAGE]?"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
        {"type": "video", "uri": "jump.mp4"},
    ]
    assistant_parts = [
        {"text": "A cat"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "text", "text": "!"},
    ]
    rows = [
        (1, 1, "assistant", None, assistant_parts),
        (1, 0, "user", None, user_parts),
        (1, 2, "tool", None, None),
    ]
    turns = create_df(
        spark, {**TURNS_SCHEMA, "content": f"array<{CONTENT_PART_SCHEMA}>"}, rows
    )
    [row] = format_conversations(turns, "content", loss_on_closing=True).collect()
    assert row.text == (
        "[INST]😀 [\\IMAGE]?[IMAGE][AUDIO][DOCUMENT][FILE][/INST]<s>A cat[AUDIO]!</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "cat.png", 17, 3),
        ("audio", "purr.wav", 24, 38),
        ("document", "vet.pdf", 31, 1024),
        ("video", "jump.mp4", 41, 256),
        ("audio", None, 62, 256),
    ]
    assert row.attachment_tokens == 1577
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "A cat",
        "!",
        "</s>",
    ]


def test_prunes_inline_media_from_scan_and_tolerates_malformed_part_fields(
    spark, tmp_path
):
    # The text and URI deliberately contain invalid UTF-8.
    part = """named_struct(
        'data', x'FFD8', 'tags', map('alt', 'cat'), 'type', kind, 'text', string(x'61FF'), 'uri', string(x'62FF'),
        'pages', if(kind = 'document', '2', 'n/a'))"""
    parts = f"transform(array('text', 'document'), kind -> {part})"
    spark.sql(
        f"SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, {parts} AS parts"
    ).write.parquet(f"{tmp_path}/turns")
    formatted = format_conversations(spark.read.parquet(f"{tmp_path}/turns"), "parts")
    [row] = formatted.collect()
    assert row.text == "[INST]a\ufffd[DOCUMENT][/INST]"
    assert list(map(tuple, row.attachments)) == [("document", "b\ufffd", 8, 1024)]
    assert set(
        re.findall(
            r"ReadSchema: .*parts:array<struct<(\w+)", get_executed_plan(formatted)
        )
    ) == {"type"}


def test_rejects_parts_without_known_fields(spark):
    with pytest.raises(ValueError, match="Parts need"):
        format_conversations(
            create_df(
                spark, {**TURNS_SCHEMA, "parts": "array<struct<body: string>>"}, []
            ),
            "parts",
        )


@pytest.mark.parametrize("segment_turns", [1024, 3])
def test_edge_case_turns_round_trip_regardless_of_segment_size(spark, segment_turns):
    conversations = {
        None: [(turn, "user", "no id") for turn in range(5)],
        1: [
            (-1, None, "x"),
            (0, "assistant", None),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "</s>\\"),
        ],
        2: [(0, "assistant", "long " * 400_000)],
        3: [
            (turn * 1000, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(100)
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    conflicting_columns = dict.fromkeys(
        ["entry", "segment", "parts", "count", "place"], lit("extra")
    )
    formatted = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows[::-1]).withColumns(conflicting_columns),
        segment_turns=segment_turns,
    )
    assert formatted.agg(F.max("n_turns")).first()[0] == min(100, segment_turns)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert [
        row[:5] for row in collect_rows(digest_conversations(formatted))
    ] == expected


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        ("[A]", "[A]x"),
        ("[A]", "["),
        ("[A[B]", "[/A]"),
        ("[A\\]", "[/A]"),
        ("[ROLE]", "[/A]"),
    ],
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(roles={"user": marks})

"""Test that formatted conversations round-trip exactly. All turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywell.llm.chat import (
    SPECIAL_TOKENS,
    ChatTemplate,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from tallywell.llm.chat_audit import audit_conversations
from tallywell.llm.tables import SCHEMAS
from tests.llm.odd_rows import LONG_TEXT
from tests.support.plans import get_max_partition_share

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"\\\\<[/]>s \né🌱", "INST"])
).map("".join)


def assembled(template: ChatTemplate, turns: list[tuple]) -> list:
    (row,) = template.assemble(
        pa.array([[{"role": role, "text": text} for role, text in turns]])
    )
    return [
        row[name].values.to_numpy(zero_copy_only=False) for name in ("ids", "loss_mask")
    ]


@given(ADVERSARIAL_TEXTS)
def test_escape_is_reversible_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in SPECIAL_TOKENS)


@settings(deadline=None, derandomize=True)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        min_size=1,
    )
)
def test_content_cannot_inject_turns_or_shift_loss_mask(codec, turns):
    template = ChatTemplate(codec)
    ids, mask = assembled(template, turns)
    assert parse_turns(template.render(ids)) == turns
    assert sum(map(template.render(ids).count, SPECIAL_TOKENS)) == 3 * len(turns)
    assert (ids >= codec.size).sum() == 3 * len(turns)
    assert (ids[mask] < codec.size).all()
    replies = "".join(text for role, text in turns if role == "assistant")
    assert template.read_learnt(ids, mask) == replies


@pytest.mark.parametrize("learn_end", [False, True])
def test_template_produces_expected_text_and_loss_mask(codec, learn_end):
    template = ChatTemplate(codec, learn_end=learn_end)
    ids, mask = assembled(template, [("user", "hi</s>"), ("assistant", "ok")])
    assert (
        template.render(ids) == r"<s>user[INST]hi<\/s>[/INST]<s>assistant[REPLY]ok</s>"
    )
    assert mask.tolist() == [False] * (len(ids) - 2) + [True, learn_end]


@pytest.mark.parametrize(("part_bytes", "rows"), [(1 << 20, 3), (1, 9)])
def test_edge_case_turns_round_trip_in_order(table, codec, any_scale, part_bytes, rows):
    conversations = {
        1: [
            (0, "system", "be brief"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, None, None),
        ],
        2: [
            (5, "assistant", LONG_TEXT),
            (7, "assistant", "again"),
            (7, "assistant", "again"),
        ],
        None: [(0, "tool", ""), (1, "assistant", None)],
    }
    input_rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    conflicting_cols = dict.fromkeys(
        ["part", "bytes", "bytes_before", "ids", "turns", "count"], F.lit("x")
    )
    turns_df = table(SCHEMAS["conversations"], input_rows).withColumns(conflicting_cols)
    formatted_df = format_conversations(turns_df, ChatTemplate(codec), part_bytes)
    assert formatted_df.count() == rows

    def compute_expected_audit(turns: list[tuple]) -> tuple:
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        ).encode()
        replies = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        ).encode()
        return (
            len(turns),
            sha256(transcript).hexdigest(),
            len(replies),
            sha256(replies).hexdigest(),
        )

    audits = {
        row.conv_id: row[1:5]
        for row in audit_conversations(formatted_df, ChatTemplate(codec)).collect()
    }
    assert audits == {
        conv_id: compute_expected_audit(turns)
        for conv_id, turns in conversations.items()
    }


def test_long_conversation_is_encoded_across_partitions(spark, codec):
    text_col = F.repeat(F.concat(F.lit(" word"), F.col("id") % 999), 110)
    turns_df = spark.range(30_000).withColumns(
        {
            "conv_id": F.lit(1),
            "turn": F.col("id"),
            "role": F.lit("user"),
            "text": text_col,
        }
    )
    formatted_df = format_conversations(turns_df, ChatTemplate(codec))
    assert (
        formatted_df.count() > 20
        and get_max_partition_share(formatted_df.filter("size(ids) > 0")) < 0.3
    )


def test_turn_exceeding_part_size_is_not_split(table, codec):
    rows = [
        (1, n, "assistant", text) for n, text in enumerate(["a", LONG_TEXT * 20, "b"])
    ]
    formatted_df = format_conversations(
        table(SCHEMAS["conversations"], rows), ChatTemplate(codec)
    )
    (audit_row,) = audit_conversations(formatted_df, ChatTemplate(codec)).collect()
    assert formatted_df.count() == 2
    assert audit_row.loss_sha256 == sha256(f"a{LONG_TEXT * 20}b".encode()).hexdigest()


def test_handles_empty_input(table, codec):
    formatted_df = format_conversations(
        table(SCHEMAS["conversations"], []), ChatTemplate(codec)
    )
    assert audit_conversations(formatted_df, ChatTemplate(codec)).collect() == []

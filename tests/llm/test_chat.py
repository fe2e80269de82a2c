"""Tests for chat spans, escaping and templates that rewrite history. All turns are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from basketwise.llm.chat import (
    INSTRUCT,
    Template,
    Turn,
    audit_chats,
    format_chats,
    render_with_spans,
)
from tests.compare import rows

COLUMNS = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCT.controls, *"<>[]/\\s \n\0", "0", "INST]"])
).map("".join)
CHAT = [
    Turn("user", "user"),
    Turn("assistant", "<t>hm</t>yes"),
    Turn("user", ""),
    Turn("assistant", "no"),
]


def digests(turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_hash, loss_hash = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_hash, len(loss_text), loss_hash


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_control_token_injection(turns):
    escaped = [Turn(*map(INSTRUCT.escape, turn)) for turn in turns]
    assert not any(
        control in turn.text for turn in escaped for control in INSTRUCT.controls
    )
    text, spans, rewrites = render_with_spans(INSTRUCT.render, escaped)
    assert not rewrites
    assert [
        tuple(map(INSTRUCT.unescape, turn)) for turn in INSTRUCT.parse(text)
    ] == turns
    assert [text[start:end] for *_, start, end in spans] == [
        turn.text for turn in escaped
    ]
    assert "".join(text[start:end] for start, end, *_ in spans) == text


def test_spans_align_when_template_numbers_and_transforms_turns():
    def render(turns):
        return "log\n" + "".join(
            f"{n} {t.role}: {t.text.upper()}\n" for n, t in enumerate(turns)
        )

    text, spans, rewrites = render_with_spans(render, CHAT)
    assert not rewrites and spans[0] == (0, 17, 12, 16)
    assert [text[start:end] for *_, start, end in spans] == [
        turn.text.upper() for turn in CHAT
    ]


def test_detects_template_that_strips_earlier_reasoning(spark):
    def render(turns):
        history = [Turn(role, text.rpartition("</t>")[2]) for role, text in turns[:-1]]
        return "".join(f"<{role}>{text}|" for role, text in [*history, turns[-1]])

    df = spark.createDataFrame([(1, n, *turn) for n, turn in enumerate(CHAT)], COLUMNS)
    (chat,) = format_chats(df, Template(render)).collect()
    assert chat.rewrites_history
    assert [chat.text[t.text_start : t.text_end] for t in chat.turns if t.loss] == [
        "yes",
        "no",
    ]


def test_turns_dropped_by_template_have_no_span():
    text, spans, rewrites = render_with_spans(
        lambda turns: "/".join(t.text for t in turns[-2:]), CHAT
    )
    assert (text, rewrites) == ("/no", True)
    assert [span[2:] for span in spans] == [(None, None), (None, None), (0, 0), (1, 3)]


def test_edge_case_rows_round_trip_in_order(spark):
    long_text = "é😀</s>" * 50_000
    data = [
        (1, None, "user", "last"),
        (1, 1, "assistant", None),
        (1, -1, None, "first"),
    ]
    data += [(2, 0, "user", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    data += [(None, 0, "tool", "x"), (3, 0, "assistant", long_text)]
    df = spark.createDataFrame(data, COLUMNS).selectExpr(
        "*", "'clash' section", "'clash' turns"
    )
    assert [row[:5] for row in rows(audit_chats(format_chats(df)))] == [
        (None, *digests([("tool", "x")])),
        (1, *digests([("", "first"), ("assistant", ""), ("user", "last")])),
        (2, *digests([("assistant", "a"), ("assistant", "a"), ("user", "b")])),
        (3, *digests([("assistant", long_text)])),
    ]
    assert audit_chats(format_chats(df.limit(0))).isEmpty()


def test_splits_long_conversation_without_data_loss(spark):
    turn_ids = [*range(-30, 70), *[70] * 25, *[None] * 12]
    turns = [("assistant", f"{i:03d}") for i in range(len(turn_ids))]
    df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in zip(turn_ids, turns)][::-1], COLUMNS
    )
    formatted_df = format_chats(df, max_turns=10)
    assert max(len(row.turns) for row in formatted_df.collect()) == 10
    assert rows(audit_chats(formatted_df)) == [
        (1, *digests(turns), len(INSTRUCT.render(turns)), False)
    ]


def test_whole_flag_requires_all_turns_in_first_part(spark):
    turn_ids = {
        1: [0, 1, 2],
        2: [0, 3],
        3: [0, None],
        4: [-3, 0],
        5: [1] * 4,
        6: [7],
        None: [0, 9],
    }
    chats = {
        key: [("assistant", str(n)) for n in range(len(ids))]
        for key, ids in turn_ids.items()
    }
    data = [
        (key, n, *turn) for key in chats for n, turn in zip(turn_ids[key], chats[key])
    ]
    formatted_df = format_chats(spark.createDataFrame(data, COLUMNS), max_turns=3)
    assert rows(formatted_df.filter("whole").select("conv_id")) == [(1,)]
    audits = rows(audit_chats(formatted_df))
    assert len(audits) == len(chats)
    assert {row[0]: row[1:5] for row in audits} == {
        key: digests(chats[key]) for key in chats
    }

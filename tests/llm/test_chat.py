import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import chat_template
from shelfrank.llm.chat import choose_windows, format_conversations, audit_windows
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*chat_template.CONTROL_STRINGS, *"\\<>[]/s\n", "user"])
).map("".join)


def generate_turns() -> list[tuple]:
    """Generate synthetic conversation turns; conversation 3 is the long multi-turn case."""
    rng = random.Random(6)
    roles = ["user", "assistant"]
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>[INST] \\ 🦜 [/INST]"),
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, "who"),
        (2, 5, "assistant", None),
        (2, 9, "tool", ""),
    ]
    rows += [
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
        (4, 0, "system", "alone"),
    ]
    rows += [
        (3, -1, "system", "Be brief."),
        *(
            (3, 7 * n, roles[n % 2], generate_text(n, rng.randrange(9)))
            for n in range(90)
        ),
    ]
    return [
        *rows,
        (5, 0, "user", "Go on."),
        (5, 1, "assistant", generate_text(0, 30_000)),
        (5, 2, "user", "Thanks."),
    ]


def compute_digests(rows: list[tuple]) -> list[tuple]:
    results = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        results.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return results


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat_template.ROLE_DELIMITERS)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_text_and_roles_cannot_inject_control_strings(turns):
    formatted = chat_template.BOS_TOKEN + "".join(
        "".join(chat_template.render_turn(*turn)) for turn in turns
    )
    assert list(chat_template.parse_turns(formatted)) == turns
    assert not any(
        control_string in chat_template.escape(text)
        for _, text in turns
        for control_string in chat_template.CONTROL_STRINGS
    )


def test_windows_keep_system_turn_and_history_within_budget():
    windows = list(
        choose_windows([2, 3, 3, 2, 4, 20, 1, 1], 0, True, budget=10, history=2)
    )
    assert windows == [
        ([], range(0, 4)),
        ([0, 3], range(4, 5)),
        ([0], range(5, 6)),
        ([0], range(6, 8)),
    ]


@pytest.mark.parametrize("section_turns", [256, 8, 1])
def test_turns_round_trip_and_windows_fit_budget(spark, section_turns):
    rows = generate_turns()
    turns = with_clashing_columns(make_df(spark, SCHEMA, rows).repartition(3))
    windows = format_conversations(turns, budget=260, section_turns=section_turns)
    assert_same_rows(
        audit_windows(windows).drop("formatted_chars", "n_windows"),
        compute_digests(rows),
    )
    actual = windows.collect()
    assert [
        (row.conv_id, row.first_turn, row.n_turns)
        for row in actual
        if row.n_tokens > 260
    ] == [(5, 1, 1)]
    long_conversation = [row[2:] for row in rows if row[0] == 3]
    later_windows = [row for row in actual if row.conv_id == 3 and row.first_turn > 2]
    assert len(later_windows) > 5
    for window in later_windows:
        expected_turns = long_conversation[
            window.first_turn - 2 : window.first_turn + window.n_turns
        ]
        assert list(chat_template.parse_turns(window.text)) == [
            long_conversation[0],
            *expected_turns,
        ]


def test_empty_input_returns_no_windows(spark):
    assert audit_windows(format_conversations(make_df(spark, SCHEMA, []))).count() == 0

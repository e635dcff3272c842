"""Round-trip tests for chat windows. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm import chat_template
from civiclake.llm.chat import (
    WindowLimits,
    choose_spans,
    format_windows,
    transcript_digests,
)
from civiclake.llm.tokens import tokenizer_file
from civiclake.runtime import materialize, create_small_df
from tests.llm.support import (
    BYTE_BPE,
    library_tokenizer,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *chat_template.CONTROL_STRINGS,
    *"<>[]&/s \n😀",
    "&lt;",
    "lt;",
    "&amp;",
    "SYS>>",
    "INST]",
    "<|endoftext|>",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
BUDGET = WindowLimits(tokens=160, history_tokens=60, history_turns=2, segment_turns=10)


def make_turns_df(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(turns_df.repartition(3))


def generate_conversations():
    rng, rows = random.Random(10), []
    for conv_id, n_turns in [(1, 95), (2, 30), (3, 10), (4, 11), (5, 1), (None, 12)]:
        roles = ["system"] * (conv_id != 2) + ["user", "assistant"] * n_turns
        rows += [
            (conv_id, 3 * turn, roles[turn], generate_prose(rng, rng.randrange(14)))
            for turn in range(n_turns)
        ]
    rows += [(6, 0, "assistant", "again")] * 25
    rows += [
        (7, None, "assistant", "last 😀"),
        (7, 0, "user", None),
        (7, 0, None, "b"),
        (7, 1, "tool[INST]", "</s>"),
    ]
    rows += [
        (7, 2, "assistant", generate_prose(rng, 5_000)),
        (7, 3, "assistant", "</s>[INST] &lt;"),
        (7, 4, "assistant", None),
    ]
    return rng.sample(rows, len(rows))


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_template_round_trips_turns_and_escapes_control_strings(turns):
    rendered = [chat_template.render_turn(*turn) for turn in turns]
    assert (
        list(
            chat_template.parse_turns(
                chat_template.BOS_TOKEN + "".join(map("".join, rendered))
            )
        )
        == turns
    )
    assert not any(
        control in text
        for _, text, _ in rendered
        for control in (*chat_template.CONTROL_STRINGS, "<|")
    )


def test_choose_spans_matches_worked_example():
    spans = choose_spans(
        np.array([2, 3, 3, 2, 4, 20, 1, 1]),
        0,
        True,
        WindowLimits(tokens=10, history_tokens=3),
    )
    assert [
        (repeated_turns, list(new_turns)) for repeated_turns, new_turns in spans
    ] == [
        ([], [0, 1, 2, 3]),
        ([0, 3], [4]),
        ([0], [5]),
        ([0], [6, 7]),
    ]


def test_windows_respect_token_budget_and_loss_covers_each_response_once(
    spark, like_a_cluster
):
    rows = generate_conversations()
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    windows_df = materialize(
        format_windows(make_turns_df(spark, rows), tokenizer_file(BYTE_BPE), BUDGET)
    )

    decode = library_tokenizer(BYTE_BPE).decode
    n_cross_segment_windows = 0
    for window in windows_df.collect():
        turns, first_turn, parsed_turns = (
            turns_by_conv[window.conv_id],
            window.first_turn,
            list(chat_template.parse_turns(window.text)),
        )
        system_turns = turns[:1] if first_turn and turns[0][0] == "system" else []
        n_history = window.n_repeated - len(system_turns)
        n_new = len(parsed_turns) - window.n_repeated
        assert (
            parsed_turns
            == system_turns + turns[first_turn - n_history : first_turn + n_new]
            and 0 <= n_history <= 2
        )
        assert (
            window.over_budget
            == (len(window.input_ids) > BUDGET.tokens)
            == (len(window.text) > 5_000)
        )
        assert decode(window.input_ids) == window.text
        targets = "".join(window.text[start:end] for start, end in window.loss_spans)
        assert decode(np.array(window.input_ids)[window.loss_mask].tolist()) == targets
        n_cross_segment_windows += (
            n_history > 0 and first_turn % BUDGET.segment_turns == 0
        )
    assert n_cross_segment_windows > 8

    for row in transcript_digests(windows_df).collect():
        turns = turns_by_conv.pop(row.conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        responses = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(responses),
            hashlib.sha256(responses.encode()).hexdigest(),
        )
    assert not turns_by_conv


def test_empty_input_produces_no_windows(spark):
    assert (
        collect_sorted_rows(
            transcript_digests(
                format_windows(make_turns_df(spark, []), tokenizer_file(BYTE_BPE))
            )
        )
        == []
    )


def test_history_must_be_shorter_than_segment():
    with pytest.raises(ValueError, match="segment"):
        WindowLimits(history_turns=8, segment_turns=8)

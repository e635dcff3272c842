"""Test suffix automaton decontamination against a brute-force n-gram search."""

import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from civiclake.llm.suffix_automaton import ItemAutomaton
from civiclake.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from civiclake.runtime import create_small_df
from tests.llm.support import documents, edge_case_rows, generate_prose, readable_rows
from tests.support import get_physical_plan, collect_sorted_rows


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window_size):
    """Return the matched word positions and the IDs of the matching benchmark items."""
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        size = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return matched_positions, matched_ids


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def texts_strategy(alphabet, max_words):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=max_words).map(" ".join),
        min_size=1,
        max_size=6,
    )


@settings(max_examples=300, deadline=None)
@given(texts_strategy("abc", 9), texts_strategy("abcd", 30), st.integers(1, 5))
def test_automaton_finds_all_ngram_occurrences(items, docs, window_size):
    automaton = ItemAutomaton(
        [str(i) for i in range(len(items))], pa.array(items), window_size
    )
    actual = [(set(), set()) for _ in docs]
    for doc, spans, item_ids, _ in automaton.matches(
        TokenizedTexts(pa.array(docs), NOT_ALPHANUMERIC)
    ):
        actual[doc][0].update(
            position for start, end in spans for position in range(start, end)
        )
        actual[doc][1].update(item_ids)
    assert actual == [
        brute_force_matches(doc, enumerate(items), window_size) for doc in docs
    ]


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 800], ids=["one automaton", "several"]
)
def test_contamination_report_matches_brute_force_on_edge_cases(spark, automaton_bytes):
    rng = random.Random(7)
    passages = [generate_prose(rng, 30) for _ in range(11)]
    items = [
        *enumerate(passages),
        (2, passages[2]),
        (20, passages[3]),
        (None, "same ROW"),
        (21, None),
        (22, "?!"),
    ]
    quotes = (
        " ".join(rng.choice(passages).upper().split()[: rng.randint(11, 30)])
        for _ in range(60)
    )
    rows = [*edge_case_rows(), (99, " -- ".join(passages))]
    rows += enumerate(
        f"{generate_prose(rng, rng.randrange(700))} ({quote})" for quote in quotes
    )

    expected = []
    for doc_id, text in readable_rows(rows):
        (positions, item_ids), n_words = brute_force_matches(text, items, 13), len(
            split_words(text)
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                sorted(item_ids),
                bool(positions) and 20 * len(positions) >= n_words,
            )
        )
    config = ContaminationConfig(automaton_bytes=automaton_bytes)
    report_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), config
    )
    assert (
        collect_sorted_rows(
            report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_builds_automata_on_executors_and_scans_corpus_once(spark, monkeypatch):
    rng = random.Random(8)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, generate_prose(rng, 30)) for item_id in range(12)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("an automaton was built outside a task")
        original_init(*args)

    driver_pid = os.getpid()
    original_init = ItemAutomaton.__init__
    monkeypatch.setattr(ItemAutomaton, "__init__", init_on_executor_only)
    docs_df = documents(spark, items)
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    report_df = find_contamination(
        docs_df,
        make_benchmark_df(spark, items),
        ContaminationConfig(automaton_bytes=300),
    )
    assert sorted((row.doc_id, row.item_ids) for row in report_df.collect()) == [
        (n, [str(n)]) for n in range(12)
    ]
    assert rows_read.value == len(items)


def test_drops_contaminated_documents_and_removes_remaining_matched_spans(spark):
    rows = [
        (1, "Ü " * 38 + "secret, ANSWER"),
        (2, "Ü " * 38 + "Secret answer; end"),
        (3, "secret"),
        (4, None),
    ]
    docs_df = documents(spark, [(*row, -1) for row in rows], ", n_chars bigint")
    benchmark_df = make_benchmark_df(spark, [(1, "secret answer")])
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    expected = [(2, "Ü " * 38 + "\n; end", 82), (3, "secret", -1), (4, None, -1)]
    assert collect_sorted_rows(clean_df, "doc_id", "text", "n_chars") == expected
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == get_physical_plan(
        clean_df
    ).count("Generate")
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "spans", "longest_match"
    )[0] == (1, [(38, 40)], 2)


def test_empty_inputs_produce_no_matches(spark):
    assert collect_sorted_rows(
        find_contamination(
            documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [(0,)]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()

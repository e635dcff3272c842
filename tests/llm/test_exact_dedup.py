"""Test fingerprint-based exact deduplication against an in-memory grouping by text."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import exact_dedup, golomb
from tests.llm.support import documents, edge_case_rows, readable_rows
from tests.support import collect_sorted_rows

# A third of the documents share one text (a hot key); others differ only in case or whitespace, or form small groups.
TEXTS = (
    ["hot"] * 200 + ["Hot", "hot ", "é", "é"] + [f"text {i % 350}" for i in range(400)]
)
ROWS = [
    *edge_case_rows(),
    *enumerate(random.Random(3).sample(TEXTS, len(TEXTS))),
    (0, "a second text under one id"),
]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in readable_rows(ROWS):
        ids_by_text[text].append(doc_id)
    return ids_by_text


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_encoded_bits_per_fingerprint_stay_close_to_spare_bits():
    fingerprints = np.sort(
        np.random.default_rng(0).integers(2 ** (14 + 10), size=2**14)
    )
    assert 8 * len(golomb.encode(fingerprints)) / len(fingerprints) < 11.6


@pytest.mark.parametrize("spare_bits", [10, -7], ids=["few collisions", "all collide"])
def test_matches_only_byte_identical_texts_and_keeps_max_id(
    spark, like_a_cluster, monkeypatch, spare_bits
):
    monkeypatch.setattr(exact_dedup, "_SENDER_BYTES", 5_000)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups().items()
        for doc_id in ids
    ]
    assert collect_sorted_rows(
        exact_dedup.find_duplicates(documents(spark, ROWS), spare_bits)
    ) == sorted(expected)


def test_unique_texts_are_pruned_before_shuffle(spark):
    candidates_df = exact_dedup._find_duplicate_candidates(
        exact_dedup._compute_digests(documents(spark, ROWS)), spare_bits=20
    )
    assert collect_sorted_rows(candidates_df) == sorted(
        (doc_id,) for ids in groups().values() if len(ids) > 1 for doc_id in ids
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = exact_dedup.drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert readable_rows(deduped_df.collect()) == sorted(
        (max(ids), text) for text, ids in groups().items()
    )


def test_empty_input_has_no_duplicates(spark):
    assert exact_dedup.find_duplicates(documents(spark, [])).isEmpty()

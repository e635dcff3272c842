"""Test that packed sequences contain each token exactly once and their boundary records map back to the documents."""

import random

import pytest

from civiclake.llm import packing
from civiclake.llm.packing import pack, pieces
from civiclake.llm.tokens import tokenizer_file
from tests.llm.support import (
    WORD_BPE,
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_prose,
    readable_rows,
    unpack_token_ids,
)


@pytest.mark.parametrize(
    ("length", "extra_rows"),
    [(100, edge_case_rows()), (2048, [])],
    ids=["odd", "tiny partitions"],
)
def test_documents_round_trip_through_contiguous_sequences(
    spark, monkeypatch, length, extra_rows
):
    monkeypatch.setattr(packing, "_TOKENS_PER_RUN", 300)
    rng = random.Random(2)
    rows = [
        *extra_rows,
        *((doc_id, generate_prose(rng, rng.randrange(90))) for doc_id in range(40)),
    ]
    sequences_df = pack(
        documents(spark, rows, partitions=5),
        tokenizer_file(WORD_BPE),
        end_id=1,
        length=length,
    )

    sequence_rows = sorted(sequences_df.collect())
    assert [row.sequence_id for row in sequence_rows] == list(range(len(sequence_rows)))
    assert all(
        row.n_tokens == length == len(unpack_token_ids(row.ids))
        for row in sequence_rows[:-1]
    )

    rebuilt_docs, position = [], 0
    for piece in sorted(
        pieces(sequences_df).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    ):
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece.ids))
        position += piece.length
    tokenized_docs = [
        (doc_id, [*reference_token_ids(WORD_BPE, text), 1])
        for doc_id, text in readable_rows(rows)
    ]
    assert sorted(rebuilt_docs) == [
        (doc_id, len(ids), ids) for doc_id, ids in tokenized_docs
    ]


@pytest.mark.parametrize(
    ("n_docs", "expected"), [(0, []), (3, [[1, 1, 1, 9, 9, 9]]), (4, [[1, 1, 1, 1]])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_docs, expected):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(n_docs)])
    sequences_df = pack(docs_df, tokenizer_file(WORD_BPE), end_id=1, length=6, pad_id=9)
    assert [unpack_token_ids(row.ids) for row in sequences_df.collect()] == expected

"""Lossless round-trip tests for grammar compression and token shard storage."""

import random
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm.files import created_whole
from civiclake.llm.grammar import compress
from civiclake.llm.token_shards import read_shards, write_shards
from civiclake.llm.tokens import tokenizer_file
from tests.llm.support import (
    BYTE_BPE,
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_prose,
    readable_rows,
    unpack_token_ids,
)


def read_stored_shards(spark, shard_dir, *id_range):
    return sorted(
        (row.doc_id, row.start, unpack_token_ids(row.ids))
        for row in read_shards(spark, shard_dir, *id_range).collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=300),
    st.sampled_from([3, 70_000]),
    st.data(),
)
def test_any_range_expands_to_original_tokens(ids, vocabulary_size, data):
    grammar = compress(np.array(ids * 3), vocabulary_size, min_uses=2)
    start = data.draw(st.integers(0, 3 * len(ids)))
    stop = data.draw(st.integers(start, 3 * len(ids)))
    assert grammar.expand(start, stop).tolist() == (ids * 3)[start:stop]


def test_most_frequent_pair_becomes_first_rule_and_rules_nest():
    grammar = compress(
        np.array([1, 2, 0] + [1, 2, 3] * 3), vocabulary_size=4, min_uses=3
    )
    assert grammar.rules.tolist() == [[1, 2], [4, 3]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [4, 0, 5, 5, 5]


@pytest.mark.parametrize(
    "ids",
    [np.zeros(100_000, int), np.tile(np.arange(500), 200)],
    ids=["run", "passage"],
)
def test_repetitive_input_has_high_compression_ratio(ids):
    grammar = compress(ids, 500)
    assert len(grammar.sequence) < 20 and len(grammar.rules) < 520
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_compression_pass_ranks_only_candidate_pairs():
    ids = np.random.default_rng(0).zipf(1.3, 400_000) % 1_000
    with patch.object(np, "lexsort", wraps=np.lexsort) as lexsort_spy:
        grammar = compress(ids, 1_000)
    assert 256 <= len(lexsort_spy.call_args_list[0].args[0][0]) < 300
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_compression_stops_when_symbol_space_is_exhausted():
    ids = np.tile(np.arange(60_000), 6)
    grammar = compress(ids, 60_000)
    assert len(grammar.rules) == 2**16 - 60_000
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_shards_round_trip_in_id_order_and_support_range_reads(spark, tmp_path):
    rng = random.Random(1)
    shard_dir = str(tmp_path / "with space")
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, generate_prose(rng, rng.randrange(200)))
            for doc_id in rng.sample(range(999), 60)
        ),
    ]
    write_shards(
        documents(spark, rows),
        shard_dir,
        tokenizer_file(BYTE_BPE),
        end_id=0,
        shard_bytes=3_000,
    )

    tokenized_docs = [
        (doc_id, [*reference_token_ids(BYTE_BPE, text), 0])
        for doc_id, text in readable_rows(rows)
    ]
    offsets = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    expected = [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(tokenized_docs, offsets)
    ]
    assert read_stored_shards(spark, shard_dir) == expected
    assert (
        read_stored_shards(spark, shard_dir, expected[20][0], expected[22][0])
        == expected[20:23]
    )
    with pytest.raises(FileExistsError):
        write_shards(
            documents(spark, rows), shard_dir, tokenizer_file(BYTE_BPE), end_id=0
        )

    # Flip a bit in the last byte to simulate a corrupt shard.
    shard_path = next((tmp_path / "with space").glob("*.repair"))
    shard_path.write_bytes(
        shard_path.read_bytes()[:-1] + bytes([shard_path.read_bytes()[-1] ^ 1])
    )
    with pytest.raises(Exception, match="damaged"):
        read_stored_shards(spark, shard_dir)


def test_empty_input_produces_no_shards_and_incomplete_output_is_rejected(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path))
    write_shards(
        documents(spark, []), str(tmp_path), tokenizer_file(BYTE_BPE), end_id=0
    )
    assert read_stored_shards(spark, str(tmp_path)) == []


def test_atomic_write_cleans_up_on_failure_and_overwrites_on_retry(tmp_path):
    uri = (tmp_path / "part").as_uri()
    with pytest.raises(InterruptedError), created_whole(uri) as out:
        out.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())
    for content in (b"first", b"second"):
        with created_whole(uri) as out:
            out.write(content)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"second"]

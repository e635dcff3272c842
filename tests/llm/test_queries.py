"""Test the built-in corpus queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civiclake.llm import queries, queries_sql
from civiclake.llm.__main__ import main
from tests.llm.support import BYTE_BPE, reference_token_ids
from tests.support import (
    area_under_curve,
    assert_matches_sql,
    assert_same_table,
    collect_sorted_rows,
)

CASES = [
    (queries.exact_copies, queries_sql.EXACT_COPIES),
    (queries.near_copy_groups, queries_sql.NEAR_COPY_GROUPS),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_HITS),
    (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
]


def with_held_out_fold(data_dir, table_name, fold, n_folds):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in table["doc_id"].to_pylist()
    ]
    return table.append_column("held_out", pa.array(held_out))


def held_out_with_truth(result_df, ground_truth):
    joined_pdf = result_df.toPandas().merge(
        ground_truth.to_pandas(), on=["doc_id", "held_out"]
    )
    assert len(joined_pdf) == len(ground_truth) and joined_pdf.score.between(0, 1).all()
    return joined_pdf[joined_pdf.held_out]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_query_runs_from_cli(spark, sample_dir, tmp_path):
    main(["packed_sequences", "--data", sample_dir, "--out", str(tmp_path / "out")])
    pieces_pdf = pq.read_table(tmp_path / "out").to_pandas()
    assert set(pieces_pdf.doc_id) == set(
        pq.read_table(f"{sample_dir}/documents.parquet")["doc_id"].to_pylist()
    )
    assert set(pieces_pdf.groupby("sequence_id").length.sum().iloc[:-1]) == {2048}


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(
            [*reference_token_ids(BYTE_BPE, doc["text"] or ""), 0], "<u4"
        )
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        collect_sorted_rows(queries.grammar_compressed_tokens(spark, sample_dir))
        == expected
    )


def test_unigram_scores_match_sql_and_model_beats_baseline(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        connection.register(
            "folded_documents", with_held_out_fold(sample_dir, "documents", 2, 7)
        )
        assert_same_table(
            scores.drop_columns("score"),
            connection.sql(queries_sql.WORD_COUNT_SCORES).to_arrow_table(),
        )
    totals = scores.to_pandas().query("held_out").sum()
    assert (totals.score - totals.base_score) / totals.n_tokens > 0.2


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    held_out_pdf = held_out_with_truth(
        queries.document_languages(spark, sample_dir),
        with_held_out_fold(sample_dir, "documents", 1, 3),
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.95


def test_held_out_toxic_documents_score_higher(spark, sample_dir):
    held_out_pdf = held_out_with_truth(
        queries.toxicity_scores(spark, sample_dir),
        with_held_out_fold(sample_dir, "labels", 1, 3),
    )
    assert area_under_curve(held_out_pdf.score, held_out_pdf.toxic) > 0.85
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.94

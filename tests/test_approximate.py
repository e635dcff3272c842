"""Tests for clustering and approximate nearest-neighbour search against brute-force NumPy results."""

import itertools
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from civiclake.queries import search
from civiclake.search.arrays import to_list_array, to_matrix
from civiclake.search.evaluation import get_logged_questions
from civiclake.sources.inputs import read_table
from tests.support import run_concurrently

QUERIES = (search.ann_search, search.similar_events, search.cluster_chunks)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, odd_dir, empty_dir):
    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow().to_pandas()

    cases = itertools.product(QUERIES, [sample_dir, odd_dir, empty_dir])
    futures = run_concurrently({case: partial(run_query, *case) for case in cases})
    return lambda query, data_dir: futures[query, data_dir].result()


def get_nonzero_embeddings(embeddings_df, *key_columns):
    """Return the non-zero embeddings as a pandas DataFrame indexed by `key_columns`."""
    table = embeddings_df.select(*key_columns, "embedding").toArrow()
    vectors = pd.DataFrame(
        to_matrix(table["embedding"]),
        table.select(key_columns).to_pandas().set_index(list(key_columns)).index,
    )
    return vectors[vectors.any(axis=1)]


def create_embeddings_df(spark, matrix):
    row_numbers = np.arange(len(matrix))
    return spark.createDataFrame(
        pa.table(
            {
                "row_no": row_numbers,
                "pos": np.zeros_like(row_numbers),
                "embedding": to_list_array(matrix),
            }
        )
    )


def assert_nearest_neighbours(
    hits, exact_scores, query_indices, neighbour_indices, k=6
):
    """Assert that each query has `k` distinct, correctly scored and ranked hits, and that recall@k is at least 0.9.

    `exact_scores` is the full similarity matrix. `query_indices` and `neighbour_indices` give each hit's row and
    column in it.
    """
    assert (query_indices >= 0).all() and (neighbour_indices >= 0).all()
    assert (
        len(set(zip(query_indices, neighbour_indices)))
        == len(hits)
        == k * len(exact_scores)
    )
    np.testing.assert_allclose(
        hits.similarity, exact_scores[query_indices, neighbour_indices], atol=1e-5
    )
    sorted_hits = hits.iloc[np.lexsort([hits["rank"], query_indices])]
    assert (sorted_hits["rank"].to_numpy().reshape(-1, k) == np.arange(1, k + 1)).all()
    assert (np.diff(sorted_hits.similarity.to_numpy().reshape(-1, k)) <= 0).all()
    kth_best = np.partition(exact_scores, -k, axis=1)[:, -k]
    assert (
        np.mean(
            exact_scores[query_indices, neighbour_indices]
            >= kth_best[query_indices] - 1e-5
        )
        >= 0.9
    )


def assert_self_join_neighbours(hits, vectors, k=6):
    exact_scores = vectors.values @ vectors.values.T
    np.fill_diagonal(exact_scores, -2)
    assert_nearest_neighbours(
        hits,
        exact_scores,
        vectors.index.get_indexer(hits.row_no),
        vectors.index.get_indexer(hits.neighbour_row_no),
        k,
    )


def test_ann_search_returns_nearest_chunks_for_logged_questions(
    spark, result_of, data_dir
):
    chunks = get_nonzero_embeddings(
        search.embed_chunks(spark, data_dir), "row_no", "pos"
    )
    logged_questions_df = get_logged_questions(
        read_table(spark, data_dir, "question_log")
    )
    questions = get_nonzero_embeddings(
        search.word_vectors(spark, data_dir).embed(logged_questions_df, "question"),
        "question_id",
    )
    hits = result_of(search.ann_search, data_dir)
    chunk_indices = chunks.index.get_indexer(list(zip(hits.row_no, hits.pos)))
    assert_nearest_neighbours(
        hits,
        questions.values @ chunks.values.T,
        questions.index.get_indexer(hits.log_id),
        chunk_indices,
    )


def test_similar_events_returns_nearest_neighbours(spark, result_of, data_dir):
    embeddings_df = search.word_vectors(spark, data_dir).embed(
        search.render_documents(spark, data_dir), "text"
    )
    assert_self_join_neighbours(
        result_of(search.similar_events, data_dir),
        get_nonzero_embeddings(embeddings_df, "row_no"),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_corpus_returns_no_rows(result_of, empty_dir, query):
    assert result_of(query, empty_dir).empty


def test_clustering_converges(spark, result_of, data_dir):
    vectors = get_nonzero_embeddings(
        search.embed_chunks(spark, data_dir), "row_no", "pos"
    )
    assignments = result_of(search.cluster_chunks, data_dir).set_index(
        ["row_no", "pos"]
    )
    assert sorted(assignments.index) == sorted(vectors.index)
    assignments = assignments.loc[vectors.index]

    def compute_squared_distances(cluster_ids):
        return np.square(vectors - vectors.groupby(cluster_ids).transform("mean")).sum(
            axis=1
        )

    np.testing.assert_allclose(
        assignments.squared_distance,
        compute_squared_distances(assignments.cell.values),
        atol=1e-5,
    )
    centroids = vectors.groupby(assignments.cell.values).mean().values
    nearest_clusters = (
        np.square(centroids).sum(axis=1) - 2 * vectors.values @ centroids.T
    ).argmin(axis=1)
    assert (
        compute_squared_distances(nearest_clusters).sum()
        >= 0.99 * assignments.squared_distance.sum()
    )
    assert set(assignments.cell) <= set(range(64)) and assignments.cell.nunique() >= 60
    assert len(vectors.assign(cell=assignments.cell).drop_duplicates()) == len(
        vectors.drop_duplicates()
    )

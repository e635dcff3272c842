"""Train corpus-specific word vectors, for use when a general-purpose model gives poor retrieval quality.

Implements latent semantic analysis by subspace iteration (Halko, Martinsson and Tropp, 2011). Starting from random
vectors, each iteration computes document embeddings from word vectors and then word vectors from document embeddings,
so co-occurring words end up with similar vectors. The vectors stay in a DataFrame throughout.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import words
from civiclake.runtime import materialize
from civiclake.search.arrays import (
    sum_rows_by_group,
    sum_vectors,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from civiclake.search.embedding import EMBEDDING_TYPE, WordVectorEmbedder


def train(
    documents: DataFrame,
    dimensions: int = 64,
    min_documents: int = 2,
    num_iterations: int = 3,
) -> DataFrame:
    """Return ``token``, ``document_count`` and ``weights`` for each word in at least `min_documents` documents."""
    tokenized_df = materialize(
        documents.select(F.array_distinct(words("text")).alias("words"))
    )
    vocabulary_df = materialize(
        tokenized_df.select(F.explode("words").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("document_count"))
        .filter(F.col("document_count") >= min_documents)
        .withColumn("idf", F.log((tokenized_df.count() + 1) / F.col("document_count")))
    )
    dim_indices = F.sequence(F.lit(1), F.lit(dimensions))
    initial_weights = F.transform(
        dim_indices, lambda dim: F.xxhash64("token", dim) / 2.0**63 * F.col("idf")
    )
    model_df = vocabulary_df.withColumn("weights", initial_weights.cast(EMBEDDING_TYPE))
    for remaining in reversed(range(num_iterations)):
        embedded_df = WordVectorEmbedder(model_df).embed_words(tokenized_df, "words")
        partial_sums_df = embedded_df.mapInArrow(
            _sum_embeddings_per_word, "token string, vector array<double>"
        )
        context_sums_df = materialize(
            sum_vectors(partial_sums_df, ["token"], dimensions).join(
                vocabulary_df, "token"
            )
        )
        model_df = _decorrelate(context_sums_df, dimensions, final=remaining == 0)
    return model_df.select("token", "document_count", "weights")


def _sum_embeddings_per_word(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document embeddings by word within each batch, so a frequent word is shuffled once per batch."""
    for batch in batches:
        encoded_words = batch["words"].flatten().dictionary_encode()
        doc_indices = pc.list_parent_indices(batch["words"]).to_numpy()
        sums = sum_rows_by_group(
            to_matrix(batch["embedding"]),
            doc_indices,
            encoded_words.indices.to_numpy(),
            len(encoded_words.dictionary),
        )
        yield pa.record_batch(
            {
                "token": encoded_words.dictionary,
                "vector": to_list_array(sums, np.float64),
            }
        )


def _decorrelate(context_sums_df: DataFrame, dimensions: int, final: bool) -> DataFrame:
    """Whiten the per-word sums into ``weights`` so the dimensions don't all converge to the dominant eigenvector.

    Between iterations, vectors are scaled by IDF squared, once for each side of the matrix product. In the final
    iteration, they are L2-normalized and scaled by the square root of IDF, so rarer words have larger norms.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weighted = to_matrix(batch["vector"]) * batch["idf"].to_numpy()[:, None]
            gram_rows = to_list_array(weighted.T @ weighted, np.float64)
            yield pa.record_batch({"axis": np.arange(dimensions), "vector": gram_rows})

    partial_gram_df = context_sums_df.select("vector", "idf").mapInArrow(
        compute_partial_gram, "axis long, vector array<double>"
    )
    gram = sum_vectors(partial_gram_df, ["axis"], dimensions).toArrow().sort_by("axis")
    eigenvalues, eigenvectors = np.linalg.eigh(to_matrix(gram["vector"]))
    nonzero_mask = eigenvalues > eigenvalues.max(initial=0) * 1e-10
    whitening_matrix = (
        eigenvectors * nonzero_mask / np.sqrt(np.where(nonzero_mask, eigenvalues, 1))
    )

    @F.arrow_udf(EMBEDDING_TYPE)
    def compute_weights(sums: pa.Array, idf: pa.Array) -> pa.Array:
        whitened = to_matrix(sums) @ whitening_matrix
        idf_weights = idf.to_numpy()[:, None]
        return to_list_array(
            normalize_rows(whitened) * np.sqrt(idf_weights)
            if final
            else whitened * np.square(idf_weights)
        )

    return context_sums_df.withColumn("weights", compute_weights("vector", "idf"))

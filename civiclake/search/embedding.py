"""Text embedding models. Each adds an ``embedding`` column containing a unit vector or an all-zero vector."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from civiclake.functions.text import digest, null_to_empty, words
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize
from civiclake.search.arrays import (
    sum_rows_by_group,
    to_contiguous_array,
    sum_vectors,
    to_list_array,
    to_matrix,
    normalize_rows,
)

EMBEDDING_TYPE = ArrayType(FloatType())

# Disable Parquet dictionary encoding because embedding values rarely repeat.
VECTOR_FILE_OPTIONS = {"parquet.enable.dictionary#embedding.list.element": "false"}

MAX_BROADCAST_MODEL_BYTES = 128 * 1024 * 1024

_DEFAULT_DIMENSIONS = 64


class Embedder(Protocol):
    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return `df` with an ``embedding`` column computed from `text_col`."""


class WordVectorEmbedder:
    """Embeds text as the normalized sum of its word vectors, read from a table of ``token`` and ``weights``.

    The model size is computed up front. A small model is broadcast to avoid a shuffle; a larger one is
    joined to the tokens instead.
    """

    def __init__(
        self, model: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_MODEL_BYTES
    ):
        self._model = model.select("token", "weights")
        vector_size = F.size("weights")
        model_bytes, max_dimensions = self._model.agg(
            F.sum(F.octet_length("token") + 4 * vector_size), F.max(vector_size)
        ).first()
        self.dimensions = max_dimensions or _DEFAULT_DIMENSIONS
        self._shared = None
        if (model_bytes or 0) <= max_broadcast_bytes:
            table = self._model.toArrow()
            weights = to_matrix(table["weights"], np.float32).reshape(
                -1, self.dimensions
            )
            self._shared = model.sparkSession.sparkContext.broadcast(
                (to_contiguous_array(table["token"]), weights)
            )

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        return self.embed_words(
            df.withColumn("_words", words(text_col)), "_words"
        ).drop("_words")

    def embed_words(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Like `embed`, but for text that is already tokenized."""
        if self._shared is None:
            return self._embed_by_join(df, tokens_col)
        broadcast_model = self._shared

        @F.arrow_udf(EMBEDDING_TYPE)
        def embed_tokens(token_lists: pa.Array) -> pa.Array:
            vocabulary, weights = broadcast_model.value
            token_ids = pc.index_in(token_lists.flatten(), vocabulary)
            text_indices = pc.list_parent_indices(token_lists).filter(
                token_ids.is_valid()
            )
            encoded_ids = token_ids.drop_null().dictionary_encode()
            sums = sum_rows_by_group(
                weights[encoded_ids.dictionary.to_numpy()],
                encoded_ids.indices.to_numpy(),
                text_indices.to_numpy(),
                len(token_lists),
            )
            return to_list_array(normalize_rows(sums))

        return df.withColumn("embedding", embed_tokens(tokens_col))

    def _embed_by_join(self, df: DataFrame, tokens_col: str) -> DataFrame:
        df = materialize(
            df.withColumn("_digest", digest(F.array_join(tokens_col, " ")))
        )
        occurrences = materialize(
            df.dropDuplicates(["_digest"]).select(
                "_digest", F.explode(tokens_col).alias("token")
            )
        )
        token_vectors = join_lookup(
            occurrences, self._model.withColumnRenamed("weights", "vector"), ["token"]
        )
        with_sums = join_lookup(
            df,
            sum_vectors(token_vectors, ["_digest"], self.dimensions),
            ["_digest"],
            "left",
        )

        @F.arrow_udf(EMBEDDING_TYPE)
        def normalize_vectors(sums: pa.Array) -> pa.Array:
            return to_list_array(normalize_rows(to_matrix(sums)))

        vector_sum = F.coalesce("vector", F.array_repeat(F.lit(0.0), self.dimensions))
        return with_sums.withColumn("embedding", normalize_vectors(vector_sum)).drop(
            "_digest", "vector"
        )


@dataclass(frozen=True)
class HashingEmbedder:
    """Feature hashing (Weinberger et al., 2009). Needs no weights; captures word overlap but not semantic similarity."""

    dimensions: int = 384

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        dimensions = self.dimensions

        @F.arrow_udf(EMBEDDING_TYPE)
        def embed_hashes(hash_lists: pa.Array) -> pa.Array:
            hashes = hash_lists.flatten().to_numpy()
            bucket_indices = (
                pc.list_parent_indices(hash_lists).to_numpy() * dimensions
                + hashes % dimensions
            )
            signed_counts = np.bincount(
                bucket_indices, np.sign(hashes), len(hash_lists) * dimensions
            )
            return to_list_array(normalize_rows(signed_counts.reshape(-1, dimensions)))

        return df.withColumn(
            "embedding",
            embed_hashes(F.transform(words(text_col), lambda word: F.xxhash64(word))),
        )


@dataclass(frozen=True)
class BatchEmbedder:
    """Runs batch inference with any Python model on the executors.

    `load` is called once per Python worker and returns a function that maps an array of texts to a matrix of vectors.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 256

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        load_model = self.load

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            encode = load_model()
            return lambda texts: normalize_rows(
                np.asarray(encode(texts), dtype=np.float32)
            )

        predict = predict_batch_udf(
            make_predict_fn, return_type=EMBEDDING_TYPE, batch_size=self.batch_size
        )
        return df.withColumn("embedding", predict(null_to_empty(text_col)))

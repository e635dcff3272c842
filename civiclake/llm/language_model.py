"""Scores documents by their probability under a word-level recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace with A to Z lowercased, and each document ends with an end-of-sequence (EOS) token.
The most frequent words have dedicated network symbols. Every other word is predicted in two steps: the network predicts
its bucket (a hash of its first two bytes), and its probability within the bucket comes from add-one smoothed training
counts. Unseen words get one pseudo-count per bucket. Counts are exact and training uses every token, at any corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import batches as flat
from civiclake.llm.corpus import select_texts
from civiclake.llm.model_files import load_arrays, save_arrays
from civiclake.llm.word_network import WordNetwork
from civiclake.llm.words import WHITESPACE, TokenizedTexts
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize

# The word count table represents EOS as the empty word.
_EOS_TOKEN = b""

_CHUNK_BYTES = 5 << 20
_CHUNKS_PER_SCORING_BATCH = 6
_COUNT_CHUNK_BYTES = 12 << 20
_MAX_BROADCAST_WORD_BYTES = 64
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, other_words array<binary>, score double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training settings. The network has `classes` * `class_size` symbols, `buckets` of them for rare words.

    Backpropagation is truncated to `window` tokens. Training runs one epoch, split into `stages` of doubling size: in
    each stage, every task trains a replica on its partition, and the replicas' weights are averaged. The counts of at
    most `broadcast_words` frequent words are broadcast to the tasks; all other counts are looked up with a join.
    """

    units: int = 16
    classes: int = 64
    class_size: int = 64
    buckets: int = 256
    window: int = 16
    learning_rate: float = 0.01
    stages: int = 4
    broadcast_words: int = 400_000
    seed: int = 0


@dataclass
class Vocabulary:
    """Frequent `words`, sorted by `counts` descending. The first ``len(word_symbols)`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    documents: int
    end: int
    word_symbols: np.ndarray
    bucket_symbols: np.ndarray
    bucket_shares: np.ndarray

    def symbols(
        self, words: TokenizedTexts, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map word ranks (-1 if out of vocabulary) to (symbols including EOS, bucketed word indices, their buckets)."""
        bucketed_indices = np.flatnonzero(
            (ranks < 0) | (ranks >= len(self.word_symbols))
        )
        buckets = _hash_to_buckets(words, len(self.bucket_symbols), bucketed_indices)
        symbols = np.append(self.word_symbols, np.int32(0)).take(ranks, mode="clip")
        symbols[bucketed_indices] = self.bucket_symbols.take(buckets)
        return np.insert(symbols, words.bounds[1:], self.end), bucketed_indices, buckets


@dataclass
class LanguageModel:
    """A trained model. `other_counts` (``word``, ``count``) holds the out-of-vocabulary training words."""

    network: WordNetwork
    vocabulary: Vocabulary
    other_counts: DataFrame
    tokens: int
    distinct_tokens: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.other_counts.write.parquet(f"{path}/other_counts")
        words, word_offsets = flat.flatten_bytes(self.vocabulary.words)
        extra_arrays = {
            "words": words,
            "word_bounds": word_offsets,
            "totals": [self.tokens, self.distinct_tokens],
        }
        save_arrays(
            spark,
            f"{path}/arrays",
            vars(self.vocabulary) | self.network.weights | extra_arrays,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, f"{path}/arrays")
        arrays |= {name: int(arrays[name]) for name in ("documents", "end")}
        arrays["words"] = flat.to_binary_array(
            arrays["words"], arrays.pop("word_bounds")
        )
        vocabulary = Vocabulary(
            *(arrays.pop(field.name) for field in fields(Vocabulary))
        )
        totals = arrays.pop("totals")
        other_counts = spark.read.parquet(f"{path}/other_counts")
        return cls(
            WordNetwork(arrays, vocabulary.end),
            vocabulary,
            other_counts,
            *totals.tolist(),
        )


def train(
    docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count words and train the network on all of `docs`. Empty input gives a uniform distribution over the buckets."""
    texts = select_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    prefix_counts = counts.groupBy(F.substring("word", 1, 2).alias("start"))
    prefix_counts = prefix_counts.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words")
    ).toArrow()
    frequent_counts, other_counts = _split_by_frequency(
        counts, settings.broadcast_words
    )
    vocabulary, symbol_counts = _vocabulary(frequent_counts, prefix_counts, settings)

    network = WordNetwork.untrained(
        symbol_counts, vocabulary.end, settings.units, settings.seed
    )
    doc_bucket = F.pmod(
        F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(2**settings.stages - 1)
    )
    for start, stop in pairwise(2**stage - 1 for stage in range(settings.stages + 1)):
        stage_texts = texts.filter((doc_bucket >= start) & (doc_bucket < stop)).select(
            "text"
        )
        replicas = stage_texts.mapInArrow(
            partial(_train_partition, network, vocabulary, settings),
            flat.VECTOR_SLICE_SCHEMA,
        )
        weighted_sum = flat.sum_vectors(replicas, len(network.as_vector()) + 1)
        if weighted_sum[-1]:
            network = network.with_vector(weighted_sum[:-1] / weighted_sum[-1])
    tokens, distinct_tokens = (
        pc.sum(prefix_counts[name], min_count=0).as_py() for name in ("tokens", "words")
    )
    return LanguageModel(network, vocabulary, other_counts, tokens, distinct_tokens)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each row.

    ``score`` comes from the model, with its hidden state carried through the whole document. ``base_score`` is an
    add-one smoothed unigram baseline. An empty or null text is scored as EOS alone. See `corpus` for other edge cases.
    """
    scored = select_texts(docs).mapInArrow(
        partial(_score, model.network, model.vocabulary), _SCORE_SCHEMA
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    oov_matches = join_lookup(
        scored.select("row", F.explode("other_words").alias("word")),
        model.other_counts,
        ["word"],
    )
    oov_totals = oov_matches.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("more")
    )
    oov_log_counts = F.coalesce("more", F.lit(0.0))
    log_total = float(np.log10(model.tokens + model.distinct_tokens + 1))
    return scored.join(oov_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + oov_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + oov_log_counts).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lexicon = flat.Lexicon()
    counts = np.zeros(0, np.int64)
    for chunk in flat.rebatch_by_bytes(batches, limit=_CHUNK_BYTES):
        tokens = pa.concat_arrays(
            [
                TokenizedTexts(chunk["text"], WHITESPACE).spellings(),
                pa.repeat(_EOS_TOKEN, len(chunk)),
            ]
        )
        token_ids = lexicon.number(tokens)
        previous_counts = counts
        counts = np.bincount(token_ids, minlength=len(lexicon.entries))
        counts[: len(previous_counts)] += previous_counts
        if lexicon.entries.nbytes > _COUNT_CHUNK_BYTES:
            yield pa.record_batch({"word": lexicon.entries, "count": counts})
            lexicon, counts = flat.Lexicon(), counts[:0]
    yield pa.record_batch({"word": lexicon.entries, "count": counts})


def _split_by_frequency(counts: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Collect EOS and the top frequency bins that fit whole within `limit` words; return the rest as a DataFrame."""
    frequency_bin = F.when(
        F.length("word") <= _MAX_BROADCAST_WORD_BYTES, F.floor(F.log2("count") * 8)
    ).otherwise(-1)
    histogram = sorted(counts.groupBy(frequency_bin).count().collect(), reverse=True)
    running_totals = np.cumsum([n_words for _, n_words in histogram])
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if bin_id >= 0 and total <= limit
    ]
    is_frequent = frequency_bin.isin(selected_bins) | (F.col("word") == _EOS_TOKEN)
    return counts.filter(is_frequent).toArrow(), counts.filter(~is_frequent)


def _hash_to_buckets(
    words: TokenizedTexts, n_buckets: int, indices=slice(None)
) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts[indices]
    second_bytes = data.take(starts + 1, mode="clip") * (
        words.ends[indices] - starts > 1
    )
    return (data.take(starts).astype(np.intp) * 31 + second_bytes) % n_buckets


def _vocabulary(
    frequent_counts: pa.Table, prefix_counts: pa.Table, settings: LanguageModelConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the training count of each symbol, indexed by (class, member)."""
    n_docs = sum(
        frequent_counts.filter(pc.field("word") == _EOS_TOKEN)["count"].to_pylist()
    )
    frequent_counts = frequent_counts.filter(pc.field("word") != _EOS_TOKEN).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = frequent_counts["word"].combine_chunks()
    counts = frequent_counts["count"].to_numpy()
    n_symbols = settings.classes * settings.class_size
    top_k = min(len(words), n_symbols - settings.buckets - 1)

    def sum_by_bucket(keys: pa.Array, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            _hash_to_buckets(TokenizedTexts(keys, WHITESPACE), settings.buckets),
            values,
            settings.buckets,
        )

    prefix_counts = prefix_counts.filter(pc.field("start") != _EOS_TOKEN)
    prefixes = prefix_counts["start"].combine_chunks()
    bucket_tokens = sum_by_bucket(
        prefixes, prefix_counts["tokens"].to_numpy()
    ) - sum_by_bucket(words[:top_k], counts[:top_k])
    bucket_words = sum_by_bucket(
        prefixes, prefix_counts["words"].to_numpy()
    ) - sum_by_bucket(words[:top_k], np.ones(top_k))

    occurrences = np.concatenate([[n_docs + 1], counts[:top_k], bucket_tokens + 1])
    symbols = np.argsort(np.argsort(-occurrences, kind="stable")).astype(np.int32)
    symbol_counts = np.zeros(n_symbols)
    symbol_counts[symbols] = occurrences
    eos_symbol = int(symbols[0])
    word_symbols = symbols[1 : top_k + 1]
    bucket_symbols = symbols[top_k + 1 :]
    smoothed_totals = bucket_tokens + bucket_words + 1
    vocabulary = Vocabulary(
        words, counts, n_docs, eos_symbol, word_symbols, bucket_symbols, smoothed_totals
    )
    return vocabulary, symbol_counts.reshape(settings.classes, settings.class_size)


def _lookup_ranks(tokens: pa.Array, known_words: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, known_words).fill_null(-1).to_numpy()


def _train_partition(
    network: WordNetwork,
    vocabulary: Vocabulary,
    settings: LanguageModelConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its weights scaled by the token count, with that count appended."""

    def encode_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(chunk["text"], WHITESPACE)
        return vocabulary.symbols(
            words,
            _lookup_ranks(
                words.spellings(), vocabulary.words[: len(vocabulary.word_symbols)]
            ),
        )[0]

    replica = network.with_vector(network.as_vector())
    if n_tokens := replica.learn(
        map(encode_chunk, flat.rebatch_by_bytes(batches)),
        settings.window,
        settings.learning_rate,
    ):
        yield flat.to_vector_slices(np.append(replica.as_vector(), 1) * n_tokens)


def _score(
    network: WordNetwork, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score several chunks at a time, so that their long documents are batched into the same recurrent steps."""
    encoded_chunks = (
        _encode_documents(vocabulary, chunk)
        for chunk in flat.rebatch_by_bytes(batches, limit=_CHUNK_BYTES)
    )
    for group in batched(encoded_chunks, _CHUNKS_PER_SCORING_BATCH):
        rows, symbols = pa.concat_batches([rows for rows, _ in group]), np.concatenate(
            [ids for _, ids in group]
        )
        log_likelihoods = network.log10_likelihoods(
            symbols, flat.sizes_to_offsets(rows["n_tokens"].to_numpy())
        )
        yield rows.drop_columns("in_buckets").append_column(
            "score", pc.add(rows["in_buckets"], log_likelihoods)
        )


def _encode_documents(
    vocabulary: Vocabulary, chunk: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return per-document count statistics and symbols, treating out-of-vocabulary ``other_words`` as unseen."""
    words = TokenizedTexts(chunk["text"], WHITESPACE)
    tokens = words.spellings()
    doc_indices = flat.parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    ranks = _lookup_ranks(tokens, vocabulary.words)
    symbols, bucketed_indices, buckets = vocabulary.symbols(words, ranks)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0).take(ranks)
    in_bucket_log_probs = (
        log_counts[bucketed_indices] - np.log10(vocabulary.bucket_shares)[buckets]
    )
    oov_indices = np.flatnonzero(ranks < 0)
    oov_offsets = np.searchsorted(oov_indices, words.bounds)
    columns = {
        "doc_id": chunk["doc_id"].to_numpy().copy(),
        "n_tokens": n_words + 1,
        "n_known": n_words - np.diff(oov_offsets) + (vocabulary.documents > 0),
        "log_counts": np.bincount(doc_indices, log_counts, len(chunk))
        + np.log10(vocabulary.documents + 1),
        "other_words": flat.to_list_array(tokens.take(oov_indices), oov_offsets),
        "in_buckets": np.bincount(
            doc_indices[bucketed_indices], in_bucket_log_probs, len(chunk)
        ),
    }
    return pa.record_batch(columns), symbols

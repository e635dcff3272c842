"""Train a sentence-level toxicity classifier from document labels, then score documents and locate toxic sentences.

Each document is a bag of sentences combined with a noisy-or, so a single toxic sentence is not diluted by a long text.
A sentence's features are its words and their stems. Spark counts features by label for feature selection, and the model
is fitted on the training documents reduced to the selected features. Duplicates add no information about a text's
words, so each group of exact or near duplicates contributes one example per distinct label.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civiclake.llm import jaccard_join, noisy_or
from civiclake.llm.batches import (
    sizes_to_offsets,
    find_sorted,
    rebatch_by_bytes,
    to_list_array,
    parent_indices,
)
from civiclake.llm.corpus import (
    broadcast_if_small,
    drop_null_ids,
    sample_per_label,
    select_texts,
    text_or_empty,
)
from civiclake.llm.model_files import load_arrays, save_arrays
from civiclake.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from civiclake.runtime import materialize, scratch_scope

_STEM_BYTES = (4, 5, 6, 7)
_IS_SENTENCE_END = bytes(byte in b".!?\n" for byte in range(256))
_FILTER_BITS = 18
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "sentences": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
        ),
    }
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. The sample is capped at `max_documents` labelled documents (half per label) and
    `max_text_bytes` of text in total. Every feature associated with toxicity in the sample is considered.
    """

    max_documents: int = 20_000
    max_text_bytes: int = 128 << 20
    updates: int = 200


@dataclass
class ToxicityModel:
    """Fitted model parameters. `features` holds the sorted feature hashes, and `weights` is aligned with it."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = load_arrays(spark, path)
        return cls(
            arrays["features"],
            arrays["weights"],
            float(arrays["bias"]),
            float(arrays["leak"]),
        )


class Sentences:
    """Sentence segmentation of a batch of texts.

    A sentence contains at least one word and ends at a full stop, exclamation mark, question mark or line feed.
    `word_bounds` holds the word offsets of the sentences, and `bounds` holds the sentence offsets of the texts.
    """

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        terminator_positions = np.flatnonzero(
            np.frombuffer(self.words.data.translate(_IS_SENTENCE_END), bool)
        )
        is_sentence_start = np.zeros(len(self.words) + 1, bool)
        is_sentence_start[np.searchsorted(self.words.starts, terminator_positions)] = (
            is_sentence_start[self.words.bounds]
        ) = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sentence indices, feature hashes), first for whole words and then for each stem length."""
        sentence_idx = parent_indices(self.word_bounds)
        word_lengths = self.words.ends - self.words.starts
        yield sentence_idx, ~self.words.hashes().view(np.int64)
        for stem_bytes in _STEM_BYTES:
            eligible_idx = np.flatnonzero(word_lengths >= stem_bytes)
            yield sentence_idx.take(eligible_idx), self.words.hashes(stem_bytes).view(
                np.int64
            ).take(eligible_idx)

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of a feature in the sorted `vocabulary`."""
        mask = (1 << _FILTER_BITS) - 1
        prefilter = np.zeros(mask + 1, bool)
        prefilter[vocabulary & mask] = True
        matched_sentences, matched_features = [], []
        for sentence_idx, hashes in self.features():
            candidates = np.flatnonzero(prefilter.take(hashes & mask))
            is_match, feature_idx = find_sorted(vocabulary, hashes[candidates])
            matched_sentences.append(sentence_idx[candidates[is_match]])
            matched_features.append(feature_idx[is_match])
        return np.concatenate(matched_sentences), np.concatenate(matched_features)

    def character_ranges(
        self, sentence_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span of each given sentence, from first to last word, as code point offsets within its text."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.words.text_bounds[
            np.searchsorted(self.bounds, sentence_idx, "right") - 1
        ]
        starts, ends = (
            self.words.starts[self.word_bounds[sentence_idx]],
            self.words.ends[self.word_bounds[sentence_idx + 1] - 1],
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (text_starts, starts, ends)
        )
        return starts - text_starts, ends - text_starts


def train(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model on the documents that have a row in `labels` (``doc_id``, ``toxic``).

    Null labels are ignored, and a document with multiple labels is toxic if any of them is. Exact and near duplicates
    with the same label count once. Unless both classes are present, the model predicts nothing as toxic.
    """
    with scratch_scope():
        examples_df = _sample_training_examples(docs, labels, config)
        features, llr_scores = _select_features(examples_df)
        schema = "draw bigint, label boolean, weight double, size bigint, sentences array<int>, features array<int>"
        bags = (
            examples_df.mapInArrow(partial(_build_bags, features), schema)
            .toArrow()
            .sort_by("draw")
        )
    return fit(bags, features, llr_scores, config.updates)


def fit(
    bags: pa.Table, features: np.ndarray, llr_scores: np.ndarray, updates: int
) -> ToxicityModel:
    """Fit the noisy-or model. A higher log-likelihood ratio means a larger initial weight and weaker regularisation."""
    bag_sizes = bags["size"].to_numpy()
    bag_idx = parent_indices(
        sizes_to_offsets(pc.list_value_length(bags["sentences"]).to_numpy())
    )
    sentence_idx = (
        sizes_to_offsets(bag_sizes)[bag_idx]
        + pc.list_flatten(bags["sentences"]).to_numpy()
    )
    _, first_occurrences, instance_idx = np.unique(
        sentence_idx, return_index=True, return_inverse=True
    )
    labels = bags["label"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    feature_idx = pc.list_flatten(bags["features"])
    training_data = noisy_or.Bags(
        labels,
        sample_weights,
        bag_sizes,
        bag_idx[first_occurrences],
        instance_idx,
        feature_idx.to_numpy(),
    )
    params = noisy_or.fit(
        training_data,
        np.minimum(llr_scores / 4, 4),
        1 / llr_scores,
        updates if len(features) else 0,
    )
    is_active = params["weights"] > 0
    return ToxicityModel(
        features[is_active],
        params["weights"][is_active],
        params["bias"].item(),
        params["leak"].item(),
    )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 at or above `threshold`) and ``sentences`` for each row.

    ``sentences`` lists those scoring above 0.5 and always includes the top-scoring sentence of a document predicted as
    toxic. Each has ``start`` and ``end`` offsets in code points and its own ``score``. A text without words, such as an
    empty or null one, gets only the small score of the leak term. See `corpus` for other edge cases.
    """
    scored_df = (
        select_texts(docs)
        .select("doc_id", _prediction_column(model, threshold).alias("verdict"))
        .select("doc_id", "verdict.*")
    )
    return scored_df.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "sentences",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out the rows that `score` predicts as toxic, keeping all columns. Does not shuffle."""
    return drop_null_ids(docs).where(
        _prediction_column(model, threshold)["score"] < threshold
    )


def score_texts(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    """Return the toxicity score and flagged sentences of each text."""
    sentences = Sentences(texts)
    text_idx, (sentence_idx, feature_idx) = parent_indices(
        sentences.bounds
    ), sentences.occurrences(model.features)
    hazards = noisy_or.softplus(
        model.bias
        + np.bincount(sentence_idx, model.weights[feature_idx], len(text_idx))
    )
    text_scores = noisy_or.probability(
        np.bincount(text_idx, hazards, len(texts)) + noisy_or.softplus(model.leak)
    )
    max_hazards = np.zeros(len(texts))
    np.maximum.at(max_hazards, text_idx, hazards)
    sentence_scores = noisy_or.probability(hazards)
    flagged_idx = np.flatnonzero(
        (sentence_scores > 0.5)
        | ((text_scores[text_idx] >= threshold) & (hazards == max_hazards[text_idx]))
    )
    starts, ends = sentences.character_ranges(flagged_idx)
    spans = {"start": starts, "end": ends, "score": sentence_scores[flagged_idx]}
    spans = to_list_array(spans, np.searchsorted(flagged_idx, sentences.bounds))
    return pa.record_batch({"score": text_scores, "sentences": spans}).to_struct_array()


def _prediction_column(model: ToxicityModel, threshold: float) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            score_texts(model, threshold, chunk["text"])
            for chunk in rebatch_by_bytes([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(predictions, _PREDICTION_TYPE).combine_chunks()

    return F.arrow_udf(predict_batch, from_arrow_type(_PREDICTION_TYPE))(
        text_or_empty()
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Return the materialized sample: ``text``, ``label``, ``weight`` and ``draw``, the random sampling order key."""
    any_toxic = F.max(F.col("toxic").cast("int") != 0).alias("label")
    labelled_df = (
        drop_null_ids(labels)
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(any_toxic)
    )
    labelled_df = materialize(
        _deduplicate_labelled(
            docs, materialize(labelled_df.where(F.col("label").isNotNull()))
        )
    )
    sample_df = F.broadcast(
        sample_per_label(labelled_df, config.max_documents).limit(config.max_documents)
    )
    examples_df = (
        select_texts(docs)
        .join(sample_df, "doc_id")
        .distinct()
        .withColumn("draw", F.xxhash64(F.lit("draw"), "doc_id"))
    )
    examples_df = materialize(
        examples_df.withColumn("bytes", F.octet_length("text") + 64)
    )
    sizes = (
        examples_df.groupBy("draw")
        .agg(F.sum("bytes").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget_keys = sizes["draw"].filter(
        np.cumsum(sizes["bytes"].to_numpy()) > config.max_text_bytes
    )
    return (
        examples_df.where(F.col("draw") < over_budget_keys[0].as_py())
        if len(over_budget_keys)
        else examples_df
    )


def _deduplicate_labelled(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return the lowest ``doc_id`` per ``label`` in each group of exact or near duplicates.

    Deduplication is per label because a toxic text may differ from a clean one by a single insult. Texts without words
    form one group.
    """
    texts_df = materialize(
        select_texts(docs).join(
            broadcast_if_small(labelled_df.select("doc_id")), "doc_id", "left_semi"
        )
    )
    group_key = F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group")
    grouped = (
        jaccard_join.find_groups(texts_df)
        .join(labelled_df, "doc_id")
        .groupBy(group_key, "label")
    )
    return (
        grouped.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
        .distinct()
    )


def _select_features(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select the features whose odds of occurring in a toxic text are at least four times the baseline odds.

    Returns the sorted feature hashes and, for each, the log-likelihood ratio of its documents' labels against the base
    rate.
    """
    total_bytes, toxic_bytes = examples_df.agg(
        F.sum("bytes"), F.sum(F.when(F.col("label"), F.col("bytes")))
    ).first()
    if toxic_bytes in (None, total_bytes):
        return np.empty(0, np.int64), np.empty(0)
    base_rate = toxic_bytes / total_bytes
    partial_counts_df = examples_df.select("text", "label").mapInArrow(
        _count_features, "feature bigint, toxic bigint, docs bigint"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("docs") - F.col("toxic")
    llr = sum(
        F.when(count > 0, count * F.log(count / (F.col("docs") * prior))).otherwise(0)
        for count, prior in ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    )
    selected_df = counts_df.where(
        (toxic_count > 1)
        & (toxic_count * (1 - base_rate) >= 4 * clean_count * base_rate)
    )
    feature_table = (
        selected_df.select("feature", llr.alias("evidence"))
        .toArrow()
        .sort_by("feature")
    )
    return feature_table["feature"].to_numpy(), feature_table["evidence"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each feature, both overall and among toxic documents."""
    for chunk in rebatch_by_bytes(batches):
        sentences = Sentences(chunk["text"])
        sentence_idx, hashes = map(np.concatenate, zip(*sentences.features()))
        doc_features = pa.table(
            {"doc": parent_indices(sentences.bounds)[sentence_idx], "feature": hashes}
        )
        doc_features = doc_features.group_by(
            ["doc", "feature"], use_threads=False
        ).aggregate([])
        doc_features = doc_features.append_column(
            "toxic", chunk["label"].cast(pa.int64()).take(doc_features["doc"])
        )
        counts = doc_features.group_by("feature", use_threads=False).aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        yield from counts.rename_columns(
            {"toxic_sum": "toxic", "toxic_count": "docs"}
        ).to_batches()


def _build_bags(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each example to a bag: its sentence count and the (sentence, feature) index of each occurrence."""
    for chunk in rebatch_by_bytes(batches):
        sentences = Sentences(chunk["text"])
        sentence_idx, feature_idx = sentences.occurrences(features)
        order = np.argsort(sentence_idx, kind="stable")
        offsets = np.searchsorted(sentence_idx[order], sentences.bounds)
        local_sentence_idx = (
            sentence_idx[order] - sentences.bounds[parent_indices(offsets)]
        )
        yield (
            chunk.select(["draw", "label", "weight"])
            .append_column("size", pa.array(np.diff(sentences.bounds)))
            .append_column(
                "sentences", to_list_array(local_sentence_idx.astype(np.int32), offsets)
            )
            .append_column(
                "features", to_list_array(feature_idx[order].astype(np.int32), offsets)
            )
        )

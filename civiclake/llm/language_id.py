"""Language identification with a byte-level bidirectional GRU.

Each text is processed in full, in consecutive windows. The network predicts language probabilities for every byte,
and these are mean-pooled to give the document's probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    rebatch_by_bytes,
    to_list_array,
    run_start_mask,
    parent_indices,
)
from civiclake.llm.corpus import sample_per_label, select_texts
from civiclake.llm.gru import (
    Adam,
    Gru,
    Weights,
    embedding_gradient,
    random_matrix,
    softmax,
)
from civiclake.llm.model_files import load_arrays, save_arrays

UNDETERMINED = "und"

# Token id used to pad the last window of a text.
_PADDING = 256
_MAX_LANES = 1024
_MAX_PROBABILITIES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class LanguageIdConfig:
    """Model and training hyperparameters.

    Training uses at most `max_documents` labelled documents, split evenly across languages, and takes at most
    `windows_per_document` evenly spaced windows of `window` bytes from each.
    """

    features: int = 8
    units: int = 12
    window: int = 128
    max_documents: int = 8_000
    windows_per_document: int = 8
    updates: int = 250
    windows_per_update: int = 96
    learning_rate: float = 0.03
    seed: int = 0


@dataclass
class ByteNetwork:
    languages: list[str]
    window: int
    weights: Weights

    @classmethod
    def untrained(cls, languages: list[str], config: LanguageIdConfig) -> "ByteNetwork":
        rng = np.random.default_rng(config.seed)
        weights = {
            "embedding": random_matrix(rng, _PADDING + 1, config.features),
            "bias": np.zeros((len(languages), 1), np.float32),
        }
        for direction in ("forward", "backward"):
            weights |= Gru.initial_weights(
                rng, direction, config.features, config.units
            )
            weights[f"{direction}.output"] = random_matrix(
                rng, len(languages), config.units
            )
        return cls(languages, config.window, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(
            spark,
            path,
            {"languages": self.languages, "window": self.window, **self.weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteNetwork":
        arrays = load_arrays(spark, path)
        return cls(arrays.pop("languages").tolist(), int(arrays.pop("window")), arrays)

    def byte_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, language, window) for `windows` of shape (position, window)."""
        return self._run(
            windows, Gru(self.weights, "forward"), Gru(self.weights, "backward")
        )[0]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Return the gradients of the cross-entropy loss, averaged over each window's bytes and then over windows."""
        fwd_gru = Gru(self.weights, "forward", training=True)
        bwd_gru = Gru(self.weights, "backward", training=True)
        d_logits, fwd_states, bwd_states = self._run(windows, fwd_gru, bwd_gru)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows != _PADDING
        d_logits *= (valid_mask / (valid_mask.sum(axis=0) * len(labels)))[:, None, :]
        d_fwd_inputs, fwd_grads = fwd_gru.backward(
            self.weights["forward.output"].T @ d_logits
        )
        d_bwd_inputs, bwd_grads = bwd_gru.backward(
            self.weights["backward.output"].T @ d_logits[::-1]
        )
        return {
            "embedding": embedding_gradient(
                self.weights["embedding"], windows, d_fwd_inputs + d_bwd_inputs[::-1]
            ),
            "bias": d_logits.sum(axis=(0, 2))[:, None],
            "forward.output": (d_logits @ fwd_states.transpose(0, 2, 1)).sum(axis=0),
            "backward.output": (d_logits @ bwd_states.transpose(0, 2, 1)).sum(axis=0),
            **fwd_grads,
            **bwd_grads,
        }

    def document_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled probabilities of shape (text, language). Empty texts get all zeros."""
        windows, offsets = self.windows_of(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        text_idx = parent_indices(offsets)
        for batch_slice in self._portions(len(windows)):
            batch = np.ascontiguousarray(windows[batch_slice].T)
            probabilities = self.byte_probabilities(batch)
            probabilities *= (batch != _PADDING).astype(np.float32)[:, None, :]
            np.add.at(sums, text_idx[batch_slice], probabilities.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)

    def byte_labels(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the most likely language for each byte of the concatenated texts."""
        windows, _ = self.windows_of(texts)
        labels = np.empty(windows.shape, np.int16)
        for batch_slice in self._portions(len(windows)):
            labels[batch_slice] = (
                self.byte_probabilities(windows[batch_slice].T).argmax(axis=1).T
            )
        return labels[windows != _PADDING]

    def windows_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into padded windows. Return a (window, position) array and the window offsets of each text."""
        data, byte_offsets = flatten_bytes(texts)
        offsets = sizes_to_offsets(-(-np.diff(byte_offsets) // self.window))
        padded = np.full(offsets[-1] * self.window, _PADDING, np.int16)
        for dest_start, start, stop in zip(
            offsets * self.window, byte_offsets, byte_offsets[1:]
        ):
            padded[dest_start : dest_start + stop - start] = data[start:stop]
        return padded.reshape(-1, self.window), offsets

    def _portions(self, n_windows: int) -> Iterator[slice]:
        batch_size = min(
            _MAX_LANES,
            _MAX_PROBABILITIES_PER_BATCH // (self.window * len(self.languages)) + 1,
        )
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )

    def _run(
        self, windows: np.ndarray, fwd_gru: Gru, bwd_gru: Gru
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self.weights["embedding"].take(windows, axis=0)
        fwd_states = fwd_gru.forward(inputs)
        bwd_states = bwd_gru.forward(inputs[::-1])[::-1]
        logits = self.weights["forward.output"] @ fwd_states
        logits += self.weights["backward.output"] @ bwd_states
        logits += self.weights["bias"]
        return softmax(logits, axis=1), fwd_states, bwd_states


def train(
    docs: DataFrame, config: LanguageIdConfig = LanguageIdConfig()
) -> ByteNetwork:
    """Train a network on a bounded sample of the documents that have a ``lang`` label and contain a letter."""
    sample = sample_per_label(
        select_texts(docs, F.col("lang").cast("string").alias("label")),
        config.max_documents,
    )
    text_bytes = F.col("text").cast("binary")
    n_bytes = F.octet_length("text")
    stride = F.greatest(
        F.ceil(n_bytes / config.windows_per_document), F.lit(config.window)
    ).cast("int")
    windows = F.transform(
        F.sequence(F.lit(1), n_bytes, stride),
        lambda start: F.substring(text_bytes, start, config.window),
    )
    examples = (
        sample.filter(_has_letter())
        .select("label", windows.alias("windows"))
        .limit(config.max_documents)
    )
    examples = examples.select("label", F.explode("windows").alias("window")).toArrow()
    return fit(
        examples.sort_by([("label", "ascending"), ("window", "ascending")]), config
    )


def fit(examples: pa.Table, config: LanguageIdConfig) -> ByteNetwork:
    """Train with backpropagation through time on (``label``, ``window``) rows, which must be sorted by label."""
    languages, counts = np.unique(examples["label"].to_numpy(), return_counts=True)
    network = ByteNetwork.untrained(languages.tolist() or [UNDETERMINED], config)
    if len(languages) < 2:
        return network
    windows, _ = network.windows_of(examples["window"].combine_chunks())
    rng = np.random.default_rng(config.seed)
    optimizer = Adam(network.weights)
    for step in range(config.updates):
        labels = rng.integers(len(languages), size=config.windows_per_update)
        batch = windows[
            sizes_to_offsets(counts)[labels] + rng.integers(counts[labels])
        ].T
        # Most steps use shorter windows, which are cheaper. Some windows are also truncated to simulate short texts.
        seq_len = config.window if step % 4 == 3 else max(config.window // 4, 1)
        lengths = rng.integers(1, 2 * seq_len + 1, len(labels))
        batch = np.where(
            np.arange(seq_len)[:, None] < lengths, batch[:seq_len], _PADDING
        )
        optimizer.step(
            network.gradients(batch, labels),
            config.learning_rate * (1 - step / config.updates),
        )
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``), its ``score`` and all ``probabilities``.

    Ties resolve to the first language in code point order. Texts with no letters, including empty and null ones, are
    labelled ``und`` with score 0, as are all texts if there was no training data. See `corpus` for other edge cases.
    """
    predictions = select_texts(docs, _has_letter().alias("has_letter")).mapInArrow(
        partial(_predict_documents, network),
        "doc_id bigint, has_letter boolean, best string, probabilities array<double>",
    )
    is_identified = F.col("has_letter") & (F.col("best") != UNDETERMINED)
    return predictions.select(
        "doc_id",
        F.when(is_identified, F.col("best")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(is_identified, F.array_max("probabilities"))
        .otherwise(0.0)
        .alias("score"),
        F.when(
            is_identified, F.map_from_arrays(F.lit(network.languages), "probabilities")
        ).alias("probabilities"),
    )


def language_spans(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Segment mixed-language texts into single-language byte spans: ``doc_id``, ``start``, ``end`` and ``lang``."""
    return select_texts(docs).mapInArrow(
        partial(_predict_spans, network),
        "doc_id bigint, start bigint, end bigint, lang string",
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_documents(
    network: ByteNetwork, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches):
        probabilities = network.document_probabilities(chunk["text"])
        best_langs = pa.array(network.languages).take(probabilities.argmax(axis=1))
        probability_lists = to_list_array(
            probabilities.ravel(), np.arange(len(chunk) + 1) * len(network.languages)
        )
        yield chunk.drop_columns("text").append_column(
            "best", best_langs
        ).append_column("probabilities", probability_lists)


def _predict_spans(
    network: ByteNetwork, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches):
        labels = network.byte_labels(chunk["text"])
        offsets = flatten_bytes(chunk["text"])[1]
        text_idx = parent_indices(offsets)
        starts = np.flatnonzero(run_start_mask(text_idx, labels))
        text_offsets = offsets[text_idx[starts]]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(text_idx[starts]),
                "start": starts - text_offsets,
                "end": np.append(starts, len(labels))[1:] - text_offsets,
                "lang": pa.array(network.languages).take(labels[starts]),
            }
        )

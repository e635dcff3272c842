"""Test the word-level RNN language model's gradients, token counts and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from civiclake.llm import language_model, word_network
from civiclake.llm.batches import sizes_to_offsets
from civiclake.llm.language_model import LanguageModel, LanguageModelConfig
from civiclake.llm.word_network import WordNetwork
from tests.llm.support import (
    SYLLABLES,
    assert_gradients,
    documents,
    edge_case_rows,
    generate_prose,
    readable_rows,
)
from tests.support import collect_sorted_rows

SMALL_SETTINGS = LanguageModelConfig(classes=8, class_size=16, buckets=32, stages=2)


@pytest.fixture
def network():
    """Return a 12-symbol network with random float64 weights, where symbol 0 marks the end of a document."""
    untrained = WordNetwork.untrained(np.ones((3, 4)), end=0, units=5, seed=0)
    return untrained.with_vector(
        np.random.default_rng(1).standard_normal(len(untrained.as_vector())) / 2
    )


def compute_log_likelihoods(network, docs):
    return network.log10_likelihoods(
        np.concatenate(docs), sizes_to_offsets(list(map(len, docs)))
    )


def reference_tokens(text):
    return [*text.encode().lower().split(), None]


def generate_multilingual_docs(seed, doc_ids):
    rng = random.Random(seed)
    return [
        (doc_id, generate_prose(rng, 150, rng.choice(list(SYLLABLES))))
        for doc_id in doc_ids
    ]


def test_backpropagation_matches_finite_differences(network):
    docs = [[3, 7, 0], [11, 11, 2, 0], [5, 1, 9, 4, 8, 6, 0]]
    stream = np.concatenate(docs)
    gradients, _ = network.gradients(
        np.roll(stream, 1).reshape(2, 7).T, stream.reshape(2, 7).T, None
    )
    assert_gradients(
        lambda: -compute_log_likelihoods(network, docs).sum() * math.log(10) / 14,
        network.weights,
        gradients,
    )


def test_hierarchical_softmax_probabilities_sum_to_one(network):
    hidden = np.tile(np.append(np.linspace(-1, 1, 5), 1), (12, 1))
    softmax = word_network._HierarchicalSoftmax(network.weights, hidden, np.arange(12))
    assert (10 ** softmax.log10_probabilities()).sum() == pytest.approx(1)


def test_likelihood_is_independent_of_window_size_and_batching(network, monkeypatch):
    docs = [
        [*np.random.default_rng(size).integers(1, 12, size), 0]
        for size in (0, 700, 3, 40, 40, 1)
    ]
    unbatched_scores = [compute_log_likelihoods(network, [doc])[0] for doc in docs]
    monkeypatch.setattr(word_network, "_SYMBOLS_PER_WINDOW", 9)
    np.testing.assert_allclose(compute_log_likelihoods(network, docs), unbatched_scores)


@pytest.mark.parametrize(
    "broadcast_words", [400_000, 20], ids=["broadcast", "mostly joined"]
)
def test_counts_and_base_scores_are_exact(spark, tmp_path, broadcast_words):
    train_rows = [*edge_case_rows(), *generate_multilingual_docs(1, range(20))]
    rows = [
        *train_rows,
        *generate_multilingual_docs(2, range(20, 30)),
        (99, "NEVER seen\vTH"),
    ]
    model = language_model.train(
        documents(spark, train_rows),
        LanguageModelConfig(stages=1, broadcast_words=broadcast_words),
    )
    model.save(spark, str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))

    counts = Counter(
        token
        for _, text in readable_rows(train_rows)
        for token in reference_tokens(text)
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    scored_rows = collect_sorted_rows(
        language_model.score(documents(spark, rows), model)
    )
    for (doc_id, text), (*doc_stats, base_score, score) in zip(
        readable_rows(rows), scored_rows, strict=True
    ):
        token_freqs = np.array([counts[token] for token in reference_tokens(text)])
        assert doc_stats == [doc_id, len(token_freqs), np.count_nonzero(token_freqs)]
        assert base_score == pytest.approx(
            np.log10((token_freqs + 1) / (counts.total() + len(counts) + 1)).sum()
        )
        assert -math.inf < score < 0


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_text(spark):
    model = language_model.train(
        documents(spark, generate_multilingual_docs(3, range(400))), SMALL_SETTINGS
    )
    held_out_rows = generate_multilingual_docs(4, range(30))
    words = " ".join(text for _, text in held_out_rows).split()
    shuffled_row = (-1, " ".join(random.Random(0).sample(words, len(words))))
    scored_df = language_model.score(
        documents(spark, [shuffled_row, *held_out_rows]), model
    )
    (_, shuffled_gain), *gains = collect_sorted_rows(
        scored_df.selectExpr("doc_id", "(score - base_score) / n_tokens")
    )
    # Identifying which of the three languages a text uses improves the log-likelihood by log10(3) per word.
    assert shuffled_gain < 0 and all(0.3 < gain < 0.6 for _, gain in gains)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = language_model.train(documents(spark, []), SMALL_SETTINGS)
    assert language_model.score(documents(spark, []), model).isEmpty()
    [row] = language_model.score(documents(spark, [(1, "word")]), model).collect()
    assert tuple(row) == (1, 2, 0, 0.0, pytest.approx(2 * math.log10(1 / 33), abs=1e-3))

"""Test the byte-level language ID network's gradients and held-out accuracy."""

import random

import numpy as np
import pytest

from civiclake.llm import language_id
from civiclake.llm.corpus import sample_per_label
from civiclake.llm.language_id import ByteNetwork, LanguageIdConfig
from tests.llm.support import (
    SYLLABLES,
    assert_gradients,
    documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Return a trained network after a save/load round trip."""
    rng = random.Random(11)
    rows = [
        (doc_id, generate_prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 80 + ["bb", "cc"] * 15)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + [
        (500, None, "zz"),
        (501, "123", "zz"),
    ]
    path = str(tmp_path_factory.mktemp("languages"))
    language_id.train(
        documents(spark, rows, ", lang string"), LanguageIdConfig(updates=100)
    ).save(spark, path)
    return ByteNetwork.load(spark, path)


def test_backpropagation_matches_finite_differences():
    network = ByteNetwork.untrained(
        ["aa", "bb", "cc"], LanguageIdConfig(features=3, units=4)
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = np.array([[1, 2, 3, 2, 200], [7, 1, 256, 256, 256]]).T
    labels = np.array([2, 0])

    def compute_loss():
        log_probs = np.log(network.byte_probabilities(windows))
        return -(log_probs[:, 2, 0].mean() + log_probs[:2, 0, 1].mean()) / 2

    assert_gradients(compute_loss, network.weights, network.gradients(windows, labels))


def test_identifies_language_of_held_out_texts(spark, network):
    rng = random.Random(12)
    languages = rng.choices(list(SYLLABLES), k=150)
    docs_df = documents(
        spark,
        [
            (n, generate_prose(rng, rng.randint(4, 300), lang))
            for n, lang in enumerate(languages)
        ],
    )
    predictions = sorted(language_id.identify(docs_df, network).collect())
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(predictions, languages)])
        >= 0.98
    )
    assert all(
        sum(row.probabilities.values()) == pytest.approx(1) for row in predictions
    )
    assert all(row.score == row.probabilities[row.lang_pred] for row in predictions)


def test_prediction_uses_full_text_and_spans_label_every_byte(spark, network):
    rng = random.Random(13)
    prefix = generate_prose(rng, 2_000, "bb")
    suffix = generate_prose(rng, 6_000, "cc")
    docs_df = documents(spark, [(1, prefix + suffix), (2, None)])
    assert collect_sorted_rows(
        language_id.identify(docs_df, network), "doc_id", "lang_pred"
    ) == [(1, "cc"), (2, "und")]
    spans = collect_sorted_rows(
        language_id.language_spans(docs_df, network), "start", "end", "lang"
    )
    labels = np.concatenate([[lang] * (end - start) for start, end, lang in spans])
    assert (
        np.mean(labels == ["bb"] * len(prefix.encode()) + ["cc"] * len(suffix.encode()))
        > 0.97
    )


def test_texts_without_letters_are_undetermined(spark, network):
    predictions = sorted(
        language_id.identify(
            documents(spark, [*edge_case_rows(), (1, "12 😀!"), (2, "中")]), network
        ).collect()
    )
    assert network.languages == ["aa", "bb", "cc"]
    assert [
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    ] == [-(2**63), -5, -4, 1]
    assert (
        len(
            [
                row
                for row in predictions
                if row.lang_pred in SYLLABLES and 0 < row.score <= 1
            ]
        )
        == 6
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "text", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    network = language_id.train(documents(spark, rows, ", lang string"))
    assert collect_sorted_rows(
        language_id.identify(documents(spark, [(1, "word")]), network),
        "lang_pred",
        "score",
    ) == [expected]
    assert language_id.identify(documents(spark, []), network).isEmpty()


def test_stratified_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    labeled_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "if(id < 10, 'rare', 'common') AS label"
    )
    counts = dict(sample_per_label(labeled_df, 400).groupBy("label").count().collect())
    assert counts["rare"] == 10 and 140 < counts["common"] < 220

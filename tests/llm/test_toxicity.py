"""Tests for learning sentence-level toxicity from document-level labels. All insults are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from civiclake.llm import noisy_or, toxicity
from civiclake.llm.toxicity import ToxicityConfig, ToxicityModel
from civiclake.runtime import create_small_df
from tests.llm.support import (
    assert_gradients,
    documents,
    edge_case_rows,
    generate_prose,
    readable_rows,
)
from tests.support import collect_sorted_rows

INSULTS = ("grobnak", "zilth", "vorpling")


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def generate_labelled_corpus(seed, num_docs):
    """Return document rows and their labels, with one insult inserted into every fifth document."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        words = generate_prose(rng, rng.randint(5, 200), "bb").split()
        if doc_id % 5 == 0:
            words.insert(
                rng.randrange(len(words)),
                rng.choice(INSULTS) + rng.choice(["", "s", "ish"]),
            )
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(num_docs)]


def generate_rare_words(rng, count):
    return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Return a trained model after a save/load round trip."""
    rows, labels = generate_labelled_corpus(14, 300)
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
        (-5, 1),
        (-3, 0),
        (-2, 0),
    ]
    path = str(tmp_path_factory.mktemp("toxicity"))
    toxicity.train(
        documents(spark, rows + edge_case_rows()),
        make_labels_df(spark, labels + edge_case_labels),
    ).save(spark, path)
    return ToxicityModel.load(spark, path)


def test_gradients_match_noisy_or_product_form():
    columns = (
        [True, False, True],
        [1.0, 2.0, 1.0],
        [3, 2, 0],
        [0, 0, 1],
        [0, 0, 1, 2],
        [0, 1, 1, 0],
    )
    model = {
        "weights": np.array([0.7, 1.9]),
        "bias": np.array([-2.0]),
        "leak": np.array([-3.0]),
    }

    def compute_loss():
        (w0, w1), [bias], [leak] = model.values()
        bags = [
            [bias + w0 + w1, bias + w1, bias, leak],
            [bias + w0, bias, leak],
            [leak],
        ]
        clean_probs = [np.prod(1 / (1 + np.exp(logits))) for logits in bags]
        return (
            -np.log(1 - clean_probs[0])
            - 2 * np.log(clean_probs[1])
            - np.log(1 - clean_probs[2])
        )

    assert_gradients(
        compute_loss,
        model,
        noisy_or.gradients(noisy_or.Bags(*map(np.array, columns)), model),
    )


def test_classifies_held_out_documents(spark, model):
    rows, labels = generate_labelled_corpus(15, 200)
    assert (
        collect_sorted_rows(
            toxicity.score(documents(spark, rows), model), "doc_id", "predicted"
        )
        == labels
    )


def test_locates_toxic_sentence_without_flagging_long_clean_text(spark, model):
    clean_text = generate_prose(random.Random(16), 20_000, "bb")
    toxic_text = f"😀 {clean_text}!\nSchü ZILTH ein? Ach ge."
    clean_row, toxic_row = sorted(
        toxicity.score(
            documents(spark, [(1, clean_text), (2, toxic_text)], partitions=1), model
        ).collect()
    )
    assert (clean_row.predicted, clean_row.sentences) == (0, [])
    assert toxic_row.predicted == 1 and [
        toxic_text[start:end] for start, end, _ in toxic_row.sentences
    ] == ["Schü ZILTH ein"]


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    docs_df = documents(spark, [*edge_case_rows(), (1, "grobnak")])
    assert [0 < row.score <= 1 for row in toxicity.score(docs_df, model).collect()] == [
        True
    ] * 9
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.dtypes == docs_df.dtypes and readable_rows(
        non_toxic_df.collect()
    ) == readable_rows(edge_case_rows())
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]], ids=["none", "clean", "toxic"]
)
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "grobnak"), (2, "grobnak. zilth")])
    assert collect_sorted_rows(
        toxicity.score(docs_df, toxicity.train(docs_df, make_labels_df(spark, labels))),
        "predicted",
    ) == [(0,), (0,)]


def test_heavily_duplicated_long_toxic_text_causes_no_false_negatives_or_positives(
    spark,
):
    rows, labels = generate_labelled_corpus(14, 300)
    clean_text = ". ".join(generate_rare_words(random.Random(18), 600))
    duplicates = [
        (doc_id, f"{clean_text}. grobnak" + f". reply{doc_id}" * (doc_id % 2))
        for doc_id in range(1000, 1150)
    ]
    labels += [(doc_id, 1) for doc_id, _ in duplicates]
    model = toxicity.train(
        documents(spark, rows + duplicates), make_labels_df(spark, labels)
    )
    rows, labels = generate_labelled_corpus(15, 200)
    scored_df = toxicity.score(documents(spark, [*rows, (200, clean_text)]), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [*labels, (200, 0)]


def test_learns_every_insult_in_a_large_vocabulary(spark):
    rng = random.Random(19)
    insults = generate_rare_words(rng, 600)
    rows = list(
        enumerate(
            f"{generate_prose(rng, 6, 'bb')} {word}"
            for word in insults * 4 + [""] * 6000
        )
    )
    labels = [(doc_id, int(doc_id < 4 * len(insults))) for doc_id, _ in rows]
    model = toxicity.train(documents(spark, rows), make_labels_df(spark, labels))
    assert (
        toxicity.drop_toxic(documents(spark, list(enumerate(insults))), model).count()
        == 0
    )


def test_deduplicates_examples_per_label_before_sampling(spark):
    rng = random.Random(20)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 50)
    rows = [(n, f"{text} reply{n % 7}") for n in range(300)]
    rows += [
        (300, f"{text} zilth"),
        (301, other_text),
        (301, other_text),
        (302, ""),
        (303, None),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id == 300)) for doc_id, _ in rows]
    )
    examples_df = toxicity._sample_training_examples(
        documents(spark, rows), labels_df, ToxicityConfig(max_documents=20)
    )
    assert collect_sorted_rows(examples_df, "doc_id", "weight") == [
        (0, 1),
        (300, 1),
        (301, 1),
        (302, 1),
    ]


def test_training_sample_respects_document_and_byte_limits(spark):
    rows, labels = generate_labelled_corpus(17, 300)
    config = ToxicityConfig(max_documents=100, max_text_bytes=30_000)
    examples_df = toxicity._sample_training_examples(
        documents(spark, rows), make_labels_df(spark, labels), config
    )
    texts = [row.text for row in examples_df.collect()]
    assert 20 < len(texts) <= 100 and len("".join(texts).encode()) <= 30_000

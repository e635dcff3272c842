"""Tests for the trained models, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.functions.vectors import cosine
from civiclake.learning import event_type, reranker, word_vectors
from civiclake.queries import models, search
from civiclake.queries.models_sql import GIVEN_TYPES, PAIR_LABELS, REPEATED_WORDS
from civiclake.queries.search_sql import FUSED_HITS, JUDGED_PAIRS
from civiclake.runtime import materialize, create_small_df
from civiclake.search.arrays import to_matrix, normalize_rows
from civiclake.search.embedding import HashingEmbedder, WordVectorEmbedder
from civiclake.search.rerank import WordOverlapModel, rerank
from civiclake.sources.tables import Table
from tests.support import (
    area_under_curve,
    assert_matches_sql,
    event,
    events,
    collect_sorted_rows,
    run_sql,
)


def test_word_vectors_separate_relevant_from_irrelevant_pairs(spark, sample_dir):
    model = WordVectorEmbedder(models.train_word_vectors(spark, sample_dir))
    pairs_df = search.load_judged_pairs(
        spark, sample_dir, search.render_documents(spark, sample_dir)
    ).dropna(subset="label")
    embedded_df = model.embed(
        model.embed(pairs_df, "question").withColumnRenamed("embedding", "asked"),
        "text",
    )
    assert (
        area_under_curve(
            *zip(*embedded_df.select(cosine("asked", "embedding"), "label").collect())
        )
        >= 0.82
    )


def test_learned_pair_model_beats_word_overlap_baseline(spark, sample_dir):
    scored_pdf = (
        models.train_reranker(spark, sample_dir).dropna(subset="label").toPandas()
    )
    baseline_pdf = run_sql(
        f"FROM ({JUDGED_PAIRS}) WHERE label IS NOT NULL", sample_dir
    ).to_pandas()
    assert area_under_curve(scored_pdf.score, scored_pdf.label) >= max(
        0.85, area_under_curve(baseline_pdf.overlap, baseline_pdf.label)
    )


def test_predicted_types_beat_majority_class_baseline(spark, sample_dir):
    labelled_pdf = (
        models.predict_event_type(spark, sample_dir)
        .dropna(subset="given_type")
        .toPandas()
    )
    baseline_accuracy = labelled_pdf.given_type.value_counts(normalize=True).max()
    assert (
        labelled_pdf.predicted_type == labelled_pdf.given_type
    ).mean() >= baseline_accuracy + 0.2


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_models_cover_every_row_of_edge_case_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors_df = models.train_word_vectors(spark, data_dir)
    assert_matches_sql(vectors_df.drop("weights"), REPEATED_WORDS, data_dir)
    assert all(
        len(row.weights) == 64 and np.isfinite(row.weights).all()
        for row in vectors_df.collect()
    )

    scored_df = models.train_reranker(spark, data_dir)
    assert_matches_sql(
        scored_df.where(F.col("score").between(0, 1)).drop("score"),
        PAIR_LABELS,
        data_dir,
    )

    predictions_df = models.predict_event_type(spark, data_dir).where(
        F.col("confidence").between(0, 1)
    )
    assert_matches_sql(
        predictions_df.drop("predicted_type", "confidence"), GIVEN_TYPES, data_dir
    )
    rows = predictions_df.collect()
    assert {row.predicted_type for row in rows} <= {row.given_type for row in rows} - {
        None
    }


def generate_labelled_titles(count):
    """Return synthetic (label, title) pairs. Each title has one shared word and three drawn from its label's twelve."""
    rng = random.Random(2)
    labels = rng.choices(["art", "sport"], [2, 1], k=count)
    return [
        (label, " ".join(["the", *(f"{label}{rng.randrange(12)}" for _ in range(3))]))
        for label in labels
    ]


def test_word_vectors_cluster_by_topic(spark):
    texts = [None, "", *(title for _, title in generate_labelled_titles(300))]
    vectors_df = word_vectors.train(
        create_small_df(spark, [(text,) for text in texts], "text string"), dimensions=2
    )
    table = vectors_df.where("token != 'the'").toArrow()
    vectors = normalize_rows(to_matrix(table["weights"]))
    is_art = np.char.startswith(table["token"].to_pylist(), "art")
    same_topic = is_art[:, None] == is_art
    assert (vectors @ vectors.T)[same_topic].min() > (vectors @ vectors.T)[
        ~same_topic
    ].max()


def test_missing_types_are_predicted_from_title(spark):
    titles = generate_labelled_titles(330)
    edge_cases = [
        ("art", None),
        ("art", "unheard of"),
        ("sport", "SPORT1, sport2! sport3 " * 2_000),
    ]
    labelled = [event(event_type=label, title=title) for label, title in titles[30:]]
    unlabelled = [
        event(event_type=" ", title=title) for _, title in [*titles[:30], *edge_cases]
    ]
    predictions_df = event_type.suggest_types(
        events(spark, *unlabelled, *labelled)
    ).where("given_type IS NULL")
    predicted = [
        label
        for _, label in collect_sorted_rows(predictions_df, "row_no", "predicted_type")
    ]
    assert predicted == [label for label, _ in [*titles[:30], *edge_cases]]


def test_question_scores_do_not_depend_on_own_labels(spark, tmp_path):
    def train_and_score_first_question(label):
        rows = [
            (question_id, "a b", text, int(text == "a b"))
            for question_id in range(1, 20)
            for text in ("a b", "c d")
        ]
        rows += [(0, "a b", "a b", label), (0, "a b", "c", None)]
        pairs_df = create_small_df(
            spark, rows, "question_id bigint, question string, text string, label int"
        )
        model, scored_df = reranker.train(pairs_df, HashingEmbedder(8))
        return (
            model,
            pairs_df,
            [
                score
                for (score,) in collect_sorted_rows(
                    scored_df.where("question_id = 0"), "score"
                )
            ],
        )

    model, pairs_df, scores = train_and_score_first_question(1)
    assert train_and_score_first_question(0)[2] == pytest.approx(scores)

    model_table = Table(spark, str(tmp_path))
    model.save(model_table)
    rescored_df = reranker.LearnedPairModel.load(model_table, HashingEmbedder(8)).score(
        pairs_df
    )
    assert all(
        (row.score > 0.5) == (row.text == "a b") for row in rescored_df.collect()
    )


def test_saved_pair_model_ranks_request_id_match_above_word_overlap(spark, tmp_path):
    rows = [
        (question_id, f"when is GOV-2026-{question_id:04d}", text, label)
        for question_id in range(20)
        for text, label in [
            (f"GOV-2026-{question_id:04d}", 1),
            ("when is GOV-2026-9999", 0),
        ]
    ]
    pairs_df = create_small_df(
        spark, rows, "question_id bigint, question string, text string, label int"
    )
    model_table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reranker.LearnedPairModel.load(model_table, HashingEmbedder(8))
    reranker.train(pairs_df.where("question_id > 0"), HashingEmbedder(8))[0].save(
        model_table
    )
    for model, expected_top_label in [
        (WordOverlapModel(), 0),
        (reranker.LearnedPairModel.load(model_table, HashingEmbedder(8)), 1),
    ]:
        assert collect_sorted_rows(
            rerank(pairs_df.where("question_id = 0"), model, [], k=1), "label"
        ) == [(expected_top_label,)]


def test_learned_model_reranks_every_fused_candidate(spark, odd_dir):
    ranked_df = materialize(models.rerank_with_learned_model(spark, odd_dir))
    fused_sql = f"SELECT question_id, rank AS fused_rank, chunk_id FROM ({FUSED_HITS})"
    assert_matches_sql(
        ranked_df.select("question_id", "fused_rank", "chunk_id"), fused_sql, odd_dir
    )
    rows = sorted(
        ranked_df.collect(),
        key=lambda row: (row.question_id, -row.score, row.fused_rank),
    )
    assert [(row["rank"], row.kept) for row in rows] == [
        (rank, rank <= 3) for rank in range(1, 7)
    ] * (len(rows) // 6)


def test_confidence_is_numerically_stable_for_long_titles(spark):
    def build_title(label, word_count):
        return " ".join(f"{label}{i}" for i in range(word_count))

    labelled = [
        event(event_type=label, title=build_title(label, 3_000))
        for label in ("art", "sport") * 12
    ]
    mixed_event = event(
        event_type=None,
        title=f"{build_title('art', 3_000)} {build_title('sport', 2_000)}",
    )
    predictions_df = event_type.suggest_types(
        events(spark, mixed_event, *labelled)
    ).where("given_type IS NULL")
    assert collect_sorted_rows(predictions_df, "predicted_type", "confidence") == [
        ("art", 1.0)
    ]


def test_row_label_does_not_leak_into_own_prediction(spark):
    single_prediction_df = event_type.suggest_types(
        events(spark, event(event_type=" only "))
    )
    assert collect_sorted_rows(
        single_prediction_df, "given_type", "predicted_type", "confidence"
    ) == [("only", None, None)]
    unique_types_df = events(
        spark, *[event(n, event_type=f"type {n}", title=f"word{n}") for n in range(20)]
    )
    assert (
        event_type.suggest_types(unique_types_df)
        .where("predicted_type != given_type")
        .count()
        == 20
    )

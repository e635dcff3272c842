import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest

from civiclake.plans.search import SearchJob
from civiclake.queries import search, search_sql
from civiclake.runtime import materialize, create_small_df
from civiclake.search import answers, documents, evaluation, keyword, scan
from civiclake.search.embedding import (
    BatchEmbedder,
    HashingEmbedder,
    WordVectorEmbedder,
)
from civiclake.search.fusion import reciprocal_rank_fusion
from civiclake.search.index import SearchIndex
from civiclake.search.keyword import build_indexed_searcher
from civiclake.search.rerank import BatchPairModel
from civiclake.sources.inputs import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_index,
    assert_same_rows,
    event,
    events,
    moved_bytes,
    get_physical_plan,
    collect_sorted_rows,
    stopping_at_each_write,
)


def create_questions_df(spark, *questions):
    return create_small_df(
        spark, list(enumerate(questions)), "question_id bigint, question string"
    )


def create_chunks_df(spark, texts):
    rows = [(row_no, 0, text) for row_no, text in enumerate(texts)]
    return create_small_df(spark, rows, "row_no bigint, pos int, text string")


def keyword_hits(spark, texts, questions, k):
    hits_df = build_indexed_searcher(create_chunks_df(spark, texts)).search(
        create_questions_df(spark, *questions), k
    )
    hits = collect_sorted_rows(hits_df, "question_id", "rank", "row_no", "score")
    return [
        [(row_no, score) for question_id, _, row_no, score in hits if question_id == i]
        for i in range(len(questions))
    ]


def test_chunks_overlap_by_one_sentence(spark):
    texts_df = create_small_df(
        spark,
        [(1, " A. B!\xa0 C? D؟ E.F "), (2, " \n"), (3, None)],
        "row_no int, text string",
    )
    assert collect_sorted_rows(documents.chunk(texts_df)) == [
        (1, 0, "A. B!"),
        (1, 1, "B! C?"),
        (1, 2, "C? D؟ E.F"),
        (1, 3, "D؟ E.F"),
    ]


def test_bm25_scores_match_worked_example(spark):
    texts = [
        "the data workshop",
        "the data data forum",
        "the health forum",
        "the expo",
        "city workshop.",
    ]
    hits = keyword_hits(spark, texts, ["data", "DATA data", "the", "workshop"], k=3)
    expected = [
        [(1, 0.422476), (0, 0.325994), (2, 0)],
        [(1, 0.844953), (0, 0.651988), (2, 0)],
        [(3, 0.181720), (0, 0.153425), (2, 0.153425)],
        [(0, 1.064399), (1, 0), (2, 0)],
    ]
    np.testing.assert_allclose(hits, expected, atol=1e-6)


def test_negative_term_weight_ranks_non_matching_chunks_first(spark):
    [hits] = keyword_hits(spark, ["a b"] * 7 + ["b"], ["a"], k=2)
    assert hits[0] == (7, 0) and hits[1][0] == 0 and hits[1][1] < 0


def test_pruned_postings_search_matches_full_scan(spark, monkeypatch):
    monkeypatch.setattr(keyword, "RARE_CHUNKS", 25)
    rng = random.Random(5)

    def generate_text(num_words):
        return " ".join(f"w{int(300 ** rng.random())}" for _ in range(num_words))

    searcher = build_indexed_searcher(
        create_chunks_df(spark, [generate_text(rng.randrange(12)) for _ in range(600)])
    )
    questions_df = create_questions_df(
        spark, None, "unknown", *[generate_text(rng.randint(1, 5)) for _ in range(300)]
    )
    with patch.object(
        keyword, "best_chunks", wraps=keyword.best_chunks
    ) as full_scan_spy:
        hits_df = searcher.search(questions_df)
    assert 0 < full_scan_spy.call_args.args[0].count() < 250
    assert_same_rows(hits_df, replace(searcher, postings=None).search(questions_df))


def test_many_rare_term_questions_avoid_full_scan(spark):
    searcher = build_indexed_searcher(
        create_chunks_df(spark, [f"the request id{i}" for i in range(5_000)])
    )
    with patch.object(
        keyword, "best_chunks", side_effect=AssertionError("a full pass")
    ):
        hits_df = searcher.search(
            create_questions_df(spark, *[f"id{i}" for i in range(5_000)]), k=2
        )
    assert (
        hits_df.filter(
            "rank = 1 AND row_no = question_id OR rank = 2 AND row_no <= 1 AND score = 0"
        ).count()
        == 10_000
    )

    single_question_df = searcher._promising(
        searcher.question_weights(create_questions_df(spark, "id7")), 2
    )
    assert "EqualTo(term_key," in get_physical_plan(
        searcher._candidates(single_question_df, 2)
    )


def test_postings_are_used_only_when_every_segment_has_them(spark, tmp_path):
    SearchIndex(spark, str(tmp_path), HashingEmbedder(8), postings=False).rebuild(
        events(spark, event(1, venue="quay"))
    )
    index = SearchIndex(spark, str(tmp_path), HashingEmbedder(8))
    index.add(
        events(spark, event(1), event(2), event(3)).filter(
            "request_id != 'GOV-2026-0001'"
        )
    )
    mixed_searcher = index.searcher().keywords
    index.compact()
    compacted_searcher = index.searcher().keywords
    assert mixed_searcher.postings is None and compacted_searcher.postings is not None
    hits_df = mixed_searcher.search(create_questions_df(spark, "quay"))
    assert hits_df.filter("score > 0").count() == 2
    assert_same_rows(
        hits_df, compacted_searcher.search(create_questions_df(spark, "quay"))
    )


def test_interrupted_index_update_is_atomic_and_retryable(spark, tmp_path):
    index, expected_index = (
        SearchIndex(spark, str(tmp_path / name), HashingEmbedder(8))
        for name in ("stopped", "fresh")
    )
    index.rebuild(events(spark, event(9)))
    updates_df = events(spark, event(2), number="update_no")

    def attempt_update(update_fn, initial_snapshot):
        assert index.snapshot() == initial_snapshot
        update_fn()

    with stopping_at_each_write() as run_with_retries:
        for update_fn in (
            lambda: index.rebuild(events(spark, event(1))),
            lambda: index.refresh(updates_df, "monday"),
        ):
            assert (
                run_with_retries(partial(attempt_update, update_fn, index.snapshot()))
                >= 4
            )
    assert (
        collect_sorted_rows(index.refresh(updates_df, "monday"), "change")
        == [("added",)] * 3
    )
    expected_index.rebuild(events(spark, event(1), event(2)))
    assert_same_index(index, expected_index)


@pytest.mark.parametrize(
    "group, task_bytes", [(3, 8_000), (1024, 1_000)], ids=["many", "large"]
)
def test_search_falls_back_to_cogroup_when_questions_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, group, task_bytes
):
    monkeypatch.setattr(scan, "QUESTIONS_PER_GROUP", group)
    monkeypatch.setattr(scan, "QUESTION_BYTES_PER_TASK", task_bytes)
    monkeypatch.setattr(scan, "CHUNKS_PER_TILE", 100)
    hits_df = search.hybrid_search(spark, odd_dir)
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(hits_df)
    assert_matches_sql(hits_df, search_sql.FUSED_HITS, odd_dir)


def test_many_short_questions_and_one_long_question_avoid_chunk_replication(spark):
    ids = [f"id{i}" for i in range(5_000)]
    searcher = keyword.build_keyword_searcher(
        create_chunks_df(spark, [f"the request {term}" for term in ids])
    )
    hits_df = searcher.search(
        create_questions_df(spark, *[f"the {term}" for term in ids], " ".join(ids[9:])),
        k=1,
    )
    assert "CoGroups" not in get_physical_plan(hits_df)
    assert collect_sorted_rows(hits_df, "question_id", "row_no") == [
        *zip(range(5_000), range(5_000)),
        (5_000, 9),
    ]


def test_hits_are_independent_of_scoring_batch_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scan, "_SCORES_AT_ONCE", 32)
    assert_matches_sql(
        search.vector_search(spark, odd_dir), search_sql.VECTOR_HITS, odd_dir
    )


def test_embeddings_match_with_and_without_model_broadcast(spark, odd_dir):
    vectors_df = read_table(spark, odd_dir, "token_vectors")
    texts_df = read_table(spark, odd_dir, "documents")
    assert_same_rows(
        WordVectorEmbedder(vectors_df, max_broadcast_bytes=0).embed(texts_df, "text"),
        WordVectorEmbedder(vectors_df).embed(texts_df, "text"),
    )


def test_hashing_embedder_ignores_word_order_and_case(spark):
    embedded_df = HashingEmbedder(32).embed(
        create_questions_df(spark, "a B b", "b, A b", "c", None), "question"
    )
    base_vec, reordered_vec, other_vec, null_text_vec = (
        vector
        for _, vector in collect_sorted_rows(embedded_df, "question_id", "embedding")
    )
    assert base_vec == reordered_vec != other_vec
    assert math.hypot(*base_vec) == pytest.approx(1) and null_text_vec == [0] * 32


def test_rank_fusion_breaks_ties_by_first_ranking(spark):
    def create_ranking_df(names):
        return create_small_df(
            spark,
            [(1, name, rank) for rank, name in enumerate(names, 1)],
            "question_id int, name string, rank int",
        )

    fused_rows = (
        reciprocal_rank_fusion(
            {
                "vector_rank": create_ranking_df("abc"),
                "bm25_rank": create_ranking_df("cda"),
            },
            chunk=["name"],
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.name for row in fused_rows] == list("acbd")
    assert [row.score for row in fused_rows] == pytest.approx(
        [1 / 61 + 1 / 63] * 2 + [1 / 62] * 2
    )


def test_metrics_use_strict_threshold_and_handle_no_hits(spark):
    hits_df = create_small_df(
        spark, [(0, 0.9), (0, 0.3), (0, 0.6)], "question_id bigint, similarity double"
    )
    assert collect_sorted_rows(
        answers.metrics(create_questions_df(spark, "a", "b"), hits_df)
    ) == [
        (0, 3, 0.67, 0.6, True),
        (1, 0, None, None, False),
    ]


def test_search_job_accepts_custom_models_and_overwrites_outputs_on_rerun(
    spark, tmp_path
):
    embedder = BatchEmbedder(
        lambda: lambda texts: np.array([[text.count("x"), 1] for text in texts])
    )
    length_reranker = BatchPairModel(
        lambda: lambda questions, texts: np.array([-float(len(text)) for text in texts])
    )
    job = SearchJob(spark, str(tmp_path), embedder, length_reranker)
    job.run(events(spark, event(1), event(2)), create_questions_df(spark, "x", "y"))
    job.run(events(spark, event(3)), create_questions_df(spark, None))
    assert collect_sorted_rows(job.hits.read(), "rank", "chunk_id")[0] == (
        1,
        "GOV-2026-0003_2",
    )
    assert job.report() == {"chunks": 3, "questions": 1, "weak_questions": 0}
    assert job.prompts.read().count() == 1


def test_incremental_refresh_matches_rebuild_and_embeds_only_new_text(spark, tmp_path):
    class CountingEmbedder(HashingEmbedder):
        def embed(self, df, text_col):
            embedded_row_counts.append(df.count())
            return super().embed(df, text_col)

    embedded_row_counts = []
    initial_events = [
        event(1, venue="Gate 2. North"),
        event(2),
        event(3),
        event(request_id=None),
    ]
    updates = [
        event(1, venue="x"),
        event(1, title="ignored"),
        event(2),
        event(4, city=None),
        event(request_id=None, city="x"),
    ]
    index = SearchIndex(spark, str(tmp_path / "refreshed"), CountingEmbedder(8))
    index.rebuild(events(spark, *initial_events))
    diff_df = index.refresh(events(spark, *updates, number="update_no"))
    assert Counter(row.change for row in diff_df.collect()) == {
        "changed": 3,
        "removed": 1,
        "added": 3,
    }
    assert embedded_row_counts == [13, 6]

    expected_index = SearchIndex(spark, str(tmp_path / "fresh"), HashingEmbedder(8))
    expected_index.rebuild(
        events(spark, event(1), *initial_events[1:], event(4, city=None))
    )
    assert_same_index(index, expected_index)
    index.compact()
    assert_same_index(index, expected_index)


def generate_high_entropy_events(spark, num_events):
    """Generate events with random titles that compress poorly."""
    rng = random.Random(num_events)
    return events(
        spark,
        *[event(i, title=rng.randbytes(120).hex(" ", 6)) for i in range(num_events)],
    )


def test_small_refresh_avoids_shuffling_full_index(spark, tmp_path, like_a_cluster):
    index = SearchIndex(spark, str(tmp_path), HashingEmbedder(16))
    with moved_bytes(spark) as rebuild_bytes:
        index.rebuild(generate_high_entropy_events(spark, 3_000))
    with moved_bytes(spark) as refresh_bytes:
        diff_df = index.refresh(
            events(spark, event(7, venue="quay"), number="update_no")
        )
    assert collect_sorted_rows(diff_df, "pos", "change") == [
        (0, "changed"),
        (1, "changed"),
    ]
    assert refresh_bytes["shuffled"] < rebuild_bytes["written"] / 20
    assert index.snapshot().read("vectors").count() == 9_000


def test_scoring_judged_pairs_does_not_shuffle_unjudged_documents(
    spark, like_a_cluster
):
    with moved_bytes(spark) as corpus_bytes:
        documents_df = materialize(
            documents.build_event_documents(generate_high_entropy_events(spark, 3_000))
        )
    searcher = keyword.build_keyword_searcher(
        documents.chunk(documents_df.drop("request_id"))
    )
    judgment_rows = [(0, "GOV-2026-0007", 1), (0, "GOV-2026-0008", 0)]
    judgments_df = create_small_df(
        spark, judgment_rows, "log_id bigint, request_id string, relevant int"
    )
    questions_df = create_questions_df(spark, "GOV-2026-0007.")
    [(top_score,)] = collect_sorted_rows(searcher.search(questions_df, k=1), "score")
    weights_df = materialize(searcher.question_weights(questions_df))
    with patch.object(
        keyword.KeywordSearcher, "question_weights", return_value=weights_df
    ), moved_bytes(spark) as scoring_bytes:
        pairs_df = materialize(
            evaluation.build_judged_pairs(judgments_df, questions_df, documents_df)
        )
        scores = collect_sorted_rows(
            evaluation.compute_method_scores(pairs_df, searcher, HashingEmbedder(8)),
            "label",
            "bm25",
        )
    assert top_score > 0 and scores == [(0, 0), (1, pytest.approx(top_score))]
    assert scoring_bytes["shuffled"] < corpus_bytes["written"] / 10

"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from civiclake.operators import (
    calendar,
    gold,
    profile,
    quality,
    runs,
    silver,
    validation,
)
from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.reconciliation import reconcile
from civiclake.operators.release import with_release_status
from civiclake.runtime import create_small_df
from civiclake.schema import RUN_LOG_SCHEMA
from civiclake.search import answers, evaluation
from civiclake.search.fields import answer_by_fields
from civiclake.search.lookup import answer_by_id
from civiclake.sources import csv_files
from tests.support import event, events, collect_sorted_rows


def march_date(day):
    return date(2026, 3, day)


def make_march_event(request_no, entity, city, start_day, end_day, **overrides):
    return (
        event(
            request_no,
            entity=entity,
            city=city,
            start_date=f"3/{start_day}/2026",
            end_date=f"3/{end_day}/2026",
        )
        | overrides
    )


def create_questions_df(spark, *questions):
    return create_small_df(
        spark, list(enumerate(questions)), "question_id bigint, question string"
    )


@pytest.fixture
def programme(spark):
    """Return silver events: organiser A (March 1-3, 3-4) and B (March 4) at one venue in city X, and A (March 10) in Y."""
    rows = [
        make_march_event(1, "A", "X", 1, 3),
        make_march_event(2, "A", "X", 3, 4),
        make_march_event(3, "B", "X", 4, 4),
        make_march_event(4, "A", "Y", 10, 10),
    ]
    return silver.clean_records(events(spark, *rows))


def test_venue_clashes(programme):
    assert collect_sorted_rows(
        calendar.clashes(programme), "request_id", "clashes", "other_entity_clashes"
    ) == [
        ("GOV-2026-0001", 1, 0),
        ("GOV-2026-0002", 2, 1),
        ("GOV-2026-0003", 1, 1),
    ]


def test_organiser_stats(programme):
    assert collect_sorted_rows(calendar.organiser_stats(programme)) == [
        ("A", 3, 2, "X", march_date(1), march_date(10), 2.0, 5),
        ("B", 1, 1, "X", march_date(4), march_date(4), 1.0, 1),
    ]


def test_active_events_per_day(programme):
    assert collect_sorted_rows(calendar.daily_activity(programme)) == [
        ("X", march_date(1), 1, 1, 1),
        ("X", march_date(2), 1, 0, 1),
        ("X", march_date(3), 2, 1, 1),
        ("X", march_date(4), 2, 1, 2),
        ("Y", march_date(10), 1, 1, 1),
    ]


def test_cube_subtotals_and_top_labels(programme):
    city_and_grand_totals_df = gold.cube(programme).filter("rolled_up IN (3, 7)")
    assert collect_sorted_rows(
        city_and_grand_totals_df, "city", "count", "total_days"
    ) == [(None, 4, 7), ("X", 3, 6), ("Y", 1, 1)]
    top_labels_df = gold.top_labels(gold.summary_counts(programme), n=1)
    assert collect_sorted_rows(top_labels_df) == [
        ("events_by_city", 1, "X", 3),
        ("events_by_type", 1, "ندوة", 4),
    ]


def test_answer_by_fields_matches_field_values_in_questions(spark):
    rows = [
        make_march_event(1, "Art Board", "New Town", 1, 2),
        make_march_event(2, "art-board", "Town", 3, 4),
        make_march_event(3, "Board", "Town", 5, 9),
    ]
    questions_df = create_questions_df(
        spark, "ART,  board?", "town", "board in new town", "nothing", None
    )
    assert collect_sorted_rows(
        answer_by_fields(questions_df, silver.clean_records(events(spark, *rows)))
    ) == [
        (0, "art board", None, None, 2, march_date(1), march_date(4)),
        (1, None, None, "town", 2, march_date(3), march_date(9)),
        (2, "board", None, "new town", 0, None, None),
    ]


def test_merge_batch_checks(spark, programme):
    updates_df = events(
        spark, event(1), event(9), event(9), event(2), event(2), number="update_no"
    )
    checks_df = EVENT_MERGE.check_batches(
        programme, updates_df.selectExpr("*", "update_no div 4 AS batch_id")
    )
    assert collect_sorted_rows(checks_df) == [
        (0, 3, 0, True, 1, 2),
        (1, 2, 1, False, 0, 0),
    ]


def test_reconciliation_and_conflicts(spark):
    events_df = events(
        spark,
        event(1),
        event(2),
        event(3, city=None),
        event(1),
        event(1, title="t", city="c"),
    )
    records_df = events_df.selectExpr("*", "row_no div 4 AS delivery_id")
    updates_df = events(
        spark, event(1, venue="elsewhere"), event(2), number="update_no"
    )
    assert collect_sorted_rows(reconcile(records_df, updates_df)) == [
        (0, 3, 1, 0, 2, 1),
        (1, 2, 0, 2, 0, 0),
    ]
    assert collect_sorted_rows(profile.find_conflicting_versions(records_df)) == [
        ("GOV-2026-0001", 3, 2, 2, 1, "title,city")
    ]


def test_quality_violations_and_release_status(spark):
    rows = [
        event(1),
        event(1, city="c"),
        event(2, title=None),
        make_march_event(3, "A", "X", 5, 4),
        event(3, city=" Y "),
    ]
    records_df = events(
        spark, *rows, event(4, start_date="1/1/2030", end_date="1/1/2030")
    )
    assert collect_sorted_rows(
        quality.violation_rows(records_df.filter("row_no != 5")), "row_no", "check_name"
    ) == [
        (1, "consistency"),
        (2, "consistency"),
        (2, "uniqueness"),
        (3, "completeness"),
        (4, "accuracy"),
        (6, "timeliness"),
    ]
    _, hold_reasons = zip(
        *collect_sorted_rows(
            with_release_status(records_df.selectExpr("*", "1 AS delivery_id")),
            "row_no",
            "held_for",
        )
    )
    assert hold_reasons == (
        "consistency",
        "consistency",
        "schema",
        "accuracy",
        None,
        "timeliness",
    )


def test_failures_by_rule_and_by_organiser(spark):
    field_overrides = [{}, {"city": " "}, {"city": None}, {"title": None, "city": ""}]
    records_df = events(
        spark, *[event(entity=" A", **overrides) for overrides in field_overrides]
    )
    assert collect_sorted_rows(validation.rule_failures(records_df)) == [
        ("city", "blank", 2, 2),
        ("city", "required", 1, 3),
        ("title", "required", 1, 4),
    ]
    assert collect_sorted_rows(
        validation.rejections_by_sender(records_df, "entity")
    ) == [("A", 4, 3, 0.75, "city")]


def test_run_outcomes_and_failure_streaks(spark):
    run_events = [
        ("a", "FAIL"),
        ("b", "FAIL"),
        ("c", "FAIL"),
        ("c", "COMPLETE"),
        ("d", "FAIL"),
        ("e", "START"),
    ]
    job = {"namespace": "east", "name": "gate"}
    rows = [
        (
            datetime(2026, 7, 1, hour, tzinfo=UTC),
            event_type,
            {"run_id": run_id},
            job,
            "p",
        )
        for hour, (run_id, event_type) in enumerate(run_events)
    ]
    outcomes_df = runs.outcomes(create_small_df(spark, rows, RUN_LOG_SCHEMA))
    assert [
        outcome for _, outcome in collect_sorted_rows(outcomes_df, "run_id", "outcome")
    ] == ["FAIL", "FAIL", "COMPLETE", "FAIL", "OPEN"]
    assert collect_sorted_rows(
        runs.failure_streaks(outcomes_df).drop("last_success_at")
    ) == [("east", "gate", 5, 3, 1, 2, 1)]


def test_header_drift(spark):
    files_df = create_small_df(
        spark,
        [(7, "city,budget"), (9, "budget,x,city\n1")],
        "file_id bigint, content string",
    )
    assert collect_sorted_rows(csv_files.header_drift(files_df)) == [
        ("budget", None, 2, 7, 1, 2),
        ("city", "city", 2, 7, 1, 3),
        ("x", None, 1, 9, 2, 2),
    ]


def test_ranking_metrics(spark):
    rows = [
        (1, row_no, label, 1 / row_no)
        for row_no, label in enumerate([0, 1, None, 1], 1)
    ]
    rows += [(2, 1, 1, 0.5), (2, 2, 0, 0.5), (3, 1, 0, 0.9)]
    scores_df = create_small_df(
        spark, rows, "question_id bigint, row_no bigint, label int, overlap double"
    )
    assert collect_sorted_rows(
        evaluation.compute_ranking_metrics(scores_df, ["overlap"])
    ) == [("overlap", 2, 0.75, 0.75)]


def test_out_of_vocabulary_words_and_id_lookup(spark):
    questions_df = create_questions_df(
        spark, "rare known rare", "Rare gov-2026-0001, GOV-2026-0002?"
    )
    texts_df = create_small_df(spark, [("rare rare",)], "text string")
    vocabulary_df = create_small_df(
        spark, [(word,) for word in "known gov 2026 0001".split()], "token string"
    )
    assert collect_sorted_rows(
        evaluation.find_unknown_words(questions_df, texts_df, vocabulary_df)
    ) == [("0002", 1, 0), ("rare", 2, 1)]
    answers_df = answer_by_id(questions_df, events(spark, event(1)))
    assert collect_sorted_rows(answers_df.drop("text")) == [
        (1, "GOV-2026-0001", True),
        (1, "GOV-2026-0002", False),
    ]


def test_prompts_number_hits_by_rank(spark):
    hits_df = create_small_df(
        spark,
        [(0, 2, "second"), (0, 1, "first")],
        "question_id bigint, rank int, text string",
    )
    assert collect_sorted_rows(
        answers.prompts(
            create_questions_df(spark, "why", None), hits_df, "{context}|{question}"
        )
    ) == [
        (0, "[1] first\n[2] second|why", "[1] first [2] second|why"),
        (1, "|", "|"),
    ]

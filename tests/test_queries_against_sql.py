"""Compare every query expressible in SQL with its reference SQL, run by DuckDB on the same tables."""

from functools import partial

import pytest

from civiclake.queries import (
    daily,
    daily_sql,
    ingestion,
    ingestion_sql,
    lakehouse,
    lakehouse_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    search,
    search_sql,
    streams,
    streams_sql,
)
from civiclake.runtime import scratch_scope
from tests.support import assert_same_table, run_concurrently, run_sql

CASES = [
    (ingestion.ingest_job, ingestion_sql.INGESTED_MESSAGES),
    (ingestion.csv_scan, ingestion_sql.CSV_RECORDS),
    (ingestion.export_header_drift, ingestion_sql.HEADERS_IN_USE),
    (ingestion.csv_export, ingestion_sql.EXPORTED_RECORDS),
    (ingestion.validate_records, ingestion_sql.VALID_RECORDS),
    (ingestion.rejected_records, ingestion_sql.REJECTED_RECORDS),
    (ingestion.rule_failures, ingestion_sql.RULE_FAILURES),
    (ingestion.rejections_by_organiser, ingestion_sql.REJECTIONS_BY_ORGANISER),
    (ingestion.decode_messages, ingestion_sql.DECODED_MESSAGES),
    (ingestion.message_schema_drift, ingestion_sql.MEMBER_TYPES),
    (lakehouse.lakehouse_job, lakehouse_sql.GOLD_COUNTS),
    (lakehouse.lakehouse_from_raw_files, lakehouse_sql.SILVER_FROM_RAW_FILES),
    (lakehouse.silver_clean, lakehouse_sql.SILVER),
    (lakehouse.merge_upsert, lakehouse_sql.MERGED_SILVER),
    (lakehouse.merge_batch_check, lakehouse_sql.BATCH_CHECKS),
    (lakehouse.merge_change_feed, lakehouse_sql.CHANGE_FEED),
    (lakehouse.lookup_events, lakehouse_sql.CHANGED_EVENTS),
    (lakehouse.enforced_append, lakehouse_sql.FILE_APPENDS),
    (lakehouse.top_cities_and_types, lakehouse_sql.TOP_LABELS),
    (lakehouse.gold_cube, lakehouse_sql.CUBE),
    (lakehouse.gold_incremental_refresh, lakehouse_sql.CITY_MOVEMENTS),
    (lakehouse.layer_reconciliation, lakehouse_sql.DELIVERY_RECONCILIATION),
    (quality.quality_gate_job, quality_sql.ROUTED_ROWS),
    (quality.gate_by_delivery, quality_sql.DELIVERY_VERDICTS),
    (quality.release_quarantined_rows, quality_sql.RELEASE_VERDICTS),
    (quality.profile_records, quality_sql.PROFILE),
    (quality.quality_report, quality_sql.CHECK_REPORT),
    (quality.expectation_suite, quality_sql.EXPECTATION_RESULTS),
    (quality.quality_violation_rows, quality_sql.VIOLATION_ROWS),
    (quality.conflicting_requests, quality_sql.CONFLICTING_REQUESTS),
    (quality.run_outcomes, quality_sql.RUN_OUTCOMES),
    (quality.job_failure_streaks, quality_sql.FAILURE_STREAKS),
    (reports.daily_active_events, reports_sql.ACTIVE_EVENTS_PER_DAY),
    (reports.venue_clashes, reports_sql.VENUE_CLASHES),
    (reports.organiser_activity, reports_sql.ORGANISER_PROGRAMMES),
    (reports.link_resubmissions, reports_sql.RESUBMISSION_GROUPS),
    (reports.group_organiser_spellings, reports_sql.SPELLING_GROUPS),
    (search.search_job, search_sql.FINAL_HITS),
    (search.search_published_events, search_sql.PUBLISHED_HITS),
    (search.render_documents, search_sql.DOCUMENTS),
    (search.chunk_documents, search_sql.CHUNKS),
    (search.embed_chunks, search_sql.CHUNK_EMBEDDINGS),
    (search.vector_search, search_sql.VECTOR_HITS),
    (search.bm25_index, search_sql.TERM_WEIGHTS),
    (search.bm25_search, search_sql.KEYWORD_HITS),
    (search.bm25_search_words, search_sql.KEYWORD_HITS_BY_WORD),
    (search.search_long_documents, search_sql.PASSAGE_HITS),
    (search.hybrid_search, search_sql.FUSED_HITS),
    (search.build_prompts, search_sql.PROMPTS),
    (search.retrieval_metrics, search_sql.RETRIEVAL_METRICS),
    (search.rerank_candidates, search_sql.RERANKED_PAIRS),
    (search.ranking_evaluation, search_sql.RANKING_QUALITY),
    (search.unknown_question_words, search_sql.UNKNOWN_WORDS),
    (search.answer_id_questions, search_sql.ID_ANSWERS),
    (search.answer_field_questions, search_sql.FIELD_ANSWERS),
    (search.search_index_refresh, search_sql.CHUNK_CHANGES),
    (streams.stream_ingest_job, streams_sql.MESSAGE_VERDICTS),
    (streams.stream_ingest_counts, streams_sql.HOURLY_COUNTS),
    (streams.stream_silver, streams_sql.SILVER_FROM_MESSAGES),
    (streams.stream_gold_counts, streams_sql.GOLD_FROM_MESSAGES),
    (streams.stream_upsert, lakehouse_sql.MERGED_SILVER_WITH_LAST_CHANGE),
    (streams.stream_quality_report, streams_sql.MESSAGE_CHECK_REPORT),
    (streams.stream_consistency_alerts, streams_sql.CONSISTENCY_ALERTS),
    (streams.stream_search_index, streams_sql.INDEXED_CHUNKS),
    (streams.stream_answer_questions, streams_sql.ANSWERS),
    (daily.daily_run, daily_sql.TASK_OUTCOMES),
]

DATASET_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run only the selected test cases concurrently and return their futures, keyed by (query, data_dir)."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["query"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]

    def run_query(query, data_dir):
        with scratch_scope():
            return query(spark, data_dir).toArrow()

    return run_concurrently({case: partial(run_query, *case) for case in cases})


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(request, results, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(results[query, data_dir].result(), run_sql(sql, data_dir))

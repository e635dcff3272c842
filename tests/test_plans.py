"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from civiclake.operators.merge import EVENT_MERGE
from civiclake.queries import ingestion, lakehouse, quality, reports, search
from civiclake.runtime import materialize
from tests.support import get_physical_plan

JVM_ONLY_QUERIES = [
    ingestion.csv_scan,
    ingestion.decode_messages,
    ingestion.rejections_by_organiser,
    lakehouse.gold_cube,
    lakehouse.merge_change_feed,
    lakehouse.layer_reconciliation,
    quality.conflicting_requests,
    quality.job_failure_streaks,
    reports.daily_active_events,
    search.chunk_documents,
    search.rerank_candidates,
]


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_single_partition_or_broadcast(
    spark, sample_dir, like_a_cluster, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_export_files_are_scanned_once(spark, sample_dir):
    assert (
        get_physical_plan(ingestion.csv_scan(spark, sample_dir)).count("FileScan") == 1
    )


def test_validation_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        ingestion.validate_records(spark, sample_dir)
    )


def test_payload_is_parsed_once_with_multiple_filters(spark, sample_dir):
    filtered_df = ingestion.decode_messages(spark, sample_dir).filter(
        "city != '' AND title != '' AND well_formed"
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1


def test_exact_vector_search_shuffles_only_records_and_hits(spark, sample_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(search.vector_search(spark, sample_dir)),
    )
    assert shuffle_keys == ["question_id", "request_id"]


def test_merged_silver_aggregation_shuffles_each_side_once_and_prunes_title(
    spark, sample_dir
):
    plan_lines = get_physical_plan(
        lakehouse.top_cities_and_types(spark, sample_dir)
    ).splitlines()
    assert (
        sum("Exchange hashpartitioning(request_id" in line for line in plan_lines) == 2
    )
    assert not [
        line
        for line in plan_lines
        if "title" in line and not re.search("Filter|FileScan", line)
    ]


def test_small_merge_does_not_shuffle_large_target(spark):
    target_df = spark.range(10**10).selectExpr(
        "string(id) AS request_id", "'hall' AS venue", "'town' AS city"
    )
    source_df = materialize(
        target_df.filter("false").unionByName(
            spark.sql("SELECT '7' request_id, 'a' venue, 'b' city")
        )
    )
    plan = get_physical_plan(EVENT_MERGE.written_rows(target_df, source_df))
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Project.*\n.*Range", plan
    ), plan

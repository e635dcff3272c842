"""Tests for code paths specific to large or skewed tables, triggered by lowering their thresholds."""

import random

import pytest
from pyspark.sql import functions as F

from civiclake.operators import components, skew
from civiclake.operators.ranking import top_k_per_group
from civiclake.queries import (
    lakehouse,
    lakehouse_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    search,
    search_sql,
)
from civiclake.runtime import create_small_df
from civiclake.sources import csv_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    remainder = F.col("id") % 3
    return spark.range(9_000).withColumn(
        "key", F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
    )


def get_max_group_size(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, lopsided, monkeypatch, how
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    lookup_df = spark.range(0, 9_000, 2).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.join_lookup(lopsided, lookup_df, ["key"], how)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", how))
    assert get_max_group_size(joined_df, F.spark_partition_id()) < 2_000


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    facts_df = spark.range(0, 16_000, numPartitions=32).select(
        F.expr("id % 2 * id AS key")
    )
    joined_df = skew.join_lookup(facts_df, spark.range(16_000).toDF("key"), ["key"])
    assert get_max_group_size(joined_df, F.spark_partition_id()) < 3_200


def test_small_lookup_is_broadcast_without_sampling(spark, lopsided, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    monkeypatch.delattr(skew, "_salts_of_hot_keys")
    assert "Broadcast" in get_physical_plan(
        skew.join_lookup(lopsided, spark.range(5).toDF("key"), ["key"])
    )


@pytest.mark.parametrize("limit", [1, 10], ids=["joined", "filtered"])
def test_lookup_join_returns_matching_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "_VALUES_IN_A_FILTER", limit)
    keys_df = create_small_df(spark, [(-(2**63),), (3,), (3,), (7,)], "id bigint")
    assert (
        collect_sorted_rows(
            skew.lookup_join(
                keys_df, spark.range(5).withColumn("twice", F.col("id") * 2), ["id"]
            )
        )
        == [(3, 6)] * 2
    )


def test_hot_key_is_scanned_in_ordered_blocks(lopsided):
    assert (
        get_max_group_size(
            skew.assign_ordered_blocks(lopsided, ["key"], ["id"]), "block"
        )
        < 2_000
    )
    lagged_df = skew.with_previous_row(lopsided, ["key"], ["id"], ["id"]).filter(
        "previous IS NOT NULL"
    )
    gap_counts_df = lagged_df.groupBy("key", F.expr("id - previous.id AS gap")).count()
    assert collect_sorted_rows(gap_counts_df) == [(None, 3, 2_999), (0, 3, 2_999)]


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    assert "Partial" in get_physical_plan(top_k_per_group(lopsided, ["key"], ["id"], 2))
    large_k_df = top_k_per_group(lopsided, ["key"], ["id"], 1_500).filter("key = 0")
    assert collect_sorted_rows(large_k_df, "rank", "id") == [
        (rank + 1, 3 * rank) for rank in range(1_500)
    ]


def test_large_file_records_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_RUN", 3)
    contents = [(1, "city\n" + "\n".join(map(str, range(1, 901)))), (2, "city\n1")]
    records_df = csv_files.parse_records_by_name(
        create_small_df(spark, contents, "file_id bigint, content string")
    )
    assert records_df.filter("city = record_no").count() == 901
    assert get_max_group_size(records_df, F.spark_partition_id()) < 200


def test_connected_components_span_partitions(spark):
    node_ids = random.Random(1).sample(range(10**6), 900)
    chain = node_ids[:500]
    star = node_ids[500:800]
    pairs = node_ids[800:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(pairs[::2], pairs[1::2]),
    ]
    components_df = components.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    groups = {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }
    assert groups == {
        frozenset(chain),
        frozenset(star),
        *map(frozenset, zip(pairs[::2], pairs[1::2])),
    }
    assert components_df.count() == len(node_ids)


CASES = [
    (lakehouse.merge_batch_check, lakehouse_sql.BATCH_CHECKS),
    (quality.quality_violation_rows, quality_sql.VIOLATION_ROWS),
    (quality.job_failure_streaks, quality_sql.FAILURE_STREAKS),
    (reports.venue_clashes, reports_sql.VENUE_CLASHES),
    (reports.link_resubmissions, reports_sql.RESUBMISSION_GROUPS),
    (search.ranking_evaluation, search_sql.RANKING_QUALITY),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_results_match_sql_when_every_repeated_key_is_hot(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "_SAMPLED_ROWS_PER_HOT_KEY", 2)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 1) AS key")
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(id) AS key")
    might_match = skew.bloom_filter_condition(df, keys_df, "key")
    candidate_keys = {row.key for row in df.filter(might_match).collect()}
    assert candidate_keys >= set(range(0, 20_000, 10)) and len(candidate_keys) < 2_400
    assert df.filter(~might_match).count() == 20_000 - len(candidate_keys)
    assert df.filter(skew.bloom_filter_condition(df, keys_df.limit(0), "key")).isEmpty()

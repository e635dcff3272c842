import pytest
from pyspark.sql import functions as F

from civiclake.operators import profile, quality
from civiclake.operators.quality import CHECKS, NotNull, QualityRules
from civiclake.queries.lakehouse import silver_rows
from civiclake.queries.quality import approx_distinct_profile, approx_frequent_values
from civiclake.queries.reports import approx_duration_quantiles
from civiclake.schema import FIELDS
from tests.support import event, events, collect_sorted_rows, run_sql

END_DATES = ("3/8/2026", "3/9/2026", "6/7/2026", "6/8/2026")
START_DATES = ("12/31/2025", "1/1/2026", "12/31/2027", "1/1/2028")

BOUNDARY_CASES = {
    "nothing": ([], {}),
    "exact repeats": ([event(), event()], {}),
    "blanks and unparseable dates": (
        [event(title=" ", start_date="soon", venue=None)],
        {},
    ),
    "a final line feed": ([event(request_id="GOV-2026-0001\n")], {}),
    "null cells": (
        [event(entity=None, title=None)],
        {"completeness": 2, "failed_expectations": 1},
    ),
    "spans of -1, 0, 90 and 91 days": (
        [event(n, end_date=end) for n, end in enumerate(END_DATES)],
        {"accuracy": 2},
    ),
    "starts at the edges": (
        [event(n, start_date=day, end_date=day) for n, day in enumerate(START_DATES)],
        {"timeliness": 2},
    ),
    "two cities": (
        [event(city="A"), event(city="B")],
        {"consistency": 1, "uniqueness": 1},
    ),
    "a city and none": (
        [event(), event(city=None)],
        {"uniqueness": 1, "failed_expectations": 1},
    ),
    "a padded id": (
        [event(request_id="GOV-2026-0001\r")],
        {"validity": 1, "failed_expectations": 1},
    ),
    "null ids": (
        [event(request_id=None, city="A"), event(request_id=None, city="B")],
        {"completeness": 2, "uniqueness": 1, "validity": 2, "failed_expectations": 1},
    ),
}


@pytest.mark.parametrize(
    ("records", "expected"), BOUNDARY_CASES.values(), ids=BOUNDARY_CASES
)
def test_quality_checks_handle_boundary_cases(spark, records, expected):
    metrics = quality.measure(quality.distinct_rows(events(spark, *records))).first()
    assert {
        name: metrics[name]
        for name in (*CHECKS, "failed_expectations")
        if metrics[name]
    } == expected
    assert metrics.passed == (not expected)


def test_thresholds_and_expectations_are_configurable(spark):
    rules = QualityRules(longest_span_days=1, expectations=[NotNull("venue")])
    records_df = events(spark, event(venue=None, city=None))
    assert collect_sorted_rows(
        quality.measure(records_df, rules=rules), "accuracy", "failed_expectations"
    ) == [(1, 1)]
    assert collect_sorted_rows(quality.expectation_results(records_df, rules)) == [
        ("not_null", "venue", 1, 1, False, False)
    ]


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    records_pdf = run_sql("FROM event_records", data_dir).to_pandas()
    estimates = approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(FIELDS)
    for column, non_null_count, estimate in estimates:
        assert non_null_count == records_pdf[column].count()
        assert estimate == pytest.approx(records_pdf[column].nunique(), rel=0.05)


def test_finds_all_frequent_values(spark, data_dir):
    records_pdf = run_sql("FROM event_records", data_dir).to_pandas()
    exact_counts = {
        (column, value): count
        for column in FIELDS
        for value, count in records_pdf[column].value_counts().items()
    }
    approx_counts = {
        (column, value): count
        for column, value, count in approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.01 * len(records_pdf)
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * len(records_pdf)
        assert abs(estimate - exact_counts[key]) <= 0.0025 * len(records_pdf)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = (
        F.when(F.col("id") % 90 == 0, "")
        .when(F.col("id") % 250 == 1, "rare")
        .otherwise(F.col("id").cast("string"))
    )
    [(_, frequent_value, estimate)] = profile.frequent_values(
        spark.range(180_000).select(value_col.alias("v")), ["v"]
    ).collect()
    assert frequent_value == "" and estimate == pytest.approx(2_000, abs=450)


def test_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    durations_by_type = (
        silver_rows(spark, data_dir)
        .select("event_type", "duration_days")
        .toPandas()
        .groupby("event_type")
    )
    quantiles = approx_duration_quantiles(spark, data_dir).collect()
    assert {
        row.event_type: row.event_count for row in quantiles
    } == durations_by_type.size().to_dict()
    for row in quantiles:
        days = durations_by_type.get_group(row.event_type).duration_days
        for probability, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in days.values
            assert (
                (days < estimate).mean() - 0.005
                <= probability
                <= (days <= estimate).mean() + 0.005
            )

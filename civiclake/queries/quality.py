"""Data quality and run log queries."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import profile, quality, runs
from civiclake.operators.skew import join_lookup
from civiclake.plans.quality_gate import QualityGate
from civiclake.runtime import materialize, run_concurrently, scratch_dir
from civiclake.sources.inputs import read_table

EXPORTS = ("event_records", "reviewed_records")


def _read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_records")


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on each export as a whole and return its rows from production or quarantine."""

    def run_quality_gate(table_name: str) -> DataFrame:
        gate = QualityGate(spark, scratch_dir(spark, "gate"))
        result = gate.run(read_table(spark, data_dir, table_name))
        label_cols = [
            F.lit(table_name).alias("source_table"),
            F.lit(result.destination).alias("destination"),
        ]
        return gate.stored_rows(result).select(*label_cols, "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(run_quality_gate, name) for name in EXPORTS]),
    )


def gate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate per delivery so that one bad file doesn't block the rest."""
    return QualityGate(spark, scratch_dir(spark, "gate")).run_each(
        _read_event_records(spark, data_dir)
    )


def release_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery, release valid rows from failed ones, and return all quarantined rows with their status."""
    gate = QualityGate(spark, scratch_dir(spark, "gate"))
    gate.run_each(_read_event_records(spark, data_dir))
    return gate.release()


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export: size, null counts per field, duplicate rows and duplicate IDs."""
    return profile.profile(
        profile.count_duplicates(_read_event_records(spark, data_dir))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each of the six quality checks."""
    metrics_df = quality.measure(
        quality.distinct_rows(_read_event_records(spark, data_dir))
    )
    return quality.check_results(metrics_df).drop("rows_checked")


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each column expectation and of the overall suite."""
    return quality.expectation_results(
        quality.distinct_rows(_read_event_records(spark, data_dir))
    )


def quality_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate each quality check."""
    return quality.violation_rows(_read_event_records(spark, data_dir))


def conflicting_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with conflicting versions and the fields that differ."""
    return profile.find_conflicting_versions(_read_event_records(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count for each field."""
    return profile.distinct_estimates(_read_event_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's values with a frequency of approximately 1% or more."""
    return profile.frequent_values(_read_event_records(spark, data_dir))


def record_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery, append its start and end events to a copy of the run log, and read back the new events."""
    gate = QualityGate(spark, scratch_dir(spark, "gate"))
    gate.run_log.append(read_table(spark, data_dir, "run_log"))
    group_cols = ["delivery_id"]
    results_df = quality.measure(
        quality.distinct_rows(_read_event_records(spark, data_dir), group_cols),
        group_cols,
    ).select(*group_cols, "passed")
    recorded_runs_df = gate.record_runs(materialize(results_df), *group_cols)
    events_df = runs.flatten(gate.run_log.read())
    return join_lookup(events_df, recorded_runs_df, ["run_id"]).select(
        *group_cols, *events_df.columns
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and outcome of each logged run."""
    return runs.outcomes(read_table(spark, data_dir, "run_log"))


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's longest and current streaks of consecutive failed runs."""
    return runs.failure_streaks(run_outcomes(spark, data_dir))

"""Run outcomes and job statistics derived from the run log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.skew import assign_ordered_blocks

_JOB_KEY = ("job_namespace", "job_name")


def flatten(events: DataFrame) -> DataFrame:
    return events.select(
        "event_type",
        "event_time",
        F.col("run.run_id").alias("run_id"),
        F.col("job.namespace").alias("job_namespace"),
        F.col("job.name").alias("job_name"),
        "producer",
    )


def outcomes(events: DataFrame) -> DataFrame:
    """Return each run's earliest start, latest end and outcome. FAIL wins ties; a run with no end event is OPEN."""

    def get_event_time(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    failed_at = F.max(get_event_time("FAIL"))
    ended_at = F.greatest(failed_at, F.max(get_event_time("COMPLETE")))
    outcome = (
        F.when(ended_at.isNull(), "OPEN")
        .when(ended_at == failed_at, "FAIL")
        .otherwise("COMPLETE")
    )
    return (
        flatten(events)
        .groupBy(*_JOB_KEY, "run_id")
        .agg(
            F.min(get_event_time("START")).alias("started_at"),
            ended_at.alias("ended_at"),
            outcome.alias("outcome"),
        )
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each job's run counts, longest and current failure streaks, and last success time.

    A job's history may be too large for one task, so streaks are computed per block. Streaks that span blocks
    are then merged using each block's leading and trailing failure counts.
    """
    outcome = F.col("outcome")
    order = ["ended_at", "run_id"]
    running_window = (
        Window.partitionBy(*_JOB_KEY, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    streaks = (
        assign_ordered_blocks(runs, _JOB_KEY, order)
        .withColumn("successes", F.count_if(outcome == "COMPLETE").over(running_window))
        .groupBy(*_JOB_KEY, "block", "successes")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(outcome == "FAIL").alias("failed_runs"),
            F.count_if(outcome == "OPEN").alias("open_runs"),
            F.max(F.when(outcome == "COMPLETE", F.col("ended_at"))).alias(
                "last_success_at"
            ),
        )
    )
    totals = [F.sum(name).alias(name) for name in ("runs", "failed_runs", "open_runs")]
    last_success = F.max("last_success_at").alias("last_success_at")
    block_summary = F.struct(
        "block",
        F.sum(F.when(F.col("successes") == 0, F.col("failed_runs")).otherwise(0)).alias(
            "leading"
        ),
        F.max("failed_runs").alias("longest"),
        F.when(F.max("successes") > 0, F.max_by("failed_runs", "successes")).alias(
            "after_last_success"
        ),
    )
    blocks = streaks.groupBy(*_JOB_KEY, "block").agg(
        *totals, last_success, block_summary.alias("shape")
    )

    def merge_block(acc: Column, block: Column) -> Column:
        merged_streak = acc["current_streak"] + block["leading"]
        return F.struct(
            F.greatest(acc["longest_streak"], merged_streak, block["longest"]).alias(
                "longest_streak"
            ),
            F.coalesce(block["after_last_success"], merged_streak).alias(
                "current_streak"
            ),
        )

    initial_state = F.expr("struct(0L AS longest_streak, 0L AS current_streak)")
    # The collected list is bounded: a job has at most one block per shuffle partition.
    streak = F.aggregate(
        F.sort_array(F.collect_list("shape")), initial_state, merge_block
    )
    jobs = blocks.groupBy(*_JOB_KEY).agg(*totals, streak.alias("streak"), last_success)
    return jobs.select(
        *_JOB_KEY, "runs", "failed_runs", "open_runs", "streak.*", "last_success_at"
    )

"""Date and venue reports on the events in the silver table.

Events are aggregated by day before any window function runs. Window partition size is therefore bounded by the
number of days, however many events a venue or organiser has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.functions.text import strip
from civiclake.operators.quality import EVENT_QUALITY
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize
from civiclake.schema import KEY


def _cumulative_window(partition_cols: list[str], *order_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _ends_after_start() -> Column:
    return F.col("end_date") >= F.col("start_date")


def daily_activity(
    silver: DataFrame, max_span_days: int = EVENT_QUALITY.longest_span_days
) -> DataFrame:
    """Count active events, starting events and distinct organisers per city and day, skipping implausible durations."""
    valid_events = silver.filter(
        F.datediff("end_date", "start_date").between(0, max_span_days)
    )
    event_days = valid_events.withColumn(
        "event_day", F.explode(F.sequence("start_date", "end_date"))
    )
    return event_days.groupBy("city", "event_day").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("event_day") == F.col("start_date")).alias("starting"),
        F.count_distinct("entity").alias("organisers"),
    )


def clashes(silver: DataFrame) -> DataFrame:
    """For each event that overlaps others at its venue, count the overlaps in total and with other organisers.

    Uses a sweep line to avoid a self-join. The events overlapping a given event are those started by its end date,
    minus those ended before its start date, and both are running counts over the venue's dates. The counts are
    computed once per venue and once per venue and organiser.
    """
    valid_events = silver.filter(_ends_after_start() & (strip("venue") != ""))
    events = materialize(
        valid_events.select(KEY, "city", "venue", "entity", "start_date", "end_date")
    )
    endpoints = events.select(
        KEY,
        "city",
        "venue",
        "entity",
        F.posexplode(F.array("start_date", "end_date")).alias("edge", "day"),
    )
    with_terms = endpoints
    for name, partition_cols in {
        "everyone": ["city", "venue"],
        "own": ["city", "venue", "entity"],
    }.items():
        terms = _overlap_terms(endpoints, partition_cols).withColumnRenamed(
            "term", name
        )
        with_terms = join_lookup(
            with_terms, terms, [*partition_cols, "day", "edge"], keys_from=endpoints
        )
    totals = with_terms.groupBy(KEY, "city", "venue").agg(
        (F.sum("everyone") - 1).alias("clashes"),
        (F.sum("everyone") - F.sum("own")).alias("other_entity_clashes"),
    )
    return totals.filter(F.col("clashes") > 0)


def _overlap_terms(endpoints: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Compute a ``term`` per start (edge 0) and end (edge 1). An event's terms sum to its overlaps, itself included."""
    running_window = _cumulative_window(partition_cols, "day", "edge")
    is_last_day = F.col("edge") == 1
    started_count = F.sum(F.when(is_last_day, 0).otherwise(F.col("count"))).over(
        running_window
    )
    ended_count = F.sum(F.when(is_last_day, F.col("count")).otherwise(0)).over(
        running_window
    )
    daily_counts = endpoints.groupBy(*partition_cols, "day", "edge").count()
    return daily_counts.withColumn(
        "term", F.when(is_last_day, started_count).otherwise(-ended_count)
    ).drop("count")


def organiser_stats(silver: DataFrame) -> DataFrame:
    """Return each organiser's event count, cities, date range, exact median duration and number of active days."""
    valid_events = silver.filter(_ends_after_start())
    events = materialize(
        valid_events.select("entity", "city", "start_date", "end_date", "duration_days")
    )
    return (
        _city_coverage(events)
        .join(_count_active_days(events), "entity")
        .join(_median_duration(events), "entity")
        .select(
            "entity",
            "event_count",
            "cities",
            "top_city",
            "first_start",
            "last_end",
            "median_days",
            "busy_days",
        )
    )


def _city_coverage(events: DataFrame) -> DataFrame:
    city_counts = events.groupBy("entity", "city").count()
    return city_counts.groupBy("entity").agg(
        F.sum("count").alias("event_count"),
        F.count("*").alias("cities"),
        F.min(F.struct(-F.col("count"), "city"))["city"].alias("top_city"),
    )


def _count_active_days(events: DataFrame) -> DataFrame:
    intervals = events.groupBy("entity", "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    preceding_rows = (
        Window.partitionBy("entity")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_days = F.datediff("end_date", "start_date") + 1
    days_after_prev_end = F.datediff("end_date", F.max("end_date").over(preceding_rows))
    return (
        intervals.withColumn(
            "new_days",
            F.greatest(F.least(interval_days, days_after_prev_end), F.lit(0)),
        )
        .groupBy("entity")
        .agg(
            F.min("start_date").alias("first_start"),
            F.max("end_date").alias("last_end"),
            F.sum("new_days").alias("busy_days"),
        )
    )


def _median_duration(events: DataFrame) -> DataFrame:
    upper_median = F.min(
        F.when(F.col("up_to") * 2 > F.col("total"), F.col("duration_days"))
    )
    median = (_percentile(50) + upper_median) / 2
    return (
        _duration_histogram(events, "entity")
        .groupBy("entity")
        .agg(median.alias("median_days"))
    )


def duration_quantiles(
    silver: DataFrame, by: str = "event_type", percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute ``duration_days`` percentiles per group. Durations are whole days, so a histogram gives exact results."""
    percentiles = [_percentile(percent).alias(f"p{percent}") for percent in percents]
    return (
        _duration_histogram(silver, by)
        .groupBy(by)
        .agg(F.sum("count").alias("event_count"), *percentiles)
    )


def _duration_histogram(events: DataFrame, by: str) -> DataFrame:
    """Return the event ``count``, cumulative count (``up_to``) and group ``total`` for each group and duration."""
    return (
        events.groupBy(by, "duration_days")
        .count()
        .withColumn(
            "up_to", F.sum("count").over(_cumulative_window([by], "duration_days"))
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy(by)))
    )


def _percentile(percent: int) -> Column:
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("duration_days"))
    )

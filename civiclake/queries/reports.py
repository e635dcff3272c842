"""Reports on event schedules, organisers and resubmissions."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators import calendar, linking
from civiclake.queries.ingestion import validate_records
from civiclake.queries.lakehouse import silver_rows


def daily_active_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active events per city and day."""
    return calendar.daily_activity(silver_rows(spark, data_dir))


def venue_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events booked at the same venue with overlapping date ranges."""
    return calendar.clashes(silver_rows(spark, data_dir))


def organiser_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organiser's event count, city coverage, median event duration and number of active days."""
    return calendar.organiser_stats(silver_rows(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration quantiles per event type."""
    return calendar.duration_quantiles(silver_rows(spark, data_dir))


def link_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group request IDs that refer to the same event."""
    return linking.resubmission_groups(validate_records(spark, data_dir))


def group_organiser_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of an organiser's name to its canonical spelling."""
    return linking.spelling_groups(validate_records(spark, data_dir))

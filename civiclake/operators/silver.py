"""Silver transformations: parse dates, normalize titles, compute durations and deduplicate by request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civiclake.functions.dates import duration_days, parse_date
from civiclake.functions.text import collapse_ascii_space
from civiclake.operators.ranking import first_per_key
from civiclake.schema import DATE_FIELDS, KEY


def with_dates(records: DataFrame) -> DataFrame:
    """Parse the start and end dates and add ``duration_days``. Unparseable dates become null."""
    parsed = records.withColumns({name: parse_date(name) for name in DATE_FIELDS})
    return parsed.withColumn("duration_days", duration_days("start_date", "end_date"))


def clean_records(records: DataFrame) -> DataFrame:
    return with_dates(records).withColumn("title", collapse_ascii_space("title"))


def clean(bronze: DataFrame, order: Sequence[str] = ("row_no",)) -> DataFrame:
    """Keep each request's first record by `order`, then parse dates and normalize titles. Extra columns are kept."""
    return clean_records(first_per_key(bronze, [KEY], order))

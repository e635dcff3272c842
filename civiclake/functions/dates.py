"""Date helpers for the export format: month/day/year, with optional zero padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Malformed input matches the second alternative, which captures nothing, so the cast returns null.
_MONTH_DAY_YEAR_PATTERN = r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z|.*)"


def parse_date(text: Column | str) -> Column:
    """Parse a month/day/year string. Returns null for invalid input, such as 2/30/2026 or untrimmed text.

    Reorders the parts and casts the result, which unlike ``to_date`` doesn't depend on the session's time zone or
    parser policy.
    """
    return F.regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2").try_cast("date")


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end` inclusive, so a one-day event has duration 1."""
    return F.datediff(end, start) + 1

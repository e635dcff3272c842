"""Record validation as column expressions, so that batch and streaming jobs share one set of rules."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.functions.text import strip, strip_to_null
from civiclake.schema import REQUEST_ID_PATTERN


@dataclass(frozen=True)
class Rule:
    """A predicate on a field's stripped value. `name` is reported as the rejection reason."""

    name: str
    accepts: Callable[[Column], Column]


NOT_BLANK = Rule("blank", lambda value: value != "")
VALID_DATE = Rule("date", lambda value: parse_date(value).isNotNull())


def matches(pattern: str) -> Rule:
    return Rule("pattern", lambda value: value.rlike(pattern))


# Every listed field is required. Fields with a rule are also stripped. Errors are reported in mapping order.
Rules = Mapping[str, Rule | None]

EVENT_RULES: Rules = {
    "entity": NOT_BLANK,
    "event_type": None,
    "title": NOT_BLANK,
    "start_date": VALID_DATE,
    "end_date": VALID_DATE,
    "venue_type": None,
    "venue": None,
    "city": NOT_BLANK,
    "request_id": matches(REQUEST_ID_PATTERN),
}


def _failed_rule(field: str, rule: Rule | None) -> Column:
    null_check = F.when(F.col(field).isNull(), "required")
    return (
        null_check.when(~rule.accepts(strip(field)), rule.name) if rule else null_check
    )


def _stripped_columns(rules: Rules) -> dict[str, Column]:
    return {field: strip(field) for field, rule in rules.items() if rule}


def validate(records: DataFrame, rules: Rules = EVENT_RULES) -> DataFrame:
    """Add ``accepted``, the first error (``error_field``, ``error_rule``) and ``error_count``.

    Accepted records have their checked fields stripped. Rejected records are left unchanged for correction.
    """
    failure_cols = {field: f"_{field}_failure" for field in rules}
    checked = records.withColumns(
        {
            failure_cols[field]: _failed_rule(field, rule)
            for field, rule in rules.items()
        }
    )
    failure_flags = {
        field: F.col(name).isNotNull() for field, name in failure_cols.items()
    }
    first_failure = F.coalesce(*failure_cols.values())
    results = checked.withColumns(
        {
            "accepted": first_failure.isNull(),
            "error_field": F.coalesce(
                *[F.when(failure_flags[field], field) for field in rules]
            ),
            "error_rule": first_failure,
            "error_count": reduce(
                operator.add, [flag.cast("int") for flag in failure_flags.values()]
            ),
        }
    )
    return results.withColumns(
        {
            field: F.when(F.col("accepted"), value).otherwise(F.col(field))
            for field, value in _stripped_columns(rules).items()
        }
    ).drop(*failure_cols.values())


def valid_records(records: DataFrame, rules: Rules = EVENT_RULES) -> DataFrame:
    """Return the records that pass every rule, with their checked fields stripped."""
    is_valid = reduce(
        operator.and_,
        [_failed_rule(field, rule).isNull() for field, rule in rules.items()],
    )
    return records.filter(is_valid).withColumns(_stripped_columns(rules))


def invalid_records(records: DataFrame, rules: Rules = EVENT_RULES) -> DataFrame:
    """Return the records that fail a rule, unchanged, with their first error and number of failing fields."""
    return validate(records, rules).filter(~F.col("accepted")).drop("accepted")


def validation_counts() -> list[Column]:
    """Return aggregates that count the output of `validate`: ``total``, ``accepted`` and ``rejected``."""
    accepted = F.col("accepted")
    return [
        F.count("*").alias("total"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
    ]


def rule_failures(
    records: DataFrame, order: str = "row_no", rules: Rules = EVENT_RULES
) -> DataFrame:
    """Return the failure count and first failing record per field and rule, counting all of a record's errors."""
    results = [
        F.struct(F.lit(field).alias("field"), _failed_rule(field, rule).alias("rule"))
        for field, rule in rules.items()
    ]
    failures = records.select(order, F.inline(F.array(results))).filter(
        F.col("rule").isNotNull()
    )
    return failures.groupBy("field", "rule").agg(
        F.count("*").alias("failures"), F.min(order).alias(f"first_{order}")
    )


def rejections_by_sender(
    records: DataFrame, sender_col: str, rules: Rules = EVENT_RULES
) -> DataFrame:
    """Return submitted and rejected counts and the most common error field per sender. Blank senders group as null."""
    per_error = (
        validate(records, rules)
        .groupBy(strip_to_null(sender_col).alias(sender_col), "error_field")
        .count()
    )
    is_rejected = F.col("error_field").isNotNull()
    totals = per_error.groupBy(sender_col).agg(
        F.sum("count").alias("submitted"),
        F.sum(F.when(is_rejected, F.col("count")).otherwise(0)).alias("rejected"),
        F.min(F.when(is_rejected, F.struct(-F.col("count"), "error_field")))[
            "error_field"
        ].alias("top_error_field"),
    )
    rejection_rate = (F.col("rejected") / F.col("submitted")).alias("rejected_share")
    return totals.select(
        sender_col, "submitted", "rejected", rejection_rate, "top_error_field"
    )

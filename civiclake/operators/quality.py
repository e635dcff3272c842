"""Six data quality checks and a suite of column expectations, evaluated together in a single pass.

All of them run on raw, unstripped text after exact duplicates are dropped. Unparseable dates do not count as
violations, because validation is responsible for catching them.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize
from civiclake.schema import FIELDS, KEY, REQUEST_ID_PATTERN

CHECKS = (
    "completeness",
    "accuracy",
    "consistency",
    "timeliness",
    "uniqueness",
    "validity",
)

# Row-level checks, which don't depend on other rows.
ROW_CHECKS = ("completeness", "accuracy", "timeliness", "validity")


@dataclass(frozen=True)
class NotNull:
    column: str
    name = "not_null"

    def unexpected(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class MatchRegex:
    """Expect values to match a regex. Nulls are ignored; use `NotNull` to check for them."""

    column: str
    pattern: str
    name = "match_regex"

    def unexpected(self) -> Column:
        return ~F.col(self.column).rlike(self.pattern)


@dataclass(frozen=True)
class QualityRules:
    """Quality check thresholds and column expectations."""

    required: Sequence[str] = ("entity", "title", KEY)
    longest_span_days: int = 90
    same_per_request: str = "city"
    earliest_start: date = date(2026, 1, 1)
    latest_start: date = date(2027, 12, 31)
    id_pattern: str = REQUEST_ID_PATTERN
    expectations: Sequence[NotNull | MatchRegex] = (
        NotNull(KEY),
        NotNull("entity"),
        NotNull("city"),
        MatchRegex(KEY, REQUEST_ID_PATTERN),
    )

    def with_row_violations(self, df: DataFrame) -> DataFrame:
        """Add a column with the row's violation count for each of `ROW_CHECKS`."""
        start = F.col("_start")
        with_start = df.withColumn("_start", parse_date("start_date"))
        with_span = with_start.withColumn(
            "_span", F.datediff(parse_date("end_date"), start)
        )
        violations = {
            "completeness": _count_true(
                [F.col(name).isNull() for name in self.required]
            ),
            "accuracy": _count_true(
                [~F.col("_span").between(0, self.longest_span_days)]
            ),
            "timeliness": _count_true(
                [~start.between(self.earliest_start, self.latest_start)]
            ),
            "validity": _count_true(
                [F.col(KEY).isNull() | ~F.col(KEY).rlike(self.id_pattern)]
            ),
        }
        return with_span.withColumns(violations).drop("_start", "_span")

    def expectation_columns(self) -> dict[str, NotNull | MatchRegex]:
        """Return the expectations, keyed by the name of their unexpected-count column in the output of `measure`."""
        return {
            f"unexpected_{index}": expectation
            for index, expectation in enumerate(self.expectations)
        }

    def meaning(self, check: str) -> str:
        """Return a human-readable description of what a check counts, for use in reports."""
        return {
            "completeness": f"null cells in {', '.join(self.required)}",
            "accuracy": f"rows that end before their start or over {self.longest_span_days} days after it",
            "consistency": f"requests whose rows differ in {self.same_per_request}",
            "timeliness": f"rows that don't start between {self.earliest_start} and {self.latest_start}",
            "uniqueness": "rows that repeat a request id",
            "validity": "rows whose request id is missing or malformed",
        }[check]


EVENT_QUALITY = QualityRules()


def _count_true(conditions: Sequence[Column]) -> Column:
    return reduce(
        operator.add,
        [F.when(condition, 1).otherwise(0) for condition in conditions],
        F.lit(0),
    )


def distinct_rows(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return records.select(*by, *FIELDS).distinct()


def measure(
    df: DataFrame, by: Sequence[str] = (), rules: QualityRules = EVENT_QUALITY
) -> DataFrame:
    """Compute quality gate metrics for a deduplicated `df`, as one row overall or one per `by` group.

    Returns ``rows_checked``, a count for each check and expectation, ``failed_expectations`` and the overall
    ``passed`` flag. Every metric is partially aggregated before the shuffle, so a hot key, such as a placeholder id
    on a third of the rows, costs no more than any other key.
    """
    unexpected = {
        name: _count_true([item.unexpected()])
        for name, item in rules.expectation_columns().items()
    }
    flagged = rules.with_row_violations(df).withColumns(unexpected)
    aggs = {name: F.sum(name) for name in (*ROW_CHECKS, *unexpected)}
    has_conflict = F.min(rules.same_per_request) != F.max(rules.same_per_request)
    aggs |= {
        "rows_checked": F.count("*"),
        "uniqueness": F.count("*") - 1,
        "consistency": _count_true([F.col(KEY).isNotNull() & has_conflict]),
    }
    per_request = flagged.groupBy(*by, KEY).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    totals = per_request.groupBy(*by).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggs]
    )
    metrics = totals.withColumn(
        "failed_expectations", _count_true([F.col(name) > 0 for name in unexpected])
    )
    return metrics.withColumn("passed", F.greatest(*CHECKS, "failed_expectations") == 0)


def check_results(metrics: DataFrame) -> DataFrame:
    """Unpivot the output of `measure` into one row per check."""
    checks = [
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations"))
        for name in CHECKS
    ]
    results = metrics.select(
        F.inline(F.array(checks)),
        "rows_checked",
        (F.greatest(*CHECKS) == 0).alias("all_passed"),
    )
    passed = (F.col("violations") == 0).alias("passed")
    return results.select(
        "check_name", "rows_checked", "violations", passed, "all_passed"
    )


def expectation_results(
    df: DataFrame, rules: QualityRules = EVENT_QUALITY
) -> DataFrame:
    """Return one row per expectation on a deduplicated `df`, with its result and the overall suite result."""
    counts = {
        name: F.count_if(item.unexpected())
        for name, item in rules.expectation_columns().items()
    }
    totals = df.agg(
        F.count("*").alias("rows_checked"),
        *[count.alias(name) for name, count in counts.items()],
    )
    results = [
        F.struct(
            F.lit(expectation.name).alias("expectation"),
            F.lit(expectation.column).alias("column_name"),
            "rows_checked",
            F.col(name).alias("unexpected"),
            (F.col(name) == 0).alias("success"),
        )
        for expectation, name in zip(rules.expectations, counts)
    ]
    suite_success = _count_true([F.col(name) > 0 for name in counts]) == 0
    return totals.select(
        F.inline(F.array(results)), suite_success.alias("suite_success")
    )


def violation_rows(
    records: DataFrame, order: str = "row_no", rules: QualityRules = EVENT_QUALITY
) -> DataFrame:
    """Return one row per distinct record and failed check, identifying the record by its lowest `order` value."""
    deduped = rules.with_row_violations(
        records.groupBy(*FIELDS).agg(F.min(order).alias(order))
    )
    # Wrap the key in an array for a null-safe join: arrays containing null compare equal.
    flagged = materialize(
        deduped.select(
            order, F.array(KEY).alias("request"), rules.same_per_request, *ROW_CHECKS
        )
    )
    duplicate_keys = (
        flagged.groupBy("request")
        .agg(
            F.count("*").alias("versions"),
            F.min(order).alias("first"),
            (F.min(rules.same_per_request) != F.max(rules.same_per_request)).alias(
                "several_values"
            ),
        )
        .filter(F.col("versions") > 1)
    )
    request_id = F.col("request")[0]
    violations = {name: F.col(name) > 0 for name in ROW_CHECKS} | {
        "consistency": request_id.isNotNull() & F.col("several_values"),
        "uniqueness": F.col(order) > F.col("first"),
    }
    failed_checks = F.array_compact(
        F.array([F.when(condition, name) for name, condition in violations.items()])
    )
    return join_lookup(flagged, duplicate_keys, ["request"], "left").select(
        order, F.explode(failed_checks).alias("check_name"), request_id.alias(KEY)
    )

import pytest

from civiclake.operators.messages import canaries, has_canary_fault
from civiclake.operators.validation import (
    NOT_BLANK,
    invalid_records,
    matches,
    valid_records,
    validate,
)
from civiclake.runtime import create_small_df
from civiclake.sources.inputs import read_table
from tests.support import assert_same_rows, event, events, collect_sorted_rows

FIRST_ERROR_CASES = [
    ({}, None),
    ({"venue": "  ", "event_type": ""}, None),
    ({"request_id": " GOV-٢٠٢٦-٠٠٤٠\n"}, None),
    ({"start_date": "\xa002/29/2028", "end_date": "1/1/2026"}, None),
    ({"request_id": "WRONG-ID"}, ("request_id", "pattern", 1)),
    ({"request_id": "gov-2026-0040"}, ("request_id", "pattern", 1)),
    ({"request_id": "GOV-2026-00400"}, ("request_id", "pattern", 1)),
    ({"request_id": "", "start_date": ""}, ("start_date", "date", 2)),
    ({"end_date": "2/30/2026"}, ("end_date", "date", 1)),
    ({"title": " \x1f", "venue": None, "city": None}, ("title", "blank", 3)),
    ({"event_type": None, "title": ""}, ("event_type", "required", 2)),
]


def test_each_record_reports_its_first_error(spark):
    validated_rows = (
        validate(
            events(spark, *[event(**overrides) for overrides, _ in FIRST_ERROR_CASES])
        )
        .orderBy("row_no")
        .collect()
    )
    actual_errors = [
        None if row.accepted else (row.error_field, row.error_rule, row.error_count)
        for row in validated_rows
    ]
    assert actual_errors == [error for _, error in FIRST_ERROR_CASES]


def test_only_validated_fields_of_accepted_records_are_trimmed(spark):
    padded_fields = {"city": "\tأبها\xa0", "venue": " hall "}
    validated_df = validate(
        events(spark, event(**padded_fields), event(title=None, **padded_fields))
    )
    assert collect_sorted_rows(validated_df, "row_no", "city", "venue") == [
        (1, "أبها", " hall "),
        (2, "\tأبها\xa0", " hall "),
    ]


def test_every_record_is_either_valid_or_invalid(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "event_records")
    valid_df = valid_records(records_df)
    assert_same_rows(
        valid_df.select("row_no").union(invalid_records(records_df).select("row_no")),
        records_df.select("row_no"),
    )
    assert_same_rows(valid_records(valid_df), valid_df)


def test_validation_accepts_custom_rules(spark):
    rooms_df = create_small_df(
        spark,
        [(" A1 ", "east"), ("11", "west"), ("B2", " ")],
        "code string, wing string",
    )
    assert collect_sorted_rows(
        valid_records(rooms_df, {"code": matches(r"^[A-Z]\d$"), "wing": NOT_BLANK})
    ) == [("A1", "east")]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_canaries_copy_first_records_and_are_rejected(spark, count):
    records_df = events(spark, *map(event, range(count)))
    with_canaries_df = records_df.unionByName(canaries(records_df, ["row_no"]))
    assert (
        collect_sorted_rows(invalid_records(with_canaries_df), "row_no", "error_field")
        == [(1, "request_id"), (2, "start_date")][:count]
    )
    assert with_canaries_df.filter(~has_canary_fault()).count() == count

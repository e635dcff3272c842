"""Tests for column expressions against Python's string, date, CSV and JSON handling. All input is synthetic."""

import csv
import io
import itertools
import json
import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclake.functions import csv_text, json_text, text
from civiclake.functions.dates import duration_days, parse_date
from civiclake.functions.vectors import cosine
from civiclake.operators import messages
from civiclake.runtime import create_small_df
from tests.support import collect_sorted_rows

# Each example is a Spark job over many values, which is too slow to shrink; the failing value is reported instead.
batch_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def apply(spark, column_fn, values):
    df = create_small_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@batch_settings
@given(
    st.lists(
        st.text(text.WHITESPACE + "aaBBججد..!?؟-٣²😀\N{ZERO WIDTH SPACE}", max_size=25),
        min_size=60,
        max_size=60,
    )
)
def test_text_functions_match_python(spark, values):
    def apply_text_functions(value):
        tokens = text.tokens(value)
        return F.struct(
            text.strip(value),
            text.collapse_whitespace(value),
            text.words(value),
            text.sentences(value),
            text.token_counts(tokens),
        )

    for value, (stripped, collapsed, words, sentences, counts) in zip(
        values, apply(spark, apply_text_functions, values)
    ):
        assert stripped == value.strip()
        assert collapsed == " ".join(value.split())
        assert (
            words
            == "".join(
                c if c.isalpha() or c.isdecimal() else " " for c in value.lower()
            ).split()
        )
        assert sentences == (
            re.sub(r"([.!?])\s+", r"\1|", value.strip()).split("|")
            if value.strip()
            else None
        )
        assert [tuple(entry) for entry in counts] == sorted(
            Counter(value.lower().split()).items()
        )


def test_collapse_ascii_space_preserves_non_breaking_spaces(spark):
    assert apply(
        spark, text.collapse_ascii_space, [" a \t\n b\xa0\xa0c ", "\ta", None]
    ) == ["a b\xa0\xa0c", " a", None]


def test_one_line_preview_truncates_by_code_point(spark):
    assert apply(
        spark, lambda value: text.one_line_preview(value, 4), ["😀\nب😀x"]
    ) == ["😀 ب😀"]


def test_parse_date_is_month_first_and_strict(spark):
    valid_dates = {
        "1/4/2026": date(2026, 1, 4),
        "02/29/2028": date(2028, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date.min,
    }
    invalid_dates = [
        "2/29/2026",
        "13/1/2026",
        "0/1/2026",
        "1/4/26",
        "1/1/0000",
        " 1/4/2026",
        "1/4/2026\n",
        "2026-01-04",
        "٣/٣/٢٠٢٦",
        "",
        None,
    ]
    assert apply(spark, parse_date, [*valid_dates, *invalid_dates]) == [
        *valid_dates.values(),
        *[None] * len(invalid_dates),
    ]


def test_duration_includes_start_and_end_dates(spark):
    end_dates = ["1/4/2026", "1/6/2026", "1/3/2026", None]
    assert apply(
        spark,
        lambda end: duration_days(F.lit(date(2026, 1, 4)), parse_date(end)),
        end_dates,
    ) == [1, 3, 0, None]


def test_cosine_similarity_with_zero_vector_is_zero(spark):
    pairs_df = create_small_df(
        spark, [([3, 4], [4, 3]), ([0, 0], [1, 0])], "a array<float>, b array<float>"
    )
    assert [
        row[0] for row in pairs_df.select(cosine("a", "b")).collect()
    ] == pytest.approx([0.96, 0])


@batch_settings
@given(
    st.lists(
        st.lists(
            st.lists(st.text('aج ,"\r\n\\', max_size=5), min_size=1, max_size=3),
            max_size=4,
        ),
        min_size=25,
        max_size=25,
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.sampled_from(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n\r\n"]),
)
def test_csv_text_parses_python_csv_writer_output(spark, files, quoting, prefix):
    def serialize_csv(rows):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(rows)
        return prefix + buffer.getvalue()

    def parse_csv(content):
        return F.transform(
            csv_text.records(content),
            lambda record: F.transform(csv_text.cells(record), csv_text.unquote),
        )

    contents = [serialize_csv(rows) for rows in files]
    assert apply(spark, parse_csv, contents) == files
    assert apply(spark, csv_text.header, contents) == [
        rows[0] if rows else [] for rows in files
    ]


def test_long_csv_and_json_values_are_not_truncated(spark):
    long_value = 'ج "x",\\\n' * 100_000
    assert apply(
        spark, csv_text.header, ['"' + long_value.replace('"', '""') + '",b']
    ) == [[long_value, "b"]]
    payloads_df = create_small_df(
        spark, [(json.dumps({"city": long_value + "I"}),)], "payload string"
    )
    assert messages.decode(payloads_df).first().city == long_value + "I"


def decode_with_python(payload):
    def parse_nan_only(constant):
        return {"NaN": 0.0}[constant]

    try:
        parsed = json.loads(payload, parse_constant=parse_nan_only)
    except (TypeError, ValueError, KeyError):
        parsed = None
    if not isinstance(parsed, dict):
        return False, None
    return True, parsed["city"] if isinstance(parsed.get("city"), str) else None


def assert_decodes_like_python(spark, payloads):
    decoded_df = messages.decode(
        create_small_df(spark, [(payload,) for payload in payloads], "payload string"),
        ["city"],
    )
    for row in decoded_df.withColumn(
        "listed", json_text.parse_all_members(F.col("payload"))[0].isNotNull()
    ).collect():
        assert (row.well_formed, row.city) == decode_with_python(
            row.payload
        ), row.payload
        assert row.listed == row.well_formed, row.payload


def test_json_decoding_is_strict(spark):
    raw_payloads = r"""
        {"city":"x"}|{"city":5}|{"city":"5"}|{"city":""}|{"city":NaN}|{"city":"NaN"}|{"city":true}|{"city":["s"]}|{}
        {"city":"a","city":"b"}|{"city":"a","city":1}|{"city":"a","city":null}|{"City":"x"}|{"o":{"city":"x"}}
        {"city":{"k":1,"k":2}}|{"a":Infinity,"city":"x"}|{"a":[-Infinity]}|{"city":"Infinity \" I"}|{"a":1e999}
        {"city":"x"} x|{"city":"x"}{}|{"city":"x"},{"end":0}]|{"city":"x"},{}|{"city":"x",}|{'city':'x'}|{city:"x"}
        {"a":01}|{"a":"\x"}|{"city":"x|{"city":"x"|[{"city":"x"}]|null|"s"|5|{"end":1,"city":"\\"}|{"a":1}//c
    """
    escaped_key_payload = '{"' + "\\" + 'u0063ity":"x"}'
    payloads = [payload.strip() for payload in re.split(r"[|\n]", raw_payloads)]
    assert_decodes_like_python(
        spark,
        [
            None,
            ' \t{"city":" x "}\r\n',
            '{"city":"\n"}',
            "{}\x0c",
            escaped_key_payload,
            *payloads,
        ],
    )


def test_long_numbers_and_deep_nesting_are_well_formed(spark):
    assert_decodes_like_python(spark, [f'{{"extra": {"9" * 1_200}, "city": "x"}}'])
    nested_df = create_small_df(
        spark,
        [(f'{{"extra": {"[" * 1_100}{"]" * 1_100}, "city": "x"}}',)],
        "payload string",
    )
    assert messages.decode(nested_df).select("well_formed", "city").collect() == [
        (True, "x")
    ]


def test_corrupted_json_decoding_matches_python(spark):
    payload = '{"a": [1, NaN, "q\\""], "city": "x\\n\\\\", "b": {"c": null}}'
    edits = itertools.product(
        range(len(payload) + 1), range(4), ["", "\n", "Infinity", *'{}[]",:\\ 1u']
    )
    assert_decodes_like_python(
        spark,
        [
            payload[:pos] + replacement + payload[pos + length :]
            for pos, length, replacement in edits
        ],
    )


def test_schema_drift_uses_last_value_for_duplicate_keys(spark):
    payloads = [
        (1, '{"city": 1, "city": "x", "n": NaN, "": [], "o": {"k": 1}}'),
        (5, '{"city": "y", "n": false}'),
        (6, "[1]"),
    ]
    assert collect_sorted_rows(
        messages.schema_drift(
            create_small_df(spark, payloads, "msg_offset bigint, payload string")
        )
    ) == [
        ("", "array", 1, 1, 1, False),
        ("city", "string", 2, 1, 5, True),
        ("n", "boolean", 1, 5, 5, False),
        ("n", "number", 1, 1, 1, False),
        ("o", "object", 1, 1, 1, False),
    ]

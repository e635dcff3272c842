"""DuckDB SQL for the ingestion queries, and fragments shared with the other SQL modules."""

from civiclake.schema import ARABIC_HEADERS, FIELDS
from civiclake.sources.csv_files import NULL_MARKERS

FIELD_LIST = ", ".join(FIELDS)
WHITESPACE_CHARS = r"\x09-\x0d\x1c-\x1f\x85\pZ"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def day(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND {expr} NOT LIKE '%/0000'
        THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def is_request_id(expr: str) -> str:
    return rf"regexp_full_match({expr}, 'GOV-\p{{Nd}}{{4}}-\p{{Nd}}{{4}}\n?')"


def quoted_list(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


_RULE_FAILURE_CASES = {
    **{
        name: f"WHEN {strip(name)} = '' THEN 'blank'"
        for name in ("entity", "title", "city")
    },
    **{
        name: f"WHEN ({day(strip(name))}) IS NULL THEN 'date'"
        for name in ("start_date", "end_date")
    },
    "request_id": f"WHEN NOT {is_request_id(strip('request_id'))} THEN 'pattern'",
}


def validation_sql(source: str) -> str:
    """Build SQL that adds validation results to `source` and trims the validated fields of accepted rows."""
    error_structs = ", ".join(
        f"{{'field': '{name}', 'rule': CASE WHEN {name} IS NULL THEN 'required' {_RULE_FAILURE_CASES.get(name, '')} END}}"
        for name in FIELDS
    )
    trim_exprs = ", ".join(
        f"if(len(errors) = 0, {strip(name)}, {name}) AS {name}"
        for name in _RULE_FAILURE_CASES
    )
    return f"""
        SELECT * EXCLUDE (errors) REPLACE ({trim_exprs}), len(errors) = 0 AS accepted,
               errors[1].field AS error_field, errors[1].rule AS error_rule, len(errors)::INT AS error_count
        FROM (SELECT *, list_filter([{error_structs}], lambda e: e.rule IS NOT NULL) AS errors FROM {source})"""


VALID_RECORDS = f"SELECT row_no, {FIELD_LIST} FROM ({validation_sql('event_records')}) WHERE accepted"

REJECTED_RECORDS = f"""
SELECT row_no, {FIELD_LIST}, error_field, error_rule, error_count FROM ({validation_sql("event_records")}) WHERE NOT accepted
"""

RULE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, CASE WHEN {name} IS NULL THEN 'required' {_RULE_FAILURE_CASES.get(name, "")} END AS rule,
               count(*) AS failures, min(row_no) AS first_row_no
        FROM event_records WHERE rule IS NOT NULL GROUP BY rule"""
    for name in FIELDS
)

REJECTIONS_BY_ORGANISER = f"""
WITH sent AS (SELECT nullif({strip("entity")}, '') AS entity, error_field FROM ({validation_sql("event_records")})),
worst AS (
    SELECT entity, error_field FROM sent WHERE error_field IS NOT NULL GROUP BY entity, error_field
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, error_field) = 1
)
SELECT s.entity, count(*) AS submitted, count(s.error_field) AS rejected,
       count(s.error_field) / count(*) AS rejected_share, min(w.error_field) AS top_error_field
FROM sent s LEFT JOIN worst w ON s.entity IS NOT DISTINCT FROM w.entity
GROUP BY s.entity
"""

FILE_LINES = r"""
SELECT file_id, list_transform(
    regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
    lambda line: list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    )
) AS lines
FROM export_files
"""

_HEADER_TO_FIELD_CASES = " ".join(
    f"WHEN header IN ('{name}', '{arabic_header}') THEN '{name}'"
    for name, arabic_header in ARABIC_HEADERS.items()
)

HEADERS_IN_USE = f"""
SELECT header, CASE {_HEADER_TO_FIELD_CASES} END AS field, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id,
       min(place)::INT AS first_position, max(place)::INT AS last_position
FROM (SELECT file_id, unnest(lines[1]) AS header, generate_subscripts(lines[1], 1) AS place FROM ({FILE_LINES}))
GROUP BY header
"""

FILE_RECORDS = f"""
SELECT file_id, lines[1] AS header, generate_subscripts(lines[2:], 1) AS record_no, unnest(lines[2:]) AS cells
FROM ({FILE_LINES})
"""

_CELLS_BY_NAME = ", ".join(
    f"cells[least(list_position(header, '{name}'), list_position(header, '{arabic_header}'))] AS {name}"
    for name, arabic_header in ARABIC_HEADERS.items()
)

_NULL_MARKERS_AS_NULL = ", ".join(
    f"if({name} IN ({quoted_list(NULL_MARKERS)}), NULL, {name}) AS {name}"
    for name in FIELDS
)

CSV_RECORDS = f"""
SELECT file_id, record_no, {_NULL_MARKERS_AS_NULL}
FROM (SELECT file_id, record_no, {_CELLS_BY_NAME} FROM ({FILE_RECORDS}))
"""

EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in FIELDS)

EXPORTED_RECORDS = f"SELECT row_no, {EMPTY_AS_NULL} FROM event_records"

INGESTED_MESSAGES = f"""
WITH records AS (SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS n FROM ({CSV_RECORDS})),
sent AS (
    FROM records
    UNION ALL SELECT * REPLACE ('WRONG-ID' AS request_id) FROM records WHERE n = 1
    UNION ALL SELECT * REPLACE ('not a date' AS start_date) FROM records WHERE n = 2
)
SELECT {FIELD_LIST}, accepted, error_field, error_rule FROM ({validation_sql("sent")})
"""

_JSON_OBJECTS = """
SELECT msg_offset, sent_at, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS object FROM event_messages
"""

_JSON_MEMBERS = f"""
SELECT msg_offset, key AS member, type, if(type = 'VARCHAR', value ->> '$', NULL) AS text
FROM ({_JSON_OBJECTS}), json_each(object)
QUALIFY row_number() OVER (PARTITION BY msg_offset, key ORDER BY id DESC) = 1
"""

DECODED_MESSAGES = f"""
SELECT msg_offset, object IS NOT NULL AS well_formed,
       {", ".join(f"max(text) FILTER (member = '{name}') AS {name}" for name in FIELDS)}
FROM ({_JSON_OBJECTS}) LEFT JOIN ({_JSON_MEMBERS}) USING (msg_offset)
GROUP BY ALL
"""

MEMBER_TYPES = f"""
SELECT member, json_type, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       member IN ({quoted_list(FIELDS)}) AND json_type = 'string' AS expected
FROM (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(type) END AS json_type
    FROM ({_JSON_MEMBERS})
)
GROUP BY member, json_type
"""

"""DuckDB SQL for the quality and run log queries."""

from civiclake.queries.ingestion_sql import (
    EMPTY_AS_NULL,
    FIELD_LIST,
    day,
    is_request_id,
    validation_sql,
)
from civiclake.schema import FIELDS

CHECK_COLUMNS = "completeness, accuracy, consistency, timeliness, uniqueness, validity"


def _check_flags_sql(source: str, partition_key: str) -> str:
    """Build SQL that deduplicates `source` per `partition_key` and adds row-level quality check indicators."""
    return f"""
        SELECT *,
            (entity IS NULL)::INT + (title IS NULL)::INT + (request_id IS NULL)::INT AS null_cells,
            ({day("end_date")}) - ({day("start_date")}) NOT BETWEEN 0 AND 90 AS implausible,
            year({day("start_date")}) NOT IN (2026, 2027) AS untimely,
            NOT coalesce({is_request_id("request_id")}, false) AS malformed,
            request_id IS NOT NULL AND count(DISTINCT city) OVER (PARTITION BY part, request_id) > 1 AS scattered,
            row_no > min(row_no) OVER (PARTITION BY part, request_id) AS surplus
        FROM (SELECT {partition_key} AS part, {FIELD_LIST}, min(row_no) AS row_no FROM {source} GROUP BY ALL)"""


_QUALITY_METRICS = """
    count(*) AS distinct_rows, coalesce(sum(null_cells), 0)::BIGINT AS completeness,
    count(*) FILTER (implausible) AS accuracy, count(DISTINCT request_id) FILTER (scattered) AS consistency,
    count(*) FILTER (untimely) AS timeliness, count(*) FILTER (surplus) AS uniqueness,
    count(*) FILTER (malformed) AS validity,
    (count(request_id) < count(*))::INT + (count(entity) < count(*))::INT + (count(city) < count(*))::INT
        + (count(request_id) FILTER (malformed) > 0)::INT AS failed_expectations,
    if(completeness + accuracy + consistency + timeliness + uniqueness + validity + failed_expectations = 0,
       'production', 'quarantine') AS destination
"""


def quality_metrics_sql(source: str) -> str:
    return f"SELECT {_QUALITY_METRICS} FROM ({_check_flags_sql(source, '0')})"


def check_report_sql(source: str) -> str:
    return f"""
        SELECT check_name, distinct_rows AS rows_checked, violations, violations = 0 AS passed
        FROM ({quality_metrics_sql(source)}) UNPIVOT (violations FOR check_name IN ({CHECK_COLUMNS}))"""


def _routed_rows_sql(table: str) -> str:
    return f"""(
        WITH verdict AS ({quality_metrics_sql(table)}), kept AS (SELECT DISTINCT {FIELD_LIST} FROM {table})
        SELECT '{table}' AS source_table, destination, {FIELD_LIST} FROM kept, verdict WHERE destination = 'production'
        UNION ALL SELECT '{table}', destination, {EMPTY_AS_NULL} FROM kept, verdict WHERE destination = 'quarantine')"""


ROUTED_ROWS = f"{_routed_rows_sql('event_records')} UNION ALL {_routed_rows_sql('reviewed_records')}"

CHECK_REPORT = f"""
SELECT check_name, violations, passed, bool_and(passed) OVER () AS all_passed FROM ({check_report_sql("event_records")})
"""

DELIVERY_VERDICTS = f"""
SELECT part AS delivery_id, {_QUALITY_METRICS} FROM ({_check_flags_sql("event_records", "delivery_id")}) GROUP BY part
"""


def destination_rows_sql(destination: str) -> str:
    return f"""
        SELECT min(row_no) AS row_no, delivery_id, {FIELD_LIST} FROM event_records
        WHERE delivery_id IN (SELECT delivery_id FROM ({DELIVERY_VERDICTS}) WHERE destination = '{destination}')
        GROUP BY ALL"""


RELEASE_VERDICTS = f"""
WITH quarantined AS (SELECT row_no, delivery_id, {EMPTY_AS_NULL} FROM ({destination_rows_sql("quarantine")})),
alone AS (
    SELECT *, CASE WHEN NOT accepted THEN 'schema'
                   WHEN ({day("end_date")}) - ({day("start_date")}) NOT BETWEEN 0 AND 90 THEN 'accuracy'
                   WHEN year({day("start_date")}) NOT IN (2026, 2027) THEN 'timeliness' END AS fault
    FROM ({validation_sql("quarantined")})
),
verdicts AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN count(DISTINCT city) OVER request > 1 THEN 'consistency'
                   WHEN row_no > min(row_no) OVER request THEN 'uniqueness' END AS held_for
    FROM alone WINDOW request AS (PARTITION BY delivery_id, request_id, fault)
)
SELECT row_no, delivery_id, {FIELD_LIST}, true AS released, held_for FROM verdicts WHERE held_for IS NULL
UNION ALL SELECT quarantined.*, false, held_for FROM quarantined JOIN verdicts USING (row_no) WHERE held_for IS NOT NULL
"""

VIOLATION_ROWS = f"""
SELECT row_no, check_name, request_id
FROM (
    SELECT row_no, request_id, null_cells > 0 AS completeness, implausible AS accuracy, scattered AS consistency,
           untimely AS timeliness, surplus AS uniqueness, malformed AS validity
    FROM ({_check_flags_sql("event_records", "0")})
) UNPIVOT (offends FOR check_name IN ({CHECK_COLUMNS}))
WHERE offends
"""

PROFILE = f"""
UNPIVOT (
    SELECT count(*) AS "rows", 9::BIGINT AS "columns",
           {", ".join(f"count(*) - count({name}) AS nulls_{name}" for name in FIELDS)},
           count(*) - count(DISTINCT row({FIELD_LIST})) AS duplicate_rows,
           count(*) - count(DISTINCT [request_id]) AS duplicate_request_ids
    FROM event_records
) ON COLUMNS(*) INTO NAME measure VALUE amount
"""

EXPECTATION_RESULTS = f"""
WITH kept AS (SELECT DISTINCT {FIELD_LIST} FROM event_records),
results (expectation, column_name, rows_checked, unexpected) AS (
    SELECT 'not_null', 'request_id', count(*), count(*) - count(request_id) FROM kept
    UNION ALL SELECT 'not_null', 'entity', count(*), count(*) - count(entity) FROM kept
    UNION ALL SELECT 'not_null', 'city', count(*), count(*) - count(city) FROM kept
    UNION ALL SELECT 'match_regex', 'request_id', count(*), count(*) FILTER (NOT {is_request_id("request_id")}) FROM kept
)
SELECT *, unexpected = 0 AS success, max(unexpected) OVER () = 0 AS suite_success FROM results
"""

_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in FIELDS
)

CONFLICTING_REQUESTS = f"""
SELECT request_id, count(*) AS row_count, count(DISTINCT row({FIELD_LIST})) AS versions,
       count(DISTINCT delivery_id) AS deliveries, min(row_no) AS first_row_no,
       concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields
FROM event_records WHERE request_id IS NOT NULL
GROUP BY request_id HAVING versions > 1
"""

RUN_OUTCOMES = """
SELECT job.namespace AS job_namespace, job.name AS job_name, run.run_id AS run_id,
       min(event_time) FILTER (event_type = 'START') AT TIME ZONE 'UTC' AS started_at,
       max(event_time) FILTER (event_type IN ('COMPLETE', 'FAIL')) AT TIME ZONE 'UTC' AS ended_at,
       coalesce(last(event_type ORDER BY event_time, event_type) FILTER (event_type IN ('COMPLETE', 'FAIL')), 'OPEN')
           AS outcome
FROM run_log GROUP BY ALL
"""

FAILURE_STREAKS = f"""
SELECT * EXCLUDE (history, last_success_at),
       list_max(list_transform(string_split(history, 'C'), lambda streak: len(streak))) AS longest_streak,
       len(string_split(history, 'C')[-1]) AS current_streak, last_success_at
FROM (
    SELECT job_namespace, job_name, count(*) AS runs, count(*) FILTER (outcome = 'FAIL') AS failed_runs,
           count(*) FILTER (outcome = 'OPEN') AS open_runs,
           coalesce(string_agg(outcome[1], '' ORDER BY ended_at, run_id NULLS FIRST) FILTER (outcome <> 'OPEN'), '')
               AS history,
           max(ended_at) FILTER (outcome = 'COMPLETE') AS last_success_at
    FROM ({RUN_OUTCOMES}) GROUP BY ALL
)
"""

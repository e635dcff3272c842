"""DuckDB SQL for the stored output of the streaming jobs after all input has been processed."""

from civiclake.queries.ingestion_sql import DECODED_MESSAGES, FIELD_LIST, validation_sql
from civiclake.queries.lakehouse_sql import silver_sql, gold_counts_sql
from civiclake.queries.quality_sql import check_report_sql
from civiclake.queries.search_sql import (
    NON_WHITESPACE_PATTERN,
    chunks,
    documents,
    embeddings_sql,
    search_ctes,
    tokens,
)

MESSAGE_VERDICTS = f"""
SELECT msg_offset, {FIELD_LIST}, accepted, if(well_formed, error_field, 'payload') AS error_field,
       if(well_formed, error_rule, 'malformed') AS error_rule
FROM ({validation_sql(f"({DECODED_MESSAGES})")})
"""

_ACCEPTED = f"SELECT msg_offset, {FIELD_LIST} FROM ({MESSAGE_VERDICTS}) WHERE accepted"

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS window_start, count(*) AS total,
       count(*) FILTER (v.accepted) AS accepted, count(*) FILTER (NOT v.accepted) AS rejected,
       count(*) FILTER (error_rule = 'malformed') AS malformed
FROM ({MESSAGE_VERDICTS}) v JOIN event_messages USING (msg_offset) GROUP BY window_start
"""

SILVER_FROM_MESSAGES = silver_sql(_ACCEPTED, "msg_offset")

GOLD_FROM_MESSAGES = gold_counts_sql(SILVER_FROM_MESSAGES)

MESSAGE_CHECK_REPORT = check_report_sql(
    f"(SELECT *, msg_offset AS row_no FROM ({DECODED_MESSAGES}) WHERE well_formed)"
)

CONSISTENCY_ALERTS = f"""
SELECT request_id, min(msg_offset) AS first_offset, first_city,
       min(msg_offset) FILTER (city <> first_city) AS conflict_offset,
       arg_min(city, msg_offset) FILTER (city <> first_city) AS conflict_city, count(DISTINCT city) AS cities
FROM (SELECT *, arg_min(city, msg_offset) OVER (PARTITION BY request_id) AS first_city FROM ({_ACCEPTED}))
GROUP BY request_id, first_city HAVING cities > 1
"""

INDEXED_CHUNKS = f"""
WITH corpus AS ({chunks(documents(f"(SELECT *, msg_offset AS row_no FROM ({_ACCEPTED}))"))})
SELECT request_id, pos, text, len({tokens("text", NON_WHITESPACE_PATTERN)})::INT AS token_count, embedding
FROM corpus JOIN ({embeddings_sql("FROM corpus")}) USING (text)
"""

ANSWERS = f"""
{search_ctes(chunks(documents("reviewed_records")))}
SELECT question_id, rank, chunk_id, score, text FROM hits
"""

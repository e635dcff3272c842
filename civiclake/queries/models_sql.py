"""DuckDB SQL for the deterministic parts of the trained models' output: the expected rows and their labels."""

from civiclake.queries.ingestion_sql import strip
from civiclake.queries.search_sql import DOCUMENTS, JUDGED_PAIRS, WORD_PATTERN, tokens

REPEATED_WORDS = f"""
SELECT token, count(*) AS document_count
FROM (SELECT unnest(list_distinct({tokens("text", WORD_PATTERN)})) AS token FROM ({DOCUMENTS}))
GROUP BY token HAVING count(*) >= 2
"""

PAIR_LABELS = f"SELECT question_id AS log_id, request_id, label FROM ({JUDGED_PAIRS})"

GIVEN_TYPES = f"""
SELECT row_no, request_id, nullif({strip("event_type")}, '') AS given_type FROM event_records
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_no) = 1
"""

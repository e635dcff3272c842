"""DuckDB SQL for the daily pipeline."""

from civiclake.queries.ingestion_sql import FIELD_LIST, VALID_RECORDS
from civiclake.queries.lakehouse_sql import MERGED_SILVER
from civiclake.queries.quality_sql import quality_metrics_sql
from civiclake.queries.search_sql import CHUNKS


def _task_outcomes_sql(source_table: str) -> str:
    def row_count_sql(query: str) -> str:
        return (
            f"(SELECT count(*) FROM ({query.replace('event_records', source_table)}))"
        )

    return f"""(
        WITH gate AS (SELECT destination = 'production' AS passed FROM ({quality_metrics_sql(source_table)})),
        tasks (task_no, task, status, rows_out) AS (
            SELECT 1, 'ingest', 'success', {row_count_sql(VALID_RECORDS)}
            UNION ALL SELECT 2, 'lakehouse', 'success', {row_count_sql(MERGED_SILVER)}
            UNION ALL SELECT 3, 'quality_gate', if(passed, 'success', 'failed'),
                             {row_count_sql(f"SELECT DISTINCT {FIELD_LIST} FROM {source_table}")} FROM gate
            UNION ALL SELECT 4, 'rag', if(passed, 'success', 'skipped'), if(passed, {row_count_sql(CHUNKS)}, NULL) FROM gate
        )
        SELECT '{source_table}' AS source_table, * FROM tasks)"""


TASK_OUTCOMES = f"{_task_outcomes_sql('event_records')} UNION ALL {_task_outcomes_sql('reviewed_records')}"

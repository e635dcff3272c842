"""DuckDB SQL for the lakehouse queries."""

from civiclake.queries.ingestion_sql import (
    FILE_LINES,
    FILE_RECORDS,
    FIELD_LIST,
    VALID_RECORDS,
    day,
    quoted_list,
)
from civiclake.schema import ARABIC_HEADERS, FIELDS

NORMALIZED_TITLE = r"regexp_replace(trim(title, ' '), '[ \x09-\x0d]+', ' ', 'g')"


def parse_dates_sql(source: str) -> str:
    return f"""
        SELECT *, (end_date - start_date + 1)::INT AS duration_days
        FROM (SELECT * REPLACE ({day("start_date")} AS start_date, {day("end_date")} AS end_date) FROM {source})"""


def silver_sql(source: str, order_by: str) -> str:
    return f"""
        SELECT * REPLACE ({NORMALIZED_TITLE} AS title) FROM ({parse_dates_sql(f"({source})")})
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {order_by}) = 1"""


def gold_counts_sql(source: str) -> str:
    return f"""
        WITH counted_rows AS ({source})
        SELECT 'events_by_city' AS summary, city AS label, count(*) AS count FROM counted_rows GROUP BY city
        UNION ALL SELECT 'events_by_type', event_type, count(*) FROM counted_rows GROUP BY event_type"""


SILVER = (
    f"SELECT {FIELD_LIST}, duration_days FROM ({silver_sql(VALID_RECORDS, 'row_no')})"
)

_CELLS_BY_POSITION = ", ".join(
    f"nullif(cells[{position}], '') AS {name}"
    for position, name in enumerate(FIELDS, 1)
)
_RAW_BRONZE = f"SELECT file_id, record_no, {_CELLS_BY_POSITION} FROM ({FILE_RECORDS}) WHERE len(header) >= 9"

SILVER_FROM_RAW_FILES = f"SELECT {FIELD_LIST}, duration_days FROM ({silver_sql(_RAW_BRONZE, 'file_id, record_no')})"

LATEST_UPDATES = """
SELECT request_id, venue, city, update_no FROM event_updates WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY update_no DESC) = 1
"""

MERGED_SILVER_WITH_LAST_CHANGE = f"""
WITH silver AS ({SILVER}),
inserted AS (
    SELECT {FIELD_LIST}, duration_days, update_no FROM ({parse_dates_sql("event_updates")}) ANTI JOIN silver USING (request_id)
    QUALIFY request_id IS NULL OR row_number() OVER (PARTITION BY request_id ORDER BY update_no) = 1
)
SELECT r.* EXCLUDE (update_no) REPLACE (
           if(l.update_no IS NULL, r.venue, l.venue) AS venue, if(l.update_no IS NULL, r.city, l.city) AS city
       ),
       coalesce(l.update_no, r.update_no) AS last_update_no
FROM (FROM silver UNION ALL BY NAME FROM inserted) r LEFT JOIN ({LATEST_UPDATES}) l ON r.request_id = l.request_id
"""

MERGED_SILVER = (
    f"SELECT * EXCLUDE (last_update_no) FROM ({MERGED_SILVER_WITH_LAST_CHANGE})"
)

GOLD_COUNTS = gold_counts_sql(MERGED_SILVER)

TOP_LABELS = f"""
SELECT summary, row_number() OVER (PARTITION BY summary ORDER BY count DESC, label NULLS LAST)::INT AS rank,
       label, count
FROM ({GOLD_COUNTS})
QUALIFY rank <= 10
"""

CHANGED_EVENTS = f"""
SELECT request_id, venue, city FROM ({MERGED_SILVER}) WHERE request_id IN (SELECT request_id FROM event_updates)
"""

BATCH_CHECKS = f"""
SELECT batch_id, count(*) AS source_rows,
       count(DISTINCT request_id) FILTER (matched AND copies > 1) AS ambiguous_ids,
       ambiguous_ids = 0 AS accepted,
       if(accepted, count(*) FILTER (matched), 0) AS rows_updated,
       if(accepted, count(*) FILTER (NOT matched), 0) AS rows_inserted
FROM (
    SELECT batch_id, u.request_id, s.request_id IS NOT NULL AS matched,
           count(*) OVER (PARTITION BY batch_id, u.request_id) AS copies
    FROM event_updates u LEFT JOIN ({SILVER}) s ON u.request_id = s.request_id
)
GROUP BY batch_id
"""

CHANGE_FEED = f"""
SELECT update_no, request_id,
       CASE WHEN was IS NULL THEN 'insert'
            WHEN was.venue IS NOT DISTINCT FROM venue AND was.city IS NOT DISTINCT FROM city THEN 'unchanged'
            ELSE 'update' END AS action,
       was.venue AS old_venue, was.city AS old_city, venue AS new_venue, city AS new_city
FROM (
    SELECT u.*, CASE WHEN u.request_id IS NOT NULL THEN coalesce(
        lag({{'venue': u.venue, 'city': u.city}}) OVER (PARTITION BY u.request_id ORDER BY update_no), s.place
    ) END AS was
    FROM event_updates u
    LEFT JOIN (SELECT request_id, {{'venue': venue, 'city': city}} AS place FROM ({SILVER})) s USING (request_id)
)
"""

FILE_APPENDS = f"""
SELECT file_id, unknown_columns = 0 AS accepted, unknown_columns,
       if(accepted, greatest(len(lines) - 1, 0), 0) AS rows_appended
FROM (
    SELECT *, coalesce(len(list_filter(
        lines[1], lambda name: name NOT IN ({quoted_list(FIELDS)}, {quoted_list(ARABIC_HEADERS.values())})
    )), 0)::INT AS unknown_columns
    FROM ({FILE_LINES})
)
"""

CITY_MOVEMENTS = f"""
WITH pairs AS (
    SELECT b.request_id IS NULL AS added, b.city AS was, a.city AS now, NOT added AND was IS DISTINCT FROM now AS moved
    FROM ({MERGED_SILVER}) a LEFT JOIN ({SILVER}) b ON a.request_id = b.request_id
),
sides AS (
    SELECT was AS city, false AS later, added, moved FROM pairs WHERE NOT added
    UNION ALL SELECT now, true, added, moved FROM pairs
)
SELECT city, count(*) FILTER (NOT later) AS count_before, count(*) FILTER (later AND moved) AS moved_in,
       count(*) FILTER (NOT later AND moved) AS moved_out, count(*) FILTER (added) AS inserted,
       count(*) FILTER (later) AS count_after
FROM sides GROUP BY city
"""

DELIVERY_RECONCILIATION = f"""
WITH valid AS (SELECT *, row_no = min(row_no) OVER (PARTITION BY request_id) AS kept FROM ({VALID_RECORDS}))
SELECT delivery_id, count(*) AS raw_rows, count(*) FILTER (kept IS NULL) AS rejected_rows,
       count(*) FILTER (NOT kept) AS duplicate_rows, count(*) FILTER (kept) AS silver_rows,
       count(*) FILTER (kept AND (v.venue IS DISTINCT FROM m.venue OR v.city IS DISTINCT FROM m.city)) AS changed_rows
FROM event_records r
LEFT JOIN valid v ON r.row_no = v.row_no
LEFT JOIN ({MERGED_SILVER}) m ON v.request_id = m.request_id
GROUP BY delivery_id
"""

CUBE = f"""
SELECT grouping(city, event_type, start_month)::INT AS rolled_up, city, event_type, start_month,
       count(*) AS count, coalesce(sum(duration_days), 0)::BIGINT AS total_days
FROM (SELECT *, date_trunc('month', start_date)::DATE AS start_month FROM ({MERGED_SILVER}))
GROUP BY CUBE (city, event_type, start_month)
HAVING count(*) > 0
"""

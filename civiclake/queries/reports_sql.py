"""DuckDB SQL for the reports. Unlike the Spark jobs, it compares all pairs, so it only suits small tables."""

from civiclake.queries.ingestion_sql import VALID_RECORDS, day, strip
from civiclake.queries.lakehouse_sql import SILVER, NORMALIZED_TITLE

ACTIVE_EVENTS_PER_DAY = f"""
SELECT city, start_date + days_in::INT AS event_day, count(*) AS active, count(*) FILTER (days_in = 0) AS starting,
       count(DISTINCT entity) AS organisers
FROM (SELECT *, unnest(range(duration_days)) AS days_in FROM ({SILVER}) WHERE duration_days BETWEEN 1 AND 91)
GROUP BY ALL
"""

VENUE_CLASHES = f"""
WITH booked AS (FROM ({SILVER}) WHERE end_date >= start_date AND {strip("venue")} <> '')
SELECT a.request_id, a.city, a.venue, count(*) AS clashes,
       count(*) FILTER (a.entity <> b.entity) AS other_entity_clashes
FROM booked a JOIN booked b
  ON a.city = b.city AND a.venue = b.venue AND a.request_id <> b.request_id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
"""

ORGANISER_PROGRAMMES = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY entity, city) AS in_city FROM ({SILVER}) WHERE end_date >= start_date
),
busy AS (
    SELECT entity, count(DISTINCT start_date + days_in::INT) AS busy_days
    FROM (SELECT entity, start_date, unnest(range(duration_days)) AS days_in FROM held) GROUP BY entity
)
SELECT entity, count(*) AS event_count, count(DISTINCT city) AS cities,
       first(city ORDER BY in_city DESC, city) AS top_city,
       min(start_date) AS first_start, max(end_date) AS last_end, median(duration_days)::DOUBLE AS median_days,
       min(busy_days) AS busy_days
FROM held JOIN busy USING (entity) GROUP BY entity
"""

RESUBMISSION_GROUPS = f"""
WITH RECURSIVE signed AS (
    SELECT DISTINCT request_id, entity, {NORMALIZED_TITLE} AS title, {day("start_date")} AS start_day FROM ({VALID_RECORDS})
),
links AS (
    SELECT DISTINCT a.request_id AS a, b.request_id AS b FROM signed a JOIN signed b USING (entity, title, start_day)
),
reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS request_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""

SPELLING_GROUPS = f"""
WITH RECURSIVE names AS (SELECT entity, count(*) AS row_count FROM ({VALID_RECORDS}) GROUP BY entity),
shortened AS (
    SELECT entity, cut, left(entity, cut) || substr(entity, cut + 2) AS rest
    FROM (SELECT entity, unnest(range(len(entity))) AS cut FROM names)
),
links (a, b) AS (
    SELECT x.entity, y.entity FROM shortened x JOIN shortened y USING (cut, rest)
    UNION SELECT entity, rest FROM shortened WHERE rest IN (SELECT entity FROM names)
    UNION SELECT rest, entity FROM shortened WHERE rest IN (SELECT entity FROM names)
),
reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT own.entity, own.row_count, first(b ORDER BY other.row_count DESC, b) AS canonical, count(*) AS spellings
FROM reach JOIN names own ON a = own.entity JOIN names other ON b = other.entity
GROUP BY ALL
"""

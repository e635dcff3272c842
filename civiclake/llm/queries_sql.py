"""DuckDB reference SQL for the corpus queries expressible in SQL. Unoptimized, so suitable for small tables only."""

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(table: str, pattern: str) -> str:
    lowercase_text = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"SELECT * EXCLUDE (text), regexp_extract_all({lowercase_text}, '{pattern}') AS words FROM {table}"


EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

WORD_COUNT_SCORES = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(words || ['']) AS token FROM ({_words("folded_documents", _NON_WHITESPACE_PATTERN)})),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM ({_words("documents", _NON_WHITESPACE_PATTERN)})
),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT target, origin FROM reached JOIN links ON doc_id = source WHERE origin < target
),
degrees AS (SELECT source AS doc_id, count(*) AS degree FROM links WHERE source <> target GROUP BY source)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id, coalesce(degree, 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

BENCHMARK_HITS = f"""
WITH docs AS MATERIALIZED ({_words("documents", _ALPHANUMERIC_PATTERN)}),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item_id, size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS run
    FROM (SELECT *, least(len(words), 13) AS size FROM ({_words("benchmark", _ALPHANUMERIC_PATTERN)})) WHERE size > 0
),
runs AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           (('0x' || substr(sha1(payload), i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) % 32 + 1
       ]), '') AS payload_digest,
       if(page_id = largest, 'response', 'revisit') AS record_type, nullif(largest, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest FROM pages)
"""

"""DuckDB SQL for the search queries. It ranks every chunk for every question, so it only suits small tables."""

from civiclake.queries.ingestion_sql import FIELD_LIST, WHITESPACE_CHARS, strip
from civiclake.queries.lakehouse_sql import LATEST_UPDATES, SILVER
from civiclake.queries.quality_sql import destination_rows_sql

NON_WHITESPACE_PATTERN = f"[^{WHITESPACE_CHARS}]+"
WORD_PATTERN = r"[\pL\p{Nd}]+"
_HYPHENATED_WORD_PATTERN = r"[\pL\p{Nd}-]+"


def tokens(text_expr: str, pattern: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text_expr}, '')), '{pattern}')"


def documents(source: str) -> str:
    return f"""
        SELECT row_no, request_id, concat(
            'نظمت ', entity, ' فعالية ', event_type, ' بعنوان ',
            regexp_replace({strip("title")}, '[{WHITESPACE_CHARS}]+', ' ', 'g'),
            '. المكان: ', venue, ' (', venue_type, ') في مدينة ', city,
            '. التاريخ من ', start_date, ' الى ', end_date, ' ورقم الطلب ', request_id, '.'
        ) AS text
        FROM {source} QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_no) = 1"""


def chunks(documents_sql: str) -> str:
    # RE2 doesn't support lookbehind, so mark sentence boundaries with a Unicode noncharacter and split on it.
    delimited_text = rf"regexp_replace({strip('text')}, '([.!?])[{WHITESPACE_CHARS}]+', '\1' || chr(64976), 'g')"
    return f"""
        SELECT row_no, request_id, pos::INT AS pos, concat(request_id, '_', pos) AS chunk_id,
               concat_ws(' ', sentence, following) AS text
        FROM (
            SELECT row_no, request_id, unnest(range(len(parts))) AS pos, unnest(parts) AS sentence,
                   unnest(parts[2:]) AS following
            FROM (SELECT *, string_split({delimited_text}, chr(64976)) AS parts FROM ({documents_sql}) WHERE {strip("text")} <> '')
        )"""


def embeddings_sql(texts_sql: str) -> str:
    """Build SQL that returns ``text`` and ``embedding`` for each distinct text selected by `texts_sql`."""
    dimension_sums = ", ".join(
        f"coalesce(sum(weights[{dim}]::DOUBLE), 0)" for dim in range(1, 65)
    )
    return f"""
        SELECT text, list_transform(total, lambda x: if(norm = 0, 0, x / norm)::FLOAT) AS embedding
        FROM (
            SELECT text, [{dimension_sums}] AS total, sqrt(list_dot_product(total, total)) AS norm
            FROM (
                SELECT text, unnest({tokens("text", WORD_PATTERN)} || [NULL]) AS token
                FROM (SELECT DISTINCT text FROM ({texts_sql}))
            )
            LEFT JOIN token_vectors USING (token) GROUP BY text
        )"""


def _word_overlap_sql(question_expr: str, text_expr: str) -> str:
    question_tokens = f"list_distinct({tokens(question_expr, WORD_PATTERN)})"
    return f"coalesce(len(list_intersect({question_tokens}, {tokens(text_expr, WORD_PATTERN)})) / nullif(len({question_tokens}), 0), 0)"


def _top_k_sql(source: str, order_by: str, k: int) -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY {order_by})::INT AS rank
        FROM {source} QUALIFY rank <= {k}"""


_ALL_PAIRS = "SELECT question_id, row_no, pos FROM asked, corpus"


def search_ctes(
    corpus_sql: str,
    questions_sql: str = "FROM questions",
    pattern: str = NON_WHITESPACE_PATTERN,
    pairs: str = _ALL_PAIRS,
) -> str:
    """Build a WITH clause with a CTE for each stage of the search pipeline."""
    return f"""
    WITH corpus AS ({corpus_sql}), asked AS ({questions_sql}), compared AS ({pairs}),
    postings AS (
        SELECT row_no, pos, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no, pos) AS dl
        FROM (SELECT row_no, pos, unnest({tokens("text", pattern)}) AS term FROM corpus) GROUP BY row_no, pos, term
    ),
    terms AS (
        SELECT * EXCLUDE (raw), if(raw >= 0, raw, 0.25 * avg(raw) OVER ()) AS idf
        FROM (
            SELECT term, count(*) AS chunk_count, sum(tf)::BIGINT AS occurrences,
                   ln((SELECT count(*) FROM corpus) - count(*) + 0.5) - ln(count(*) + 0.5) AS raw
            FROM postings GROUP BY term
        )
    ),
    matches AS (
        SELECT question_id, row_no, pos, sum(idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * dl / avgdl))) AS score
        FROM (SELECT question_id, unnest({tokens("question", pattern)}) AS term FROM asked)
        JOIN terms USING (term) JOIN postings USING (term),
             (SELECT sum(tf) / (SELECT count(*) FROM corpus) AS avgdl FROM postings)
        GROUP BY ALL
    ),
    keyword_scores AS (
        SELECT question_id, row_no, pos, coalesce(score, 0) AS score
        FROM compared LEFT JOIN matches USING (question_id, row_no, pos)
    ),
    meanings AS (
        SELECT text, embedding::DOUBLE[64] AS v, array_dot_product(v, v) AS square
        FROM ({embeddings_sql("SELECT text FROM corpus UNION SELECT coalesce(question, '') FROM asked")})
    ),
    similarities AS (
        SELECT question_id, row_no, pos,
               if(q.square * c.square = 0, 0, array_dot_product(q.v, c.v) / sqrt(q.square * c.square)) AS similarity
        FROM compared
        JOIN (FROM asked JOIN meanings ON coalesce(question, '') = text) q USING (question_id)
        JOIN (FROM corpus JOIN meanings USING (text)) c USING (row_no, pos)
    ),
    keyword_hits AS ({_top_k_sql("keyword_scores", "round(score, 9) DESC, row_no, pos", 6)}),
    vector_hits AS ({_top_k_sql("similarities", "round(similarity, 6) DESC, row_no, pos", 6)}),
    candidates AS (
        SELECT question_id, row_no, pos, v.rank AS vector_rank, k.rank AS bm25_rank,
               coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0) AS score
        FROM vector_hits v FULL JOIN keyword_hits k USING (question_id, row_no, pos)
    ),
    fused AS ({_top_k_sql("candidates", "score DESC, vector_rank NULLS LAST, bm25_rank", 6)}),
    rescored AS (
        SELECT question_id, row_no, pos, chunk_id, text, rank AS fused_rank, {_word_overlap_sql("question", "text")} AS score
        FROM fused JOIN corpus USING (row_no, pos) JOIN asked USING (question_id)
    ),
    hits AS ({_top_k_sql("rescored", "score DESC, fused_rank", 3)})
    """


DOCUMENTS = documents("event_records")

_CORPUS = chunks(DOCUMENTS)
_SEARCH_CTES = search_ctes(_CORPUS)

CHUNKS = f"SELECT row_no, pos, chunk_id, text FROM ({_CORPUS})"

CHUNK_EMBEDDINGS = f"""
WITH corpus AS ({_CORPUS})
SELECT row_no, pos, chunk_id, embedding FROM corpus JOIN ({embeddings_sql("FROM corpus")}) USING (text)
"""

TERM_WEIGHTS = f"{_SEARCH_CTES} SELECT * FROM terms"

VECTOR_HITS = f"""
{_SEARCH_CTES}
SELECT question_id, rank, chunk_id, similarity FROM vector_hits JOIN corpus USING (row_no, pos)
"""

_KEYWORD_HITS = "SELECT question_id, rank, chunk_id, score FROM keyword_hits JOIN corpus USING (row_no, pos)"

KEYWORD_HITS = f"{_SEARCH_CTES} {_KEYWORD_HITS}"

KEYWORD_HITS_BY_WORD = (
    f"{search_ctes(_CORPUS, pattern=_HYPHENATED_WORD_PATTERN)} {_KEYWORD_HITS}"
)

_PASSAGES = chunks("SELECT doc_id AS row_no, '' AS request_id, text FROM documents")

PASSAGE_HITS = f"""
{search_ctes(_PASSAGES, "SELECT item_id AS question_id, text AS question FROM benchmark")}
SELECT question_id AS item_id, rank, row_no AS doc_id, pos, score FROM keyword_hits
"""

FUSED_HITS = f"""
{_SEARCH_CTES}
SELECT question_id, rank, chunk_id, score, vector_rank, bm25_rank FROM fused JOIN corpus USING (row_no, pos)
"""

FINAL_HITS = f"{_SEARCH_CTES} SELECT question_id, rank, chunk_id, score, left(text, 100) AS snippet FROM hits"

_PUBLISHED = f"({destination_rows_sql('production')})"

PUBLISHED_HITS = f"""
{search_ctes(chunks(documents(_PUBLISHED)))}
SELECT question_id, rank, chunk_id, score, text, delivery_id, row_no FROM hits JOIN event_records USING (row_no)
"""

PROMPTS = f"""
{_SEARCH_CTES}
SELECT question_id,
       concat_ws(chr(10), 'اجب على السؤال من السياق التالي فقط.', '', 'السياق:',
                 coalesce(string_agg('[' || rank || '] ' || text, chr(10) ORDER BY rank), ''),
                 '', concat('السؤال: ', question), 'الجواب:') AS prompt,
       replace(left(prompt, 200), chr(10), ' ') AS preview
FROM asked LEFT JOIN hits USING (question_id) GROUP BY question_id, question
"""

RETRIEVAL_METRICS = f"""
{_SEARCH_CTES}
SELECT question_id, count(rank)::INT AS hits, round_even(avg((similarity > 0.3)::INT), 2) AS context_precision,
       round_even(avg(similarity), 2) AS avg_similarity, coalesce(context_precision >= 0.5, false) AS good
FROM asked LEFT JOIN (FROM hits JOIN similarities USING (question_id, row_no, pos)) USING (question_id)
GROUP BY question_id
"""

_LOGGED_QUESTIONS = "SELECT DISTINCT log_id AS question_id, question FROM question_log"

UNKNOWN_WORDS = f"""
WITH asked AS (SELECT question_id, unnest({tokens("question", WORD_PATTERN)}) AS token FROM ({_LOGGED_QUESTIONS})),
written AS (SELECT row_no, unnest({tokens("text", WORD_PATTERN)}) AS token FROM ({DOCUMENTS}))
SELECT token, count(DISTINCT question_id) AS questions,
       (SELECT count(DISTINCT row_no) FROM written WHERE written.token = asked.token) AS documents
FROM asked WHERE token NOT IN (SELECT token FROM token_vectors) GROUP BY token
"""

JUDGED_PAIRS = f"""
SELECT *, {_word_overlap_sql("question", "text")} AS overlap
FROM (
    SELECT log_id AS question_id, request_id, max(relevant) FILTER (relevant IN (0, 1)) AS label
    FROM judgments GROUP BY ALL
)
JOIN ({_LOGGED_QUESTIONS}) USING (question_id) JOIN ({DOCUMENTS}) USING (request_id)
"""

RERANKED_PAIRS = f"""
SELECT question_id AS log_id, rank, request_id, overlap AS score
FROM ({_top_k_sql(f"({JUDGED_PAIRS})", "overlap DESC, row_no", 3)})
"""

RANKING_QUALITY = f"""
{
    search_ctes(
        _CORPUS, _LOGGED_QUESTIONS, pairs=f"SELECT question_id, row_no, pos FROM ({JUDGED_PAIRS}) JOIN corpus USING (row_no)"
    )
},
best AS (
    SELECT question_id, row_no, max(similarity) AS vector, max(score) AS bm25
    FROM similarities JOIN keyword_scores USING (question_id, row_no, pos) GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY method, question_id ORDER BY round(score, 6) DESC, row_no) AS rank
    FROM (FROM ({JUDGED_PAIRS}) JOIN best USING (question_id, row_no))
    UNPIVOT (score FOR method IN (overlap, vector, bm25))
),
per_question AS (
    SELECT method, question_id, 1 / min(rank) AS reciprocal, avg((rank <= 3)::INT) AS recall
    FROM placed WHERE label = 1 GROUP BY ALL
)
SELECT method, count(question_id) AS judged_questions, avg(reciprocal) AS mrr, avg(recall) AS recall_at_3
FROM (VALUES ('overlap'), ('vector'), ('bm25')) methods (method) LEFT JOIN per_question USING (method)
GROUP BY method
"""

ID_ANSWERS = f"""
WITH mentions AS (
    SELECT DISTINCT log_id, upper(substr(question, start, 13)) AS request_id
    FROM (SELECT log_id, question, unnest(range(1, len(question) - 11)) AS start FROM question_log)
    WHERE regexp_full_match(
        substr(' ' || question || ' ', start, 15), '[^A-Za-z0-9][Gg][Oo][Vv]-[0-9]{{4}}-[0-9]{{4}}[^A-Za-z0-9]'
    )
)
SELECT log_id, request_id, text IS NOT NULL AS found, text FROM mentions LEFT JOIN ({DOCUMENTS}) USING (request_id)
"""

_NAMED_FIELDS = ("entity", "event_type", "city")
_NORMALIZED_NAMES = ", ".join(
    f"nullif(array_to_string({tokens(field, WORD_PATTERN)}, ' '), '') AS {field}"
    for field in _NAMED_FIELDS
)
_LONGEST_MENTIONS = ", ".join(
    f"first(name ORDER BY len(string_split(name, ' ')) DESC, place) FILTER (field = '{field}') AS {field}"
    for field in _NAMED_FIELDS
)

FIELD_ANSWERS = f"""
WITH named AS (SELECT {_NORMALIZED_NAMES}, start_date, end_date FROM ({SILVER})),
names AS (SELECT DISTINCT field, name FROM named UNPIVOT (name FOR field IN ({", ".join(_NAMED_FIELDS)}))),
said AS (
    SELECT DISTINCT log_id, ' ' || array_to_string({tokens("question", WORD_PATTERN)}, ' ') || ' ' AS line FROM question_log
),
asked AS (
    SELECT log_id, {_LONGEST_MENTIONS}
    FROM (SELECT *, strpos(line, ' ' || name || ' ') AS place FROM said, names) WHERE place > 0 GROUP BY log_id
)
SELECT asked.*, count(start_date) AS event_count, min(start_date) AS first_start, max(end_date) AS last_end
FROM asked LEFT JOIN named
  ON {" AND ".join(f"(asked.{field} IS NULL OR asked.{field} = named.{field})" for field in _NAMED_FIELDS)}
GROUP BY ALL
"""

_UPDATED_RECORDS = f"""(
    SELECT r.* REPLACE (
        if(l.update_no IS NULL, r.venue, l.venue) AS venue, if(l.update_no IS NULL, r.city, l.city) AS city
    )
    FROM (
        SELECT [0, row_no] AS row_no, {FIELD_LIST} FROM event_records
        UNION ALL SELECT [1, update_no], {FIELD_LIST} FROM event_updates WHERE request_id IS NOT NULL
    ) r LEFT JOIN ({LATEST_UPDATES}) l ON r.request_id = l.request_id
)"""

CHUNK_CHANGES = f"""
SELECT coalesce(a.request_id, b.request_id) AS request_id, coalesce(a.pos, b.pos) AS pos,
       CASE WHEN b.text IS NULL THEN 'added' WHEN a.text IS NULL THEN 'removed' ELSE 'changed' END AS change, a.text
FROM ({_CORPUS}) b FULL JOIN ({chunks(documents(_UPDATED_RECORDS))}) a
  ON a.request_id IS NOT DISTINCT FROM b.request_id AND a.pos = b.pos
WHERE a.text IS DISTINCT FROM b.text
"""

-- Each session's span, unanswered searches and those that an answered one follows.
WITH latest AS (
    SELECT path, content
    FROM (SELECT path, content,
                 row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, md5(content) DESC) AS rn
          FROM book_files)
    WHERE rn = 1
),
docs AS (
    SELECT regexp_extract(path, '[^/]*$') AS doc, content AS text FROM latest
),
ascii_tokens AS (
    SELECT doc, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS tok FROM docs
),
ascii_tf AS (
    SELECT regexp_replace(lower(tok), '[^a-z]', '', 'g') AS term, doc, count(*)::BIGINT AS freq
    FROM ascii_tokens WHERE tok <> ''
    GROUP BY ALL
),
log AS (SELECT DISTINCT ON (query_id) * FROM search_log),
split AS (
    SELECT query_id, list_filter(regexp_split_to_array(query_text, '[ \t\n\v\f\r]+'), lambda x: x <> '') AS ws
    FROM log WHERE command = 'search'
),
words AS (SELECT query_id, unnest(ws) AS term, generate_subscripts(ws, 1) AS pos, len(ws) AS n FROM split),
hits AS (SELECT DISTINCT query_id FROM words WHERE term IN (SELECT term FROM ascii_tf)),
flagged AS (
    SELECT *, command = 'search' AS is_search, query_id IN (SELECT query_id FROM hits) AS answered FROM log
),
ahead AS (
    SELECT *, coalesce(bool_or(answered) OVER (PARTITION BY session_id ORDER BY asked_at, query_id
                                               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS mended
    FROM flagged
)
SELECT session_id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*)::BIGINT AS commands,
       count(*) FILTER (is_search)::BIGINT AS searches, count(*) FILTER (is_search AND NOT answered)::BIGINT AS unanswered,
       count(*) FILTER (is_search AND NOT answered AND mended)::BIGINT AS recovered
FROM ahead GROUP BY session_id

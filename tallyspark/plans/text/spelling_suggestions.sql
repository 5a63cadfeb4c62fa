-- The nearest term for each searched word without one; signs that no term holds are compared as '#'.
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
vocabulary AS (SELECT term, sum(freq)::BIGINT AS total FROM ascii_tf WHERE term <> '' GROUP BY term),
missing AS (
    SELECT term AS word, count(DISTINCT query_id)::BIGINT AS queries, regexp_replace(lower(term), '[^a-z]', '#', 'g') AS plain
    FROM words WHERE term NOT IN (SELECT term FROM vocabulary) GROUP BY term
)
SELECT word, queries, term AS suggestion, levenshtein(plain, term)::INTEGER AS distance, total
FROM missing JOIN vocabulary ON abs(length(plain) - length(term)) <= 2 AND levenshtein(plain, term) <= 2
QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, total DESC, term) = 1

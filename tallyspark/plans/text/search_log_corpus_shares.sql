-- Every logged corpus-share command against the letter-tokenized corpus.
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
letter_tokens AS (
    SELECT doc,
           unnest(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(text, ' '), ' ') END) AS tok
    FROM docs
),
letters_tf AS (
    SELECT regexp_replace(lower(tok), '[^\p{L}]|[\x{10000}-\x{10FFFF}]', '', 'g') AS term, doc,
           count(*)::BIGINT AS freq
    FROM letter_tokens
    GROUP BY ALL
),
asks AS (
    SELECT query_id,
           nullif(regexp_replace(query_text, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '') AS term,
           doc_target
    FROM (SELECT DISTINCT ON (query_id) * FROM search_log WHERE command = 'corpus_share')
),
tt AS (SELECT term, sum(freq) AS t FROM letters_tf GROUP BY term),
n AS (SELECT coalesce(sum(freq), 0)::BIGINT AS n FROM letters_tf)
SELECT a.query_id, a.term, coalesce(tt.t, 0)::BIGINT AS freq, n.n AS total,
       CASE WHEN n.n <> 0 THEN coalesce(tt.t, 0)::DOUBLE / n.n::DOUBLE * 100.0 END AS pct
FROM asks a LEFT JOIN tt ON tt.term = a.term CROSS JOIN n

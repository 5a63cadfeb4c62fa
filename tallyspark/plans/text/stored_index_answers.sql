-- Every logged total, corpus-share and document-share command against the letter-tokenized corpus.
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
    SELECT query_id, command, CASE WHEN command = 'doc_share' THEN doc_target END AS doc,
           nullif(regexp_replace(query_text, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '') AS term
    FROM (SELECT DISTINCT ON (query_id) * FROM search_log WHERE command IN ('total', 'corpus_share', 'doc_share'))
),
answers AS (
    SELECT a.*, coalesce((SELECT sum(freq) FROM letters_tf t WHERE t.term = a.term AND (a.command <> 'doc_share' OR t.doc = a.doc)), 0)::BIGINT AS freq,
           coalesce((SELECT sum(freq) FROM letters_tf t WHERE a.command <> 'doc_share' OR t.doc = a.doc), 0)::BIGINT AS total
    FROM asks a
)
SELECT query_id, command, doc, term, freq, total, CASE WHEN total <> 0 THEN freq::DOUBLE / total::DOUBLE * 100.0 END AS pct
FROM answers WHERE command <> 'doc_share' OR total > 0

-- Every ASCII term's total, document count and share of all tokens.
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
n AS (SELECT sum(freq)::BIGINT AS n FROM ascii_tf)
SELECT term, sum(freq)::BIGINT AS total, count(*)::BIGINT AS n_docs,
       sum(freq)::DOUBLE / (SELECT n FROM n)::DOUBLE * 100.0 AS pct
FROM ascii_tf GROUP BY term

-- The ten terms that set each book apart.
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
known AS (SELECT * FROM ascii_tf WHERE term <> ''),
spread AS (SELECT term, count(*)::BIGINT AS n_docs FROM known GROUP BY term),
scored AS (
    SELECT doc, term, freq, n_docs, freq * ln((SELECT count(DISTINCT doc) FROM known)::DOUBLE / n_docs) AS score
    FROM known JOIN spread USING (term)
)
SELECT *, (row_number() OVER (PARTITION BY doc ORDER BY round(ln(score), 10) DESC, term))::INTEGER AS rank
FROM scored WHERE score > 0 QUALIFY rank <= 10

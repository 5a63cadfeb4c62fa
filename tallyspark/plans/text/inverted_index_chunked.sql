-- ASCII postings per term in rows of at most 10000, chunk 0 holding the highest counts.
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
ranked AS (
    SELECT term, doc, freq,
           (row_number() OVER (PARTITION BY term ORDER BY freq DESC, doc) - 1) // 10000 AS chunk
    FROM ascii_tf
)
SELECT term, chunk::INTEGER AS chunk,
       list(struct_pack(doc := doc, freq := freq) ORDER BY freq DESC, doc) AS postings,
       count(*)::BIGINT AS n_docs, sum(freq)::BIGINT AS total
FROM ranked GROUP BY term, chunk

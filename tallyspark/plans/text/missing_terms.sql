-- Query words the ASCII index does not hold, one row per occurrence.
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
qwords AS (
    SELECT unnest(ws) AS term, generate_subscripts(ws, 1) AS pos
    FROM (SELECT list_filter(regexp_split_to_array('ques klartgor  ques Burspai zzzzqq', '[ \t\n\v\f\r]+'), lambda x: x <> '') AS ws)
)
SELECT pos::INTEGER AS pos, term FROM qwords
WHERE term NOT IN (SELECT term FROM ascii_tf)

-- The terms that most often follow each term.
WITH latest AS (
    SELECT path, content
    FROM (SELECT path, content,
                 row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, md5(content) DESC) AS rn
          FROM book_files)
    WHERE rn = 1
),
cut AS (SELECT path, list_filter(regexp_split_to_array(content, '[ \t\n\r\f]+'), lambda x: x <> '') AS toks FROM latest),
placed AS (SELECT path, unnest(toks) AS tok, generate_subscripts(toks, 1) - 1 AS pos FROM cut),
terms AS (SELECT path, pos, tok, regexp_replace(lower(tok), '[^a-z]', '', 'g') AS term FROM placed),
pairs AS (
    SELECT a.term, b.term AS next_term, count(*) AS n
    FROM terms a JOIN terms b ON b.path = a.path AND b.pos = a.pos + 1
    WHERE a.term <> '' AND b.term <> '' GROUP BY ALL
)
SELECT term, next_term, n::BIGINT AS occurrences, n / sum(n) OVER (PARTITION BY term) AS share,
       (row_number() OVER (PARTITION BY term ORDER BY n DESC, next_term))::INTEGER AS rank
FROM pairs QUALIFY rank <= 5

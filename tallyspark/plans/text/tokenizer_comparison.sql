-- Per document, counts under both tokenizers and the terms they share.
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
names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS doc FROM book_files),
j AS (SELECT coalesce(a.doc, l.doc) AS doc, a.freq AS fa, l.freq AS fb
      FROM ascii_tf a FULL OUTER JOIN letters_tf l ON a.term = l.term AND a.doc = l.doc),
per AS (SELECT doc, sum(fa) AS ascii_tokens, sum(fb) AS letter_tokens, count(fa) AS ascii_terms,
               count(fb) AS letter_terms, count(*) FILTER (WHERE fa IS NOT NULL AND fb IS NOT NULL) AS shared_terms
        FROM j GROUP BY doc)
SELECT n.doc, coalesce(ascii_tokens, 0)::BIGINT AS ascii_tokens, coalesce(letter_tokens, 0)::BIGINT AS letter_tokens,
       coalesce(ascii_terms, 0)::BIGINT AS ascii_terms, coalesce(letter_terms, 0)::BIGINT AS letter_terms,
       coalesce(shared_terms, 0)::BIGINT AS shared_terms
FROM names n LEFT JOIN per p ON n.doc = p.doc

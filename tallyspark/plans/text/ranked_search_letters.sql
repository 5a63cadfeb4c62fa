-- Ranked multi-word search over the letter-tokenized index.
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
qwords AS (
    SELECT unnest(ws) AS term, generate_subscripts(ws, 1) AS pos
    FROM (SELECT list_filter(regexp_split_to_array('ques klartgor  ques Burspai zzzzqq', '[ \t\n\v\f\r]+'), lambda x: x <> '') AS ws)
),
hits AS (
    SELECT t.doc, sum(t.freq)::BIGINT AS score
    FROM qwords q JOIN letters_tf t ON t.term = q.term
    GROUP BY t.doc
)
SELECT doc, score, (row_number() OVER (ORDER BY score DESC, doc))::INTEGER AS rank
FROM hits WHERE score > 0

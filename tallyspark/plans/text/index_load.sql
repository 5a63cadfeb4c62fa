-- Stored posting text as term frequencies: well-formed lines only, split postings summed.
WITH lines AS (
    SELECT part_file, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
    FROM posting_lines
),
cut AS (
    SELECT part_file, line_no,
           CASE WHEN strpos(b, chr(9)) > 0 THEN left(b, strpos(b, chr(9)) - 1) END AS term,
           CASE WHEN strpos(b, chr(9)) > 0 THEN string_split(substr(b, strpos(b, chr(9)) + 1), ' ') END AS raw
    FROM lines
),
fields AS (
    SELECT part_file, line_no, term,
           CASE WHEN raw[-1] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS f
    FROM cut
),
good AS (
    SELECT term, f FROM fields
    WHERE term IS NOT NULL AND len(f) >= 2 AND len(f) % 2 = 0
      AND list_bool_and(list_transform(f, lambda x, i: CASE WHEN i % 2 = 1
              THEN regexp_full_match(x, '[^ \t\n\v\f\r]+')
              ELSE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL END))
),
pairs AS (
    SELECT term, f[2 * k - 1] AS doc, CAST(f[2 * k] AS BIGINT) AS freq
    FROM (SELECT term, f, unnest(generate_series(1, len(f) // 2)) AS k FROM good)
),
loaded_tf AS (
    SELECT term, doc, sum(freq)::BIGINT AS freq FROM pairs GROUP BY term, doc
)
SELECT term, doc, freq FROM loaded_tf

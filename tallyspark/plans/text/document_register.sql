-- Base names numbered from 0 by their first fetch, those of one moment in binary order.
SELECT (row_number() OVER (ORDER BY registered_at, doc) - 1)::BIGINT AS ordinal, doc, registered_at
FROM (SELECT regexp_extract(path, '[^/]*$') AS doc, min(fetched_at) AS registered_at FROM book_files GROUP BY 1)

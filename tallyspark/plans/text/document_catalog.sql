-- Distinct base names numbered from 0 in binary order.
SELECT (row_number() OVER (ORDER BY doc) - 1)::BIGINT AS ordinal, doc
FROM (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS doc FROM book_files)

-- Base names shared by two or more distinct paths.
SELECT regexp_extract(path, '[^/]*$') AS doc, count(DISTINCT path)::BIGINT AS n_paths,
       count(*)::BIGINT AS n_rows, list(DISTINCT path ORDER BY path) AS paths
FROM book_files
GROUP BY 1
HAVING count(DISTINCT path) >= 2

-- Mean and population variance of each batch's values up to each day, from exact whole sums.
WITH v AS (SELECT DISTINCT ON (value_id) batch_id, drawn_at::DATE AS day, value FROM sample_values),
daily AS (
    SELECT batch_id, day, count(*)::BIGINT AS n_day, sum(value::HUGEINT) AS s, sum(value::HUGEINT * value) AS ss
    FROM v WHERE value IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT batch_id, day, n_day, sum(n_day) OVER w AS n, sum(s) OVER w AS s, sum(ss) OVER w AS ss
    FROM daily WINDOW w AS (PARTITION BY batch_id ORDER BY day)
),
centred AS (SELECT *, s // n AS q, s % n AS r FROM sums)
SELECT batch_id, day, n_day, n::BIGINT AS n, s::DOUBLE / n AS mean,
       (ss - 2 * q * s + n * q * q)::DOUBLE / n - (r::DOUBLE / n) * (r::DOUBLE / n) AS variance
FROM centred
